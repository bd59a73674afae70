"""Test sketches, nearest neighbours, clustering and the final sales model against exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from salescurve.operators import ledgers
from salescurve.operators.final_sales import predict_final_sales
from salescurve.operators.lookalikes import find_nearest_neighbours
from salescurve.operators.shapes import cluster_shapes
from salescurve.plans import (
    curves,
    curves_sql,
    ledger_audits,
    ledger_audits_sql,
    peers,
    sales,
    sales_sql,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    group_records,
    to_records,
    run_sql,
    to_sorted_tuples,
)

VECTORS_SCHEMA = (
    "campaign_id long, campaign string, close_date date, vector array<double>"
)
CUTOFF = date(2024, 7, 1)


def make_synthetic_curves(count: int, products: int = 40) -> np.ndarray:
    """Generate rising curves whose scale and exponent depend mostly on their product."""
    rng = np.random.default_rng(11)
    product_params = rng.uniform((0.5, 0.4), (1.0, 2.5), (products, 2))[
        np.arange(count) % products
    ]
    scale, exponent = (product_params * rng.normal(1, 0.05, product_params.shape)).T[
        ..., None
    ]
    return scale * np.linspace(0.05, 1, 20) ** exponent + rng.normal(
        0, 0.005, (count, 20)
    ).cumsum(1)


def make_vectors_df(spark, vectors: np.ndarray, training: int = 0):
    close_dates = [
        date(2024, 1, 1) if i < training else CUTOFF for i in range(len(vectors))
    ]
    rows = [
        (i, f"c{i}", close_dates[i], list(vector)) for i, vector in enumerate(vectors)
    ]
    return make_df(spark, rows, VECTORS_SCHEMA)


def load_reference_vectors(folder: str, column: str) -> dict[int, np.ndarray]:
    rows = run_sql(
        folder, f"FROM ({curves_sql.RESAMPLED_CURVES}) ORDER BY campaign_id, pct"
    )
    return {
        k: np.array([r[column] for r in v])
        for k, v in group_records(rows, "campaign_id").items()
    }


def assert_near_rank(
    values: list, estimate, quantile: float, relative_error: float
) -> None:
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    rank_tolerance = relative_error * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance <= quantile * len(values) <= max_rank + rank_tolerance
    )


def test_approx_paid_tickets_is_exact_at_low_cardinality(spark, awkward_dir):
    result_df = ledger_audits.approx_paid_tickets(spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, ledger_audits_sql.EXACT_PAID_TICKETS)


def test_high_cardinality_ticket_estimate_is_accurate_and_ignores_duplicates(spark):
    def make_receipts_df(month: int, tickets: range):
        registered_at = lit(date(2024, month, 3)).cast("timestamp_ntz")
        df = spark.range(tickets.start, tickets.stop, numPartitions=1)
        df = df.select(lit("a"), col("id") % 7, "id", registered_at)
        return df.toDF("ledger", "draw_no", "ticket_no", "registered_at")

    receipts_df = make_receipts_df(1, range(60_000)).union(
        make_receipts_df(2, range(40_000, 90_000))
    )
    duplicated_df = receipts_df.union(receipts_df).repartition(5)
    estimates, estimates_with_duplicates = (
        to_sorted_tuples(
            ledgers.estimate_paid_tickets(df), "paid_tickets_to_date", "paid_tickets"
        )
        for df in (receipts_df, duplicated_df)
    )
    assert estimates == estimates_with_duplicates
    assert np.array(estimates) == pytest.approx(
        np.array([(60_000, 60_000), (90_000, 50_000)]), rel=0.04
    )


def test_purchase_quantiles_are_within_rank_tolerance(spark, sample_dir):
    rows = to_records(sales.approx_purchase_quantiles(spark, sample_dir))
    reference_rows = to_records(run_sql(sample_dir, sales_sql.SORTED_PURCHASE_AMOUNTS))
    amounts = {
        (row["channel"], row["sale_month"]): row["amounts"] for row in reference_rows
    }
    assert len(rows) == len(amounts)
    for row in rows:
        values = amounts[row["channel"], row["sale_month"]]
        assert row["purchases"] == len(values)
        for percentile in (50, 90, 99):
            assert_near_rank(values, row[f"p{percentile}"], percentile / 100, 0.005)


def test_progress_bands_are_within_rank_tolerance(spark, awkward_dir):
    rows = to_records(curves.approx_progress_bands(spark, awkward_dir))
    reference_rows = to_records(run_sql(awkward_dir, curves_sql.SORTED_YEARLY_PROGRESS))
    progress = {
        (row["close_year"], row["pct"]): row["progress"] for row in reference_rows
    }
    assert len(rows) == len(progress)
    for row in rows:
        values = progress[row["close_year"], row["pct"]]
        assert row["campaigns"] == len(values)
        for percentile in (10, 50, 90):
            assert_near_rank(values, row[f"p{percentile}"], percentile / 100, 0.01)


def test_nearest_neighbours_are_exact_for_small_input(spark, awkward_dir):
    vectors = load_reference_vectors(awkward_dir, "progress_base")
    expected = [
        {
            "campaign_id": campaign_id,
            "place": rank,
            "peer_id": peer_id,
            "distance": distance,
        }
        for campaign_id, query in vectors.items()
        for rank, (distance, peer_id) in enumerate(
            sorted(
                (np.linalg.norm(query - v), k)
                for k, v in vectors.items()
                if k != campaign_id
            )[:5],
            1,
        )
    ]
    assert_same_rows(peers.approx_similar_campaigns(spark, awkward_dir), expected)


def test_nearest_neighbour_recall_on_large_input_with_duplicate_vectors(spark):
    vectors = make_synthetic_curves(9000, products=9000)
    vectors[::3] = vectors[0]
    neighbours = group_records(
        find_nearest_neighbours(make_vectors_df(spark, vectors)), "campaign_id"
    )
    squared_norms = np.vecdot(vectors, vectors)
    hits = []
    for campaign_id, query in enumerate(vectors):
        peer_ids = [row["peer_id"] for row in neighbours[campaign_id]]
        assert len(set(peer_ids) - {campaign_id}) == len(peer_ids) == 5
        distances = np.linalg.norm(vectors[peer_ids] - query, axis=1)
        assert np.allclose(
            [row["distance"] for row in neighbours[campaign_id]], distances
        )
        fifth_nearest_id = np.argpartition(
            squared_norms - 2 * np.vecdot(vectors, query), 5
        )[5]
        hits += list(
            distances <= np.linalg.norm(vectors[fifth_nearest_id] - query) + 1e-12
        )
    assert np.mean(hits) > 0.98


@pytest.mark.parametrize("count", [0, 1, 3])
def test_nearest_neighbours_with_fewer_than_k_campaigns(spark, count):
    assert find_nearest_neighbours(
        make_vectors_df(spark, make_synthetic_curves(count))
    ).count() == count * (count - 1)


def lloyd_cost(shapes: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(shapes, 4, replace=False)
    for _ in range(100):
        sq_distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [shapes[sq_distances.argmin(axis=1) == k].mean(axis=0) for k in range(4)]
        )
    return sq_distances.min(axis=1).sum()


def test_clustering_converges_with_low_cost_and_is_deterministic(spark):
    vectors = make_synthetic_curves(300)
    shapes = vectors / vectors[:, -1:]
    vectors_df = make_vectors_df(spark, vectors)
    clusters_df = cluster_shapes(vectors_df)
    _, labels, distances = np.array(
        to_sorted_tuples(clusters_df, "campaign_id", "cluster_no", "distance")
    ).T
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    centroids = np.array(
        [shapes[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    centroid_distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert (centroid_distances.argmin(axis=1) + 1 == labels).all()
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert distances @ distances <= 1.1 * min(
        lloyd_cost(shapes, seed) for seed in range(10)
    )
    assert_same_rows(cluster_shapes(vectors_df.repartition(7)), clusters_df)


def test_fewer_distinct_shapes_than_clusters(spark):
    curve_a, curve_b = make_synthetic_curves(2)
    vectors = np.array([curve_a, curve_b, 2 * curve_a, curve_b, 0 * curve_a, -curve_b])
    assignments = to_sorted_tuples(
        cluster_shapes(make_vectors_df(spark, vectors)), "campaign_id", "cluster_no"
    )
    assert assignments == [(0, 1), (1, 2), (2, 1), (3, 2)]
    assert cluster_shapes(make_vectors_df(spark, vectors[4:])).isEmpty()


def test_every_campaign_with_sales_is_clustered(spark, awkward_dir):
    ids_with_sales = [
        key
        for key, v in load_reference_vectors(awkward_dir, "progress_total").items()
        if v[-1] > 0
    ]
    clusters_df = peers.curve_shape_clusters(spark, awkward_dir)
    assignments = dict(to_sorted_tuples(clusters_df, "campaign_id", "cluster_no"))
    assert (list(assignments), set(assignments.values())) == (
        ids_with_sales,
        {1, 2, 3, 4},
    )


def final_estimates(spark, vectors: np.ndarray, training: int) -> list[float]:
    editions = [(f"c{i}", i % 40) for i in range(5, len(vectors))]
    editions = make_df(spark, editions, "campaign string, product_id long")
    predictions_df = predict_final_sales(
        make_vectors_df(spark, vectors, training), editions, CUTOFF
    )
    return [
        estimate
        for _, estimate in to_sorted_tuples(predictions_df, "campaign_id", "est_final")
    ]


def test_final_sales_model_beats_linear_baseline_without_leakage(spark):
    vectors = make_synthetic_curves(320)
    estimates = final_estimates(spark, vectors, training=200)
    baseline = np.polynomial.Polynomial.fit(vectors[:200, 9], vectors[:200, -1], 1)
    actual = vectors[200:, -1]
    baseline_error = np.linalg.norm(baseline(vectors[200:, 9]) - actual)
    assert np.linalg.norm(estimates - actual) < 0.7 * baseline_error
    vectors[200:, 10:] = 9
    assert final_estimates(spark, vectors, training=200) == pytest.approx(
        estimates, abs=1e-12
    )


def test_final_sales_model_with_zero_or_one_training_campaign(spark):
    vectors = make_synthetic_curves(3)
    assert final_estimates(spark, vectors, training=0) == [None] * 3
    assert final_estimates(spark, vectors, training=1) == pytest.approx(
        [vectors[0, -1]] * 2
    )


def test_final_sales_model_scores_campaigns_closed_since_cutoff(spark, awkward_dir):
    vectors = load_reference_vectors(awkward_dir, "progress_total")
    expected = [
        {
            "campaign_id": key,
            "half_progress": vectors[key][9],
            "actual_final": vectors[key][-1],
        }
        for key in (104, 204, 304)
    ]
    assert_same_rows(peers.final_sales_model(spark, awkward_dir).dropna(), expected)
