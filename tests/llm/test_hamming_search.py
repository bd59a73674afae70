"""Tests for Hamming nearest-neighbor search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from salescurve.llm import queries
from salescurve.llm.hamming_search import (
    MultiIndex,
    find_nearest_codes,
    binary_quantize,
)
from tests.support import to_sorted_tuples


def brute_force_top_k(
    query_items: list[tuple], items: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query_code in query_items:
        nearest = sorted(
            ((query_code ^ code).bit_count(), item_id) for item_id, code in items
        )[:k]
        results += [
            (query_id, rank, item_id, distance)
            for rank, (distance, item_id) in enumerate(nearest, 1)
        ]
    return sorted(results)


def make_codes_df(spark, rows):
    return spark.createDataFrame(rows, "id long, code array<long>").withColumn(
        "shard", lit("x")
    )


@pytest.mark.parametrize(("rows", "words"), [(3, 1), (300, 2), (9000, 1), (7000, 2)])
def test_index_is_exact_with_a_third_of_rows_in_one_cluster(rows, words):
    rng = np.random.default_rng(rows)
    codes = rng.integers(0, 2**64, (rows, words), np.uint64)
    codes[::3] = codes[0] ^ rng.integers(0, 16, codes[::3].shape, np.uint64)
    query_codes = np.concatenate([codes[:20], ~codes[:2]])
    _, neighbor_indices, distances = MultiIndex(codes).nearest(query_codes, 7)
    exact_distances = np.bitwise_count(query_codes[:, None] ^ codes).sum(axis=2)
    assert (
        neighbor_indices.tolist()
        == exact_distances.argsort(kind="stable")[:, :7].ravel().tolist()
    )
    assert distances.tolist() == np.sort(exact_distances)[:, :7].ravel().tolist()


def test_generated_embeddings_have_full_recall(spark, sample_dir):
    vectors = to_sorted_tuples(
        queries.table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    items = [
        (vec_id, sum((x > 0) << i for i, x in enumerate(vector)))
        for vec_id, vector in vectors
    ]
    expected = brute_force_top_k(
        [item for item in items if item[0] % 50 == 0], items, 10
    )
    assert to_sorted_tuples(queries.nearest_embeddings(spark, sample_dir)) == expected


def test_handles_ties_and_edge_case_rows_across_tiles(spark):
    items = [(item_id, item_id % 7) for item_id in range(-20, 60)] + [(70, 1 | 3 << 64)]
    rows = [(item_id, [code]) for item_id, code in items[:-1]] * 2 + [(70, [1, 3])]
    codes_df = make_codes_df(spark, [*rows, (None, [0]), (71, None), (72, [])])
    neighbors_df = find_nearest_codes(
        codes_df, codes_df, k=15, shard_rows=9, block_queries=20
    )
    assert to_sorted_tuples(neighbors_df) == brute_force_top_k(items, items, 15)


def test_handles_fewer_than_k_items_and_empty_input(spark):
    single_row_df = make_codes_df(spark, [(1, [5])])
    empty_df = make_codes_df(spark, [])
    assert to_sorted_tuples(find_nearest_codes(single_row_df, single_row_df)) == [
        (1, 1, 1, 0)
    ]
    assert (
        to_sorted_tuples(find_nearest_codes(single_row_df, empty_df))
        == to_sorted_tuples(find_nearest_codes(empty_df, single_row_df))
        == []
    )


def test_binary_quantize_sets_bits_for_positive_values(spark):
    vectors = [None, [], [1.0, None, float("nan"), -1.0, 0.0, 2.0], [1.0] * 65]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors)), "id long, vector array<float>"
    )
    actual = to_sorted_tuples(vectors_df.select("id", binary_quantize(col("vector"))))
    assert [code for _, code in actual] == [None, None, [33], [-1, 1]]
