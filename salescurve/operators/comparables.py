"""Nearest-neighbour search that matches open campaigns to finished editions of the same product.

The search is exact but avoids a cross join for products with many editions. Similar curves are
grouped into buckets (the `shelf` column), whose min/max envelopes give a lower bound on the
distance to any curve in the bucket. The envelopes are merged into a tree. Each campaign descends
greedily to an initial bucket, then searches only the branches that could contain a closer match.
Each task compares one bucket of open curves with one of finished curves and emits only the top k.
"""

from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    desc,
    floor,
    get,
    greatest,
    least,
    lit,
    rint,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zip_with,
)

from salescurve.operators.catalog import products_by_name
from salescurve.operators.large_groups import with_rank
from salescurve.operators.numpy_tasks import (
    ColumnValues,
    flat_map_cogroups,
    flat_map_groups,
)
from salescurve.session import get_shuffle_partitions
from salescurve.sources.scratch import materialize

SHELF = ["product_id", "shelf"]

# Number of intervals in the selling period. An envelope stores min and max progress for each.
_SPANS = 64

# For bucketing, curves are sorted by final progress in bins of 1 / _LEVEL_BANDS, then by mean.
_LEVEL_BANDS = 16

# Distances are rounded to 1 / _DISTANCE_STEPS for ranking; ties go to the larger campaign id.
_DISTANCE_STEPS = 1e9

# Maximum number of children per node in the envelope tree.
_FAN_OUT = 16


def find_nearest_peers(
    curves: DataFrame,
    editions: DataFrame,
    as_of: date,
    places: int = 3,
    shelf_size: int = 256,
) -> DataFrame:
    """Return up to `places` nearest peers for each campaign that closes after `as_of`.

    `distance` is the root mean square difference in base progress over the open campaign's days.
    Each day is compared with the peer's latest day at or before the same elapsed fraction.
    """
    bucketed = _bucket_curves(curves, editions, as_of, shelf_size)
    finished = bucketed.where(~col("is_open"))
    on_sale = bucketed.where("is_open").withColumnRenamed("shelf", "batch")
    levels = _build_envelope_tree(finished)

    def select_best_branch(branches: DataFrame) -> DataFrame:
        bound_window = Window.partitionBy("campaign").orderBy(
            "bound", _midpoint_distance(), *SHELF
        )
        return branches.withColumn("turn", row_number().over(bound_window)).where(
            "turn = 1"
        )

    def prune_branches(branches: DataFrame) -> DataFrame:
        return branches.where(col("reach").isNull() | (col("bound") <= col("reach")))

    initial_buckets = materialize(
        _traverse_envelope_tree(on_sale, levels, select_best_branch)
    )
    initial_matches = materialize(
        _find_nearest_in_bucket(initial_buckets, finished, places)
    )
    search_radius = when(
        count("*") == places, F.max("distance") + 2 / _DISTANCE_STEPS
    ).alias("reach")
    with_radius = on_sale.join(
        initial_matches.groupBy("campaign").agg(search_radius), "campaign"
    )
    remaining_buckets = _traverse_envelope_tree(
        with_radius, levels, prune_branches
    ).join(initial_buckets, ["campaign", *SHELF], "anti")
    distance_window = Window.partitionBy("campaign").orderBy(
        rint(col("distance") * _DISTANCE_STEPS), desc("peer_id")
    )
    return (
        initial_matches.unionByName(
            _find_nearest_in_bucket(materialize(remaining_buckets), finished, places)
        )
        .groupBy("campaign", "peer_id", "peer")
        .agg(F.min("distance").alias("distance"))
        .withColumn("place", row_number().over(distance_window))
        .where(col("place") <= places)
        .select("campaign", col("place").cast("long"), "peer", "distance")
    )


def _bucket_curves(
    curves: DataFrame, editions: DataFrame, as_of: date, shelf_size: int
) -> DataFrame:
    """Collect `elapsed` and `progress` arrays per curve and product and assign a `shelf` bucket."""
    sorted_points = sort_array(collect_list(struct("elapsed", "progress_base")))
    curve_arrays = (
        curves.dropna(subset=["elapsed", "progress_base"])
        .groupBy(
            "campaign_id", "campaign", (col("close_date") > as_of).alias("is_open")
        )
        .agg(
            sorted_points["elapsed"].alias("elapsed"),
            sorted_points["progress_base"].alias("progress"),
            floor(F.max("progress_base") * _LEVEL_BANDS).alias("level"),
            F.round(avg("progress_base"), 6).alias("mean"),
        )
        .join(products_by_name(editions), "campaign")
    )
    ranked = with_rank(
        curve_arrays, ["is_open", "product_id", "level", "mean", "campaign_id"]
    )
    return ranked.withColumn("shelf", floor(col("rank") / shelf_size))


def _build_envelope_tree(finished: DataFrame) -> list[DataFrame]:
    """Return the envelope tree's levels, top first, with node id `shelf` and its `parent` id."""

    def merge_bounds(
        column: str, merge_fn: Callable[[Column, Column], Column]
    ) -> Column:
        arrays = collect_list(column)
        return aggregate(
            arrays,
            arrays[0],
            lambda acc, arr: zip_with(acc, arr, lambda x, y: merge_fn(x, y)),
        )

    nodes = materialize(_compute_envelopes(finished))
    levels = []
    (max_nodes,) = nodes.groupBy("product_id").count().agg(F.max("count")).first()
    while (max_nodes or 0) > _FAN_OUT:
        levels.append(nodes.withColumn("parent", floor(col("shelf") / _FAN_OUT)))
        by_parent = levels[-1].groupBy("product_id", col("parent").alias("shelf"))
        low = merge_bounds("low", least)
        high = merge_bounds("high", greatest)
        nodes = materialize(by_parent.agg(low.alias("low"), high.alias("high")))
        max_nodes = max_nodes // _FAN_OUT + 1
    return [nodes.withColumn("parent", lit(0)), *reversed(levels)]


def _traverse_envelope_tree(
    campaigns: DataFrame,
    levels: list[DataFrame],
    branch_filter: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return a row per open campaign and bucket reached, applying `branch_filter` at each level.

    The join key includes `batch` so that no single node becomes a hot key.
    """
    join_keys = ["product_id", "batch", "parent"]
    frontier = campaigns.withColumn("shelf", lit(0))
    for level in levels:
        parents = frontier.select(*campaigns.columns, col("shelf").alias("parent"))
        parents = parents if level is levels[0] else materialize(parents)
        children = (
            parents.select(*join_keys).distinct().join(level, ["product_id", "parent"])
        )
        repartitioned = parents.repartition(
            get_shuffle_partitions(campaigns.sparkSession), *join_keys
        )
        frontier = branch_filter(
            repartitioned.join(children, join_keys).withColumn(
                "bound", _distance_lower_bound()
            )
        )
    return frontier.select(*campaigns.columns, "shelf")


def _compute_envelopes(finished: DataFrame) -> DataFrame:
    """Compute each bucket's minimum (`low`) and maximum (`high`) progress per interval."""
    edges = np.arange(_SPANS + 1) / _SPANS

    def compute_envelope(bucket: ColumnValues) -> ColumnValues:
        curves = list(zip(bucket["elapsed"], bucket["progress"]))
        edge_progress = np.array([_progress_at(edges, *curve) for curve in curves])
        low = edge_progress.min(axis=0)
        high = edge_progress.max(axis=0)
        interval_indices = (np.concatenate(bucket["elapsed"]) * _SPANS).astype(int)
        np.minimum.at(low, interval_indices, np.concatenate(bucket["progress"]))
        np.maximum.at(high, interval_indices, np.concatenate(bucket["progress"]))
        return {name: bucket[name][0] for name in SHELF} | {
            "low": [low],
            "high": [high],
        }

    buckets = finished.select(*SHELF, "elapsed", "progress").groupBy(*SHELF)
    schema = "product_id long, shelf long, low array<double>, high array<double>"
    return flat_map_groups(buckets, compute_envelope, schema)


def _distance_lower_bound() -> Column:
    """Return an open curve's distance to an envelope, a lower bound for all curves inside it."""
    return _rms_distance(
        lambda progress, low, high: greatest(low - progress, progress - high, lit(0.0))
    )


def _midpoint_distance() -> Column:
    """Return the distance to an envelope's midpoint, to break ties between enclosing envelopes."""
    return _rms_distance(lambda progress, low, high: progress - (low + high) / 2)


def _rms_distance(diff_fn: Callable[[Column, Column, Column], Column]) -> Column:
    def squared_diff(elapsed: Column, progress: Column) -> Column:
        interval_index = (elapsed * _SPANS).cast("int")
        return (
            diff_fn(progress, get("low", interval_index), get("high", interval_index))
            ** 2
        )

    squared_diffs = zip_with("elapsed", "progress", squared_diff)
    return sqrt(
        aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x) / size("elapsed")
    )


def _find_nearest_in_bucket(
    open_curves: DataFrame, finished: DataFrame, places: int
) -> DataFrame:
    """Return up to `places` nearest finished curves for each (open curve, bucket) pair."""
    group_keys = [*SHELF, "batch"]

    def find_top_k(query_batch: ColumnValues, bucket: ColumnValues) -> ColumnValues:
        lengths = np.array([len(curve) for curve in query_batch["elapsed"]])
        elapsed = np.concatenate(query_batch["elapsed"])
        progress = np.concatenate(query_batch["progress"])
        sums_of_squares = [
            np.add.reduceat(
                (_progress_at(elapsed, *curve) - progress) ** 2,
                lengths.cumsum() - lengths,
            )
            for curve in zip(bucket["peer_elapsed"], bucket["peer_progress"])
        ]
        distances = np.sqrt(np.array(sums_of_squares) / lengths).T
        tie_break = np.broadcast_to(~bucket["peer_id"], distances.shape)
        top_indices = np.lexsort((tie_break, np.rint(distances * _DISTANCE_STEPS)))[
            :, :places
        ]
        return {
            "campaign": query_batch["campaign"].repeat(top_indices.shape[1]),
            "peer_id": bucket["peer_id"][top_indices].ravel(),
            "peer": bucket["peer"][top_indices].ravel(),
            "distance": np.take_along_axis(distances, top_indices, axis=1).ravel(),
        }

    queries = open_curves.select(*group_keys, "campaign", "elapsed", "progress")
    candidates = (
        finished.join(queries.select(*group_keys).distinct(), SHELF)
        .select(*group_keys, "campaign_id", "campaign", "elapsed", "progress")
        .toDF(*group_keys, "peer_id", "peer", "peer_elapsed", "peer_progress")
    )
    schema = "campaign string, peer_id long, peer string, distance double"
    return flat_map_cogroups(
        queries.groupBy(*group_keys).cogroup(candidates.groupBy(*group_keys)),
        find_top_k,
        schema,
    )


def _progress_at(
    fractions: np.ndarray, elapsed: np.ndarray, progress: np.ndarray
) -> np.ndarray:
    """Look up progress as of each elapsed fraction. Day-count ratios compare exactly as doubles."""
    return progress[np.searchsorted(elapsed, fractions, side="right") - 1]
