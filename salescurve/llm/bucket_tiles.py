"""Generate cross-component candidate pairs within hash buckets, using fixed-size tiles."""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from salescurve.llm.sketches import SimilarityConfig, fold_bitmap, parity_word_count
from salescurve.llm.tables import Workspace, broadcast_if_small
from salescurve.llm.tasks import Columns, map_partitions

_TILE_KEYS = ["bucket", "row_block", "column_block"]


class _BucketMember(NamedTuple):
    block: int
    doc_id: int
    component: int
    n_shingles: int
    parity: np.ndarray


def find_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that contain more than one component.

    `largest` is the bucket's largest component, `others` counts the members in that component,
    and `askers` counts the members outside it.
    """
    component_counts = members.groupBy("bucket", "component").count()
    buckets = component_counts.groupBy("bucket").agg(
        max_by("component", "count").alias("largest"),
        (F.sum("count") - F.max("count")).alias("askers"),
        F.max("count").alias("others"),
    )
    return buckets.where(col("askers") > 0)


def estimate_comparisons(mixed_buckets: DataFrame) -> float:
    """Estimate the bitmap comparisons needed to search the output of `find_mixed_buckets`."""
    n_queries = col("askers").cast("double")
    return (
        mixed_buckets.agg(F.sum(n_queries * (n_queries / 2 + col("others")))).first()[0]
        or 0.0
    )


def select_initial_search_members(
    members: DataFrame, mixed_buckets: DataFrame
) -> DataFrame:
    """Return the members of `mixed_buckets` for the first search round.

    Members outside their bucket's largest component are flagged as queries (`asking`).
    """
    is_query = col("component") != col("largest")
    return members.join(broadcast_if_small(mixed_buckets), "bucket").withColumn(
        "asking", is_query
    )


def select_next_search_members(
    members: DataFrame, pending_docs: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return `pending_docs` flagged as queries (`asking`), plus members they could still match."""
    query_flags = pending_docs.select("doc_id", lit(True).alias("asking"))
    flagged = workspace.store(
        members.join(broadcast_if_small(query_flags), "doc_id", "left").fillna(False)
    )
    is_query = col("asking")
    component = col("component")
    min_component, max_component = (
        agg_fn(when(is_query, component)) for agg_fn in (F.min, F.max)
    )
    buckets = flagged.groupBy("bucket").agg(
        count_if(is_query).alias("askers"),
        count_if(~is_query).alias("others"),
        when(min_component == max_component, min_component).alias("common"),
    )
    active_members = flagged.join(
        broadcast_if_small(workspace.store(buckets.where(col("askers") > 0))), "bucket"
    )
    return active_members.where(is_query | ~component.eqNullSafe(col("common")))


def open_pairs(
    search_members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    quota: int,
    block_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the top `quota` unverified candidates per query as `doc_id`, `partner` and `rank`.

    A candidate shares a bucket with the query document, belongs to another component and passes
    the filter on the `parity` bitmaps in `shingle_sets`, which has no false negatives. A candidate
    list shorter than `quota` is complete.

    Non-query members are never compared with each other, so a large duplicate cluster costs
    its size times the number of queries in its bucket, distributed across many tasks.
    """
    query_blocks, other_blocks = (
        ceil(col(name) / block_rows) for name in ("askers", "others")
    )
    is_query = col("asking")
    block = col("block")
    salt = xxhash64("doc_id", "bucket")
    salted_members = search_members.join(shingle_sets, "doc_id").withColumn(
        "block",
        when(is_query, pmod(salt, query_blocks)).otherwise(
            query_blocks + pmod(salt, other_blocks)
        ),
    )
    paired_blocks = sequence(
        lit(0), when(is_query, query_blocks + other_blocks).otherwise(query_blocks) - 1
    )
    tiles = salted_members.withColumn("met", explode(paired_blocks)).select(
        "bucket",
        least(block, "met").alias("row_block"),
        greatest(block, "met").alias("column_block"),
        *_BucketMember._fields,
    )
    pairs = map_partitions(
        tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS),
        partial(_scan_tiles, similarity=similarity, quota=quota),
        "doc_id long, partner long, gap long",
    )
    rank_window = Window.partitionBy("doc_id").orderBy("gap", "partner")
    unique_pairs = pairs.groupBy("doc_id", "partner").agg(F.min("gap").alias("gap"))
    ranked = unique_pairs.select(
        "doc_id", "partner", row_number().over(rank_window).alias("rank")
    )
    return workspace.store(ranked.where(col("rank") <= quota))


def _scan_tiles(
    slices: Iterator[pa.RecordBatch], similarity: SimilarityConfig, quota: int
) -> Iterator[Columns]:
    rows = (
        row
        for batch in slices
        for row in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )
    )
    for (_, row_block, column_block), tile in groupby(rows, itemgetter(0, 1, 2)):
        members = [_BucketMember(*row[len(_TILE_KEYS) :]) for row in tile]
        row_members = [member for member in members if member.block == row_block]
        column_members = [member for member in members if member.block == column_block]
        if pairs := list(
            _find_tile_pairs(row_members, column_members, similarity, quota)
        ):
            yield dict(zip(("doc_id", "partner", "gap"), zip(*pairs)))


def _find_tile_pairs(
    row_members: list[_BucketMember],
    column_members: list[_BucketMember],
    similarity: SimilarityConfig,
    quota: int,
) -> Iterator[tuple[int, int, int]]:
    def min_candidate_bitmap_words(member: _BucketMember) -> int:
        return parity_word_count(int(member.n_shingles) * similarity.percent // 100)

    row_members = sorted(row_members, key=min_candidate_bitmap_words)
    for n_words, group in groupby(row_members, min_candidate_bitmap_words):
        candidates = [
            candidate
            for candidate in column_members
            if len(candidate.parity) >= n_words
        ]
        if not candidates:
            continue
        blocks, ids, components, sizes = np.array(
            [candidate[:-1] for candidate in candidates]
        ).T
        bitmaps = np.array(
            [fold_bitmap(candidate.parity, n_words) for candidate in candidates]
        )
        for member in group:
            hamming = np.bitwise_count(
                bitmaps ^ fold_bitmap(member.parity, n_words)
            ).sum(1, dtype=np.int64)
            min_distances = np.maximum(hamming, abs(sizes - member.n_shingles))
            eligible = np.flatnonzero(
                similarity.holds(sizes + member.n_shingles, min_distances)
                & (components != member.component)
                & ((blocks != member.block) | (ids < member.doc_id))
            )
            for idx in eligible[
                np.lexsort((ids[eligible], min_distances[eligible]))[:quota]
            ]:
                yield member.doc_id, ids[idx], min_distances[idx]
