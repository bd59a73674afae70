"""Exact k-nearest-neighbour search over binary codes using incremental multi-index hashing.

Implements Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index
Hashing" (2014). Each code is split into m segments, with one hash table per segment. Once every
table has been probed to radius r - 1 and the first j to radius r, any unseen code differs in at
least m * r + j bits, so a query can stop when its k-th neighbour is closer than that bound.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    count,
    explode,
    isnan,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from salescurve.llm.tasks import split_by_budget
from salescurve.llm.words import concat_ranges
from salescurve.sources.scratch import materialize

# Number of probes or candidates held in memory per batch.
_WORKING_SET_SIZE = 1 << 18

_NOT_FOUND = np.iinfo(np.int64).max


def binary_quantize(vector: Column) -> Column:
    """Quantize a vector to one bit per coordinate (set if positive), packed into 64-bit words.

    The Hamming distance between two codes estimates the angle between centred vectors. A null or
    NaN coordinate maps to a zero bit, and a null or empty vector maps to a null code.
    """

    def pack_word(start: Column) -> Column:
        def encode_bit(value: Column, position: Column) -> Column:
            is_set = when((value > 0) & ~isnan(value), 1).otherwise(0).cast("long")
            return call_function("shiftleft", is_set, position)

        bits = transform(F.slice(vector, start, 64), encode_bit)
        return aggregate(bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit))

    starts = sequence(lit(1), size(vector), lit(64))
    return when(size(vector) > 0, transform(starts, pack_word))


def find_nearest_codes(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    shard_rows: int = 1_000_000,
    block_queries: int = 100_000,
) -> DataFrame:
    """Return the `k` nearest items to each query by Hamming distance.

    Both inputs have `id` and `code`, an array of 64-bit words. The output has `query_id`, `rank`
    (1-based), `neighbour_id` and `distance`. Ties are broken by the smaller id, and a query that is
    also an item matches itself. Shorter codes are zero-padded. Rows without an id or a code are
    dropped, and duplicate ids keep their smallest code.

    Items are hash-partitioned into shards of about `shard_rows` rows and queries into blocks of
    about `block_queries`. Each task indexes one shard for one block, so memory stays bounded
    regardless of duplicate codes. The per-shard top-k results are then merged.
    """
    queries, items = materialize(_deduplicate_by_id(queries)), materialize(
        _deduplicate_by_id(items)
    )
    (n_queries, query_words), (n_items, item_words) = (
        df.agg(count("*"), F.max(size("code"))).first() for df in (queries, items)
    )
    n_words = max(query_words or 1, item_words or 1)
    min_partitions = math.ceil(
        math.sqrt(queries.sparkSession.sparkContext.defaultParallelism)
    )
    n_shards = max(min_partitions, math.ceil(n_items / shard_rows))
    n_blocks = max(min_partitions, math.ceil(n_queries / block_queries))

    def assign_tiles(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(
            partition_col, pmod(xxhash64("id"), lit(n_partitions)).cast("int")
        )
        return df.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )

    def search_tile(query_block: pa.Table, item_shard: pa.Table) -> pa.Table:
        item_shard = item_shard.sort_by("id")
        query_idx, row_idx, distances = MultiIndex(_codes(item_shard, n_words)).nearest(
            _codes(query_block, n_words), k
        )
        columns = [
            query_block["id"].take(query_idx),
            item_shard["id"].take(row_idx),
            distances.astype(np.int32),
        ]
        return pa.table(columns, ["query_id", "neighbour_id", "distance"])

    grouped_queries = assign_tiles(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    grouped_items = assign_tiles(items, "shard", n_shards, "block", n_blocks).groupBy(
        "shard", "block"
    )
    candidates = grouped_queries.cogroup(grouped_items).applyInArrow(
        search_tile, "query_id long, neighbour_id long, distance int"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), "neighbour_id", "distance"
    )
    return ranked.where(col("rank") <= k)


class MultiIndex:
    """Index of one shard's distinct codes, with a direct-address table per segment."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes, row_to_code, self._copies = np.unique(
            codes, axis=0, return_inverse=True, return_counts=True
        )
        self._rows = np.argsort(row_to_code.ravel(), kind="stable")
        self._first_rows = np.cumsum(self._copies) - self._copies
        # Probing is cheapest when a table has about as many slots as codes.
        self._segment = np.uint16 if len(self._codes) >= 4096 else np.uint8
        slots = np.arange(np.iinfo(self._segment).max + 1)
        popcounts = np.bitwise_count(slots)
        self._flips = [
            slots[popcounts == radius] for radius in range(popcounts.max() + 1)
        ]
        self._tables = []
        for values in self._codes.view(self._segment).T:
            sizes = np.bincount(values, minlength=len(slots))
            self._tables.append((np.argsort(values), np.cumsum(sizes) - sizes, sizes))

    def nearest(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row indices and distances for each query's `k` nearest rows.

        Ties are broken by the lower row index.
        """
        k = min(k, len(self._rows))
        top_k = np.full((len(queries), k), _NOT_FOUND)
        active_idx = np.arange(len(queries) if k else 0)
        search_radius = 0
        while len(active_idx):
            radius, table_idx = divmod(search_radius, len(self._tables))
            for query_idx, code_idx in self._probe(
                queries, active_idx, table_idx, radius
            ):
                distances = np.bitwise_count(
                    queries[query_idx] ^ self._codes[code_idx]
                ).sum(1, np.int64)
                candidates = np.flatnonzero(distances <= top_k[query_idx, -1] >> 32)
                # Deduplicate across tables: a code is first seen in its closest segment's table.
                segment_diffs = (
                    queries[query_idx[candidates]] ^ self._codes[code_idx[candidates]]
                ).view(self._segment)
                unseen = candidates[
                    np.bitwise_count(segment_diffs).argmin(axis=1) == table_idx
                ]
                self._admit(
                    top_k, query_idx[unseen], code_idx[unseen], distances[unseen]
                )
            active_idx = active_idx[top_k[active_idx, -1] >> 32 > search_radius]
            search_radius += 1
        return (
            np.repeat(np.arange(len(queries)), k),
            top_k.ravel() & 0xFFFFFFFF,
            top_k.ravel() >> 32,
        )

    def _probe(
        self, queries: np.ndarray, active_idx: np.ndarray, table_idx: int, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and code indices whose segments in one table differ by exactly `radius` bits."""
        order, starts, sizes = self._tables[table_idx]
        flip_masks = self._flips[radius]
        for query_batch in split_by_budget(
            np.full(len(active_idx), len(flip_masks)), _WORKING_SET_SIZE
        ):
            slots = (
                queries.view(self._segment)[active_idx[query_batch], table_idx, None]
                ^ flip_masks
            ).ravel()
            occupied = np.flatnonzero(sizes[slots])
            query_idx = active_idx[query_batch][occupied // len(flip_masks)]
            slots = slots[occupied]
            for slot_batch in split_by_budget(sizes[slots], _WORKING_SET_SIZE):
                counts = sizes[slots[slot_batch]]
                yield np.repeat(query_idx[slot_batch], counts), order[
                    concat_ranges(starts[slots[slot_batch]], counts)
                ]

    def _admit(
        self,
        top_k: np.ndarray,
        query_idx: np.ndarray,
        code_idx: np.ndarray,
        distances: np.ndarray,
    ) -> None:
        """Merge each code's first k rows into `top_k`, whose entries are `distance << 32 | row`."""
        k = top_k.shape[1]
        row_counts = np.minimum(self._copies[code_idx], k)
        updated_idx = np.unique(query_idx)
        row_idx = self._rows[concat_ranges(self._first_rows[code_idx], row_counts)]
        entries = np.append(
            np.repeat(distances, row_counts) << 32 | row_idx, top_k[updated_idx]
        )
        entry_query_idx = np.append(
            np.repeat(query_idx, row_counts), np.repeat(updated_idx, k)
        )
        order = np.lexsort((entries, entry_query_idx))
        top_k[updated_idx] = entries[
            order[
                entry_query_idx[order].searchsorted(updated_idx)[:, None] + np.arange(k)
            ]
        ]


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    valid_rows = df.where(col("id").isNotNull() & (size("code") > 0))
    return valid_rows.groupBy(col("id").cast("long").alias("id")).agg(
        F.min(col("code").cast("array<long>")).alias("code")
    )


def _codes(table: pa.Table, n_words: int) -> np.ndarray:
    padded = pc.list_slice(
        table["code"].combine_chunks(), 0, n_words, return_fixed_size_list=True
    )
    return padded.flatten().fill_null(0).to_numpy().view(np.uint64).reshape(-1, n_words)
