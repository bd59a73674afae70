"""Helpers for grouping, joining and ranking large DataFrames with potentially skewed keys."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from salescurve.sources.scratch import materialize

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33

# Maximum number of keys to broadcast, about 50 MB as a hash table.
MAX_BROADCAST_KEYS = 1_000_000

# Spark sizes tasks by compressed bytes. A sales row is tiny on disk, but takes hundreds of bytes
# when sorted or grouped.
ROWS_PER_TASK = 1_000_000

# Hash buckets per task for skew detection, enough that few other keys collide with a hot key.
_BUCKETS_PER_TASK = 64


def estimate_num_partitions(*tables: DataFrame) -> int:
    """Estimate the partitions needed at `ROWS_PER_TASK` rows each; streams count as empty."""
    min_partitions = math.ceil(
        sum(df.count() for df in tables if not df.isStreaming) / ROWS_PER_TASK
    )
    return (
        max(min_partitions, tables[0].sparkSession.sparkContext.defaultParallelism)
        if min_partitions > 1
        else 1
    )


def spread(rows: DataFrame, num_partitions: int, *key: str) -> DataFrame:
    """Repartition ahead of an aggregation or join; a no-op if `num_partitions` is 1."""
    return rows.repartition(num_partitions, *key) if num_partitions > 1 else rows


def repartition_by_key(rows: DataFrame, num_partitions: int, *key: str) -> DataFrame:
    """Like `spread`, but always shuffle, so steps whose keys include `key` share a partitioning."""
    return (
        spread(rows, num_partitions, *key)
        if num_partitions > 1
        else rows.repartition(*key)
    )


def is_skewed_key(rows: DataFrame, num_partitions: int, *key: str) -> Column:
    """Return a predicate matching all keys with over `ROWS_PER_TASK` rows.

    Hash collisions may cause a few false positives. Only the ids of oversized buckets are collected
    to the driver, and their count is bounded by `estimate_num_partitions`.
    """
    bucket = pmod(xxhash64(*key), num_partitions * _BUCKETS_PER_TASK)
    skewed_buckets = rows.groupBy(bucket).count().where(col("count") > ROWS_PER_TASK)
    bucket_ids = [bucket_id for bucket_id, _ in skewed_buckets.collect()]
    return bucket.isin(bucket_ids) if bucket_ids else lit(False)


def prefilter_by_keys(
    keys: DataFrame, *tables: DataFrame, limit: int = MAX_BROADCAST_KEYS
) -> list[DataFrame]:
    """Filter each table to `keys` with a broadcast semi join, avoiding a shuffle.

    With more than `limit` keys nothing is filtered, so callers must still join after aggregating.
    """
    if keys.count() > limit:
        return list(tables)
    return [df.join(broadcast(keys), keys.columns, "semi") for df in tables]


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it, on its grouping key, to potentially skewed data.

    Reusing the aggregate's partitioning would pin each key to one task: Spark only splits a skewed
    key when both join inputs are plain shuffles. An extra shuffle re-enables that, and lets Spark
    see whether the result is small enough to broadcast.
    """
    return aggregated.hint("rebalance")


def with_rank(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a zero-based global `rank`, sorted by the `order` columns, which must form a unique key.

    Rows are evenly range-partitioned. Only each partition's row count is collected to the driver.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("range_no", spark_partition_id())
        .withColumn("rank", monotonically_increasing_id() % (1 << _ROW_BITS))
    )
    row_counts = dict(partitioned.groupBy("range_no").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    offset = get(lit(list(offsets)), col("range_no"))
    return partitioned.withColumn("rank", offset + col("rank")).drop("range_no")
