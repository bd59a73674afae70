"""Run NumPy code on text inside Spark tasks, about a megabyte at a time."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salescurve.llm.words import Ragged

# Equal-length columns, keyed by name.
Columns = Mapping[str, Any]

# Intermediate arrays are tens of times larger than the text, so this keeps them near cache size.
_SLICE_BYTES = 1 << 19

# At Spark's default Arrow batch size, buffers take hundreds of megabytes per executor.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22

# Typical size of a Parquet row group.
_ROW_GROUP_BYTES = 1 << 27


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply `func` to each Arrow batch slice of `df`, producing rows with the schema `ddl`.

    Schema columns that `func` does not return are passed through from the input.
    """

    def map_slices(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices:
            yield dict(zip(batch.column_names, batch.columns)) | dict(func(batch))

    return map_partitions(df, map_slices, ddl)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply `func` to each partition of `df`, passed as an iterator of Arrow batch slices.

    Rows are never split, so a slice can exceed the target size by at most one row. If the session
    has no Arrow batch size configured, this sets it to the size of a few slices.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    schema = StructType.fromDDL(ddl).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice for batch in batches for batch_slice in _slice_batch(batch)
        ):
            arrays = [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


class BroadcastValue[T]:
    """A value of bounded size that is broadcast to each executor once.

    Unlike a plain broadcast, it supports this package's classes even if the package is not
    installed on the executors.
    """

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value: T | None = None

    @property
    def value(self) -> T:
        """The broadcast value, deserialized on first access in a task."""
        if self._value is None:
            self._value = cloudpickle.loads(self._pickled.value)
        return self._value


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan of one small file across all cores, as Spark cannot split a row group."""
    if len(df.inputFiles()) != 1:
        return df
    first_row = df.select("_metadata.file_size").first()
    if first_row is None or first_row.file_size > _ROW_GROUP_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous slices, each costing under `budget` excluding its last item."""
    bucket_ids = (np.cumsum(costs, dtype=np.int64) - costs) // budget
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(costs)]))


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_bytes = np.full(len(batch), 256)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    return (batch[row_slice] for row_slice in split_by_budget(row_bytes, _SLICE_BYTES))


def _to_arrow_array(column: Any, data_type: pa.DataType) -> pa.Array:
    if isinstance(column, np.ndarray) and column.ndim == 2:
        column = Ragged(column.ravel(), np.arange(len(column) + 1) * column.shape[1])
    if isinstance(column, Ragged):
        values = _to_arrow_array(column.values, data_type.value_type)
        return pa.ListArray.from_arrays(
            pa.array(column.bounds, pa.int32()), values, data_type
        )
    if isinstance(column, np.ndarray) and column.dtype == np.uint64:
        column = column.view(np.int64)
    return pa.array(column, data_type)
