"""Running a NumPy function on each of many rows or groups of bounded size, through Arrow."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A row's values or a group's columns by name, with lists as arrays.
# In a result, a scalar fills its column and NaN stands for null.
ColumnValues = dict[str, Any]

# Rows are unpacked and their results sent back this many at a time. Each batch has a fixed cost,
# but unpacked texts are Python objects of several times their size.
_RESULTS_PER_BATCH = 16


def flat_map_rows(
    rows: DataFrame, function: Callable[[ColumnValues], ColumnValues], ddl: str
) -> DataFrame:
    """The rows that `function` makes of each row, under the schema that `ddl` spells."""
    schema, fields = _parse_schemas(ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _RESULTS_PER_BATCH):
                columns = _to_numpy_columns(batch.slice(start, _RESULTS_PER_BATCH))
                results = (
                    function(dict(zip(columns, row))) for row in zip(*columns.values())
                )
                tables = [_table(result, fields) for result in results]
                yield from pa.concat_tables(tables).combine_chunks().to_batches()

    return rows.mapInArrow(apply, schema)


def flat_map_groups(
    groups: GroupedData, function: Callable[[ColumnValues], ColumnValues], ddl: str
) -> DataFrame:
    """The rows that `function` makes of each group."""
    schema, fields = _parse_schemas(ddl)

    def apply(rows: pa.Table) -> pa.Table:
        return _table(function(_to_numpy_columns(rows)), fields)

    return groups.applyInArrow(apply, schema)


def flat_map_cogroups(
    groups: PandasCogroupedOps,
    function: Callable[[ColumnValues, ColumnValues], ColumnValues],
    ddl: str,
) -> DataFrame:
    """The rows that `function` makes of each two matching groups."""
    schema, fields = _parse_schemas(ddl)

    def apply(left: pa.Table, right: pa.Table) -> pa.Table:
        return _table(
            function(_to_numpy_columns(left), _to_numpy_columns(right)), fields
        )

    return groups.applyInArrow(apply, schema)


def sort_group_by(columns: ColumnValues, name: str) -> ColumnValues:
    """A group in the order of one column, so that sums do not depend on the order of arrival."""
    order = np.argsort(columns[name], kind="stable")
    return {key: values[order] for key, values in columns.items()}


def _parse_schemas(ddl: str) -> tuple[StructType, pa.Schema]:
    schema = StructType.fromDDL(ddl).toNullable()
    return schema, to_arrow_schema(schema)


def _to_numpy_columns(rows: pa.Table | pa.RecordBatch) -> ColumnValues:
    return {
        name: rows[name].to_numpy(zero_copy_only=False) for name in rows.column_names
    }


def _table(columns: ColumnValues, fields: pa.Schema) -> pa.Table:
    values = [columns[name] for name in fields.names]
    length = next((len(column) for column in values if not np.isscalar(column)), 1)
    arrays = [
        (
            pa.repeat(pa.scalar(column, kind, from_pandas=True), length)
            if np.isscalar(column)
            else pa.array(column, kind, from_pandas=True)
        )
        for column, kind in zip(values, fields.types)
    ]
    return pa.table(arrays, schema=fields)
