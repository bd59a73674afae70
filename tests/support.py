"""Helpers for building small tables and comparing results."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salescurve.sources.schemas import INPUT_SCHEMAS

Record = dict[str, Any]


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r)) for r in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file to each named input table under `folder`."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(rows, INPUT_SCHEMAS[name]),
            table_dir / f"{file_index}.parquet",
        )
    return str(folder)


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query over views of the input tables in `folder`."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in INPUT_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return connection.sql(query).to_arrow_table()


def to_records(rows: DataFrame | pa.Table | Iterable[Record]) -> list[Record]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in to_records(selected_df)), key=_sort_key
    )


def group_records(
    rows: DataFrame | pa.Table | Iterable[Record], key: str
) -> dict[Any, list[Record]]:
    groups = defaultdict(list)
    for row in to_records(rows):
        groups[row[key]].append(row)
    return dict(groups)


def assert_same_rows(actual: Any, expected: Any, tolerance: float = 1e-8) -> None:
    """Assert rows match on the expected columns, in any order, with a tolerance for doubles."""
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = list(expected[0]) if expected else []
    actual_sorted, expected_sorted = (
        sorted(([row[column] for column in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for left, right in zip(actual_sorted, expected_sorted):
        assert _is_close(
            left, right, tolerance
        ), f"{columns}: {left} instead of {right}"


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    """Assert column names, column types and rows match the result of a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(folder, query)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at(owner: type, method: str, call: int) -> Iterator[None]:
    """Patch a method to raise `SimulatedJobFailure` instead of running the given call (1-based)."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) == call:
            raise SimulatedJobFailure
        return original(*args, **kwargs)

    with patch.object(owner, method, fail_on_nth_call):
        yield


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_key(row: Sequence) -> list:
    """Sort by non-float scalars first, so that rounding errors cannot pair the wrong rows."""
    exact_key = [
        (0, v) if v is not None and not isinstance(v, float | list) else (1, 0)
        for v in row
    ]
    return exact_key + [
        (0, round(v, 6)) if isinstance(v, float) else (1, 0) for v in row
    ]


def _is_close(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
