"""Tests for KeyedTable upserts and deletes, including recovery from mid-write failures."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor

from salescurve.sources.folders import Folder
from salescurve.sources.keyed_table import KeyedTable
from salescurve.sources.schemas import LONG, STRING, build_schema
from tests.support import SimulatedJobFailure, make_df, stop_at, to_sorted_tuples

SCHEMA = build_schema(key=LONG, value=STRING)
INITIAL_ROWS = [(1, "a"), (2, "b"), (15, "c"), (None, "d")]


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(spark, str(tmp_path), SCHEMA, floor(col("key") / 10))
    assert to_sorted_tuples(table.read()) == []
    table.upsert(make_df(spark, INITIAL_ROWS, SCHEMA), ["key"])
    return table


def test_upsert_matches_null_keys_and_leaves_other_partitions_untouched(spark, table):
    original_files = set(Path(table.folder, "rows", "part=1").iterdir())
    for _ in range(2):
        table.upsert(
            make_df(spark, [(2, "B"), (3, "new"), (None, "D")], SCHEMA), ["key"]
        )
    assert to_sorted_tuples(table.read()) == [
        (1, "a"),
        (2, "B"),
        (3, "new"),
        (15, "c"),
        (None, "D"),
    ]
    assert set(Path(table.folder, "rows", "part=1").iterdir()) == original_files


def test_deletes_last_row_of_partition(spark, table):
    table.replace(make_df(spark, [(15,), (2,)], "key long"), make_df(spark, [], SCHEMA))
    raw_df = spark.read.parquet(f"{table.folder}/rows")
    assert (
        to_sorted_tuples(table.read())
        == to_sorted_tuples(raw_df, "key", "value")
        == [(1, "a"), (None, "d")]
    )


def test_failure_before_commit_leaves_table_unchanged(spark, table):
    with stop_at(Folder, "write_text", call=1), pytest.raises(SimulatedJobFailure):
        table.upsert(make_df(spark, [(2, "B")], SCHEMA), ["key"])
    assert to_sorted_tuples(table.read()) == INITIAL_ROWS


def test_failure_during_publish_loses_no_data(spark, table):
    with stop_at(Folder, "write_text", call=2), pytest.raises(SimulatedJobFailure):
        table.upsert(make_df(spark, [(2, "B")], SCHEMA), ["key"])
    # Simulate the worst case: the old partition is deleted but its replacement is not yet written.
    make_df(spark, [], SCHEMA).write.parquet(
        f"{table.folder}/rows/part=0", mode="overwrite"
    )
    assert to_sorted_tuples(table.read()) == [
        (1, "a"),
        (2, "B"),
        (15, "c"),
        (None, "d"),
    ]
    table.upsert(make_df(spark, [(15, "C")], SCHEMA), ["key"])
    assert to_sorted_tuples(table.read()) == [
        (1, "a"),
        (2, "B"),
        (15, "C"),
        (None, "d"),
    ]
