"""Tests that incremental updates produce the same tables as a full rebuild."""

from datetime import date, datetime
from pathlib import Path

import pytest

from salescurve.plans import curves_sql, extracts_sql, incremental, sales_sql
from salescurve.sources.keyed_table import KeyedTable
from tests import awkward, brute_force
from tests.brute_force import SMALL_SEARCH, only
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    run_sql,
    stop_at,
    to_sorted_tuples,
    write_tables,
)


def test_refresh_replaces_recent_days_and_deletes_cancelled_sales(spark, tmp_path):
    purchases = awkward.tables()["purchases"]
    early_purchases = [
        row for row in purchases if row[8] is None or row[8] < datetime(2025, 2, 8)
    ]
    cancelled = (0, 1, 1, "Cancelled", 1, None, None, None, datetime(2025, 6, 1), "EPE")
    before_dir = write_tables(
        tmp_path / "before", purchases=[*early_purchases, cancelled]
    )
    after_dir = write_tables(tmp_path / "after", purchases=purchases)

    incremental.refresh_digital_extract(spark, before_dir, tmp_path, load_no=1)
    january_partition = Path(tmp_path, "digital_days", "rows", "part=2025-01-01")
    original_files = set(january_partition.iterdir())
    for _ in range(2):
        df = incremental.refresh_digital_extract(
            spark, after_dir, tmp_path, 2, date(2025, 2, 5)
        )

    load_no_expr = "if(sale_date >= DATE '2025-02-05', 2, 1)::BIGINT AS load_no"
    expected_sql = (
        f"SELECT *, {load_no_expr} FROM ({extracts_sql.DIGITAL_SALES_EXTRACT})"
    )
    assert_matches_sql(df, after_dir, expected_sql)
    assert set(january_partition.iterdir()) == original_files


def test_merged_deliveries_match_full_curve_rebuild(spark, awkward_dir, tmp_path):
    tables = awkward.tables()
    physical = tables["physical_feed"]
    digital = tables["digital_feed"]
    feeds = {1: (physical[40:], digital), 2: (physical[:40], [])}
    sources = {
        delivery_no: write_tables(
            tmp_path / str(delivery_no),
            campaigns=tables["campaigns"],
            physical_feed=physical_lines,
            digital_feed=digital_lines,
        )
        for delivery_no, (physical_lines, digital_lines) in feeds.items()
    }

    def merge_delivery(delivery_no: int):
        return incremental.merge_feed_delivery(
            spark, sources[delivery_no], tmp_path, delivery_no
        )

    merge_delivery(1)
    with stop_at(KeyedTable, "replace", call=2), pytest.raises(SimulatedJobFailure):
        merge_delivery(2)
    merge_delivery(2)
    df = merge_delivery(1)

    assert_matches_sql(
        df.drop("last_delivery"), awkward_dir, curves_sql.NATIONAL_SALES_CURVES
    )
    second_delivery_ids = set(
        run_sql(sources[2], sales_sql.ACCEPTED_SALES)["campaign_id"].to_pylist()
    )
    last_deliveries = set(to_sorted_tuples(df, "campaign_id", "last_delivery"))
    assert last_deliveries == {
        (key, 2 if key in second_delivery_ids else 1) for key, _ in last_deliveries
    }


def test_corrected_delivery_retracts_sales_of_omitted_campaigns(spark, tmp_path):
    def merge_delivery(name: str, delivery_no: int, *campaign_ids: int):
        source = write_tables(
            tmp_path / name,
            campaigns=[
                (key, f"c{key}", f"2024-{key}-20", None, 10) for key in (1, 2, 3)
            ],
            physical_feed=[
                (key, None, "2024-1-1", delivery_no) for key in campaign_ids
            ],
            digital_feed=[],
        )
        return incremental.merge_feed_delivery(spark, source, tmp_path, delivery_no)

    merge_delivery("first", 1, 1, 2)
    merge_delivery("second", 2, 1, 2, 3)
    with stop_at(KeyedTable, "replace", call=2), pytest.raises(SimulatedJobFailure):
        merge_delivery("corrected", 2, 1)
    df = merge_delivery("corrected again", 2, 1)
    assert to_sorted_tuples(df, "campaign", "cum_total", "last_delivery") == [
        ("c1", 3, 2),
        ("c2", 1, 1),
    ]


def test_recorded_forecast_uses_only_lines_loaded_by_run_date(
    spark, awkward_dir, tmp_path
):
    run_date = date(2025, 2, 8)
    tables = awkward.tables()
    loaded_lines = [
        line
        for line in tables["digital_feed"]
        if line[5] is None or line[5] <= run_date
    ]
    snapshot_dir = write_tables(
        tmp_path / "then", **tables | {"digital_feed": loaded_lines}
    )
    forecast_rows = [
        row
        for row in brute_force.forecast(snapshot_dir, True)
        if row["run_name"] == "digital"
    ]
    df = incremental.record_forecast(
        spark, awkward_dir, tmp_path, run_date, space=SMALL_SEARCH
    )
    expected = [row | {"run_date": run_date, "revision": None} for row in forecast_rows]
    assert_same_rows(df, only(expected, df.columns))


def test_revisions_are_relative_to_immediately_preceding_run(spark, tmp_path):
    history = incremental.ForecastHistory(spark, str(tmp_path))
    base_schema = "request_id long, campaign string, days_left long, forecast_date date"

    def store_run(day: int, estimates: dict[int, float]) -> None:
        rows = [
            (request_id, "A", 1, date(2025, 3, 1), value)
            for request_id, value in estimates.items()
        ]
        history.store(
            make_df(spark, rows, f"{base_schema}, est_cum_tickets double"),
            date(2025, 2, day),
        )

    store_run(2, {1: 99.0, 3: 99.0})
    store_run(3, {1: 15.0, 2: 25.0})
    store_run(1, {1: 10.0, 2: 20.0})
    store_run(2, {1: 11.0})
    store_run(4, {})
    store_run(5, {1: 30.0})
    actual = to_sorted_tuples(history.read(), "run_date", "request_id", "revision")
    assert [(run_date.day, *rest) for run_date, *rest in actual] == [
        (1, 1, None),
        (1, 2, None),
        (2, 1, 1.0),
        (3, 1, 4.0),
        (3, 2, None),
        (5, 1, None),
    ]
