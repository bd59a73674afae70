"""Check that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from salescurve.plans.extracts import load_draw_claims
from salescurve.sources.folders import Folder
from salescurve.sources.inputs import Inputs
from salescurve.sources.keyed_table import KeyedTable
from salescurve.streaming import forecasts, forecasts_sql, sales, sales_sql
from salescurve.streaming.runner import Pace
from salescurve.streaming.standing_tickets import PartitionedTicketValues
from tests import awkward, brute_force
from tests.brute_force import SMALL_SEARCH, only
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    stop_at,
    to_sorted_tuples,
    write_tables,
)

FEEDS = ["physical_feed", "digital_feed"]
RECEIPTS = ["ledger_a_receipts", "ledger_b_receipts"]
TICKETS = ["ledger_a_tickets", "ledger_b_tickets"]

STREAMS = [
    (sales.stream_daily_sales, FEEDS, sales_sql.STREAM_DAILY_SALES),
    (sales.stream_digital_sales, ["purchases"], sales_sql.STREAM_DIGITAL_SALES),
    (sales.stream_hourly_purchases, ["purchases"], sales_sql.STREAM_HOURLY_PURCHASES),
    (sales.stream_physical_sales, RECEIPTS, sales_sql.STREAM_PHYSICAL_SALES),
    (sales.stream_unpaid_tickets, TICKETS + RECEIPTS, sales_sql.STREAM_UNPAID_TICKETS),
    (forecasts.stream_campaign_progress, FEEDS, forecasts_sql.STREAM_CAMPAIGN_PROGRESS),
]


@pytest.mark.parametrize(
    ("job", "arriving", "statement"),
    STREAMS,
    ids=[job.__name__ for job, _, _ in STREAMS],
)
def test_out_of_order_batches_match_sql_after_post_write_failure(
    spark, tmp_path, job, arriving, statement
):
    tables, rng = awkward.tables(), random.Random(5)
    for name in arriving:
        rng.shuffle(tables[name])
    first_half, second_half = (
        {name: tables[name][offset::2] for name in arriving} for offset in (0, 1)
    )
    write_tables(tmp_path / "in", **tables | first_half)
    input_dir = write_tables(tmp_path / "in", **second_half)

    # Each table update sets and then clears a marker, so this fails a batch after it has written its data.
    with stop_at(Folder, "write_text", call=4), pytest.raises(StreamingQueryException):
        job(spark, input_dir, tmp_path / "out", Pace(files_per_batch=1))
    assert_matches_sql(job(spark, input_dir, tmp_path / "out"), input_dir, statement)


def test_invalid_lines_are_quarantined_exactly_once(spark, tmp_path):
    lines = [
        (None, None, "2024-01-01", 1),
        (7, None, "soon", 2),
        (7, None, "2024-1-1", 3),
    ]
    for _ in range(2):
        input_dir = write_tables(tmp_path / "in", physical_feed=lines, digital_feed=[])
        daily_sales_df = sales.stream_daily_sales(spark, input_dir, tmp_path)
    assert to_sorted_tuples(daily_sales_df, "campaign_id", "lines", "tickets") == [
        (7, 2, 6)
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/daily_sales/quarantine")
    assert (
        to_sorted_tuples(quarantine_df, "reason")
        == [("bad_date",)] * 2 + [("no_campaign_id",)] * 2
    )


def write_finished_and_open_draws(input_dir: Path) -> str:
    draw_dates = {1: date(2023, 5, 1), 9: date(2025, 3, 1)}
    return write_tables(
        input_dir,
        raffle_editions=[
            (n, 1, n, n, f"c{n}", 9, None, None, day) for n, day in draw_dates.items()
        ],
        product_filters=[(1, 1)],
        ledger_a_tickets=[
            (ticket_no, draw_no, 1, 1)
            for ticket_no in (1, 2, 3)
            for draw_no in draw_dates
        ],
        ledger_a_receipts=[(3, 9, None)],
        ledger_b_tickets=[],
        ledger_b_receipts=[],
    )


def test_payment_does_not_touch_unpaid_ticket_partitions_of_finished_draws(
    spark, tmp_path
):
    input_dir = write_finished_and_open_draws(tmp_path / "in")
    trigger = Pace(state_partitions=2)
    sales.stream_unpaid_tickets(spark, input_dir, tmp_path, trigger)
    (finished_draw_file,) = Path(tmp_path, "unpaid_tickets/rows/part=a0").glob(
        "*.parquet"
    )
    # Corrupt the file so that any batch that reads it fails.
    original_bytes = finished_draw_file.read_bytes()
    finished_draw_file.write_bytes(bytes(len(original_bytes)))
    write_tables(tmp_path / "in", ledger_a_receipts=[(1, 9, None)])
    unpaid_df = sales.stream_unpaid_tickets(spark, input_dir, tmp_path, trigger)
    assert finished_draw_file.read_bytes() == bytes(len(original_bytes))
    finished_draw_file.write_bytes(original_bytes)
    assert to_sorted_tuples(unpaid_df, "draw_no", "ticket_no") == [
        (1, 1),
        (1, 2),
        (1, 3),
        (9, 2),
    ]
    assert (
        len(
            list(Path(tmp_path, "unpaid_tickets/progress/table/state/0").glob("[0-9]*"))
        )
        == 2
    )


def test_unpaid_tickets_avoid_per_draw_partitions_and_per_ticket_state(spark, tmp_path):
    ticket_numbers = [-(2**63), *range(-16, 32), 2**63 - 1]
    tickets = [
        (ticket_no, draw_no, 1, 1)
        for draw_no in range(-400, 400, 4)
        for ticket_no in ticket_numbers
    ]
    input_dir = write_tables(
        tmp_path / "in",
        ledger_a_tickets=tickets + tickets[::7],
        ledger_a_receipts=[ticket[:2] for ticket in tickets[::3]],
        ledger_b_tickets=[],
        ledger_b_receipts=[ticket[:2] for ticket in tickets[:9]],
    )
    unpaid_df = sales.stream_unpaid_tickets(spark, input_dir, tmp_path)
    assert_matches_sql(unpaid_df, input_dir, sales_sql.STREAM_UNPAID_TICKETS)
    assert len(list(Path(tmp_path, "unpaid_tickets/rows").glob("part=*"))) == 64
    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/unpaid_tickets/progress/table"
    )
    assert state_df.count() < len(tickets) / 8


def test_ticket_lookup_prunes_partitions_to_receipt_draws(spark, tmp_path):
    inputs = Inputs(spark, write_finished_and_open_draws(tmp_path / "in"))
    tickets = PartitionedTicketValues(
        load_draw_claims(inputs), inputs.sold_tickets(), f"{tmp_path}/values"
    )
    (finished_draw_file,) = Path(tmp_path, "values/draw_month=202305").glob("*.parquet")
    finished_draw_file.write_bytes(bytes(finished_draw_file.stat().st_size))
    assert (
        to_sorted_tuples(tickets.for_receipts(inputs.receipts()), "draw_no")
        == [(9,)] * 3
    )


def test_only_affected_requests_are_refitted(spark, tmp_path, monkeypatch):
    def refresh_and_verify() -> set[int]:
        forecast_df = forecasts.stream_forecast_refresh(
            spark, input_dir, tmp_path, space=SMALL_SEARCH
        )
        expected = [
            row
            for row in brute_force.forecast(input_dir, True)
            if row["run_name"] == "digital"
        ]
        assert_same_rows(forecast_df, only(expected, forecast_df.columns))
        return {row["request_id"] for row in expected}

    tables = awkward.tables()
    late_lines = [line for line in tables["digital_feed"] if line[0] == 901]
    initial_lines = [line for line in tables["digital_feed"] if line[0] != 901]
    input_dir = write_tables(
        tmp_path / "in", **tables | {"digital_feed": initial_lines}
    )
    assert refresh_and_verify() == {3, 5, 7, 17}

    replaced_keys = set()
    original_replace = KeyedTable.replace

    def replace_spy(table, keys, rows):
        replaced_keys.update(
            to_sorted_tuples(keys, "request_id") if "request_id" in keys.columns else []
        )
        original_replace(table, keys, rows)

    monkeypatch.setattr(KeyedTable, "replace", replace_spy)
    # Request 17 becomes invalid; request 7 gets a longer horizon and its own membership sales.
    early_membership_sale = (
        305,
        None,
        str(awkward.TODAY - timedelta(60)),
        4,
        "Membresias",
    )
    write_tables(tmp_path / "in", digital_feed=[*late_lines, early_membership_sale])
    assert refresh_and_verify() == {3, 5, 7}
    assert replaced_keys == {(7,), (17,)}
