"""Test every extract, audit, report and stream on synthetic rows with hand-computed results."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from salescurve.cli import discover_jobs
from salescurve.rules import Codes
from salescurve.sources.inputs import Inputs, SourceSystem
from salescurve.sources.schemas import INPUT_SCHEMAS
from tests.support import assert_same_rows, to_sorted_tuples, write_tables

JAN1, JAN5, JAN6, JAN9, JAN10, JAN12 = (
    date(2024, 1, day) for day in (1, 5, 6, 9, 10, 12)
)
FEB11, FEB13, FEB14, FEB17 = (date(2025, 2, day) for day in (11, 13, 14, 17))
EARLY = datetime(2024, 1, 5, 10)
LATE = datetime(2024, 1, 9, 15)

TABLES = {
    "raffle_editions": [
        (1, 1, 1, 11, "A", 20, 2, JAN1, JAN12),
        (2, 1, 3, 13, "B", 40, 3, FEB11, FEB17),
        (3, 2, 1, None, "C", 10, 5, JAN1, JAN12),
        (4, 2, 0, 20, "Old", 10, 1, None, None),
    ],
    "product_filters": [(1, 1), (2, 1)],
    "ledger_a_tickets": [
        (1, 11, 7, 1),
        (2, 11, 7, 2),
        (3, 11, 7, 4),
        (None, 11, 8, 1),
        (1, 20, 7, 1),
    ],
    "ledger_a_receipts": [
        *((ticket, 11, EARLY) for ticket in (1, 3, 9, None)),
        (1, 11, LATE),
        (1, 99, EARLY),
    ],
    "ledger_b_tickets": [(1, 1, 7, 6)],
    "ledger_b_receipts": [(1, 1, EARLY)],
    "purchases": [
        *[(1, 1, 1, "A", 2, 2, "Membresias", 5, EARLY, "EPE1")] * 2,
        (2, 1, 1, "A", 1, Decimal("1.5"), "App", 34, LATE, "EPE1"),
        (3, None, None, None, 4, 1, "App", 34, LATE, "MUG"),
    ],
    "campaigns": [
        (1, "A", "2024-01-10", 2, 20),
        (2, "B", "2025-2-16", 3, 50),
        (3, "D", "?", 1, 0),
    ],
    "physical_feed": [
        (1, 452961, "2024-01-05", 2, "Kiosk", JAN6),
        (1, 453001, "2024-01-09", 6, "Kiosk", JAN12),
        (1, 1, "2024-01-10", 2, "Kiosk", JAN12),
        (2, 456992, "2025-02-11", 5, "Kiosk", FEB14),
        (2, 457012, "2025-02-13", 10, "Kiosk", FEB14),
    ],
    "digital_feed": [
        (1, 452961, "2024-01-05", 4, "Membresias", JAN6),
        (1, None, "soon", 1, "App", JAN6),
        (9, 452969, "2024-01-05", None, "App", JAN6),
    ],
}

EXPECTED_DIGITAL_DAILY_SALES = (
    "campaign sale_date tickets revenue office_member_tickets",
    [("A", JAN5, 4, 8, 4), ("A", JAN9, 1, 1.5, None)],
)

EXPECTED = {
    "catalog_extract": (
        "product_id edition campaign",
        [(1, 1, "A"), (1, 3, "B"), (2, 1, "C")],
    ),
    "physical_sales_extract": (
        "campaign medium_id registered_at tickets revenue",
        [
            *(("A", 7, paid_at, 1, 2) for paid_at in (EARLY, EARLY, LATE, None)),
            ("A", 8, None, 0, 0),
            ("C", 7, EARLY, 1, 5),
        ],
    ),
    "digital_sales_extract": EXPECTED_DIGITAL_DAILY_SALES,
    "extract_run": (
        "extract_name row_count tickets revenue",
        [("catalog", 3, None, None), ("physical", 6, 5, 13), ("digital", 2, 5, 9.5)],
    ),
    "extract_ledgers": (
        "ledger draw_no claims ticket_rows tickets revenue",
        [
            ("a", 11, 1, 3, 3, 6),
            ("a", 13, 1, 0, 0, 0),
            ("b", 1, 2, 1, 2, 7),
            ("b", 3, 1, 0, 0, 0),
        ],
    ),
    "pull_sold_tickets": ("ticket_no draw_no", [(1, 11), (2, 11), (None, 11)]),
    "source_daily_sales": (
        "campaign sale_date physical_tickets digital_tickets office_member_tickets",
        [
            ("A", JAN5, 2, 4, 4),
            ("A", JAN9, 1, 1, 0),
            ("A", None, 1, 0, 0),
            ("C", JAN5, 1, 0, 0),
        ],
    ),
    "revenue_rollup": (
        "grain campaign sale_month physical_revenue digital_revenue",
        [
            ("campaign_month", "A", JAN1, 6, 9.5),
            ("campaign_month", "A", None, 2, 0),
            ("campaign_month", "C", JAN1, 5, 0),
            ("campaign", "A", None, 8, 9.5),
            ("campaign", "C", None, 5, 0),
            ("month", None, JAN1, 11, 9.5),
            ("month", None, None, 2, 0),
            ("total", None, None, 13, 9.5),
        ],
    ),
    "ticket_receipt_coverage": (
        "ledger draw_no sold_tickets no_receipt one_receipt many_receipts extra_receipts",
        [("a", 11, 2, 1, 0, 1, 1), ("a", 20, 1, 1, 0, 0, 0), ("b", 1, 1, 0, 1, 0, 0)],
    ),
    "unmatched_receipts": (
        "ticket_no reason",
        [
            (3, "not_sold"),
            (9, "unknown_ticket"),
            (1, "unknown_draw"),
            (None, "null_key"),
        ],
    ),
    "shared_draw_tickets": ("ledger draw_no game_ids surplus", [("b", 1, [1, 3], 1)]),
    "first_payment_sales": (
        "draw_no sale_date tickets cum_tickets",
        [(11, JAN5, 1, 1), (11, None, 1, 2), (20, None, 1, 1), (1, JAN5, 1, 1)],
    ),
    "catalog_validation": (
        "campaign bad_close_date no_issue usable",
        [
            ("A", False, False, True),
            ("B", False, False, True),
            ("D", True, True, False),
        ],
    ),
    "catalog_reconciliation": (
        "campaign status",
        [("A", "same"), ("B", "differs"), ("D", "forecast_only")]
        + [("C", "source_only"), ("Old", "source_only")],
    ),
    "feed_quarantine": (
        "campaign_id reason",
        [(1, "bad_date"), (9, "unknown_campaign")],
    ),
    "feed_day_key_check": (
        "sale_date campaign_day_id expected_key",
        [(JAN10, 1, 453011)],
    ),
    "feed_load_profile": (
        "feed loaded_on lines tickets null_tickets undated_lines late_lines max_delay",
        [
            ("physical", JAN6, 1, 2, 0, 0, 0, 1),
            ("physical", JAN12, 2, 8, 0, 0, 2, 3),
            ("physical", FEB14, 2, 15, 0, 0, 1, 3),
            ("digital", JAN6, 3, 5, 1, 1, 0, 1),
        ],
    ),
    "feed_source_reconciliation": (
        "feed campaign sale_date difference",
        [
            ("physical", "A", JAN9, 5),
            ("physical", "A", JAN10, 2),
            ("physical", "B", FEB11, 5),
            ("physical", "B", FEB13, 10),
            ("physical", "C", JAN5, -1),
            ("digital", "A", JAN9, -1),
        ],
    ),
    "purchase_tag_audit": (
        "prefix kept lines tickets revenue",
        [("EPE", True, 3, 5, 9.5), ("MUG", False, 1, 4, 4)],
    ),
    "daily_sales_totals": (
        "campaign days_left tickets member_tickets",
        [
            ("A", 5, 6, 4),
            ("A", 1, 6, 0),
            ("A", 0, 2, 0),
            ("B", 5, 5, 0),
            ("B", 3, 10, 0),
        ],
    ),
    "late_sales_audit": (
        "campaign late_lines late_tickets folded",
        [("A", 1, 2, True)],
    ),
    "campaign_sales_summary": (
        "campaign selling_days tickets revenue sell_through best_date",
        [("A", 3, 14, 28, 0.7, JAN5), ("B", 2, 15, 45, 0.3, FEB13)],
    ),
    "channel_mix": (
        "campaign channel share",
        [("A", "Kiosk", 10 / 14), ("A", "Membresias", 4 / 14), ("B", "Kiosk", 1.0)],
    ),
    "office_membership_sales": (
        "sale_month office_id tickets revenue",
        [(JAN1, 5, 4, 8)],
    ),
    "sales_nowcast": (
        "sale_date age reported_tickets completeness est_tickets",
        [(FEB11, 4, 5, 1.0, 5.0), (FEB13, 2, 10, 0.4, 25.0)],
    ),
    "daily_run_rate": (
        "campaign days_left tickets_7d needed_per_day",
        [("A", 5, 6, 3.5), ("A", 4, 6, 14 / 3), ("A", 3, 6, 7.0), ("A", 2, 6, 14.0)]
        + [
            ("A", 1, 14, None),
            ("B", 5, 5, 11.25),
            ("B", 4, 5, 15.0),
            ("B", 3, 15, 17.5),
        ],
    ),
    "resampled_curves": (
        "campaign pct progress_total",
        [*(("A", pct, 0.3) for pct in range(5, 100, 5)), ("A", 100, 0.7)],
    ),
    "sell_through_milestones": (
        "campaign pct reached_on",
        [("A", 25, JAN5), ("A", 50, JAN9), ("A", 75, None), ("A", 100, None)]
        + [("B", 25, FEB13), ("B", 50, None), ("B", 75, None), ("B", 100, None)],
    ),
    "edition_over_edition": (
        "campaign cum_total previous_cum_total growth",
        [("A", 14, None, None), ("B", 15, 6, 1.5)],
    ),
    "derived_requests": ("campaign issue_size training", [("B", 40, ["A", "B"])]),
    "comparable_campaigns": (
        "campaign place peer distance",
        [("B", 1, "A", 0.02**0.5)],
    ),
    "stream_daily_sales": (
        "campaign_id sale_date tickets",
        [
            (1, JAN5, 6),
            (1, JAN9, 6),
            (1, JAN10, 2),
            (2, FEB11, 5),
            (2, FEB13, 10),
            (9, JAN5, 0),
        ],
    ),
    "stream_digital_sales": EXPECTED_DIGITAL_DAILY_SALES,
    "stream_hourly_purchases": (
        "hour_start purchases revenue",
        [(EARLY, 1, 4), (LATE, 1, 1.5)],
    ),
    "stream_physical_sales": (
        "ledger campaign sale_date revenue",
        [
            ("a", "A", JAN5, 2),
            ("a", "A", JAN9, 2),
            ("b", "A", JAN5, 2),
            ("b", "C", JAN5, 5),
        ],
    ),
    "stream_unpaid_tickets": ("ledger draw_no ticket_no", [("a", 11, 2), ("a", 20, 1)]),
    "stream_campaign_progress": (
        "campaign horizon days_left cum_base cum_total",
        [("A", 5, 1, 10, 14), ("B", 5, 3, 15, 15)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, folder) -> Iterator[dict]:
    """Yield a future per batch job. Jobs run concurrently, as one alone leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda job: job(spark, folder).toArrow(), discover_jobs()[name]
        )
        for name in EXPECTED
        if not name.startswith("stream_")
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, folder, results, name):
    columns, expected_rows = EXPECTED[name]
    actual = (
        results[name].result()
        if name in results
        else discover_jobs()[name](spark, folder)
    )
    assert_same_rows(
        actual, [dict(zip(columns.split(), row, strict=True)) for row in expected_rows]
    )


def test_flags_spike_after_days_without_sales(spark, folder):
    anomalies_df = discover_jobs()["daily_sales_anomalies"](spark, folder, window=2)
    assert to_sorted_tuples(anomalies_df) == [
        (1, "A", JAN9, 1, 6, 0.0, 0.0, 6.0, "spike")
    ]


def test_extracts_and_streams_support_custom_source_names_and_codes(
    spark, folder, tmp_path
):
    column_mappings = {
        name: {column: f"Their {column}" for column in INPUT_SCHEMAS[name].names}
        for name in TABLES
    }
    for name in list(TABLES)[:7]:
        renamed_df = (
            Inputs(spark, folder).table(name).withColumnsRenamed(column_mappings[name])
        )
        renamed_df.write.parquet(f"{tmp_path}/their_{name}.parquet")
    codes = Codes((4,), ("MUG",), membership_channel="App", online_office_id=1)
    source = SourceSystem(
        tmp_path, {name: f"their_{name}" for name in TABLES}, column_mappings, codes
    )
    assert to_sorted_tuples(discover_jobs()["extract_daily_sales"](spark, source)) == [
        ("A", JAN5, 1, 2, 0, 0, 0),
        (None, JAN9, 0, 0, 4, 4, 4),
    ]
    assert to_sorted_tuples(
        discover_jobs()["stream_digital_sales"](spark, source), "office_member_tickets"
    ) == [(4,)]
