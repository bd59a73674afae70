"""Check that partition count, rather than partition size, grows with row count without changing results."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescurve.operators import large_groups, ledgers
from salescurve.plans import extracts, extracts_sql, quality, quality_sql
from salescurve.plans.steps import curve_building, curve_building_sql
from salescurve.sources.inputs import Inputs
from tests.support import assert_matches_sql, make_df, to_sorted_tuples


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(large_groups, "ROWS_PER_TASK", 100, raising=False)


def get_shuffle_partition_counts(df: DataFrame, capsys) -> dict[str, int]:
    """Return explicit repartition counts above default parallelism, keyed by last partitioning column."""
    df.explain()
    shuffle_pattern = r"hashpartitioning\([^)]*?(\w+)#\w+, (\d+)\), REPARTITION_BY_NUM"
    matches = re.findall(shuffle_pattern, capsys.readouterr().out)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return {
        key: int(num_partitions)
        for key, num_partitions in matches
        if int(num_partitions) > parallelism
    }


def test_feed_reconciliation_partitions_scale_with_row_count(
    spark, awkward_dir, capsys
):
    result_df = quality.feed_source_reconciliation(spark, awkward_dir)
    expected_keys = {
        "ticket_no",
        "registered_at",
        "sale_date",
        "campaign_id",
        "campaign",
    }
    assert get_shuffle_partition_counts(result_df, capsys).keys() == expected_keys
    assert_matches_sql(result_df, awkward_dir, quality_sql.FEED_SOURCE_RECONCILIATION)


def test_skewed_ticket_key_is_joined_separately(spark):
    key_schema = "ledger string, draw_no long, ticket_no long"
    tickets_df = make_df(
        spark,
        [("a", 1, n, 5) for n in (7, 7, 8, 9, None)],
        f"{key_schema}, medium_id long",
    )
    receipt_rows = [("a", 1, 7, 1)] * 150 + [
        ("a", 1, 8, 2),
        ("a", 1, 8, None),
        ("a", 1, None, 3),
    ]
    receipts_df = make_df(spark, receipt_rows, f"{key_schema}, registered_at long")
    is_skewed = large_groups.is_skewed_key(receipts_df, 4, *ledgers.TICKET_KEY)
    assert to_sorted_tuples(tickets_df.where(is_skewed), "ticket_no") == [(7,), (7,)]
    pairings_df = ledgers.aggregate_receipt_pairings(
        ledgers.build_partial_pairings(tickets_df, receipts_df, 4), 4
    )
    expected = [(1, 300, 300), (2, 1, 1), (None, 2, 3)]
    assert (
        to_sorted_tuples(pairings_df, "registered_at", "pairings", "lines") == expected
    )


def test_revenue_rollup_partitions_scale_with_row_count(spark, awkward_dir, capsys):
    result_df = extracts.revenue_rollup(spark, awkward_dir)
    assert {"ticket_no", "sale_date", "campaign"} <= get_shuffle_partition_counts(
        result_df, capsys
    ).keys()
    assert_matches_sql(result_df, awkward_dir, extracts_sql.REVENUE_ROLLUP)


@pytest.mark.parametrize(
    ("extract", "statement"),
    [
        (extracts.source_days, extracts_sql.SOURCE_DAILY_SALES),
        (extracts.physical_rows, extracts_sql.PHYSICAL_SALES_EXTRACT),
    ],
    ids=["by_day", "by_time"],
)
def test_sales_extract_partitions_scale_with_row_count(
    spark, awkward_dir, capsys, extract, statement
):
    result_df = extract(Inputs(spark, awkward_dir))
    assert {"ticket_no", "registered_at"} <= get_shuffle_partition_counts(
        result_df, capsys
    ).keys()
    assert_matches_sql(result_df, awkward_dir, statement)


def test_curve_partitions_scale_with_row_count(spark, awkward_dir):
    result_df = curve_building.run_curves(spark, awkward_dir)
    line_count = Inputs(spark, awkward_dir).feed_lines().count()
    assert (
        result_df.rdd.getNumPartitions() >= line_count / large_groups.ROWS_PER_TASK > 4
    )
    assert_matches_sql(result_df, awkward_dir, curve_building_sql.RUN_CURVES)
