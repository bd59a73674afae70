"""Scalability tests: splitting large groups preserves results, and query plans stay efficient."""

import re
import sys
from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    sequence,
    spark_partition_id,
    timestamp_seconds,
    transform,
    when,
    xxhash64,
)

from salescurve.operators import (
    comparables,
    estimates,
    feeds,
    ledgers,
    regression,
    search,
)
from salescurve.operators.blocks import TrainingBlocks
from salescurve.operators.catalog import validate_campaigns
from salescurve.operators.comparables import find_nearest_peers
from salescurve.operators.large_groups import with_rank
from salescurve.operators.numpy_tasks import flat_map_rows
from salescurve.plans import curves, extracts, forecasts, forecasts_sql, peers_sql
from salescurve.plans.models import build_forecaster
from salescurve.sources.inputs import Inputs
from tests import awkward
from tests.brute_force import SMALL_SEARCH
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    settings,
    to_sorted_tuples,
    write_tables,
)

FITS = {
    "splits": lambda blocks: search.assign_shuffle_positions(blocks),
    "scores": lambda blocks: search.score_candidates(blocks, SMALL_SEARCH),
    "models": lambda blocks: search.fit_best_models(blocks, SMALL_SEARCH),
    "profile": lambda blocks: regression.profile_degrees(blocks),
    "folds": lambda blocks: regression.cross_validate(blocks),
}

# Disable auto-broadcast and lower the AQE thresholds so Spark plans kilobytes like gigabytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "64",
}


def get_query_plan(df: DataFrame, capsys) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def layouts(spark, awkward_dir) -> tuple[TrainingBlocks, TrainingBlocks]:
    forecaster = build_forecaster(Inputs(spark, awkward_dir))
    return forecaster.blocks, TrainingBlocks.arrange(
        forecaster.accepted_training, block_rows=20
    )


@pytest.mark.parametrize("fit", FITS.values(), ids=FITS)
def test_multi_block_results_match_single_block(layouts, fit):
    single_block, multi_block = layouts
    assert single_block.most_blocks == 1 and multi_block.most_blocks > 16
    assert_same_rows(fit(multi_block), fit(single_block), tolerance=1e-7)


def test_forecast_is_independent_of_row_order_partitioning_and_other_requests(
    spark, awkward_dir, tmp_path
):
    def collect_estimates(source_dir: str) -> list[tuple]:
        df = build_forecaster(Inputs(spark, source_dir)).with_membership()
        return to_sorted_tuples(
            df.where(col("request_id") == 6), "days_left", "est_cum_tickets"
        )

    tables = {name: rows[::-1] for name, rows in awkward.tables().items()}
    tables["forecast_requests"] = [
        row for row in tables["forecast_requests"] if row[0] == 6
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        isolated_estimates = collect_estimates(write_tables(tmp_path, **tables))
    assert isolated_estimates == collect_estimates(awkward_dir) != []


def test_nearest_peers_are_exact_for_large_product(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(comparables, "_FAN_OUT", 3)
    rng = np.random.default_rng(4)
    campaigns, editions, lines = [], [], []
    for key in range(90):
        close_date = date(2025, 2, 25) if key % 4 == 0 else date(2024, 6, 1)
        # Every fifth campaign reuses the previous campaign's sales to create distance ties.
        if key % 5 != 2:
            sales_rate = rng.uniform(1, 9)
            days = rng.choice(np.arange(1, 40), 25, replace=False)
            sales = list(zip(days.tolist(), rng.poisson(sales_rate, 25).tolist()))
        campaigns.append((key, f"c{key}", str(close_date), None, 200))
        editions += [
            (len(editions) + p, p, key, None, f"c{key}") for p in range(1 + (key < 20))
        ]
        daily_sales = [
            (close_date - timedelta(days_left), tickets - 1)
            for days_left, tickets in sales
        ]
        lines += [
            (key, None, str(day), tickets)
            for day, tickets in daily_sales
            if day <= awkward.TODAY
        ]
    source_dir = write_tables(
        tmp_path,
        campaigns=campaigns,
        raffle_editions=editions,
        physical_feed=lines,
        digital_feed=[],
    )
    inputs = Inputs(spark, source_dir)
    peers_df = find_nearest_peers(
        curves.national_curves(inputs),
        inputs.table("raffle_editions"),
        awkward.TODAY,
        shelf_size=4,
    )
    assert_matches_sql(peers_df, source_dir, peers_sql.COMPARABLE_CAMPAIGNS)


def test_lines_are_pruned_only_when_campaign_count_is_within_limit(spark, awkward_dir):
    lines_df = Inputs(spark, awkward_dir).feed_lines()
    campaigns_df = spark.range(101, 104).toDF("campaign_id")
    pruned_df = feeds.prune_lines(lines_df, campaigns_df, limit=3)
    assert to_sorted_tuples(
        pruned_df.select("campaign_id").distinct()
    ) == to_sorted_tuples(campaigns_df)
    assert feeds.prune_lines(lines_df, campaigns_df, limit=2) is lines_df


def test_flat_map_rows_deserializes_in_small_batches(spark):
    def measure_peak_allocations(num_rows: int) -> int:
        names = transform(
            sequence(lit(1), lit(1000)), lambda n: concat_ws("-", "id", n)
        )
        arrays_df = spark.range(0, num_rows, 1, 1).select(names.alias("names"))
        usage_df = flat_map_rows(
            arrays_df, lambda _: {"objects": sys.getallocatedblocks()}, "objects long"
        )
        return usage_df.agg(F.max("objects")).first()[0]

    assert measure_peak_allocations(2000) - measure_peak_allocations(20) < 1_000_000


def test_ranks_are_contiguous_across_range_partitions(spark):
    df = spark.range(5000).withColumn("hot", col("id") % 3 == 0)
    with settings(spark, LARGE_DATA_CONF):
        ranked_df = with_rank(df, ["hot", "id"])
    assert ranked_df.rdd.getNumPartitions() > 3
    sorted_ids = sorted(range(5000), key=lambda key: (key % 3 == 0, key))
    assert to_sorted_tuples(ranked_df, "rank", "id") == list(enumerate(sorted_ids))


def test_receipt_pairing_uses_skew_join_for_hot_ticket(spark, capsys):
    key_cols = [lit("a").alias("ledger"), lit(1).cast("long").alias("draw_no")]
    tickets_df = spark.range(3000).select(*key_cols, col("id").alias("ticket_no"))
    ticket_no = when(col("id") % 3 == 0, 7).otherwise(col("id") % 2999)
    receipts_df = spark.range(60_000).select(
        *key_cols,
        ticket_no.alias("ticket_no"),
        timestamp_seconds("id").alias("registered_at"),
    )
    tickets_df = tickets_df.withColumns(
        {"medium_id": col("ticket_no") % 2, "status": lit(1)}
    )
    with settings(spark, LARGE_DATA_CONF):
        total_df = ledgers.build_partial_pairings(tickets_df, receipts_df).agg(
            F.sum("pairings")
        )
        assert total_df.collect()[0][0] == 60_001
    assert "skew=true" in get_query_plan(total_df, capsys)


def test_quarantine_uses_skew_join_for_hot_campaign(spark, awkward_dir, capsys):
    inputs = Inputs(spark, awkward_dir)
    campaign_id = when(col("copy") % 3 == 0, 101).otherwise(
        xxhash64("copy", "sale_date")
    )
    lines_df = inputs.feed_lines().withColumn(
        "copy", explode(sequence(lit(1), lit(30)))
    )
    with settings(spark, LARGE_DATA_CONF):
        validated_df = validate_campaigns(inputs.table("campaigns"))
        rejected_df = feeds.find_rejected_lines(
            lines_df.withColumn("campaign_id", campaign_id), validated_df
        )
        rejected_df.collect()
    assert "skew=true" in get_query_plan(rejected_df, capsys)


def test_curves_shuffle_sales_twice_and_stay_in_the_jvm(spark, awkward_dir, capsys):
    plan = get_query_plan(curves.national_curves(Inputs(spark, awkward_dir)), capsys)
    shuffles = re.findall(
        r"Exchange hashpartitioning\([^)]*sale_date|REPARTITION_BY_COL", plan
    )
    assert len(shuffles) == 2
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)
    assert not re.search("campaign_day_id|loaded_on", plan)


def test_extract_filters_are_pushed_down(spark, awkward_dir, capsys):
    plan = get_query_plan(extracts.source_days(Inputs(spark, awkward_dir)), capsys)
    assert re.search(r"PushedFilters: \[[^\n]*StringStartsWith\(tag,EPE\)", plan)
    assert re.search(r"PushedFilters: \[[^\n]*In\(status", plan)
    assert not re.search(
        "Python|Arrow|SinglePartition|Cartesian|NestedLoop|purchase_id", plan
    )


def test_ledgers_are_pruned_before_shuffle_and_receipts_are_scanned_once(
    spark, awkward_dir, capsys
):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_query_plan(
            extracts.physical_rows(Inputs(spark, awkward_dir)), capsys
        ).splitlines()
    scan_indices = [
        index
        for index, line in enumerate(plan)
        if re.search(r"FileScan.*/ledger_", line)
    ]
    assert sum("_receipts.parquet" in plan[index] for index in scan_indices) == 2
    for index in scan_indices:
        ancestors = iter_plan_ancestors(plan, index)
        assert "LeftSemi" in next(
            line for line in ancestors if re.search("Exchange|Join", line)
        )


def iter_plan_ancestors(plan: list[str], index: int) -> Iterator[str]:
    depth = re.search(r"\w", plan[index]).start()
    for line in reversed(plan[:index]):
        if (line_depth := re.search(r"\w", line).start()) < depth:
            depth = line_depth
            yield line


def test_forecast_is_unchanged_when_split_into_short_ranges(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(estimates, "RANGE_DAYS", 7)
    df = forecasts.forecast_fixed_degree(spark, awkward_dir)
    assert_matches_sql(df, awkward_dir, forecasts_sql.FORECAST_FIXED_DEGREE)


def test_sale_in_year_one_yields_complete_forecast_distributed_across_tasks(
    spark, tmp_path
):
    tables = awkward.tables()
    tables["physical_feed"].append((105, None, "0001-01-01", 3, "Membresias"))
    df = forecasts.forecast_fixed_degree(
        spark, write_tables(tmp_path, **tables), degree=1
    )
    df = df.where("request_id = 1").withColumn("task", spark_partition_id())
    pdf = (
        df.drop("forecast_date")
        .toArrow()
        .to_pandas()
        .sort_values("days_left", ascending=False)
    )
    assert pdf.days_left.tolist() == list(
        range((awkward.CLOSE_DATES[-1] - date.min).days, 0, -1)
    )
    assert np.allclose(pdf.est_daily_tickets.cumsum(), pdf.est_cum_tickets)
    assert pdf.task.value_counts().max() < len(pdf) / 2
