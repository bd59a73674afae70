"""Backtests that compare forecast methods on finished editions at earlier cutoffs.

Each backtest is a separate run with its own copy of the curves it may use. The regular forecaster
can then process all backtests at once without leaking the target's data from after the cutoff.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    size,
)

from salescurve.functions.dates import format_day_first_date
from salescurve.operators.catalog import get_latest_named_editions, with_training_lists
from salescurve.sources.inputs import union_all
from salescurve.sources.scratch import materialize

# Absolute errors that differ by at most this many tickets are ranked as ties.
_TIE_TOLERANCE_TICKETS = 0.001


def build_backtest_requests(
    curves: DataFrame,
    editions: DataFrame,
    as_of: date,
    cutoff_percentages: Sequence[int],
) -> DataFrame:
    """Build one request per edition closed by `as_of` and cutoff `pct`, with its `actual_final`."""
    finished_campaigns = (
        curves.where(col("close_date") <= as_of)
        .dropna(subset=["elapsed", "progress_base"])
        .groupBy(
            "campaign",
            "issue_size",
            format_day_first_date("close_date").alias("draw_date"),
        )
        .agg(F.sum("tickets").alias("actual_final"))
    )
    latest_editions = get_latest_named_editions(editions).select(
        "product_id", "edition", "campaign"
    )
    backtest_requests = materialize(
        with_training_lists(
            latest_editions.join(finished_campaigns, "campaign"), editions
        )
        .withColumn("pct", explode(lit(list(cutoff_percentages)).cast("array<long>")))
        .withColumn("request_id", monotonically_increasing_id())
    )
    return backtest_requests.withColumn("run_name", col("request_id").cast("string"))


def truncate_target_curves(
    curves: DataFrame, backtest_requests: DataFrame
) -> DataFrame:
    """Copy each backtest's training curves, truncating only the target at `pct` of its period."""
    training_campaigns = backtest_requests.select(
        "run_name",
        "pct",
        col("campaign").alias("target"),
        explode(array_distinct("training")).alias("campaign"),
    )
    is_within_cutoff = 100 * (col("horizon") - col("days_left")) <= col("pct") * (
        col("horizon") - 1
    )
    training_curves = training_campaigns.join(curves.drop("run_name"), "campaign")
    return training_curves.where(is_within_cutoff | (col("campaign") != col("target")))


def rank_methods(
    backtest_requests: DataFrame, forecasts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return `est_final`, `error` and rank by absolute error (`place`) per backtest and method."""
    final_estimates = union_all(
        forecast.where(col("days_left") == 1).select(
            "request_id",
            lit(method).alias("method"),
            "degree",
            "sold_so_far",
            col("est_cum_tickets").alias("est_final"),
        )
        for method, forecast in forecasts.items()
    )
    abs_error = F.abs("error")
    smaller_errors = F.filter(
        "misses", lambda other_error: abs_error - other_error > _TIE_TOLERANCE_TICKETS
    )
    return (
        final_estimates.join(backtest_requests, "request_id")
        .withColumn("error", col("est_final") - col("actual_final"))
        .withColumn(
            "misses", collect_list(abs_error).over(Window.partitionBy("request_id"))
        )
        .withColumn("place", size(smaller_errors).cast("long") + 1)
    )
