"""Sales curves: a campaign's cumulative sales as a fraction of issue size, by days until close.

A curve is sparse, with one row per day with sales, and belongs to one `run_name`. All windows are
partitioned by curve, so partition size is bounded by the number of days rather than sales volume.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc,
    explode,
    first,
    greatest,
    lit,
    try_divide,
    when,
)

from salescurve.functions.measures import TICKET_MEASURES, elapsed_fraction, totals
from salescurve.operators.feeds import join_catalog, aggregate_daily_totals
from salescurve.operators.large_groups import (
    repartition_by_key,
    estimate_num_partitions,
)
from salescurve.rules import MEMBERSHIP_CHANNEL, RUN_FEEDS

CURVE_KEYS = ["campaign_id", "run_name"]
CURVE_ATTRIBUTES = [*CURVE_KEYS, "campaign", "close_date", "issue_size"]


def curve_window() -> WindowSpec:
    """Return a window partitioned by curve and ordered chronologically."""
    return Window.partitionBy(*CURVE_KEYS).orderBy(desc("days_left"))


def is_before_close() -> Column:
    """Return whether a sale precedes the close date. Sales on the close date count as late."""
    return col("days_left") > 0


def get_run_feeds(runs: Iterable[str]) -> list[str]:
    """Return the sorted, distinct feeds read by the given runs."""
    return sorted({feed for run in runs for feed in RUN_FEEDS[run]})


def aggregate_run_sales(
    sales_lines: DataFrame,
    catalog: DataFrame,
    runs: Iterable[str],
    membership_channel: str = MEMBERSHIP_CHANNEL,
) -> DataFrame:
    """Aggregate accepted sales by feed, campaign and day, with a row per run that uses the feed.

    The input is counted to choose the number of partitions, then scanned once for all runs.
    """
    num_partitions = estimate_num_partitions(sales_lines)
    daily_totals = aggregate_daily_totals(
        sales_lines, ["feed"], membership_channel, num_partitions
    )
    return run_sales_from_daily_totals(daily_totals, catalog, runs, num_partitions)


def run_sales_from_daily_totals(
    daily_totals: DataFrame,
    catalog: DataFrame,
    runs: Iterable[str],
    num_partitions: int = 1,
) -> DataFrame:
    """Build the `aggregate_run_sales` output from totals by feed, campaign id and day.

    The input may have several rows per day. A single shuffle by campaign is reused by the catalog
    join and every step of `build_curves`.
    """
    matching_runs = [when(col("feed").isin(*RUN_FEEDS[run]), run) for run in runs]
    return (
        join_catalog(
            repartition_by_key(daily_totals, num_partitions, "campaign_id"), catalog
        )
        .withColumn("run_name", explode(array(*matching_runs)))
        .where(col("run_name").isNotNull())
    )


def roll_up_late_sales(sales: DataFrame, keep_late: bool = False) -> DataFrame:
    """Aggregate sales by curve and day, rolling sales on or after the close date into day 1.

    If a campaign has no sales on day 1, its late sales are dropped unless `keep_late` is set.
    """
    rolled_up = (
        sales.withColumn("in_time", is_before_close())
        .withColumn("days_left", greatest("days_left", lit(1)))
        .groupBy(*CURVE_ATTRIBUTES, "days_left")
        .agg(*totals(*TICKET_MEASURES), bool_or("in_time").alias("in_time"))
    )
    return (rolled_up if keep_late else rolled_up.where("in_time")).drop("in_time")


def with_running_totals(daily_sales: DataFrame) -> DataFrame:
    """Add the running ticket totals `cum_base` and `cum_total`, including the current day."""
    cumulative_window = curve_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sales.withColumns(
        {
            "cum_base": F.sum("base_tickets").over(cumulative_window),
            "cum_total": F.sum("tickets").over(cumulative_window),
        }
    )


def with_elapsed(daily_sales: DataFrame) -> DataFrame:
    """Add `horizon` (`days_left` at the curve's first sale) and the fraction of it `elapsed`."""
    return daily_sales.withColumn(
        "horizon", first("days_left").over(curve_window())
    ).withColumn("elapsed", elapsed_fraction(col("horizon"), col("days_left")))


def with_progress(daily_sales: DataFrame) -> DataFrame:
    """Add the running totals as fractions of issue size, or null if the size is null or 0."""
    return daily_sales.withColumns(
        {
            "progress_base": try_divide("cum_base", "issue_size"),
            "progress_total": try_divide("cum_total", "issue_size"),
        }
    )


def build_curves(sales: DataFrame, keep_late: bool = False) -> DataFrame:
    """Build curves from sales with `CURVE_ATTRIBUTES`, `days_left` and ticket measure columns."""
    return with_progress(
        with_elapsed(with_running_totals(roll_up_late_sales(sales, keep_late)))
    )
