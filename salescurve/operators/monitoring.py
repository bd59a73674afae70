"""Monitor recent sales: nowcasting for late-arriving data, and daily anomaly detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    transform,
    when,
)

from salescurve.functions.dates import subtract_days, days_between
from salescurve.functions.measures import total, totals
from salescurve.operators.curves import is_before_close
from salescurve.operators.feeds import parse_sale_dates
from salescurve.sources.scratch import materialize


def compute_nowcast(
    lines: DataFrame, catalog: DataFrame, as_of: date, settled_age: int
) -> DataFrame:
    """Return `reported_tickets` and delay-adjusted `est_tickets` per feed, campaign and recent day.

    Sales at least `settled_age` days old are used to estimate `completeness`, the share of a feed's
    tickets that has arrived by each `age`. It is null unless numerator and denominator are positive.
    """
    if settled_age < 1:
        raise ValueError("settled_age must be at least 1")
    # Clamp delays to [0, settled_age] to bound the number of rows per day.
    days_late = greatest(days_between("sale_date", "loaded_on"), lit(0))
    delay = least(days_late, lit(settled_age))
    arrivals = materialize(
        parse_sale_dates(lines.where(col("loaded_on") <= as_of))
        .groupBy("feed", "campaign_id", "sale_date", delay.alias("delay"))
        .agg(*totals("tickets"))
        .join(catalog.select("campaign_id", "campaign"), "campaign_id")
        .withColumn("age", days_between("sale_date", lit(as_of)))
    )
    arrived_tickets = total(when(col("delay") <= col("age"), col("tickets")))
    total_tickets = total("tickets")
    completeness = (
        arrivals.where(col("age") >= settled_age)
        .groupBy("feed", "delay")
        .agg(*totals("tickets"))
        .withColumn("age", explode(sequence(lit(0), lit(settled_age - 1))))
        .groupBy("feed", "age")
        .agg(
            when(
                (arrived_tickets > 0) & (total_tickets > 0),
                arrived_tickets / total_tickets,
            ).alias("completeness")
        )
    )
    group_cols = ["feed", "campaign_id", "campaign", "sale_date", "age"]
    return (
        arrivals.where(col("age").between(0, settled_age - 1))
        .groupBy(group_cols)
        .agg(F.sum("tickets").alias("reported_tickets"))
        # Small enough to broadcast: one row per feed and age below `settled_age`.
        .join(broadcast(completeness), ["feed", "age"], "left")
        .select(*group_cols, "reported_tickets", "completeness")
        .withColumn("est_tickets", col("reported_tickets") / col("completeness"))
    )


def detect_anomalies(
    daily_sales: DataFrame, window_days: int, threshold: float
) -> DataFrame:
    """Return campaign days whose base sales are outliers relative to the preceding `window_days`.

    `score` is the deviation from the rolling median (`usual_tickets`) divided by the median
    absolute deviation (`spread`), or by 1 if that is larger. Days without sales count as 0.
    """
    if window_days < 1 or threshold < 0:
        raise ValueError("the window must be at least 1, and the threshold at least 0")
    campaign_window = Window.partitionBy("campaign_id").orderBy(desc("days_left"))
    gap = coalesce(
        col("days_left") - lead("days_left").over(campaign_window) - 1, lit(0)
    )
    # Zero-fill at most `window_days` per gap: further zeros change no window and cannot be outliers.
    gap_filled = (
        daily_sales.where(is_before_close())
        .withColumn("idle_days", sequence(lit(0), least(gap, lit(window_days))))
        .withColumn("idle", explode("idle_days"))
        .withColumn("days_left", col("days_left") - col("idle"))
        .withColumn(
            "base_tickets", when(col("idle") == 0, col("base_tickets")).otherwise(0)
        )
    )
    tickets = col("base_tickets").cast("double")
    rolling_median = col("usual_tickets")
    trailing_values = collect_list(tickets).over(
        campaign_window.rowsBetween(-window_days, -1)
    )
    deviations = transform("before", lambda x: F.abs(x - rolling_median))
    return (
        gap_filled.withColumn("before", trailing_values)
        .where(F.size("before") == window_days)
        .withColumn("usual_tickets", _median(col("before"), window_days))
        .withColumn("spread", _median(deviations, window_days))
        .withColumn("score", (tickets - rolling_median) / greatest("spread", lit(1)))
        .where(F.abs("score") > threshold)
        .withColumn("sale_date", subtract_days("close_date", col("days_left")))
        .withColumn("direction", when(col("score") > 0, "spike").otherwise("drop"))
    )


def _median(values: Column, size: int) -> Column:
    """Return an array's median. A one-row explode stops the optimiser re-sorting for each use."""
    median_array = transform(
        array(sort_array(values)),
        lambda arr: (arr[(size - 1) // 2] + arr[size // 2]) / 2,
    )
    return explode(median_array)
