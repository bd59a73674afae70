"""Reports on the sales curves of one run."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    lead,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    year,
)

from salescurve.functions.dates import subtract_days
from salescurve.functions.measures import coalesce_zero
from salescurve.operators.catalog import get_latest_registrations
from salescurve.operators.curves import CURVE_ATTRIBUTES, curve_window
from salescurve.operators.large_groups import with_rank

# Resampling interval, as a percentage of the selling period.
PCT_STEP = 5


def compute_run_rates(curves: DataFrame) -> DataFrame:
    """Fill date gaps and add rolling 7-day sales and the daily rate needed to sell out."""
    gap_end = coalesce(lead("days_left").over(curve_window()) + 1, col("days_left"))
    remaining = col("issue_size") - col("cum_total")
    unsold = when(remaining < 0, 0).otherwise(remaining)
    return (
        curves.withColumn("covered", sequence("days_left", gap_end, lit(-1)))
        .drop("days_left")
        .select("*", posexplode("covered").alias("idle_days", "days_left"))
        .withColumn("tickets", when(col("idle_days") == 0, col("tickets")).otherwise(0))
        .select(
            "campaign",
            "days_left",
            subtract_days("close_date", col("days_left")).alias("sale_date"),
            "tickets",
            "cum_total",
            F.sum("tickets")
            .over(curve_window().rowsBetween(-6, 0))
            .alias("tickets_7d"),
            try_divide(unsold, col("days_left") - 1).alias("needed_per_day"),
        )
    )


def resample(curves: DataFrame, as_of: date) -> DataFrame:
    """Resample campaigns closed by `as_of` at `pct` 5, 10, ... 100 of their selling period.

    Progress is forward-filled from each curve row to the next, without interpolation.
    """
    num_steps = 100 // PCT_STEP
    elapsed_days = col("horizon") - col("days_left")
    first_step = greatest(ceil(num_steps * elapsed_days / (col("horizon") - 1)), lit(1))
    return (
        curves.where(col("close_date") <= as_of)
        .dropna(subset=["elapsed", "progress_base"])
        .withColumn("first_step", first_step)
        .withColumn(
            "last_step", lead("first_step", 1, num_steps + 1).over(curve_window()) - 1
        )
        .where(col("first_step") <= col("last_step"))
        .withColumn("step", explode(sequence("first_step", "last_step")))
        .withColumn("pct", col("step") * PCT_STEP)
        .select(
            "campaign_id",
            "campaign",
            "close_date",
            "pct",
            "progress_base",
            "progress_total",
        )
    )


def to_vectors(resampled: DataFrame, column: str) -> DataFrame:
    """Collect `column` into a time-ordered `vector` array for each resampled campaign."""
    sorted_points = sort_array(collect_list(struct("pct", column)))
    return resampled.groupBy("campaign_id", "campaign", "close_date").agg(
        sorted_points[column].alias("vector")
    )


def compute_progress_bands(resampled: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate p10, p50 and p90 of total progress per close year and `pct`.

    The relative rank error within each group is at most 1 / `accuracy`.
    """
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = percentile_approx(
        "progress_total", list(probabilities.values()), accuracy
    )
    return resampled.groupBy(
        year("close_date").cast("long").alias("close_year"), "pct"
    ).agg(
        count("*").alias("campaigns"),
        *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
    )


def milestones(
    curves: DataFrame, percentages: Sequence[int] = (25, 50, 75, 100)
) -> DataFrame:
    """Return the day each campaign first reached each percentage of its issue size, or null."""

    def build_milestone(pct: int) -> Column:
        sold, issue_size = (
            col(name).cast("decimal(20,0)") for name in ("cum_total", "issue_size")
        )
        is_reached = sold * 100 >= issue_size * pct
        return struct(
            lit(pct).cast("long").alias("pct"),
            F.max(when(is_reached, col("days_left"))).alias("days_left"),
            F.min(when(is_reached, col("elapsed"))).alias("elapsed"),
        )

    return (
        curves.where(col("issue_size") > 0)
        .groupBy(*CURVE_ATTRIBUTES)
        .agg(array(*map(build_milestone, percentages)).alias("milestones"))
        .select("campaign", "close_date", inline("milestones"))
        .withColumn("reached_on", subtract_days("close_date", col("days_left")))
        .drop("close_date")
    )


def compute_edition_growth(curves: DataFrame, editions: DataFrame) -> DataFrame:
    """Compare each edition's sales to date with the previous edition's at the same `days_left`.

    Uses a self-join on a global rank to avoid putting a whole product in one window partition.
    """
    latest_first = sort_array(collect_list(struct("days_left", "cum_total")))
    histories = curves.groupBy(*CURVE_ATTRIBUTES).agg(latest_first.alias("history"))
    ranked = with_rank(
        get_latest_registrations(editions)
        .join(histories, "campaign")
        .select("product_id", "edition", "campaign", "history"),
        ["product_id", "edition"],
    )
    previous_editions = ranked.select(
        "product_id",
        (col("rank") + 1).alias("rank"),
        col("edition").alias("previous_edition"),
        col("history").alias("previous_history"),
    )
    latest = col("history")[0]
    comparable_days = F.filter(
        "previous_history", lambda day: day["days_left"] >= latest["days_left"]
    )
    previous_total = when(
        col("previous_edition").isNotNull(),
        coalesce_zero(get(comparable_days, 0)["cum_total"]),
    )
    return ranked.join(previous_editions, ["product_id", "rank"], "left").select(
        "product_id",
        "edition",
        "campaign",
        latest["days_left"].alias("days_left"),
        latest["cum_total"].alias("cum_total"),
        "previous_edition",
        previous_total.alias("previous_cum_total"),
        try_divide(latest["cum_total"] - previous_total, previous_total).alias(
            "growth"
        ),
    )


def pace(requests: DataFrame, training: DataFrame) -> DataFrame:
    """Compare each target's latest progress with its training peers at the same elapsed fraction."""
    targets = requests.select(
        "request_id",
        "campaign",
        col("latest.x").alias("elapsed"),
        col("latest.y").alias("progress_base"),
    )
    comparable_days = F.filter("days", lambda day: day["x"] <= col("elapsed"))
    peer_stats = (
        training.where(~col("is_target"))
        .join(targets.select("request_id", "elapsed"), "request_id")
        .withColumn("value", try_element_at(comparable_days, lit(-1))["y"])
        .groupBy("request_id")
        .agg(
            count("*").alias("peers"),
            F.min("value").alias("peer_min"),
            avg("value").alias("peer_mean"),
            F.max("value").alias("peer_max"),
        )
    )
    return (
        targets.join(peer_stats, "request_id", "left")
        .withColumn("peers", coalesce_zero("peers"))
        .withColumn("pace", try_divide("progress_base", "peer_mean"))
    )
