"""Generate daily estimates from validated requests and their models.

A sale with a mistyped year can stretch a forecast over centuries, so each request's days are
generated and processed in independent ranges of bounded length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_filter,
    map_values,
    posexplode,
    sequence,
    transform,
    try_element_at,
    when,
)

from salescurve.functions.dates import campaign_day_key, subtract_days
from salescurve.functions.measures import elapsed_fraction, coalesce_zero
from salescurve.functions.polynomials import MODEL_COLUMNS, evaluate_polynomial
from salescurve.rules import FINAL_DAYS
from salescurve.session import get_shuffle_partitions

RANGE_DAYS = 4096

_RANGE = ("request_id", "first_day")


def split_day_ranges(requests: DataFrame) -> DataFrame:
    """Split each request into one row per day range, from `first_day` down to `last_day`.

    Repartitioning while each range is still one row avoids a shuffle for the downstream window.
    The partition count is explicit because Spark cannot estimate the row count after the explode.
    """
    first_days = sequence("horizon", lit(1), lit(-RANGE_DAYS))
    return (
        requests.withColumn("first_day", explode(first_days))
        .repartition(get_shuffle_partitions(requests.sparkSession), *_RANGE)
        .withColumn("last_day", greatest(col("first_day") - RANGE_DAYS + 1, lit(1)))
    )


def range_elapsed_fractions() -> Column:
    """Return an array of elapsed fractions for the day before a range and each day in it."""
    days = sequence(col("first_day") + 1, "last_day", lit(-1))
    return transform(
        days, lambda days_left: elapsed_fraction(col("horizon"), days_left)
    )


def explode_forecast_days(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per `days_left`, from `horizon` down to 1 (the draw date).

    This differs from curves, where day 1 is the day before the close date. Adds `elapsed`,
    `forecast_date` and `campaign_day_id`.
    """
    return _explode_day_ranges(split_day_ranges(requests))


def explode_progress_days(ranges: DataFrame, progress: Column) -> DataFrame:
    """Explode the output of `split_day_ranges` into daily progress estimates.

    `progress` is an array aligned with `range_elapsed_fractions`. Adds `est_progress` and its daily
    difference, `est_daily_progress`. The two are equal on the first day of the forecast.
    """
    values, index = col("values"), col("index")
    previous = when(col("days_left") < col("horizon"), values[index]).otherwise(0.0)
    current = values[index + 1]
    estimates = {"est_progress": current, "est_daily_progress": current - previous}
    return (
        _explode_day_ranges(ranges.withColumn("values", progress))
        .withColumns(estimates)
        .drop("values")
    )


def predict_progress(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Predict daily progress for requests that have a model. See `explode_progress_days`."""
    requests_with_models = requests.join(
        models.select("request_id", "degree", *MODEL_COLUMNS), "request_id"
    )
    return explode_progress_days(
        split_day_ranges(requests_with_models),
        evaluate_polynomial(range_elapsed_fractions()),
    ).drop(*MODEL_COLUMNS)


def _explode_day_ranges(ranges: DataFrame) -> DataFrame:
    days_left = posexplode(sequence("first_day", "last_day", lit(-1)))
    forecast_date = subtract_days("draw_date", col("days_left") - 1)
    return ranges.select("*", days_left.alias("index", "days_left")).withColumns(
        {
            "elapsed": elapsed_fraction(col("horizon"), col("days_left")),
            "forecast_date": forecast_date,
            "campaign_day_id": campaign_day_key(forecast_date, col("campaign_id")),
        }
    )


def scale_to_tickets(days: DataFrame) -> DataFrame:
    """Scale cumulative and daily progress to tickets by issue size, without rounding or clamping."""
    return days.withColumns(
        {
            "est_cum_tickets": col("est_progress") * col("issue_size"),
            "est_daily_tickets": col("est_daily_progress") * col("issue_size"),
        }
    )


def add_uplift(days: DataFrame, amount: int, final_days: int = FINAL_DAYS) -> DataFrame:
    """Add `amount` to cumulative tickets on all final days and to daily tickets on the first one."""
    uplift = when(col("days_left") <= final_days, amount).otherwise(0).cast("long")
    is_uplift_start = col("days_left") == least("horizon", lit(final_days))
    return days.withColumns(
        {
            "uplift": uplift,
            "est_cum_tickets": col("est_cum_tickets") + uplift,
            "est_daily_tickets": col("est_daily_tickets")
            + when(is_uplift_start, amount).otherwise(0),
        }
    )


def fallback_campaign_name() -> Column:
    """Return the fallback campaign for membership sales: the second-to-last in `training`."""
    return try_element_at("training", lit(-2))


def with_membership_source(requests: DataFrame) -> DataFrame:
    """Add `source_campaign`: the target if it has membership sales, otherwise the fallback.

    `from_donor` flags the requests that use the fallback.
    """
    source = when(col("has_members"), col("campaign")).otherwise(
        fallback_campaign_name()
    )
    return requests.withColumns(
        {"source_campaign": source, "from_donor": ~col("has_members")}
    )


def attach_members(requests: DataFrame, series: DataFrame) -> DataFrame:
    """Join the `members` map of each request's source campaign; null if it has no curve."""
    sources = series.select(
        "run_name", col("campaign").alias("source_campaign"), "members"
    )
    return requests.join(sources, ["run_name", "source_campaign"], "left")


def look_up_membership(days: DataFrame) -> DataFrame:
    """Replace the `members` map with the unscaled `member_tickets` for each `days_left`, or null.

    The first day of each range also gets `earlier_members`, the total from all preceding ranges.
    """
    first_day = col("first_day")
    prior_sales = map_filter(
        "members", lambda day, _: day.between(first_day + 1, col("horizon"))
    )
    prior_total = aggregate(
        map_values(prior_sales), lit(0).cast("long"), lambda acc, x: acc + x
    )
    membership_columns = {
        "member_tickets": try_element_at("members", col("days_left")),
        "earlier_members": when(col("days_left") == first_day, prior_total),
    }
    return days.withColumns(membership_columns).drop("members")


def fill_membership(days: DataFrame) -> DataFrame:
    """Fill null `member_tickets` with 0."""
    return days.withColumn("member_tickets", coalesce_zero("member_tickets"))


def overlay_membership(days: DataFrame) -> DataFrame:
    """Add `member_tickets` to the daily estimate, and their running total to the cumulative one."""
    range_window = Window.partitionBy(*_RANGE).orderBy(desc("days_left"))
    cumulative_member_tickets = F.sum(
        col("member_tickets") + coalesce_zero("earlier_members")
    ).over(range_window)
    return days.withColumns(
        {
            "est_daily_tickets": col("est_daily_tickets") + col("member_tickets"),
            "est_cum_tickets": col("est_cum_tickets") + cumulative_member_tickets,
        }
    )
