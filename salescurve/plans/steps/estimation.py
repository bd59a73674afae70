"""Intermediate steps from requests and models to published estimates.

Views that need a model use the baseline polynomial, so their results can be checked by hand.
"""

from pyspark.sql import DataFrame, SparkSession

from salescurve.operators import estimates
from salescurve.plans.models import build_forecaster
from salescurve.rules import BASELINE_DEGREE, RUN_FEEDS
from salescurve.sources.inputs import Inputs, Location, union_all
from salescurve.sources.schemas import (
    PUBLISHED_FORECAST_SCHEMA,
    REQUEST_FORECAST_SCHEMA,
    conform_to_schema,
)

_DAY = ("request_id", "days_left")


def horizons(spark: SparkSession, source: Location) -> DataFrame:
    """Return the forecast horizon, in days, for each accepted request."""
    accepted = build_forecaster(Inputs(spark, source)).accepted()
    return accepted.select("request_id", "campaign", "campaign_id", "horizon")


def day_grid(spark: SparkSession, source: Location) -> DataFrame:
    """Return each forecast day with the elapsed fraction at which the model is evaluated."""
    accepted = build_forecaster(Inputs(spark, source)).accepted()
    return estimates.explode_forecast_days(accepted).select(*_DAY, "elapsed")


def day_dates(spark: SparkSession, source: Location) -> DataFrame:
    """Return each forecast day's calendar date, counted back from the draw date."""
    accepted = build_forecaster(Inputs(spark, source)).accepted()
    return estimates.explode_forecast_days(accepted).select(
        *_DAY, "draw_date", "forecast_date"
    )


def donors(spark: SparkSession, source: Location) -> DataFrame:
    """Return each request's fallback campaign for membership sales."""
    fallback_campaign = estimates.fallback_campaign_name().alias("donor")
    return (
        Inputs(spark, source)
        .requests()
        .select("request_id", "campaign", fallback_campaign)
    )


def membership_sources(spark: SparkSession, source: Location) -> DataFrame:
    """Return the campaign whose membership sales each accepted request actually uses."""
    accepted = build_forecaster(Inputs(spark, source)).accepted(membership=True)
    return accepted.select("request_id", "source_campaign", "from_donor")


def matched_members(spark: SparkSession, source: Location) -> DataFrame:
    """Look up each forecast day's membership sales; null where the source campaign has none."""
    forecast_days = estimates.explode_forecast_days(
        build_forecaster(Inputs(spark, source)).member_requests()
    )
    return estimates.look_up_membership(forecast_days).select(*_DAY, "member_tickets")


def filled_members(spark: SparkSession, source: Location) -> DataFrame:
    """Return each forecast day's membership sales, filling nulls with 0."""
    return estimates.fill_membership(matched_members(spark, source))


def scaled_estimates(spark: SparkSession, source: Location) -> DataFrame:
    """Return each day's estimated progress and cumulative tickets (progress times issue size)."""
    forecast = _forecast_baseline(Inputs(spark, source))
    return forecast.select(*_DAY, "est_progress", "issue_size", "est_cum_tickets")


def lifted_estimates(
    spark: SparkSession, source: Location, amount: int = 100
) -> DataFrame:
    """Return the cumulative estimates with an end-of-campaign uplift applied."""
    return _forecast_baseline(Inputs(spark, source), amount).select(
        *_DAY, "uplift", "est_cum_tickets"
    )


def daily_estimates(spark: SparkSession, source: Location) -> DataFrame:
    """Return the day-over-day change in estimated progress and tickets."""
    return _forecast_baseline(Inputs(spark, source)).select(
        *_DAY, "est_daily_progress", "est_daily_tickets"
    )


def member_estimates(spark: SparkSession, source: Location) -> DataFrame:
    """Return membership sales alongside the estimates that include them."""
    forecast = _forecast_baseline_with_membership(Inputs(spark, source))
    return forecast.select(
        *_DAY, "member_tickets", "est_cum_tickets", "est_daily_tickets"
    )


def all_runs(spark: SparkSession, source: Location) -> DataFrame:
    """Forecast each run independently, as in production, and union the results."""
    inputs = Inputs(spark, source)
    forecasts = (_forecast_baseline_with_membership(inputs, [run]) for run in RUN_FEEDS)
    return union_all(
        df.select("run_name", *REQUEST_FORECAST_SCHEMA.names) for df in forecasts
    )


def published_rows(spark: SparkSession, source: Location) -> DataFrame:
    """Conform the estimates to the published forecast schema."""
    return conform_to_schema(
        _forecast_baseline_with_membership(Inputs(spark, source)),
        PUBLISHED_FORECAST_SCHEMA,
    )


def _forecast_baseline(inputs: Inputs, uplift: int = 0) -> DataFrame:
    forecaster = build_forecaster(inputs)
    return forecaster.plain(forecaster.models_of_degree(BASELINE_DEGREE), uplift)


def _forecast_baseline_with_membership(
    inputs: Inputs, runs: list[str] | None = None
) -> DataFrame:
    forecaster = build_forecaster(inputs, runs)
    return forecaster.with_membership(forecaster.models_of_degree(BASELINE_DEGREE))
