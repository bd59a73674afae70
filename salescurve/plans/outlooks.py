"""Planning and dashboard reports built on forecasts that include membership sales."""

from pyspark.sql import DataFrame, SparkSession

from salescurve.forecaster import Forecaster
from salescurve.operators import forecast_reports
from salescurve.operators.feeds import aggregate_daily_totals, prune_lines
from salescurve.operators.search import SearchSpace
from salescurve.plans.models import build_forecaster
from salescurve.plans.sales import load_usable_catalog
from salescurve.sources.inputs import Inputs, Location


def forecast_vs_actual(
    spark: SparkSession, source: Location, space: SearchSpace = SearchSpace()
) -> DataFrame:
    """Compare the national forecast with actual national sales by calendar date."""
    inputs = Inputs(spark, source)
    forecaster = build_forecaster(inputs, ["national"], space=space)
    requests = forecaster.accepted(membership=True)
    actuals = aggregate_daily_totals(prune_lines(inputs.feed_lines(), requests))
    return forecast_reports.compare_with_actuals(
        forecaster.with_membership(), requests, actuals
    )


def sellout_outlook(
    spark: SparkSession, source: Location, space: SearchSpace = SearchSpace()
) -> DataFrame:
    """Summarize each forecast: final sales, sellout day and days on which it decreases."""
    forecaster = build_forecaster(Inputs(spark, source), space=space)
    return forecast_reports.summarize_forecasts(forecaster.with_membership())


def monthly_revenue_forecast(
    spark: SparkSession, source: Location, space: SearchSpace = SearchSpace()
) -> DataFrame:
    """Estimate monthly tickets and revenue from each campaign's latest national forecast."""
    inputs = Inputs(spark, source)
    forecast = _forecast_latest_requests(
        build_forecaster(inputs, ["national"], space=space)
    )
    return forecast_reports.aggregate_monthly_revenue(
        forecast, load_usable_catalog(inputs)
    )


def implied_physical_forecast(
    spark: SparkSession, source: Location, space: SearchSpace = SearchSpace()
) -> DataFrame:
    """Derive physical sales from each campaign's latest national and digital forecasts."""
    forecast = _forecast_latest_requests(
        build_forecaster(Inputs(spark, source), space=space)
    )
    return forecast_reports.derive_physical_forecast(forecast)


def _forecast_latest_requests(forecaster: Forecaster) -> DataFrame:
    latest_requests = forecast_reports.get_latest_requests(
        forecaster.accepted(membership=True)
    )
    return forecaster.with_membership(
        forecaster.models.join(latest_requests, "request_id", "semi")
    )
