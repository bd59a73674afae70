"""Daily forecasts for requests across all runs. Estimates are never rounded or clamped."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salescurve.forecaster import Forecaster
from salescurve.operators import estimates, evaluation, replays
from salescurve.operators.catalog import to_request_rows, derive_requests
from salescurve.operators.continuations import anchored, forecast_member_tickets
from salescurve.operators.monotone import predict_isotonic_progress
from salescurve.operators.regression import fit_cross_validated
from salescurve.operators.search import SearchSpace
from salescurve.plans.curves import national_curves
from salescurve.plans.models import MODEL_TABLE, build_forecaster
from salescurve.rules import BASELINE_DEGREE, DEFAULT_AS_OF, MAX_DEGREE
from salescurve.session import run_concurrently
from salescurve.sources.inputs import Inputs, Location
from salescurve.sources.outputs import Destination, resolve_outputs
from salescurve.sources.scratch import materialize

_DAY = ("request_id", "campaign_id", "campaign", "days_left")
_TICKETS = ("est_cum_tickets", "est_daily_tickets")
_DATE = ("forecast_date", "campaign_day_id")


def forecast_calendar(spark: SparkSession, source: Location) -> DataFrame:
    """Return each request's forecast days with their elapsed fraction, date and key."""
    requests = build_forecaster(Inputs(spark, source)).accepted()
    return estimates.explode_forecast_days(requests).select(*_DAY, "elapsed", *_DATE)


def membership_series(spark: SparkSession, source: Location) -> DataFrame:
    """Return membership sales per forecast day from the target, falling back to its donor."""
    forecast_days = estimates.explode_forecast_days(
        build_forecaster(Inputs(spark, source)).member_requests()
    )
    forecast_days = estimates.fill_membership(
        estimates.look_up_membership(forecast_days)
    )
    return forecast_days.select(
        "request_id", "days_left", "source_campaign", "from_donor", "member_tickets"
    )


def forecast_plain(
    spark: SparkSession,
    source: Location,
    destination: Destination = None,
    feature: str = "elapsed",
    label: str = "progress_base",
    space: SearchSpace = SearchSpace(),
) -> DataFrame:
    """Forecast progress and tickets without membership sales, and report rejected requests."""
    forecaster = build_forecaster(
        Inputs(spark, source), feature=feature, label=label, space=space
    )
    outputs = resolve_outputs(spark, destination)
    rejected = forecaster.rejected()
    write_report = partial(outputs.report, "plain_rejected_requests", rejected)
    forecast, _ = run_concurrently(spark, forecaster.plain, write_report)
    return forecast.select(
        *_DAY, "elapsed", "est_progress", *_TICKETS, "est_daily_progress", *_DATE
    )


def forecast_membership(
    spark: SparkSession,
    source: Location,
    destination: Destination = None,
    feature: str = "elapsed",
    label: str = "progress_base",
    space: SearchSpace = SearchSpace(),
) -> DataFrame:
    """Forecast tickets with membership sales added, and report rejected requests."""
    forecaster = build_forecaster(
        Inputs(spark, source), feature=feature, label=label, space=space
    )
    outputs = resolve_outputs(spark, destination)
    rejected = forecaster.rejected(membership=True)
    write_report = partial(outputs.report, "membership_rejected_requests", rejected)
    forecast, _ = run_concurrently(spark, forecaster.with_membership, write_report)
    return forecast.select(*_DAY, *_TICKETS, *_DATE)


def forecast_from_stored_models(
    spark: SparkSession, source: Location, destination: Destination
) -> DataFrame:
    """Forecast tickets with membership sales using the models saved by `fitted_models`."""
    models = resolve_outputs(spark, destination).read_table(spark, MODEL_TABLE)
    forecast = build_forecaster(Inputs(spark, source)).with_membership(models)
    return forecast.select(*_DAY, *_TICKETS, *_DATE)


def forecast_fixed_degree(
    spark: SparkSession, source: Location, degree: int = BASELINE_DEGREE
) -> DataFrame:
    """Forecast tickets with membership sales using a fixed degree, as a deterministic baseline."""
    forecaster = build_forecaster(Inputs(spark, source))
    forecast = forecaster.with_membership(forecaster.models_of_degree(degree))
    return forecast.select(*_DAY, *_TICKETS, *_DATE)


def forecast_cross_validated(
    spark: SparkSession, source: Location, max_degree: int = MAX_DEGREE
) -> DataFrame:
    """Forecast with the degree chosen by cross-validation over campaigns, not a single holdout."""
    forecaster = build_forecaster(Inputs(spark, source))
    forecast = forecaster.with_membership(
        fit_cross_validated(forecaster.blocks, max_degree)
    )
    return forecast.select(*_DAY, "degree", *_TICKETS, *_DATE)


def forecast_editions_on_sale(
    spark: SparkSession,
    source: Location,
    as_of: date = DEFAULT_AS_OF,
    run: str = "national",
    space: SearchSpace = SearchSpace(),
) -> DataFrame:
    """Forecast every edition on sale using requests derived automatically from the catalog."""
    inputs = Inputs(spark, source)
    derived_requests = derive_requests(inputs.table("raffle_editions"), as_of)
    forecaster = build_forecaster(
        inputs, [run], materialize(to_request_rows(derived_requests, run)), space=space
    )
    return forecaster.with_membership().select(*_DAY, *_TICKETS, *_DATE)


def forecast_total_progress(
    spark: SparkSession, source: Location, space: SearchSpace = SearchSpace()
) -> DataFrame:
    """Forecast all channels with one fit on total progress, without adding membership sales."""
    forecast = build_forecaster(
        Inputs(spark, source), label="progress_total", space=space
    ).plain()
    day_cols = ("request_id", "campaign", "days_left", "elapsed", "forecast_date")
    return forecast.select(*day_cols, "degree", "est_progress", *_TICKETS)


def forecast_final_days_uplift(
    spark: SparkSession,
    source: Location,
    amount: int = 100,
    space: SearchSpace = SearchSpace(),
) -> DataFrame:
    """Forecast tickets with membership sales and an uplift on the last two days."""
    forecast = build_forecaster(Inputs(spark, source), space=space).with_membership(
        uplift=amount
    )
    day_cols = ("request_id", "campaign", "days_left", "forecast_date")
    return forecast.select(*day_cols, "uplift", *_TICKETS)


def forecast_bands(
    spark: SparkSession, source: Location, space: SearchSpace = SearchSpace()
) -> DataFrame:
    """Return each plain forecast with lower and upper bounds based on its training residuals."""
    forecaster = build_forecaster(Inputs(spark, source), space=space)
    models = materialize(forecaster.models)
    training_predictions = evaluation.predict_points(forecaster.training, models)
    return evaluation.with_prediction_bands(
        forecaster.plain(models), training_predictions
    ).select(
        "request_id",
        "days_left",
        "forecast_date",
        "points",
        "est_cum_tickets",
        "low_tickets",
        "high_tickets",
    )


def monotone_forecast(spark: SparkSession, source: Location) -> DataFrame:
    """Forecast without membership sales using isotonic (non-decreasing) regression."""
    forecaster = build_forecaster(Inputs(spark, source))
    forecast = predict_isotonic_progress(
        forecaster.accepted(), forecaster.accepted_training
    )
    return estimates.scale_to_tickets(forecast).select(
        "request_id",
        "campaign",
        "days_left",
        "forecast_date",
        "est_progress",
        *_TICKETS
    )


def anchored_forecast(
    spark: SparkSession, source: Location, space: SearchSpace = SearchSpace()
) -> DataFrame:
    """Anchor each forecast to the target's actual sales level, which the model ignores."""
    forecaster = build_forecaster(Inputs(spark, source), space=space)
    forecast = anchored(
        forecaster.with_membership(), forecaster.accepted(), forecaster.series
    )
    return forecast.select(*_DAY, *_DATE, "is_actual", "model_cum_tickets", *_TICKETS)


def membership_outlook(spark: SparkSession, source: Location) -> DataFrame:
    """Forecast the remaining membership tickets from each request's training campaigns."""
    forecaster = build_forecaster(Inputs(spark, source))
    forecast = forecast_member_tickets(
        forecaster.accepted(), forecaster.training, forecaster.series
    )
    member_cols = (
        "member_so_far",
        "est_daily_member_tickets",
        "est_cum_member_tickets",
    )
    return forecast.select(
        "request_id", "campaign", "days_left", "forecast_date", "peers", *member_cols
    )


def forecast_method_comparison(
    spark: SparkSession,
    source: Location,
    as_of: date = DEFAULT_AS_OF,
    percentages: tuple[int, ...] = (25, 50, 75),
    space: SearchSpace = SearchSpace(),
) -> DataFrame:
    """Backtest finished editions at each elapsed percentage and rank methods by final error."""
    inputs = Inputs(spark, source)
    curves = materialize(national_curves(inputs))
    requests = replays.build_backtest_requests(
        curves, inputs.table("raffle_editions"), as_of, percentages
    )
    backtest_curves = replays.truncate_target_curves(curves, requests)
    peer_curves = backtest_curves.where(col("campaign") != col("target"))
    requests = materialize(requests.join(peer_curves, "run_name", "semi"))
    forecaster = Forecaster(backtest_curves, requests, space=space, any_run=True)
    search_forecast = forecaster.with_membership(materialize(forecaster.models))
    cv_models = fit_cross_validated(forecaster.blocks, space.max_degree)
    forecasts_by_method = {
        "searched": search_forecast,
        "anchored": anchored(search_forecast, forecaster.accepted(), forecaster.series),
        "cross_validated": forecaster.with_membership(cv_models),
        "cubic": forecaster.with_membership(
            forecaster.models_of_degree(BASELINE_DEGREE)
        ),
    }
    backtest_cols = ("product_id", "edition", "campaign", "pct", "method", "degree")
    result_cols = ("sold_so_far", "actual_final", "est_final", "error", "place")
    return replays.rank_methods(requests, forecasts_by_method).select(
        *backtest_cols, *result_cols
    )
