"""Jobs for training data preparation, model selection and model evaluation."""

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from salescurve.forecaster import Forecaster
from salescurve.functions.polynomials import evaluate_polynomial
from salescurve.operators import evaluation, regression, search
from salescurve.operators.curves import get_run_feeds
from salescurve.operators.requests import explode_training_points
from salescurve.operators.search import SearchSpace
from salescurve.plans.sales import load_usable_catalog
from salescurve.rules import MAX_DEGREE, RUN_FEEDS, NUM_SEEDS
from salescurve.sources.inputs import Inputs, Location
from salescurve.sources.outputs import Destination, resolve_outputs

MODEL_TABLE = "models"


def build_forecaster(
    inputs: Inputs,
    runs: Collection[str] | None = None,
    requests: DataFrame | None = None,
    lines: DataFrame | None = None,
    **settings: Any,
) -> Forecaster:
    """Build a `Forecaster`, defaulting to all runs and the requests and feed lines in `inputs`."""
    requests = inputs.requests(runs) if requests is None else requests
    runs = runs or tuple(RUN_FEEDS)
    return Forecaster.from_feeds(
        inputs.feed_lines(get_run_feeds(runs)) if lines is None else lines,
        load_usable_catalog(inputs),
        requests,
        runs,
        membership_channel=inputs.codes.membership_channel,
        **settings,
    )


def request_validation(spark: SparkSession, source: Location) -> DataFrame:
    """Return each forecast request's validation status, without fitting any models."""
    validated = build_forecaster(Inputs(spark, source)).validated
    return validated.select(
        "request_id", "target_rows", "training_rows", "status", "lacks_donor"
    )


def training_sets(spark: SparkSession, source: Location) -> DataFrame:
    """Return each request's training points, excluding the target's latest (incomplete) day."""
    return explode_training_points(build_forecaster(Inputs(spark, source)).training)


def holdout_splits(
    spark: SparkSession, source: Location, seeds: int = NUM_SEEDS
) -> DataFrame:
    """Return each training point's shuffled position per seed; the first ones form the holdout."""
    blocks = build_forecaster(Inputs(spark, source)).blocks
    return search.assign_shuffle_positions(blocks, seeds).drop("points")


def degree_fit_profile(
    spark: SparkSession, source: Location, max_degree: int = MAX_DEGREE
) -> DataFrame:
    """Compute fit metrics per degree on each full training set and flag unreliable fits."""
    profile = regression.profile_degrees(
        build_forecaster(Inputs(spark, source)).blocks, max_degree
    )
    return profile.select("request_id", "degree", "points", "shaky", "rmse", "r2")


def candidate_scores(
    spark: SparkSession, source: Location, space: SearchSpace = SearchSpace()
) -> DataFrame:
    """Compute the holdout R-squared for every seed and degree in each search's first round."""
    blocks = build_forecaster(Inputs(spark, source)).blocks
    scores = search.score_candidates(blocks, space.first_round())
    train_rows = (col("points") - col("test_rows")).alias("train_rows")
    return scores.select("request_id", "seed", "degree", train_rows, "test_rows", "r2")


def model_selection(
    spark: SparkSession,
    source: Location,
    space: SearchSpace = SearchSpace(),
    places: int = 3,
) -> DataFrame:
    """Return each request's top grid search candidates and the number of rounds run."""
    top_candidates = search.run_grid_search(
        build_forecaster(Inputs(spark, source)).blocks, space, places
    )
    return top_candidates.select(
        "request_id", "place", "round_no", "seed", "degree", "r2", "rounds_run"
    )


def fitted_models(
    spark: SparkSession,
    source: Location,
    destination: Destination = None,
    space: SearchSpace = SearchSpace(),
) -> DataFrame:
    """Select, refit and store one model per request, then summarize the stored models."""
    forecaster = build_forecaster(Inputs(spark, source), space=space)
    left_out_lookup = forecaster.blocks.points().select(
        "request_id",
        *(
            col(name).alias(f"left_out_{name}")
            for name in ("ordinal", "campaign", "days_left")
        ),
    )
    models = forecaster.models.join(left_out_lookup, ["request_id", "left_out_ordinal"])
    eval_points = {"est_start": 0.0, "est_half": 0.5, "est_final": 1.0}
    predictions = evaluate_polynomial(lit(list(eval_points.values())))
    stored_models = resolve_outputs(spark, destination).replace_table(
        MODEL_TABLE, models
    )
    return stored_models.select(
        "request_id",
        "seed",
        "degree",
        "left_out_campaign",
        "left_out_days_left",
        "fit_rows",
        "rmse",
        *(predictions[index].alias(name) for index, name in enumerate(eval_points)),
    )


def forecast_backtest(
    spark: SparkSession, source: Location, space: SearchSpace = SearchSpace()
) -> DataFrame:
    """Measure the search's out-of-sample accuracy on a past campaign's held-out second half."""
    return evaluation.backtest(
        build_forecaster(Inputs(spark, source)).accepted_training, space
    )


def degree_cross_validation(
    spark: SparkSession, source: Location, max_degree: int = MAX_DEGREE
) -> DataFrame:
    """Cross-validate each polynomial degree, holding out whole campaigns."""
    return regression.cross_validate(
        build_forecaster(Inputs(spark, source)).blocks, max_degree
    )
