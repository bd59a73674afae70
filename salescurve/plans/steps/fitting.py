"""Intermediate steps that fit models from sales curves and forecast requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, element_at

from salescurve.functions.polynomials import MODEL_COLUMNS
from salescurve.operators import regression, search
from salescurve.operators.evaluation import predict_points
from salescurve.operators.requests import explode_training_points, join_training_series
from salescurve.operators.search import SearchSpace
from salescurve.plans.models import build_forecaster
from salescurve.rules import BASELINE_DEGREE, HOLDOUT_FRACTIONS
from salescurve.sources.inputs import Inputs, Location

_POINT = ("request_id", "campaign", "days_left")
_CANDIDATE = ("round_no", "seed", "degree", "r2")


def listed_rows(spark: SparkSession, source: Location) -> DataFrame:
    """Return the curve rows of each request's listed campaigns, with the target's latest day."""
    forecaster = build_forecaster(Inputs(spark, source))
    return explode_training_points(
        join_training_series(forecaster.requests, forecaster.series)
    )


def target_rows(spark: SparkSession, source: Location) -> DataFrame:
    """Return the target campaign's training rows, which exclude its latest day."""
    return explode_training_points(
        build_forecaster(Inputs(spark, source)).training.where("is_target")
    )


def held_out_rows(
    spark: SparkSession,
    source: Location,
    seed: int = 1,
    fraction: float = HOLDOUT_FRACTIONS[0],
) -> DataFrame:
    """Return each training row's shuffled `position` and `held_out` flag for the given seed."""
    shuffled = search.assign_shuffle_positions(
        build_forecaster(Inputs(spark, source)).blocks, seed
    )
    position = element_at("positions", seed)
    is_held_out = position <= ceil(fraction * col("points"))
    return shuffled.select(
        *_POINT, position.alias("position"), is_held_out.alias("held_out")
    )


def point_terms(
    spark: SparkSession, source: Location, degree: int = BASELINE_DEGREE
) -> DataFrame:
    """Return each training row's Chebyshev terms up to `degree`, as used by the grid search."""
    return regression.compute_design_terms(
        build_forecaster(Inputs(spark, source)).blocks, degree
    )


def baseline_models(
    spark: SparkSession, source: Location, degree: int = BASELINE_DEGREE
) -> DataFrame:
    """Fit a polynomial of the given degree to each request's full training set."""
    models = build_forecaster(Inputs(spark, source)).models_of_degree(degree)
    return models.select("request_id", "degree", "fit_rows", "rmse", *MODEL_COLUMNS)


def baseline_values(
    spark: SparkSession, source: Location, degree: int = BASELINE_DEGREE
) -> DataFrame:
    """Return each training row with its prediction from the polynomial of the given degree."""
    forecaster = build_forecaster(Inputs(spark, source))
    predictions = predict_points(
        forecaster.training, forecaster.models_of_degree(degree)
    )
    return predictions.select(*_POINT, "x", "y", "predicted")


def holdout_scores(
    spark: SparkSession,
    source: Location,
    degree: int = BASELINE_DEGREE,
    seed: int = 1,
    fraction: float = HOLDOUT_FRACTIONS[0],
) -> DataFrame:
    """Return each request's holdout R-squared for one seed, fitting on the remaining rows."""
    blocks = build_forecaster(Inputs(spark, source)).blocks
    scores = search.score_candidates(blocks, SearchSpace((fraction,), seed, degree))
    selected_scores = scores.where((col("seed") == seed) & (col("degree") == degree))
    return selected_scores.select("request_id", "test_rows", "r2")


def all_candidates(
    spark: SparkSession, source: Location, space: SearchSpace = SearchSpace()
) -> DataFrame:
    """Return the score of every seed and degree in each search round run for a request."""
    scores = search.score_candidates(
        build_forecaster(Inputs(spark, source)).blocks, space
    )
    return scores.select("request_id", *_CANDIDATE)


def first_round_leaders(
    spark: SparkSession,
    source: Location,
    space: SearchSpace = SearchSpace(),
    places: int = 3,
) -> DataFrame:
    """Return each request's top candidates after the first grid search round."""
    blocks = build_forecaster(Inputs(spark, source)).blocks
    top_candidates = search.run_grid_search(blocks, space.first_round(), places)
    return top_candidates.select("request_id", "place", *_CANDIDATE)


def winners(
    spark: SparkSession, source: Location, space: SearchSpace = SearchSpace()
) -> DataFrame:
    """Return the best grid search candidate for each request."""
    best_candidates = search.run_grid_search(
        build_forecaster(Inputs(spark, source)).blocks, space
    )
    return best_candidates.select("request_id", *_CANDIDATE, "rounds_run")


def refitted_models(
    spark: SparkSession, source: Location, space: SearchSpace = SearchSpace()
) -> DataFrame:
    """Return the coefficients for each selected degree, refitted on all but one training row."""
    models = build_forecaster(Inputs(spark, source), space=space).models
    return models.select(
        "request_id", "seed", "degree", "fit_rows", "rmse", *MODEL_COLUMNS
    )
