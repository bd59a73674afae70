"""Model evaluation: backtesting and prediction bands."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from salescurve.functions.measures import coalesce_zero
from salescurve.functions.polynomials import MODEL_COLUMNS, evaluate_polynomial
from salescurve.operators.blocks import BLOCK_ROWS, TrainingBlocks
from salescurve.operators.large_groups import prepare_for_skew_join, with_rank
from salescurve.operators.requests import compute_training_stats
from salescurve.operators.search import SearchSpace, fit_best_models
from salescurve.sources.scratch import materialize

# Number of equal stages in the selling period, each with its own prediction band.
STAGES = 10


def predict_points(training: DataFrame, models: DataFrame) -> DataFrame:
    """Return each data point with model metadata and `predicted` y, for requests with a model."""
    points_with_predictions = arrays_zip(
        "days", evaluate_polynomial(col("days.x")).alias("predicted")
    )
    metadata_columns = [*models.drop(*MODEL_COLUMNS).columns, "campaign"]
    points = training.join(models, "request_id").select(
        *metadata_columns, inline(points_with_predictions)
    )
    return points.select(*metadata_columns, "days.*", "predicted")


def backtest(
    training: DataFrame,
    search_space: SearchSpace,
    holdout_cutoff: float = 0.5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Rerun model selection per request, using the end of its latest past campaign as a holdout.

    The target's rows are excluded. Requests with no holdout rows or too few training rows are
    skipped.
    """
    past_campaigns = training.where(~col("is_target"))
    latest_campaign = max_by("campaign", struct("close_date", "campaign_id")).alias(
        "test_campaign"
    )

    def is_holdout(day: Column) -> Column:
        return (col("campaign") == col("test_campaign")) & (day["x"] > holdout_cutoff)

    split_df = materialize(
        past_campaigns.join(
            prepare_for_skew_join(
                past_campaigns.groupBy("request_id").agg(latest_campaign)
            ),
            "request_id",
        ).select(
            "request_id",
            "campaign",
            F.filter("days", lambda day: ~is_holdout(day)).alias("seen"),
            F.filter("days", is_holdout).alias("unseen"),
        )
    )
    train_df, test_df = (
        split_df.where(size(column) > 0).select(
            "request_id", "campaign", col(column).alias("days")
        )
        for column in ("seen", "unseen")
    )
    eligible_requests = (
        compute_training_stats(train_df)
        .where("has_enough")
        .join(test_df, "request_id", "semi")
    )
    train_df = train_df.join(materialize(eligible_requests), "request_id", "semi")
    blocks = TrainingBlocks.arrange(train_df, block_rows)
    return (
        predict_points(test_df, fit_best_models(blocks, search_space))
        .groupBy("request_id", col("campaign").alias("test_campaign"))
        .agg(
            F.max("points").alias("train_rows"),
            count("*").alias("test_rows"),
            F.max("degree").alias("degree"),
            F.max("selection_r2").alias("selection_r2"),
            avg(F.abs(col("y") - col("predicted"))).alias("mae"),
            min_by("y", "days_left").alias("actual_final"),
            min_by("predicted", "days_left").alias("est_final"),
        )
    )


def with_prediction_bands(
    forecast: DataFrame,
    predictions: DataFrame,
    lower_quantile: float = 0.1,
    upper_quantile: float = 0.9,
) -> DataFrame:
    """Add `low_tickets` and `high_tickets` from the quantiles of each stage's training residuals.

    `predictions` is the output of `predict_points`; `points` counts its rows in the day's stage.
    """
    residuals = predictions.select(
        "request_id",
        "campaign",
        "days_left",
        _stage_index("x").alias("stage"),
        (col("y") - col("predicted")).alias("residual"),
    )
    quantiles = _compute_stage_quantiles(
        residuals, {"low": lower_quantile, "high": upper_quantile}
    )
    bounds = {
        f"{bound}_tickets": col("est_cum_tickets") + col("issue_size") * col(bound)
        for bound in ("low", "high")
    }
    return (
        forecast.withColumn("stage", _stage_index("elapsed"))
        .join(quantiles, ["request_id", "stage"], "left")
        .withColumns({"points": coalesce_zero("points"), **bounds})
    )


def _stage_index(elapsed_column: str) -> Column:
    return least(floor(col(elapsed_column) * STAGES), lit(STAGES - 1))


def _compute_stage_quantiles(
    residuals: DataFrame, probabilities: dict[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated residual quantiles per request and stage.

    Spark's `percentile` would hold a whole group in memory, so each quantile is instead
    interpolated from two adjacent rows in a global ranking.
    """
    group_keys = ["request_id", "stage"]
    ranked = with_rank(residuals, [*group_keys, "residual", "campaign", "days_left"])
    interpolation_points = []
    for name, probability in probabilities.items():
        position = (col("points") - 1) * probability
        for rank_offset in (floor(position), floor(position) + 1):
            interpolation_points.append(
                struct(
                    lit(name).alias("quantile"),
                    (col("first") + rank_offset).alias("rank"),
                    (1 - F.abs(position - rank_offset)).alias("weight"),
                )
            )
    weighted_residual = col("weight") * col("residual")
    return (
        ranked.groupBy(*group_keys)
        .agg(F.min("rank").alias("first"), count("*").alias("points"))
        .select(*group_keys, "points", inline(array(*interpolation_points)))
        .join(ranked, [*group_keys, "rank"])
        .groupBy(*group_keys, "points")
        .agg(
            *(
                F.sum(when(col("quantile") == name, weighted_residual)).alias(name)
                for name in probabilities
            )
        )
    )
