"""Polynomial least-squares regression for all requests: with intercept, unweighted, unregularized."""

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from salescurve.functions import least_squares
from salescurve.functions.least_squares import (
    leave_one_out_factors,
    design_matrix,
    factor_of,
)
from salescurve.operators.blocks import (
    MERGE_WIDTH,
    TrainingBlocks,
    centred_x,
    merge_level,
    point_ordinals,
    serialize_summary,
    get_x_range,
    point_keys,
    unpack,
    with_parent,
)
from salescurve.operators.numpy_tasks import (
    ColumnValues,
    flat_map_groups,
    sort_group_by,
)
from salescurve.rules import BASELINE_DEGREE, MAX_DEGREE
from salescurve.sources.scratch import materialize

# Schema of a fitted model: training row count, training RMSE and coefficients.
FIT_SCHEMA_DDL = "fit_rows long, rmse double, coefficients array<double>"


def fit_fixed_degree(blocks: TrainingBlocks, degree: int) -> DataFrame:
    """Fit one model of the given degree per request, using all its training points."""
    if degree < 0:
        raise ValueError("the degree cannot be negative")
    rows = blocks.rows.withColumn("degree", lit(degree).cast("long"))
    return _fit_models(replace(blocks, rows=rows), ["degree"])


def fit_selected_degrees(blocks: TrainingBlocks, model_params: DataFrame) -> DataFrame:
    """Fit a model of each `model_params` row's `degree`, excluding any point at `left_out_ordinal`."""
    passthrough_cols = [name for name in model_params.columns if name != "request_id"]
    return _fit_models(blocks.joined(model_params, ["request_id"]), passthrough_cols)


def fit_single_block(block: ColumnValues) -> ColumnValues:
    """Fit a single-block request in the current task and return the `FIT_SCHEMA_DDL` columns."""
    return _solve_model(block, _compute_training_factor(block))


def compute_design_terms(blocks: TrainingBlocks, degree: int) -> DataFrame:
    """Compute each point's Chebyshev `terms` over the selling period, for degrees 0 to `degree`."""
    return blocks.map(
        lambda block: block
        | {"terms": list(_build_design_matrix(block, degree)[:, :-1])},
        "request_id long, campaign string, days_left long, x double, terms array<double>",
        **point_keys(),
    )


def _fit_models(blocks: TrainingBlocks, passthrough_cols: Sequence[str]) -> DataFrame:
    return blocks.solve(
        _compute_training_factor,
        factor_of,
        _solve_model,
        FIT_SCHEMA_DDL,
        passthrough_cols,
    )


def _compute_training_factor(block: ColumnValues) -> np.ndarray:
    """Factorize the design matrix over the observed x range, keeping early-campaign fits accurate."""
    train_mask = point_ordinals(block) != block.get("left_out_ordinal", -1)
    x = centred_x(block, block["x_low"], block["x_high"])
    return factor_of(
        design_matrix(x[train_mask], block["y"][train_mask], block["degree"])
    )


def _solve_model(request: ColumnValues, factor: np.ndarray) -> ColumnValues:
    num_rows = request["points"] - ("left_out_ordinal" in request)
    coefficients = least_squares.solve_coefficients(factor)
    rmse = np.linalg.norm(factor @ np.append(coefficients, -1)) / np.sqrt(num_rows)
    return {"fit_rows": num_rows, "rmse": rmse, "coefficients": [coefficients]}


def profile_degrees(blocks: TrainingBlocks, max_degree: int = MAX_DEGREE) -> DataFrame:
    """Compute training metrics per request and degree, except for ill-conditioned (`shaky`) fits."""
    degrees = np.arange(1, max_degree + 1)

    def compute_metrics(request: ColumnValues, factor: np.ndarray) -> ColumnValues:
        is_ill_conditioned = degrees >= least_squares.first_ill_conditioned_degree(
            factor
        )
        total_sum_squares, *errors = least_squares.squared_errors(factor)
        errors = np.where(is_ill_conditioned, np.nan, errors)
        has_variance = least_squares.has_variance(
            total_sum_squares, factor[:, -1] @ factor[:, -1]
        )
        return {
            "degree": degrees,
            "shaky": is_ill_conditioned,
            "rmse": np.sqrt(errors / request["points"]),
            "r2": 1 - errors / (total_sum_squares if has_variance else np.nan),
        }

    ddl = "degree long, shaky boolean, rmse double, r2 double"
    return blocks.solve(
        lambda block: factor_of(_build_design_matrix(block, max_degree)),
        factor_of,
        compute_metrics,
        ddl,
    )


def cross_validate(blocks: TrainingBlocks, max_degree: int = MAX_DEGREE) -> DataFrame:
    """Compute each degree's `cv_rmse` using leave-one-campaign-out cross-validation.

    It is null if any fold's fit is ill-conditioned. Single-campaign requests produce no rows. Each
    block scores its own campaigns, with the request's other blocks summarized in the `rest` factor.
    """

    def score_block(block: ColumnValues) -> ColumnValues:
        design = _build_design_matrix(block, max_degree)
        folds = np.split(design, np.cumsum(block["sizes"])[:-1])
        complement_factor = design[:0] if block["whole"] else unpack(block["rest"])
        errors = sum(
            map(
                least_squares.prediction_errors,
                leave_one_out_factors(folds, complement_factor),
                folds,
            )
        )
        return block | {
            "folds": len(folds),
            "degree": np.arange(max_degree + 1),
            "errors": errors,
        }

    if blocks.most_blocks > 1:
        factors = blocks.block_summaries(
            lambda block: factor_of(_build_design_matrix(block, max_degree))
        )
        complement_factors = _compute_leave_one_out_factors(factors, blocks.most_blocks)
        blocks = blocks.joined(complement_factors, ["request_id", "block"], "left")
    block_errors = blocks.map(
        score_block,
        "request_id long, points long, folds long, degree long, errors double",
        sizes=transform("curves", lambda curve: size(curve["days"])),
    )
    rmse = when(count("errors") == count("*"), sqrt(F.sum("errors") / F.max("points")))
    return (
        block_errors.where(col("degree") > 0)
        .groupBy("request_id", "degree")
        .agg(F.sum("folds").alias("folds"), rmse.alias("cv_rmse"))
        .where(col("folds") > 1)
    )


def fit_cross_validated(
    blocks: TrainingBlocks, max_degree: int = MAX_DEGREE
) -> DataFrame:
    """Fit one model per request on all its points, using the degree with the lowest `cv_rmse`.

    Requests that cannot be cross-validated fall back to the baseline degree.
    """
    best_degree = min_by("degree", struct(F.round("cv_rmse", 9), "degree")).alias(
        "degree"
    )
    selected_degrees = (
        cross_validate(blocks, max_degree)
        .dropna()
        .groupBy("request_id")
        .agg(best_degree)
    )
    requests = blocks.rows.select("request_id").distinct()
    return fit_selected_degrees(
        blocks,
        requests.join(selected_degrees, "request_id", "left").fillna(BASELINE_DEGREE),
    )


def _compute_leave_one_out_factors(factors: DataFrame, max_blocks: int) -> DataFrame:
    """Compute `rest` for each block: the merged factor of all other blocks in its request.

    Each node of the merge tree combines its siblings' factors with its parent's leave-one-out
    factor, so a task only processes the children of one parent at a time.
    """

    def merge_sibling_factors(siblings: ColumnValues) -> ColumnValues:
        siblings = sort_group_by(siblings, "block")
        sibling_factors = [unpack(summary) for summary in siblings["summary"]]
        parent_complement = (
            unpack(siblings["beyond"][0])
            if "beyond" in siblings
            else sibling_factors[0][:0]
        )
        return siblings | {
            "rest": [
                serialize_summary(factor)
                for factor in leave_one_out_factors(sibling_factors, parent_complement)
            ]
        }

    parent_key = ["request_id", "parent"]
    if max_blocks > MERGE_WIDTH:
        factors = materialize(factors)
        parent_complements = _compute_leave_one_out_factors(
            merge_level(factors, factor_of), math.ceil(max_blocks / MERGE_WIDTH)
        )
        children = with_parent(factors).join(
            parent_complements.toDF(*parent_key, "beyond"), parent_key
        )
    else:
        children = with_parent(factors)
    return flat_map_groups(
        children.groupBy(parent_key),
        merge_sibling_factors,
        "request_id long, block long, rest binary",
    )


def _build_design_matrix(block: ColumnValues, degree: int) -> np.ndarray:
    """Build a design matrix over the full period; it is ill-conditioned unless the points span it."""
    return design_matrix(centred_x(block, *get_x_range(block)), block["y"], degree)
