"""Grid search: select each request's degree by R-squared on random holdouts, then refit the model.

A candidate combines a round (holdout size), a seed (holdout rows) and a degree. The best score is
the maximum over all holdouts, so it is an optimistically biased estimate; see `backtest`.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rint, row_number, transform

from salescurve import rules
from salescurve.functions.holdouts import (
    r_squared,
    compute_split_errors,
    compute_split_moments,
)
from salescurve.functions.shuffles import first_shuffled_ordinals, shuffled_positions
from salescurve.operators.blocks import (
    TrainingBlocks,
    centred_x,
    point_ordinals,
    extract_point_field,
    get_x_range,
    unpack,
)
from salescurve.operators.numpy_tasks import ColumnValues, flat_map_rows
from salescurve.operators.regression import (
    FIT_SCHEMA_DDL,
    fit_selected_degrees,
    fit_single_block,
)

# Scores are scaled by this and rounded before ranking, so floating-point noise cannot break ties.
_SCORE_ROUNDING_SCALE = 1e10

# Maps all of a request's scores to the indexes of the selected candidates.
CandidateSelector = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SearchSpace:
    """Parameter grid and early stopping threshold for the search.

    Attributes:
        fractions: the fraction of rows held out in each round.
        seeds: the number of seeds tried per round, starting from 1.
        max_degree: the highest polynomial degree tried per seed, starting from 1.
        target_r2: the search stops after the first round in which a score reaches this value.
    """

    fractions: tuple[float, ...] = rules.HOLDOUT_FRACTIONS
    seeds: int = rules.NUM_SEEDS
    max_degree: int = rules.MAX_DEGREE
    target_r2: float = rules.TARGET_R2

    def __post_init__(self) -> None:
        if not self.fractions or not all(
            0 < fraction < 1 for fraction in self.fractions
        ):
            raise ValueError("give at least one holdout fraction, each between 0 and 1")
        if min(self.seeds, self.max_degree) < 1:
            raise ValueError("seeds and max_degree must be at least 1")

    def first_round(self) -> Self:
        """Return a copy of this search space limited to the first round."""
        return replace(self, fractions=self.fractions[:1])

    def holdout_sizes(self, num_points: int) -> np.ndarray:
        """Return each round's holdout size, rounded up in double precision: 0.14 of 50 gives 8."""
        return np.ceil(np.multiply(self.fractions, num_points)).astype(int)

    def is_reached(self, scores: np.ndarray) -> bool:
        """Check whether any score reaches the early stopping threshold."""
        return bool((scores >= self.target_r2).any())

    def rounds_run(self, scores_by_round: Iterable[np.ndarray]) -> np.ndarray:
        """Stack scores through the round that stops the search, without consuming later rounds."""
        completed_rounds = []
        for scores in scores_by_round:
            completed_rounds.append(scores)
            if self.is_reached(scores):
                break
        return np.stack(completed_rounds)


def assign_shuffle_positions(
    blocks: TrainingBlocks, num_seeds: int = rules.NUM_SEEDS
) -> DataFrame:
    """Compute each point's 1-based `positions` in the permutations for seeds 1 to `num_seeds`.

    A holdout of fraction f is the first ceil(f * `points`) positions. Each permutation depends only
    on the seed and the request's set of rows.
    """

    def assign_positions(block: ColumnValues) -> ColumnValues:
        ordinals = block["offset"] + np.arange(len(block["days_left"]))
        positions = shuffled_positions(
            ordinals, block["points"], range(1, num_seeds + 1)
        )
        campaign = np.repeat(block["names"], block["sizes"])
        return block | {
            "campaign": campaign,
            "positions": list(positions.astype(np.int32) + 1),
        }

    ddl = "request_id long, campaign string, days_left long, points long, positions array<int>"
    keys = blocks.rows.select(
        "request_id",
        "points",
        "offset",
        col("curves.campaign").alias("names"),
        transform("curves", lambda curve: F.size(curve["days"])).alias("sizes"),
        extract_point_field("days_left").alias("days_left"),
    )
    return flat_map_rows(keys.repartition(blocks.tasks), assign_positions, ddl)


def score_candidates(blocks: TrainingBlocks, space: SearchSpace) -> DataFrame:
    """Score every candidate in the completed rounds. `r2` is null for unreliable fits."""
    return _score_and_select(blocks, space, lambda scores: np.arange(len(scores)))


def rank_candidates(scores: DataFrame, places: int) -> DataFrame:
    """Rank and keep each request's top `places` candidates; ties go to lower round, seed, degree."""
    rank_window = Window.partitionBy("request_id").orderBy(
        desc(rint(col("r2") * _SCORE_ROUNDING_SCALE)), "round_no", "seed", "degree"
    )
    return (
        scores.where(col("r2").isNotNull())
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .withColumn("place", col("place").cast("long"))
    )


def run_grid_search(
    blocks: TrainingBlocks, space: SearchSpace, places: int = 1
) -> DataFrame:
    """Run the grid search and return the top `places` candidates per request."""
    return rank_candidates(
        _score_and_select(blocks, space, partial(_select_top_candidates, places)),
        places,
    )


def fit_best_models(blocks: TrainingBlocks, space: SearchSpace) -> DataFrame:
    """Refit each request's best degree on all its points except the first in its permutation.

    Single-block requests are searched and refitted in the same task.
    """

    def search_and_fit(block: ColumnValues) -> ColumnValues:
        top_candidates = _build_candidate_rows(
            space,
            partial(_select_top_candidates, 1),
            block,
            _compute_block_errors(space, block),
        )
        block_with_params = block | {
            name: np.ravel(values)[0] for name, values in top_candidates.items()
        }
        return block_with_params | fit_single_block(block_with_params)

    request_ddl = "request_id long, points long, x_low double, x_high double"
    candidate_ddl = "seed long, degree long, left_out_ordinal long, r2 double"
    models = blocks.only(whole=True).map(
        search_and_fit, f"{request_ddl}, {candidate_ddl}, {FIT_SCHEMA_DDL}"
    )
    if blocks.most_blocks > 1:
        large_request_blocks = blocks.only(whole=False)
        best_candidates = run_grid_search(large_request_blocks, space)
        model_params = best_candidates.select(
            "request_id", "seed", "degree", "left_out_ordinal", "r2"
        )
        models = models.unionByName(
            fit_selected_degrees(large_request_blocks, model_params)
        )
    return models.where(col("r2").isNotNull()).withColumnRenamed("r2", "selection_r2")


def build_holdout_mask(block: ColumnValues, space: SearchSpace) -> np.ndarray:
    """Build a holdout mask with a row per point and a column per split, ordered by round, then seed."""
    positions = shuffled_positions(
        point_ordinals(block), block["points"], range(1, space.seeds + 1)
    )
    return np.hstack(
        [positions < size for size in space.holdout_sizes(block["points"])]
    )


def _score_and_select(
    blocks: TrainingBlocks, space: SearchSpace, choose: CandidateSelector
) -> DataFrame:
    """Score the candidates in the completed rounds and return those selected by `choose`."""
    if blocks.most_blocks > 1:
        request_summaries = blocks.merged_summaries(
            partial(_compute_block_moments, space), _sum_summaries
        )
        moments = request_summaries.select(
            "request_id", col("summary").alias("moments")
        )
        blocks = blocks.joined(moments, ["request_id"], "left")
    ddl = (
        "round_no long, seed long, degree long, r2 double,"
        " rounds_run long, test_rows long, left_out_ordinal long"
    )
    build_rows = partial(_build_candidate_rows, space, choose)
    return blocks.solve(
        partial(_compute_block_errors, space), _sum_summaries, build_rows, ddl
    )


def _build_candidate_rows(
    space: SearchSpace,
    choose: CandidateSelector,
    request: ColumnValues,
    errors: np.ndarray,
) -> ColumnValues:
    scores = space.rounds_run(
        r_squared(errors).reshape(-1, space.seeds, space.max_degree)
    )
    round_idx, seed_idx, degree_idx = np.unravel_index(
        choose(scores.ravel()), scores.shape
    )
    return {
        "round_no": round_idx + 1,
        "seed": seed_idx + 1,
        "degree": degree_idx + 1,
        "r2": scores[round_idx, seed_idx, degree_idx],
        "rounds_run": len(scores),
        "test_rows": space.holdout_sizes(request["points"])[round_idx],
        "left_out_ordinal": first_shuffled_ordinals(request["points"], seed_idx + 1),
    }


def _select_top_candidates(places: int, scores: np.ndarray) -> np.ndarray:
    """Return the indexes of the top `places` scores, so other candidates need not be shuffled."""
    rounded_scores = np.nan_to_num(np.rint(scores * _SCORE_ROUNDING_SCALE), nan=-np.inf)
    k = min(places, len(rounded_scores))
    top_idx = np.flatnonzero(rounded_scores >= np.partition(rounded_scores, -k)[-k])
    return top_idx[np.argsort(-rounded_scores[top_idx], kind="stable")[:places]]


def _prepare_splits(
    space: SearchSpace, block: ColumnValues
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's x, y and holdout mask. Shifting y preserves scores and zeroes constant labels."""
    x = centred_x(block, *get_x_range(block))
    y = block["y"] - block["y_low"]
    return x, y, build_holdout_mask(block, space)


def _compute_block_moments(space: SearchSpace, block: ColumnValues) -> np.ndarray:
    return compute_split_moments(*_prepare_splits(space, block), space.max_degree)


def _compute_block_errors(space: SearchSpace, block: ColumnValues) -> np.ndarray:
    """Compute a block's holdout errors, using request-level `moments` for multi-block requests."""
    x, y, holdout_mask = _prepare_splits(space, block)
    if not block["whole"]:
        return compute_split_errors(x, y, holdout_mask, unpack(block["moments"]))

    def compute_errors(mask: np.ndarray) -> np.ndarray:
        return compute_split_errors(
            x, y, mask, compute_split_moments(x, y, mask, space.max_degree)
        )

    # Many searches stop after the first round. The remaining rounds are cheapest as one batch.
    first_round_mask, later_rounds_mask = np.hsplit(holdout_mask, [space.seeds])
    errors = compute_errors(first_round_mask)
    if later_rounds_mask.size == 0 or space.is_reached(r_squared(errors)):
        return errors
    return np.hstack([errors, compute_errors(later_rounds_mask)])


def _sum_summaries(*summaries: np.ndarray) -> np.ndarray:
    return sum(summaries)
