"""Non-decreasing forecasts, fitted by isotonic regression for all requests in parallel."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pandas_udf

from salescurve.operators.estimates import (
    split_day_ranges,
    explode_progress_days,
    range_elapsed_fractions,
)
from salescurve.operators.numpy_tasks import (
    ColumnValues,
    flat_map_groups,
    sort_group_by,
)
from salescurve.operators.requests import explode_training_points


def predict_isotonic_progress(requests: DataFrame, training: DataFrame) -> DataFrame:
    """Fit an isotonic regression per request and return daily progress via `explode_progress_days`.

    Training points are pre-aggregated per distinct x. As x is a ratio of two day counts, each
    task's input is bounded by campaign length, regardless of how many campaigns a request lists.
    """

    def fit(group: ColumnValues) -> ColumnValues:
        group = sort_group_by(group, "x")
        levels = _pool_adjacent_violators(group["y_total"], group["weight"])
        return {
            "request_id": group["request_id"][0],
            "knots": [group["x"]],
            "levels": [levels],
        }

    @pandas_udf("array<double>")
    def interpolate(
        elapsed_fractions: pd.Series, knots: pd.Series, levels: pd.Series
    ) -> pd.Series:
        # Take the running maximum, as floating-point error can make interpolation overshoot a level.
        monotonic = map(
            np.maximum.accumulate, map(np.interp, elapsed_fractions, knots, levels)
        )
        return pd.Series(list(monotonic), dtype=object)

    aggregated_points = (
        explode_training_points(training)
        .groupBy("request_id", "x")
        .agg(F.sum("y").alias("y_total"), count("*").alias("weight"))
    )
    schema_ddl = "request_id long, knots array<double>, levels array<double>"
    fitted = requests.join(
        flat_map_groups(aggregated_points.groupBy("request_id"), fit, schema_ddl),
        "request_id",
    )
    progress = interpolate(range_elapsed_fractions(), "knots", "levels")
    return explode_progress_days(split_day_ranges(fitted), progress).drop(
        "knots", "levels"
    )


def _pool_adjacent_violators(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to `totals / weights`."""
    pools: list[tuple[float, int, int]] = []
    for total, weight in zip(totals.tolist(), weights.tolist()):
        length = 1
        while pools and pools[-1][0] / pools[-1][1] > total / weight:
            prev_total, prev_weight, prev_length = pools.pop()
            total += prev_total
            weight += prev_weight
            length += prev_length
        pools.append((total, weight, length))
    pool_totals, pool_weights, lengths = zip(*pools)
    return np.repeat(np.divide(pool_totals, pool_weights), lengths)
