"""DuckDB SQL over the input tables for the `fitting` steps that need no grid search."""

from salescurve.plans.forecasts_sql import CUBIC_VALUES
from salescurve.plans.models_sql import ACCEPTED_TRAINING, RUN_CURVES, TRAINING_SETS

LISTED_ROWS = f"""
SELECT request_id, campaign, days_left, elapsed AS x, progress_base AS y
FROM (SELECT DISTINCT request_id, run_name, unnest(training) AS campaign FROM forecast_requests)
JOIN ({RUN_CURVES}) USING (run_name, campaign)
"""

TARGET_ROWS = f"""
SELECT * FROM ({TRAINING_SETS}) SEMI JOIN forecast_requests USING (request_id, campaign)
"""

POINT_TERMS = f"""
SELECT request_id, campaign, days_left, x, [1, u, 2 * u * u - 1, 4 * u * u * u - 3 * u] AS terms
FROM (SELECT *, 2 * x - 1 AS u FROM ({ACCEPTED_TRAINING}))
"""

BASELINE_VALUES = f"""
SELECT request_id, training_campaign AS campaign, days_left, x, y, predicted FROM ({CUBIC_VALUES})
QUALIFY training_campaign IS NOT NULL
        AND bool_or(training_campaign IS NULL) OVER (PARTITION BY request_id)
"""
