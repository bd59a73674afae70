"""DuckDB SQL equivalents of the `forecasts` plans that need no hyperparameter search."""

from salescurve.plans.models_sql import RUN_CURVES, TRAINING_SETS, VALIDATED_REQUESTS

FORECAST_DAYS = f"""
SELECT *, (horizon - days_left) / (horizon - 1) AS elapsed,
       draw_date - (days_left - 1)::INT AS forecast_date,
       try_cast(concat(forecast_date - DATE '1899-12-30', campaign_id) AS BIGINT)
           AS campaign_day_id,
       if(has_members, campaign, training[-2]) AS source_campaign, NOT has_members AS from_donor
FROM (
    SELECT *, unnest(generate_series(1, horizon)) AS days_left
    FROM ({VALIDATED_REQUESTS}) WHERE status = 'ok'
)
"""

FORECAST_CALENDAR = f"""
SELECT request_id, campaign_id, campaign, days_left, elapsed, forecast_date, campaign_day_id
FROM ({FORECAST_DAYS})
"""

MEMBERSHIP_DAYS = f"""
SELECT d.*, coalesce(member_tickets, 0) AS member_tickets
FROM ({FORECAST_DAYS}) d
LEFT JOIN ({RUN_CURVES}) c
    ON c.run_name = d.run_name AND c.campaign = source_campaign AND c.days_left = d.days_left
WHERE NOT lacks_donor
"""

MEMBERSHIP_SERIES = f"""
SELECT request_id, days_left, source_campaign, from_donor, member_tickets FROM ({MEMBERSHIP_DAYS})
"""


def _projection_sql(column: str, *basis_cols: str) -> str:
    """Build SQL that projects `column` onto an orthogonal basis over a request's training rows."""
    training_window = "FILTER (y IS NOT NULL) OVER (PARTITION BY request_id)"
    return " + ".join(
        f"{p} * sum({column} * {p}) {training_window} / sum({p} * {p}) {training_window}"
        for p in basis_cols
    )


# Fit a cubic using Gram-Schmidt. Forecast days are included as unlabeled rows to get predictions.
CUBIC_VALUES = f"""
WITH constant AS (
    SELECT *, 1::DOUBLE AS p0 FROM (
        SELECT * FROM ({TRAINING_SETS})
        UNION ALL BY NAME SELECT request_id, days_left, elapsed AS x FROM ({FORECAST_DAYS})
    )
), linear AS (SELECT *, x - ({_projection_sql("x", "p0")}) AS p1 FROM constant
), square AS (SELECT *, x * p1 - ({_projection_sql("x * p1", "p0", "p1")}) AS p2 FROM linear
), cubic AS (SELECT *, x * p2 - ({_projection_sql("x * p2", "p0", "p1", "p2")}) AS p3 FROM square)
SELECT request_id, campaign AS training_campaign, days_left, x, y,
       {_projection_sql("y", "p0", "p1", "p2", "p3")} AS predicted
FROM cubic
"""

CUBIC_DAYS = f"""
SELECT request_id, days_left, predicted AS est_progress
FROM ({CUBIC_VALUES}) WHERE training_campaign IS NULL
"""

FORECAST_FIXED_DEGREE = f"""
SELECT request_id, campaign_id, campaign, days_left, est_cum_tickets,
       est_cum_tickets
           - lag(est_cum_tickets, 1, 0) OVER (PARTITION BY request_id ORDER BY -days_left)
           AS est_daily_tickets,
       forecast_date, campaign_day_id
FROM (
    SELECT *, est_progress * issue_size
              + sum(member_tickets) OVER (PARTITION BY request_id ORDER BY -days_left)
                  AS est_cum_tickets
    FROM ({MEMBERSHIP_DAYS}) JOIN ({CUBIC_DAYS}) USING (request_id, days_left)
)
"""

MEMBERSHIP_OUTLOOK = f"""
WITH curves AS (
    SELECT *, max(days_left) OVER (PARTITION BY run_name, campaign) AS first_day,
           sum(member_tickets) OVER (PARTITION BY run_name, campaign)::BIGINT AS member_so_far
    FROM ({RUN_CURVES})
), listed AS (SELECT DISTINCT request_id, campaign AS peer FROM ({TRAINING_SETS})
), gains AS (
    SELECT d.request_id, d.campaign, d.days_left, forecast_date, count(DISTINCT peer) AS peers,
           own.member_so_far,
           d.issue_size * coalesce(sum(c.member_tickets / c.issue_size), 0) / nullif(peers, 0)
               AS est_daily_member_tickets
    FROM ({FORECAST_DAYS}) d
    JOIN (SELECT DISTINCT run_name, campaign, member_so_far FROM curves) own
        USING (run_name, campaign)
    LEFT JOIN listed ON listed.request_id = d.request_id AND peer <> d.campaign
    LEFT JOIN curves c ON c.run_name = d.run_name AND c.campaign = peer
        AND (first_day - c.days_left) * (horizon - 1) - (horizon - d.days_left) * (first_day - 1)
            BETWEEN 2 - first_day AND 0
    WHERE d.days_left < latest_day
    GROUP BY d.request_id, d.campaign, d.days_left, forecast_date, own.member_so_far, d.issue_size
)
SELECT *, member_so_far
          + sum(est_daily_member_tickets) OVER (PARTITION BY request_id ORDER BY -days_left)
              AS est_cum_member_tickets
FROM gains
"""
