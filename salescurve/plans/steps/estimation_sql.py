"""DuckDB SQL equivalents of the `estimation` steps, over input table views."""

from salescurve.plans.forecasts_sql import (
    CUBIC_DAYS,
    FORECAST_DAYS,
    FORECAST_FIXED_DEGREE,
    MEMBERSHIP_SERIES,
)

HORIZONS = (
    f"SELECT DISTINCT request_id, campaign, campaign_id, horizon FROM ({FORECAST_DAYS})"
)

DAY_GRID = f"SELECT request_id, days_left, elapsed FROM ({FORECAST_DAYS})"

DAY_DATES = (
    f"SELECT request_id, days_left, draw_date, forecast_date FROM ({FORECAST_DAYS})"
)

DONORS = "SELECT request_id, campaign, training[-2] AS donor FROM forecast_requests"

MEMBERSHIP_SOURCES = f"""
SELECT DISTINCT request_id, source_campaign, from_donor FROM ({MEMBERSHIP_SERIES})
"""

MATCHED_MEMBERS = f"""
SELECT request_id, days_left, nullif(member_tickets, 0) AS member_tickets FROM ({MEMBERSHIP_SERIES})
"""

FILLED_MEMBERS = (
    f"SELECT request_id, days_left, member_tickets FROM ({MEMBERSHIP_SERIES})"
)

SCALED_ESTIMATES = f"""
SELECT request_id, days_left, est_progress, issue_size, est_progress * issue_size AS est_cum_tickets
FROM ({CUBIC_DAYS}) JOIN forecast_requests USING (request_id)
"""

LIFTED_ESTIMATES = f"""
SELECT request_id, days_left, if(days_left <= 2, 100, 0)::BIGINT AS uplift,
       est_cum_tickets + uplift AS est_cum_tickets
FROM ({SCALED_ESTIMATES})
"""

DAILY_ESTIMATES = f"""
SELECT request_id, days_left,
       est_progress - lag(est_progress, 1, 0) OVER in_turn AS est_daily_progress,
       est_cum_tickets - lag(est_cum_tickets, 1, 0) OVER in_turn AS est_daily_tickets
FROM ({SCALED_ESTIMATES}) WINDOW in_turn AS (PARTITION BY request_id ORDER BY days_left DESC)
"""

MEMBER_ESTIMATES = f"""
SELECT request_id, days_left, member_tickets, est_cum_tickets, est_daily_tickets
FROM ({FORECAST_FIXED_DEGREE}) JOIN ({MEMBERSHIP_SERIES}) USING (request_id, days_left)
"""

ALL_RUNS = f"""
SELECT run_name, request_id, campaign_id, campaign_day_id, campaign, days_left, est_cum_tickets,
       est_daily_tickets, forecast_date
FROM ({FORECAST_FIXED_DEGREE}) JOIN forecast_requests USING (request_id, campaign)
"""

PUBLISHED_ROWS = f"SELECT * EXCLUDE (run_name, request_id) FROM ({ALL_RUNS})"
