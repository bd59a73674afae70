"""DuckDB SQL equivalents of the `curve_building` steps, over input table views."""

from salescurve.plans import models_sql, sales_sql
from salescurve.plans.curves_sql import NATIONAL_SALES_CURVES
from salescurve.plans.sales_sql import ACCEPTED_SALES, DAILY_SALES_TOTALS, FEED_LINES

ALL_LINES = f"SELECT * EXCLUDE (sale_day) FROM ({FEED_LINES})"

DIGITAL_LINES = f"SELECT * FROM ({ALL_LINES}) WHERE feed = 'digital'"

DATED_LINES = sales_sql.INGEST_FEEDS

LINE_SERIALS = f"""
SELECT feed, campaign_id, sale_date, sale_date - DATE '1899-12-30' AS serial FROM ({DATED_LINES})
"""

LINE_KEYS = f"""
SELECT feed, campaign_id, sale_date,
       try_cast(serial::VARCHAR || campaign_id::VARCHAR AS BIGINT) AS expected_key
FROM ({LINE_SERIALS})
"""

SPLIT_LINES = f"""
SELECT feed, campaign_id, channel, tickets,
       if(channel = 'Membresias', 0, coalesce(tickets, 0)) AS base_tickets,
       if(channel = 'Membresias', coalesce(tickets, 0), 0) AS member_tickets
FROM ({FEED_LINES})
"""

FEED_DAYS = sales_sql.FEED_DAYS

CATALOGUED_DAYS = f"""
SELECT campaign_id, sale_date, sum(tickets)::BIGINT AS tickets, campaign, close_date, unit_price
FROM ({ACCEPTED_SALES}) GROUP BY ALL
"""

COUNTDOWN_DAYS = f"""
SELECT DISTINCT campaign, sale_date, close_date, days_left FROM ({ACCEPTED_SALES})
"""

OPEN_DAYS = f"""
SELECT campaign, days_left, tickets, base_tickets, member_tickets
FROM ({DAILY_SALES_TOTALS}) WHERE days_left > 0
"""

SELLING_CAMPAIGNS = f"SELECT DISTINCT campaign FROM ({ACCEPTED_SALES})"


def _select_curve_columns(columns: str) -> str:
    return f"SELECT campaign, days_left, {columns} FROM ({NATIONAL_SALES_CURVES})"


FOLDED_DAYS = _select_curve_columns("tickets, base_tickets, member_tickets")
RUNNING_TOTALS = _select_curve_columns("cum_base, cum_total")
ISSUE_SIZES = _select_curve_columns("cum_total, issue_size, campaign_id")
PROGRESS_SHARES = _select_curve_columns("progress_base, progress_total")
ELAPSED_SHARES = _select_curve_columns("elapsed")

SORTED_CURVES = (
    f"SELECT * FROM ({NATIONAL_SALES_CURVES}) ORDER BY campaign DESC, days_left DESC"
)

RUN_CURVES = models_sql.RUN_CURVES
