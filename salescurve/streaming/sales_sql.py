"""DuckDB SQL equivalents of the final tables in `sales`, defined over views of the input tables."""

from salescurve.plans.extracts_sql import (
    DIGITAL_SALES_EXTRACT,
    DRAW_CLAIMS,
    RAFFLE_PURCHASES,
    RECEIPTS,
    SOLD_TICKET_ROWS,
)
from salescurve.plans.ledger_audits_sql import SOLD_TICKETS
from salescurve.plans.sales_sql import FEED_DAYS

STREAM_DAILY_SALES = FEED_DAYS

STREAM_DIGITAL_SALES = DIGITAL_SALES_EXTRACT

STREAM_HOURLY_PURCHASES = f"""
SELECT date_trunc('hour', purchased_at) AS hour_start, count(*) AS purchases,
       coalesce(sum(tickets), 0)::BIGINT AS tickets,
       coalesce(sum(tickets * ticket_price), 0)::DECIMAL(38, 2) AS revenue
FROM (SELECT DISTINCT * FROM ({RAFFLE_PURCHASES})) WHERE purchased_at IS NOT NULL GROUP BY ALL
"""

STREAM_PHYSICAL_SALES = f"""
SELECT ledger, campaign, registered_at::DATE AS sale_date, count(*) AS tickets,
       sum(unit_price) AS revenue
FROM ({DRAW_CLAIMS})
JOIN ({SOLD_TICKET_ROWS}) USING (ledger, draw_no)
JOIN ({RECEIPTS}) USING (ledger, draw_no, ticket_no)
GROUP BY ALL
"""

STREAM_UNPAID_TICKETS = f"""
SELECT ledger, draw_no, ticket_no, sold_rows FROM ({SOLD_TICKETS}) WHERE receipts = 0
"""
