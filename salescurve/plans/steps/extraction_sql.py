"""DuckDB SQL equivalents of the `extraction` steps, defined over views of the input tables."""

from salescurve.plans import extracts_sql
from salescurve.plans.extracts_sql import (
    CATALOG_EXTRACT,
    DIGITAL_SALES_EXTRACT,
    DRAW_CLAIMS,
    RECEIPTS,
    SOLD_TICKET_ROWS,
)

SELECTED_EDITIONS = extracts_sql.EXTRACTED_EDITIONS

ALL_TICKETS = extracts_sql.TICKETS

CAMPAIGN_TICKETS = f"""
SELECT ledger, draw_no, ticket_no, campaign, count(*) AS tickets, sum(unit_price) AS revenue
FROM ({SOLD_TICKET_ROWS}) JOIN ({DRAW_CLAIMS}) USING (ledger, draw_no)
WHERE ticket_no IS NOT NULL GROUP BY ALL
"""

TICKET_RECEIPTS = f"""
SELECT ledger, draw_no, medium_id, registered_at, count(ticket_no) AS pairings
FROM ({SOLD_TICKET_ROWS}) LEFT JOIN ({RECEIPTS}) USING (ledger, draw_no, ticket_no)
WHERE draw_no IS NOT NULL GROUP BY ALL
"""

TICKET_REVENUE = extracts_sql.PHYSICAL_SALES

RAFFLE_PURCHASES = (
    f"SELECT * EXCLUDE (sale_date) FROM ({extracts_sql.RAFFLE_PURCHASES})"
)

PURCHASE_DATES = f"""
SELECT purchase_id, purchased_at, sale_date FROM ({extracts_sql.RAFFLE_PURCHASES})
"""

PURCHASE_TOTALS = f"""
SELECT product_id, edition, campaign, sale_date, tickets, revenue FROM ({DIGITAL_SALES_EXTRACT})
"""

OFFICE_MEMBER_TICKETS = f"""
SELECT product_id, edition, campaign, sale_date, office_member_tickets
FROM ({DIGITAL_SALES_EXTRACT})
"""

EXPORTED_CATALOG = (
    f"SELECT * REPLACE (nullif(campaign, '') AS campaign) FROM ({CATALOG_EXTRACT})"
)
