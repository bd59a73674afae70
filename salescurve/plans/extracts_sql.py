"""DuckDB SQL equivalents of the `extracts` plans, run against views of the input tables."""

TICKETS = """
SELECT 'a' AS ledger, * FROM ledger_a_tickets UNION ALL SELECT 'b', * FROM ledger_b_tickets
"""

RECEIPTS = """
SELECT 'a' AS ledger, * FROM ledger_a_receipts UNION ALL SELECT 'b', * FROM ledger_b_receipts
"""

SOLD_TICKET_ROWS = f"SELECT * FROM ({TICKETS}) WHERE status IN (1, 2, 3, 6)"

EXTRACTED_EDITIONS = """
SELECT e.* FROM raffle_editions e JOIN product_filters f USING (product_id)
WHERE e.edition >= f.min_edition
"""

DRAW_CLAIMS = f"""
WITH editions AS ({EXTRACTED_EDITIONS})
SELECT 'a' AS ledger, alt_edition AS draw_no, * FROM editions WHERE alt_edition IS NOT NULL
UNION ALL SELECT 'b', edition, * FROM editions
"""

RAFFLE_PURCHASES = """
SELECT *, purchased_at::DATE AS sale_date FROM purchases
WHERE regexp_matches(tag, '^(EPE|TST|DXV|SMS|SCH|SOE|AVT|SDXVDL)')
"""

CATALOG_EXTRACT = f"""
SELECT product_id, edition, campaign, issue_size, unit_price, start_date, draw_date
FROM ({EXTRACTED_EDITIONS})
"""

PHYSICAL_SALES = f"""
SELECT ledger, product_id, campaign, unit_price, medium_id, registered_at,
       count(ticket_no) AS tickets, (count(ticket_no) * unit_price)::DECIMAL(38, 2) AS revenue
FROM ({DRAW_CLAIMS})
JOIN ({SOLD_TICKET_ROWS}) USING (ledger, draw_no)
LEFT JOIN ({RECEIPTS}) USING (ledger, draw_no, ticket_no)
GROUP BY ledger, product_id, campaign, unit_price, medium_id, registered_at
"""

PHYSICAL_SALES_EXTRACT = f"""
SELECT campaign, medium_id, registered_at, tickets, revenue FROM ({PHYSICAL_SALES})
"""

DIGITAL_SALES_EXTRACT = f"""
SELECT product_id, edition, campaign, sum(tickets)::BIGINT AS tickets,
       sum(tickets * ticket_price)::DECIMAL(38, 2) AS revenue,
       sum(tickets) FILTER (channel = 'Membresias' AND office_id <> 34)::BIGINT
           AS office_member_tickets,
       sale_date
FROM ({RAFFLE_PURCHASES})
GROUP BY product_id, edition, campaign, sale_date
"""

EXTRACT_RUN = f"""
SELECT 'catalog' AS extract_name, count(*) AS row_count, NULL::BIGINT AS tickets,
       NULL::DECIMAL(38, 2) AS revenue
FROM ({CATALOG_EXTRACT})
UNION ALL
SELECT 'physical', count(*), sum(tickets)::BIGINT, sum(revenue) FROM ({PHYSICAL_SALES_EXTRACT})
UNION ALL
SELECT 'digital', count(*), sum(tickets)::BIGINT, sum(revenue) FROM ({DIGITAL_SALES_EXTRACT})
"""

PULL_SOLD_TICKETS = f"""
SELECT * EXCLUDE (ledger) FROM ({SOLD_TICKET_ROWS})
WHERE ledger = 'a' AND draw_no IN (SELECT alt_edition FROM ({EXTRACTED_EDITIONS}))
"""

SOURCE_DAILY_SALES = f"""
SELECT campaign, sale_date,
       coalesce(sum(tickets) FILTER (paper), 0)::BIGINT AS physical_tickets,
       coalesce(sum(revenue) FILTER (paper), 0) AS physical_revenue,
       coalesce(sum(tickets) FILTER (NOT paper), 0)::BIGINT AS digital_tickets,
       coalesce(sum(revenue) FILTER (NOT paper), 0) AS digital_revenue,
       coalesce(sum(office_member_tickets), 0)::BIGINT AS office_member_tickets
FROM (
    SELECT *, registered_at::DATE AS sale_date, true AS paper FROM ({PHYSICAL_SALES_EXTRACT})
    UNION ALL BY NAME
    SELECT *, false AS paper FROM ({DIGITAL_SALES_EXTRACT})
)
GROUP BY campaign, sale_date
"""

REVENUE_ROLLUP = f"""
SELECT ['campaign_month', 'campaign', 'month', 'total'][grouping(campaign, sale_month) + 1]
           AS grain,
       campaign, sale_month,
       coalesce(sum(physical_tickets), 0)::BIGINT AS physical_tickets,
       coalesce(sum(physical_revenue), 0) AS physical_revenue,
       coalesce(sum(digital_tickets), 0)::BIGINT AS digital_tickets,
       coalesce(sum(digital_revenue), 0) AS digital_revenue
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM ({SOURCE_DAILY_SALES}))
GROUP BY CUBE (campaign, sale_month)
"""

EXTRACT_DAILY_SALES = SOURCE_DAILY_SALES

EXTRACT_LEDGERS = f"""
SELECT ledger, draw_no, claims, coalesce(ticket_rows, 0) AS ticket_rows,
       coalesce(tickets, 0) AS tickets, coalesce(revenue, 0) AS revenue
FROM (SELECT ledger, draw_no, count(*) AS claims FROM ({DRAW_CLAIMS}) GROUP BY ALL)
LEFT JOIN (SELECT ledger, draw_no, count(*) AS ticket_rows FROM ({SOLD_TICKET_ROWS}) GROUP BY ALL)
    USING (ledger, draw_no)
LEFT JOIN (
    SELECT ledger, draw_no, count(*) AS tickets, sum(unit_price) AS revenue
    FROM ({DRAW_CLAIMS})
    JOIN ({SOLD_TICKET_ROWS}) USING (ledger, draw_no)
    LEFT JOIN ({RECEIPTS}) USING (ledger, draw_no, ticket_no)
    WHERE ticket_no IS NOT NULL GROUP BY ALL
) USING (ledger, draw_no)
"""
