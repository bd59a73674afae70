"""DuckDB SQL equivalents of the `ledger_audits` plans, run against views of the input tables."""

from salescurve.plans.extracts_sql import (
    DRAW_CLAIMS,
    RECEIPTS,
    SOLD_TICKET_ROWS,
    TICKETS,
)

SOLD_TICKETS = f"""
SELECT ledger, draw_no, ticket_no, sold_rows, coalesce(receipts, 0) AS receipts, first_paid_at
FROM (
    SELECT ledger, draw_no, ticket_no, count(*) AS sold_rows FROM ({SOLD_TICKET_ROWS})
    WHERE draw_no IS NOT NULL AND ticket_no IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT ledger, draw_no, ticket_no, count(*) AS receipts, min(registered_at) AS first_paid_at
    FROM ({RECEIPTS}) GROUP BY ALL
) USING (ledger, draw_no, ticket_no)
"""

TICKET_RECEIPT_COVERAGE = f"""
SELECT ledger, draw_no, count(*) AS sold_tickets,
       count(*) FILTER (receipts = 0) AS no_receipt,
       count(*) FILTER (receipts = 1) AS one_receipt,
       count(*) FILTER (receipts > 1) AS many_receipts,
       (sum(receipts) - count(*) FILTER (receipts > 0))::BIGINT AS extra_receipts
FROM ({SOLD_TICKETS}) GROUP BY ledger, draw_no
"""

UNMATCHED_RECEIPTS = f"""
WITH tickets AS ({TICKETS})
SELECT r.*,
       CASE WHEN r.ticket_no IS NULL OR r.draw_no IS NULL THEN 'null_key'
            WHEN NOT EXISTS (FROM tickets t WHERE t.ledger = r.ledger AND t.draw_no = r.draw_no)
                THEN 'unknown_draw'
            WHEN NOT EXISTS (FROM tickets t WHERE t.ledger = r.ledger AND t.draw_no = r.draw_no
                             AND t.ticket_no = r.ticket_no) THEN 'unknown_ticket'
            ELSE 'not_sold' END AS reason
FROM ({RECEIPTS}) r ANTI JOIN ({SOLD_TICKET_ROWS}) USING (ledger, draw_no, ticket_no)
"""

SHARED_DRAW_TICKETS = f"""
SELECT ledger, draw_no, claims, products, game_ids, count(ticket_no) AS sold_rows,
       count(ticket_no) * (claims - 1) AS surplus
FROM (
    SELECT ledger, draw_no, count(*) AS claims, count(DISTINCT product_id) AS products,
           list(game_id ORDER BY game_id) AS game_ids
    FROM ({DRAW_CLAIMS}) GROUP BY ledger, draw_no HAVING count(*) > 1
)
LEFT JOIN ({SOLD_TICKET_ROWS}) USING (ledger, draw_no)
GROUP BY ledger, draw_no, claims, products, game_ids
"""

FIRST_PAYMENT_SALES = f"""
SELECT *, sum(tickets) OVER (PARTITION BY ledger, draw_no ORDER BY sale_date NULLS LAST)::BIGINT
              AS cum_tickets
FROM (
    SELECT ledger, draw_no, first_paid_at::DATE AS sale_date, count(*) AS tickets
    FROM ({SOLD_TICKETS}) GROUP BY ALL
)
"""

EXACT_PAID_TICKETS = f"""
WITH paid AS (
    SELECT *, date_trunc('month', registered_at)::DATE AS paid_month FROM ({RECEIPTS})
    WHERE ticket_no IS NOT NULL AND draw_no IS NOT NULL AND registered_at IS NOT NULL
)
SELECT m.ledger, m.paid_month,
       count(*) FILTER (p.paid_month = m.paid_month) AS receipts,
       count(DISTINCT (draw_no, ticket_no)) FILTER (p.paid_month = m.paid_month) AS paid_tickets,
       count(DISTINCT (draw_no, ticket_no)) AS paid_tickets_to_date
FROM (SELECT DISTINCT ledger, paid_month FROM paid) m
JOIN paid p ON p.ledger = m.ledger AND p.paid_month <= m.paid_month
GROUP BY m.ledger, m.paid_month
"""
