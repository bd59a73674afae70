"""DuckDB SQL equivalents of the `sales` jobs, over input table views."""

from salescurve.plans.extracts_sql import RAFFLE_PURCHASES


def _parse_date_sql(column: str) -> str:
    pattern = "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'"
    return f"""CASE WHEN regexp_full_match({column}, {pattern}) AND {column} NOT LIKE '0000%'
               THEN try_cast({column} AS DATE) END"""


FEED_LINES = f"""
SELECT *, {_parse_date_sql("sale_date")} AS sale_day
FROM (
    SELECT 'physical' AS feed, * RENAME (physical_channel AS channel) FROM physical_feed
    UNION ALL BY NAME
    SELECT 'digital' AS feed, * RENAME (digital_channel AS channel) FROM digital_feed
)
"""

FEED_DAYS = f"""
SELECT campaign_id, sale_day AS sale_date, count(*) AS lines,
       coalesce(sum(tickets), 0)::BIGINT AS tickets,
       coalesce(sum(if(channel = 'Membresias', 0, tickets)), 0)::BIGINT AS base_tickets,
       coalesce(sum(if(channel = 'Membresias', tickets, 0)), 0)::BIGINT AS member_tickets
FROM ({FEED_LINES}) WHERE campaign_id IS NOT NULL AND sale_day IS NOT NULL GROUP BY ALL
"""

VALIDATED_CAMPAIGNS = f"""
SELECT *, campaign_id IS NOT NULL AND coalesce(campaign, '') <> ''
          AND NOT (shared_id OR shared_name OR bad_close_date) AS usable
FROM (
    SELECT *,
           count(campaign_id) OVER (PARTITION BY campaign_id) > 1 AS shared_id,
           count(campaign) OVER (PARTITION BY campaign) > 1 AS shared_name,
           {_parse_date_sql("close_date")} IS NULL AS bad_close_date,
           coalesce(issue_size, 0) = 0 AS no_issue
    FROM (SELECT *, count(*) AS copies FROM campaigns GROUP BY ALL)
)
"""

USABLE_CAMPAIGNS = f"""
SELECT campaign_id, campaign, try_cast(close_date AS DATE) AS close_date, unit_price, issue_size
FROM ({VALIDATED_CAMPAIGNS}) WHERE usable
"""

ACCEPTED_SALES = f"""
SELECT c.*, feed, channel, loaded_on, sale_day AS sale_date, close_date - sale_day AS days_left,
       coalesce(tickets, 0) AS tickets,
       CASE WHEN channel = 'Membresias' THEN coalesce(tickets, 0) ELSE 0 END AS member_tickets
FROM ({FEED_LINES}) JOIN ({USABLE_CAMPAIGNS}) c USING (campaign_id)
WHERE sale_day IS NOT NULL
"""

INGEST_FEEDS = f"""
SELECT feed, campaign_id, campaign_day_id, sale_day AS sale_date, tickets, channel, loaded_on
FROM ({FEED_LINES})
"""

DAILY_SALES_TOTALS = f"""
SELECT campaign_id, campaign, sale_date, days_left, count(*) AS lines,
       sum(tickets)::BIGINT AS tickets,
       sum(if(feed = 'physical', tickets, 0))::BIGINT AS physical_tickets,
       sum(if(feed = 'digital', tickets, 0))::BIGINT AS digital_tickets,
       sum(tickets - member_tickets)::BIGINT AS base_tickets,
       sum(member_tickets)::BIGINT AS member_tickets
FROM ({ACCEPTED_SALES}) GROUP BY campaign_id, campaign, sale_date, days_left
"""

LATE_SALES_AUDIT = f"""
WITH sales AS ({ACCEPTED_SALES})
SELECT campaign_id, campaign, close_date, count(*) AS late_lines,
       sum(tickets)::BIGINT AS late_tickets, sum(member_tickets)::BIGINT AS late_member_tickets,
       max(sale_date) AS last_sale_date,
       campaign_id IN (SELECT campaign_id FROM sales WHERE days_left = 1) AS folded
FROM sales WHERE sale_date >= close_date GROUP BY campaign_id, campaign, close_date
"""

CAMPAIGN_SALES_SUMMARY = f"""
SELECT campaign_id, c.campaign, count(sale_date) AS selling_days,
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
       coalesce(sum(tickets), 0)::BIGINT AS tickets,
       coalesce(sum(member_tickets), 0)::BIGINT AS member_tickets,
       (coalesce(sum(tickets), 0)::BIGINT * unit_price)::DECIMAL(38, 2) AS revenue,
       coalesce(sum(tickets), 0) / nullif(issue_size, 0) AS sell_through,
       first(sale_date ORDER BY tickets DESC, sale_date) AS best_date
FROM ({USABLE_CAMPAIGNS}) c LEFT JOIN ({DAILY_SALES_TOTALS}) USING (campaign_id)
GROUP BY campaign_id, c.campaign, unit_price, issue_size
"""

CHANNEL_MIX = f"""
SELECT campaign_id, campaign, feed, channel, count(*) AS lines, sum(tickets)::BIGINT AS tickets,
       sum(tickets) / nullif(sum(sum(tickets)) OVER (PARTITION BY campaign_id), 0) AS share
FROM ({ACCEPTED_SALES}) GROUP BY campaign_id, campaign, feed, channel
"""

OFFICE_MEMBERSHIP_SALES = f"""
SELECT *, rank() OVER (PARTITION BY sale_month ORDER BY tickets DESC) AS place
FROM (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, office_id,
           coalesce(sum(tickets), 0)::BIGINT AS tickets,
           coalesce(sum(tickets * ticket_price), 0)::DECIMAL(38, 2) AS revenue,
           count(DISTINCT campaign) AS campaigns
    FROM ({RAFFLE_PURCHASES})
    WHERE channel = 'Membresias' AND office_id <> 34 AND sale_date IS NOT NULL GROUP BY ALL
)
"""

SORTED_PURCHASE_AMOUNTS = f"""
SELECT channel, date_trunc('month', sale_date)::DATE AS sale_month,
       list_sort(list(tickets * ticket_price)) AS amounts
FROM ({RAFFLE_PURCHASES})
WHERE tickets * ticket_price IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
"""

SALES_NOWCAST = f"""
WITH known AS (
    SELECT *, loaded_on - sale_date AS delay, DATE '2025-02-15' - sale_date AS age
    FROM ({ACCEPTED_SALES}) WHERE loaded_on <= DATE '2025-02-15'
), recent AS (
    SELECT feed, campaign_id, campaign, sale_date, age, sum(tickets)::BIGINT AS reported_tickets
    FROM known WHERE age BETWEEN 0 AND 89 GROUP BY ALL
), shares AS (
    SELECT feed, ages.range AS age, sum(tickets) FILTER (delay <= ages.range) AS arrived,
           if(arrived > 0 AND sum(tickets) > 0, arrived / sum(tickets), NULL) AS completeness
    FROM known, range(90) ages WHERE known.age >= 90 GROUP BY feed, ages.range
)
SELECT recent.*, completeness, reported_tickets / completeness AS est_tickets
FROM recent LEFT JOIN shares USING (feed, age)
"""

DAILY_SALES_ANOMALIES = f"""
WITH days AS (SELECT * FROM ({DAILY_SALES_TOTALS}) WHERE days_left >= 1
), calendar AS (
    SELECT campaign_id, campaign, max(sale_date + days_left::INT) AS close_date,
           unnest(generate_series(min(days_left), max(days_left))) AS day
    FROM days GROUP BY campaign_id, campaign
), series AS (
    SELECT c.campaign_id, c.campaign, close_date - day::INT AS sale_date, day AS days_left,
           coalesce(base_tickets, 0) AS base_tickets
    FROM calendar c LEFT JOIN days d ON d.campaign_id = c.campaign_id AND days_left = day
), judged AS (
    SELECT *, median(base_tickets::DOUBLE) OVER w AS usual_tickets,
           mad(base_tickets::DOUBLE) OVER w AS spread
    FROM series
    WINDOW w AS (
        PARTITION BY campaign_id ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER w = 28
)
SELECT *, (base_tickets - usual_tickets) / greatest(spread, 1) AS score,
       if(score > 0, 'spike', 'drop') AS direction
FROM judged WHERE abs(score) > 5
"""
