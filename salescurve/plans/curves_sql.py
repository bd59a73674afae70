"""DuckDB SQL equivalents of the `curves` plans, run against views of the input tables."""

from salescurve.plans.sales_sql import ACCEPTED_SALES, USABLE_CAMPAIGNS


def _curves(sales_filter: str, day_exists: str = "max(days_left) >= 1") -> str:
    return f"""
    SELECT campaign, days_left, tickets, base_tickets, member_tickets,
           sum(base_tickets) OVER so_far::BIGINT AS cum_base,
           sum(tickets) OVER so_far::BIGINT AS cum_total,
           issue_size, campaign_id,
           cum_base / nullif(issue_size, 0) AS progress_base,
           cum_total / nullif(issue_size, 0) AS progress_total,
           (max(days_left) OVER so_far - days_left) / nullif(max(days_left) OVER so_far - 1, 0)
               AS elapsed
    FROM (
        SELECT campaign_id, campaign, issue_size, greatest(max(days_left), 1) AS days_left,
               sum(tickets)::BIGINT AS tickets,
               sum(tickets - member_tickets)::BIGINT AS base_tickets,
               sum(member_tickets)::BIGINT AS member_tickets
        FROM ({ACCEPTED_SALES}) s WHERE {sales_filter}
        GROUP BY campaign_id, campaign, issue_size, greatest(s.days_left, 1) HAVING {day_exists}
    )
    WINDOW so_far AS (PARTITION BY campaign ORDER BY days_left DESC)
    """


NATIONAL_SALES_CURVES = _curves("true")
DIGITAL_SALES_CURVES = _curves("feed = 'digital'")
SALES_CURVES_KEEP_LATE = _curves("true", day_exists="true")

DATED_CURVES = f"""
SELECT c.*, close_date
FROM ({NATIONAL_SALES_CURVES}) c JOIN ({USABLE_CAMPAIGNS}) USING (campaign_id)
"""

DAILY_RUN_RATE = f"""
WITH curves AS ({DATED_CURVES}), days AS (
    SELECT campaign, close_date, issue_size,
           unnest(generate_series(min(days_left), max(days_left))) AS days_left
    FROM curves GROUP BY campaign, close_date, issue_size
), filled AS (
    SELECT days.*, coalesce(tickets, 0) AS tickets
    FROM days LEFT JOIN curves USING (campaign, days_left)
)
SELECT campaign, days_left, close_date - days_left::INT AS sale_date, tickets,
       sum(tickets) OVER so_far::BIGINT AS cum_total,
       sum(tickets) OVER (so_far RANGE 6 PRECEDING)::BIGINT AS tickets_7d,
       if(cum_total > issue_size, 0, issue_size - cum_total) / nullif(days_left - 1, 0)
           AS needed_per_day
FROM filled WINDOW so_far AS (PARTITION BY campaign ORDER BY days_left DESC)
"""

RESAMPLED_CURVES = f"""
SELECT campaign_id, campaign, close_date, pct,
       arg_min(progress_base, days_left) AS progress_base,
       arg_min(progress_total, days_left) AS progress_total
FROM (SELECT *, max(days_left) OVER (PARTITION BY campaign) AS horizon FROM ({DATED_CURVES}))
JOIN generate_series(5, 100, 5) steps(pct) ON (horizon - days_left) * 100 <= pct * (horizon - 1)
WHERE close_date <= DATE '2025-02-14' AND elapsed IS NOT NULL AND progress_base IS NOT NULL
GROUP BY campaign_id, campaign, close_date, pct
"""

SORTED_YEARLY_PROGRESS = f"""
SELECT year(close_date) AS close_year, pct, list_sort(list(progress_total)) AS progress
FROM ({RESAMPLED_CURVES}) GROUP BY ALL
"""

SELL_THROUGH_MILESTONES = f"""
WITH curves AS ({DATED_CURVES}), goals AS (
    SELECT DISTINCT campaign, unnest([25, 50, 75, 100])::BIGINT AS pct
    FROM curves WHERE issue_size > 0
)
SELECT g.campaign, pct, days_left, elapsed, close_date - days_left::INT AS reached_on
FROM goals g LEFT JOIN curves c ON c.campaign = g.campaign AND cum_total * 100 >= pct * issue_size
QUALIFY row_number() OVER (PARTITION BY g.campaign, pct ORDER BY days_left DESC) = 1
"""

EDITION_OVER_EDITION = f"""
WITH curves AS ({NATIONAL_SALES_CURVES}), registered AS (
    SELECT * FROM raffle_editions WHERE product_id IS NOT NULL AND edition IS NOT NULL
    QUALIFY game_id = max(game_id) OVER (PARTITION BY product_id, edition)
), latest AS (
    SELECT * FROM curves QUALIFY days_left = min(days_left) OVER (PARTITION BY campaign)
), kept AS (
    SELECT product_id, edition, campaign, days_left, cum_total,
           lag(edition) OVER in_turn AS previous_edition, lag(campaign) OVER in_turn AS previous
    FROM registered JOIN latest USING (campaign)
    WINDOW in_turn AS (PARTITION BY product_id ORDER BY edition)
), compared AS (
    SELECT * EXCLUDE (previous), CASE WHEN previous IS NOT NULL THEN (
        SELECT coalesce(sum(tickets), 0)::BIGINT FROM curves c
        WHERE c.campaign = k.previous AND c.days_left >= k.days_left
    ) END AS previous_cum_total
    FROM kept k
)
SELECT *, (cum_total - previous_cum_total) / nullif(previous_cum_total, 0) AS growth FROM compared
"""
