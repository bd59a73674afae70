"""DuckDB SQL equivalents of the `quality` jobs, over input table views."""

from salescurve.plans.extracts_sql import SOURCE_DAILY_SALES
from salescurve.plans.sales_sql import (
    DAILY_SALES_TOTALS,
    FEED_LINES,
    VALIDATED_CAMPAIGNS,
)

CATALOG_VALIDATION = VALIDATED_CAMPAIGNS

CATALOG_RECONCILIATION = """
WITH s AS (
    SELECT campaign, list(DISTINCT {issue: issue_size, price: unit_price}) AS own
    FROM raffle_editions WHERE campaign IS NOT NULL GROUP BY campaign
), f AS (
    SELECT campaign, list(DISTINCT {issue: issue_size, price: unit_price}) AS kept
    FROM campaigns WHERE campaign IS NOT NULL GROUP BY campaign
)
SELECT campaign,
       CASE WHEN kept IS NULL THEN 'source_only' WHEN own IS NULL THEN 'forecast_only'
            WHEN len(own) > 1 OR len(kept) > 1 THEN 'ambiguous'
            WHEN own IS DISTINCT FROM kept THEN 'differs' ELSE 'same' END AS status,
       if(len(own) = 1, own[1].issue, NULL) AS source_issue,
       if(len(own) = 1, own[1].price, NULL) AS source_price,
       if(len(kept) = 1, kept[1].issue, NULL) AS forecast_issue,
       if(len(kept) = 1, kept[1].price, NULL) AS forecast_price
FROM s FULL JOIN f USING (campaign)
"""

FEED_QUARANTINE = f"""
WITH catalog AS ({VALIDATED_CAMPAIGNS})
SELECT feed, campaign_id, sale_date, tickets, channel, loaded_on,
       CASE WHEN campaign_id IS NULL THEN 'no_campaign_id'
            WHEN NOT EXISTS (FROM catalog c WHERE c.campaign_id = l.campaign_id)
                THEN 'unknown_campaign'
            WHEN NOT EXISTS (FROM catalog c WHERE c.campaign_id = l.campaign_id AND usable)
                THEN 'unusable_campaign'
            WHEN coalesce(sale_date, '') = '' THEN 'no_date'
            WHEN sale_day IS NULL THEN 'bad_date' END AS reason
FROM ({FEED_LINES}) l WHERE reason IS NOT NULL
"""

FEED_DAY_KEY_CHECK = f"""
SELECT feed, campaign_id, sale_day AS sale_date, campaign_day_id, expected_key, count(*) AS lines
FROM (
    SELECT *, try_cast(concat(sale_day - DATE '1899-12-30', campaign_id) AS BIGINT) AS expected_key
    FROM ({FEED_LINES}) WHERE campaign_id IS NOT NULL AND sale_day IS NOT NULL
)
WHERE (campaign_day_id = expected_key) IS NOT TRUE GROUP BY ALL
"""

FEED_LOAD_PROFILE = f"""
SELECT feed, loaded_on, count(*) AS lines, coalesce(sum(tickets), 0)::BIGINT AS tickets,
       count(*) - count(tickets) AS null_tickets, count(*) - count(sale_day) AS undated_lines,
       count(*) FILTER (loaded_on - sale_day > 1) AS late_lines,
       max(loaded_on - sale_day) AS max_delay
FROM ({FEED_LINES}) GROUP BY feed, loaded_on
"""

FEED_SOURCE_RECONCILIATION = f"""
SELECT *, feed_tickets - source_tickets AS difference
FROM (
    SELECT unnest(['physical', 'digital']) AS feed, campaign, sale_date,
           unnest([coalesce(f.physical_tickets, 0), coalesce(f.digital_tickets, 0)])
               AS feed_tickets,
           unnest([coalesce(s.physical_tickets, 0), coalesce(s.digital_tickets, 0)])
               AS source_tickets
    FROM ({DAILY_SALES_TOTALS}) f FULL JOIN ({SOURCE_DAILY_SALES}) s USING (campaign, sale_date)
)
WHERE campaign IS NOT NULL AND sale_date IS NOT NULL AND feed_tickets <> source_tickets
"""

PURCHASE_TAG_AUDIT = """
SELECT substring(tag, 1, 3) AS prefix,
       regexp_matches(tag, '^(EPE|TST|DXV|SMS|SCH|SOE|AVT|SDXVDL)') IS TRUE AS kept,
       count(*) AS lines, sum(tickets)::BIGINT AS tickets,
       sum(tickets * ticket_price)::DECIMAL(38, 2) AS revenue
FROM purchases GROUP BY ALL
"""
