"""DuckDB SQL equivalents of the `peers` jobs with exact results, over input table views."""

from salescurve.plans.curves_sql import DATED_CURVES
from salescurve.plans.models_sql import TRAINING_SETS, VALIDATED_REQUESTS

DERIVED_REQUESTS = """
WITH kept AS (
    SELECT * FROM raffle_editions
    WHERE product_id IS NOT NULL AND edition IS NOT NULL AND campaign IS NOT NULL
    QUALIFY game_id = max(game_id) OVER (PARTITION BY product_id, edition)
)
SELECT t.product_id, t.edition, t.campaign, t.issue_size, t.draw_date,
       list(e.campaign ORDER BY e.edition) AS training
FROM kept t JOIN kept e ON e.product_id = t.product_id AND t.edition - e.edition IN (6, 4, 2, 0)
WHERE t.issue_size IS NOT NULL
      AND t.start_date <= DATE '2025-02-14' AND t.draw_date > DATE '2025-02-14'
GROUP BY ALL
"""

PACE_AGAINST_PEERS = f"""
WITH targets AS (SELECT * FROM ({VALIDATED_REQUESTS}) WHERE status = 'ok'), peer_values AS (
    SELECT request_id, arg_max(y, x) AS peer_value
    FROM ({TRAINING_SETS}) p JOIN targets t USING (request_id)
    WHERE p.campaign <> t.campaign AND x <= latest_elapsed GROUP BY request_id, p.campaign
)
SELECT request_id, campaign, latest_elapsed AS elapsed, latest_progress AS progress_base,
       count(peer_value) AS peers, min(peer_value) AS peer_min, avg(peer_value) AS peer_mean,
       max(peer_value) AS peer_max, latest_progress / nullif(avg(peer_value), 0) AS pace
FROM targets LEFT JOIN peer_values USING (request_id)
GROUP BY request_id, campaign, latest_elapsed, latest_progress
"""

COMPARABLE_CAMPAIGNS = f"""
WITH curves AS (
    SELECT *, close_date > DATE '2025-02-14' AS is_open FROM ({DATED_CURVES})
    WHERE elapsed IS NOT NULL AND progress_base IS NOT NULL
), pairs AS (
    SELECT DISTINCT a.campaign, b.campaign AS peer
    FROM raffle_editions a JOIN raffle_editions b USING (product_id)
), distances AS (
    SELECT o.campaign, peer, f.campaign_id AS peer_id,
           sqrt(avg((o.progress_base - f.progress_base) ** 2)) AS distance
    FROM (SELECT * FROM curves JOIN pairs USING (campaign) WHERE is_open) o
    ASOF JOIN (SELECT * FROM curves WHERE NOT is_open) f
        ON f.campaign = o.peer AND o.elapsed >= f.elapsed
    GROUP BY ALL
)
SELECT campaign,
       row_number() OVER (PARTITION BY campaign ORDER BY round(distance, 9), peer_id DESC) AS place,
       peer, distance
FROM distances QUALIFY place <= 3
"""
