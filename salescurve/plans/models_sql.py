"""DuckDB SQL equivalents of the `models` jobs that need no fitting, over input table views."""

from salescurve.plans.curves_sql import DIGITAL_SALES_CURVES, NATIONAL_SALES_CURVES

RUN_CURVES = f"""
SELECT 'national' AS run_name, * FROM ({NATIONAL_SALES_CURVES})
UNION ALL SELECT 'digital', * FROM ({DIGITAL_SALES_CURVES})
"""

TARGETS = f"""
SELECT r.* EXCLUDE (draw_date),
       CASE WHEN regexp_full_match(draw_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                 AND draw_date NOT LIKE '%0000'
            THEN try_strptime(draw_date, '%d/%m/%Y')::DATE END AS draw_date,
       campaign_id, horizon, latest_day, latest_elapsed, latest_progress,
       coalesce(target_rows, 0) AS target_rows, coalesce(has_members, false) AS has_members
FROM forecast_requests r
LEFT JOIN (
    SELECT run_name, campaign, campaign_id, count(*) AS target_rows, max(days_left) AS horizon,
           min(days_left) AS latest_day, max(elapsed) AS latest_elapsed,
           arg_min(progress_base, days_left) AS latest_progress,
           bool_or(member_tickets <> 0) AS has_members
    FROM ({RUN_CURVES}) GROUP BY run_name, campaign, campaign_id
) USING (run_name, campaign)
"""

TRAINING_SETS = f"""
SELECT request_id, c.campaign, days_left, elapsed AS x, progress_base AS y
FROM (
    SELECT DISTINCT request_id, run_name, campaign, unnest(training) AS name FROM forecast_requests
) r
JOIN ({RUN_CURVES}) c ON c.run_name = r.run_name AND c.campaign = r.name
QUALIFY c.campaign <> r.campaign
        OR days_left > min(days_left) OVER (PARTITION BY request_id, c.campaign)
"""

VALIDATED_REQUESTS = f"""
SELECT t.*, coalesce(points, 0) AS training_rows,
       CASE WHEN run_name NOT IN ('national', 'digital') THEN 'unknown_run'
            WHEN draw_date IS NULL THEN 'bad_draw_date'
            WHEN target_rows < 2 THEN 'short_target'
            WHEN points > whole_points THEN 'null_point'
            WHEN points >= 6 AND distinct_x >= 4 THEN 'ok' ELSE 'few_points' END AS status,
       NOT has_members AND len(training) < 2 AS lacks_donor
FROM ({TARGETS}) t
LEFT JOIN (
    SELECT request_id, count(*) AS points, count(x + y) AS whole_points,
           count(DISTINCT x) AS distinct_x
    FROM ({TRAINING_SETS}) GROUP BY request_id
) USING (request_id)
"""

REQUEST_VALIDATION = f"""
SELECT request_id, target_rows, training_rows, status, lacks_donor FROM ({VALIDATED_REQUESTS})
"""

ACCEPTED_TRAINING = f"""
SELECT * FROM ({TRAINING_SETS})
WHERE request_id IN (SELECT request_id FROM ({VALIDATED_REQUESTS}) WHERE status = 'ok')
"""
