"""DuckDB SQL equivalent of the progress table in `forecasts` after all input is processed."""

from salescurve.plans.curves_sql import NATIONAL_SALES_CURVES

STREAM_CAMPAIGN_PROGRESS = f"""
SELECT campaign_id, campaign, max(days_left) OVER (PARTITION BY campaign) AS horizon, days_left,
       cum_base, cum_total, progress_total, elapsed
FROM ({NATIONAL_SALES_CURVES}) QUALIFY days_left = min(days_left) OVER (PARTITION BY campaign)
"""
