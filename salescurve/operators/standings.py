"""Campaign standings: the aggregate state needed to derive the latest point of each curve.

Partial standings can be merged in any order, so incremental updates need no daily history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from salescurve.functions.measures import elapsed_fraction, totals
from salescurve.operators.curves import is_before_close

_CAMPAIGN_COLUMNS = ("campaign_id", "campaign", "close_date", "issue_size")


def aggregate_standings(daily_sales: DataFrame) -> DataFrame:
    """Aggregate daily totals, already joined to the catalog, into campaign standings."""
    open_days_left = when(is_before_close(), col("days_left"))
    return merged(
        daily_sales.withColumns(
            {
                "horizon": open_days_left,
                "days_left": open_days_left,
                "open_base": when(is_before_close(), col("base_tickets")),
                "open_total": when(is_before_close(), col("tickets")),
                "late_base": when(~is_before_close(), col("base_tickets")),
                "late_total": when(~is_before_close(), col("tickets")),
            }
        )
    )


def merged(standings: DataFrame) -> DataFrame:
    """Merge standings into one row per campaign. Late sales count only if day 1 has a sale."""

    def cumulative_total(measure: str) -> Column:
        late_tickets = when(col("days_left") == 1, col(f"late_{measure}")).otherwise(0)
        return col(f"open_{measure}") + late_tickets

    return (
        standings.groupBy(*_CAMPAIGN_COLUMNS)
        .agg(
            F.max("horizon").alias("horizon"),
            F.min("days_left").alias("days_left"),
            *totals("open_base", "open_total", "late_base", "late_total"),
        )
        .withColumns(
            {
                "cum_base": cumulative_total("base"),
                "cum_total": cumulative_total("total"),
                "progress_total": try_divide(cumulative_total("total"), "issue_size"),
                "elapsed": elapsed_fraction(col("horizon"), col("days_left")),
            }
        )
    )


def get_latest_points(standings: DataFrame) -> DataFrame:
    """Return the latest curve point for each campaign with a sale before its close date."""
    point_cols = (
        "horizon",
        "days_left",
        "cum_base",
        "cum_total",
        "progress_total",
        "elapsed",
    )
    return standings.where(col("horizon").isNotNull()).select(
        "campaign_id", "campaign", *point_cols
    )
