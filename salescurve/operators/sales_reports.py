"""Reports on accepted sales from the feeds. `daily_sales` is the output of `campaign_days`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, max_by, struct, try_divide, when

from salescurve.functions.dates import year_first_date
from salescurve.functions.measures import to_money, coalesce_zero, total, totals
from salescurve.operators.curves import is_before_close
from salescurve.operators.large_groups import prepare_for_skew_join
from salescurve.sources.scratch import materialize


def summarize_late_sales(daily_sales: DataFrame) -> DataFrame:
    """Sum each campaign's sales on or after its close; `folded` means its curve includes them."""
    is_late = ~is_before_close()
    return (
        daily_sales.groupBy("campaign_id", "campaign", "close_date")
        .agg(
            *(
                total(when(is_late, col(measure))).alias(f"late_{measure}")
                for measure in ("lines", "tickets", "member_tickets")
            ),
            F.max("sale_date").alias("last_sale_date"),
            bool_or(col("days_left") == 1).alias("folded"),
        )
        .where(col("late_lines") > 0)
    )


def summarize_campaigns(daily_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize each usable campaign, even without sales. `best_date` ties go to the earliest day."""
    campaign_sales = daily_sales.groupBy("campaign_id").agg(
        count("*").alias("selling_days"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        *totals("tickets", "member_tickets"),
        max_by("sale_date", struct("tickets", "days_left")).alias("best_date"),
    )
    tickets = coalesce_zero("tickets")
    return catalog.join(campaign_sales, "campaign_id", "left").select(
        "campaign_id",
        "campaign",
        coalesce_zero("selling_days").alias("selling_days"),
        "first_sale_date",
        "last_sale_date",
        tickets.alias("tickets"),
        coalesce_zero("member_tickets").alias("member_tickets"),
        to_money(tickets * col("unit_price")).alias("revenue"),
        try_divide(tickets, "issue_size").alias("sell_through"),
        "best_date",
    )


def compute_channel_shares(feed_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate each campaign's accepted sales and ticket `share` by feed and raw channel value.

    Channels are free text with unbounded cardinality, so campaign totals use a join, not a window.
    """
    channel_totals = materialize(
        feed_lines.where(year_first_date(col("sale_date")).isNotNull())
        .groupBy("campaign_id", "feed", "channel")
        .agg(count("*").alias("lines"), *totals("tickets"))
    )
    campaign_totals = prepare_for_skew_join(
        channel_totals.groupBy("campaign_id")
        .agg(F.sum("tickets").alias("campaign_tickets"))
        .join(catalog.select("campaign_id", "campaign"), "campaign_id")
    )
    return channel_totals.join(campaign_totals, "campaign_id").select(
        "campaign_id",
        "campaign",
        "feed",
        "channel",
        "lines",
        "tickets",
        try_divide("tickets", "campaign_tickets").alias("share"),
    )
