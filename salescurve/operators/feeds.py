"""Parse, validate and aggregate the sales feeds.

`lines` are raw feed lines, with `sale_date` still a string; `catalog` holds the usable campaigns.
Lines are aggregated per campaign and day before the catalog join, so a campaign of any size enters
that join as one row per sale date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    when,
)

from salescurve.functions.dates import campaign_day_key, days_between, year_first_date
from salescurve.functions.measures import (
    TICKET_MEASURES,
    split_tickets_by_channel,
    coalesce_zero,
    total,
    totals,
)
from salescurve.operators.large_groups import (
    MAX_BROADCAST_KEYS,
    repartition_by_key,
    prefilter_by_keys,
    prepare_for_skew_join,
    spread,
    estimate_num_partitions,
)
from salescurve.rules import FEEDS, MEMBERSHIP_CHANNEL


def prune_lines(
    lines: DataFrame, campaigns: DataFrame, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Prefilter lines to the given campaigns using `prefilter_by_keys`."""
    return prefilter_by_keys(campaigns.select("campaign_id"), lines, limit=limit)[0]


def parse_sale_dates(lines: DataFrame) -> DataFrame:
    """Parse `sale_date` as a date; unparseable values become null."""
    return lines.withColumn("sale_date", year_first_date(col("sale_date")))


def aggregate_daily_totals(
    lines: DataFrame,
    group_cols: Sequence[str] = (),
    membership_channel: str = MEMBERSHIP_CHANNEL,
    num_partitions: int = 1,
) -> DataFrame:
    """Count `lines` and sum the ticket measures by campaign id, day and `group_cols`.

    Lines without an id or a parseable date are dropped. Supports batch and streaming input.
    """
    parsed = parse_sale_dates(lines.where(col("campaign_id").isNotNull()))
    # Drop undated lines via their count of 0: filtering on the date would parse it twice.
    return (
        spread(parsed, num_partitions, "campaign_id", "sale_date")
        .withColumns(split_tickets_by_channel(membership_channel))
        .groupBy("campaign_id", "sale_date", *group_cols)
        .agg(count("sale_date").alias("lines"), *totals(*TICKET_MEASURES))
        .where(col("lines") > 0)
    )


def join_catalog(
    sales: DataFrame, catalog: DataFrame, join_key: str = "campaign_id"
) -> DataFrame:
    """Inner join dated sales to the catalog of usable campaigns and add `days_left`."""
    return sales.join(catalog, join_key).withColumn(
        "days_left", days_between("sale_date", "close_date")
    )


def campaign_days(
    lines: DataFrame, catalog: DataFrame, membership_channel: str = MEMBERSHIP_CHANNEL
) -> DataFrame:
    """Sum valid sales per campaign and day, including late days, split by feed and membership."""
    feed_totals = [
        total(when(col("feed") == feed, col("tickets"))).alias(f"{feed}_tickets")
        for feed in FEEDS
    ]
    num_partitions = estimate_num_partitions(lines)
    daily_sales = (
        repartition_by_key(
            aggregate_daily_totals(lines, ["feed"], membership_channel, num_partitions),
            num_partitions,
            "campaign_id",
        )
        .groupBy("campaign_id", "sale_date")
        .agg(*totals("lines", *TICKET_MEASURES), *feed_totals)
    )
    return join_catalog(daily_sales, catalog)


def find_rejected_lines(
    lines: DataFrame, validated_campaigns: DataFrame | None = None
) -> DataFrame:
    """Return lines that cannot be assigned to a campaign day, with the first matching `reason`.

    `validated_campaigns` is the output of `validate_campaigns`; if omitted, any non-null campaign
    id is accepted.
    """
    reason = when(col("campaign_id").isNull(), "no_campaign_id")
    if validated_campaigns is not None:
        known_campaigns = validated_campaigns.groupBy("campaign_id").agg(
            bool_or("usable").alias("usable")
        )
        lines = lines.join(
            prepare_for_skew_join(known_campaigns), "campaign_id", "left"
        )
        reason = reason.when(col("usable").isNull(), "unknown_campaign")
        reason = reason.when(~col("usable"), "unusable_campaign")
    reason = reason.when(coalesce_zero(length("sale_date")) == 0, "no_date")
    reason = reason.when(year_first_date(col("sale_date")).isNull(), "bad_date")
    output_cols = [
        "feed",
        "campaign_id",
        "sale_date",
        "tickets",
        "channel",
        "loaded_on",
    ]
    return lines.select(*output_cols, reason.alias("reason")).where(
        col("reason").isNotNull()
    )


def totals_by_date_text(
    lines: DataFrame, membership_channel: str = MEMBERSHIP_CHANNEL
) -> DataFrame:
    """Count all `lines` and sum the ticket measures by feed, campaign id and raw date string."""
    return (
        lines.withColumns(split_tickets_by_channel(membership_channel))
        .groupBy("feed", "campaign_id", "sale_date")
        .agg(count("*").alias("lines"), *totals(*TICKET_MEASURES))
    )


def count_unparseable_dates(raw_date_totals: DataFrame) -> DataFrame:
    """Count lines per feed and null or unparseable `sale_date`, from `totals_by_date_text`."""
    unparseable = raw_date_totals.where(year_first_date(col("sale_date")).isNull())
    return unparseable.groupBy("feed", "sale_date").agg(*totals("lines"))


def count_invalid_day_keys(lines: DataFrame) -> DataFrame:
    """Count dated lines whose `campaign_day_id` is null or differs from `expected_key`."""
    key_matches = col("campaign_day_id") == col("expected_key")
    return (
        parse_sale_dates(lines)
        .dropna(subset=["campaign_id", "sale_date"])
        .withColumn("expected_key", campaign_day_key("sale_date", col("campaign_id")))
        .where(~coalesce(key_matches, lit(False)))
        .groupBy("feed", "campaign_id", "sale_date", "campaign_day_id", "expected_key")
        .agg(count("*").alias("lines"))
    )


def profile_loads(lines: DataFrame, expected_delay_days: int = 1) -> DataFrame:
    """Profile volume, nulls and lines later than `expected_delay_days`, per feed and load date."""
    delay = days_between("sale_date", "loaded_on")
    return (
        parse_sale_dates(lines)
        .groupBy("feed", "loaded_on")
        .agg(
            count("*").alias("lines"),
            *totals("tickets"),
            count_if(col("tickets").isNull()).alias("null_tickets"),
            count_if(col("sale_date").isNull()).alias("undated_lines"),
            count_if(delay > expected_delay_days).alias("late_lines"),
            F.max(delay).alias("max_delay"),
        )
    )
