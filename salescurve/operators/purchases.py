"""Filters and aggregations for online purchases."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    percentile_approx,
    substring,
    when,
)

from salescurve.functions.dates import hour_start, month_start
from salescurve.functions.measures import to_money, total, totals
from salescurve.operators.large_groups import spread
from salescurve.rules import RAFFLE_TAG_PREFIXES, Codes
from salescurve.sources.schemas import DIGITAL_EXTRACT_SCHEMA
from salescurve.sources.scratch import materialize

EDITION_DAY_KEY = ["product_id", "edition", "campaign", "sale_date"]


def is_raffle(prefixes: Sequence[str] = RAFFLE_TAG_PREFIXES) -> Column:
    """Check whether `tag` starts with a raffle prefix. Supports predicate pushdown."""
    return reduce(
        operator.or_, (col("tag").startswith(prefix) for prefix in prefixes), lit(False)
    )


def is_office_membership(codes: Codes = Codes()) -> Column:
    """Check for a membership sale credited to a non-null office other than the online shop."""
    is_membership = col("channel") == codes.membership_channel
    return is_membership & (col("office_id") != codes.online_office_id)


def purchase_amount() -> Column:
    """Return the purchase amount, which is negative for refunds."""
    return col("tickets") * col("ticket_price")


def filter_raffle_purchases(
    purchases: DataFrame, prefixes: Sequence[str] = RAFFLE_TAG_PREFIXES
) -> DataFrame:
    """Filter to raffle ticket purchases and add the purchase date as `sale_date`."""
    sale_date = col("purchased_at").cast("date")
    return purchases.where(is_raffle(prefixes)).withColumn("sale_date", sale_date)


def digital_sales(
    raffle_purchases: DataFrame, codes: Codes = Codes(), num_partitions: int = 1
) -> DataFrame:
    """Aggregate raffle purchases by edition and day. Sums with no values are null, not 0."""
    office_tickets = when(is_office_membership(codes), col("tickets"))
    return (
        spread(raffle_purchases, num_partitions, *EDITION_DAY_KEY)
        .groupBy(*EDITION_DAY_KEY)
        .agg(
            F.sum("tickets").alias("tickets"),
            to_money(F.sum(purchase_amount())).alias("revenue"),
            F.sum(office_tickets).alias("office_member_tickets"),
        )
        .select(*DIGITAL_EXTRACT_SCHEMA.names)
    )


def aggregate_hourly_sales(raffle_purchases: DataFrame) -> DataFrame:
    """Aggregate raffle purchases by hour after dropping exact duplicate rows."""
    return (
        raffle_purchases.where(col("purchased_at").isNotNull())
        .dropDuplicates()
        .groupBy(hour_start(col("purchased_at")).alias("hour_start"))
        .agg(
            count("*").alias("purchases"),
            *totals("tickets"),
            to_money(total(purchase_amount())).alias("revenue"),
        )
    )


def audit_tags(
    purchases: DataFrame, prefixes: Sequence[str] = RAFFLE_TAG_PREFIXES
) -> DataFrame:
    """Aggregate all purchases by three-character tag prefix and whether they are raffles."""
    return purchases.groupBy(
        substring("tag", 1, 3).alias("prefix"),
        coalesce(is_raffle(prefixes), lit(False)).alias("kept"),
    ).agg(
        count("*").alias("lines"),
        F.sum("tickets").alias("tickets"),
        to_money(F.sum(purchase_amount())).alias("revenue"),
    )


def rank_offices(raffle_purchases: DataFrame, codes: Codes = Codes()) -> DataFrame:
    """Aggregate monthly membership sales per office and rank by tickets; ties share a `place`.

    The window runs over each month's distinct ticket totals, so its partitions stay small
    regardless of the number of offices.
    """
    office_sales = materialize(
        raffle_purchases.where(is_office_membership(codes))
        .where(col("purchased_at").isNotNull())
        .groupBy(month_start(col("purchased_at")).alias("sale_month"), "office_id")
        .agg(
            *totals("tickets"),
            to_money(total(purchase_amount())).alias("revenue"),
            count_distinct("campaign").alias("campaigns"),
        )
    )
    rank_window = Window.partitionBy("sale_month").orderBy(desc("tickets"))
    num_higher_ranked = F.sum("count").over(rank_window) - col("count")
    ranks = (
        office_sales.groupBy("sale_month", "tickets")
        .count()
        .withColumn("place", num_higher_ranked + 1)
    )
    return office_sales.join(ranks, ["sale_month", "tickets"]).select(
        *office_sales.columns, "place"
    )


def estimate_amount_quantiles(
    raffle_purchases: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile purchase amount per channel and month.

    The estimates use mergeable, bounded-size sketches with a relative rank error of at most
    1 / `accuracy`.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        raffle_purchases.dropna(subset=["tickets", "ticket_price", "purchased_at"])
        .groupBy("channel", month_start(col("purchased_at")).alias("sale_month"))
        .agg(
            count("*").alias("purchases"),
            percentile_approx(
                purchase_amount(), list(quantiles.values()), accuracy
            ).alias("quantiles"),
        )
        .withColumns(
            {name: to_money(col("quantiles")[i]) for i, name in enumerate(quantiles)}
        )
        .drop("quantiles")
    )
