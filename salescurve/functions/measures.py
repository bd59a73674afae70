"""Column expressions for ticket counts and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from salescurve.rules import MEMBERSHIP_CHANNEL

TICKET_MEASURES = ("tickets", "base_tickets", "member_tickets")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce_zero(F.sum(value))


def totals(*names: str) -> list[Column]:
    """Return the `total` of each named column, aliased to its original name."""
    return [total(name).alias(name) for name in names]


def to_money(amount: Column) -> Column:
    """Cast an amount to the exact two-decimal type shared by all revenue columns."""
    return amount.cast("decimal(38,2)")


def split_tickets_by_channel(
    membership_channel: str = MEMBERSHIP_CHANNEL,
) -> dict[str, Column]:
    """Split `tickets` into `member_tickets` and `base_tickets`; a null `channel` counts as base."""
    is_member = col("channel") == membership_channel
    tickets = coalesce_zero("tickets")
    return {
        "base_tickets": when(is_member, 0).otherwise(tickets),
        "member_tickets": when(is_member, tickets).otherwise(0),
    }


def elapsed_fraction(horizon: Column, days_left: Column) -> Column:
    """Return the elapsed fraction of a sales period, from 0 to 1, or null for a one-day period."""
    return try_divide(horizon - days_left, horizon - 1)
