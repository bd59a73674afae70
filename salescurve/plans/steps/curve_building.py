"""Intermediate steps from feed lines to national curves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from salescurve.functions.dates import campaign_day_key, date_serial
from salescurve.functions.measures import TICKET_MEASURES, split_tickets_by_channel
from salescurve.operators import curves, feeds
from salescurve.plans.curves import national_curves
from salescurve.plans.sales import load_accepted_daily_sales, load_usable_catalog
from salescurve.rules import RUN_FEEDS
from salescurve.sources.inputs import Inputs, Location
from salescurve.sources.schemas import CURVES_SCHEMA

_CURVE_DAY = ("campaign", "days_left")


def digital_lines(spark: SparkSession, source: Location) -> DataFrame:
    """Return the digital feed with column names normalized to the shared feed schema."""
    return Inputs(spark, source).feed_lines(["digital"])


def all_lines(spark: SparkSession, source: Location) -> DataFrame:
    """Return the union of both feeds."""
    return Inputs(spark, source).feed_lines()


def dated_lines(spark: SparkSession, source: Location) -> DataFrame:
    """Parse each line's sale date; unparseable dates become null."""
    return feeds.parse_sale_dates(all_lines(spark, source))


def line_serials(spark: SparkSession, source: Location) -> DataFrame:
    """Convert each line's sale date to a spreadsheet serial number."""
    serial = date_serial("sale_date").alias("serial")
    return dated_lines(spark, source).select("feed", "campaign_id", "sale_date", serial)


def line_keys(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the expected dashboard join key for each line."""
    key = campaign_day_key("sale_date", col("campaign_id")).alias("expected_key")
    return dated_lines(spark, source).select("feed", "campaign_id", "sale_date", key)


def split_lines(spark: SparkSession, source: Location) -> DataFrame:
    """Split each line's tickets into base and membership columns by channel."""
    inputs = Inputs(spark, source)
    lines = inputs.feed_lines().withColumns(
        split_tickets_by_channel(inputs.codes.membership_channel)
    )
    return lines.select("feed", "campaign_id", "channel", *TICKET_MEASURES)


def feed_days(spark: SparkSession, source: Location) -> DataFrame:
    """Aggregate feed lines by campaign ID and day, before the catalog join."""
    inputs = Inputs(spark, source)
    return feeds.aggregate_daily_totals(
        inputs.feed_lines(), (), inputs.codes.membership_channel
    )


def catalogued_days(spark: SparkSession, source: Location) -> DataFrame:
    """Return accepted daily totals enriched with campaign name, close date and price."""
    daily_sales = load_accepted_daily_sales(Inputs(spark, source))
    catalog_columns = ("campaign", "close_date", "unit_price")
    return daily_sales.select("campaign_id", "sale_date", "tickets", *catalog_columns)


def countdown_days(spark: SparkSession, source: Location) -> DataFrame:
    """Return the days from each sale date to the close date (0 or negative for late sales)."""
    daily_sales = load_accepted_daily_sales(Inputs(spark, source))
    return daily_sales.select("campaign", "sale_date", "close_date", "days_left")


def open_days(spark: SparkSession, source: Location) -> DataFrame:
    """Return the pre-close daily totals that become curve rows, excluding late sales."""
    daily_sales = load_accepted_daily_sales(Inputs(spark, source)).where(
        curves.is_before_close()
    )
    return daily_sales.select(*_CURVE_DAY, *TICKET_MEASURES)


def selling_campaigns(spark: SparkSession, source: Location) -> DataFrame:
    """Return the distinct names of campaigns with at least one accepted sale."""
    return (
        load_accepted_daily_sales(Inputs(spark, source)).select("campaign").distinct()
    )


def folded_days(spark: SparkSession, source: Location) -> DataFrame:
    """Return the pre-close daily totals, with late sales added to the `days_left` = 1 row."""
    return national_curves(Inputs(spark, source)).select(*_CURVE_DAY, *TICKET_MEASURES)


def running_totals(spark: SparkSession, source: Location) -> DataFrame:
    """Return cumulative base and total tickets per campaign and day."""
    return national_curves(Inputs(spark, source)).select(
        *_CURVE_DAY, "cum_base", "cum_total"
    )


def issue_sizes(spark: SparkSession, source: Location) -> DataFrame:
    """Return each running total with the issue size used to normalize it."""
    sales_curves = national_curves(Inputs(spark, source))
    return sales_curves.select(*_CURVE_DAY, "cum_total", "issue_size", "campaign_id")


def progress_shares(spark: SparkSession, source: Location) -> DataFrame:
    """Return the running totals as fractions of the issue size."""
    sales_curves = national_curves(Inputs(spark, source))
    return sales_curves.select(*_CURVE_DAY, "progress_base", "progress_total")


def elapsed_shares(spark: SparkSession, source: Location) -> DataFrame:
    """Return the elapsed fraction of the selling period for each curve day."""
    return national_curves(Inputs(spark, source)).select(*_CURVE_DAY, "elapsed")


def sorted_curves(spark: SparkSession, source: Location) -> DataFrame:
    """Sort the national curves in the order used to number training rows."""
    sales_curves = national_curves(Inputs(spark, source)).select(*CURVES_SCHEMA.names)
    return sales_curves.orderBy(desc("campaign"), desc("days_left"))


def run_curves(spark: SparkSession, source: Location) -> DataFrame:
    """Build the curves for all runs from a single scan of the feeds."""
    inputs = Inputs(spark, source)
    lines = inputs.feed_lines()
    channel = inputs.codes.membership_channel
    sales = curves.aggregate_run_sales(
        lines, load_usable_catalog(inputs), RUN_FEEDS, channel
    )
    return curves.build_curves(sales).select("run_name", *CURVES_SCHEMA.names)
