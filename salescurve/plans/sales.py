"""Tables and reports of actual sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salescurve.operators import feeds, monitoring, purchases, sales_reports
from salescurve.operators.catalog import select_usable_campaigns, validate_campaigns
from salescurve.plans.extracts import load_raffle_purchases
from salescurve.rules import DEFAULT_LOAD_DATE
from salescurve.sources.inputs import Inputs, Location
from salescurve.sources.outputs import Destination, resolve_outputs


def load_usable_catalog(inputs: Inputs) -> DataFrame:
    """Load the campaigns that pass validation; only their sales are accepted."""
    return select_usable_campaigns(validate_campaigns(inputs.table("campaigns")))


def load_accepted_daily_sales(inputs: Inputs) -> DataFrame:
    """Load accepted sales from both feeds, aggregated by campaign and day."""
    channel = inputs.codes.membership_channel
    return feeds.campaign_days(
        inputs.feed_lines(), load_usable_catalog(inputs), channel
    )


def ingest_feeds(
    spark: SparkSession, source: Location, destination: Destination = None
) -> DataFrame:
    """Overwrite the typed sales table with lines from both feeds; unparseable dates become null."""
    lines = feeds.parse_sale_dates(Inputs(spark, source).feed_lines())
    return resolve_outputs(spark, destination).replace_table("sales", lines)


def daily_sales_totals(spark: SparkSession, source: Location) -> DataFrame:
    """Return daily campaign sales by feed and membership; late sales keep their original dates."""
    return load_accepted_daily_sales(Inputs(spark, source)).select(
        "campaign_id",
        "campaign",
        "sale_date",
        "days_left",
        "lines",
        "tickets",
        "physical_tickets",
        "digital_tickets",
        "base_tickets",
        "member_tickets",
    )


def late_sales_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Report each campaign's sales on or after its close, and whether its curve includes them."""
    return sales_reports.summarize_late_sales(
        load_accepted_daily_sales(Inputs(spark, source))
    )


def campaign_sales_summary(spark: SparkSession, source: Location) -> DataFrame:
    """Summarize each campaign: sale dates, tickets, list revenue, sell-through and peak day."""
    inputs = Inputs(spark, source)
    catalog = load_usable_catalog(inputs)
    daily_sales = feeds.campaign_days(
        inputs.feed_lines(), catalog, inputs.codes.membership_channel
    )
    return sales_reports.summarize_campaigns(daily_sales, catalog)


def channel_mix(spark: SparkSession, source: Location) -> DataFrame:
    """Aggregate tickets by campaign, feed and channel, which also exposes misspelled channels."""
    inputs = Inputs(spark, source)
    return sales_reports.compute_channel_shares(
        inputs.feed_lines(), load_usable_catalog(inputs)
    )


def office_membership_sales(spark: SparkSession, source: Location) -> DataFrame:
    """Rank offices by the online membership tickets attributed to them each month."""
    inputs = Inputs(spark, source)
    return purchases.rank_offices(load_raffle_purchases(inputs), inputs.codes)


def approx_purchase_quantiles(spark: SparkSession, source: Location) -> DataFrame:
    """Compute approximate quantiles of online purchase amounts per channel and month."""
    return purchases.estimate_amount_quantiles(
        load_raffle_purchases(Inputs(spark, source))
    )


def sales_nowcast(
    spark: SparkSession,
    source: Location,
    as_of: date = DEFAULT_LOAD_DATE,
    settled_age: int = 90,
) -> DataFrame:
    """Estimate recent daily sales, adjusting for feed lines that have not arrived yet."""
    inputs = Inputs(spark, source)
    return monitoring.compute_nowcast(
        inputs.feed_lines(), load_usable_catalog(inputs), as_of, settled_age
    )


def daily_sales_anomalies(
    spark: SparkSession, source: Location, window: int = 28, threshold: float = 5.0
) -> DataFrame:
    """Detect spikes and drops in daily campaign sales, for review before model training."""
    anomalies = monitoring.detect_anomalies(
        load_accepted_daily_sales(Inputs(spark, source)), window, threshold
    )
    sales_columns = (
        "campaign_id",
        "campaign",
        "sale_date",
        "days_left",
        "base_tickets",
    )
    return anomalies.select(
        *sales_columns, "usual_tickets", "spread", "score", "direction"
    )
