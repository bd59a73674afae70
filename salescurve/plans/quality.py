"""Data quality checks on the catalogs, feeds and purchases, to run before downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from salescurve.operators import catalog, feeds, purchases, source_sales
from salescurve.operators.large_groups import estimate_num_partitions
from salescurve.plans.extracts import build_source_days_with_task_count
from salescurve.plans.sales import load_accepted_daily_sales
from salescurve.sources.inputs import Inputs, Location
from salescurve.sources.outputs import Destination, resolve_outputs


def catalog_validation(spark: SparkSession, source: Location) -> DataFrame:
    """Flag each distinct forecast catalog row's validation errors and whether curves can use it."""
    return catalog.validate_campaigns(Inputs(spark, source).table("campaigns"))


def catalog_reconciliation(spark: SparkSession, source: Location) -> DataFrame:
    """Reconcile the forecast and source catalogs on campaign name, issue size and price."""
    inputs = Inputs(spark, source)
    return catalog.reconcile_catalogs(
        inputs.table("raffle_editions"), inputs.table("campaigns")
    )


def feed_quarantine(
    spark: SparkSession, source: Location, destination: Destination = None
) -> DataFrame:
    """Overwrite the quarantine table with feed lines that lack a usable campaign or sale date.

    Each line includes its rejection reason.
    """
    inputs = Inputs(spark, source)
    validated = catalog.validate_campaigns(inputs.table("campaigns"))
    rejected = feeds.find_rejected_lines(inputs.feed_lines(), validated)
    return resolve_outputs(spark, destination).replace_table(
        "feed_quarantine", rejected
    )


def feed_day_key_check(spark: SparkSession, source: Location) -> DataFrame:
    """Count feed lines whose campaign-day key would not join to their published forecast row."""
    return feeds.count_invalid_day_keys(Inputs(spark, source).feed_lines())


def feed_load_profile(spark: SparkSession, source: Location) -> DataFrame:
    """Profile each daily feed load: volume, missing values and late-arriving lines."""
    return feeds.profile_loads(Inputs(spark, source).feed_lines())


def feed_source_reconciliation(spark: SparkSession, source: Location) -> DataFrame:
    """Find the campaign days on which a feed differs from its source system extract."""
    inputs = Inputs(spark, source)
    source_days, source_partitions = build_source_days_with_task_count(inputs)
    num_partitions = max(
        source_partitions, estimate_num_partitions(inputs.feed_lines())
    )
    return source_sales.feed_differences(
        load_accepted_daily_sales(inputs), source_days, num_partitions
    )


def purchase_tag_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Aggregate online sales by tag prefix to detect products missing from the allowlist."""
    inputs = Inputs(spark, source)
    return purchases.audit_tags(inputs.table("purchases"), inputs.codes.tag_prefixes)
