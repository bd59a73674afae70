"""Jobs that build sales curves and the reports derived from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salescurve.operators import curve_reports
from salescurve.operators.catalog import select_usable_campaigns, validate_campaigns
from salescurve.operators.curves import (
    build_curves,
    aggregate_run_sales,
    run_sales_from_daily_totals,
)
from salescurve.operators.feeds import (
    parse_sale_dates,
    totals_by_date_text,
    count_unparseable_dates,
)
from salescurve.operators.large_groups import estimate_num_partitions
from salescurve.plans.sales import load_usable_catalog
from salescurve.rules import DEFAULT_AS_OF, RUN_FEEDS
from salescurve.session import run_concurrently
from salescurve.sources.inputs import Inputs, Location
from salescurve.sources.outputs import Destination, resolve_outputs
from salescurve.sources.schemas import CURVES_SCHEMA
from salescurve.sources.scratch import materialize


def national_curves(inputs: Inputs) -> DataFrame:
    """Build curves from both feeds, keeping all columns returned by `build_curves`."""
    feed_lines = inputs.feed_lines()
    membership_channel = inputs.codes.membership_channel
    return build_curves(
        aggregate_run_sales(
            feed_lines, load_usable_catalog(inputs), ["national"], membership_channel
        )
    )


def national_sales_curves(
    spark: SparkSession, source: Location, destination: Destination = None
) -> DataFrame:
    """Build each campaign's cumulative curve from both feeds and report rejected records."""
    return _build_curves_with_reports(
        Inputs(spark, source), destination, "national", keep_late=False
    )


def digital_sales_curves(
    spark: SparkSession, source: Location, destination: Destination = None
) -> DataFrame:
    """Build each campaign's cumulative curve from the digital feed and report rejected records."""
    return _build_curves_with_reports(
        Inputs(spark, source), destination, "digital", keep_late=False
    )


def sales_curves_keep_late(
    spark: SparkSession, source: Location, destination: Destination = None
) -> DataFrame:
    """Build national curves that retain all late sales, adding a day 1 row where it is missing."""
    return _build_curves_with_reports(
        Inputs(spark, source), destination, "national", keep_late=True
    )


def _build_curves_with_reports(
    inputs: Inputs, destination: Destination, run_name: str, keep_late: bool
) -> DataFrame:
    feed_lines = inputs.feed_lines(RUN_FEEDS[run_name])
    outputs = resolve_outputs(inputs.spark, destination)
    validated_campaigns, raw_date_totals = run_concurrently(
        inputs.spark,
        lambda: materialize(validate_campaigns(inputs.table("campaigns"))),
        lambda: materialize(
            totals_by_date_text(feed_lines, inputs.codes.membership_channel)
        ),
    )
    run_concurrently(
        inputs.spark,
        lambda: outputs.report(
            f"{run_name}_unusable_campaigns", validated_campaigns.where(~col("usable"))
        ),
        lambda: outputs.report(
            f"{run_name}_unreadable_dates", count_unparseable_dates(raw_date_totals)
        ),
    )
    daily_totals = parse_sale_dates(raw_date_totals).dropna(
        subset=["campaign_id", "sale_date"]
    )
    sales = run_sales_from_daily_totals(
        daily_totals,
        select_usable_campaigns(validated_campaigns),
        [run_name],
        estimate_num_partitions(raw_date_totals),
    )
    return build_curves(sales, keep_late).select(*CURVES_SCHEMA.names)


def daily_run_rate(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each campaign's gap-filled daily sales, trailing week and rate needed to sell out."""
    return curve_reports.compute_run_rates(national_curves(Inputs(spark, source)))


def resampled_curves(
    spark: SparkSession, source: Location, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Resample the curves of finished campaigns onto a common 20-point time scale."""
    return curve_reports.resample(national_curves(Inputs(spark, source)), as_of)


def approx_progress_bands(
    spark: SparkSession, source: Location, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the typical progress range at each stage for each year's finished campaigns."""
    return curve_reports.compute_progress_bands(resampled_curves(spark, source, as_of))


def sell_through_milestones(spark: SparkSession, source: Location) -> DataFrame:
    """Find when each campaign first reached 25%, 50%, 75% and 100% sell-through."""
    return curve_reports.milestones(national_curves(Inputs(spark, source)))


def edition_over_edition(spark: SparkSession, source: Location) -> DataFrame:
    """Compare each edition's cumulative tickets with the previous edition's at equal `days_left`."""
    inputs = Inputs(spark, source)
    return curve_reports.compute_edition_growth(
        national_curves(inputs), inputs.table("raffle_editions")
    )
