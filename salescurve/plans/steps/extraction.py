"""Intermediate steps that transform ledger and purchase data into the extracts."""

from pyspark.sql import DataFrame, SparkSession

from salescurve.operators import ledgers, purchases
from salescurve.operators.large_groups import estimate_num_partitions
from salescurve.plans.extracts import (
    build_catalog_extract,
    load_draw_claims,
    build_digital_extract,
    load_extracted_editions,
    build_physical_sales,
    load_raffle_purchases,
)
from salescurve.sources.csv_files import read_csv, write_csv
from salescurve.sources.inputs import Inputs, Location
from salescurve.sources.outputs import Destination, resolve_outputs
from salescurve.sources.schemas import CATALOG_EXTRACT_SCHEMA


def selected_editions(spark: SparkSession, source: Location) -> DataFrame:
    """Return the source catalog rows that pass the product filters, with all columns."""
    return load_extracted_editions(Inputs(spark, source))


def all_tickets(spark: SparkSession, source: Location) -> DataFrame:
    """Return the union of the ticket rows from both ledgers."""
    return Inputs(spark, source).tickets()


def sold_ticket_rows(spark: SparkSession, source: Location) -> DataFrame:
    """Return the ticket rows with a sold status."""
    return Inputs(spark, source).sold_tickets()


def campaign_tickets(spark: SparkSession, source: Location) -> DataFrame:
    """Return each sold ticket and its value for every campaign that claims its draw."""
    inputs = Inputs(spark, source)
    claims = load_draw_claims(inputs)
    return ledgers.compute_ticket_values(claims, inputs.sold_tickets(claims))


def ticket_receipts(spark: SparkSession, source: Location) -> DataFrame:
    """Count sold ticket-receipt pairs per draw, medium and time, including unmatched tickets."""
    inputs = Inputs(spark, source)
    sold_tickets = inputs.sold_tickets()
    receipts = inputs.receipts()
    num_partitions = estimate_num_partitions(sold_tickets, receipts)
    partial_pairings = ledgers.build_partial_pairings(
        sold_tickets, receipts, num_partitions
    )
    return ledgers.aggregate_receipt_pairings(partial_pairings, num_partitions).drop(
        "lines"
    )


def ticket_revenue(spark: SparkSession, source: Location) -> DataFrame:
    """Return the physical extract with its ledger, product and price grouping columns."""
    return build_physical_sales(Inputs(spark, source))


def raffle_purchases(spark: SparkSession, source: Location) -> DataFrame:
    """Return the purchases tagged as raffle tickets."""
    inputs = Inputs(spark, source)
    return inputs.table("purchases").where(
        purchases.is_raffle(inputs.codes.tag_prefixes)
    )


def purchase_dates(spark: SparkSession, source: Location) -> DataFrame:
    """Return the sale date assigned to each raffle purchase."""
    return load_raffle_purchases(Inputs(spark, source)).select(
        "purchase_id", "purchased_at", "sale_date"
    )


def purchase_totals(spark: SparkSession, source: Location) -> DataFrame:
    """Return online ticket counts and revenue per edition and day."""
    return build_digital_extract(Inputs(spark, source)).select(
        *purchases.EDITION_DAY_KEY, "tickets", "revenue"
    )


def office_member_tickets(spark: SparkSession, source: Location) -> DataFrame:
    """Return the membership tickets credited to offices per edition and day, or null if none."""
    daily_sales = build_digital_extract(Inputs(spark, source))
    return daily_sales.select(*purchases.EDITION_DAY_KEY, "office_member_tickets")


def exported_catalog(
    spark: SparkSession, source: Location, destination: Destination = None
) -> DataFrame:
    """Write the catalog extract to CSV and read it back."""
    path = resolve_outputs(spark, destination).csv_path("catalog_extract")
    write_csv(build_catalog_extract(Inputs(spark, source)), path)
    return read_csv(spark, path, CATALOG_EXTRACT_SCHEMA)
