"""Ticket ledger audits that show where the physical extract overcounts or undercounts."""

from pyspark.sql import DataFrame, SparkSession

from salescurve.operators import ledgers
from salescurve.plans.extracts import load_draw_claims
from salescurve.sources.inputs import Inputs, Location


def load_ticket_states(inputs: Inputs) -> DataFrame:
    """Aggregate both ledgers' ticket and receipt rows for each ticket with non-null keys."""
    return ledgers.aggregate_ticket_states(
        inputs.tickets(), inputs.receipts(), inputs.codes.sold_statuses
    )


def ticket_receipt_coverage(spark: SparkSession, source: Location) -> DataFrame:
    """Count each draw's sold tickets with zero, one or multiple receipts."""
    return ledgers.compute_receipt_coverage(load_ticket_states(Inputs(spark, source)))


def unmatched_receipts(spark: SparkSession, source: Location) -> DataFrame:
    """Return receipts that match no sold ticket in their ledger, with the reason for each."""
    inputs = Inputs(spark, source)
    return ledgers.find_unmatched_receipts(
        inputs.tickets(), inputs.receipts(), inputs.codes.sold_statuses
    )


def shared_draw_tickets(spark: SparkSession, source: Location) -> DataFrame:
    """Return draws claimed by multiple extracted editions and the resulting ticket overcount."""
    inputs = Inputs(spark, source)
    claims = load_draw_claims(inputs)
    return ledgers.find_shared_draws(claims, inputs.sold_tickets(claims))


def first_payment_sales(spark: SparkSession, source: Location) -> DataFrame:
    """Return daily physical sales per draw, counting each sold ticket once at its first payment."""
    return ledgers.aggregate_first_payments(load_ticket_states(Inputs(spark, source)))


def approx_paid_tickets(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of tickets that received a payment."""
    return ledgers.estimate_paid_tickets(Inputs(spark, source).receipts())
