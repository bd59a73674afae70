"""Streaming jobs that update sales and unpaid ticket tables from feeds, purchases and ledgers.

Each job stores its table and checkpoints in its own directory under `destination`, and returns
the table once it has caught up.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, concat, floor, pmod

from salescurve.functions.dates import month_start
from salescurve.operators import feeds, ledgers, purchases
from salescurve.plans.extracts import (
    load_draw_claims,
    build_digital_extract,
    load_raffle_purchases,
)
from salescurve.sources.inputs import Inputs, Location
from salescurve.sources.keyed_table import KeyedTable
from salescurve.sources.outputs import Destination, resolve_outputs
from salescurve.streaming.runner import (
    StreamingInputs,
    Pace,
    merge_stream,
    upsert_stream,
    build_update_writer,
    run_streams,
)
from salescurve.streaming.standing_tickets import PartitionedTicketValues


def stream_daily_sales(
    spark: SparkSession,
    source: Location,
    destination: Destination = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain daily ticket totals per campaign ID from both feeds, without checking the catalog.

    Lines with a missing ID or an unparseable date are appended to `quarantine` next to the table.
    """
    output_dir = resolve_outputs(spark, destination).subfolder("daily_sales")
    streaming_inputs = StreamingInputs(spark, source, pace)
    feed_stream = streaming_inputs.feed_lines()
    daily_totals = feeds.aggregate_daily_totals(
        feed_stream, (), streaming_inputs.codes.membership_channel
    )
    table = KeyedTable(
        spark, output_dir, daily_totals.schema, month_start(col("sale_date"))
    )
    quarantine_writer = feeds.find_rejected_lines(feed_stream).writeStream.format(
        "parquet"
    )
    writers = {
        "table": build_update_writer(
            daily_totals,
            lambda changes: table.upsert(changes, ["campaign_id", "sale_date"]),
        ),
        "quarantine": quarantine_writer.option("path", f"{output_dir}/quarantine"),
    }
    run_streams(spark, writers, output_dir, pace)
    return table.read()


def stream_digital_sales(
    spark: SparkSession,
    source: Location,
    destination: Destination = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the digital sales extract from the stream of online purchases."""
    output_dir = resolve_outputs(spark, destination).subfolder("digital_sales")
    daily_sales = build_digital_extract(StreamingInputs(spark, source, pace))
    return upsert_stream(
        daily_sales,
        purchases.EDITION_DAY_KEY,
        month_start(col("sale_date")),
        output_dir,
        pace,
    )


def stream_hourly_purchases(
    spark: SparkSession,
    source: Location,
    destination: Destination = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain hourly online sales, deduplicating redelivered purchases."""
    output_dir = resolve_outputs(spark, destination).subfolder("hourly_purchases")
    hourly_sales = purchases.aggregate_hourly_sales(
        load_raffle_purchases(StreamingInputs(spark, source, pace))
    )
    return upsert_stream(
        hourly_sales, ["hour_start"], month_start(col("hour_start")), output_dir, pace
    )


def stream_physical_sales(
    spark: SparkSession,
    source: Location,
    destination: Destination = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain daily physical ticket counts and revenue from both ledgers' receipt streams.

    Tickets and editions are read once, at job startup.
    """
    output_dir = resolve_outputs(spark, destination).subfolder("physical_sales")
    static_inputs = Inputs(spark, source)
    claims = load_draw_claims(static_inputs)
    ticket_values = PartitionedTicketValues(
        claims, static_inputs.sold_tickets(claims), f"{output_dir}/tickets"
    )

    def aggregate_batch(receipts: DataFrame) -> DataFrame:
        return ledgers.paid_days(
            ledgers.join_receipt_values(receipts, ticket_values.for_receipts(receipts))
        )

    return merge_stream(
        StreamingInputs(spark, source, pace).receipts(),
        summarise=aggregate_batch,
        merge=ledgers.paid_days,
        key=ledgers.CAMPAIGN_DAY_KEY,
        partition=month_start(col("sale_date")),
        folder=output_dir,
        pace=pace,
    )


def stream_unpaid_tickets(
    spark: SparkSession,
    source: Location,
    destination: Destination = None,
    pace: Pace = Pace(),
    draws_per_partition: int = 4,
    partitions_per_ledger: int = 64,
) -> DataFrame:
    """Maintain the table of sold but unpaid tickets; tickets and receipts may arrive in any order.

    Ranges of `draws_per_partition` draw numbers map round-robin to a ledger's partitions, which
    bounds the directories to list and publish. A batch rewrites only the partitions it changes.
    """
    output_dir = resolve_outputs(spark, destination).subfolder("unpaid_tickets")
    streaming_inputs = StreamingInputs(spark, source, pace)
    bucket_states = ledgers.aggregate_bucket_states(
        streaming_inputs.sold_tickets(), streaming_inputs.receipts()
    )
    draw_range = floor(col("draw_no") / draws_per_partition)
    partition_key = concat("ledger", pmod(draw_range, partitions_per_ledger))
    table = KeyedTable(
        spark, output_dir, ledgers.unpaid_tickets(bucket_states).schema, partition_key
    )

    def apply_changes(changes: DataFrame) -> None:
        table.replace(
            changes.select(*ledgers.TICKET_BUCKET_KEY), ledgers.unpaid_tickets(changes)
        )

    buckets_with_sales = bucket_states.where(array_max("sold") > 0)
    run_streams(
        spark,
        {"table": build_update_writer(buckets_with_sales, apply_changes)},
        output_dir,
        pace,
    )
    return table.read().drop("booklet")
