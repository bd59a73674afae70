"""Reconcile paper tickets with their payment receipts.

`tickets` and `receipts` hold both ledgers, distinguished by `ledger`, and `sold` holds the ticket
rows with a sold status. They are joined on the full ticket key, which distributes even the largest
draw over all partitions. Duplicate ticket rows are aggregated to counts first to avoid join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_get,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping,
    inline,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from salescurve.functions.dates import month_start
from salescurve.functions.measures import to_money, coalesce_zero, totals
from salescurve.operators.large_groups import (
    is_skewed_key,
    prefilter_by_keys,
    prepare_for_skew_join,
    spread,
)
from salescurve.rules import LEDGER_DRAW_COLUMNS, SOLD_STATUSES

DRAW_KEY = ["ledger", "draw_no"]
TICKET_KEY = [*DRAW_KEY, "ticket_no"]
TICKET_BUCKET_KEY = [*DRAW_KEY, "booklet"]
CAMPAIGN_DAY_KEY = ["ledger", "campaign", "sale_date"]

# A bucket (`booklet`) holds the tickets of a draw whose numbers differ only in this many low bits.
_TICKET_BUCKET_BITS = 4


def is_sold(statuses: Sequence[int] = SOLD_STATUSES) -> Column:
    """Return whether a ticket row's `status` is a sold status; null if `status` is null."""
    return col("status").isin(*statuses)


def build_draw_claims(editions: DataFrame) -> DataFrame:
    """Explode each edition to one row per ledger it has a draw in, adding `ledger` and `draw_no`."""
    draws = [
        struct(lit(ledger).alias("ledger"), col(column).alias("draw_no"))
        for ledger, column in LEDGER_DRAW_COLUMNS.items()
    ]
    return editions.select(inline(array(*draws)), "*").where(col("draw_no").isNotNull())


def filter_claimed_tickets(sold: DataFrame, claims: DataFrame) -> DataFrame:
    """Filter sold ticket rows to claimed draws, without duplicating rows for multiple claims."""
    return sold.join(claims, DRAW_KEY, "semi")


def prefilter_by_claims(claims: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Prefilter ledger tables to claimed draws before any shuffle, using `prefilter_by_keys`."""
    return prefilter_by_keys(claims.select(*DRAW_KEY), *tables)


def build_partial_pairings(
    sold: DataFrame, receipts: DataFrame, num_partitions: int = 1
) -> DataFrame:
    """Build partial counts that sum to sold tickets' `pairings` per draw, medium and receipt time.

    A ticket with k receipts counts k times, and one with none counts once under a null timestamp.
    Rows without a ticket number count only towards `lines`.

    Spark does not split skewed keys when the partition count is explicit, so tickets with too many
    receipts for one task are joined separately.
    """
    if num_partitions == 1:
        return _build_skew_safe_pairings(sold, receipts)
    receipts = receipts.dropna(subset=TICKET_KEY)
    is_skewed = is_skewed_key(receipts, num_partitions, *TICKET_KEY)
    unskewed_sold, unskewed_receipts = (
        spread(df.where(~is_skewed), num_partitions, *TICKET_KEY)
        for df in (sold, receipts)
    )
    ticket_counts = unskewed_sold.groupBy(*TICKET_KEY, "medium_id").agg(
        count("*").alias("lines")
    )
    pairings = when(col("ticket_no").isNotNull(), col("lines")).otherwise(0)
    return (
        ticket_counts.join(_prevent_broadcast(unskewed_receipts), TICKET_KEY, "left")
        .select(
            *DRAW_KEY, "medium_id", "registered_at", pairings.alias("pairings"), "lines"
        )
        .unionByName(
            _build_skew_safe_pairings(sold.where(is_skewed), receipts.where(is_skewed))
        )
    )


def _build_skew_safe_pairings(sold: DataFrame, receipts: DataFrame) -> DataFrame:
    """Build the counts for `build_partial_pairings`, leaving partitioning to Spark.

    Spark can split a ticket with very many receipts across tasks in an inner join, but not in an
    outer join. So every ticket is first counted under a null timestamp. The inner join then counts
    it under its receipts' timestamps and emits a negative count to cancel the null entry.
    """
    sold_counts = sold.groupBy(*DRAW_KEY, "medium_id").agg(
        count("ticket_no").alias("pairings"), count("*").alias("lines")
    )
    ticket_group_cols = [*TICKET_KEY, "medium_id"]
    time_group_cols = [*DRAW_KEY, "medium_id", "registered_at"]
    ticket_counts = _prevent_broadcast(
        sold.groupBy(ticket_group_cols).agg(count("*").alias("copies"))
    )
    signed_count = when(grouping("ticket_no") == 1, F.sum("copies")).otherwise(
        -F.max("copies")
    )
    paid_counts = (
        ticket_counts.join(receipts, TICKET_KEY)
        .groupingSets(
            [time_group_cols, ticket_group_cols], *time_group_cols, "ticket_no"
        )
        .agg(signed_count.alias("pairings"), signed_count.alias("lines"))
    )
    return paid_counts.drop("ticket_no").unionByName(
        sold_counts, allowMissingColumns=True
    )


def aggregate_receipt_pairings(
    partial_pairings: DataFrame, num_partitions: int = 1
) -> DataFrame:
    """Sum the output of `build_partial_pairings` to one row per draw, medium and receipt time."""
    group_cols = [*DRAW_KEY, "medium_id", "registered_at"]
    return (
        spread(
            partial_pairings.where(col("draw_no").isNotNull()),
            num_partitions,
            *group_cols,
        )
        .groupBy(group_cols)
        .agg(*totals("pairings", "lines"))
        .where(col("lines") > 0)
    )


def physical_sales(
    claims: DataFrame, partial_pairings: DataFrame, num_partitions: int = 1
) -> DataFrame:
    """Sum `tickets` and `revenue` by ledger, product, campaign, price, medium and receipt time.

    Tickets have no product column, so a draw counts in full for every edition that claims it.
    """
    offer_cols = ["product_id", "campaign", "unit_price"]
    group_cols = ["ledger", *offer_cols, "medium_id", "registered_at"]
    offers = claims.groupBy(*DRAW_KEY, *offer_cols).agg(count("*").alias("claims"))
    if num_partitions > 1:
        # A shuffle hash join with the offers as the build side avoids sorting the pairings.
        offers = prepare_for_skew_join(offers).hint("shuffle_hash")
    return (
        spread(partial_pairings.join(offers, DRAW_KEY), num_partitions, *group_cols)
        .groupBy(group_cols)
        .agg(F.sum(col("pairings") * col("claims")).alias("tickets"), *totals("lines"))
        .where(col("lines") > 0)
        .drop("lines")
        .withColumn("revenue", to_money(col("tickets") * col("unit_price")))
    )


def aggregate_draw_totals(
    claims: DataFrame, sold: DataFrame, partial_pairings: DataFrame
) -> DataFrame:
    """Return each claimed draw's `claims`, sold `ticket_rows` and contribution to the extract."""
    row_counts = sold.groupBy(*DRAW_KEY).agg(count("*").alias("ticket_rows"))
    pairings = coalesce_zero("pairings")
    return (
        claims.groupBy(*DRAW_KEY)
        .agg(count("*").alias("claims"), *totals("unit_price"))
        .join(row_counts, DRAW_KEY, "left")
        .join(
            partial_pairings.groupBy(*DRAW_KEY).agg(*totals("pairings")),
            DRAW_KEY,
            "left",
        )
        .select(
            *DRAW_KEY,
            "claims",
            coalesce_zero("ticket_rows").alias("ticket_rows"),
            (pairings * col("claims")).alias("tickets"),
            to_money(pairings * col("unit_price")).alias("revenue"),
        )
    )


def compute_ticket_values(claims: DataFrame, sold: DataFrame) -> DataFrame:
    """Compute the `tickets` and `revenue` one receipt for a sold ticket adds to each campaign."""
    campaign_claims = claims.groupBy(*DRAW_KEY, "campaign").agg(
        count("*").alias("claims"), F.sum("unit_price").alias("prices")
    )
    (claimed_tickets,) = prefilter_by_claims(
        claims, sold.where(col("ticket_no").isNotNull())
    )
    return (
        claimed_tickets.groupBy(*TICKET_KEY)
        .agg(count("*").alias("copies"))
        .join(campaign_claims, DRAW_KEY)
        .select(
            *TICKET_KEY,
            "campaign",
            (col("copies") * col("claims")).alias("tickets"),
            to_money(col("copies") * col("prices")).alias("revenue"),
        )
    )


def join_receipt_values(receipts: DataFrame, ticket_values: DataFrame) -> DataFrame:
    """Inner join receipts to the output of `compute_ticket_values` and add `sale_date`."""
    sale_date = col("registered_at").cast("date")
    return receipts.join(_prevent_broadcast(ticket_values), TICKET_KEY).withColumn(
        "sale_date", sale_date
    )


def paid_days(sales: DataFrame) -> DataFrame:
    """Sum receipt values, or partial aggregates of them, per ledger, campaign and day."""
    return sales.groupBy(*CAMPAIGN_DAY_KEY).agg(
        F.sum("tickets").alias("tickets"), to_money(F.sum("revenue")).alias("revenue")
    )


def aggregate_ticket_states(
    tickets: DataFrame, receipts: DataFrame, statuses: Sequence[int] = SOLD_STATUSES
) -> DataFrame:
    """Aggregate the ledger state of each ticket with a complete key, from batch or streaming input.

    Returns `listed_rows`, `sold_rows`, `receipts` and `first_paid_at`. Uses a union and a single
    aggregation instead of a join.
    """
    ticket_rows = tickets.select(
        *TICKET_KEY, lit(True).alias("listed"), is_sold(statuses).alias("sold")
    )
    receipt_rows = receipts.select(
        *TICKET_KEY, lit(False).alias("listed"), "registered_at"
    )
    return (
        ticket_rows.unionByName(receipt_rows, allowMissingColumns=True)
        .dropna(subset=TICKET_KEY)
        .groupBy(*TICKET_KEY)
        .agg(
            count_if("listed").alias("listed_rows"),
            count_if("sold").alias("sold_rows"),
            count_if(~col("listed")).alias("receipts"),
            F.min("registered_at").alias("first_paid_at"),
        )
    )


def aggregate_bucket_states(sold: DataFrame, receipts: DataFrame) -> DataFrame:
    """Track which tickets with a complete key are sold and paid, from batch or streaming input.

    Streaming state has a per-key cost, so adjacent ticket numbers share one `booklet` bucket row.
    Each ticket has a row count in the `sold` array, and a bit in the `paid` bitmask that is set if
    it has any receipt.
    """
    bucket_size = 1 << _TICKET_BUCKET_BITS
    offset = col("ticket_no").bitwiseAND(bucket_size - 1).cast("int")
    paid_bit = call_function("shiftleft", lit(1), offset)
    ticket_rows = sold.select(*TICKET_KEY, offset.alias("place"), lit(0).alias("paid"))
    receipt_rows = receipts.select(
        *TICKET_KEY, lit(-1).alias("place"), paid_bit.alias("paid")
    )
    sold_counts = [count_if(col("place") == i) for i in range(bucket_size)]
    return (
        ticket_rows.unionByName(receipt_rows)
        .dropna(subset=TICKET_KEY)
        .groupBy(
            *DRAW_KEY, shiftright("ticket_no", _TICKET_BUCKET_BITS).alias("booklet")
        )
        .agg(array(*sold_counts).alias("sold"), bit_or("paid").alias("paid"))
    )


def unpaid_tickets(bucket_states: DataFrame) -> DataFrame:
    """Return sold tickets with no receipt, and their `sold_rows`, from `aggregate_bucket_states`."""
    ticket_no = shiftleft("booklet", _TICKET_BUCKET_BITS) + col("place")
    return (
        bucket_states.select(
            *TICKET_BUCKET_KEY, "paid", posexplode("sold").alias("place", "sold_rows")
        )
        .where((col("sold_rows") > 0) & (bit_get("paid", "place") == 0))
        .select(*TICKET_BUCKET_KEY, ticket_no.alias("ticket_no"), "sold_rows")
    )


def compute_receipt_coverage(ticket_states: DataFrame) -> DataFrame:
    """Count sold tickets with zero, one or multiple receipts, and the extra receipts, per draw."""
    receipt_count = col("receipts")
    return (
        ticket_states.where(col("sold_rows") > 0)
        .groupBy(*DRAW_KEY)
        .agg(
            count("*").alias("sold_tickets"),
            count_if(receipt_count == 0).alias("no_receipt"),
            count_if(receipt_count == 1).alias("one_receipt"),
            count_if(receipt_count > 1).alias("many_receipts"),
            F.sum(greatest(receipt_count - 1, lit(0))).alias("extra_receipts"),
        )
    )


def aggregate_first_payments(ticket_states: DataFrame) -> DataFrame:
    """Count sold tickets per draw and first payment date, with a running total (nulls last)."""
    cumulative_window = Window.partitionBy(*DRAW_KEY).orderBy(
        asc_nulls_last("sale_date")
    )
    return (
        ticket_states.where(col("sold_rows") > 0)
        .groupBy(*DRAW_KEY, col("first_paid_at").cast("date").alias("sale_date"))
        .agg(count("*").alias("tickets"))
        .withColumn("cum_tickets", F.sum("tickets").over(cumulative_window))
    )


def find_unmatched_receipts(
    tickets: DataFrame, receipts: DataFrame, statuses: Sequence[int] = SOLD_STATUSES
) -> DataFrame:
    """Return the receipts that match no sold ticket, each with a `reason`."""
    known_draws = prepare_for_skew_join(
        tickets.select(*DRAW_KEY, lit(True).alias("known_draw")).distinct()
    )
    reason = (
        when(col("listed_rows") > 0, "not_sold")
        .when(col("known_draw"), "unknown_ticket")
        .otherwise("unknown_draw")
    )
    unmatched_keys = (
        aggregate_ticket_states(tickets, receipts, statuses)
        .where((col("sold_rows") == 0) & (col("receipts") > 0))
        .join(known_draws, DRAW_KEY, "left")
        .select(*TICKET_KEY, reason.alias("reason"))
    )
    null_key_receipts = receipts.where(
        col("ticket_no").isNull() | col("draw_no").isNull()
    )
    return null_key_receipts.withColumn("reason", lit("null_key")).unionByName(
        receipts.join(prepare_for_skew_join(unmatched_keys), TICKET_KEY)
    )


def find_shared_draws(claims: DataFrame, sold: DataFrame) -> DataFrame:
    """Return draws claimed by multiple editions, with the resulting ticket overcount as `surplus`."""
    shared_draws = (
        claims.groupBy(*DRAW_KEY)
        .agg(
            count("*").alias("claims"),
            count_distinct("product_id").alias("products"),
            sort_array(collect_list("game_id")).alias("game_ids"),
        )
        .where(col("claims") > 1)
    )
    sold_counts = sold.groupBy(*DRAW_KEY).agg(count("ticket_no").alias("sold_rows"))
    return (
        shared_draws.join(sold_counts, DRAW_KEY, "left")
        .withColumn("sold_rows", coalesce_zero("sold_rows"))
        .withColumn("surplus", col("sold_rows") * (col("claims") - 1))
    )


def estimate_paid_tickets(receipts: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count receipts and estimate distinct paid tickets, monthly and to date, per ledger and month.

    Each month is one Theta sketch, which keeps the 2 ** `precision_bits` smallest ticket hashes
    regardless of row order or duplicates. It is exact below that size; above it, 14 bits give
    a standard error of 0.8%. The cumulative estimate merges sketches instead of rescanning receipts.
    """
    cumulative_window = Window.partitionBy("ledger").orderBy("paid_month")
    ticket_hash = xxhash64("draw_no", "ticket_no")
    cumulative_sketch = theta_union_agg("sketch", precision_bits).over(
        cumulative_window
    )
    return (
        receipts.dropna(subset=[*TICKET_KEY, "registered_at"])
        .groupBy("ledger", month_start(col("registered_at")).alias("paid_month"))
        .agg(
            count("*").alias("receipts"),
            theta_sketch_agg(ticket_hash, precision_bits).alias("sketch"),
        )
        .withColumn("paid_tickets", theta_sketch_estimate("sketch"))
        .withColumn("paid_tickets_to_date", theta_sketch_estimate(cumulative_sketch))
        .drop("sketch")
    )


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join: ledgers compress so well that Spark would broadcast millions of rows."""
    return df.hint("merge")
