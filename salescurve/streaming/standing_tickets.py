"""Sold ticket values, partitioned so that a batch of receipts reads only the draws it needs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, year

from salescurve.operators.ledgers import (
    DRAW_KEY,
    compute_ticket_values,
    prefilter_by_claims,
)
from salescurve.sources.scratch import materialize


class PartitionedTicketValues:
    """The output of `compute_ticket_values`, stored as Parquet partitioned by draw month.

    Receipts arrive for draws still on sale, so a batch can prune the partitions of finished draws.
    """

    def __init__(self, claims: DataFrame, sold_tickets: DataFrame, folder: str) -> None:
        draw_date = F.max("draw_date")
        draw_month = coalesce(year(draw_date) * 100 + F.month(draw_date), lit(0)).alias(
            "draw_month"
        )
        self._months = materialize(claims.groupBy(*DRAW_KEY).agg(draw_month))
        ticket_values = compute_ticket_values(claims, sold_tickets).join(
            self._months, DRAW_KEY
        )
        writer = ticket_values.hint("rebalance", "draw_month").write.partitionBy(
            "draw_month"
        )
        writer.parquet(folder, mode="overwrite")
        self._values = claims.sparkSession.read.schema(ticket_values.schema).parquet(
            folder
        )

    def for_receipts(self, receipts: DataFrame) -> DataFrame:
        """Return ticket values for the receipts' draws; only one row per month is collected."""
        draws = materialize(
            self._months.join(receipts.select(*DRAW_KEY).distinct(), DRAW_KEY, "semi")
        )
        months = [month for (month,) in draws.select("draw_month").distinct().collect()]
        return prefilter_by_claims(
            draws, self._values.where(col("draw_month").isin(months))
        )[0]
