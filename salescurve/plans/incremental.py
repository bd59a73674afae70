"""Stored tables that a daily job updates incrementally.

Every write replaces all rows for the affected keys, so reruns and restarts are idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lag, lit, when

from salescurve.functions.dates import month_start
from salescurve.operators.curves import CURVE_KEYS, build_curves, aggregate_run_sales
from salescurve.operators.purchases import digital_sales, filter_raffle_purchases
from salescurve.operators.search import SearchSpace
from salescurve.plans.models import build_forecaster
from salescurve.plans.sales import load_usable_catalog
from salescurve.rules import RUN_FEEDS, Codes
from salescurve.sources.inputs import Inputs, Location
from salescurve.sources.keyed_table import KeyedTable
from salescurve.sources.outputs import Destination, resolve_outputs
from salescurve.sources.schemas import (
    CURVES_SCHEMA,
    DATE,
    DIGITAL_EXTRACT_SCHEMA,
    DOUBLE,
    LONG,
    STRING,
    extend_schema,
    build_schema,
)
from salescurve.sources.scratch import materialize

_CAMPAIGN = ("campaign_id", "close_date")


class StoredDigitalExtract:
    """Digital extract table that supports incremental reloads of recent days."""

    def __init__(
        self, spark: SparkSession, folder: str, codes: Codes = Codes()
    ) -> None:
        self._codes = codes
        schema = extend_schema(DIGITAL_EXTRACT_SCHEMA, load_no=LONG)
        self._table = KeyedTable(spark, folder, schema, month_start(col("sale_date")))

    def read(self) -> DataFrame:
        """Read the extract, including the `load_no` that wrote each row."""
        return self._table.read()

    def load(
        self, purchases: DataFrame, load_no: int, first_day: date | None = None
    ) -> None:
        """Reload days on or after `first_day` from `purchases`, or all days if it is None."""
        existing_sales = self._table.read()
        if first_day is not None:
            # Filter on the raw timestamp; casting it to a date would prevent predicate pushdown.
            start_ts = lit(first_day).cast("timestamp_ntz")
            purchases = purchases.where(col("purchased_at") >= start_ts)
            existing_sales = self._table.read(
                first_partition=first_day.replace(day=1).isoformat()
            )
            existing_sales = existing_sales.where(col("sale_date") >= first_day)
        new_sales = digital_sales(
            filter_raffle_purchases(purchases, self._codes.tag_prefixes), self._codes
        )
        new_sales = materialize(
            new_sales.withColumn("load_no", lit(load_no).cast("long"))
        )
        affected_dates = (
            new_sales.select("sale_date")
            .union(existing_sales.select("sale_date"))
            .distinct()
        )
        self._table.replace(materialize(affected_dates), new_sales)


class DeliverySalesStore:
    """Daily sales totals per numbered feed delivery, from which any curve can be rebuilt.

    The table is partitioned by close month, so a delivery only touches the partitions of active
    campaigns. Correcting a close date therefore requires a new table directory.
    """

    _SCHEMA = build_schema(
        campaign_id=LONG,
        run_name=STRING,
        campaign=STRING,
        close_date=DATE,
        issue_size=LONG,
        days_left=LONG,
        tickets=LONG,
        base_tickets=LONG,
        member_tickets=LONG,
        delivery=LONG,
    )

    def __init__(
        self, spark: SparkSession, folder: str, run: str, codes: Codes = Codes()
    ) -> None:
        self._table = KeyedTable(
            spark, folder, self._SCHEMA, month_start(col("close_date"))
        )
        self._run, self._codes = run, codes

    def take_in(self, lines: DataFrame, catalog: DataFrame, delivery: int) -> DataFrame:
        """Ingest a delivery, replacing any earlier version, and return campaigns from all versions.

        The campaigns are first written to an append-only manifest, so that retrying an interrupted
        correction still covers the campaigns that were removed from the delivery.
        """
        sales = aggregate_run_sales(
            lines, catalog, [self._run], self._codes.membership_channel
        )
        sales = materialize(sales.withColumn("delivery", lit(delivery).cast("long")))
        incoming_campaigns = sales.select(*_CAMPAIGN, "campaign", "delivery").distinct()
        manifest_path = f"{self._table.folder}/campaigns/{delivery}"
        incoming_campaigns.write.parquet(manifest_path, mode="append")
        campaigns = self._table.spark.read.schema(incoming_campaigns.schema).parquet(
            manifest_path
        )
        self._table.replace(campaigns.select(*_CAMPAIGN, "delivery"), sales)
        return campaigns

    def of(self, campaigns: DataFrame) -> DataFrame:
        """Return the given campaigns' sales across all deliveries, as input for `build_curves`."""
        return self._table.rows_for(campaigns.select(*_CAMPAIGN)).repartition(
            *CURVE_KEYS
        )


class StoredCurves:
    """National curves updated one feed delivery at a time, without rereading earlier feed lines."""

    def __init__(
        self, spark: SparkSession, folder: str, codes: Codes = Codes()
    ) -> None:
        schema = extend_schema(CURVES_SCHEMA, last_delivery=LONG, close_date=DATE)
        self._curves = KeyedTable(spark, folder, schema, month_start(col("close_date")))
        self._sales = DeliverySalesStore(spark, f"{folder}/sales", "national", codes)

    def read(self) -> DataFrame:
        """Read the curves; `last_delivery` is the latest delivery with a sale for the campaign."""
        return self._curves.read().drop("close_date")

    def merge(self, lines: DataFrame, catalog: DataFrame, delivery: int) -> None:
        """Ingest the feed `lines` of one numbered delivery and rebuild the affected curves."""
        campaigns = self._sales.take_in(lines, catalog, delivery).select(*_CAMPAIGN)
        sales = self._sales.of(campaigns)
        latest_deliveries = sales.groupBy(*CURVE_KEYS).agg(
            F.max("delivery").alias("last_delivery")
        )
        self._curves.replace(
            campaigns, build_curves(sales).join(latest_deliveries, CURVE_KEYS)
        )


class ForecastHistory:
    """Forecast snapshots for every run, partitioned by run date."""

    _SCHEMA = build_schema(
        run_date=DATE,
        request_id=LONG,
        campaign=STRING,
        days_left=LONG,
        forecast_date=DATE,
        est_cum_tickets=DOUBLE,
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, self._SCHEMA, col("run_date"))

    def store(self, forecast: DataFrame, run_date: date) -> None:
        """Overwrite only the `run_date` partition with `forecast`."""
        run_key = self._table.spark.range(1).select(lit(run_date).alias("run_date"))
        self._table.replace(run_key, forecast.withColumn("run_date", lit(run_date)))

    def read(self) -> DataFrame:
        """Read all runs, adding each estimate's change from the previous run as `revision`.

        The revision is null if the previous run had no matching estimate. Revisions are computed
        at read time, so they stay correct when an earlier run is replaced.
        """
        run_dates = lit(self._table.partitions()).cast("array<date>")
        run_index = array_position(run_dates, col("run_date"))
        run_window = Window.partitionBy("request_id", "forecast_date").orderBy(
            "run_date"
        )
        revision = col("est_cum_tickets") - lag("est_cum_tickets").over(run_window)
        is_consecutive_run = run_index - lag(run_index).over(run_window) == 1
        return self._table.read().withColumn(
            "revision", when(is_consecutive_run, revision)
        )


def refresh_digital_extract(
    spark: SparkSession,
    source: Location,
    destination: Destination,
    load_no: int,
    first_day: date | None = None,
) -> DataFrame:
    """Recompute the stored digital extract from `first_day` on, leaving earlier days unchanged."""
    inputs = Inputs(spark, source)
    outputs = resolve_outputs(spark, destination)
    extract = StoredDigitalExtract(
        spark, outputs.subfolder("digital_days"), inputs.codes
    )
    extract.load(inputs.table("purchases"), load_no, first_day)
    return extract.read()


def merge_feed_delivery(
    spark: SparkSession, source: Location, destination: Destination, delivery: int
) -> DataFrame:
    """Merge the source feeds into the stored national curves as one numbered delivery."""
    inputs = Inputs(spark, source)
    outputs = resolve_outputs(spark, destination)
    curves = StoredCurves(spark, outputs.subfolder("national_curves"), inputs.codes)
    curves.merge(inputs.feed_lines(), load_usable_catalog(inputs), delivery)
    return curves.read()


def record_forecast(
    spark: SparkSession,
    source: Location,
    destination: Destination,
    run_date: date,
    run: str = "digital",
    space: SearchSpace = SearchSpace(),
) -> DataFrame:
    """Store a run's forecast under `run_date` and return the history with estimate revisions."""
    history = ForecastHistory(
        spark, resolve_outputs(spark, destination).subfolder(f"{run}_history")
    )
    history.store(forecast_as_of(Inputs(spark, source), run, run_date, space), run_date)
    return history.read()


def forecast_as_of(
    inputs: Inputs, run: str, run_date: date, space: SearchSpace = SearchSpace()
) -> DataFrame:
    """Forecast a run from feed lines whose `loaded_on` is null or no later than `run_date`."""
    is_available = col("loaded_on").isNull() | (col("loaded_on") <= run_date)
    lines = inputs.feed_lines(RUN_FEEDS[run]).where(is_available)
    return build_forecaster(inputs, [run], lines=lines, space=space).with_membership()
