"""Streaming jobs that update campaign progress and forecasts from the feeds.

The catalog and the requests are read at job startup and are assumed to be static. If either
changes, give the job a new destination.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salescurve.forecaster import Forecaster
from salescurve.functions.dates import day_first_date, month_start
from salescurve.operators import standings
from salescurve.operators.curves import build_curves
from salescurve.operators.feeds import join_catalog, aggregate_daily_totals
from salescurve.operators.requests import get_referenced_campaigns
from salescurve.operators.search import SearchSpace
from salescurve.plans.incremental import DeliverySalesStore
from salescurve.plans.sales import load_usable_catalog
from salescurve.rules import RUN_FEEDS
from salescurve.sources.inputs import Inputs, Location
from salescurve.sources.keyed_table import KeyedTable
from salescurve.sources.outputs import Destination, resolve_outputs
from salescurve.sources.schemas import DATE, REQUEST_FORECAST_SCHEMA, extend_schema
from salescurve.sources.scratch import materialize
from salescurve.streaming.runner import StreamingInputs, Pace, merge_stream, run_streams


def stream_campaign_progress(
    spark: SparkSession,
    source: Location,
    destination: Destination = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the latest point on each campaign's national curve, regardless of arrival order."""
    static_inputs = Inputs(spark, source)
    catalog = materialize(load_usable_catalog(static_inputs))
    channel = static_inputs.codes.membership_channel

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return standings.aggregate_standings(
            join_catalog(aggregate_daily_totals(batch_df, (), channel), catalog)
        )

    campaign_state = merge_stream(
        StreamingInputs(spark, source, pace).feed_lines(),
        summarise=aggregate_batch,
        merge=standings.merged,
        key=["campaign_id", "close_date"],
        partition=month_start(col("close_date")),
        folder=resolve_outputs(spark, destination).subfolder("campaign_progress"),
        pace=pace,
    )
    return standings.get_latest_points(campaign_state)


def stream_forecast_refresh(
    spark: SparkSession,
    source: Location,
    destination: Destination = None,
    pace: Pace = Pace(),
    run: str = "digital",
    space: SearchSpace = SearchSpace(),
) -> DataFrame:
    """Maintain a run's forecast, refitting only requests that reference a campaign with new sales.

    If new sales invalidate a request, its rows are deleted. The table is partitioned by draw
    month, so the forecasts of finished campaigns are not rewritten.
    """
    output_dir = resolve_outputs(spark, destination).subfolder(f"{run}_forecast_live")
    static_inputs = Inputs(spark, source)
    catalog = materialize(load_usable_catalog(static_inputs))
    requests = static_inputs.requests([run])
    sales_store = DeliverySalesStore(
        spark, f"{output_dir}/sales", run, static_inputs.codes
    )
    draw_date = col("draw_date")
    schema = extend_schema(REQUEST_FORECAST_SCHEMA, draw_date=DATE)
    table = KeyedTable(spark, output_dir, schema, month_start(draw_date))

    def refresh_forecasts(batch_df: DataFrame, batch_id: int) -> None:
        changed_campaigns = sales_store.take_in(batch_df, catalog, batch_id)
        affected_refs = get_referenced_campaigns(requests).join(
            changed_campaigns, "campaign", "semi"
        )
        stale_requests = materialize(requests.join(affected_refs, "request_id", "semi"))
        if stale_requests.isEmpty():
            return
        required_campaigns = materialize(
            catalog.join(get_referenced_campaigns(stale_requests), "campaign", "semi")
        )
        forecaster = Forecaster(
            build_curves(sales_store.of(required_campaigns)),
            stale_requests,
            space=space,
        )
        keys = stale_requests.select(
            "request_id", day_first_date(draw_date).alias("draw_date")
        )
        table.replace(keys, forecaster.with_membership())

    feed_stream = StreamingInputs(spark, source, pace).feed_lines(RUN_FEEDS[run])
    run_streams(
        spark,
        {"table": feed_stream.writeStream.foreachBatch(refresh_forecasts)},
        output_dir,
        pace,
    )
    return table.read().drop("draw_date")
