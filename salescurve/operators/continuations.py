"""Forecasts that continue from the target campaign's actual sales to date."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    lit,
    map_values,
    try_divide,
    when,
)

from salescurve.functions.measures import coalesce_zero
from salescurve.operators.estimates import explode_forecast_days


def anchored(forecast: DataFrame, requests: DataFrame, series: DataFrame) -> DataFrame:
    """Replace estimates with actuals up to the target's latest sale, flagged by `is_actual`.

    Later days add the daily estimates from `forecast` to the actual total. The original cumulative
    estimate is preserved as `model_cum_tickets`. Days are joined on `days_left`.
    """
    actuals = requests.join(series, ["run_name", "campaign"]).select(
        "request_id", explode("sold").alias("days_left", "tickets")
    )
    anchor_day = col("latest.days_left")
    model_total = col("est_cum_tickets")
    is_actual = col("days_left") >= anchor_day
    model_at_anchor = F.max(when(col("days_left") == anchor_day, model_total)).over(
        _cumulative_forecast_window()
    )
    projected_increase = when(is_actual, 0.0).otherwise(model_total - model_at_anchor)
    daily_tickets = when(is_actual, coalesce_zero("tickets")).otherwise(
        col("est_daily_tickets")
    )
    return forecast.join(actuals, ["request_id", "days_left"], "left").withColumns(
        {
            "is_actual": is_actual,
            "model_cum_tickets": model_total,
            "est_cum_tickets": F.sum("tickets").over(_cumulative_forecast_window())
            + projected_increase,
            "est_daily_tickets": daily_tickets,
        }
    )


def forecast_member_tickets(
    requests: DataFrame, training: DataFrame, series: DataFrame
) -> DataFrame:
    """Forecast membership tickets for each day after the target's latest sale.

    Peers are the request's other training campaigns. Daily estimates use the mean share of issue
    size that peers sold to members at the same elapsed fraction, and are null without peers.
    """
    curves = series.select("run_name", "campaign", "members", "curve_issue")
    peers = (
        training.where(~col("is_target"))
        .select(
            "request_id", "campaign", col("days")[0]["days_left"].alias("peer_horizon")
        )
        .join(requests.select("request_id", "run_name", "horizon"), "request_id")
        .join(curves, ["run_name", "campaign"])
    )
    # Find the first forecast day at or after the peer's elapsed fraction (integer ceiling division).
    numerator = "(peer_horizon - day) * (horizon - 1)"
    day_offset = expr(f"({numerator} + peer_horizon - 2) DIV (peer_horizon - 1)")
    daily_shares = (
        peers.select("*", explode("members").alias("day", "tickets"))
        .groupBy("request_id", (col("horizon") - day_offset).alias("days_left"))
        .agg(F.sum(col("tickets") / col("curve_issue")).alias("gain"))
    )
    tickets_to_date = aggregate(
        map_values("members"), lit(0).cast("long"), lambda acc, x: acc + x
    )
    targets = (
        requests.join(curves, ["run_name", "campaign"])
        .join(peers.groupBy("request_id").count(), "request_id", "left")
        .withColumns(
            {"member_so_far": tickets_to_date, "peers": coalesce_zero("count")}
        )
    )
    daily_tickets = try_divide(col("issue_size") * coalesce_zero("gain"), "peers")
    cumulative_tickets = col("member_so_far") + F.sum(daily_tickets).over(
        _cumulative_forecast_window()
    )
    return (
        explode_forecast_days(targets)
        .where(col("days_left") < col("latest.days_left"))
        .join(daily_shares, ["request_id", "days_left"], "left")
        .withColumns(
            {
                "est_daily_member_tickets": daily_tickets,
                "est_cum_member_tickets": cumulative_tickets,
            }
        )
    )


def _cumulative_forecast_window() -> WindowSpec:
    """Return a cumulative window per request. Partition size is bounded by the number of days."""
    window = Window.partitionBy("request_id").orderBy(desc("days_left"))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
