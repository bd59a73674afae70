"""Reports on completed forecasts. `forecast` is the output of `Forecaster.with_membership`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, try_divide, when

from salescurve.functions.dates import month_start
from salescurve.functions.measures import coalesce_zero, total
from salescurve.operators.estimates import explode_forecast_days


def compare_with_actuals(
    forecast: DataFrame, requests: DataFrame, daily_sales: DataFrame
) -> DataFrame:
    """Join forecast days to actual sales by date, up to each campaign's latest sale.

    `requests` are the validated requests that produced the forecast. Their days are added to each
    campaign's running total as zero-sales rows, so that every forecast day has a match in the join.
    """
    day_key = ["campaign_id", "forecast_date"]
    campaign_sales = daily_sales.join(requests, "campaign_id", "semi").select(
        "campaign_id", col("sale_date").alias("forecast_date"), "sale_date", "tickets"
    )
    campaign_window = Window.partitionBy("campaign_id")
    running_total = F.sum("actual_tickets").over(
        campaign_window.orderBy("forecast_date")
    )
    actuals = (
        campaign_sales.unionByName(
            explode_forecast_days(requests).select(*day_key), allowMissingColumns=True
        )
        .groupBy(*day_key)
        .agg(
            total("tickets").alias("actual_tickets"),
            F.max("sale_date").alias("sale_date"),
        )
        .withColumn("actual_cum_tickets", running_total)
        .withColumn("last_sale_date", F.max("sale_date").over(campaign_window))
        .where(col("forecast_date") <= col("last_sale_date"))
    )
    return forecast.join(actuals, day_key).select(
        "request_id",
        "campaign",
        "campaign_day_id",
        "forecast_date",
        "actual_tickets",
        "actual_cum_tickets",
        "est_daily_tickets",
        "est_cum_tickets",
        (col("est_cum_tickets") - col("actual_cum_tickets")).alias("cum_error"),
    )


def summarize_forecasts(forecast: DataFrame) -> DataFrame:
    """Return each request's final estimate, sellout date and count of negative daily estimates."""
    final_estimate = min_by("est_cum_tickets", "days_left")
    is_sold_out = col("est_cum_tickets") >= col("issue_size")
    return forecast.groupBy("request_id", "campaign", "issue_size", "horizon").agg(
        F.max("sold_so_far").alias("sold_so_far"),
        final_estimate.alias("est_final_tickets"),
        try_divide(final_estimate, "issue_size").alias("est_final_share"),
        F.min(when(is_sold_out, col("forecast_date"))).alias("sellout_date"),
        count_if(col("est_daily_tickets") < 0).alias("falling_days"),
    )


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the highest `request_id` per run and campaign, which supersedes earlier requests."""
    latest = requests.groupBy("run_name", "campaign").agg(
        F.max("request_id").alias("request_id")
    )
    return latest.select("request_id")


def aggregate_monthly_revenue(forecast: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum estimated tickets and revenue per month. Expects one request per campaign."""
    price = col("unit_price").cast("double")
    return (
        forecast.groupBy(
            "campaign_id", month_start(col("forecast_date")).alias("forecast_month")
        )
        .agg(count("*").alias("days"), F.sum("est_daily_tickets").alias("tickets"))
        .join(catalog, "campaign_id")
        .groupBy("forecast_month")
        .agg(
            count("*").alias("campaigns"),
            F.sum("days").alias("campaign_days"),
            count_if(price.isNull()).alias("unpriced_campaigns"),
            F.sum("tickets").alias("est_tickets"),
            F.sum(col("tickets") * coalesce_zero(price)).alias("est_revenue"),
        )
    )


def derive_physical_forecast(forecast: DataFrame) -> DataFrame:
    """Subtract digital from national estimates. Expects one request per run and campaign.

    Negative differences are kept because they show that the two runs are inconsistent.
    """
    pivoted = (
        forecast.groupBy("campaign", "forecast_date")
        .pivot("run_name", ["national", "digital"])
        .agg(
            F.max("request_id").alias("request_id"),
            F.max("est_cum_tickets").alias("cum_tickets"),
            F.max("est_daily_tickets").alias("daily_tickets"),
        )
        .dropna(subset=["national_request_id", "digital_request_id"])
    )
    return pivoted.select(
        "campaign",
        "forecast_date",
        "national_request_id",
        "digital_request_id",
        "national_cum_tickets",
        "digital_cum_tickets",
        *(
            (pivoted[f"national_{measure}"] - pivoted[f"digital_{measure}"]).alias(
                f"physical_{measure}"
            )
            for measure in ("cum_tickets", "daily_tickets")
        ),
    )
