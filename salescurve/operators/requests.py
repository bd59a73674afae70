"""Training data preparation and validation for forecast requests.

Requests are joined to `series`: one row per curve, with its days in an array bounded by the length
of the selling period. Joins and shuffles then move one row per curve instead of one per day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    exists,
    explode,
    flatten,
    inline,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    when,
)

from salescurve.functions.dates import day_first_date
from salescurve.functions.measures import coalesce_zero
from salescurve.operators.curves import CURVE_KEYS
from salescurve.rules import RUN_FEEDS

# Minimum training data needed to take a holdout without leaving the fit underdetermined.
MIN_TRAINING_ROWS = 6
MIN_DISTINCT_X = 4


def get_referenced_campaigns(requests: DataFrame) -> DataFrame:
    """Return every `campaign` a request depends on: its target and its training campaigns."""
    campaign_names = array_union(array("campaign"), "training")
    return requests.select("request_id", explode(campaign_names).alias("campaign"))


def collect_series(curves: DataFrame, feature_col: str, label_col: str) -> DataFrame:
    """Collect each curve into one row with `curve_issue`, `sold_so_far` and three nested columns.

    `days` is a chronological array of (`days_left`, `x`, `y`). `sold` maps `days_left` to daily
    tickets, and `members` maps it to membership tickets for days where they are non-zero.
    """
    day = struct(
        "days_left",
        col(feature_col).cast("double").alias("x"),
        col(label_col).cast("double").alias("y"),
    )
    member_entry = when(
        col("member_tickets") != 0, struct("days_left", "member_tickets")
    )
    return curves.groupBy(*CURVE_KEYS, "campaign", "close_date").agg(
        sort_array(collect_list(day), asc=False).alias("days"),
        map_from_entries(collect_list(member_entry)).alias("members"),
        map_from_entries(collect_list(struct("days_left", "tickets"))).alias("sold"),
        F.sum("tickets").alias("sold_so_far"),
        F.max("issue_size").alias("curve_issue"),
    )


def join_training_series(requests: DataFrame, series: DataFrame) -> DataFrame:
    """Join each request to the `days` of every campaign in its `training` list.

    Duplicate, null and unknown names are ignored. `is_target` flags the request's own campaign.
    """
    training_campaigns = requests.select(
        "request_id",
        "run_name",
        col("campaign").alias("target"),
        explode(array_distinct("training")).alias("campaign"),
    )
    is_target = (col("campaign") == col("target")).alias("is_target")
    return training_campaigns.join(series, ["run_name", "campaign"]).select(
        "request_id", "campaign", "campaign_id", "close_date", is_target, "days"
    )


def drop_latest_day(training_series: DataFrame) -> DataFrame:
    """Drop the target campaign's latest day, because its sales are still incomplete."""
    num_days_to_keep = size("days") - col("is_target").cast("int")
    return training_series.where(num_days_to_keep > 0).withColumn(
        "days", F.slice("days", 1, num_days_to_keep)
    )


def explode_training_points(training_series: DataFrame) -> DataFrame:
    """Explode training series into one row per request, campaign and day."""
    return training_series.select("request_id", "campaign", inline("days"))


def compute_training_stats(training_series: DataFrame) -> DataFrame:
    """Compute `training_rows`, `has_nulls` and `has_enough` (data for model search) per request."""
    num_rows = F.sum(size("days"))
    first_distinct_x = F.slice(array_distinct("days.x"), 1, MIN_DISTINCT_X)
    num_distinct_x = size(array_distinct(flatten(collect_set(first_distinct_x))))
    has_null_point = exists("days", lambda day: day["x"].isNull() | day["y"].isNull())
    return training_series.groupBy("request_id").agg(
        num_rows.alias("training_rows"),
        bool_or(has_null_point).alias("has_nulls"),
        ((num_rows >= MIN_TRAINING_ROWS) & (num_distinct_x >= MIN_DISTINCT_X)).alias(
            "has_enough"
        ),
    )


def validate_requests(
    requests: DataFrame,
    series: DataFrame,
    training_series: DataFrame,
    allow_any_run: bool = False,
) -> DataFrame:
    """Parse each request's `draw_date` and add target campaign metrics and a validation `status`.

    The status is 'ok' or the first failed check. `lacks_donor` only rejects membership forecasts:
    the target has no membership sales and the training list is too short to supply a donor
    campaign. With `allow_any_run`, run names are not restricted to `RUN_FEEDS`.
    """
    targets = series.select(
        "run_name",
        "campaign",
        "campaign_id",
        "sold_so_far",
        size("days").alias("target_rows"),
        element_at("days", 1)["days_left"].alias("horizon"),
        element_at("days", -1).alias("latest"),
        (size("members") > 0).alias("has_members"),
    )
    status = (
        when(~(col("run_name").isin(*RUN_FEEDS) | allow_any_run), "unknown_run")
        .when(col("draw_date").isNull(), "bad_draw_date")
        .when(col("target_rows") < 2, "short_target")
        .when(col("has_nulls"), "null_point")
        .when(col("has_enough"), "ok")
        .otherwise("few_points")
    )
    lacks_donor = ~col("has_members") & (size("training") < 2)
    return (
        requests.join(targets, ["run_name", "campaign"], "left")
        .join(compute_training_stats(training_series), "request_id", "left")
        .withColumns(
            {
                "draw_date": day_first_date(col("draw_date")),
                "target_rows": coalesce_zero("target_rows").cast("long"),
                "training_rows": coalesce_zero("training_rows"),
                "has_members": coalesce("has_members", lit(False)),
            }
        )
        .withColumns({"status": status, "lacks_donor": lacks_donor})
        .drop("has_nulls", "has_enough")
    )


def rejection_reason(include_membership: bool) -> Column:
    """Return why a validated request is rejected for this forecast type, or null if accepted."""
    reason = when(col("status") != "ok", col("status"))
    return (
        reason.when(col("lacks_donor"), "lacks_donor") if include_membership else reason
    )
