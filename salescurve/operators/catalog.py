"""Operators for the source system's edition catalog and the manually maintained campaign catalog."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    length,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    try_subtract,
    when,
)

from salescurve.functions.dates import format_day_first_date, year_first_date
from salescurve.functions.measures import coalesce_zero
from salescurve.operators.large_groups import prepare_for_skew_join

CAMPAIGN_COLUMNS = ("campaign_id", "campaign", "close_date", "unit_price", "issue_size")


def filter_editions(editions: DataFrame, filters: DataFrame) -> DataFrame:
    """Keep editions of the products in `filters` that are at or above their `min_edition`."""
    product_filters = filters.withColumnRenamed("product_id", "listed_product_id")
    same_product = col("product_id") == col("listed_product_id")
    return editions.join(
        product_filters, same_product & (col("edition") >= col("min_edition")), "semi"
    )


def get_latest_registrations(editions: DataFrame) -> DataFrame:
    """Deduplicate by product and edition, keeping the latest registration (highest `game_id`)."""
    return (
        editions.dropna(subset=["product_id", "edition"])
        .groupBy("product_id", "edition")
        .agg(max_by(struct(*editions.columns), "game_id").alias("latest"))
        .select("latest.*")
    )


def products_by_name(editions: DataFrame) -> DataFrame:
    """Return distinct (campaign name, product) pairs. A name usually maps to one product."""
    return editions.select("campaign", "product_id").dropna().distinct()


def validate_campaigns(campaigns: DataFrame) -> DataFrame:
    """Deduplicate catalog rows and add a `copies` count, validation flags and `usable`.

    Distinct rows that share an id or name would duplicate sales in a join, so all of them are
    marked unusable. Exact duplicates and a missing issue size do not make a row unusable.
    """
    deduplicated = campaigns.groupBy(*CAMPAIGN_COLUMNS).agg(count("*").alias("copies"))
    flagged = deduplicated
    for column, flag in (("campaign_id", "shared_id"), ("campaign", "shared_name")):
        duplicate_keys = (
            deduplicated.groupBy(column).agg((count("*") > 1).alias(flag)).where(flag)
        )
        flagged = flagged.join(prepare_for_skew_join(duplicate_keys), column, "left")
    has_keys = col("campaign_id").isNotNull() & (coalesce_zero(length("campaign")) > 0)
    is_invalid = col("shared_id") | col("shared_name") | col("bad_close_date")
    return flagged.select(
        *deduplicated.columns,
        col("shared_id").isNotNull().alias("shared_id"),
        col("shared_name").isNotNull().alias("shared_name"),
        year_first_date(col("close_date")).isNull().alias("bad_close_date"),
        (coalesce_zero("issue_size") == 0).alias("no_issue"),
    ).withColumn("usable", has_keys & ~is_invalid)


def select_usable_campaigns(validated: DataFrame) -> DataFrame:
    """Return rows that are safe to join to sales (unique id and name), with `close_date` parsed."""
    usable = validated.where("usable").select(*CAMPAIGN_COLUMNS)
    return usable.withColumn("close_date", year_first_date(col("close_date")))


def reconcile_catalogs(editions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Report whether each campaign name is in both catalogs with the same issue size and price."""
    values_match = col("source_issue").eqNullSafe(col("forecast_issue"))
    values_match &= col("source_price").eqNullSafe(col("forecast_price"))
    status = (
        when(col("forecast_versions").isNull(), "source_only")
        .when(col("source_versions").isNull(), "forecast_only")
        .when(greatest("source_versions", "forecast_versions") > 1, "ambiguous")
        .when(values_match, "same")
        .otherwise("differs")
    )
    return (
        _versions(editions, "source")
        .join(_versions(campaigns, "forecast"), "campaign", "full")
        .select(
            "campaign",
            status.alias("status"),
            "source_issue",
            "source_price",
            "forecast_issue",
            "forecast_price",
        )
    )


def _versions(catalog: DataFrame, prefix: str) -> DataFrame:
    """Count distinct (issue size, price) pairs per campaign name, with the values if unique."""
    is_unique = count("*") == 1
    return (
        catalog.where(col("campaign").isNotNull())
        .select("campaign", "issue_size", "unit_price")
        .distinct()
        .groupBy("campaign")
        .agg(
            count("*").alias(f"{prefix}_versions"),
            when(is_unique, F.max("issue_size")).alias(f"{prefix}_issue"),
            when(is_unique, F.max("unit_price")).alias(f"{prefix}_price"),
        )
    )


def get_latest_named_editions(editions: DataFrame) -> DataFrame:
    """Return each edition's latest registration among those with a non-null campaign name."""
    return get_latest_registrations(editions.where(col("campaign").isNotNull()))


def with_training_lists(
    targets: DataFrame, editions: DataFrame, edition_offsets: Sequence[int] = (6, 4, 2)
) -> DataFrame:
    """Add a `training` list to `targets`, a subset of `get_latest_named_editions`.

    The list holds the campaign names of the same product's editions at `edition_offsets` before
    the target, in that order, followed by the target itself.
    """
    edition_names = get_latest_named_editions(editions).select(
        "product_id",
        col("edition").alias("listed_edition"),
        col("campaign").alias("name"),
    )
    return (
        targets.select(
            "*", posexplode(lit([*edition_offsets, 0])).alias("slot", "step")
        )
        .withColumn("listed_edition", try_subtract("edition", "step"))
        .join(edition_names, ["product_id", "listed_edition"])
        .groupBy(*targets.columns)
        .agg(sort_array(collect_list(struct("slot", "name")))["name"].alias("training"))
    )


def derive_requests(editions: DataFrame, as_of: date) -> DataFrame:
    """Build a forecast request with a training list for each edition on sale at `as_of`."""
    on_sale = get_latest_named_editions(editions).where(
        col("issue_size").isNotNull()
        & (col("start_date") <= as_of)
        & (col("draw_date") > as_of)
    )
    request_columns = (
        "game_id",
        "product_id",
        "edition",
        "campaign",
        "issue_size",
        "draw_date",
    )
    return with_training_lists(on_sale.select(*request_columns), editions)


def to_request_rows(derived_requests: DataFrame, run_name: str) -> DataFrame:
    """Map derived requests to the `forecast_requests` schema, using `game_id` as `request_id`."""
    return derived_requests.select(
        col("game_id").alias("request_id"),
        lit(run_name).alias("run_name"),
        "campaign",
        "issue_size",
        format_day_first_date("draw_date").alias("draw_date"),
        "training",
    )
