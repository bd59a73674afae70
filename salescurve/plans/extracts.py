"""Source system extracts and the tables derived from them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from salescurve.functions.measures import to_money
from salescurve.operators import ledgers, purchases, source_sales
from salescurve.operators.catalog import filter_editions
from salescurve.operators.large_groups import estimate_num_partitions
from salescurve.session import run_concurrently
from salescurve.sources import schemas
from salescurve.sources.csv_files import read_csv, write_csv
from salescurve.sources.inputs import Inputs, Location, union_all
from salescurve.sources.outputs import Destination, Outputs, resolve_outputs
from salescurve.sources.scratch import materialize


def load_extracted_editions(inputs: Inputs) -> DataFrame:
    """Load the source catalog rows that match the product filters."""
    return filter_editions(
        inputs.table("raffle_editions"), inputs.table("product_filters")
    )


def load_draw_claims(inputs: Inputs) -> DataFrame:
    """Return one row per extracted edition and ledger in which it has a draw."""
    return ledgers.build_draw_claims(load_extracted_editions(inputs))


def build_catalog_extract(inputs: Inputs) -> DataFrame:
    """Return the extracted editions conformed to the catalog extract schema."""
    return schemas.conform_to_schema(
        load_extracted_editions(inputs), schemas.CATALOG_EXTRACT_SCHEMA
    )


def build_physical_sales(inputs: Inputs, by_day: bool = False) -> DataFrame:
    """Aggregate physical sales for claimed draws; `by_day` truncates receipt times to midnight."""
    return _build_physical_sales_with_task_count(inputs, by_day)[0]


def _build_physical_sales_with_task_count(
    inputs: Inputs, by_day: bool
) -> tuple[DataFrame, int]:
    claims = load_draw_claims(inputs)
    ledger_dfs = inputs.sold_tickets(claims), inputs.receipts(claims)
    num_tasks = estimate_num_partitions(*ledger_dfs)
    sold_tickets, receipts = ledgers.prefilter_by_claims(claims, *ledger_dfs)
    if by_day:
        day_start = col("registered_at").cast("date").cast("timestamp_ntz")
        receipts = receipts.withColumn("registered_at", day_start)
    pairings = ledgers.aggregate_receipt_pairings(
        ledgers.build_partial_pairings(sold_tickets, receipts, num_tasks), num_tasks
    )
    return ledgers.physical_sales(claims, pairings, num_tasks), num_tasks


def physical_rows(inputs: Inputs) -> DataFrame:
    """Return physical sales conformed to the physical extract schema."""
    return schemas.conform_to_schema(
        build_physical_sales(inputs), schemas.PHYSICAL_EXTRACT_SCHEMA
    )


def load_raffle_purchases(inputs: Inputs) -> DataFrame:
    """Load online raffle ticket purchases with a `sale_date` column."""
    return purchases.filter_raffle_purchases(
        inputs.table("purchases"), inputs.codes.tag_prefixes
    )


def build_digital_extract(inputs: Inputs) -> DataFrame:
    """Aggregate online raffle purchases into the digital extract."""
    return _build_digital_extract_with_task_count(inputs)[0]


def _build_digital_extract_with_task_count(inputs: Inputs) -> tuple[DataFrame, int]:
    all_purchases = inputs.table("purchases")
    raffle_purchases = purchases.filter_raffle_purchases(
        all_purchases, inputs.codes.tag_prefixes
    )
    num_tasks = estimate_num_partitions(all_purchases)
    return purchases.digital_sales(raffle_purchases, inputs.codes, num_tasks), num_tasks


def source_days(inputs: Inputs) -> DataFrame:
    """Combine the physical and digital extracts by campaign name and day."""
    return build_source_days_with_task_count(inputs)[0]


def build_source_days_with_task_count(inputs: Inputs) -> tuple[DataFrame, int]:
    """Return the `source_days` result and the task count to use for downstream stages."""
    physical, num_physical_tasks = _build_physical_sales_with_task_count(
        inputs, by_day=True
    )
    digital, num_digital_tasks = _build_digital_extract_with_task_count(inputs)
    num_tasks = max(num_physical_tasks, num_digital_tasks)
    return source_sales.combine_extracts(physical, digital, num_tasks), num_tasks


def catalog_extract(
    spark: SparkSession, source: Location, destination: Destination = None
) -> DataFrame:
    """Export each selected product's editions to CSV, starting at its minimum edition."""
    extract_df = build_catalog_extract(Inputs(spark, source))
    return resolve_outputs(spark, destination).export_csv("catalog_extract", extract_df)


def physical_sales_extract(
    spark: SparkSession, source: Location, destination: Destination = None
) -> DataFrame:
    """Export sold physical tickets and revenue by campaign, medium and receipt time to CSV.

    A ticket is counted once per receipt. Rows from different ledgers, products or prices stay
    separate even if their exported values are identical.
    """
    extract_df = physical_rows(Inputs(spark, source))
    return resolve_outputs(spark, destination).export_csv(
        "physical_extract", extract_df
    )


def digital_sales_extract(
    spark: SparkSession, source: Location, destination: Destination = None
) -> DataFrame:
    """Export online tickets, revenue and office membership tickets by edition and day to CSV."""
    extract_df = build_digital_extract(Inputs(spark, source))
    return resolve_outputs(spark, destination).export_csv("digital_extract", extract_df)


def extract_run(
    spark: SparkSession, source: Location, destination: Destination = None
) -> DataFrame:
    """Write all three extracts and return control totals read back from the files.

    The columns of all sources are validated before the first write. Each write overwrites its
    entire directory, so an interrupted job can simply be rerun.
    """
    inputs = Inputs(spark, source)
    outputs = resolve_outputs(spark, destination)
    extracts = {
        "catalog": build_catalog_extract(inputs),
        "physical": physical_rows(inputs),
        "digital": build_digital_extract(inputs),
    }
    _export_extracts(spark, outputs, **extracts)
    return union_all(
        _compute_control_totals(
            name,
            read_csv(spark, outputs.csv_path(f"{name}_extract"), extract_df.schema),
        )
        for name, extract_df in extracts.items()
    )


def extract_daily_sales(
    spark: SparkSession, source: Location, destination: Destination = None
) -> DataFrame:
    """Write all three extracts and return the exported sales per campaign and day.

    A missing table or column fails the job before the first write.
    """
    inputs = Inputs(spark, source)
    catalog = build_catalog_extract(inputs)
    sales_dfs = (physical_rows(inputs), build_digital_extract(inputs))
    physical, digital = run_concurrently(
        spark, *(partial(materialize, df) for df in sales_dfs)
    )
    outputs = resolve_outputs(spark, destination)
    _export_extracts(
        spark, outputs, catalog=catalog, physical=physical, digital=digital
    )
    return source_sales.combine_extracts(
        physical, digital, estimate_num_partitions(physical, digital)
    )


def extract_ledgers(
    spark: SparkSession, source: Location, destination: Destination = None
) -> DataFrame:
    """Write the catalog and physical extracts, and return control totals per claimed draw.

    A database source is read once, with filters pushed down so that it returns only the sold
    tickets and receipts for those draws.
    """
    inputs = Inputs(spark, source)
    editions = materialize(load_extracted_editions(inputs))
    claims = ledgers.build_draw_claims(editions)
    ledger_dfs = inputs.sold_tickets(claims), inputs.receipts(claims)
    sold_tickets, receipts = ledgers.prefilter_by_claims(claims, *ledger_dfs)
    num_tasks = estimate_num_partitions(*ledger_dfs)
    partial_pairings = ledgers.build_partial_pairings(sold_tickets, receipts, num_tasks)
    pairings = materialize(
        ledgers.aggregate_receipt_pairings(partial_pairings, num_tasks)
    )
    sales = ledgers.physical_sales(claims, pairings, num_tasks)
    _export_extracts(
        spark,
        resolve_outputs(spark, destination),
        catalog=schemas.conform_to_schema(editions, schemas.CATALOG_EXTRACT_SCHEMA),
        physical=schemas.conform_to_schema(sales, schemas.PHYSICAL_EXTRACT_SCHEMA),
    )
    return ledgers.aggregate_draw_totals(claims, sold_tickets, pairings)


def _export_extracts(
    spark: SparkSession, outputs: Outputs, **extracts: DataFrame
) -> None:
    paths = (outputs.csv_path(f"{name}_extract") for name in extracts)
    run_concurrently(
        spark,
        *(
            partial(write_csv, *df_and_path)
            for df_and_path in zip(extracts.values(), paths)
        ),
    )


def _compute_control_totals(name: str, extract_df: DataFrame) -> DataFrame:
    tickets, revenue = (
        F.sum(column) if column in extract_df.columns else lit(None)
        for column in ("tickets", "revenue")
    )
    return extract_df.agg(
        lit(name).alias("extract_name"),
        count("*").alias("row_count"),
        tickets.cast("long").alias("tickets"),
        to_money(revenue).alias("revenue"),
    )


def pull_sold_tickets(
    spark: SparkSession,
    source: Location,
    destination: Destination = None,
    ledger: str = "a",
) -> DataFrame:
    """Copy one ledger's sold tickets for the selected editions to a table, each source row once.

    A database source is read in parallel, with the status and draw filters pushed down.
    """
    inputs = Inputs(spark, source)
    claims = materialize(load_draw_claims(inputs).select(*ledgers.DRAW_KEY))
    claimed_tickets = ledgers.filter_claimed_tickets(
        inputs.sold_tickets(claims, [ledger]), claims
    )
    sold_tickets = claimed_tickets.select(
        *schemas.INPUT_SCHEMAS[f"ledger_{ledger}_tickets"].names
    )
    return resolve_outputs(spark, destination).replace_table(
        f"sold_tickets_{ledger}", sold_tickets
    )


def source_daily_sales(
    spark: SparkSession, source: Location, destination: Destination = None
) -> DataFrame:
    """Overwrite the table of daily physical and digital tickets and revenue per campaign."""
    daily_sales = source_days(Inputs(spark, source))
    return resolve_outputs(spark, destination).replace_table(
        "source_daily_sales", daily_sales
    )


def revenue_rollup(spark: SparkSession, source: Location) -> DataFrame:
    """Sum tickets and revenue by campaign and month, with subtotals for each and a grand total."""
    return source_sales.rollup(
        *build_source_days_with_task_count(Inputs(spark, source))
    )
