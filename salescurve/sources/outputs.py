"""Output locations and writers for the files and tables that jobs produce."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from salescurve.sources.csv_files import read_csv, write_csv
from salescurve.sources.scratch import materialize, new_scratch_path


@dataclass(frozen=True)
class Outputs:
    """An output folder, holding CSV exports as `<name>.csv` and tables as `<name>.parquet`.

    If `database` is set, tables are instead accessed through the catalog as `<database>.<name>`.
    """

    folder: str
    database: str | None = None

    def subfolder(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def csv_path(self, name: str) -> str:
        return f"{self.folder}/{name}.csv"

    def table_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def export_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a CSV export and return its rows, materialized to avoid recomputation."""
        df = materialize(df)
        write_csv(df, self.csv_path(name))
        return df

    def report(self, name: str, df: DataFrame) -> None:
        """Overwrite `reports/<name>.parquet` with a report of the records a job rejected."""
        df.write.parquet(f"{self.folder}/reports/{name}.parquet", mode="overwrite")

    def replace_table(
        self, name: str, df: DataFrame, is_materialized: bool = False
    ) -> DataFrame:
        """Create or replace a table and return it as stored.

        The new rows are computed before the overwrite, so a failed job leaves the old ones intact.
        Set `is_materialized` if `df` is already materialized to avoid an extra copy.
        """
        path = self.table_path(name)
        if self.database:
            return replace_catalog_table(
                df, f"{self.database}.{name}", self.subfolder(name)
            )
        (df if is_materialized else materialize(df)).write.parquet(
            path, mode="overwrite"
        )
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def read_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table written by `replace_table`."""
        if self.database:
            return spark.table(f"{self.database}.{name}")
        return spark.read.parquet(self.table_path(name))


# An output folder, with or without a database. None means a new folder on shared storage.
Destination = str | os.PathLike | Outputs | None


def resolve_outputs(spark: SparkSession, destination: Destination) -> Outputs:
    """Resolve a job's `destination` argument to an `Outputs` instance."""
    if isinstance(destination, Outputs):
        return destination
    return Outputs(
        os.fspath(destination) if destination else new_scratch_path(spark, "output")
    )


def replace_catalog_table(
    df: DataFrame, table: str, path: str | None = None
) -> DataFrame:
    """Create or replace a catalog table, in the session's default format, and return it.

    The table alternates between `<path>.a` and `<path>.b`, by default under its database location.
    Data is written once, overwriting the inactive folder, and the catalog is then pointed at it.
    A failed or interrupted write leaves the table unchanged and does not block later writes.
    """
    spark = df.sparkSession
    database, _, name = table.rpartition(".")
    if path is None:
        database_path = spark.catalog.getDatabase(
            database or spark.catalog.currentDatabase()
        ).locationUri
        path = f"{database_path}/{name.lower()}"
    active_path = _get_table_location(spark, table)
    inactive_path = f"{path}.b" if active_path.endswith(".a") else f"{path}.a"
    df.write.save(inactive_path, mode="overwrite")
    if active_path.endswith((".a", ".b")) and spark.table(table).dtypes == df.dtypes:
        escaped_path = inactive_path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) SET LOCATION '{escaped_path}'",
            {"table": table},
        )
    else:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", {"table": table})
        spark.catalog.createTable(table, inactive_path, schema=df.schema.toNullable())
    return spark.table(table)


def _get_table_location(spark: SparkSession, table: str) -> str:
    if not spark.catalog.tableExists(table):
        return ""
    metadata = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": table}
    ).collect()
    return {row.col_name: row.data_type for row in metadata}.get("Location", "")


def load_csv_table(
    spark: SparkSession,
    csv_path: str,
    date_column: str,
    schema: StructType,
    table: str,
    path: str | None = None,
) -> DataFrame:
    """Replace a catalog table with the contents of a CSV and return the loaded table.

    Columns are matched by header name, and `date_column` is parsed as year-month-day. A missing
    column or a value that cannot be cast to its type fails the load and leaves the table unchanged.
    """
    if date_column not in schema.names or schema[date_column].dataType != DateType():
        raise ValueError(f"the schema must declare {date_column} as a date")
    return replace_catalog_table(read_csv(spark, csv_path, schema), table, path)
