"""Source definitions and readers for the input tables."""

import os
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from salescurve.rules import FEEDS, LEDGER_DRAW_COLUMNS, Codes
from salescurve.session import run_concurrently
from salescurve.sources.csv_files import read_csv
from salescurve.sources.database import Database
from salescurve.sources.schemas import INPUT_SCHEMAS, conform_to_schema
from salescurve.sources.scratch import materialize


class Source(Protocol):
    """Interface for reading an input table with its declared schema."""

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        """Return the table, or raise `MissingColumnsError` if it lacks a declared column."""


@dataclass(frozen=True)
class ParquetSource:
    """Tables stored as `<path>/<name>.parquet`, each a file or a folder of files."""

    path: str

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        location = f"{self.path}/{name}.parquet"
        return conform_to_schema(spark.read.parquet(location), schema, location)


@dataclass(frozen=True)
class CsvFolder:
    """Tables stored as `<path>/<name>.csv`, each a file or a folder of files, with headers.

    Set `multiline` to false if no value spans lines, so that large files are read in parallel.
    """

    path: str
    multiline: bool = True
    line_end: str | None = None

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        return read_csv(
            spark, f"{self.path}/{name}.csv", schema, self.multiline, self.line_end
        )


@dataclass(frozen=True)
class CatalogSource:
    """Tables named `<database>.<name>` in any catalog that the session is connected to."""

    database: str

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        table = f"{self.database}.{name}"
        return conform_to_schema(spark.table(table), schema, table)


# A Parquet folder path, one source for all tables, or a mapping from table name to either.
SourceLocations = str | os.PathLike | Source | Mapping[str, str | Source]


@dataclass(frozen=True)
class SourceSystem:
    """A source system with custom table names, column names and codes. Accepted by every job.

    Attributes:
        places: the locations of the tables.
        tables: table name overrides, mapping input table names to source table names.
        columns: column name overrides per input table, mapping input names to source names.
        codes: the statuses, tags, channel and office that the system uses.
    """

    places: SourceLocations
    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    codes: Codes = Codes()

    def __post_init__(self) -> None:
        unknown_names = sorted(
            {*self.tables, *self.columns} - INPUT_SCHEMAS.keys()
        ) or [
            f"{table}.{column}"
            for table, column_mapping in self.columns.items()
            for column in column_mapping
            if column not in INPUT_SCHEMAS[table].names
        ]
        if unknown_names:
            raise ValueError(
                f"no such input table or column: {', '.join(unknown_names)}"
            )

    def table_name(self, name: str) -> str:
        """Return the source system's name for an input table."""
        return self.tables.get(name, name)

    def column_name(self, table: str, name: str) -> str:
        """Return the source system's name for a column of an input table."""
        return self.columns.get(table, {}).get(name, name)

    def schema(self, table: str) -> StructType:
        """Return an input table's declared schema with the source system's column names."""
        return StructType(
            [
                StructField(self.column_name(table, column.name), column.dataType)
                for column in INPUT_SCHEMAS[table]
            ]
        )


Location = SourceLocations | SourceSystem


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


@dataclass(frozen=True)
class Inputs:
    """Reader for a location's input tables that applies schemas and unions related tables."""

    spark: SparkSession
    location: Location

    @property
    def system(self) -> SourceSystem:
        """The location as a `SourceSystem`, defaulting to the library's names and codes."""
        location = self.location
        return (
            location if isinstance(location, SourceSystem) else SourceSystem(location)
        )

    @property
    def codes(self) -> Codes:
        """The codes used by the source system."""
        return self.system.codes

    def with_channel(self, channel: str | None) -> Self:
        """Return a copy with the membership channel overridden, if one is given."""
        codes = (
            self.codes
            if channel is None
            else replace(self.codes, membership_channel=channel)
        )
        return replace(self, location=replace(self.system, codes=codes))

    def source_of(self, name: str) -> Source:
        """Resolve the source of an input table."""
        locations = self.system.places
        source = locations[name] if isinstance(locations, Mapping) else locations
        return (
            ParquetSource(os.fspath(source))
            if isinstance(source, str | os.PathLike)
            else source
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        system = self.system
        df = self.source_of(name).read(
            self.spark, system.table_name(name), system.schema(name)
        )
        return df.toDF(*INPUT_SCHEMAS[name].names)

    def feed_lines(self, feeds: Iterable[str] = FEEDS) -> DataFrame:
        """Union the given feeds, with a `feed` column and a common `channel` column."""
        return union_all(
            self.table(f"{feed}_feed")
            .withColumnRenamed(f"{feed}_channel", "channel")
            .select(lit(feed).alias("feed"), "*")
            for feed in feeds
        )

    def parsed_feed_lines(self, feeds: Collection[str] = FEEDS) -> DataFrame:
        """Return `feed_lines` for reuse, materialized for CSV or JDBC sources to avoid rereads."""
        sources = [self.source_of(f"{feed}_feed") for feed in feeds]
        should_materialize = any(
            isinstance(source, CsvFolder | Database) for source in sources
        )
        return (
            materialize(self.feed_lines(feeds))
            if should_materialize
            else self.feed_lines(feeds)
        )

    def requests(self, runs: Iterable[str] | None = None) -> DataFrame:
        """Return the forecast requests, optionally filtered to the given runs."""
        requests = self.table("forecast_requests")
        return requests if runs is None else requests.where(col("run_name").isin(*runs))

    def tickets(self) -> DataFrame:
        """Return the paper tickets from both ledgers, with a `ledger` column."""
        return self._ledger_rows("tickets", LEDGER_DRAW_COLUMNS, None)

    def sold_tickets(
        self,
        draws: DataFrame | None = None,
        ledgers: Iterable[str] = LEDGER_DRAW_COLUMNS,
    ) -> DataFrame:
        """Return the ticket rows with a sold status.

        `draws` (`ledger`, `draw_no`) filters JDBC sources only. Files may return other draws too.
        """
        statuses = self.codes.sold_statuses
        df = self._ledger_rows("tickets", ledgers, draws, status=statuses)
        return df.where(col("status").isin(*statuses))

    def receipts(self, draws: DataFrame | None = None) -> DataFrame:
        """Return both ledgers' payments, with a `ledger` column. See `sold_tickets` for `draws`."""
        return self._ledger_rows("receipts", LEDGER_DRAW_COLUMNS, draws)

    def _ledger_rows(
        self,
        table_suffix: str,
        ledgers: Iterable[str],
        draws: DataFrame | None,
        **allowed_values: Collection[int],
    ) -> DataFrame:
        def read_ledger(ledger: str) -> DataFrame:
            name = f"ledger_{ledger}_{table_suffix}"
            if draws is not None and isinstance(self.source_of(name), Database):
                df = self._matching(
                    name, draws.where(col("ledger") == ledger), allowed_values
                )
            else:
                df = self.table(name)
            return df.select(lit(ledger).alias("ledger"), "*")

        return union_all(
            run_concurrently(
                self.spark, *(partial(read_ledger, ledger) for ledger in ledgers)
            )
        )

    def _matching(
        self, name: str, draws: DataFrame, allowed_values: Mapping[str, Collection[int]]
    ) -> DataFrame:
        system = self.system
        to_source_column = partial(self.system.column_name, name)
        df = self.source_of(name).read_matching(
            self.spark,
            system.table_name(name),
            system.schema(name),
            draws.select("draw_no").toDF(to_source_column("draw_no")),
            {
                to_source_column(column): values
                for column, values in allowed_values.items()
            },
        )
        return df.toDF(*INPUT_SCHEMAS[name].names)
