"""A partitioned Parquet table that supports crash-safe upserts by key.

Overwriting a partition is not atomic, so the affected partitions are first staged and listed in a
marker file (`note`). Only then are they published and the marker cleared. While the marker is set,
readers use the staged copy of those partitions, and the next write publishes them again.
Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from salescurve.sources.folders import Folder
from salescurve.sources.schemas import STRING, extend_schema

_PARTITION_COLUMN = "part"
_MARKER_TERMINATOR = "\n."


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table stored under `<folder>/rows`, readable by any Parquet reader.

    Attributes:
        partition: an expression over the key columns, such as a month or numeric range, that
            co-locates rows updated together. It must stay the same for the life of the table.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition: Column

    def read(self, first_partition: str = "") -> DataFrame:
        """Read the table, optionally from `first_partition` on. Empty before the first write."""
        selected_partitions = [
            name for name in self.partitions() if name >= first_partition
        ]
        return self._current(selected_partitions).drop(_PARTITION_COLUMN)

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match `keys`, scanning only their partitions."""
        return self._matching(keys, self._partitions_of(keys), "semi").drop(
            _PARTITION_COLUMN
        )

    def partitions(self) -> list[str]:
        """Return the sorted names of all partitions ever written, including empty ones."""
        return sorted(self._published().union(self._noted()))

    def upsert(self, rows: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert `rows`, replacing existing rows that match on `key_columns`."""
        self.replace(rows.select(*key_columns), rows)

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the rows that match `keys`, using null-safe equality, and insert `rows`.

        Every new row must match a key, which makes this idempotent. Only the keys' partitions are
        rewritten. DataFrames derived from this table must be materialized first.
        """
        self._publish()
        affected_partitions = self._partitions_of(keys)
        if not affected_partitions:
            return
        new_df = rows.select(
            *self.schema.names, self._partition_name().alias(_PARTITION_COLUMN)
        )
        merged_df = self._matching(keys, affected_partitions, "anti").unionByName(
            new_df
        )
        merged_df.hint("rebalance", _PARTITION_COLUMN).write.parquet(
            f"{self.folder}/staged", mode="overwrite"
        )
        Folder(self.spark, self.folder).write_text(
            "note", "\n".join(affected_partitions) + _MARKER_TERMINATOR
        )
        self._publish()

    def _publish(self) -> None:
        pending = self._noted()
        if not pending:
            return
        staged_df = self._staged()
        writer = staged_df.write.partitionBy(_PARTITION_COLUMN).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(f"{self.folder}/rows", mode="overwrite")
        # Dynamic overwrite skips partitions that are now empty, so handle them explicitly.
        empty_df = staged_df.drop(_PARTITION_COLUMN).limit(0)
        published = self._published()
        for name in set(pending) - set(
            _collect_partition_values(staged_df, col(_PARTITION_COLUMN))
        ):
            if name in published:
                empty_df.write.parquet(self._path_of(name), mode="overwrite")
            else:
                Folder(self.spark, self._path_of(name)).create()
        Folder(self.spark, self.folder).write_text("note", "")

    def _noted(self) -> list[str]:
        """Return the pending partitions. A truncated marker means publishing never started."""
        marker = Folder(self.spark, self.folder).read_text("note")
        return (
            marker.removesuffix(_MARKER_TERMINATOR).split("\n")
            if marker.endswith(_MARKER_TERMINATOR)
            else []
        )

    def _published(self) -> set[str]:
        names = Folder(self.spark, f"{self.folder}/rows").names()
        return {
            name.partition("=")[2]
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _current(self, partitions: list[str]) -> DataFrame:
        """Read the given partitions without listing the files in any other partition."""
        pending = self._noted()
        committed = sorted(
            self._published().intersection(partitions).difference(pending)
        )
        options = {"basePath": f"{self.folder}/rows"} if committed else {}
        df = self._reader().options(**options).parquet(*map(self._path_of, committed))
        if not pending:
            return df
        return df.unionByName(
            self._staged().where(col(_PARTITION_COLUMN).isin(partitions))
        )

    def _matching(self, keys: DataFrame, partitions: list[str], how: str) -> DataFrame:
        aliased_keys = keys.toDF(*(f"wanted_{name}" for name in keys.columns))
        join_condition = [
            col(name).eqNullSafe(col(f"wanted_{name}")) for name in keys.columns
        ]
        return self._current(partitions).join(aliased_keys, join_condition, how)

    def _staged(self) -> DataFrame:
        return self._reader().parquet(f"{self.folder}/staged")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(
            extend_schema(self.schema, **{_PARTITION_COLUMN: STRING})
        )

    def _path_of(self, partition: str) -> str:
        return f"{self.folder}/rows/{_PARTITION_COLUMN}={partition}"

    def _partition_name(self) -> Column:
        return coalesce(self.partition.cast("string"), lit("-"))

    def _partitions_of(self, keys: DataFrame) -> list[str]:
        return _collect_partition_values(keys, self._partition_name())


def _collect_partition_values(rows: DataFrame, partition_expr: Column) -> list[str]:
    return [name for (name,) in rows.select(partition_expr).distinct().collect()]
