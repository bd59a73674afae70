"""Intermediate tables on shared storage, and joins that avoid shuffling text where possible."""

from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from salescurve.sources.scratch import new_scratch_path

# Session config key for the row limit of `broadcast_if_small`. Assumes a few numbers per row.
BROADCAST_ROWS_KEY = "spark.salescurve.llm.broadcastRows"


class Workspace:
    """A new folder under `spark.checkpoint.dir` for the tables that one operator needs meanwhile.

    Written tables outlive any executor, can be read by column, and give each pass of a loop a
    fresh plan. The folder is removed at the end of the `with` block.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, name)
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet and read it back."""
        path = f"{self._folder}/{next(self._numbers)}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count `df`, the narrow right side of a join, and add a broadcast hint if it is small enough.

    Otherwise the join shuffles both sides, and adaptive query execution handles skewed keys.
    """
    max_rows = int(df.sparkSession.conf.get(BROADCAST_ROWS_KEY, "500000"))
    return broadcast(df) if df.count() <= max_rows else df


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, a non-null `text` and `extra_cols`, to avoid column name collisions."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_key() -> Column:
    """Hash the text to distinguish documents with a duplicate or null `doc_id`."""
    return xxhash64(text_or_empty()).alias("text_key")


def filter_by_document_keys(
    docs: DataFrame, doc_keys: DataFrame, how: str
) -> DataFrame:
    """Filter `docs` with a `semi` or `anti` join to `doc_keys` on `doc_id` and `text_key`."""
    keys = broadcast_if_small(doc_keys.select("doc_id", "text_key")).alias("named")
    same_id = col("docs.doc_id").eqNullSafe(col("named.doc_id"))
    return docs.alias("docs").join(
        keys, same_id & (text_key() == col("named.text_key")), how
    )
