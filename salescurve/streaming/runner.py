"""Helpers for reading input directories as file streams and running streaming queries."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamWriter

from salescurve.sources.inputs import Inputs, ParquetSource
from salescurve.sources.keyed_table import KeyedTable
from salescurve.sources.schemas import (
    INPUT_SCHEMAS,
    LONG,
    conform_to_schema,
    extend_schema,
)
from salescurve.sources.scratch import materialize

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger, rate limit and state partitioning settings for a streaming job.

    Attributes:
        files_per_batch: maximum number of files per table in a batch. Defaults to all new files.
        interval: processing-time trigger interval, such as "5 minutes". By default the job
            processes all available input and returns, and the next run resumes from its checkpoint.
        state_partitions: number of state store partitions, which cannot change after a stream's
            first run. Defaults to `spark.sql.shuffle.partitions`.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None


@dataclass(frozen=True)
class StreamingInputs(Inputs):
    """Input tables read as file streams from their Parquet directories."""

    pace: Pace = Pace()

    def table(self, name: str) -> DataFrame:
        source = self.source_of(name)
        if not isinstance(source, ParquetSource):
            raise ValueError(f"{name} can be streamed only from a Parquet folder")
        table_name = self.system.table_name(name)
        # Infer the schema, then conform it: a declared schema would read missing columns as nulls.
        file_schema = self.spark.read.parquet(
            f"{source.path}/{table_name}.parquet"
        ).schema
        reader = self.spark.readStream.schema(file_schema)
        if self.pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        # A glob pattern lets the path match either a single file or a directory.
        stream_df = reader.parquet(f"{source.path}/{{{table_name}}}.parquet")
        return conform_to_schema(stream_df, self.system.schema(name), table_name).toDF(
            *INPUT_SCHEMAS[name].names
        )


def build_update_writer(
    aggregated_df: DataFrame, apply_changes: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build an update-mode writer that passes each batch's changed rows to `apply_changes`."""
    writer = aggregated_df.writeStream.outputMode("update")
    return writer.foreachBatch(
        lambda changes, _batch_id: apply_changes(materialize(changes))
    )


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    folder: str,
    pace: Pace,
) -> None:
    """Run the named writers concurrently until all terminate, stopping them all if one fails.

    Each query checkpoints to `<folder>/progress/<name>` and resumes from there.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    settings = {
        key: spark.conf.get(key, default) for key, default in _STATE_STORE_CONF.items()
    }
    if pace.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(pace.state_partitions)
    active_queries = []
    try:
        with _temporary_conf(spark, settings):
            for name, writer in writers.items():
                checkpoint_dir = f"{folder}/progress/{name}"
                active_queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
                )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def upsert_stream(
    aggregated_df: DataFrame,
    key: Sequence[str],
    partition: Column,
    folder: str,
    pace: Pace,
) -> DataFrame:
    """Upsert a streaming aggregation into a `KeyedTable` and return the table once caught up."""
    spark = aggregated_df.sparkSession
    table = KeyedTable(spark, folder, aggregated_df.schema, partition)
    writer = build_update_writer(
        aggregated_df, lambda changes: table.upsert(changes, key)
    )
    run_streams(spark, {"table": writer}, folder, pace)
    return table.read()


def merge_stream(
    stream_df: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    partition: Column,
    folder: str,
    pace: Pace,
) -> DataFrame:
    """Merge a stream into a `KeyedTable` that holds its state and return the table once caught up.

    `summarise` aggregates a batch by `key`, and `merge` combines partial aggregates into one row
    per key. Each row stores the ID of the last batch that changed it, so replays can be detected.
    """
    spark = stream_df.sparkSession
    empty_df = spark.read.schema(stream_df.schema).parquet()
    schema = extend_schema(summarise(empty_df).schema, batch_no=LONG)
    table = KeyedTable(spark, folder, schema, partition)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_aggregates = materialize(summarise(batch_df))
        state_df = materialize(table.rows_for(batch_aggregates.select(*key)))
        (last_applied_id,) = state_df.agg(coalesce(F.max("batch_no"), lit(-1))).first()
        if last_applied_id > batch_id:
            raise RuntimeError(
                f"the table in {folder} is ahead of its stream's recorded progress"
            )
        if last_applied_id < batch_id:
            merged_df = merge(state_df.drop("batch_no").unionByName(batch_aggregates))
            state_df = merged_df.withColumn("batch_no", lit(batch_id).cast("long"))
        table.replace(batch_aggregates.select(*key), state_df)

    run_streams(
        spark, {"table": stream_df.writeStream.foreachBatch(merge_batch)}, folder, pace
    )
    return table.read().drop("batch_no")


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings; a streaming query copies them when it starts."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
