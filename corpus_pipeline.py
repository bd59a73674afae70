"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns. Null or
empty text passes through the filters unchanged and is packed as one token. Rows with a null id are
filtered on their text but never treated as duplicates; repeated rows are deduplicated to one.
Empty input produces empty output.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from salescurve.llm.decontamination import drop_contaminated
from salescurve.llm.near_duplicates import drop_near_duplicates
from salescurve.llm.packing import pack_documents
from salescurve.llm.pii import redact_personal_data
from salescurve.llm.queries import default_tokenizer_path, table, read_training_labels
from salescurve.llm.tasks import spread
from salescurve.llm.toxicity import drop_toxic
from salescurve.sources.folders import Folder
from salescurve.sources.scratch import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, read_training_labels(spark, sf_dir, "toxic"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each cluster's lowest-id row."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if the column is present."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its token `ids`.

    Use `salescurve.llm.packing.assemble_sequences` to aggregate these into one row per sequence.
    """
    return pack_documents(docs, default_tokenizer_path(), with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    destination: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage's output is written to `<destination>/<stage>` and read back as the next stage's
    input. The destination defaults to a new directory under `spark.checkpoint.dir`.

    The destination must be empty unless `resume` is set, which restarts an interrupted run over
    the same tables from its first incomplete stage. Output is never overwritten: if a stage's
    directory exists, it writes to `<stage>.1`, `<stage>.2`, etc., and the latest attempt is used.
    """
    destination = destination or new_scratch_path(spark, "corpus")
    if not resume and Folder(spark, destination).names():
        raise FileExistsError(
            f"{destination} is not empty; resume its run or choose another"
        )
    docs = spread(table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        latest_path, next_path = _get_stage_attempt_paths(spark, destination, name)
        resume = resume and "_SUCCESS" in Folder(spark, latest_path).names()
        if not resume:
            stage(spark, docs, sf_dir).write.parquet(next_path)
        docs = spark.read.parquet(latest_path if resume else next_path)
    return docs


def _get_stage_attempt_paths(
    spark: SparkSession, destination: str, stage: str
) -> tuple[str, str]:
    """Return the paths of a stage's latest and next attempts, which are equal if it has not run."""
    existing_names = Folder(spark, destination).names()
    latest_name = stage
    for attempt in count():
        name = f"{stage}.{attempt}" if attempt else stage
        if name not in existing_names:
            return f"{destination}/{latest_name}", f"{destination}/{name}"
        latest_name = name
