"""Deterministic, size-limited samples of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from salescurve.llm.tables import select_texts


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping other values and resolving conflicts to 1."""
    valid_labels = labels.select(col("doc_id").cast("long"), col("label").cast("int"))
    valid_labels = valid_labels.where(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labels(labels: DataFrame, docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample at most `max_examples` labels that have a matching document, by hash of `doc_id`."""
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "semi")
    return matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join sampled labels to their documents, returning `doc_id`, `label` and the full `text`.

    `sample` should come from `sample_labels`, whose size limit makes it safe to broadcast. Examples
    are deduplicated by id, then by text within each label.
    """
    examples = select_texts(docs).join(broadcast(sample), "doc_id")
    deduped_by_id = examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return deduped_by_id.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
