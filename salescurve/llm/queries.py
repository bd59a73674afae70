"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from salescurve.llm.cross_entropy import cross_entropy_difference
from salescurve.llm.decontamination import flag_contaminated
from salescurve.llm.hamming_search import find_nearest_codes, binary_quantize
from salescurve.llm.labelers import ENTITY_TYPES
from salescurve.llm.licenses import scan_licenses
from salescurve.llm.near_duplicates import near_duplicate_groups
from salescurve.llm.packing import pack_documents
from salescurve.llm.pii import find_personal_data
from salescurve.llm.quality import fit_quality, score_quality
from salescurve.llm.sketches import SimilarityConfig
from salescurve.llm.tables import broadcast_if_small
from salescurve.llm.tasks import spread
from salescurve.llm.toxicity import flag_toxic
from salescurve.llm.warc import page_records, read_archives, write_archives
from salescurve.sources.scratch import new_scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Flag documents in the 20% holdout set used to evaluate the classifiers."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col` (as `label`) from the labels, excluding the holdout set."""
    labels = table(spark, folder, "labels").where(~held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def default_tokenizer_path() -> Path:
    """Return the path of the 50,000-token byte-level BPE tokenizer under `TOKENIZER_DIR`."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, predicting high quality for scores of at least 0.3."""
    docs = _read_documents(spark, folder)
    scores = score_quality(
        docs, fit_quality(docs, read_training_labels(spark, folder, "quality"))
    )
    return scores.select("doc_id", held_out(), "score", _predicted_label(0.3))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that share 11 of 13 consecutive words with a benchmark item.

    Shorter items are matched in full, allowing 2 mismatches for 10 to 12 words, 1 for 7 to 9, and
    none for 4 to 6. Items under 4 words are skipped, and their count is logged.
    """
    return flag_contaminated(
        _read_documents(spark, folder), table(spark, folder, "benchmark")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the base spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(type_name: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == type_name)
        return size(matching_spans).cast("long").alias(f"n_{type_name}")

    return find_personal_data(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            count_spans(entity_type.name)
            for entity_type in ENTITY_TYPES
            if entity_type.base
        ),
        sha2(serialize_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates using an 85% Jaccard similarity threshold on five-word shingles."""
    groups = near_duplicate_groups(
        _read_documents(spark, folder), SimilarityConfig(percent=85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference, with those labelled high quality as target."""
    target_ids = (
        table(spark, folder, "labels")
        .where(col("quality") == 1)
        .select("doc_id")
        .distinct()
    )
    docs = _read_documents(spark, folder).select("doc_id", "text")
    flagged_docs = docs.join(
        broadcast_if_small(target_ids.withColumn("good", lit(True))), "doc_id", "left"
    )
    return cross_entropy_difference(flagged_docs, col("good"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read them back."""
    archives = write_archives(
        spread(table(spark, folder, "pages")), new_scratch_path(spark, "archives")
    )
    return page_records(read_archives(archives))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and classify it at both 0.5 and its language's threshold."""
    scores = flag_toxic(
        _read_documents(spark, folder), read_training_labels(spark, folder, "toxic")
    )
    return scores.select(
        "doc_id", held_out(), "score", _predicted_label(0.5), "threshold", "rejected"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 10 nearest to every 50th, by Hamming distance on sign bits."""
    codes = table(spark, folder, "embeddings").select(
        col("vec_id").alias("id"), binary_quantize(col("embedding")).alias("code")
    )
    return find_nearest_codes(codes.where(col("id") % 50 == 0), codes)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer: Path | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    return pack_documents(
        _read_documents(spark, folder), tokenizer or default_tokenizer_path()
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect common license notices in each document and report the highest containment score."""
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("matches").alias("n_matches"),
        array_max("matches.containment").alias("containment"),
        "matches",
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(table(spark, folder, "documents"))


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
