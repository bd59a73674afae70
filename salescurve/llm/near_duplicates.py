"""Near-duplicate document detection using similarity sketches, LSH banding and exact verification."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    row_number,
    struct,
    xxhash64,
)

from salescurve.llm.bucket_tiles import (
    estimate_comparisons,
    select_initial_search_members,
    select_next_search_members,
    find_mixed_buckets,
    open_pairs,
)
from salescurve.llm.components import find_connected_components
from salescurve.llm.sketches import (
    SimilarityConfig,
    band_keys,
    parity_bitmaps,
    shingle_sets,
)
from salescurve.llm.tables import (
    Workspace,
    broadcast_if_small,
    filter_by_document_keys,
    text_key,
    select_texts,
)
from salescurve.llm.tasks import Columns, map_texts
from salescurve.llm.words import splitmix64
from salescurve.sources.scratch import materialize

# Initial candidate limit per document, and its growth factor per round while candidates remain.
_FIRST_QUOTA, _QUOTA_GROWTH = 8, 256

# A bucket is skewed if the documents outside its largest component fill more blocks than this.
_CROWDED_BLOCKS = 8


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document, including `n_shingles`, `component_id` (the smallest id in its
    component) and `kept`.

    1. Deduplicate documents with identical shingle sets.
    2. Bucket documents by LSH band and verify each against the bucket's first document, which
       resolves a typical duplicate cluster in linear time.
    3. Re-bucket documents in skewed buckets by their rarest shingles (prefix filtering) if that
       reduces comparisons. No edges are lost. Skew mostly comes from dissimilar documents that
       share a passage.
    4. Search buckets that still span multiple components in tiles of about `block_rows` squared,
       until every candidate edge between components has been checked.

    Every edge is verified on the full shingle sets. Texts that are null or contain no words have no
    shingles and no edges. Rows with a null id are dropped. Rows that share an id count as one
    document with `n_rows` rows, represented by the text with the smallest `text_key`.
    """
    texts = select_texts(docs).where(col("doc_id").isNotNull())
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        sketches = workspace.store(_compute_sketches(texts, similarity))
        documents = _with_canonical_ids(sketches, workspace)
        canonical_docs = documents.where("original = doc_id AND n_shingles > 0")
        entries = canonical_docs.select("doc_id", explode("bands").alias("bucket"))
        members = workspace.store(_find_candidate_buckets(entries, workspace))
        candidate_keys = workspace.store(
            sketches.join(members, "doc_id", "semi").select("doc_id", "text_key")
        )
        candidate_docs = workspace.store(
            _with_bitmaps(
                filter_by_document_keys(texts, candidate_keys, "semi"), similarity
            )
        )
        roots = _compute_components(
            members, candidate_docs, similarity, block_rows, workspace
        )
        component_id = coalesce("low", "original")
        groups = documents.join(
            broadcast_if_small(roots), col("original") == col("high"), "left"
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == col("doc_id")).alias("kept"),
            "n_rows",
            "text_key",
        )
        return materialize(groups)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, by smallest id. Rows with a null id are all kept."""
    groups = near_duplicate_groups(docs, similarity)
    has_duplicate_id = col("n_rows") > 1
    excluded_ids = groups.where(~col("kept") | has_duplicate_id).select("doc_id")
    unique_docs = docs.join(broadcast_if_small(excluded_ids), "doc_id", "anti").to(
        docs.schema
    )
    duplicate_id_keys = groups.where(col("kept") & has_duplicate_id)
    if duplicate_id_keys.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        filter_by_document_keys(docs, duplicate_id_keys, "semi").dropDuplicates(
            ["doc_id"]
        )
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles = shingle_sets(batch["text"], similarity.shingle_words)
        return {
            "n_shingles": shingles.sizes,
            "digest_a": shingles.reduce(np.add, shingles.values),
            "digest_b": shingles.reduce(np.add, splitmix64(shingles.values)),
            "bands": band_keys(shingles, similarity),
        }

    sketches = map_texts(
        texts.select("*", text_key()),
        sketch_batch,
        "doc_id long, text_key long, n_shingles long, digest_a long, digest_b long,"
        " bands array<long>",
    )
    first_sketch = F.min(struct(*sketches.columns[1:])).alias("first")
    deduplicated = sketches.groupBy("doc_id").agg(
        first_sketch, count("*").alias("n_rows")
    )
    return deduplicated.select("doc_id", "n_rows", "first.*")


def _with_canonical_ids(sketches: DataFrame, workspace: Workspace) -> DataFrame:
    """Add `original`, the smallest id among documents with the same 128-bit shingle set digest."""
    digest_cols = ["n_shingles", "digest_a", "digest_b"]
    by_digest = sketches.where(col("n_shingles") > 0).groupBy(digest_cols)
    duplicates = by_digest.agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    duplicates = workspace.store(duplicates.where(col("copies") > 1).drop("copies"))
    documents = sketches.join(broadcast_if_small(duplicates), digest_cols, "left")
    return documents.withColumn("original", coalesce("original", "doc_id"))


def _find_candidate_buckets(entries: DataFrame, workspace: Workspace) -> DataFrame:
    """Return `bucket`, `doc_id` and `first` (the smallest id) for buckets with multiple documents.

    Buckets with identical members are deduplicated.
    """
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first"),
        count("*").alias("size"),
        bit_xor(xxhash64("doc_id")).alias("roster"),
    )
    candidate_buckets = buckets.where(col("size") > 1).groupBy(
        "first", "size", "roster"
    )
    candidate_buckets = workspace.store(
        candidate_buckets.agg(F.min("bucket").alias("bucket")).select("bucket", "first")
    )
    return entries.join(broadcast_if_small(candidate_buckets), "bucket")


def _with_bitmaps(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_bitmaps(batch: pa.RecordBatch) -> Columns:
        shingles = shingle_sets(batch["text"], similarity.shingle_words)
        return {"n_shingles": shingles.sizes, "parity": parity_bitmaps(shingles)}

    schema = "doc_id long, text string, n_shingles long, parity array<long>"
    return map_texts(texts.dropDuplicates(["doc_id"]), compute_bitmaps, schema)


def _compute_components(
    members: DataFrame,
    candidate_docs: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Map each non-root document (`high`) to the smallest id in its connected component (`low`)."""
    verify_pairs = partial(
        _verify_candidate_pairs,
        texts=candidate_docs.select("doc_id", "text"),
        similarity=similarity,
    )
    initial_pairs = members.select("doc_id", col("first").alias("partner"))
    roots = find_connected_components(
        workspace.store(verify_pairs(initial_pairs)), workspace
    )
    members = workspace.store(_with_component_ids(members, roots))
    mixed_buckets = workspace.store(find_mixed_buckets(members))
    if not (
        skewed_buckets := mixed_buckets.where(
            col("askers") > _CROWDED_BLOCKS * block_rows
        )
    ).isEmpty():
        skewed_docs = candidate_docs.join(
            members.join(broadcast_if_small(skewed_buckets), "bucket", "semi"),
            "doc_id",
            "semi",
        )
        prefix_members = _with_component_ids(
            _find_candidate_buckets(
                _build_prefix_filter_buckets(skewed_docs, similarity, workspace),
                workspace,
            ),
            roots,
        )
        rebucketed = workspace.store(
            members.join(
                broadcast_if_small(skewed_buckets), "bucket", "anti"
            ).unionByName(prefix_members)
        )
        plans = [
            (members, mixed_buckets),
            (rebucketed, workspace.store(find_mixed_buckets(rebucketed))),
        ]
        members, mixed_buckets = min(
            plans, key=lambda plan: estimate_comparisons(plan[1])
        )

    search_members = select_initial_search_members(members, mixed_buckets)
    candidate_limit = _FIRST_QUOTA
    while True:
        pairs = open_pairs(
            search_members,
            candidate_docs.drop("text"),
            similarity,
            candidate_limit,
            block_rows,
            workspace,
        )
        max_rank = pairs.agg(F.max("rank")).first()[0] or 0
        if max_rank and not (edges := workspace.store(verify_pairs(pairs))).isEmpty():
            roots = find_connected_components(roots.union(edges), workspace)
        if max_rank < candidate_limit:
            return roots
        pairs_at_limit = pairs.where(col("rank") == candidate_limit)
        search_members = select_next_search_members(
            _with_component_ids(members, roots), pairs_at_limit, workspace
        )
        candidate_limit *= _QUOTA_GROWTH


def _with_component_ids(members: DataFrame, roots: DataFrame) -> DataFrame:
    joined = members.join(
        broadcast_if_small(roots), col("doc_id") == col("high"), "left"
    )
    return joined.select(
        "bucket", "doc_id", coalesce("low", "doc_id").alias("component")
    )


def _build_prefix_filter_buckets(
    docs: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return each document's rarest shingles as `bucket` keys for prefix filtering.

    The prefix has one more shingle than a near-duplicate could be missing, so two near-duplicates
    always share a bucket: that of their rarest common shingle.
    """
    doc_shingles = map_texts(
        docs.select("doc_id", "n_shingles", "text"),
        lambda batch: {
            "shingles": shingle_sets(batch["text"], similarity.shingle_words)
        },
        "doc_id long, n_shingles long, shingles array<long>",
    )
    entries = doc_shingles.select(
        "doc_id", "n_shingles", explode("shingles").alias("bucket")
    )
    shared_shingles = workspace.store(
        entries.groupBy("bucket").count().where(col("count") > 1)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "bucket")
    ranked = entries.join(broadcast_if_small(shared_shingles), "bucket")
    ranked = ranked.withColumn("rank", row_number().over(frequency_window).cast("long"))
    prefix_entries = ranked.where(
        100 * col("rank") >= similarity.percent * col("n_shingles")
    )
    return workspace.store(prefix_entries.select("doc_id", "bucket"))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify (`doc_id`, `partner`) pairs on their full shingle sets.

    Returns the pairs that meet the similarity threshold as (`high`, `low`) edges.
    """

    def compare_batch(batch: pa.RecordBatch) -> Columns:
        high_shingles = shingle_sets(batch["high_text"], similarity.shingle_words)
        low_shingles = shingle_sets(batch["low_text"], similarity.shingle_words)
        symmetric_diff_sizes = [
            len(np.setxor1d(high_shingles[i], low_shingles[i], True))
            for i in range(len(batch))
        ]
        return {
            "linked": similarity.holds(
                high_shingles.sizes + low_shingles.sizes, np.array(symmetric_diff_sizes)
            )
        }

    id_cols = ("doc_id", "partner")
    pairs = pairs.select(greatest(*id_cols).alias("high"), least(*id_cols).alias("low"))
    pairs = pairs.where(col("high") > col("low")).distinct()
    for side in ("high", "low"):
        pairs = pairs.join(texts.toDF(side, f"{side}_text"), side)
    compared = map_texts(pairs, compare_batch, "high long, low long, linked boolean")
    return compared.where("linked").drop("linked")
