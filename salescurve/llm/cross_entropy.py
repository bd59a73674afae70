"""Score documents by cross-entropy difference between a target domain and the full corpus.

Follows Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). Two n-gram
models with the same order, smoothing and vocabulary are fitted, one on the target documents and one
on all documents. Each document's score is the difference between their per-token losses.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
)

from salescurve.llm.ngram_counts import (
    END,
    FAN_OUT,
    FIRST_WORD,
    REQUEST_SCHEMA,
    UNKNOWN,
    Exchange,
    ngram_keys,
    pack,
    unpack,
)
from salescurve.llm.tables import Workspace, select_texts
from salescurve.llm.tasks import Columns, BroadcastValue, map_partitions
from salescurve.llm.words import Ragged, pad, split_alphanumeric
from salescurve.sources.scratch import materialize

# Record batches per bundle (about 4 MB of text), whose documents are counted and scored together.
_SLICES_PER_BUNDLE = 8

_BUNDLE_SCHEMA = (
    "doc_ids array<long>, targets array<boolean>, sizes binary, tokens binary, pending array<long>,"
    " target_tokens long, all_tokens long, target_docs long, all_docs long"
)


@dataclass(frozen=True)
class NgramModelConfig:
    """Settings shared by the target and background models.

    The vocabulary contains every word that occurs at least `min_count` times in the target; all
    other words map to a single unknown token. Each order is smoothed with the next lower order,
    which is weighted as `prior` observations of a context.
    """

    order: int = 2
    min_count: int = 2
    prior: float = 100.0

    def __post_init__(self) -> None:
        if not 1 <= self.order <= 3:
            raise ValueError("the order must be 1, 2 or 3")


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    config: NgramModelConfig = NgramModelConfig(),
    shard_entries: int = 4_000_000,
    fan_out: int = FAN_OUT,
    head_words: int = 100_000,
) -> DataFrame:
    """Compute `n_tokens`, `target_loss`, `background_loss` and `score` for each row.

    Losses are in bits per token, and `score` is `target_loss` minus `background_loss`. Lower scores
    mean greater similarity to the target, the rows where `in_target` is true. Scoring is
    leave-one-out: every document is counted, then scored with its own counts subtracted, so neither
    model benefits from having seen it.

    Tokens are words, ignoring case and punctuation, plus an end token, so a null or empty text has
    one token. Duplicate rows are counted each time they occur, and ids may be null. If the target
    is empty, all words are unknown.

    `shard_entries` limits the n-grams aggregated per task, `fan_out` the tasks that each one
    exchanges counts with, and `head_words` the frequent words that are broadcast (the rest of the
    vocabulary is joined). None of these affects the result.
    """
    texts = select_texts(docs, coalesce(in_target, lit(False)).alias("in_target"))
    with Workspace(docs.sparkSession, "cross-entropy") as workspace:
        vocabulary = _build_vocabulary(
            texts.where("in_target").select("text"), config, workspace
        )
        head, tail, n_words = _split_vocabulary(vocabulary, head_words)
        n_types, n_ids = n_words + 2, n_words + FIRST_WORD
        has_tail = n_words > len(head)
        bundles = workspace.store(_encode_bundles(texts, head, has_tail))
        if has_tail:
            bundles = workspace.store(
                _resolve_provisional_ids(
                    bundles, tail, FIRST_WORD + len(head), workspace
                )
            )
        count_columns = ("target_tokens", "all_tokens", "target_docs", "all_docs")
        corpus_totals = bundles.agg(
            *(coalesce(F.sum(name), lit(0)) for name in count_columns)
        ).first()
        n_tokens = corpus_totals[:2]
        n_docs = corpus_totals[2:]
        n_shards = math.ceil(n_tokens[1] * config.order / shard_entries)
        exchange = Exchange(
            max(n_shards, docs.sparkSession.sparkContext.defaultParallelism), fan_out
        )

        def build_count_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for bundle in (
                batch[idx : idx + 1] for batch in batches for idx in range(len(batch))
            ):
                tokens, target_mask = _unpack_bundle(bundle)
                keys = ngram_keys(tokens, config.order, n_ids).ravel()
                in_target = np.tile(target_mask[tokens.owners], config.order)
                counts = np.column_stack([in_target, np.ones_like(in_target)])
                yield exchange.requests(bundle["bundle"][0].as_py(), keys, counts)

        def score_bundle(bundle: pa.Table, bundle_responses: pa.Table) -> pa.Table:
            tokens, target_mask = _unpack_bundle(bundle)
            keys = ngram_keys(tokens, config.order, n_ids)
            totals = exchange.totals(keys.ravel(), bundle_responses).T.reshape(
                -1, *keys.shape
            )
            per_doc_counts = _count_ngrams_per_document(keys, tokens)
            target_loss, background_loss = (
                _compute_losses(
                    tokens,
                    counts,
                    per_doc_counts,
                    in_model,
                    total_tokens,
                    total_docs,
                    n_types,
                    config.prior,
                )
                for counts, in_model, total_tokens, total_docs in zip(
                    totals, (target_mask, np.ones_like(target_mask)), n_tokens, n_docs
                )
            )
            losses = {"target_loss": target_loss, "background_loss": background_loss}
            doc_ids = bundle["doc_ids"][0].values
            return pa.table({"doc_id": doc_ids, "n_tokens": tokens.sizes} | losses)

        responses = exchange.answers(
            map_partitions(bundles, build_count_requests, REQUEST_SCHEMA), workspace
        )
        cogrouped = bundles.groupBy("bundle").cogroup(responses.groupBy("asker"))
        scored = cogrouped.applyInArrow(
            score_bundle,
            "doc_id long, n_tokens long, target_loss double, background_loss double",
        )
        return materialize(
            scored.withColumn("score", scored.target_loss - scored.background_loss)
        )


def _build_vocabulary(
    target_texts: DataFrame, config: NgramModelConfig, workspace: Workspace
) -> DataFrame:
    """Return each vocabulary word's hash (`word`) and its frequency in the target (`uses`)."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_group in batched(batches, 4 * _SLICES_PER_BUNDLE):
            hashes = np.concatenate(
                [
                    split_alphanumeric(batch["text"]).hashes().values
                    for batch in batch_group
                ]
            )
            yield dict(zip(("word", "uses"), np.unique(hashes, return_counts=True)))

    partial_counts = map_partitions(target_texts, count_words, "word long, uses long")
    word_counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    return workspace.store(word_counts.where(col("uses") >= config.min_count))


def _split_vocabulary(
    vocabulary: DataFrame, head_words: int
) -> tuple[np.ndarray, DataFrame, int]:
    """Return up to `head_words` words by descending frequency, the rest, and the total count."""
    # Safe to collect: a target of n words has fewer than sqrt(2n) distinct frequencies.
    histogram = sorted(vocabulary.groupBy("uses").count().collect(), reverse=True)
    n_words = max_tail_frequency = 0
    for frequency, word_count in histogram:
        n_words += word_count
        if n_words > head_words:
            max_tail_frequency = max(max_tail_frequency, frequency)
    in_head = col("uses") > max_tail_frequency
    head = vocabulary.where(in_head).toArrow()
    head = head.sort_by([("uses", "descending"), ("word", "ascending")])
    return head["word"].to_numpy(), vocabulary.where(~in_head), n_words


def _encode_bundles(texts: DataFrame, head: np.ndarray, has_tail: bool) -> DataFrame:
    """Encode documents as token ids, packing one bundle of documents into each row.

    If the vocabulary has a tail, each bundle lists its words outside `head` in `pending` and
    assigns them provisional ids in that order, starting after the head's ids.
    """
    head_index = BroadcastValue(texts.sparkSession, pd.Index(head))

    def encode(words: Ragged) -> tuple[Ragged, np.ndarray]:
        hashes = words.values.view(np.int64)
        # A word that is not found has index -1, which maps to the UNKNOWN id.
        ids = head_index.value.get_indexer(hashes) + FIRST_WORD
        pending = hashes[:0]
        if has_tail:
            missing = ids == UNKNOWN
            codes, pending = pd.factorize(hashes[missing])
            ids[missing] = FIRST_WORD + len(head_index.value) + codes
        return pad(Ragged(ids, words.bounds), 0, 1, END), pending

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_group in batched(batches, _SLICES_PER_BUNDLE):
            table = pa.Table.from_batches(batch_group)
            words = [
                split_alphanumeric(batch["text"]).hashes() for batch in batch_group
            ]
            hashes = np.concatenate([batch_words.values for batch_words in words])
            lengths = np.concatenate([batch_words.sizes for batch_words in words])
            tokens, pending = encode(Ragged.of_sizes(hashes, lengths))
            sizes = tokens.sizes
            target_mask = table["in_target"].to_numpy()
            yield {
                "doc_ids": [table["doc_id"].to_pylist()],
                "targets": [target_mask],
                "sizes": [pack(sizes)],
                "tokens": [pack(tokens.values)],
                "pending": [pending],
                "target_tokens": [sizes[target_mask].sum()],
                "all_tokens": [sizes.sum()],
                "target_docs": [target_mask.sum()],
                "all_docs": [len(table)],
            }

    bundles = map_partitions(texts, build_bundles, _BUNDLE_SCHEMA)
    return bundles.withColumn("bundle", monotonically_increasing_id())


def _resolve_provisional_ids(
    bundles: DataFrame, tail: DataFrame, start_id: int, workspace: Workspace
) -> DataFrame:
    """Replace each bundle's provisional ids (`start_id` and above) with vocabulary ids.

    Each bundle looks up a word only once, so words that are frequent outside the target do not
    become hot keys in the join.
    """

    def resolve(bundle: pa.Table, matches: pa.Table) -> pa.Table:
        tokens = unpack(bundle["tokens"][0])
        id_map = np.arange(tokens.max() + 1)
        id_map[start_id:] = UNKNOWN
        id_map[start_id + matches["place"].to_numpy()] = matches["id"].to_numpy()
        packed = pa.array([pack(id_map[tokens])], bundle["tokens"].type)
        return bundle.set_column(bundle.column_names.index("tokens"), "tokens", packed)

    pending = posexplode("pending").alias("place", "word")
    requests = bundles.select(col("bundle").alias("asker"), pending)
    matches = requests.join(_assign_word_ids(tail, start_id, workspace), "word").drop(
        "word"
    )
    bundle_data = bundles.drop("pending")
    return (
        bundle_data.groupBy("bundle")
        .cogroup(matches.groupBy("asker"))
        .applyInArrow(resolve, bundle_data.schema)
    )


def _assign_word_ids(
    words: DataFrame, start_id: int, workspace: Workspace
) -> DataFrame:
    """Assign each `word` a unique, consecutive `id` starting at `start_id`."""
    partition_id = spark_partition_id()
    row_id = monotonically_increasing_id()
    indexed = workspace.store(
        words.select("word", partition_id.alias("part"), row_id.alias("serial"))
    )
    offsets = []
    for partition, min_row_id, n_rows in (
        indexed.groupBy("part").agg(F.min("serial"), count("*")).collect()
    ):
        offsets.append({"part": partition, "shift": start_id - min_row_id})
        start_id += n_rows
    offset_lookup = broadcast(
        words.sparkSession.createDataFrame(pa.Table.from_pylist(offsets))
    )
    word_id = col("serial") + col("shift")
    return indexed.join(offset_lookup, "part").select("word", word_id.alias("id"))


def _unpack_bundle(bundle: pa.Table | pa.RecordBatch) -> tuple[Ragged, np.ndarray]:
    """Return the tokens of a bundle's documents and a boolean mask of its target documents."""
    tokens = Ragged.of_sizes(unpack(bundle["tokens"][0]), unpack(bundle["sizes"][0]))
    return tokens, bundle["targets"][0].values.to_numpy(zero_copy_only=False)


def _count_ngrams_per_document(keys: np.ndarray, tokens: Ragged) -> np.ndarray:
    """Count the occurrences of each n-gram within its own document."""
    counts = np.empty(keys.shape, np.int32)
    for order_counts, order_keys in zip(counts, keys):
        doc_ngram_ids, _ = pd.factorize(
            pd.factorize(order_keys)[0] * len(tokens) + tokens.owners
        )
        order_counts[:] = np.bincount(doc_ngram_ids)[doc_ngram_ids]
    return counts


def _compute_losses(
    tokens: Ragged,
    total_counts: np.ndarray,
    per_doc_counts: np.ndarray,
    in_model: np.ndarray,
    total_tokens: int,
    total_docs: int,
    n_types: int,
    prior: float,
) -> np.ndarray:
    """Compute each document's leave-one-out loss under one model, in bits per token.

    `in_model` marks the documents the model was fitted on, whose own counts are subtracted.
    """
    doc_indices = tokens.owners
    counts = total_counts - per_doc_counts * in_model[doc_indices]
    probs = (counts[0] + 1) / (
        (total_tokens - tokens.sizes * in_model)[doc_indices] + n_types
    )
    for lower_order_counts, ngram_counts in zip(counts, counts[1:]):
        # A context's count is that of the lower-order n-gram ending one token earlier.
        context_counts = np.roll(lower_order_counts, 1)
        context_counts[tokens.bounds[:-1]] = total_docs - in_model.astype(np.int64)
        probs = (ngram_counts + prior * probs) / (context_counts + prior)
    return tokens.reduce(np.add, -np.log2(probs)) / tokens.sizes
