"""Tests for cross-entropy difference scoring against leave-one-out reference models."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, isnan, lit

from salescurve.llm import queries
from salescurve.llm.cross_entropy import NgramModelConfig, cross_entropy_difference
from salescurve.llm.ngram_counts import FIRST_WORD, START, ngram_keys
from salescurve.llm.words import Ragged
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORDS,
    documents,
    random_text,
    without_broadcasts,
)
from tests.support import assert_same_rows, to_sorted_tuples


def reference_scores(
    rows: list[tuple], target_ids: set, config: NgramModelConfig
) -> list[dict]:
    tokenized_docs = [re.findall(r"[\w🙂]+", (text or "").lower()) for _, text in rows]
    target_mask = [doc_id in target_ids for doc_id, _ in rows]
    word_counts = Counter(
        word
        for doc, is_target in zip(tokenized_docs, target_mask)
        if is_target
        for word in doc
    )
    vocabulary = {
        word for word, count in word_counts.items() if count >= config.min_count
    }
    doc_ngrams = []
    for doc in tokenized_docs:
        tokens = (
            ["<s>"] * (config.order - 1)
            + [w if w in vocabulary else "?" for w in doc]
            + ["."]
        )
        doc_ngrams.append(list(zip(*(tokens[i:] for i in range(config.order)))))

    def leave_one_out_loss(doc_idx: int, train_mask: list[bool]) -> float:
        train_docs = (
            doc for i, doc in enumerate(doc_ngrams) if train_mask[i] and i != doc_idx
        )
        ngram_counts = Counter()
        context_counts = Counter()
        for ngram, count in Counter(
            ngram for doc in train_docs for ngram in doc
        ).items():
            for start in range(config.order):
                ngram_counts[ngram[start:]] += count
                context_counts[ngram[start:-1]] += count
        bits = 0
        for ngram in doc_ngrams[doc_idx]:
            prob = (ngram_counts[ngram[-1:]] + 1) / (
                context_counts[()] + len(vocabulary) + 2
            )
            for start in reversed(range(config.order - 1)):
                denominator = context_counts[ngram[start:-1]] + config.prior
                prob = (ngram_counts[ngram[start:]] + config.prior * prob) / denominator
            bits -= math.log2(prob)
        return bits / len(doc_ngrams[doc_idx])

    losses = [
        (leave_one_out_loss(i, target_mask), leave_one_out_loss(i, [True] * len(rows)))
        for i in range(len(rows))
    ]
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(doc),
            "target_loss": target_loss,
            "score": target_loss - general_loss,
        }
        for (doc_id, _), doc, (target_loss, general_loss) in zip(
            rows, doc_ngrams, losses
        )
    ]


@pytest.mark.parametrize(
    "models",
    [NgramModelConfig(order=1), NgramModelConfig(order=3, min_count=48, prior=3.0)],
    ids=str,
)
def test_losses_match_leave_one_out_reference(spark, models):
    rows = [
        (doc_id, random_text(doc_id, 5 * doc_id, WORDS[: 12 if doc_id % 2 else 40]))
        for doc_id in range(30)
    ]
    docs = documents(spark, rows).repartition(9)
    is_target = col("doc_id") % 4 == 1
    scores = cross_entropy_difference(
        docs, is_target, models, shard_entries=300, fan_out=4
    )
    assert_same_rows(scores, reference_scores(rows, set(range(1, 30, 4)), models))


def test_word_seen_twice_is_in_vocabulary_regardless_of_target_size(spark):
    rows = [
        (1, "a " * 2_100_000),
        (2, "rare once"),
        (3, "rare"),
        (4, "rare"),
        (5, "unseen"),
    ]
    scores = cross_entropy_difference(documents(spark, rows), col("doc_id") <= 3)
    assert_same_rows(scores, reference_scores(rows, {1, 2, 3}, NgramModelConfig()))


@pytest.mark.parametrize("head_words", [0, 20])
def test_joined_and_broadcast_vocabularies_give_same_scores(spark, head_words):
    rows = [
        (doc_id, random_text(doc_id, 9 * doc_id, WORDS[: 200 if doc_id % 2 else 400]))
        for doc_id in range(20)
    ]
    docs = documents(spark, rows).union(documents(spark, [(None, None)]))
    config = NgramModelConfig(order=3)
    is_target = col("doc_id") % 2 == 1
    # The vocabulary tail must span multiple partitions to exercise its ID assignment.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with without_broadcasts(spark):
            scores = cross_entropy_difference(
                docs, is_target, config, head_words=head_words
            )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(
        scores, reference_scores([*rows, (None, None)], set(range(1, 20, 2)), config)
    )


@pytest.mark.parametrize("n_ids", [2**21, 2**22, 2**40])
def test_ngram_keys_do_not_collide_for_large_vocabularies(n_ids):
    boundary_ids = [
        FIRST_WORD,
        FIRST_WORD + 1,
        n_ids // 2 + FIRST_WORD,
        n_ids - 2,
        n_ids - 1,
    ]
    ids = np.random.default_rng(1).choice(boundary_ids, 2000)
    keys = ngram_keys(Ragged.of_sizes(ids, [len(ids)]), 3, n_ids).ravel()
    padded = [START, START, *ids]
    ngrams = [
        tuple(padded[i + 2 - context_len : i + 3])
        for context_len in range(3)
        for i in range(len(ids))
    ]
    assert len(set(keys)) == len(set(ngrams)) == len(set(zip(keys, ngrams)))
    assert keys.min() > 0


def test_in_domain_documents_score_lowest(spark):
    domain_words = [WORDS[:20] * 9 + WORDS[20:40], WORDS[:20] + WORDS[20:40] * 9]
    docs = documents(
        spark,
        [
            (doc_id, random_text(doc_id, 200, domain_words[doc_id % 2]))
            for doc_id in range(60)
        ],
    )
    scores = cross_entropy_difference(docs, col("doc_id") % 4 == 0)
    assert to_sorted_tuples(scores.where("score < 0"), "doc_id") == [
        (doc_id,) for doc_id in range(0, 60, 2)
    ]


def test_handles_edge_case_rows(spark):
    scores = cross_entropy_difference(
        documents(spark, EDGE_CASE_ROWS), col("doc_id") == 9008
    )
    assert_same_rows(
        scores, reference_scores(EDGE_CASE_ROWS, {9008}, NgramModelConfig())
    )


def test_handles_empty_target_and_empty_input(spark):
    rows = [(1, "one two"), (2, "two")]
    docs = documents(spark, rows)
    expected = reference_scores(rows, set(), NgramModelConfig())
    assert_same_rows(cross_entropy_difference(docs, lit(False)), expected)
    assert to_sorted_tuples(cross_entropy_difference(docs.limit(0), lit(True))) == []


def test_every_generated_document_is_scored(spark, sample_dir):
    scores = queries.target_likeness(spark, sample_dir).where(~isnan("score"))
    docs = queries.table(spark, sample_dir, "documents")
    assert to_sorted_tuples(scores, "doc_id") == to_sorted_tuples(docs, "doc_id")
