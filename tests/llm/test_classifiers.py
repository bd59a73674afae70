"""Tests for the quality and toxicity classifiers, evaluated on held-out labels."""

import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from salescurve.llm import convolution, queries
from salescurve.llm.additive_model import BoostingConfig, fit_additive_model
from salescurve.llm.convolution import NetworkConfig, fit_network, hash_word_buckets
from salescurve.llm.quality import fit_quality, score_quality
from salescurve.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    flag_toxic,
    fit_language_thresholds,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    random_text,
    without_broadcasts,
)
from tests.support import to_sorted_tuples

# Made-up words that stand in for insults.
INSULTS = ["zorbak", "zorbaks", "quimple", "vexnard"]

TEXT_CORRUPTIONS = [
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [word for word in words[:4] for _ in range(20)],
    lambda words: [f"{word} |" for word in words],
]


def example(doc_id: int) -> tuple[str, int, int]:
    """Generate a synthetic text with its quality and toxicity labels."""
    rng = random.Random(-doc_id)
    words = random_text(doc_id, rng.randint(15, 150)).split()
    is_high_quality = rng.random() < 0.75
    is_toxic = rng.random() < 0.2
    words = words if is_high_quality else rng.choice(TEXT_CORRUPTIONS)(words)
    for insult in rng.sample(INSULTS, 2 * is_toxic):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words), int(is_high_quality), int(is_toxic)


EXAMPLES = {doc_id: example(doc_id) for doc_id in range(1, 501)}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [(doc_id, text) for doc_id, (text, _, _) in EXAMPLES.items()]
    )


@pytest.mark.parametrize(
    ("query", "column", "threshold"),
    [(queries.quality_scores, 1, 0.3), (queries.toxicity_scores, 2, 0.5)],
    ids=["quality", "toxicity"],
)
def test_predicts_held_out_labels_without_leakage(
    spark, docs, tmp_path, query, column, threshold
):
    results = []
    for flip in (0, 1):
        data_dir = f"{tmp_path}/{flip}"
        label_rows = [
            (doc_id, *(label ^ (flip and is_held_out(doc_id)) for label in true_labels))
            for doc_id, (_, *true_labels) in EXAMPLES.items()
        ]
        labels_df = spark.createDataFrame(
            label_rows, "doc_id long, quality int, toxic int"
        )
        labels_df.write.parquet(f"{data_dir}/labels.parquet")
        docs_with_lang = docs.withColumn("lang", lit(f"language {flip}"))
        docs_with_lang.repartition(1 + flip).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        results.append(
            to_sorted_tuples(
                query(spark, data_dir), "doc_id", "held_out", "score", "predicted"
            )
        )
    assert [row[2] for row in results[0]] == pytest.approx(
        [row[2] for row in results[1]], abs=1e-6
    )
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, _, _ in results[0])
    assert all(
        0 <= score <= 1 and pred == (score >= threshold)
        for *_, score, pred in results[0]
    )
    correct = [
        pred == EXAMPLES[doc_id][column]
        for doc_id, held_out, _, pred in results[0]
        if held_out
    ]
    assert np.mean(correct) >= 0.98


def test_quality_scoring_handles_edge_cases_and_empty_training_set(spark):
    edge_case_docs = documents(spark, EDGE_CASE_ROWS)
    labels_df = labels(
        spark, [(9001, 0), (9006, 1), (9008, 1), (9008, 0), (None, 1), (9004, None)]
    )
    scores = to_sorted_tuples(
        score_quality(edge_case_docs, fit_quality(edge_case_docs, labels_df))
    )
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert 0 < dict(scores)[9001] == dict(scores)[9002] < dict(scores)[9008] < 1
    untrained_model = fit_quality(edge_case_docs.limit(0), labels_df)
    assert set(
        to_sorted_tuples(score_quality(edge_case_docs, untrained_model), "score")
    ) == {(0.5,)}
    assert (
        to_sorted_tuples(score_quality(edge_case_docs.limit(0), untrained_model)) == []
    )


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(1).normal(size=(6000, 5))
    y_true = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)

    def fit_and_evaluate(n_pairs: int):
        model = fit_additive_model(
            features[:4000], y_true[:4000], BoostingConfig(pairs=n_pairs)
        )
        return model, np.mean((model.predict(features[4000:]) > 0.5) == y_true[4000:])

    model, accuracy = fit_and_evaluate(1)
    assert model.terms[-1].features == (1, 3) and accuracy > 0.95
    assert fit_and_evaluate(0)[1] < 0.6


def test_drops_toxic_rows_even_if_insult_is_at_end_of_long_text(spark, docs):
    labels_df = labels(
        spark, [(doc_id, is_toxic) for doc_id, (_, _, is_toxic) in EXAMPLES.items()]
    )
    network = fit_toxicity(docs, labels_df, max_examples=300)
    toxic_rows = [
        (-1, f"{random_text(1, 130_000)} Quimple, zorbak!"),
        (None, "vexnard quimple"),
    ]
    edge_case_docs = documents(spark, toxic_rows + EDGE_CASE_ROWS)
    with without_broadcasts(spark):
        filtered_df = drop_toxic(edge_case_docs, labels_df, network)
        assert Counter(to_sorted_tuples(filtered_df, "doc_id", "text")) == Counter(
            EDGE_CASE_ROWS
        )
    assert filtered_df.columns == edge_case_docs.columns


def test_rejects_nothing_when_labels_or_documents_are_empty(spark):
    edge_case_docs = documents(spark, EDGE_CASE_ROWS)
    empty_labels_df = labels(spark, [])
    assert to_sorted_tuples(
        flag_toxic(edge_case_docs, empty_labels_df), "rejected"
    ) == [(False,)] * len(EDGE_CASE_ROWS)
    assert (
        to_sorted_tuples(flag_toxic(edge_case_docs.limit(0), labels(spark, [(1, 1)])))
        == []
    )


def test_per_language_thresholds_require_enough_labels(spark):
    groups = [("shy", 0.1, 0, 50), ("shy", 0.305, 1, 50), ("loud", 0.705, 0, 50)]
    groups += [("loud", 1.0, 1, 50), ("rare", 0.05, 1, 1)]
    rows = list(enumerate(group[:3] for group in groups for _ in range(group[3])))
    score_rows = [(doc_id, lang, score) for doc_id, (lang, score, _) in rows]
    scores = spark.createDataFrame(score_rows, "doc_id long, lang string, score double")
    thresholds = fit_language_thresholds(
        scores, labels(spark, [(doc_id, row[2]) for doc_id, row in rows])
    )
    assert to_sorted_tuples(thresholds) == [("loud", 0.71), ("rare", 0.5), ("shy", 0.3)]


def test_gradients_match_finite_differences_across_chunks(monkeypatch):
    texts, _, is_toxic = zip(*list(EXAMPLES.values())[:30])
    word_buckets, is_toxic = hash_word_buckets(pa.array(texts)), np.array(is_toxic)
    base_network = fit_network(word_buckets, is_toxic, NetworkConfig(steps=5))
    network = replace(
        base_network,
        kernels=[kernel.astype(float) for kernel in base_network.kernels],
        embeddings=base_network.embeddings.astype(float),
        biases=base_network.biases.astype(float),
        output=base_network.output.astype(float),
    )

    def compute_loss() -> float:
        scores = network.score(pa.array(texts))
        return -np.log(np.where(is_toxic, scores, 1 - scores)).mean()

    single_chunk_loss = compute_loss()
    monkeypatch.setattr(convolution, "_WORDS_PER_TURN", 37)
    assert compute_loss() == pytest.approx(single_chunk_loss)
    gradients = network.gradients(network.embedding_rows(word_buckets), is_toxic)
    for weights, gradient in zip(network.weights, gradients):
        max_idx = np.abs(gradient).argmax()
        weights.flat[max_idx] += 1e-7
        assert (compute_loss() - single_chunk_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_idx], rel=1e-3
        )
        weights.flat[max_idx] -= 1e-7
