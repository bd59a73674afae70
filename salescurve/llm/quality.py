"""Score document quality with an additive model over language-agnostic features."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salescurve.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from salescurve.llm.samples import sample_labels, clean_labels, with_texts
from salescurve.llm.tables import select_texts
from salescurve.llm.tasks import map_texts
from salescurve.llm.words import (
    Ragged,
    Spans,
    shingles,
    split_on_whitespace,
    text_bytes,
)

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@\\^_~",
    "markup": b"|<>[]{}",
    "controls": bytes([*range(0x09), *range(0x0E, 0x20)]),
    "beyond_ascii": bytes(range(0x80, 0x100)),
}


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a quality model on at most `max_examples` documents from `labels` (`doc_id`, `label`).

    Features are extracted on the executors; only the sample's features are collected to the driver.
    """
    examples = with_texts(sample_labels(clean_labels(labels), docs, max_examples), docs)
    featurized = map_texts(
        examples,
        lambda batch: {"values": _build_feature_matrix(batch["text"])},
        "doc_id long, label int, values array<double>",
    )
    table = featurized.toArrow().sort_by("doc_id")
    features = table["values"].combine_chunks().flatten().to_numpy()
    features = features.reshape(len(table), len(feature_names()))
    return fit_additive_model(features, table["label"].to_numpy(), config)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return `doc_id` and a quality `score` from 0 to 1 for the full text of each row.

    Rows with null or duplicate ids are included. Null text is scored as empty text, whose features
    are all 0.
    """
    return map_texts(
        select_texts(docs),
        lambda batch: {"score": model.predict(_build_feature_matrix(batch["text"]))},
        "doc_id long, score double",
    )


def feature_names() -> list[str]:
    """Return the feature names in the index order used by the model's terms."""
    return list(extract_features(pa.array([""])))


def extract_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute character composition, layout and repetition features for each text."""
    raw_bytes = text_bytes(texts)
    return (
        _extract_byte_features(raw_bytes)
        | _extract_line_features(raw_bytes)
        | _extract_word_features(split_on_whitespace(texts))
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(extract_features(texts).values()))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_fraction(hashes: Ragged) -> np.ndarray:
    return _safe_ratio(hashes.sizes - hashes.distinct().sizes, hashes.sizes)


def _extract_byte_features(raw_bytes: Ragged) -> dict[str, np.ndarray]:
    counts = np.array(
        [np.bincount(raw_bytes[i][:-1], minlength=256) for i in range(len(raw_bytes))]
    )
    freqs = _safe_ratio(counts, counts.sum(axis=1, keepdims=True))
    class_freqs = {
        name: freqs[:, list(members)].sum(axis=1)
        for name, members in _CHARACTER_CLASSES.items()
    }
    return class_freqs | {
        "entropy": -(freqs * np.log2(np.where(freqs > 0, freqs, 1))).sum(axis=1)
    }


def _extract_line_features(raw_bytes: Ragged) -> dict[str, np.ndarray]:
    spans = Spans.between(raw_bytes, ord("\n"))
    lines = spans.hashes()
    last_positions = spans.starts + spans.lengths - 1
    last_positions -= spans.data[last_positions] == ord("\r")
    ends_with_punctuation = np.isin(spans.data[last_positions], list(b".!?\"'"))
    return {
        "line_length": _safe_ratio(lines.reduce(np.add, spans.lengths), lines.sizes),
        "finished_lines": _safe_ratio(
            lines.where(ends_with_punctuation).sizes, lines.sizes
        ),
        "repeated_lines": _duplicate_fraction(lines),
    }


def _extract_word_features(spans: Spans) -> dict[str, np.ndarray]:
    words = spans.hashes()
    unique_words, counts = words.tally()
    repeats_previous = np.append(False, words.values == np.roll(words.values, -1))
    repeats_previous[words.bounds] = False
    return {
        "words": words.sizes.astype(np.float64),
        "word_length": _safe_ratio(words.reduce(np.add, spans.lengths), words.sizes),
        "longest_word": words.reduce(np.maximum, spans.lengths),
        "short_words": _safe_ratio(words.where(spans.lengths <= 3).sizes, words.sizes),
        "commonest_word": _safe_ratio(
            unique_words.reduce(np.maximum, counts), words.sizes
        ),
        "distinct_words": _safe_ratio(unique_words.sizes, words.sizes),
        "echoed_words": _safe_ratio(
            words.where(repeats_previous[:-1]).sizes, words.sizes
        ),
        "repeated_pairs": _duplicate_fraction(shingles(words, range(2))),
        "repeated_phrases": _duplicate_fraction(shingles(words, range(5))),
    }
