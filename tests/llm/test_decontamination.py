"""Tests for benchmark overlap detection against a brute-force sliding-window reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from salescurve.llm import queries
from salescurve.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    flag_contaminated,
    find_shared_passages,
    find_skipped_items,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORDS,
    documents,
    random_text,
    replace_words,
    without_broadcasts,
)
from tests.support import to_sorted_tuples

# Minimum matching words for items shorter than the overlap window, keyed by item length.
MIN_MATCHES_BY_LENGTH = {4: 4, 5: 5, 6: 6, 7: 6, 8: 7, 9: 8, 10: 8, 11: 9, 12: 10}


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def brute_force_overlaps(texts: list[str], items: list[str]) -> list[tuple]:
    overlaps = defaultdict(set)
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        doc_words, item_words = text.split(), dict(enumerate(item.split()))
        for shift in (
            range(-len(doc_words), len(item_words)) if len(item_words) >= 4 else ()
        ):
            match_positions = [
                pos
                for pos, word in enumerate(doc_words)
                if item_words.get(pos + shift) == word
            ]
            for start in match_positions:
                window = [pos for pos in match_positions if start <= pos < start + 13]
                if len(window) >= MIN_MATCHES_BY_LENGTH.get(len(item_words), 11):
                    overlaps[doc_id, item_id].update(window)
    return sorted(
        (*key, len(positions), min(positions), max(positions))
        for key, positions in overlaps.items()
    )


def test_overlaps_match_brute_force(spark):
    rng = random.Random(1)
    items = [
        random_text(seed, length, WORDS[:9])
        for seed, length in enumerate([5, 7, 10, 12, 30, 45])
    ]
    texts = []
    for seed in range(10, 130):
        words = rng.choice(items).split()[rng.choice([0, 0, 3]) :]
        passage = replace_words(
            " ".join(words), rng.sample(range(45), rng.choice([0, 4, 12]))
        )
        padding = [
            random_text(seed * factor, rng.choice([0, 20]), WORDS[:9])
            for factor in (1, 1000)
        ]
        texts.append(f"{padding[0]} {passage} {padding[1]}")
    with without_broadcasts(spark):
        docs = documents(spark, enumerate(texts))
        benchmark_df = benchmark(spark, enumerate(items))
        actual = to_sorted_tuples(
            find_shared_passages(docs, benchmark_df).drop("text_key")
        )
    assert actual == brute_force_overlaps(texts, items)
    assert 30 < len(actual) < 110


def test_tolerates_any_two_substitutions_but_not_three(spark):
    item = random_text(1, 13)
    positives = [
        replace_words(item, positions).upper() + "!"
        for positions in combinations(range(13), 2)
    ]
    negatives = [
        replace_words(item, positions) for positions in combinations(range(13), 3)
    ]
    docs = documents(spark, enumerate(positives + negatives))
    flags = to_sorted_tuples(
        flag_contaminated(docs, benchmark(spark, [(1, item)])), "doc_id", "contaminated"
    )
    assert [flag for _, flag in flags] == [True] * len(positives) + [False] * len(
        negatives
    )


def test_short_items_match_only_within_substitution_limit(spark):
    items = {length: random_text(length, length) for length in MIN_MATCHES_BY_LENGTH}
    texts, expected = [], []
    for length, item in items.items():
        for n_substitutions in range(length - MIN_MATCHES_BY_LENGTH[length] + 2):
            for positions in combinations(range(length), n_substitutions):
                if length - n_substitutions >= MIN_MATCHES_BY_LENGTH[length]:
                    expected.append((len(texts), length, length - n_substitutions))
                padding = random_text(99, 15 * (len(texts) % 2))
                texts.append(f"{padding} {replace_words(item, positions)} {padding}")
    overlaps_df = find_shared_passages(
        documents(spark, enumerate(texts)), benchmark(spark, items.items())
    )
    assert (
        to_sorted_tuples(overlaps_df, "doc_id", "item_id", "shared_words") == expected
    )


def test_reports_items_below_minimum_length(spark, caplog):
    benchmark_df = benchmark(
        spark,
        [
            (1, None),
            (2, random_text(2, 1)),
            (3, random_text(3, 3)),
            (4, random_text(4, 4)),
        ],
    )
    docs = documents(spark, [(doc_id, random_text(doc_id, 20)) for doc_id in (2, 3, 4)])
    assert to_sorted_tuples(find_shared_passages(docs, benchmark_df), "doc_id") == [
        (4,)
    ]
    assert "3 benchmark items have fewer than 4 words" in caplog.text
    assert to_sorted_tuples(find_skipped_items(benchmark_df)) == [
        (1, 0),
        (2, 1),
        (3, 3),
    ]
    assert to_sorted_tuples(
        find_shared_passages(docs, benchmark_df, OverlapConfig(shortest=1)), "doc_id"
    ) == [(2,), (3,), (4,)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask avoids"):
        OverlapConfig(masks=("#######",))


def test_flags_exact_matches_in_generated_documents(spark, sample_dir):
    texts = to_sorted_tuples(
        queries.table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    items = to_sorted_tuples(queries.table(spark, sample_dir, "benchmark"), "text")
    expected = [
        (doc_id,) for doc_id, text in texts if any(item in text for (item,) in items)
    ]
    contaminated_df = queries.benchmark_contamination(spark, sample_dir).where(
        "contaminated"
    )
    assert to_sorted_tuples(contaminated_df, "doc_id") == expected != []


def test_handles_edge_case_rows_and_tied_items(spark):
    item = random_text(1, 20)
    benchmark_df = benchmark(
        spark, [(8, item), (7, item), (7, item), (1, None), (2, ""), (None, "word")]
    )
    contaminated_rows = [
        (1, f"{random_text(2, 130_000)} {item}"),
        (2, item),
        (2, item),
        (None, item),
    ]
    docs = documents(spark, contaminated_rows + EDGE_CASE_ROWS)
    contaminated_df = flag_contaminated(docs, benchmark_df).where(
        "contaminated AND doc_id IS NOT NULL"
    )
    assert to_sorted_tuples(contaminated_df, "doc_id", "item_id", "first_word") == [
        (1, 7, 130_000),
        *[(2, 7, 0)] * 2,
    ]
    filtered_df = drop_contaminated(docs, benchmark_df)
    assert filtered_df.columns == docs.columns
    assert Counter(to_sorted_tuples(filtered_df, "doc_id", "text")) == Counter(
        EDGE_CASE_ROWS
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, random_text(1, 20))])
    benchmark_df = benchmark(spark, [(1, random_text(1, 20))])
    assert to_sorted_tuples(
        flag_contaminated(docs, benchmark_df.limit(0)), "contaminated"
    ) == [(False,)]
    assert to_sorted_tuples(flag_contaminated(docs.limit(0), benchmark_df)) == []
