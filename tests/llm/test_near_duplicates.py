"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from salescurve.llm import near_duplicates, queries
from salescurve.llm.bucket_tiles import open_pairs
from salescurve.llm.components import find_connected_components
from salescurve.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from salescurve.llm.sketches import (
    SimilarityConfig,
    fold_bitmap,
    parity_bitmaps,
    similarity_sketches,
)
from salescurve.llm.tables import Workspace
from salescurve.llm.words import Ragged, splitmix64
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    replace_words,
    without_broadcasts,
)
from tests.support import to_sorted_tuples

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_components(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def make_borderline_rows() -> list[tuple]:
    """Generate clusters that straddle the similarity threshold, plus a long near-duplicate chain."""
    rng, texts = random.Random(1), []
    for cluster_id, (length, cluster_size) in enumerate(
        [(140, 150), (60, 25), (400, 25), (1100, 12)]
    ):
        edit_counts = [rng.randint(1, 1 + length // 60) for _ in range(cluster_size)]
        texts += [
            replace_words(
                random_text(cluster_id, length),
                rng.sample(range(length), n_edits),
                member_idx,
            )
            for member_idx, n_edits in enumerate(edit_counts)
        ]
    chain_words = random_text(9, 600).split()
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 400, 14)]
    texts += [texts[3]] * 20 + [
        texts[3].upper().replace(" ", "\n\t"),
        "a b",
        "A  B",
        "b a",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force_on_generated_documents(spark, sample_dir):
    rows = to_sorted_tuples(
        queries.table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert to_sorted_tuples(
        queries.duplicate_groups(spark, sample_dir)
    ) == brute_force_components(rows, 85)


def test_small_tiles_and_quotas_preserve_components(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_FIRST_QUOTA", 1)
    monkeypatch.setattr(near_duplicates, "_QUOTA_GROWTH", 4)
    rows = make_borderline_rows()
    with without_broadcasts(spark):
        groups = near_duplicate_groups(
            documents(spark, rows), SimilarityConfig(85), block_rows=8
        )
    assert to_sorted_tuples(groups, *COLUMNS) == brute_force_components(rows, 85)


def test_shared_boilerplate_does_not_cause_bucket_skew(spark, monkeypatch):
    boilerplate = random_text(0, 150)
    max_bucket_sizes = []
    rows = [
        (doc_id, f"{random_text(doc_id, 40)} {boilerplate}") for doc_id in range(1, 200)
    ]
    rows += [
        (1000 + doc_id, replace_words(text, [0, 20, 60][: 1 + doc_id % 3]))
        for doc_id, text in rows[::7]
    ]

    def open_pairs_spy(members, *args):
        max_bucket_sizes.append(
            max(to_sorted_tuples(members.groupBy("bucket").count(), "count"))[0]
        )
        return open_pairs(members, *args)

    monkeypatch.setattr(near_duplicates, "open_pairs", open_pairs_spy)
    groups = near_duplicate_groups(documents(spark, rows), block_rows=1)
    assert to_sorted_tuples(groups, *COLUMNS) == brute_force_components(rows, 80)
    assert max(max_bucket_sizes) <= 10


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    first = random_text(1, 104).split()
    second = random_text(2, 104).split()
    rows = (
        list(enumerate(map(" ".join, [first, first[:84], second, second[:83]])))
        + EDGE_CASE_ROWS
    )
    expected = brute_force_components([row for row in rows if row[0] is not None], 80)
    assert [row[2] for row in expected[1:5]] == [0, 0, 2, 3]
    assert (
        to_sorted_tuples(near_duplicate_groups(documents(spark, rows)), *COLUMNS)
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(1, 300)
    docs = documents(
        spark, [(3, text), (2, replace_words(text, [7])), (4, text), *EDGE_CASE_ROWS]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = Counter({(2, replace_words(text, [7])), *EDGE_CASE_ROWS})
    assert Counter(to_sorted_tuples(deduplicated_df, "doc_id", "text")) == expected


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_shuffled_path_graph_forms_single_component(spark):
    nodes = random.Random(2).sample(range(120), 120)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    with Workspace(spark, "path") as workspace:
        actual = to_sorted_tuples(
            find_connected_components(
                spark.createDataFrame(edges, "high long, low long"), workspace
            )
        )
    assert actual == [(node, 0) for node in range(1, 120)]


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    starts = np.arange(200)[:, None] * 10_000 + [0, size // 3]
    elements = (starts[:, :, None] + np.arange(size)).astype(np.uint64)
    sketches = similarity_sketches(
        Ragged.of_sizes(splitmix64(elements.ravel()), [size] * 400), 128
    )
    jaccard_estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert sketches.max() < np.iinfo(np.uint64).max
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert jaccard_estimates.std() < 1.15 * np.sqrt(0.25 / 128)


def test_bitmap_distance_is_lower_bound_on_symmetric_difference():
    elements = splitmix64(np.arange(3000, dtype=np.uint64))
    for subset_size in range(2000, 3000, 37):
        bitmaps = parity_bitmaps(
            Ragged.of_sizes(
                np.r_[elements, elements[:subset_size]], [3000, subset_size]
            )
        )
        hamming_distance = np.bitwise_count(
            fold_bitmap(bitmaps[0], len(bitmaps[1])) ^ bitmaps[1]
        ).sum()
        assert 0.7 * (3000 - subset_size) <= hamming_distance <= 3000 - subset_size
