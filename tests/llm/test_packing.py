"""Tests for sequence packing against the reference tokenizer and a linear-scan best fit."""

import random
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salescurve.llm import queries
from salescurve.llm.packing import best_fit, pack_documents, assemble_sequences
from salescurve.llm.token_ids import WordwiseEncoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, needs_tokenizer, random_text
from tests.support import group_records, to_sorted_tuples

pytestmark = needs_tokenizer

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")
FRAGMENTS = [*"  \n\t\x1c\x85  　'’s7.é文🙂\x00", "the", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(queries.default_tokenizer_path()))


@pytest.fixture(scope="module")
def encoder(tokenizer) -> WordwiseEncoder:
    return WordwiseEncoder(tokenizer.to_str())


def expected_pieces(rows: list[tuple], tokenizer: Tokenizer, capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = sorted({0, *range(len(ids), 0, -capacity)})
        for piece_idx, (start, end) in enumerate(pairwise(boundaries)):
            pieces[
                doc_id, piece_idx, start, end - start, zlib.crc32(ids[start:end])
            ] += 1
    return pieces


def reference_remaining_capacities(lengths: list[int], capacity: int) -> list[int]:
    remaining = []
    for length in lengths:
        free_space = min(
            (free_space for free_space in remaining if free_space >= length),
            default=capacity,
        )
        if free_space < capacity:
            remaining.remove(free_space)
        remaining.append(free_space - length)
    return sorted(remaining)


def remaining_capacities(pieces, capacity: int) -> list[int]:
    remaining = []
    for rows in group_records(pieces, "sequence_id").values():
        offsets, lengths = zip(*sorted((row["offset"], row["length"]) for row in rows))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
        remaining.append(capacity - sum(lengths))
    return sorted(remaining)


@settings(derandomize=True, deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=2)
)
def test_wordwise_encoder_matches_tokenizer(tokenizer, encoder, texts):
    array = pa.array(texts)
    batches = encoder.encode([array[:1], array[1:]])
    actual = [ids[i].tolist() for ids in batches for i in range(len(ids))]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("capacity", [1, 64, 100])
def test_best_fit_matches_linear_scan(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=800)
    placements = [
        {"sequence_id": sequence_id, "offset": offset, "length": length}
        for (sequence_id, offset), length in zip(best_fit(lengths, capacity), lengths)
    ]
    assert remaining_capacities(placements, capacity) == reference_remaining_capacities(
        lengths, capacity
    )


def test_packing_matches_reference_on_generated_documents(spark, sample_dir, tokenizer):
    rows = to_sorted_tuples(
        queries.table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    pieces = queries.packed_pieces(spark, sample_dir)
    assert Counter(to_sorted_tuples(pieces, *PIECE_COLUMNS)) == expected_pieces(
        rows, tokenizer, 2048
    )
    lengths = [length for (length,) in to_sorted_tuples(pieces, "length")][::-1]
    assert remaining_capacities(pieces, 2048) == reference_remaining_capacities(
        lengths, 2048
    )


def test_packs_and_assembles_edge_case_rows_across_shards(spark, tokenizer):
    rows = EDGE_CASE_ROWS + [
        (n_words, " the" * n_words) for n_words in (254, 255, 256, 511)
    ]
    rows += [(1000 + seed, random_text(seed, seed % 90)) for seed in range(300)]
    path = queries.default_tokenizer_path()
    pieces = pack_documents(
        documents(spark, rows), path, 256, shard_pieces=400, with_ids=True
    )
    assert Counter(to_sorted_tuples(pieces, *PIECE_COLUMNS)) == expected_pieces(
        rows, tokenizer, 256
    )
    assert sum(remaining_capacities(pieces, 256)) < 10 * 256
    ids_by_sequence = dict(
        to_sorted_tuples(assemble_sequences(pieces), "sequence_id", "ids")
    )
    for sequence_id, offset, length, checksum in to_sorted_tuples(
        pieces, "sequence_id", "offset", "length", "ids_crc32"
    ):
        assert (
            zlib.crc32(
                np.array(ids_by_sequence[sequence_id][offset : offset + length], "<u4")
            )
            == checksum
        )


def test_empty_input_returns_no_pieces(spark):
    assert (
        to_sorted_tuples(
            pack_documents(documents(spark, []), queries.default_tokenizer_path())
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            documents(spark, []),
            queries.default_tokenizer_path().with_stem("word_bpe_49k"),
        )


def test_encoder_matches_tokenizer_on_common_characters(tokenizer, encoder):
    code_points = [
        *range(0x250),
        *range(0x400, 0x460),
        *range(0x2010, 0x2028),
        0x4E00,
        0x9FA5,
        0xFFFD,
    ]
    texts = [
        "a{0}b 1{0}2 !{0}? {0}{0}  {0}'s".format(chr(code_point))
        for code_point in code_points
    ]
    (ids,) = encoder.encode([pa.array(texts)])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[i].tolist() for i in range(len(texts))] == expected
