"""Test vectorised tokenisation and word hashing against a pure Python reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from salescurve.llm.words import split_alphanumeric, shingles, split_on_whitespace

TEXTS = st.lists(
    st.none() | st.text("aAb1 \n\x0b\x00.,éÉ’ 文", max_size=60), max_size=6
)
DETERMINISTIC_SETTINGS = settings(derandomize=True, deadline=None, database=None)


def assert_one_to_one(hashes, expected: list[list]) -> None:
    assert hashes.sizes.tolist() == [len(row) for row in expected]
    tokens = [token for row in expected for token in row]
    assert (
        len(set(zip(tokens, hashes.values)))
        == len(set(tokens))
        == len(set(hashes.values))
    )


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_whitespace_tokens_and_shingles_match_reference(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    word_hashes = split_on_whitespace(pa.array(["cut off", *texts])[1:]).hashes()
    assert_one_to_one(word_hashes, expected)
    assert_one_to_one(
        shingles(word_hashes, [0, 2]), [list(zip(row, row[2:])) for row in expected]
    )
    assert word_hashes.distinct().sizes.tolist() == [len(set(row)) for row in expected]


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_split_alphanumeric_ignores_case_and_punctuation(texts):
    expected = [re.findall(r"\w+", (text or "").lower()) for text in texts]
    assert_one_to_one(
        split_alphanumeric(pa.array(texts, pa.string())).hashes(), expected
    )


def test_long_word_hashes_depend_on_every_character():
    words = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)] + [
        "a" * 40,
        "a" * 41,
    ]
    assert_one_to_one(
        split_on_whitespace(pa.array([" ".join(words * 2)])).hashes(), [words * 2]
    )


def test_invalid_utf8_is_decoded_as_replacement_character():
    # Synthetic text, deliberately corrupted for this test.
    texts = pa.array([b"one \xff\xe2 two", b"three\xe2"]).view(pa.string())
    assert split_alphanumeric(texts).hashes().sizes.tolist() == [3, 1]
