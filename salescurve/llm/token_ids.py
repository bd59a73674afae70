"""Batch byte-level BPE tokenization that encodes each distinct word only once."""

import json
import re
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from salescurve.llm.words import Ragged, replace_invalid_utf8

# Lookup table covering the UTF-8 lead bytes of all whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

_WORDS_PER_CALL = 256

# The pre-tokenization regex that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Latin, Cyrillic, punctuation and Han ranges whose categories are stable across Unicode versions.
_STABLE_UNICODE_RANGES = r"\x00-ɏЀ-џ‐-‧一-龥�"

# Vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
_UNPRINTABLE_BYTE_MAP = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 0x100))


def check_byte_level(tokenizer_json: str) -> None:
    """Raise unless the tokenizer is plain byte-level BPE, splitting at the space before each word."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_standard_split = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    modifies_text = any(
        config[step] for step in ("normalizer", "truncation", "padding")
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not has_standard_split
        or modifies_text
    ):
        raise ValueError(
            "the tokenizer must be plain byte-level BPE, and leave texts as they are"
        )


class WordwiseEncoder:
    """Produces the same token IDs as the tokenizer, several times faster on large inputs.

    The space before a word always starts a new token, so texts can be split there and the words
    encoded independently. If the vocabulary is compatible, the faster `tiktoken` encodes segments
    that contain only stable Unicode characters and no added tokens.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._added = []
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._added.append(token.content)
        self._by_rank = _build_tiktoken_encoding(json.loads(tokenizer_json)["model"])

    def encode(self, arrays: Sequence[pa.Array]) -> Iterator[Ragged]:
        """Yield the token IDs of each array, one row per text. Arrays must not contain nulls."""
        word_arrays, bounds = zip(
            *(_split_words(replace_invalid_utf8(texts)) for texts in arrays)
        )
        dict_encoded = (
            pa.chunked_array(word_arrays).dictionary_encode().combine_chunks()
        )
        ids = self._encode_words(dict_encoded.dictionary)
        index_arrays = np.split(
            dict_encoded.indices.to_numpy(),
            np.cumsum([len(words) for words in word_arrays]),
        )
        for word_indices, text_bounds in zip(index_arrays, bounds):
            ids_by_word = ids.take(word_indices)
            yield Ragged(ids_by_word.values, ids_by_word.bounds[text_bounds])

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode words in batches, then map tokens back to words by cumulative byte length."""
        data, offsets = _get_string_buffers(words)
        is_boundary = ~np.isin(offsets, _word_starts(data))
        is_boundary[::_WORDS_PER_CALL] = True
        segments = (
            str(data[start:end], "utf-8")
            for start, end in pairwise(offsets[is_boundary].tolist())
        )
        ids = np.fromiter(chain.from_iterable(map(self._encode_run, segments)), "<u4")
        return Ragged(
            ids, np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right")
        )

    def _encode_run(self, text: str) -> list[int]:
        needs_fallback = re.search(f"[^{_STABLE_UNICODE_RANGES}]", text) or any(
            token in text for token in self._added
        )
        if needs_fallback or self._by_rank is None:
            return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        return self._by_rank.encode_ordinary(text)


def _build_tiktoken_encoding(model: dict) -> tiktoken.Encoding | None:
    """Build a `tiktoken` encoding that uses token IDs as merge ranks.

    Returns None unless the vocabulary covers all bytes and merges, with IDs in merge order.
    """
    vocabulary = model["vocab"]
    merged_tokens = [
        "".join(merge).replace(" ", "") for merge in model.get("merges", ())
    ]
    byte_tokens = [token for token in vocabulary if len(token) == 1]
    if (
        len(byte_tokens) != 256
        or not merged_tokens
        or not vocabulary.keys() >= set(merged_tokens)
    ):
        return None
    if any(
        vocabulary[earlier] >= vocabulary[later]
        for earlier, later in pairwise(merged_tokens)
    ):
        return None
    ranks = {
        token.translate(_UNPRINTABLE_BYTE_MAP).encode("latin-1"): vocabulary[token]
        for token in byte_tokens + merged_tokens
    }
    return tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a zero-copy array of all words and the index of each text's first word."""
    data, offsets = _get_string_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[_word_starts(data)] = is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, offsets)


def _word_starts(data: np.ndarray) -> np.ndarray:
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    return space_offsets[~_IS_WHITESPACE_LEAD_BYTE[data[space_offsets + 1]]]


def _get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
