"""Vectorized word hashing over the raw bytes of a batch of texts.

Words and shingles are compared by 64-bit hashes. For two texts of 100,000 words each, the
probability of a shingle hash collision is less than one in a billion.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE_BYTE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

_BYTES = [bytes([value]) for value in range(256)]
_WHITESPACE_TO_SPACE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
_PUNCTUATION_TO_SPACE = b"".join(
    b" " if b.isascii() and not b.isalnum() else b for b in _BYTES
)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(
        cls, values: np.ndarray, sizes: Sequence[int] | np.ndarray
    ) -> "Ragged":
        """Split `values` into consecutive rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.bounds[row_indices]
        sizes = self.bounds[row_indices + 1] - starts
        return Ragged.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce `values`, which must align with `self.values`, by row. Empty rows yield 0."""
        is_nonempty = self.sizes > 0
        reduced = ufunc.reduceat(values, self.bounds[:-1][is_nonempty])
        result = np.zeros(len(self), reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's sorted distinct values and their counts within that row."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.bounds] = True
        return Ragged(values, self.bounds).where(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def distinct(self) -> "Ragged":
        """Return each row's values, sorted and deduplicated."""
        return self.tally()[0]


@dataclass(frozen=True)
class Spans:
    """Separator-delimited byte spans of `data`, with the index of each text's first span."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between(cls, texts: Ragged, separator: int) -> "Spans":
        """Split texts on `separator`. Each text must end with the separator."""
        edges = np.flatnonzero(np.diff(texts.values != separator, prepend=False))
        starts, ends = edges[::2].copy(), edges[1::2]
        return cls(
            texts.values, starts, ends - starts, np.searchsorted(starts, texts.bounds)
        )

    def hashes(self, prefix_bytes: int | None = None) -> Ragged:
        """Hash each span, or only its first `prefix_bytes` bytes, returning one row per text."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        hashes = splitmix64(
            uint64_windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.astype(np.uint64) * _GOLDEN_RATIO

        long_spans = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, n_blocks)
        offsets = 8 * concat_ranges(np.ones_like(n_blocks), n_blocks)
        tail_blocks = uint64_windows[self.starts[span_indices] + offsets]
        tail_blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
        np.add.at(
            hashes,
            span_indices,
            splitmix64(splitmix64(tail_blocks) + offsets.astype(np.uint64)),
        )
        return Ragged(hashes, self.bounds)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN_RATIO
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def text_bytes(texts: pa.Array, translation: bytes | None = None) -> Ragged:
    """Return each text's UTF-8 bytes plus a trailing newline, mapped through `translation`."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    sizes = pc.binary_length(terminated).to_numpy()
    data = bytearray(memoryview(terminated.buffers()[2])[: sizes.sum()]).translate(
        translation
    )
    return Ragged.of_sizes(np.frombuffer(data, np.uint8), sizes)


def split_on_whitespace(texts: pa.Array) -> Spans:
    """Split on ASCII whitespace, keeping punctuation and lowercasing ASCII letters."""
    return Spans.between(text_bytes(texts, _WHITESPACE_TO_SPACE), _SPACE_BYTE)


def split_alphanumeric(texts: pa.Array) -> Spans:
    """Split into lowercase alphanumeric spans, so that matching ignores punctuation and case."""
    lowercased = text_bytes(
        pc.utf8_lower(replace_invalid_utf8(texts)), _PUNCTUATION_TO_SPACE
    )
    data = lowercased.values
    # The non-ASCII separators are U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F.
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero((data | 1) == 0xE3)
    three_byte = three_byte[data[three_byte + 1] == 0x80]
    data[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = _SPACE_BYTE
    return Spans.between(lowercased, _SPACE_BYTE)


def replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark allows in strings, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in raw], pa.string())
    return texts


def shingles(words: Ragged, offsets: Sequence[int]) -> Ragged:
    """Hash the words at `offsets` from each position, dropping shingles that cross a text boundary."""
    max_offset = max(offsets)
    padded = np.concatenate([words.values, np.zeros(max_offset, np.uint64)])
    hashes = np.full(
        len(words.values), sum(1 << offset for offset in offsets), np.uint64
    )
    for offset in offsets:
        hashes *= _GOLDEN_RATIO
        hashes += padded[offset : offset + len(hashes)]
    n_incomplete = np.minimum(words.sizes, max_offset)
    valid_hashes = np.delete(
        hashes, concat_ranges(words.bounds[1:] - n_incomplete, n_incomplete)
    )
    return Ragged.of_sizes(splitmix64(valid_hashes), words.sizes - n_incomplete)


def pad(rows: Ragged, before: int, after: int | np.ndarray, filler: int = 0) -> Ragged:
    """Pad each row with `before` leading and `after` trailing copies of `filler`."""
    sizes = rows.sizes + before + after
    values = np.full((sizes.sum(), *rows.values.shape[1:]), filler, rows.values.dtype)
    padded = Ragged.of_sizes(values, sizes)
    values[concat_ranges(padded.bounds[:-1] + before, rows.sizes)] = rows.values
    return padded
