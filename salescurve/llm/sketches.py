"""Shingle sets, plus sketches and bitmaps for finding similar sets without reading them in full.

The similarity sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017).
The parity bitmap follows Sandes, Teodoro and Melo, "Bitmap Filter" (2017).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from salescurve.llm.words import Ragged, splitmix64, pad, shingles, split_on_whitespace

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = np.uint64(40)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have at least `percent`% Jaccard similarity.

    Sketches are split into enough LSH bands of `band_rows` coordinates that a pair exactly at the
    threshold shares no band with probability `miss_rate`. More similar pairs are missed far less
    often.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to stay within `miss_rate`."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    def holds(self, size_sum: np.ndarray, symmetric_diff: np.ndarray) -> np.ndarray:
        """Check if two sets meet the threshold, given their total size and symmetric difference."""
        return (100 + self.percent) * symmetric_diff <= (100 - self.percent) * size_sum


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's sorted, distinct shingles, padding short texts to one full shingle."""
    words = split_on_whitespace(texts).hashes()
    pad_lengths = np.where(
        words.sizes > 0, np.maximum(shingle_words - words.sizes, 0), 0
    )
    return shingles(pad(words, 0, pad_lengths), range(shingle_words)).distinct()


def similarity_sketches(sets: Ragged, width: int) -> np.ndarray:
    """Compute a similarity sketch of `width` coordinates for each set.

    Two sets match on a coordinate with probability equal to their Jaccard similarity.

    In each of the first `width` rounds, every element is hashed to a bin with a value larger than
    those of earlier rounds, and each bin keeps its minimum. Each of the next `width` rounds assigns
    all elements to one bin, so no bin stays empty. A set stops early once its bins are filled, as
    later rounds cannot change them. A set of n elements costs O(n + width log width).
    """
    sketches = np.full((len(sets), width), _EMPTY_BIN)
    pending = np.flatnonzero(sets.sizes)
    next_round = 0
    while len(pending):
        rounds = np.arange(
            next_round,
            min(next_round + 1 + next_round // 2, 2 * width),
            dtype=np.uint64,
        )[:, None]
        elements = sets.take(pending)
        hashes = splitmix64(elements.values + splitmix64(rounds))
        bins = (hashes >> _VALUE_BITS) * np.uint64(width) >> (
            np.uint64(64) - _VALUE_BITS
        )
        bins = np.where(rounds < width, bins, rounds - np.uint64(width)).view(np.int64)
        values = rounds << _VALUE_BITS | hashes & (
            np.uint64(1) << _VALUE_BITS
        ) - np.uint64(1)
        flat_indices = np.repeat(pending * width, elements.sizes) + bins
        np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), values.ravel())
        pending = pending[(sketches[pending] == _EMPTY_BIN).any(axis=1)]
        next_round = next_round + len(rounds)
    return sketches


def band_keys(sets: Ragged, similarity: SimilarityConfig) -> np.ndarray:
    """Return one LSH key per set and band; equal coordinates hash differently in each band."""
    sketches = similarity_sketches(sets, similarity.bands * similarity.band_rows)
    keys = splitmix64(np.arange(similarity.bands, dtype=np.uint64))
    for coordinates in np.split(sketches, similarity.band_rows, axis=1):
        keys = splitmix64(keys + coordinates)
    return keys


def parity_word_count(set_size: int) -> int:
    """Return the bitmap length in 64-bit words: a power of two with at least 2 bits per element."""
    return max(8, 1 << (set_size // 32).bit_length())


def parity_bitmaps(sets: Ragged) -> Ragged:
    """Build a parity bitmap for each set by flipping one bit per element.

    Shared elements cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of their sets' symmetric difference.
    """
    lengths = np.array(
        [parity_word_count(size) for size in sets.sizes.tolist()], np.int64
    )
    bitmaps = Ragged.of_sizes(np.zeros(lengths.sum(), np.uint64), lengths)
    set_indices = sets.owners
    word_indices = (sets.values >> np.uint64(6)).view(np.int64) & (
        lengths[set_indices] - 1
    )
    bit_masks = np.uint64(1) << (sets.values & np.uint64(63))
    np.bitwise_xor.at(
        bitmaps.values, bitmaps.bounds[set_indices] + word_indices, bit_masks
    )
    return bitmaps


def fold_bitmap(bitmap: np.ndarray, num_words: int) -> np.ndarray:
    """XOR-fold a parity bitmap into the same set's shorter bitmap of `num_words` words."""
    return np.bitwise_xor.reduce(bitmap.view(np.uint64).reshape(-1, num_words))
