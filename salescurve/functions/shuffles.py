"""Seeded permutations of rows 0 to n - 1 that each task can compute for just its own rows.

The full permutation need not be materialized: a Feistel network with cycle walking (Black and
Rogaway, 2002) computes each position independently from the seed and the row count.
"""

import math
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

_FEISTEL_STEPS = 8

# Many requests have the same small row count, so permutations of up to this many rows are cached.
# A full cache uses about 30 MB with 49 seeds.
_KEPT_ROWS = 768


def shuffled_positions(
    ordinals: np.ndarray, rows: int, seeds: Sequence[int]
) -> np.ndarray:
    """Return the zero-based shuffled position of each row ordinal, with one column per seed."""
    if rows <= _KEPT_ROWS:
        return _build_permutation_table(int(rows), tuple(seeds))[ordinals].astype(
            np.int64
        )
    return _feistel(ordinals, rows, seeds, backwards=False)


def first_shuffled_ordinals(rows: int, seeds: np.ndarray) -> np.ndarray:
    """Return the ordinal of the row shuffled to position 0 for each seed."""
    unique_seeds, inverse_indices = np.unique(seeds, return_inverse=True)
    return _feistel(np.zeros(1), rows, unique_seeds, backwards=True)[0, inverse_indices]


@lru_cache(_KEPT_ROWS)
def _build_permutation_table(rows: int, seeds: tuple[int, ...]) -> np.ndarray:
    return _feistel(np.arange(rows), rows, seeds, backwards=False).astype(np.int16)


def _feistel(
    values: np.ndarray, rows: int, seeds: Sequence[int], backwards: bool
) -> np.ndarray:
    """Permute `values` over a square domain, cycle walking until all are less than `rows`."""
    # With an odd modulus, the network could only generate even permutations.
    modulus = math.isqrt(rows - 1) // 2 * 2 + 2
    # NumPy keeps a bit generator's raw stream stable, so results are reproducible across releases.
    random_bits = [
        np.random.PCG64([seed, rows]).random_raw((_FEISTEL_STEPS, modulus))
        for seed in seeds
    ]
    round_tables = (np.hstack(random_bits) % np.uint64(modulus)).astype(np.int64)
    positions = np.repeat(values.astype(np.int64), len(seeds))
    pending = np.arange(len(positions))
    while len(pending):
        (left, right), seed_offsets = (
            np.divmod(positions[pending], modulus),
            pending % len(seeds) * modulus,
        )
        for round_table in round_tables[::-1] if backwards else round_tables:
            if backwards:
                left, right = (right - round_table[seed_offsets + left]) % modulus, left
            else:
                left, right = right, left + round_table[seed_offsets + right]
                right -= modulus * (right >= modulus)
        positions[pending] = left * modulus + right
        pending = pending[positions[pending] >= rows]
    return positions.reshape(-1, len(seeds))
