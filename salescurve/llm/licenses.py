"""Licence detection using MinHash LSH to retrieve templates and containment to verify them.

Templates are grouped by length. For each group, a text is split into sliding windows with 50%
overlap, wide enough that any template-length span fits inside one. A window that contains a
template has a known minimum Jaccard similarity with it, and each group uses enough LSH bands to
retrieve such pairs with high probability.
"""

import math
from collections import OrderedDict, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort

from salescurve.llm.license_templates import standard_templates
from salescurve.llm.tables import select_texts
from salescurve.llm.tasks import Columns, BroadcastValue, map_texts, split_by_budget
from salescurve.llm.words import (
    Ragged,
    splitmix64,
    split_alphanumeric,
    concat_ranges,
    shingles,
)

# The index is broadcast to every executor, so cap the number and total length of templates.
_MOST_TEMPLATES = 10_000
_MOST_CHARACTERS = 20_000_000

_PREFILTER_BITS = np.uint64(22)
_WORKING_SET_SIZE = 1 << 19


@dataclass(frozen=True)
class ContainmentConfig:
    """Containment threshold and LSH settings for template matching.

    A template matches when at least `percent` percent of its distinct shingles occur in one window.
    `miss_rate` bounds the false negative probability for a match exactly at that threshold.
    """

    percent: int = 80
    shingle_words: int = 3
    band_rows: int = 2
    miss_rate: float = 1e-4

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum shingle overlap required to match templates of the given sizes."""
        return -(-sizes * self.percent // 100)

    def bands(self, sizes: np.ndarray, window_size: int) -> int:
        """Return the number of bands needed to meet `miss_rate` for these template and window sizes."""
        min_jaccard = (
            self.needed(sizes) / (window_size + sizes - self.needed(sizes))
        ).min()
        return math.ceil(math.log(self.miss_rate, 1 - min_jaccard**self.band_rows))


class LicenseMatch(NamedTuple):
    """A template match with its shared shingle count and inclusive, zero-based word offsets."""

    license: str
    containment: float
    shingles: int
    first_word: int
    last_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, the sorted `licenses` detected, and their `matches` in text order.

    `templates` holds (licence, template text) pairs and defaults to those of common licences.
    Among overlapping matches only the best is kept, ranked by highest containment, fewest gaps,
    most shingles and then licence name. This stops one notice from also matching similar licences.
    Null or empty texts have no matches. All rows are scanned, even those with null or duplicate ids.
    """
    resolved_templates = standard_templates() if templates is None else templates
    index = BroadcastValue(docs.sparkSession, TemplateIndex(resolved_templates, config))

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        return {"matches": index.value.scan(batch["text"])}

    match_schema = "license string, containment double, shingles long, first_word long, last_word long"
    scanned = map_texts(
        select_texts(docs),
        scan_batch,
        f"doc_id long, matches array<struct<{match_schema}>>",
    )
    licenses = array_sort(array_distinct("matches.license"))
    return scanned.select("doc_id", licenses.alias("licenses"), "matches")


class TemplateIndex:
    """MinHash LSH index of licence templates."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], config: ContainmentConfig
    ) -> None:
        texts = [text for _, text in templates]
        if (
            not 0 < len(texts) <= _MOST_TEMPLATES
            or sum(map(len, texts)) > _MOST_CHARACTERS
        ):
            raise ValueError(
                "there are no templates, or more than an executor should hold"
            )
        self._rule = config
        sequences = self._shingles(pa.array(texts))
        if not sequences.sizes.all():
            raise ValueError(
                f"every template needs at least {config.shingle_words} words"
            )
        strides = np.array(
            [1 << (size - 1).bit_length() for size in sequences.sizes.tolist()]
        )
        names = np.array([name for name, _ in templates])
        shingle_sets = sequences.distinct()
        self._groups = [
            _LengthGroup(stride, names[members], shingle_sets.take(members), config)
            for stride in np.unique(strides).tolist()
            for members in [np.flatnonzero(strides == stride)]
        ]
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[_prefilter_slots(shingle_sets.values)] = True

    def scan(self, texts: pa.Array) -> list[list[LicenseMatch]]:
        """Return the non-overlapping licence matches in each text."""
        sequences = self._shingles(texts)
        prefilter_hits = np.flatnonzero(self._sieve[_prefilter_slots(sequences.values)])
        matches_by_text = defaultdict(set)
        for group in self._groups:
            for text_idx, match in group.matches(sequences, prefilter_hits):
                matches_by_text[text_idx].add(match)
        return [
            select_non_overlapping_matches(matches_by_text.get(text_idx, ()))
            for text_idx in range(len(texts))
        ]

    def _shingles(self, texts: pa.Array) -> Ragged:
        return shingles(
            split_alphanumeric(texts).hashes(), range(self._rule.shingle_words)
        )


def select_non_overlapping_matches(
    matches: Iterable[LicenseMatch],
) -> list[LicenseMatch]:
    """Greedily select the best non-overlapping matches and return them in text order."""

    def ranking_key(match: LicenseMatch) -> tuple:
        gap_size = match.last_word - match.first_word - match.shingles
        return -match.containment, gap_size, -match.shingles, match

    selected, covered_positions = [], set()
    for match in sorted(matches, key=ranking_key):
        if covered_positions.isdisjoint(
            positions := range(match.first_word, match.last_word + 1)
        ):
            covered_positions.update(positions)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)


class _LengthGroup:
    """LSH index of the templates whose shingle count is in (`stride` / 2, `stride`]."""

    def __init__(
        self,
        stride: int,
        names: np.ndarray,
        shingle_sets: Ragged,
        config: ContainmentConfig,
    ) -> None:
        self._stride = stride
        self._names = names
        self._sets = shingle_sets
        self._rule = config
        self._needed = config.needed(shingle_sets.sizes)
        self._known = np.unique(shingle_sets.values)
        n_hashes = config.bands(shingle_sets.sizes, 2 * stride) * config.band_rows
        self._multipliers = splitmix64(
            np.arange(n_hashes, dtype=np.uint64)
        ) | np.uint64(1)
        keys = np.concatenate([keys for _, keys in self._band_keys(shingle_sets)])
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._templates = order // keys.shape[1]

    def matches(
        self, sequences: Ragged, prefilter_hits: np.ndarray
    ) -> Iterator[tuple[int, LicenseMatch]]:
        """Yield (text index, match) for each candidate that meets the containment threshold."""
        text_idx, starts = self._windows(sequences, prefilter_hits)
        sizes = np.minimum(2 * self._stride, sequences.bounds[text_idx + 1] - starts)
        windows = Ragged.of_sizes(sequences.values[concat_ranges(starts, sizes)], sizes)
        for window_idx, template_idx in self._retrieve(windows):
            template_shingles = self._sets[template_idx]
            positions = np.flatnonzero(
                _isin_sorted(windows[window_idx], template_shingles)
            )
            if len(positions) < self._needed[template_idx]:
                continue
            matched_shingles = windows[window_idx][positions].tolist()
            if (overlap := len(set(matched_shingles))) >= self._needed[template_idx]:
                positions += starts[window_idx] - sequences.bounds[text_idx[window_idx]]
                first, last = _find_min_covering_window(
                    positions.tolist(), matched_shingles
                )
                name = str(self._names[template_idx])
                last = last + self._rule.shingle_words - 1
                yield text_idx[window_idx], LicenseMatch(
                    name, overlap / len(template_shingles), overlap, first, last
                )

    def _windows(
        self, sequences: Ragged, prefilter_hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of each candidate window.

        A window is pruned if its shingle hits across all templates in the group fall below the
        smallest required overlap, since it cannot match any of them.
        """
        hits = prefilter_hits[
            _isin_sorted(sequences.values[prefilter_hits], self._known)
        ]
        offsets = (
            hits - sequences.bounds[sequences.bounds.searchsorted(hits, "right") - 1]
        )
        current_starts = hits - offsets % self._stride
        previous_starts = current_starts[offsets >= self._stride] - self._stride
        starts, counts = np.unique(
            np.append(current_starts, previous_starts), return_counts=True
        )
        starts = starts[counts >= self._needed.min()]
        return sequences.bounds.searchsorted(starts, "right") - 1, starts

    def _retrieve(self, windows: Ragged) -> Iterator[tuple[int, int]]:
        """Yield (window index, template index) pairs that collide in at least one band."""
        for batch_start, keys in self._band_keys(windows):
            hits = np.flatnonzero(_isin_sorted(keys.ravel(), self._keys))
            low, high = (
                self._keys.searchsorted(keys.flat[hits], side)
                for side in ("left", "right")
            )
            window_idx = np.repeat(batch_start + hits // keys.shape[1], high - low)
            pairs = np.unique(
                window_idx * len(self._sets)
                + self._templates[concat_ranges(low, high - low)]
            )
            yield from (divmod(pair, len(self._sets)) for pair in pairs.tolist())

    def _band_keys(self, shingle_sets: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (start index, band keys) for each batch, with one row of keys per shingle set."""
        for batch_slice in split_by_budget(
            shingle_sets.sizes * len(self._multipliers), _WORKING_SET_SIZE
        ):
            batch = shingle_sets.take(np.arange(batch_slice.start, batch_slice.stop))
            hashes = self._multipliers[:, None] * batch.values
            signatures = np.minimum.reduceat(hashes, batch.bounds[:-1], axis=1).T
            yield batch_slice.start, sum(
                np.split(splitmix64(signatures), self._rule.band_rows, axis=1)
            )


def _find_min_covering_window(
    positions: list[int], values: list[int]
) -> tuple[int, int]:
    """Return the first and last position of the shortest window containing every distinct value."""
    n_distinct = len(set(values))
    last_seen = OrderedDict()
    windows = []
    for position, value in zip(positions, values):
        last_seen[value] = position
        last_seen.move_to_end(value)
        if len(last_seen) == n_distinct:
            windows.append((next(iter(last_seen.values())), position))
    return min(windows, key=lambda window: window[1] - window[0])


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (np.uint64(64) - _PREFILTER_BITS)).view(np.int64)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values
