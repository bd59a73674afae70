"""Detect passages that documents share with a benchmark, allowing for word substitutions.

A spaced seed is a mask such as `##.#` that hashes the words under each `#` and ignores the others.
Documents and benchmark items are hashed at every word position and joined on the hash. Each hit is
then verified by comparing the surrounding words.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    getbit,
    least,
    lit,
    min_by,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)

from salescurve.llm.tables import (
    broadcast_if_small,
    filter_by_document_keys,
    text_key,
    select_texts,
    text_or_empty,
)
from salescurve.llm.tasks import Columns, BroadcastValue, map_partitions, map_texts
from salescurve.llm.words import Ragged, pad, split_alphanumeric, shingles
from salescurve.sources.scratch import materialize

# The Bloom filter of benchmark seeds is broadcast, so it is capped at this many 64-bit words.
_MAX_BLOOM_FILTER_WORDS = 1 << 22

# Candidate masks for short items. Those that hash more words go first, giving fewer spurious hits.
_SHORT_MASKS = sorted(
    {"".join(("#", *symbols)).rstrip(".") for symbols in product("#.", repeat=7)},
    key=lambda mask: (-mask.count("#"), len(mask), mask),
)


def _mask_positions(mask: str) -> list[int]:
    """Return the word positions that a mask hashes."""
    return [idx for idx, symbol in enumerate(mask) if symbol == "#"]


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: `words` aligned words, of which at most `substitutions` differ.

    At least one mask must fit around every possible placement of the substitutions, so that no
    overlap is missed. The first mask must have no gaps.

    A benchmark item with fewer than `words` words is compared as a whole, using a mask chosen for
    its length. If it is at least as long as the first mask, the allowed substitutions are scaled to
    its length and rounded; otherwise it must match exactly. Items with fewer than `shortest` words
    cause false positives, so they are skipped and reported; `shortest=1` searches even single words.
    """

    words: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###.#..###", "##..###.#.#")
    shortest: int = 4

    def __post_init__(self) -> None:
        if "." in self.masks[0] or any(mask != mask.strip(".") for mask in self.masks):
            raise ValueError(
                "masks must begin and end with #, and the first must have no gaps"
            )
        if not max(map(len, self.masks)) <= self.words <= 31:
            raise ValueError(
                "an overlap must be as long as every mask, and at most 31 words"
            )
        if not 1 <= self.shortest <= self.words:
            raise ValueError("shortest must lie between 1 and the words of an overlap")
        if (substituted := self._unavoided(self.masks, self.words)) is not None:
            raise ValueError(f"no mask avoids substitutions at words {substituted}")

    @property
    def lead(self) -> int:
        """The maximum number of words by which an overlap can start before its seed."""
        return self.words - min(map(len, self.masks))

    def needed(self, length: int) -> int:
        """Return the number of matches required among `length` aligned words (at most `words`)."""
        if length < len(self.masks[0]):
            return length
        return length - round(self.substitutions * length / self.words)

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return masks that detect every overlap with an item of `length` words."""
        if length >= self.words:
            return self.masks
        return (
            next(
                mask for mask in _SHORT_MASKS if self._unavoided([mask], length) is None
            ),
        )

    def _unavoided(self, masks: Sequence[str], length: int) -> tuple[int, ...] | None:
        """Return allowed substitution positions in `length` words that no mask avoids, or None."""
        placements = [
            {start + offset for offset in _mask_positions(mask)}
            for mask in masks
            for start in range(min(length - len(mask), self.lead) + 1)
        ]
        for substituted in combinations(range(length), length - self.needed(length)):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                return substituted
        return None


def find_skipped_items(
    benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `item_id` and `n_words` for the benchmark items that are too short to search."""
    return _count_item_words(benchmark).where(col("n_words") < config.shortest)


def find_shared_passages(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per overlapping pair of document and `benchmark` item (`item_id`, `text`).

    `shared_words` counts the document's words that match the item within overlaps, from
    `first_word` to `last_word` (zero-based). Case and punctuation are ignored. If several items
    contain an identical passage, it is attributed to the smallest `item_id`. Null and empty texts
    never match, and duplicate rows produce one result. If any items are skipped (see
    `find_skipped_items`), a warning with their count is logged.
    """
    capped_length = least("n_words", lit(config.words))
    lengths_by_mask, n_skipped = defaultdict(list), 0
    for n_words, n_items in (
        _count_item_words(benchmark).groupBy(capped_length).count().collect()
    ):
        if n_words < config.shortest:
            n_skipped += n_items
            continue
        for mask in config.masks_for(n_words):
            lengths_by_mask[mask].append(n_words)
    if n_skipped:
        message = "%d benchmark items have fewer than %d words and are not searched"
        logging.getLogger(__name__).warning(message, n_skipped, config.shortest)

    min_matches = lit([config.needed(n_words) for n_words in range(config.words + 1)])[
        capped_length
    ]
    item_seeds = materialize(
        _extract_seeds(
            _select_benchmark_items(benchmark), "item_id long", config, lengths_by_mask
        )
        .groupBy(
            "seed", col("context").alias("item_context"), min_matches.alias("needed")
        )
        .agg(F.min("item_id").alias("item_id"))
    )
    texts = select_texts(docs, text_key())
    doc_seeds = _extract_seeds(
        texts, "doc_id long, text_key long", config, lengths_by_mask, among=item_seeds
    )
    hits = doc_seeds.join(broadcast_if_small(item_seeds), "seed").withColumn(
        "equal", _word_match_bitmask(config)
    )
    hits = hits.withColumn("shared", _overlap_bitmask(config))
    offsets = sequence(lit(0), lit(config.lead + config.words - 1))
    matched_offset = explode(F.filter(offsets, lambda idx: getbit("shared", idx) == 1))
    word_position = col("position") - config.lead + col("offset")
    return (
        hits.withColumn("offset", matched_offset)
        .groupBy("doc_id", "text_key", "item_id")
        .agg(
            count_distinct(word_position).alias("shared_words"),
            F.min(word_position).alias("first_word"),
            F.max(word_position).alias("last_word"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `contaminated`, `n_items` matched and the largest shared passage per row of `docs`.

    Ties between passages are broken by the smallest `item_id`. Rows with the same id, including
    a null id, are evaluated together.
    """
    passage = struct("item_id", "shared_words", "first_word", "last_word")
    matches = (
        find_shared_passages(docs, benchmark, config)
        .groupBy(col("doc_id").alias("found_id"))
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            min_by(passage, struct(-col("shared_words"), passage)).alias("largest"),
        )
    )
    doc_ids = select_texts(docs).select("doc_id")
    return doc_ids.join(
        matches, col("doc_id").eqNullSafe(col("found_id")), "left"
    ).select(
        "doc_id",
        col("largest").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("largest.shared_words", lit(0)).alias("shared_words"),
        "largest.item_id",
        "largest.first_word",
        "largest.last_word",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows of `docs` that overlap a benchmark item, evaluating each on its own text."""
    return filter_by_document_keys(
        docs, materialize(find_shared_passages(docs, benchmark, config)), "anti"
    )


def _select_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))


def _count_item_words(benchmark: DataFrame) -> DataFrame:
    def count_words(batch: pa.RecordBatch) -> Columns:
        return {"n_words": np.diff(split_alphanumeric(batch["text"]).bounds)}

    return map_texts(
        _select_benchmark_items(benchmark), count_words, "item_id long, n_words long"
    )


def _extract_seeds(
    texts: DataFrame,
    key_ddl: str,
    config: OverlapConfig,
    lengths_by_mask: Mapping[str, list[int]],
    among: DataFrame | None = None,
) -> DataFrame:
    """Extract each `seed` of each text with its `position` and the 32-bit hashes of its `context`.

    `lengths_by_mask` maps each mask to the item lengths it applies to, capped at the overlap
    length. Without `among`, the texts are benchmark items, and each is hashed only with the masks
    for its length.

    With `among`, a Bloom filter drops most seeds absent from that table before they leave the task.
    Seeds present in the table are always emitted.
    """
    bloom_filter = (
        None
        if among is None
        else BroadcastValue(texts.sparkSession, _build_bloom_filter(among))
    )
    key_columns = [name for name in texts.columns if name != "text"]

    def extract_partition_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = split_alphanumeric(batch["text"]).hashes()
            # Hashes are odd and each side pads with a different even value, so padding never matches.
            hashes32 = Ragged(words.values.astype(np.int32) | 1, words.bounds)
            padded = pad(
                hashes32, config.lead, config.words, filler=2 if bloom_filter else 0
            )
            for mask, lengths in lengths_by_mask.items():
                seeds = shingles(words, _mask_positions(mask))
                if bloom_filter:
                    is_selected = _might_contain(bloom_filter.value, seeds.values)
                else:
                    is_selected = np.isin(
                        np.minimum(words.sizes, config.words), lengths
                    )[seeds.owners]
                seed_indices = np.flatnonzero(is_selected)
                text_indices = np.searchsorted(seeds.bounds, seed_indices, "right") - 1
                positions = seed_indices - seeds.bounds[text_indices]
                contexts = np.lib.stride_tricks.sliding_window_view(
                    padded.values, config.lead + config.words
                )
                yield {name: batch[name].take(text_indices) for name in key_columns} | {
                    "seed": seeds.values[seed_indices],
                    "position": positions,
                    "n_words": words.sizes[text_indices],
                    "context": contexts[padded.bounds[text_indices] + positions],
                }

    ddl = f"{key_ddl}, seed long, position long, n_words long, context array<int>"
    return map_partitions(texts, extract_partition_seeds, ddl)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets three bits of one 64-bit word.

    The word index and bit positions are taken directly from the seed's bits.
    """
    n_words = min(1 << (2 * seeds.count()).bit_length(), _MAX_BLOOM_FILTER_WORDS)
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
    )
    word_index = shiftright("seed", 18).bitwiseAND(n_words - 1).alias("word")
    nonzero_words = (
        seeds.groupBy(word_index).agg(bit_or(expr(bits_expr)).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    seeds = seeds.view(np.int64)
    word = bloom_filter[(seeds >> 18) & (len(bloom_filter) - 1)]
    return (
        reduce(
            np.bitwise_and, (word >> ((seeds >> shift) & 63) for shift in (0, 6, 12))
        )
        & 1
        == 1
    )


def _word_match_bitmask(config: OverlapConfig) -> Column:
    """Return a bitmask of the positions around a hit where the document and item words match."""
    doc_context = col("context")
    item_context = col("item_context")
    positions = range(config.lead + config.words)
    bits = (
        shiftleft((doc_context[idx] == item_context[idx]).cast("long"), idx)
        for idx in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _overlap_bitmask(config: OverlapConfig) -> Column:
    """Return the bits of `equal` that fall in a window with at least `needed` matching words."""
    window_mask = (1 << config.words) - 1
    overlap_bits = lit(0).cast("long")
    for start in range(config.lead + 1):
        matches = col("equal").bitwiseAND(window_mask << start)
        overlap_bits = overlap_bits.bitwiseOR(
            when(bit_count(matches) >= col("needed"), matches).otherwise(0)
        )
    return overlap_bits
