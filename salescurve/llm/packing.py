"""Pack documents into training sequences with best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import math
import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from salescurve.llm.tables import select_texts
from salescurve.llm.tasks import Columns, map_partitions
from salescurve.llm.token_ids import WordwiseEncoder, check_byte_level
from salescurve.llm.words import Ragged, pad, concat_ranges
from salescurve.sources.scratch import materialize

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]

# Slices encoded per call, about 16 MB. More text per call means a smaller share of unseen words.
_SLICES_PER_VOCABULARY = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    capacity: int = 2048,
    eos_token_id: int = 0,
    shard_pieces: int = 50_000,
    with_ids: bool = False,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    Each document is tokenized and terminated with `eos_token_id`, so null or empty text yields one
    token. Only documents longer than a sequence are split: the first piece holds the remainder and
    the others are full length. The output columns are `doc_id`, `piece`, `start` (within the
    document), `length`, `ids_crc32` (over the ids as little-endian 32-bit integers), `sequence_id`,
    `offset` (within the sequence) and, if `with_ids` is set, `ids`. Every row of `docs` is packed,
    including rows with duplicate or null ids.

    Pieces are hash-partitioned into shards of about `shard_pieces`, which are packed in parallel.
    All shards have the same length distribution, so sharding costs about one extra sequence per
    shard. Ties in length are broken by document id and piece number.
    """
    pieces = _tokenize_into_pieces(
        select_texts(docs), Path(tokenizer_path), capacity, eos_token_id, with_ids
    )
    pieces = materialize(pieces.withColumn("key", monotonically_increasing_id()))
    num_shards = max(1, math.ceil(pieces.count() / shard_pieces))

    def pack_shard(group_key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in _PIECE_COLUMNS),
            ]
        )
        bin_ids, offsets = np.array(
            list(best_fit(table["length"].to_pylist(), capacity))
        ).T
        table = table.append_column(
            "sequence_id", pa.array(bin_ids * num_shards + group_key[0].as_py())
        )
        return table.append_column("offset", pa.array(offsets))

    sharded = pieces.drop("ids").withColumn(
        "shard", pmod(xxhash64("key"), lit(num_shards))
    )
    schema = (
        sharded.schema.toNullable().add("sequence_id", "long").add("offset", "long")
    )
    packed = sharded.groupBy("shard").applyInArrow(pack_shard, schema)
    if with_ids:
        packed = packed.join(pieces.select("key", "ids"), "key")
    return packed.drop("key", "shard")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces' `ids` per sequence, and list each piece's start in `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        flatten(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield each item's bin id and offset, using the fullest bin that fits or opening a new one."""
    open_bins, num_bins = OpenBins(capacity), 0
    for length in lengths:
        if best_bin := open_bins.take(length):
            bin_id, remaining = best_bin
        else:
            bin_id = num_bins
            remaining = capacity
            num_bins = num_bins + 1
        if remaining > length:
            open_bins.put(bin_id, remaining - length)
        yield bin_id, capacity - remaining


class OpenBins:
    """Bins indexed by remaining capacity in a segment tree, with O(log capacity) operations.

    Leaf `r` stores `r` if any bin has exactly that much capacity left. Each internal node stores
    the maximum of its subtree.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def put(self, bin_id: int, remaining: int) -> None:
        """Add a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._set(remaining, remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits `length`; return its id and remaining capacity, or None."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def _tokenize_into_pieces(
    texts: DataFrame,
    tokenizer_path: Path,
    capacity: int,
    eos_token_id: int,
    with_ids: bool,
) -> DataFrame:
    tokenizer_json = tokenizer_path.read_text("utf-8")
    check_byte_level(tokenizer_json)
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Disable tokenizer parallelism by default, since Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = WordwiseEncoder(tokenizer_broadcast.value)
        for batches in batched(slices, _SLICES_PER_VOCABULARY):
            for batch, token_ids in zip(
                batches, encoder.encode([batch["text"] for batch in batches])
            ):
                yield _split_token_ids(
                    batch["doc_id"], pad(token_ids, 0, 1, eos_token_id), capacity
                )

    ddl = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_partitions(
        texts, tokenize_partition, ddl + ", ids array<int>" * with_ids
    )


def _split_token_ids(doc_ids: pa.Array, token_ids: Ragged, capacity: int) -> Columns:
    piece_counts = (token_ids.sizes + capacity - 1) // capacity
    doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.where(
        piece_indices == 0, (token_ids.sizes[doc_indices] - 1) % capacity + 1, capacity
    )
    pieces = Ragged.of_sizes(token_ids.values, lengths)
    return {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices,
        "start": pieces.bounds[:-1] - token_ids.bounds[doc_indices],
        "length": lengths,
        "ids_crc32": [zlib.crc32(pieces[i]) for i in range(len(pieces))],
        "ids": pieces,
    }
