"""Exact corpus-wide n-gram counts, returned to the document batches that request them.

Each batch sends its distinct n-grams once, with their local counts, to the shards they hash to. A
shard sums the counts across batches and responds to each batch with the totals. This avoids skew,
since even a very frequent n-gram costs its shard only one entry per batch, and the count table
never has to fit on one machine. Entries are shuffled as compressed arrays, at a few bytes each.

With very many shards, those arrays would shrink to single entries, so each requester sends to at
most `FAN_OUT` destinations. Beyond that, relays combine the requests of many batches and forward
them using the same protocol.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from salescurve.llm.tables import Workspace
from salescurve.llm.tasks import Columns
from salescurve.llm.words import Ragged, splitmix64, pad

# Token ids start at 1 so that n-grams of different lengths get different keys.
START, END, UNKNOWN, FIRST_WORD = range(1, 5)

FAN_OUT = 2048

REQUEST_SCHEMA = "asker long, shard long, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker long, shard long, totals binary"


def pack(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with Zstandard."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").reshape(-1, 1).view(np.uint8).T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: pa.Scalar) -> np.ndarray:
    """Decode the output of `pack` into a flat integer array."""
    data = packed.as_py()
    width = data[0]
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8)
    return planes.reshape(width, -1).T.ravel().view(f"<u{width}").astype(np.int64)


def ngram_keys(tokens: Ragged, order: int, vocab_size: int) -> np.ndarray:
    """Return the key of the n-gram ending at each token, for every length up to `order`.

    A key encodes the n-gram's token ids as digits in base `vocab_size`. If that would exceed 63
    bits (trigrams over two million words, bigrams over three billion), a 63-bit hash is used.
    """
    padded = pad(tokens, order - 1, 0, START)
    positions = np.arange(len(tokens.values)) + (order - 1) * (tokens.owners + 1)
    keys = np.stack([padded.values[positions - lag] for lag in range(order)])
    for lag in range(1, order):
        if vocab_size ** (lag + 1) <= 2**63:
            keys[lag] = keys[lag] * vocab_size**lag + keys[lag - 1]
        else:
            suffix_keys, first_ids = keys[lag - 1 : lag + 1].view(np.uint64)
            keys[lag] = splitmix64(splitmix64(suffix_keys) + first_ids) >> np.uint64(1)
    return keys


@dataclass(frozen=True)
class Exchange:
    """One level of the count exchange, whose requests end up partitioned over `shards` shards."""

    shards: int
    fan_out: int = FAN_OUT

    def requests(
        self, requester_id: int, keys: np.ndarray, counts: np.ndarray, within: int = 0
    ) -> Columns:
        """Build `REQUEST_SCHEMA` rows from `keys`, which may repeat, each with a `counts` row."""
        sharded, inverse = self._by_shard(keys)
        counts, shard_ids = Ragged(
            _sum_counts_by_index(inverse, counts), sharded.bounds
        ), np.flatnonzero(sharded.sizes)
        return {
            "asker": np.full(len(shard_ids), requester_id),
            "shard": within * self.fan_out + shard_ids,
            "keys": [pack(np.diff(sharded[shard], prepend=0)) for shard in shard_ids],
            "counts": [pack(counts[shard]) for shard in shard_ids],
        }

    def totals(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return one row of counts per requested key, summed over all requesters."""
        sharded, inverse = self._by_shard(keys)
        totals = np.concatenate(
            [unpack(packed) for packed in responses.sort_by("shard")["totals"]]
        )
        return totals.reshape(len(sharded.values), -1)[inverse]

    def answers(self, requests_df: DataFrame, workspace: Workspace) -> DataFrame:
        """Return one response per request, with its `asker`, `shard` and packed `totals`."""

        def aggregate_shard(requests: pa.Table) -> pa.Table:
            keys, counts = _unpack_requests(requests)
            inverse, _ = pd.factorize(keys.values)
            return _build_responses(
                requests,
                Ragged(_sum_counts_by_index(inverse, counts)[inverse], keys.bounds),
            )

        if self.shards <= self.fan_out:
            return requests_df.groupBy("shard").applyInArrow(
                aggregate_shard, _RESPONSE_SCHEMA
            )
        parent = Exchange(math.ceil(self.shards / self.fan_out), self.fan_out)

        def forward_requests(group_key: tuple, requests: pa.Table) -> pa.Table:
            relay_id, shard = (scalar.as_py() for scalar in group_key)
            keys, counts = _unpack_requests(requests)
            return pa.table(
                parent.requests(relay_id, keys.values, counts, within=shard)
            )

        def forward_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            keys, _ = _unpack_requests(requests)
            return _build_responses(
                requests, Ragged(parent.totals(keys.values, responses), keys.bounds)
            )

        relay = pmod(xxhash64("asker"), lit(parent.shards))
        grouped_requests = workspace.store(
            requests_df.withColumn("relay", relay)
        ).groupBy("relay", "shard")
        responses_df = workspace.store(
            parent.answers(
                grouped_requests.applyInArrow(forward_requests, REQUEST_SCHEMA),
                workspace,
            )
        )
        grouped_responses = responses_df.groupBy(
            "asker", floor(col("shard") / self.fan_out)
        )
        return grouped_requests.cogroup(grouped_responses).applyInArrow(
            forward_responses, _RESPONSE_SCHEMA
        )

    def _by_shard(self, keys: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return each shard's sorted distinct keys, and each input key's index among them."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        num_partitions = min(self.shards, self.fan_out)
        # The shard count differs per level, so seeding with it gives each level its own hash.
        shard = splitmix64(
            unique_keys.view(np.uint64) + np.uint64(self.shards)
        ) % np.uint64(num_partitions)
        order = np.argsort(
            shard := shard.astype(np.min_scalar_type(num_partitions)), kind="stable"
        )
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        return Ragged.of_sizes(unique_keys[order], np.bincount(shard)), ranks[inverse]


def _sum_counts_by_index(indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.bincount(indices, column) for column in counts.T]
    ).astype(np.int64)


def _unpack_requests(requests: pa.Table) -> tuple[Ragged, np.ndarray]:
    """Decode each request's keys, along with one row of counts per key."""
    key_arrays = [np.cumsum(unpack(deltas)) for deltas in requests["keys"]]
    keys = Ragged.of_sizes(
        np.concatenate(key_arrays), [len(array) for array in key_arrays]
    )
    counts = np.concatenate([unpack(packed) for packed in requests["counts"]])
    return keys, counts.reshape(len(keys.values), -1)


def _build_responses(requests: pa.Table, totals: Ragged) -> pa.Table:
    packed = pa.array([pack(totals[i]) for i in range(len(totals))], pa.binary())
    return requests.select(["asker", "shard"]).append_column("totals", packed)
