"""Approximate nearest neighbour search over campaign vectors.

The vectors are sorted along several randomly rotated Z-order curves, which preserve locality
(Liao, Lopez and Leutenegger, 2001). Each ordering is split into equal-sized blocks, and each block
is searched exactly. Blocks stay balanced even when many vectors are similar or identical.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, floor, pandas_udf, posexplode, row_number

from salescurve.operators.large_groups import with_rank
from salescurve.operators.numpy_tasks import (
    ColumnValues,
    flat_map_groups,
    sort_group_by,
)
from salescurve.sources.scratch import materialize

# A Z-order key interleaves 16 bits per projection, at a resolution of `_GRID_CELL_SIZE`.
_NUM_PROJECTIONS = 8
_GRID_CELL_SIZE = 2.0**-12


def find_nearest_neighbours(
    vectors: DataFrame,
    k: int = 5,
    num_orderings: int | None = None,
    block_size: int = 512,
) -> DataFrame:
    """Find `k` approximate neighbours per campaign, ranked by Euclidean `distance`, then `peer_id`.

    Distances are exact. Increasing `num_orderings` or `block_size` improves recall at proportional
    cost. By default `num_orderings` grows slowly to offset the falling recall of each ordering:
    8 for a thousand campaigns, 19 for a million.
    """
    if block_size < 2 * (k + 1):
        raise ValueError(
            "block_size must be at least twice the number of places plus one"
        )
    vectors = materialize(vectors.select("campaign_id", "vector"))
    num_campaigns = max(vectors.count(), 1)
    num_blocks = math.ceil(num_campaigns / block_size)
    num_orderings = (
        1 if num_blocks == 1 else num_orderings or math.ceil(6 * num_blocks**0.15)
    )
    keys = _compute_z_order_keys(col("vector"), num_orderings)
    keyed = vectors.select("*", posexplode(keys).alias("order_no", "key"))
    blocked = with_rank(keyed, ["order_no", "key", "campaign_id"]).select(
        "campaign_id",
        "vector",
        "order_no",
        floor(col("rank") % num_campaigns / (num_campaigns / num_blocks)).alias(
            "block"
        ),
    )
    candidates = flat_map_groups(
        blocked.groupBy("order_no", "block"),
        lambda block: _find_block_neighbours(block, k),
        "campaign_id long, peer_id long, distance double",
    )
    distance_window = Window.partitionBy("campaign_id").orderBy("distance", "peer_id")
    return (
        candidates.repartition("campaign_id")
        .dropDuplicates(["campaign_id", "peer_id"])
        .withColumn("place", row_number().over(distance_window))
        .where(col("place") <= k)
        .select("campaign_id", col("place").cast("long"), "peer_id", "distance")
    )


def _compute_z_order_keys(vector: Column, num_orderings: int) -> Column:
    """Return an array of the vector's Z-order sort keys, one per ordering."""

    @pandas_udf("array<binary>")
    def encode_keys(vectors: pd.Series) -> pd.Series:
        points = np.stack(vectors)
        keys_by_ordering = []
        for order_no in range(num_orderings):
            rng = np.random.RandomState(order_no)
            projection = _sample_smooth_directions(rng, points.shape[1])
            cells = np.floor(
                points @ projection / _GRID_CELL_SIZE
                + rng.uniform(0, 2**16, projection.shape[1])
            )
            bits = np.unpackbits(
                (cells % 2**16).astype(">u2")[..., None].view(np.uint8), axis=-1
            )
            keys_by_ordering.append(
                map(bytes, np.packbits(bits.mT.reshape(len(points), -1), axis=1))
            )
        return pd.Series(map(list, zip(*keys_by_ordering)))

    return encode_keys(vector)


def _sample_smooth_directions(
    rng: np.random.RandomState, dimensions: int
) -> np.ndarray:
    """Sample orthonormal mixtures of random walks, along which cumulative curves vary most."""
    walks = np.linalg.qr(
        rng.standard_normal((dimensions, _NUM_PROJECTIONS)).cumsum(axis=0)
    ).Q
    return walks @ np.linalg.qr(rng.standard_normal((walks.shape[1],) * 2)).Q


def _find_block_neighbours(block: ColumnValues, k: int) -> ColumnValues:
    block = sort_group_by(block, "campaign_id")
    ids = block["campaign_id"]
    points = np.stack(block["vector"])
    k = min(k, len(ids) - 1)
    centred = points - points.mean(axis=0)
    distance_scores = np.vecdot(centred, centred) - 2 * centred @ centred.T
    np.fill_diagonal(distance_scores, np.inf)
    nearest_indices = np.argpartition(distance_scores, k, axis=1)[:, :k]
    return {
        "campaign_id": ids.repeat(k),
        "peer_id": ids[nearest_indices].ravel(),
        "distance": np.linalg.norm(
            points[nearest_indices] - points[:, None], axis=-1
        ).ravel(),
    }
