"""Split training sets into blocks, so that a task holds at most one block of a request at a time.

A typical request fits in one block and is solved within a single task. For larger requests, each
block is reduced to a fixed-size summary and the summaries are merged by tree aggregation. Points
and blocks are processed in a deterministic order, so results do not depend on input order,
partitioning or other requests.
"""

import io
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    col,
    collect_list,
    desc,
    flatten,
    floor,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from salescurve.operators.numpy_tasks import (
    ColumnValues,
    flat_map_groups,
    flat_map_rows,
    sort_group_by,
)
from salescurve.sources.scratch import materialize

BLOCK_ROWS = 20_000

# A search over this many points takes about a minute.
_POINTS_PER_TASK = 1_000_000

# Tree aggregation fan-in: the number of summaries merged by one task.
MERGE_WIDTH = 16

_REQUEST_COLUMNS = ("request_id", "points", "x_low", "x_high")

SummariseFn = Callable[[ColumnValues], np.ndarray]
MergeFn = Callable[..., np.ndarray]


@dataclass(frozen=True)
class TrainingBlocks:
    """Training sets for multiple requests, split into blocks.

    Attributes:
        rows: One row per `request_id` and `block`. Holds the block's `curves` (each a `campaign`
            and its `days`), the `offset` of its first point among the request's `points`, a `whole`
            flag for single-block requests, and the request's bounds `x_low`, `x_high` and `y_low`.
        most_blocks: Number of blocks in the largest request.
        tasks: Number of Spark tasks used for fitting.
    """

    rows: DataFrame
    most_blocks: int
    tasks: int

    @classmethod
    def arrange(cls, training: DataFrame, block_rows: int = BLOCK_ROWS) -> Self:
        """Sort each request's curves by descending campaign and split every `block_rows` points.

        Curves are never split, so a block may exceed `block_rows` by up to one curve's length.
        """
        join_keys = ["request_id", "campaign"]
        ordered_window = Window.partitionBy("request_id").orderBy(desc("campaign"))
        request_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # Run the windows over per-campaign statistics only, and join the `days` arrays back later.
        layout = (
            training.select(
                *join_keys,
                size("days").alias("size"),
                array_min("days.x").alias("x_low"),
                array_max("days.x").alias("x_high"),
                array_min("days.y").alias("y_low"),
            )
            .withColumn("offset", F.sum("size").over(ordered_window) - col("size"))
            .select(
                *join_keys,
                "offset",
                floor(col("offset") / block_rows).alias("block"),
                (F.max("offset").over(request_window) < block_rows).alias("whole"),
                F.sum("size").over(request_window).alias("points"),
                F.min("x_low").over(request_window).alias("x_low"),
                F.max("x_high").over(request_window).alias("x_high"),
                F.min("y_low").over(request_window).alias("y_low"),
            )
        )
        curves = sort_array(collect_list(struct("campaign", "days")), asc=False)
        blocks = materialize(
            training.join(layout, join_keys)
            .groupBy(*_REQUEST_COLUMNS, "y_low", "whole", "block")
            .agg(F.min("offset").alias("offset"), curves.alias("curves"))
        )
        request_points = when(col("block") == 0, col("points"))
        total_points, last_block = blocks.agg(
            F.sum(request_points), F.max("block")
        ).first()
        parallelism = blocks.sparkSession.sparkContext.defaultParallelism
        return cls(
            blocks,
            (last_block or 0) + 1,
            max(parallelism, (total_points or 0) // _POINTS_PER_TASK),
        )

    def joined(self, other: DataFrame, on: Sequence[str], how: str = "inner") -> Self:
        """Join `other` to the blocks, making its columns available to per-block functions."""
        if self.most_blocks > 1:
            # Materialize because both the single-block and multi-block paths read it.
            other = materialize(other)
        return replace(self, rows=self.rows.join(other, list(on), how))

    def only(self, whole: bool) -> Self:
        """Filter to single-block requests if `whole` is true, otherwise to multi-block requests."""
        return replace(self, rows=self.rows.where(col("whole") == whole))

    def points(self) -> DataFrame:
        """Explode to one row per training point, with its zero-based `ordinal` in the request."""
        days_with_campaign = transform(
            "curves",
            lambda c: transform(
                c["days"], lambda day: day.withField("campaign", c["campaign"])
            ),
        )
        return self.rows.select(
            *_REQUEST_COLUMNS,
            "offset",
            posexplode(flatten(days_with_campaign)).alias("index", "point"),
        ).select(
            *_REQUEST_COLUMNS,
            "point.*",
            (col("offset") + col("index")).alias("ordinal"),
        )

    def map(
        self,
        func: Callable[[ColumnValues], ColumnValues],
        ddl: str,
        **extra_columns: Column,
    ) -> DataFrame:
        """Flat-map `func` over the blocks, adding `x`, `y` and `extra_columns` to its input.

        The partition count is explicit because Spark would size tasks by bytes, not compute cost.
        """
        flattened = self.rows.withColumns(
            {
                "x": extract_point_field("x"),
                "y": extract_point_field("y"),
                **extra_columns,
            }
        )
        return flat_map_rows(
            flattened.drop("curves").repartition(self.tasks), func, ddl
        )

    def solve(
        self,
        summarise: SummariseFn,
        merge: MergeFn,
        finish: Callable[[ColumnValues, np.ndarray], ColumnValues],
        ddl: str,
        passthrough_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Reduce each request to one summary and compute its result rows from that summary.

        Args:
            summarise: Computes the summary of one block.
            merge: Combines several block summaries into one.
            finish: Computes the result from the request-level columns and the final summary.
            ddl: Output schema of `finish`. The request-level columns are prepended to it.
            passthrough_columns: Joined columns to include among the request-level columns.
        """
        request_schema = self.rows.select(
            *_REQUEST_COLUMNS, *passthrough_columns
        ).schema
        ddl = f"{request_schema.toDDL()}, {ddl}"

        def build_result(row: ColumnValues, summary: np.ndarray) -> ColumnValues:
            return {name: row[name] for name in request_schema.names} | finish(
                row, summary
            )

        results = self.only(whole=True).map(
            lambda block: build_result(block, summarise(block)), ddl
        )
        if self.most_blocks == 1:
            return results
        summaries = self.merged_summaries(summarise, merge, passthrough_columns)
        return results.union(
            flat_map_rows(
                summaries, lambda row: build_result(row, unpack(row["summary"])), ddl
            )
        )

    def block_summaries(
        self, summarise: SummariseFn, passthrough_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Compute a serialized `summary` for each block of the multi-block requests."""
        block_schema = self.rows.select(
            *_REQUEST_COLUMNS, *passthrough_columns, "block"
        ).schema
        return self.only(whole=False).map(
            lambda block: block | {"summary": serialize_summary(summarise(block))},
            f"{block_schema.toDDL()}, summary binary",
        )

    def merged_summaries(
        self,
        summarise: SummariseFn,
        merge: MergeFn,
        passthrough_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Tree-aggregate each multi-block request into one serialized `summary`."""
        summaries = self.block_summaries(summarise, passthrough_columns)
        n_blocks = self.most_blocks
        while n_blocks > 1:
            summaries = merge_level(summaries, merge)
            n_blocks = math.ceil(n_blocks / MERGE_WIDTH)
        return summaries


def with_parent(summaries: DataFrame) -> DataFrame:
    """Add a `parent` key that groups `MERGE_WIDTH` consecutive blocks of a request for merging."""
    return summaries.withColumn("parent", floor(col("block") / MERGE_WIDTH))


def merge_level(summaries: DataFrame, merge: MergeFn) -> DataFrame:
    """Run one tree aggregation level: merge summaries by parent, which becomes the new `block`."""

    def merge_group(group: ColumnValues) -> ColumnValues:
        merged = merge(*map(unpack, sort_group_by(group, "block")["summary"]))
        first_row = {name: values[0] for name, values in group.items()}
        return first_row | {
            "block": first_row["parent"],
            "summary": serialize_summary(merged),
        }

    groups = with_parent(summaries).groupBy("request_id", "parent")
    return flat_map_groups(groups, merge_group, summaries.schema.toDDL())


def extract_point_field(field: str) -> Column:
    """Return an array column of `field` for all points in a block, in order."""
    return flatten("curves.days")[field]


def point_keys() -> dict[str, Column]:
    """Return `campaign` and `days_left` array columns for all points in a block, in order."""
    campaigns = transform(
        "curves", lambda c: array_repeat(c["campaign"], size(c["days"]))
    )
    return {
        "campaign": flatten(campaigns),
        "days_left": extract_point_field("days_left"),
    }


def get_x_range(request: ColumnValues) -> tuple[float, float]:
    """Return the request's x range, extended to cover [0, 1], where forecasts are evaluated."""
    return min(request["x_low"], 0.0), max(request["x_high"], 1.0)


def centred_x(block: ColumnValues, low: float, high: float) -> np.ndarray:
    """Rescale a block's x values from [low, high] to [-1, 1]."""
    return 2 * (block["x"] - low) / (high - low) - 1


def point_ordinals(block: ColumnValues) -> np.ndarray:
    """Return the zero-based positions of a block's points within their request."""
    return block["offset"] + np.arange(len(block["x"]))


def serialize_summary(summary: np.ndarray) -> bytes:
    """Serialize an array for storage in a binary column."""
    buffer = io.BytesIO()
    np.save(buffer, summary)
    return buffer.getvalue()


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize an array written by `serialize_summary`."""
    return np.load(io.BytesIO(packed))
