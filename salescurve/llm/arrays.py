"""Array expressions that Spark SQL lacks, built from its higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    element_at,
    flatten,
    floor,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
)

_SCAN_BLOCK_SIZE = 256
_TEXT_BLOCK_SIZE = 2048


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if reused or nested in a lambda."""
    return transform(F.array(value), body)[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array using `combine`, starting from 0.

    Each append copies the array, so the scan runs in blocks to stay fast on long arrays.
    """

    def scan(array: Column) -> Column:
        return aggregate(
            array,
            F.array(lit(0)),
            lambda acc, value: array_append(acc, combine(element_at(acc, -1), value)),
        )

    def merge_blocks(blocks: Column, offsets: Column) -> Column:
        def apply_offset(block: Column, index: Column) -> Column:
            prefixes = F.slice(block, 1, size(block) - 1)
            return transform(prefixes, lambda value: combine(offsets[index], value))

        return flatten(transform(blocks, apply_offset))

    starts = sequence(lit(1), size(values) + 1, lit(_SCAN_BLOCK_SIZE))
    return let(
        transform(starts, lambda start: scan(F.slice(values, start, _SCAN_BLOCK_SIZE))),
        lambda blocks: let(
            scan(transform(blocks, lambda block: element_at(block, -1))),
            lambda offsets: merge_blocks(blocks, offsets),
        ),
    )


def split_text_blocks(text: Column) -> Column:
    """Split text into fixed-size blocks, since `substring` scans from the start of the string."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_TEXT_BLOCK_SIZE}}}+"), 0)


def substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract the zero-based substring [`start`, `end`) from the output of `split_text_blocks`."""
    first_block = floor(start / _TEXT_BLOCK_SIZE).cast("int")
    num_blocks = greatest(
        floor(end / _TEXT_BLOCK_SIZE).cast("int") - first_block + 1, lit(0)
    )
    block_text = array_join(F.slice(blocks, first_block + 1, num_blocks), "")
    return block_text.substr(start - first_block * _TEXT_BLOCK_SIZE + 1, end - start)
