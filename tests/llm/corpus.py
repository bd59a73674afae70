"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import os
import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import product

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salescurve.llm.tables import BROADCAST_ROWS_KEY

needs_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no TOKENIZER_DIR"
)

WORDS = [
    "".join(letters) for letters in product("bdfgklmnprst", "aeiou", "lmnrst", "aeiou")
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "text_key",
    "kept",
    "component_id",
    "spans",
    "seed",
    "length",
    "key",
)


def random_text(seed: int, num_words: int, vocabulary: list[str] = WORDS) -> str:
    """Return a text of `num_words` words sampled at random from `vocabulary`."""
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def replace_words(text: str, positions: Iterable[int], marker: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    positions = set(positions)
    return " ".join(
        f"x{marker}x{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (9004, "word"),
    (9005, "Ünïcödé 🙂 文本 with odd\x00signs, and\u0085more of them"),
    (9006, random_text(9006, 130_000)),
    (9007, "y" * 200_000),
    (9008, random_text(9008, 40)),
    (9008, random_text(9008, 40)),
    (-(2**63), random_text(9009, 40)),
    (None, random_text(9010, 40)),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string")
    return docs.select(*(lit("mine").alias(name) for name in CONFLICTING_COLUMNS), "*")


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, label) DataFrame."""
    return spark.createDataFrame(list(rows), "doc_id long, label int")


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so the operators behave as they do with large lookup tables."""
    spark.conf.set(BROADCAST_ROWS_KEY, "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.unset(BROADCAST_ROWS_KEY)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
