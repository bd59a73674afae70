"""Round-trip tests for writing and reading WARC archives."""

import gzip
import hashlib
import io
import tracemalloc
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from salescurve.llm import queries
from salescurve.llm.warc import page_records, read_archives, write_archives
from salescurve.llm.warc_format import CorruptArchiveError, read_chunks, write_record
from tests.llm.corpus import random_text
from tests.support import group_records, to_sorted_tuples

COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

PAGES = [
    *((key, f"http://example.com/{key}", "é" * 500) for key in (1, 3, 2)),
    *((key, "http://example.com/short", "a" * 999) for key in (4, 5)),
    (6, None, None),
    (7, "", ""),
    (8, "http://example.com/ü\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\x00"),
    (9, "http://example.com/long", random_text(9, 200_000)),
    *[(10, "http://example.com/twice", "b" * 2000)] * 2,
    (None, "http://example.com/nameless", "é" * 500),
]


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages_df.withColumns(
        {name: lit("mine") for name in ("content", "response_id", "sha1")}
    )


def expected_records(rows: list[tuple]) -> Counter:
    records = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in rows
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 1000 and page_id not in (canonical_id, None)
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        records[
            page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref
        ] += 1
    return records


def test_archives_generated_pages(spark, sample_dir):
    rows = to_sorted_tuples(queries.table(spark, sample_dir, "pages"))
    actual = to_sorted_tuples(queries.archived_pages(spark, sample_dir), *COLUMNS)
    assert Counter(actual) == expected_records(rows)


def test_edge_case_pages_round_trip_through_chunks(spark, tmp_path):
    archives_df = write_archives(
        make_pages_df(spark, PAGES), f"{tmp_path}/a b", archive_bytes=500
    )
    chunks_df = read_archives(archives_df, chunk_bytes=1000)
    assert Counter(
        to_sorted_tuples(page_records(chunks_df), *COLUMNS)
    ) == expected_records(PAGES)
    assert sorted(
        (str(path),) for path in Path(tmp_path, "a b").iterdir()
    ) == to_sorted_tuples(archives_df)
    payloads = set()
    for rows in group_records(
        chunks_df.dropDuplicates(["record_id", "chunk"]), "record_id"
    ).values():
        buffer = bytearray()
        for row in sorted(rows, key=lambda row: row["chunk"]):
            assert row["offset"] == len(buffer) and row["length"] <= 1000
            buffer += row["data"]
            assert row["digest"] == hashlib.sha1(buffer).hexdigest()
        payloads.add(buffer.decode())
    assert payloads == {html or "" for _, _, html in PAGES}
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, PAGES), f"{tmp_path}/a b")


def test_empty_input_produces_no_records(spark, tmp_path):
    archives_df = write_archives(make_pages_df(spark, []), str(tmp_path))
    assert to_sorted_tuples(page_records(read_archives(archives_df))) == []


THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nNote: one\r\n two\r\n"
    b"WARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\nContent-Length: 5\r\n\r\n"
    b"hello\r\n\r\n"
)


def test_reads_third_party_archive(spark, tmp_path):
    (tmp_path / "hand.warc").write_bytes(THIRD_PARTY_WARC)
    chunks_df = read_archives(
        spark.createDataFrame([(f"file:{tmp_path}/hand.warc",)], ["archive"]), 3
    )
    assert to_sorted_tuples(chunks_df, "data", "fields.note") == [
        (b"hel", None),
        (b"lo", "one two"),
    ]


# Synthetic archives, deliberately corrupted for this test.
@pytest.mark.parametrize(
    "damaged",
    [THIRD_PARTY_WARC[:-6], THIRD_PARTY_WARC.replace(b"hello", b"jello"), b"<html>"],
)
def test_corrupt_archive_raises(damaged):
    with pytest.raises(CorruptArchiveError):
        list(read_chunks(io.BytesIO(damaged), 3))


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    block, num_blocks = bytes(1 << 16), 1000
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as sink:
        write_record(
            sink, {"Content-Length": len(block) * num_blocks}, [block] * num_blocks, 1
        )
    with gzip.open(tmp_path / "huge.warc.gz") as source:
        assert (
            sum(chunk["length"] for chunk in read_chunks(source, 1 << 16))
            == len(block) * num_blocks
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2_000_000
