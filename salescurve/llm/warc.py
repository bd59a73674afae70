"""Write web pages to WARC archives and read archives into a table of payload chunks.

Tasks stream the files through PyArrow, so a folder may be a shared mount or any URI that PyArrow
can open, such as `hdfs://` or `s3://`.
"""

import gzip
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain, count
from typing import Any, BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from salescurve.llm.tables import broadcast_if_small
from salescurve.llm.tasks import Columns, map_partitions
from salescurve.llm.warc_format import format_digest, read_chunks, write_record
from salescurve.sources.folders import Folder
from salescurve.sources.scratch import materialize

CHUNK_BYTES = 1 << 16

CHUNK_SCHEMA = (
    "archive string, record_id string, chunk int, offset long, length long, data binary,"
    " digest string, last boolean, fields map<string, string>, http_fields map<string, string>"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 1 << 24


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) and return each file's `archive` path.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest ID is written as a response and the rest as revisits.
    A row with a null ID is always a response, duplicate rows produce duplicate records, and a
    missing URL defaults to `about:blank`.

    `folder` must be empty. Files are renamed into place only when complete, and task retries reuse
    the same final names, so executor loss leaves no partial or duplicate archive.
    """
    if Folder(pages.sparkSession, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        task, rows = TaskContext.get(), _rows(batches)
        for file_index, first_row in zip(count(), rows):
            archive = f"{folder}/part-{task.partitionId():06}-{file_index:03}.warc.gz"
            filesystem, path = _resolve_filesystem(archive)
            temp_path = f"{path}.{task.taskAttemptId()}.open"
            filesystem.create_dir(path.rpartition("/")[0])
            with filesystem.open_output_stream(temp_path, None, CHUNK_BYTES) as sink:
                for page, payload in chain([first_row], rows):
                    _write_page(sink, page, payload, date, compression_level)
                    if sink.tell() >= archive_bytes:
                        break
            filesystem.move(temp_path, path)
            yield {"archive": [archive]}

    records = _with_response_ids(pages, min_revisit_bytes)
    return materialize(map_partitions(records, write_partition, "archive string"))


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped WARC files listed in the `archive` column into a chunk table.

    Each row is one payload `chunk` of a `record_id`, with its `offset`, `length`, `data` and the
    running SHA-1 `digest`. The `last` chunk therefore has the full payload's digest, and also
    carries the record's `fields` and `http_fields`. An empty payload yields one empty chunk.
    Records are streamed rather than loaded whole, and a corrupt archive fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for archive in (
            name for batch in batches for name in batch["archive"].to_pylist()
        ):
            filesystem, path = _resolve_filesystem(archive)
            with io.BufferedReader(
                filesystem.open_input_stream(path, None), CHUNK_BYTES
            ) as raw:
                source = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                chunks = read_chunks(source, chunk_bytes)
                for chunk_batch in batched(
                    chunks, min(1 + _BATCH_BYTES // chunk_bytes, 1024)
                ):
                    columns = {
                        name: [chunk[name] for chunk in chunk_batch]
                        for name in chunk_batch[0]
                    }
                    yield columns | {"archive": [archive] * len(chunk_batch)}

    paths = archives.select("archive").dropna()
    return map_partitions(
        paths.repartitionByRange(paths.count() or 1, "archive"),
        read_partition,
        CHUNK_SCHEMA,
    )


def page_records(chunks: DataFrame) -> DataFrame:
    """Return one row per page record in a chunk table, resolving revisits to their responses.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (the
    response's page ID, for a revisit), `url` and `record_id`. If a revisit's response is missing,
    its payload columns and `refers_to` are null.
    """
    fields = col("fields")
    records = chunks.where(
        col("last") & fields["warc-type"].isin("response", "revisit")
    ).select(
        fields["page-id"].try_cast("long").alias("page_id"),
        (col("offset") + col("length")).alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("url"),
        "record_id",
        coalesce(fields["warc-refers-to"], "record_id").alias("holder"),
    )
    records = materialize(records)
    is_revisit = col("record_type") == "revisit"
    payload = F.max(struct("page_id", "payload_bytes", "payload_digest")).alias(
        "payload"
    )
    payloads = materialize(records.where(~is_revisit).groupBy("holder").agg(payload))
    return records.join(payloads, "holder", "left").select(
        "page_id",
        "payload.payload_bytes",
        "payload.payload_digest",
        "record_type",
        when(is_revisit, col("payload.page_id")).alias("refers_to"),
        "url",
        "record_id",
    )


def _with_response_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `response_id`: the canonical page's ID for a duplicate payload, otherwise null."""
    html = coalesce(col("html").cast("string"), lit(""))
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        html.alias("html"),
        sha1(html).alias("sha1"),
        # Deduplicate on SHA-256 because SHA-1 collisions can be forged.
        unhex(sha2(html, 256)).alias("content"),
    )
    by_content = pages.where(octet_length("html") >= min_revisit_bytes).groupBy(
        "content"
    )
    by_content = by_content.agg(
        F.max("page_id").alias("response_id"), F.min("page_id").alias("first_id")
    )
    duplicates = materialize(
        by_content.where(col("first_id") < col("response_id")).drop("first_id")
    )
    response_id = when(col("page_id") < col("response_id"), col("response_id"))
    return pages.join(broadcast_if_small(duplicates), "content", "left").withColumn(
        "response_id", response_id
    )


def _rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict[str, Any], memoryview]]:
    for batch in batches:
        payloads = (memoryview(html.as_buffer() or b"") for html in batch["html"])
        yield from zip(batch.drop_columns("html").to_pylist(), payloads)


def _write_page(
    sink: BinaryIO,
    page: dict[str, Any],
    payload: memoryview,
    date: str,
    compression_level: int,
) -> None:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {page["content"].hex()}').urn}>"

    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    is_revisit = page["response_id"] is not None
    body = payload[:0] if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="!#$%&'()*+,/:;=?@[]"
        ),
        "WARC-Payload-Digest": format_digest(bytes.fromhex(page["sha1"])),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["response_id"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + len(body),
    }
    chunks = (
        body[offset : offset + CHUNK_BYTES]
        for offset in range(0, len(body), CHUNK_BYTES)
    )
    write_record(sink, fields, chain([http_headers], chunks), compression_level)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow filesystem and path."""
    match urlsplit(location).scheme:
        case "" | "file":
            return fs.LocalFileSystem(), location.removeprefix("file://").removeprefix(
                "file:"
            )
        case "s3a":
            return fs.FileSystem.from_uri(location.replace("s3a", "s3", 1))
        case _:
            return fs.FileSystem.from_uri(location)
