"""Read and write WARC 1.1 records (ISO 28500), streaming payloads in chunks."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import Any, BinaryIO

_LINE_END = b"\r\n"
_MAX_HEADER_BYTES = 1 << 22


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is not valid WARC, or fails digest verification."""


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value: `sha1:<base32>`."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def write_record(
    sink: BinaryIO,
    fields: Mapping[str, Any],
    block: Iterable[bytes],
    compression_level: int,
) -> None:
    """Write one record as a separate gzip member, omitting fields whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(compression_level, wbits=zlib.MAX_WBITS + 16)
    for chunk in chain(
        [f"WARC/1.1\r\n{header_lines}\r\n".encode()], block, [2 * _LINE_END]
    ):
        sink.write(compressor.compress(chunk))
    sink.write(compressor.flush())


def read_chunks(source: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    """Yield one row per payload chunk of each record, buffering only one chunk at a time."""
    while line := source.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record begins with {line[:40]!r}")
        fields, _ = _read_fields(source, _MAX_HEADER_BYTES)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError(
                f"record {fields.get('warc-record-id')} has no length"
            )
        length = int(fields["content-length"])
        http_fields = None
        if fields.get("content-type", "").startswith("application/http"):
            http_fields, bytes_read = _read_fields(
                source, min(length, _MAX_HEADER_BYTES)
            )
            length -= bytes_read
        yield from _read_payload_chunks(
            source, fields, http_fields, length, chunk_bytes
        )


def _read_fields(source: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to the next blank line; return them by lowercase name, with the byte count."""
    fields, name, bytes_read = {}, "", 0
    while line := source.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace")
        if not text.strip():
            break
        if text[0] in " \t" and name:
            fields[name] += f" {text.strip()}"
        elif text.startswith("HTTP/"):
            fields[":status"] = text.partition(" ")[2].strip()
        else:
            name, _, value = (part.strip() for part in text.partition(":"))
            fields[name := name.lower()] = value
    return fields, bytes_read


def _read_payload_chunks(
    source: BinaryIO,
    fields: dict[str, str],
    http_fields: dict[str, str] | None,
    length: int,
    chunk_bytes: int,
) -> Iterator[dict[str, Any]]:
    record_id = fields.get("warc-record-id")
    digest = hashlib.sha1()
    for chunk_index, offset in enumerate(range(0, max(length, 1), chunk_bytes)):
        expected_bytes = min(chunk_bytes, length - offset)
        if len(data := source.read(expected_bytes)) < expected_bytes:
            raise CorruptArchiveError(f"record {record_id} is cut short")
        digest.update(data)
        is_last = offset + expected_bytes == length
        if is_last and fields.get("warc-type") != "revisit":
            _check_digest(
                record_id, fields.get("warc-payload-digest", ""), digest.digest()
            )
        yield {
            "record_id": record_id,
            "chunk": chunk_index,
            "offset": offset,
            "length": expected_bytes,
            "data": data,
            "digest": digest.hexdigest(),
            "last": is_last,
            "fields": fields if is_last else None,
            "http_fields": http_fields if is_last else None,
        }


def _check_digest(record_id: str | None, declared: str, sha1: bytes) -> None:
    valid_digests = (format_digest(sha1).lower(), f"sha1:{sha1.hex()}")
    if declared.lower().startswith("sha1:") and declared.lower() not in valid_digests:
        raise CorruptArchiveError(
            f"the payload of record {record_id} does not match its digest"
        )
