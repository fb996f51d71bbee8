"""Read and write WARC 1.1 files (ISO 28500), with one gzip member per record."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from lapworks.llm.batches import Record, flat_map
from lapworks.schemas import to_ddl
from lapworks.session import ship_module_by_value

ship_module_by_value(__name__)

# Use the fastest level, since compression dominates the cost of writing an archive.
COMPRESSION_LEVEL = 1

# Maps column names to WARC header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "truncated": "WARC-Truncated",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = {
    "path": "string",
    **dict.fromkeys(FIELDS, "string"),
    "payload_bytes": "bigint",
    "is_intact": "boolean",
}

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_SHA1_BASE32 = re.compile(r"sha1:[A-Z2-7]{32}")


def digest(data: bytes) -> str:
    """Return the `sha1:`-prefixed base32 digest used by web archives and their indexes."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers, including the blank line, and its payload."""
    separator = _BLANK_LINE.search(block)
    header_end = separator.end() if separator else len(block)
    return block[:header_end], block[header_end:]


def gzip_member(data: bytes) -> bytes:
    """Compress data as a concatenable gzip member. The output always ends in a zero byte."""
    member = zlib.compress(data, COMPRESSION_LEVEL, wbits=31)
    # The last byte is the high byte of the input size. From 16 MB, pad with an empty member.
    return member if member[-1] == 0 else member + gzip_member(b"")


def encode_record(record: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress one record, with its non-empty `FIELDS` and its block digest."""
    values = {**record, "block_digest": digest(block)}
    lines = [
        f"{field}: {values[name]}" for name, field in FIELDS.items() if values.get(name)
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return gzip_member(b"\r\n\r\n".join([header.encode(), block, b""]))


def write_members(members: DataFrame, path: str) -> None:
    """Write the `gzip_member` output in column `member` to a new directory, one file per task.

    Uses Spark's text writer, with each member's last byte as the line separator. This works on any
    file system and commits files only if the job succeeds, but Spark names them `part-*.txt`.
    """
    lines = members.selectExpr("string(substring(member, 1, length(member) - 1))")
    lines.write.text(path, compression="none", lineSep="\0")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the `path` and `content` of every file under a path. Spark rejects files over 2 GB."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(path).select("path", "content")


def opened(content: bytes) -> BinaryIO:
    """Return a file's content as a stream, decompressing on the fly if it is gzipped."""
    stream = io.BytesIO(content)
    is_gzip = content.startswith(b"\x1f\x8b")
    return io.BufferedReader(gzip.GzipFile(fileobj=stream)) if is_gzip else stream


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read each WARC record under `path` as a row of `RECORD_SCHEMA` plus an optional `payload`.

    A revisit record has no payload; `refers_to` points to the record that does. `is_intact` is true
    if the block matches its declared length and digest (only base32 SHA-1 digests are checked).
    A non-WARC file fails the job.
    """
    schema = RECORD_SCHEMA | ({"payload": "binary"} if with_payload else {})
    return flat_map(read_files(spark, path), _parse_file, to_ddl(schema))


def _parse_file(file: Record) -> Iterator[Record]:
    field_to_column = {field.lower(): name for name, field in FIELDS.items()}
    stream = opened(file["content"])
    for line in filter(bytes.strip, stream):
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"{file['path']} has {line[:40]!r} where a record should begin"
            )
        header = _read_header(stream)
        record = {
            field_to_column[field]: value
            for field, value in header.items()
            if field in field_to_column
        }
        declared_length = int(header["content-length"])
        declared_digest = record.get("block_digest", "")
        payload = block = stream.read(declared_length)
        if record.get("content_type", "").startswith("application/http"):
            _, payload = split_http(block)
        digest_mismatch = _SHA1_BASE32.fullmatch(
            declared_digest
        ) and declared_digest != digest(block)
        yield record | {
            "path": file["path"],
            "payload_bytes": len(payload),
            "is_intact": len(block) == declared_length and not digest_mismatch,
            "payload": payload,
        }


def _read_header(stream: BinaryIO) -> dict[str, str]:
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    unfolded = _HEADER_CONTINUATION.sub(" ", b"".join(lines).decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip() for name, _, value in fields}
