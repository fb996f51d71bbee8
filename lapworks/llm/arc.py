"""Convert legacy ARC web archives (versions 1 and 2) to deduplicated WARC.

An ARC record is a header line ending in the block length, followed by the block. Each file starts
with a `filedesc://` record whose block declares the version, which determines the fields of later
headers. ARC has no record IDs, record types or digests, so they are generated here.

The files are read twice: once to build a narrow index for finding duplicates, and once to rewrite
the blocks. Each task streams through one file at a time.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapworks import files
from lapworks.llm.batches import MEGABYTE, Record, flat_map
from lapworks.llm.inflating import iter_segments
from lapworks.llm.warc import (
    digest,
    encode_record,
    read_files,
    split_http,
    write_members,
)
from lapworks.operators.joins import null_safe_join
from lapworks.operators.ordering import keep_first
from lapworks.schemas import to_ddl
from lapworks.session import ship_module_by_value
from lapworks.workspace import materialize_as_parquet

ship_module_by_value(__name__)

# Header line fields, by ARC version.
HEADER_FIELDS = {
    1: ("url", "ip_address", "date", "content_type", "length"),
    2: (
        "url",
        "ip_address",
        "date",
        "content_type",
        "result_code",
        "checksum",
        "location",
        "offset",
        "file_name",
        "length",
    ),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNPARSED_URL = "urn:arc:unparsed"
# Unparseable data larger than this is split across multiple resource records.
MAX_UNPARSED_BYTES = 16 * MEGABYTE
INDEX_SCHEMA = {
    "arc_file": "string",
    "arc_offset": "bigint",
    "record_id": "string",
    "record_type": "string",
    "url": "string",
    "ip_address": "string",
    "date": "string",
    "content_type": "string",
    "truncated": "string",
    "payload_bytes": "bigint",
    "payload_digest": "string",
    "http_head": "binary",
}

_FILE_HEADER = b"filedesc://"
_MEMBER_DDL = "record_id string, member binary"
_UNPARSED = {"url": UNPARSED_URL, "content_type": "application/octet-stream"}
_TEXT_FIELDS = ("url", "ip_address", "content_type")
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_DATE = re.compile(rb"\d{8}(\d\d){0,3}")


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert ARC files under `source` to WARC in the new directory `target` and return the index.

    File headers become warcinfo records, HTTP and DNS captures become responses, and everything
    else becomes a resource. Untruncated responses with identical payloads of at least
    `min_revisit_bytes` are deduplicated: the first is kept and the rest become revisit records.
    `precedence` is the sort expression over the `INDEX_SCHEMA` columns and defaults to earliest
    date first. Nulls sort last, and ties are broken by file and offset.

    Record IDs are derived from the record and its location under `source`, so they are stable
    across reruns. No data is dropped: incomplete blocks are marked as truncated, and unparseable
    bytes become a resource under `UNPARSED_URL`. The raw bytes of a corrupt gzip member are
    preserved the same way, and reading resumes at the next member.
    """
    archives = read_files(spark, source)
    parse = partial(_parse_file, files.qualify_path(spark, source))
    index = materialize_as_parquet(flat_map(archives, parse, to_ddl(INDEX_SCHEMA)))
    order_by = F.col("date") if precedence is None else precedence
    revisits = materialize_as_parquet(
        _find_revisits(index, min_revisit_bytes, order_by)
    )

    def encode_full_records(file: Record) -> Iterator[Record]:
        return (_encode_member(record, record["block"]) for record in parse(file))

    def encode_revisit(record: Record) -> Iterator[Record]:
        revisit = record | {"record_type": "revisit", "profile": REVISIT_PROFILE}
        yield _encode_member(revisit, record["http_head"])

    originals = flat_map(archives, encode_full_records, _MEMBER_DDL).join(
        revisits, "record_id", "left_anti"
    )
    write_members(
        originals.unionByName(flat_map(revisits, encode_revisit, _MEMBER_DDL)), target
    )
    return (
        index.join(revisits.select("record_id", "refers_to"), "record_id", "left")
        .withColumn(
            "record_type", F.expr("if(refers_to IS NULL, record_type, 'revisit')")
        )
        .drop("http_head")
    )


def _find_revisits(index: DataFrame, min_bytes: int, precedence: Column) -> DataFrame:
    """Return the index rows with duplicate payloads, each with a reference to the original."""
    responses = index.withColumn("precedence", precedence).filter(
        f"record_type = 'response' AND truncated IS NULL AND payload_bytes >= {min_bytes}"
    )
    dedup_keys = ["payload_digest", "payload_bytes"]
    originals = keep_first(
        responses, dedup_keys, ["precedence", "arc_file", "arc_offset"]
    ).selectExpr(
        *dedup_keys,
        "record_id AS refers_to",
        "url AS refers_to_url",
        "date AS refers_to_date",
    )
    return (
        null_safe_join(responses, originals, dedup_keys)
        .filter("record_id != refers_to")
        .drop("precedence")
    )


def _encode_member(record: Record, block: bytes) -> Record:
    return {"record_id": record["record_id"], "member": encode_record(record, block)}


def _parse_file(root: str, file: Record) -> Iterator[Record]:
    """Yield the records of an ARC file with the fields needed to write them as WARC."""
    file_name = (
        file["path"].removeprefix(root).lstrip("/") or file["path"].rpartition("/")[2]
    )
    for offset, header, block in _iter_captures(file["content"]):
        url = header["url"]
        record_uuid = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{file_name} {offset} {header['date']} {url}"
        )
        record = header | {
            "arc_file": file_name,
            "arc_offset": offset,
            "record_id": f"<{record_uuid.urn}>",
            "record_type": "response" if url.startswith("dns:") else "resource",
            "truncated": (
                "unspecified" if len(block) < header.get("length", 0) else None
            ),
            "http_head": b"",
            "block": block,
        }
        payload = block
        if url.startswith(_FILE_HEADER.decode()):
            yield record | {"record_type": "warcinfo", "url": None, "ip_address": None}
            continue
        if block.startswith(b"HTTP/") and url != UNPARSED_URL:
            record["http_head"], payload = split_http(block)
            record.update(
                record_type="response", content_type="application/http;msgtype=response"
            )
        yield record | {
            "payload_bytes": len(payload),
            "payload_digest": digest(payload),
        }


def _iter_captures(content: bytes) -> Iterator[tuple[int, Record, bytes]]:
    """Yield (offset, header, block) for each record, grouping consecutive unparseable lines."""
    version = None
    offset = 0
    date = "1970-01-01T00:00:00Z"
    unparsed = bytearray()
    for is_readable, stream in iter_segments(content):
        for line in chain(iter(partial(stream.readline, MEGABYTE), b""), [b""]):
            header = _detect_header(line, version) if is_readable else None
            if header is None:
                unparsed += line
                if line and len(unparsed) < MAX_UNPARSED_BYTES:
                    continue
            if unparsed.strip():
                yield offset, _UNPARSED | {"date": date}, bytes(unparsed)
            offset += len(unparsed)
            unparsed.clear()
            if header is not None:
                block = _read_block(stream, header["length"])
                date = header["date"]
                yield offset, header, block
                offset += len(line) + len(block)
                if line.startswith(_FILE_HEADER):
                    version = 2 if block.startswith(b"2") else 1


def _detect_header(line: bytes, version: int | None) -> Record | None:
    """Parse a header line, trying both versions for a file header or if the version is unknown."""
    if version is None or line.startswith(_FILE_HEADER):
        return _parse_header(line, 2) or _parse_header(line, 1)
    return _parse_header(line, version)


def _parse_header(line: bytes, version: int) -> Record | None:
    """Return the fields of a header line, or None if it is invalid.

    The line is split from the right because legacy URLs may contain spaces.
    """
    field_names = HEADER_FIELDS[version]
    fields = dict(zip(field_names, line.rstrip().rsplit(b" ", len(field_names) - 1)))
    if not (fields.get("length", b"").isdigit() and _DATE.fullmatch(fields["date"])):
        return None
    timestamp = fields["date"].decode().ljust(14, "0")
    try:
        date = datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:]}")
        length = int(fields["length"])
    except ValueError:
        return None
    text_fields = {name: quote(fields[name], _VISIBLE_ASCII) for name in _TEXT_FIELDS}
    if text_fields["ip_address"] in ("0.0.0.0", "-"):
        text_fields["ip_address"] = None
    return text_fields | {"date": f"{date.isoformat()}Z", "length": length}


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a block in chunks so that an invalid declared length cannot force a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 16 * MEGABYTE))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
