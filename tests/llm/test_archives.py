"""ARC to WARC and back. The crawls are made up, and the damaged ones are damaged on purpose."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from lapworks.llm import arc, inflating, warc
from tests.builders import values
from tests.llm.corpora import collect_as_dicts

HTTP_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n"


def make_arc_record(version, url, block, date="19990203040506", length=None):
    v2_fields = " 200 - - 0 a.arc" if version == 2 else ""
    header = f"{url} 192.0.2.7 {date} text/plain{v2_fields} {length or len(block)}\n"
    return header.encode() + block + b"\n"


def page(version, name, payload, **header):
    return make_arc_record(
        version, f"http://example.org/{name}", HTTP_RESPONSE_HEADERS + payload, **header
    )


def make_arc_archive(version, *records):
    return [
        make_arc_record(version, "filedesc://a.arc", b"%d 0 test\nURL ...\n" % version),
        *records,
    ]


def convert_and_read_warc(spark, folder, files, **options):
    (folder / "arc").mkdir(parents=True)
    for name, parts in files.items():
        encode = gzip.compress if name.endswith(".gz") else bytes
        (folder / "arc" / name).write_bytes(b"".join(map(encode, parts)))
    index = arc.convert_arc(spark, str(folder / "arc"), str(folder / "warc"), **options)
    return index, warc.read_warc(spark, str(folder / "warc"))


def test_preserves_payloads_in_both_arc_versions_with_and_without_gzip(spark, tmp_path):
    embedded_headers = page(1, "inner", b"x") + b"\r\n\r\nWARC/1.1\r\n"
    edge_cases = [
        embedded_headers,
        bytes(range(256)),
        b"\n\n",
        "é🏁".encode(),
        b"z" * 17_000_000,
    ]
    file_versions = {"a.arc": 1, "b.arc.gz": 1, "c.arc": 2, "d.arc.gz": 2}
    payloads = {
        f"{name}/{n}": name.encode() + body
        for name in file_versions
        for n, body in enumerate(edge_cases)
    }
    files = {
        name: make_arc_archive(
            version,
            *(page(version, path, payloads[path]) for path in payloads if name in path),
        )
        for name, version in file_versions.items()
    }
    index, warc_df = convert_and_read_warc(spark, tmp_path, files)
    responses = collect_as_dicts(warc_df.filter("record_type = 'response'"))
    assert {
        row["url"].partition("org/")[2]: row["payload"] for row in responses
    } == payloads
    for row in responses:
        sha1 = base64.b32encode(hashlib.sha1(row["payload"]).digest()).decode()
        assert row["is_intact"] and row["payload_digest"] == f"sha1:{sha1}"
        assert (row["date"], row["ip_address"]) == ("1999-02-03T04:05:06Z", "192.0.2.7")
    assert values(index, "record_id", "record_type") == values(
        warc_df, "record_id", "record_type"
    )
    assert len(set(values(index, "record_id"))) == len(payloads) + len(files)
    offsets = [
        sum(map(len, files["c.arc"][:count])) for count in range(len(edge_cases) + 1)
    ]
    assert values(index.filter("arc_file = 'c.arc'"), "arc_offset") == offsets


def test_output_is_deterministic_with_one_gzip_member_per_record(spark, tmp_path):
    for run in ("first", "second"):
        convert_and_read_warc(
            spark,
            tmp_path / run,
            {"a.arc": make_arc_archive(1, page(1, "a b", b"hello"))},
        )
    first, second = (file.read_bytes() for file in tmp_path.glob("*/warc/part-*"))
    assert first == second
    decompressor = zlib.decompressobj(wbits=31)
    assert decompressor.decompress(first).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )
    headers, _, body = gzip.decompress(decompressor.unused_data).partition(b"\r\n\r\n")
    assert body == HTTP_RESPONSE_HEADERS + b"hello\r\n\r\n"
    assert {
        b"WARC-Target-URI: http://example.org/a%20b",
        b"Content-Type: application/http;msgtype=response",
        b"Content-Length: %d" % (len(HTTP_RESPONSE_HEADERS) + 5),
    } <= set(headers.split(b"\r\n"))


@pytest.mark.parametrize(
    ("options", "revisits"),
    [
        ({}, {"late": "early", "tied": "early", "blank2": "blank1"}),
        ({"min_revisit_bytes": 1}, {"late": "early", "tied": "early"}),
        (
            {"precedence": "url NOT LIKE '%late'"},
            {"early": "late", "tied": "late", "blank2": "blank1"},
        ),
    ],
)
def test_duplicates_become_revisits_of_first_response(
    scattered_spark, tmp_path, options, revisits
):
    files = {
        "a.arc": make_arc_archive(
            1, page(1, "late", b"same", date="20100101"), page(1, "blank1", b"")
        ),
        "b.arc": make_arc_archive(
            2, *(page(2, name, b"same") for name in ("early", "tied"))
        ),
        "c.arc": make_arc_archive(2, page(2, "blank2", b"")),
    }
    options = {
        name: F.expr(v) if name == "precedence" else v for name, v in options.items()
    }
    rows = collect_as_dicts(
        convert_and_read_warc(scattered_spark, tmp_path, files, **options)[1]
    )
    names = {row["record_id"]: (row["url"] or "").rpartition("/")[2] for row in rows}
    revisit_rows = [row for row in rows if row["record_type"] == "revisit"]
    assert {
        names[row["record_id"]]: names[row["refers_to"]] for row in revisit_rows
    } == revisits
    assert len(rows) == 8 and {row["payload"] for row in revisit_rows} == {b""}


def test_corrupt_archive_is_converted_without_data_loss(spark, tmp_path):
    junk = b"not a header\nhttp://x 1.2.3.4 20051399000000 text/html 3\n"
    parts = make_arc_archive(
        1,
        make_arc_record(1, "dns:example.org", b"A 192.0.2.7"),
        junk,
        make_arc_record(1, "ftp://example.org/f", b"file"),
        *make_arc_archive(2, page(2, "cut", b"ends ear", length=10**15)),
    )
    _, warc_df = convert_and_read_warc(
        spark, tmp_path, {"a.arc": parts, "empty.arc": []}
    )
    assert values(
        warc_df.filter("url IS NOT NULL"), "url", "record_type", "truncated", "payload"
    ) == [
        ("dns:example.org", "response", None, b"A 192.0.2.7"),
        ("ftp://example.org/f", "resource", None, b"file"),
        ("http://example.org/cut", "response", "unspecified", b"ends ear\n"),
        (arc.UNPARSED_URL, "resource", None, b"\n" + junk),
    ]


def test_corrupt_gzip_member_affects_only_its_own_record(spark, tmp_path):
    noise = random.Random(0).randbytes(4000)
    parts = make_arc_archive(
        2, *(page(2, name, name.encode()) for name in "abc"), page(2, "cut", noise)
    )
    header, a, b, c, last = map(gzip.compress, parts)
    header, b = (member[:-8] + bytes(8) for member in (header, b))
    _, warc_df = convert_and_read_warc(
        spark, tmp_path, {"a.arc.damaged": [header, a, b, c, last[:2000]]}
    )
    *intact, partial, first, second = values(warc_df, "url", "truncated", "payload")
    assert intact == [
        (f"http://example.org/{name}", None, name.encode()) for name in "ac"
    ]
    assert (
        partial[1] == "unspecified"
        and len(partial[2]) > 1000
        and noise.startswith(partial[2])
    )
    assert {first, second} == {
        (arc.UNPARSED_URL, None, member) for member in (header, b)
    }


def test_corruption_or_truncation_at_any_offset_leaves_adjacent_members_intact():
    texts = [b"before " * 20, b"the damaged one " * 20, b"after " * 20]
    before, member, after = map(gzip.compress, texts)
    for i in range(len(member)):
        for corrupted in (
            member[:i],
            member[:i] + bytes([member[i] ^ 0xFF]) + member[i + 1 :],
        ):
            segments = inflating.iter_segments(before + corrupted + after)
            recovered = b"".join(
                stream.read() for is_readable, stream in segments if is_readable
            )
            assert recovered in (b"".join(texts), texts[0] + texts[2])


def test_large_non_archive_file_is_split_into_bounded_records(spark, tmp_path):
    size = arc.MAX_UNPARSED_BYTES
    index, _ = convert_and_read_warc(
        spark, tmp_path, {"disk.img.gz": [bytes(2 * size + 5)]}
    )
    assert values(index, "arc_offset", "payload_bytes") == [
        (0, size),
        (size, size),
        (2 * size, 5),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert [df.count() for df in convert_and_read_warc(spark, tmp_path, {})] == [0, 0]


def test_reader_detects_tampered_block_and_rejects_non_warc_files(spark, tmp_path):
    record = gzip.decompress(
        warc.encode_record({"record_type": "resource"}, b"original")
    )
    with_folded_header = record.replace(b"WARC-Type: ", b"warc-type:\r\n\t")
    (tmp_path / "a.warc").write_bytes(
        with_folded_header + record.replace(b"original", b"tampered")
    )
    warc_df = warc.read_warc(spark, str(tmp_path))
    assert values(warc_df, "payload", "record_type", "is_intact") == [
        (b"original", "resource", True),
        (b"tampered", "resource", False),
    ]
    (tmp_path / "b.warc").write_text("something else")
    with pytest.raises(Exception, match="where a record should begin"):
        warc.read_warc(spark, str(tmp_path)).collect()
