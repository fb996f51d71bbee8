"""Tests for writing, listing and reading one file per key on mounted and Hadoop filesystems."""

import re
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PythonException

from lapworks.sources import documents, mounted
from tests.builders import frame, values
from tests.plans import get_shuffle_columns

KEY_SCHEMA = {"series_id": "bigint", "name": "string"}


def write(spark, path, lines_by_key):
    rows = [
        {"series_id": series_id, "name": name, "line_order": line_order, "value": line}
        for (series_id, name), lines in lines_by_key.items()
        for line_order, line in enumerate(lines)
    ]
    schema = {**KEY_SCHEMA, "line_order": "bigint", "value": "string"}
    documents.write_documents(frame(spark, schema, rows[::-1]), path, list(KEY_SCHEMA))


def read(spark, path):
    lines_df = documents.read_documents(spark, path, KEY_SCHEMA, numbered=True)
    lines_by_key = {}
    for series_id, name, _, line in values(
        lines_df, *KEY_SCHEMA, "line_number", "value"
    ):
        lines_by_key.setdefault((series_id, name), []).append(line)
    return lines_by_key


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "site")


@pytest.fixture
def store(spark, tmp_path):
    """Return a ViewFS URI, which only Hadoop can open, for the same directory as `folder`."""
    mount_table = re.sub(r"\W|_", "", tmp_path.name)
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./lake"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/lake/site"


@pytest.fixture(params=["folder", "store"])
def any_path(request):
    return request.getfixturevalue(request.param)


def test_overwriting_document_reuses_file_path(spark, folder):
    write(spark, folder, {(1, "a"): ["old", "text"]})
    [file_path] = values(
        documents.list_documents(spark, folder, KEY_SCHEMA), "file_path"
    )
    write(spark, folder, {(1, "a"): ["new"]})
    assert [str(entry) for entry in Path(folder).rglob("*") if entry.is_file()] == [
        file_path
    ]
    assert Path(file_path).read_text() == "new\n"


def test_list_and_read_avoid_driver_side_file_listing(spark, tmp_path):
    uri = f"file://{tmp_path}/the site"
    write(spark, uri, {(series_id, "a"): ["text"] for series_id in range(40)})
    for reader in (documents.list_documents, documents.read_documents):
        df = reader(spark, uri, KEY_SCHEMA)
        assert values(df, "series_id") == list(range(40))
        assert df.inputFiles() == []


def test_special_keys_and_text_round_trip_and_upsert_preserves_other_keys(
    spark, any_path
):
    lines_by_key = {
        (-1, "../a b+c%é"): ['"Côte"', "x y", ""],
        (None, None): ["-"],
        (2, "b"): ["b"],
    }
    write(spark, any_path, lines_by_key)
    write(spark, any_path, {(2, "b"): ["new"]})
    assert read(spark, any_path) == lines_by_key | {(2, "b"): ["new"]}


def test_mounted_and_hadoop_paths_are_interchangeable(spark, folder, store):
    write(spark, store, {(1, "a"): ["old"]})
    write(spark, folder, {(1, "a"): ["new", "text"]})
    assert read(spark, folder) == read(spark, store) == {(1, "a"): ["new", "text"]}


def test_failed_write_preserves_existing_file(tmp_path):
    def failing_lines():
        yield b"half\n"
        raise OSError("disk full")

    mounted._replace_file(str(tmp_path), [b"whole\n"])
    with pytest.raises(OSError, match="disk full"):
        mounted._replace_file(str(tmp_path), failing_lines())
    assert [file.read_text() for file in tmp_path.iterdir()] == ["whole\n"]


def test_large_arrays_are_read_in_order_without_shuffle(spark, folder):
    df = spark.range(60_000).selectExpr(
        "id % 2 AS series_id", "id div 2 + 1 AS row_order", "id"
    )
    documents.write_json_arrays(df, spark.range(3).toDF("series_id"), folder)
    parsed_df = documents.read_json_arrays(
        spark, folder, {"series_id": "bigint"}, {"id": "bigint"}
    )
    assert values(parsed_df, "id", "array_index") == [
        (n, n // 2) for n in range(60_000)
    ]
    assert get_shuffle_columns(parsed_df) == []


def test_array_index_is_zero_based_on_any_filesystem(spark, any_path):
    df = spark.range(3).selectExpr("1L AS series_id", "3 - id AS row_order", "id")
    documents.write_json_arrays(df, spark.range(2).toDF("series_id"), any_path)
    parsed_df = documents.read_json_arrays(
        spark, any_path, {"series_id": "bigint"}, {"id": "bigint"}
    )
    assert values(parsed_df, "array_index", "id") == [(0, 2), (1, 1), (2, 0)]


def test_single_large_array_is_parsed_in_parallel_and_preserves_order(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(mounted, "_PIECE_BYTES", 256, raising=False)
    df = spark.range(30_000).selectExpr(
        "0L AS series_id", "id + 1 AS row_order", "id", "'é' t"
    )
    documents.write_json_arrays(df, spark.range(1).toDF("series_id"), folder)
    element_schema = {"id": "bigint", "t": "string"}
    parsed_df = documents.read_json_arrays(
        spark, folder, {"series_id": "bigint"}, element_schema
    )
    rows = values(parsed_df, "array_index", "id", "t", "spark_partition_id()")
    assert [row[:3] for row in rows] == [(n, n, "é") for n in range(30_000)]
    partition_sizes = Counter(row[3] for row in rows)
    assert (
        max(partition_sizes.values())
        < 1.5 * len(rows) / spark.sparkContext.defaultParallelism
    )


def test_chunked_read_fails_if_document_is_replaced(spark, folder, monkeypatch):
    monkeypatch.setattr(mounted, "_PIECE_BYTES", 4)
    write(spark, folder, {(1, "a"): ["a line longer than a piece", "", "end"]})
    lines_df = documents.read_documents(spark, folder, KEY_SCHEMA, numbered=True)
    assert values(lines_df, "line_number", "length(value)") == [(1, 26), (2, 0), (3, 3)]
    write(spark, folder, {(1, "a"): ["other", "text"]})
    with pytest.raises(PythonException, match="was replaced while it was being read"):
        values(lines_df, "value")


def test_writing_new_document_skips_directory_listing(tmp_path):
    with patch("os.listdir", side_effect=AssertionError("listed a new folder")):
        mounted._replace_file(f"{tmp_path}/a/b", [b"text\n"])
    assert [file.read_text() for file in (tmp_path / "a/b").iterdir()] == ["text\n"]
