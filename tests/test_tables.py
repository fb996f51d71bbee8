"""Tests for table storage: write modes, atomicity, idempotency and compaction."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from lapworks.keys import ROUND_KEYS
from lapworks.schemas import ROUND_KEY
from lapworks.sources import tables
from lapworks.sources.tables import Table
from lapworks.workspace import create_scratch_folder, shared_folder
from tests.builders import frame, values

SCHEMA = {**ROUND_KEY, "note": "string"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "some notes"), SCHEMA, key=ROUND_KEYS)


@pytest.fixture
def notes(spark):
    return lambda *rows: frame(spark, SCHEMA, [dict(zip(SCHEMA, row)) for row in rows])


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert table.read().isEmpty()
    assert dict(table.read().dtypes) == SCHEMA


def test_upsert_replaces_rows_with_matching_keys_and_append_keeps_them(table, notes):
    table = replace(table, history=notes((1, 2026, 1, "old"), (1, 2026, 2, "kept")))
    table.append(notes((1, 2026, 1, "added"), (1, None, None, "old without a key")))
    table.upsert(notes((1, 2026, 1, "new"), (1, None, None, "new without a key")))
    table.append(notes((1, 2026, 1, "added later")))
    assert values(table.read(), "note") == [
        "added later",
        "kept",
        "new",
        "new without a key",
    ]


def test_replace_overwrites_only_selected_championships(table, notes):
    table.append(
        notes(
            (1, 2026, 1, "a"), (1, 2026, 2, "b"), (2, 2026, 1, "c"), (1, 2025, 1, "d")
        )
    )
    snapshot_df = table.read()
    table.replace(notes((1, 2026, 3, "e")), notes((1, 2026), (2, 2026)))
    assert values(table.read(), "note") == ["d", "e"]
    assert values(table.read([2026]), "note") == ["e"]
    assert values(snapshot_df, "note") == ["a", "b", "c", "d"]


def test_key_lookup_prunes_season_partitions(table, notes):
    stored_rows = [
        (1, 2025, 1, "a"),
        (1, 2026, 1, "b"),
        (2, 2026, 2, "c"),
        (3, 2026, 3, "d"),
    ]
    table.append(notes(*stored_rows, (4, 2026, 1, "e")))
    keys_df = notes((1, 2026, 1), (3, 2026, 3), (3, 2026, 3), (1, 2027, 1))
    assert values(table.read_matching(keys_df, ROUND_KEYS), "note") == ["b", "d"]
    assert all("season=2026" in path for path in table.read_near(keys_df).inputFiles())
    assert table.read_matching(notes(), ROUND_KEYS).isEmpty()


def test_failed_write_leaves_table_unchanged(table, notes):
    table.append(notes((1, 2026, 1, "old")))
    new_df = notes((1, 2026, 1, "new"), (1, 2026, 2, "fails"))
    failing_df = new_df.repartition(2).filter(
        "note <> 'fails' OR raise_error('stopped') IS NULL"
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df, new_df)
    assert values(table.read(), "note") == ["old"]


def test_load_without_success_marker_is_ignored(table, notes):
    table.append(notes((1, 2026, 1, "old")))
    load = table.upsert(notes((1, 2026, 1, "new")), "nightly")
    Path(load.folder, "_SUCCESS").unlink()
    assert values(table.read(), "note") == ["old"]
    table.upsert(notes((1, 2026, 1, "new")), "nightly")
    assert values(table.read(), "note") == ["new"]


def test_append_is_idempotent_per_run_id(table, notes):
    table.append(notes((1, 2026, 1, "once")), "batch-7")
    retried_load = table.append(notes((1, 2026, 1, "twice")), "batch-7")
    assert (
        values(table.read(), "note")
        == values(table.rows_of(retried_load), "note")
        == ["once"]
    )
    with pytest.raises(ValueError, match="run id"):
        table.append(notes(), "../elsewhere")


def test_retired_partitions_are_skipped_but_not_deleted(table, notes):
    first_load = table.append(
        notes((1, 2025, 1, "a"), (1, 2026, 1, "b"), (1, None, 1, "c"))
    )
    table.upsert(notes((1, 2026, 1, "d")))
    assert [path.removeprefix("file:") for path in table.retire_superseded()] == [
        f"{first_load.folder}/season=2026"
    ]
    assert values(table.read(), "note") == ["a", "c", "d"]

    table.compact()
    assert values(table.read(), "note") == ["a", "c", "d"]
    latest_load_dir = f"load={table.loads()[-1].number}"
    assert all(latest_load_dir in path for path in table.read().inputFiles())
    assert list(Path(first_load.folder).rglob("*.parquet"))


def test_rebuilds_are_retired_using_key_lists_without_scanning_data(table, notes):
    table.append(notes((1, 2026, 1, "a")))
    replacement_df = notes((1, 2026, 1, "b"), (2, 2026, 1, "c"))
    rebuild_load = table.replace(replacement_df, replacement_df)
    for file in Path(rebuild_load.folder).rglob("*.parquet"):
        file.write_text("damaged on purpose")
    for series_id, is_superseded in ((1, False), (2, True)):
        table.replace(notes((series_id, 2026, 1, "new")), notes((series_id, 2026)))
        assert (rebuild_load.folder in str(table.retire_superseded())) == is_superseded
    assert values(table.read(), "note") == ["new", "new"]


def test_first_load_with_key_list_is_retired_without_scanning_data(table, notes):
    initial_df = notes((1, 2026, 1, "a"), (1, 2026, 1, "a"), (None, 2026, 1, "b"))
    first_load = table.replace(initial_df, initial_df)
    table.list_first_load(initial_df)
    for file in Path(first_load.folder).rglob("*.parquet"):
        file.write_text(
            "damaged on purpose"
        )  # Deliberately corrupt the file so any read fails.
    for series_id, is_superseded in ((1, False), (None, True)):
        table.replace(notes((series_id, 2026, 1, "new")), notes((series_id, 2026)))
        assert (first_load.folder in str(table.retire_superseded())) == is_superseded
    assert values(table.read(), "note") == ["new", "new"]


@pytest.mark.parametrize("change", ["append", "upsert"])
def test_tiered_compaction_preserves_rows_and_run_ids(
    table, notes, monkeypatch, change
):
    monkeypatch.setattr(tables, "LOADS_PER_MERGE", 2)
    write = getattr(table, change)
    for batch_number in range(7):
        write(
            notes((1, 2026, batch_number % 3, f"note {batch_number}")),
            f"batch-{batch_number}",
        )
        table.merge_recent()
    write(notes((1, 2026, 9, "a batch done again")), "batch-2")
    assert [load.tier for load in table.loads()] == [2, 1, 0] and len(
        table.merged_folders()
    ) == 8
    expected_batches = range(7) if change == "append" else range(4, 7)
    assert values(table.read(), "note") == [
        f"note {batch_number}" for batch_number in expected_batches
    ]


def test_key_lookup_falls_back_to_range_filter_for_many_series(
    table, notes, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LISTED_SERIES", 2)
    table.append(notes(*((series_id, 2026, 1, "") for series_id in range(9))))
    keys_df = notes(*((series_id, 2026, 1) for series_id in (1, 3, 4, 7)))
    assert values(table.read_matching(keys_df, ROUND_KEYS), "series_id") == [1, 3, 4, 7]


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    assert create_scratch_folder(spark) != create_scratch_folder(spark)
    assert create_scratch_folder(spark).startswith(shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
