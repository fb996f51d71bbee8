"""Merge-on-read tables with atomic loads, so an interrupted write leaves them unchanged.

Each load is a regular Spark write to a new directory, committed once Spark writes its
`_SUCCESS` marker. Reads filter out rows superseded by later loads:

    <table>/rows/load=<n>/change=<append|upsert|replace>/run=<id>/season=<year>/part-...
    <table>/replaced/load=<n>/part-...      key list: championships overwritten by a replace load
    <table>/runs/<id>                       the number of the load started by this run ID

Overwriting one partition per session or championship would be simpler, but it is not atomic,
cannot replace rows with an empty result, and needs more directories than a file system can list.
Each table supports only one writer at a time.
"""

import math
import re
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count, takewhile
from posixpath import basename, dirname
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lapworks import files
from lapworks.functions.clauses import aliased_exprs
from lapworks.keys import CHAMPIONSHIP_KEYS, ROUND_KEYS
from lapworks.operators.joins import null_safe_join
from lapworks.schemas import CHAMPIONSHIP_KEY, Schema, to_ddl
from lapworks.sources.inputs import Seasons, filter_seasons, empty_dataframe
from lapworks.workspace import checkpoint

# Number of loads in one tier that triggers compaction into a single load of the next tier.
LOADS_PER_MERGE = 4
# Maximum series IDs per season in an IN predicate. Above this, reads use a range predicate.
MAX_LISTED_SERIES = 1000

_RUN_ID = r"[A-Za-z0-9_][A-Za-z0-9_.-]*"
_LOAD_FOLDER = re.compile(rf".*/load=(\d+)/change=(\w+)/run=({_RUN_ID})")
_MERGE_RUN = re.compile(r"merged-tier(\d+)-since(\d+)")
_LOAD_NUMBER = {"load": "bigint"}


def new_run_id() -> str:
    """Generate a unique run ID."""
    return f"run-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Load:
    """A committed write. Load numbers increase monotonically."""

    folder: str
    number: int
    change: str
    run: str

    @property
    def tier(self) -> int:
        """The compaction tier, or 0 if this load was not produced by a merge."""
        return int(match[1]) if (match := _MERGE_RUN.fullmatch(self.run)) else 0

    @property
    def since(self) -> int:
        """The number of the oldest load merged into this one, or its own number if none."""
        return (
            int(match[2]) if (match := _MERGE_RUN.fullmatch(self.run)) else self.number
        )


@dataclass(frozen=True)
class Table:
    """A table with a declared schema, partitioned by season.

    `key` is the upsert key. Each file is sorted by `sort_by`; with `is_ordered`, rows are also
    sorted across each partition's files in file name order. `history` holds external rows that
    predate the first load; they are read in place and never copied.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str] = tuple(CHAMPIONSHIP_KEYS)
    sort_by: Sequence[str] = ("series_id",)
    split_by: Sequence[str] = ()
    is_ordered: bool = False
    file_format: str = "parquet"
    history: DataFrame | None = None
    hidden_from: float = math.inf

    def append(self, df: DataFrame, run: str | None = None) -> Load:
        """Append rows. The write is idempotent for a given `run`."""
        return self._write(df, "append", run)

    def upsert(self, df: DataFrame, run: str | None = None) -> Load:
        """Upsert `df`, replacing all existing rows with a matching key."""
        return self._write(df, "upsert", run)

    def replace(self, df: DataFrame, championships: DataFrame) -> Load:
        """Overwrite the given championships with `df`, clearing any that have no rows in it."""
        return self._write(df, "replace", None, championships)

    def read(self, seasons: Seasons = None) -> DataFrame:
        """Read a snapshot unaffected by later writes. A table never written to is empty."""
        return self._current(seasons).selectExpr(*self.schema)

    def before(self, load: Load) -> Self:
        """Return a view of the table as it was before `load`, for reading only."""
        return replace(self, hidden_from=load.number)

    def read_near(
        self, other_df: DataFrame, key: Sequence[str] = tuple(ROUND_KEYS)
    ) -> DataFrame:
        """Read a superset of the current rows that match `other_df` on `key`.

        Partitions are pruned to the seasons in `other_df`, and its series and round range are
        pushed down to the scan. Files are sorted by series, so a small batch skips most of a
        large table. The series, season and round in `other_df` must not be null.
        """
        if self.is_new():
            return empty_dataframe(self.spark, self.schema)
        round_expr = "round_number" if "round_number" in key else "NULL"
        bounds_exprs = aliased_exprs(
            listed=f"slice(collect_set(series_id), 1, {MAX_LISTED_SERIES + 1})",
            series="concat(min(series_id), ' AND ', max(series_id))",
            rounds=f"concat(min({round_expr}), ' AND ', max({round_expr}))",
        )
        season_bounds = other_df.groupBy("season").agg(*bounds_exprs).collect()
        championship_filters = ["false"]
        row_filters = ["false"]
        for season, series_ids, series_range, round_range in season_bounds:
            series_filter = f"IN ({', '.join(map(str, series_ids))})"
            series_filter = (
                series_filter
                if len(series_ids) <= MAX_LISTED_SERIES
                else f"BETWEEN {series_range}"
            )
            championship_filters.append(
                f"season = {season} AND series_id {series_filter}"
            )
            round_filter = (
                f"round_number BETWEEN {round_range}" if round_range else "true"
            )
            row_filters.append(f"{championship_filters[-1]} AND {round_filter}")
        key_filters = (
            row_filters if "round_number" in self.key else championship_filters
        )
        df = self._current(
            [row.season for row in season_bounds], " OR ".join(key_filters)
        )
        return df.filter(" OR ".join(row_filters)).selectExpr(*self.schema)

    def read_matching(self, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Read only the current rows that match `other_df` on `key`."""
        keys_df = other_df.selectExpr(*key).distinct()
        return null_safe_join(self.read_near(other_df, key), keys_df, key, "left_semi")

    def rows_of(self, *loads: Load) -> DataFrame:
        """Read the rows written by the given loads."""
        return self._scan([load.folder for load in loads]).selectExpr(*self.schema)

    def replaced(self, seasons: Seasons = None) -> DataFrame:
        """Return the championships overwritten or cleared since the first load."""
        return self._lists(self.loads()[1:], seasons).selectExpr(*CHAMPIONSHIP_KEYS)

    def is_new(self) -> bool:
        """Return whether the table has no history and has never been written to."""
        return self.history is None and not self._numbers()

    def loads(self) -> list[Load]:
        """List committed loads, oldest first, excluding those merged into a later load."""
        committed: list[Load] = []
        for number in reversed(self._numbers()):
            if (not committed or number < committed[-1].since) and (
                load := self._finished(number)
            ):
                committed.append(load)
        return committed[::-1]

    def load_of(self, run: str) -> Load | None:
        """Return the load committed by `run`, if any."""
        number = files.read_marker(self.spark, f"{self.path}/runs/{run}")
        return self._finished(int(number)) if number else None

    def merge_recent(self) -> None:
        """Compact the latest loads once a tier is full, for tables with many small writes.

        Rewrites per row and loads opened per read both grow logarithmically with the number of
        writes. Merged loads are range partitioned and sorted, so reads can skip most of their data.
        """
        for tier in count():
            recent_loads = _latest_mergeable_loads(self.loads(), tier)
            if sum(load.tier == tier for load in recent_loads) < LOADS_PER_MERGE:
                return
            oldest_load = recent_loads[-1]
            df = self._scan(list(self._live_folders(recent_loads, None)))
            if oldest_load.change == "upsert":
                df = _drop_superseded(df, df, self.key)
            run = f"merged-tier{tier + 1}-since{oldest_load.since}"
            self._write(self._in_ranges(df), oldest_load.change, run)

    def list_first_load(self, championships: DataFrame) -> None:
        """Write the key list for the preceding replace if it was the table's first load.

        Only later loads get a key list automatically. Without one, `retire_superseded` has to
        scan the data.
        """
        first_load, *later_loads = self.loads()
        if not later_loads and not files.exists(
            self.spark, self._list_folder(first_load.number)
        ):
            championships.selectExpr(*CHAMPIONSHIP_KEYS).write.parquet(
                self._list_folder(first_load.number)
            )

    def retire_superseded(self, seasons: Seasons = None) -> list[str]:
        """Mark season partitions with no current rows as retired, so reads skip them.

        Returns the newly retired paths. Nothing is deleted here; they can be expired once no
        running job reads them.
        """
        loads = self.loads()
        if len(loads) < 2:
            return []
        folders = self._live_folders(loads[:-1], seasons)
        active_df = (
            self._holders(loads, folders, seasons).select("load", "season").distinct()
        )
        active_partitions = {
            (number, _season_folder(year)) for number, year in active_df.collect()
        }
        superseded = [
            path
            for path, number in folders.items()
            if (number, basename(path)) not in active_partitions
        ]
        for folder in superseded:
            files.write_marker(self.spark, f"{folder}/_RETIRED")
        return superseded

    def merged_folders(self) -> list[str]:
        """List the directories of loads merged into later ones. These can also be expired."""
        merged_ranges = [range(load.since, load.number) for load in self.loads()]
        merged_numbers = (
            number
            for number in self._numbers()
            if any(number in span for span in merged_ranges)
        )
        return [f"{self.path}/rows/load={number}" for number in merged_numbers]

    def compact(self, seasons: Seasons = None) -> list[str]:
        """Rewrite the given seasons as a single load and retire the superseded partitions."""
        if not self.loads():
            return []
        df = self.read(seasons)
        self.replace(df.hint("rebalance", *CHAMPIONSHIP_KEYS), df)
        return self.retire_superseded(seasons)

    def _write(
        self,
        df: DataFrame,
        change: str,
        run: str | None,
        replaced_df: DataFrame | None = None,
    ) -> Load:
        # Timestamp-based numbers preserve load order even after old loads have been expired.
        number = max(time.time_ns() // 1000, max(self._numbers(), default=0) + 1)
        if run is not None:
            if not re.fullmatch(_RUN_ID, run):
                raise ValueError(
                    f"a run id may hold letters, digits and '_.-' only, not {run!r}"
                )
            if existing_load := self.load_of(run):
                return existing_load
            files.write_marker(self.spark, f"{self.path}/runs/{run}", str(number))
        if replaced_df is not None and not self.is_new():
            championships = replaced_df.selectExpr(*CHAMPIONSHIP_KEYS).distinct()
            championships.write.parquet(self._list_folder(number))

        run = run or new_run_id()
        folder = f"{self.path}/rows/load={number}/change={change}/run={run}"
        df = df.selectExpr(*self.schema)
        (
            (self._in_ranges(df) if self.is_ordered else df)
            .sortWithinPartitions("season", *self.split_by, *self.sort_by)
            .write.partitionBy("season", *self.split_by)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .option("ignoreNullFields", False)
            .save(folder, self.file_format)
        )
        return Load(folder, number, change, run)

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange("season", *self.split_by, *self.sort_by)

    def _numbers(self) -> list[int]:
        """Return all visible load numbers, committed or not, from a single directory listing."""
        folders = files.glob(self.spark, f"{self.path}/rows/load=*")
        numbers = (int(folder.rpartition("=")[2]) for folder in folders)
        return sorted(number for number in numbers if number < self.hidden_from)

    def _finished(self, number: int) -> Load | None:
        markers = files.glob(self.spark, f"{self.path}/rows/load={number}/*/*/_SUCCESS")
        match = markers and _LOAD_FOLDER.fullmatch(dirname(markers[0]))
        return Load(match[0], int(match[1]), match[2], match[3]) if match else None

    def _live_folders(self, loads: Sequence[Load], seasons: Seasons) -> dict[str, int]:
        """Map the given seasons' committed, non-retired partition paths to their load numbers."""
        if not loads:
            return {}
        load_numbers = {load.folder: load.number for load in loads}
        season_folders = None if seasons is None else set(map(_season_folder, seasons))
        pattern = f"{self.path}/rows/load={{{','.join(map(str, load_numbers.values()))}}}/*/*/season=*"
        retired = {
            dirname(marker) for marker in files.glob(self.spark, f"{pattern}/_RETIRED")
        }
        return {
            folder: load_numbers[dirname(folder)]
            for folder in files.glob(self.spark, pattern)
            if folder not in retired
            and (season_folders is None or basename(folder) in season_folders)
        }

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = self.schema | _LOAD_NUMBER
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "basePath", f"{self.path}/rows"
        )
        return reader.load(list(folders), self.file_format).drop("change", "run")

    def _list_folder(self, number: int) -> str:
        return f"{self.path}/replaced/load={number}"

    def _lists(self, loads: Sequence[Load], seasons: Seasons) -> DataFrame:
        """Read the championship keys overwritten by the replace loads in `loads`."""
        schema = CHAMPIONSHIP_KEY | _LOAD_NUMBER
        base_path = f"{self.path}/replaced"
        paths = [
            self._list_folder(load.number) for load in loads if load.change == "replace"
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", base_path)
        return filter_seasons(reader.parquet(*paths), seasons)

    def _holders(
        self, loads: list[Load], folders: dict[str, int], seasons: Seasons
    ) -> DataFrame:
        """Find the `load` and `season` of current rows, preferring key lists to data scans."""
        min_load_number = min(folders.values(), default=math.inf)
        first_has_key_list = files.exists(
            self.spark, f"{self._list_folder(loads[0].number)}/_SUCCESS"
        )
        later_loads = [
            load
            for load in (loads if first_has_key_list else loads[1:])
            if load.number >= min_load_number
        ]
        if any(load.change == "upsert" for load in later_loads):
            return self._current(seasons)
        replace_numbers = {
            load.number for load in later_loads if load.change == "replace"
        }
        scanned_df = self._scan(
            [path for path, number in folders.items() if number not in replace_numbers]
        )
        replaced_keys_df = self._lists(later_loads, seasons)
        all_keys_df = replaced_keys_df.unionByName(
            scanned_df.select(replaced_keys_df.columns).distinct()
        )
        return _drop_superseded(all_keys_df, replaced_keys_df, CHAMPIONSHIP_KEYS)

    def _current(self, seasons: Seasons, key_filter: str = "true") -> DataFrame:
        """Read the current rows whose keys satisfy `key_filter`, including the `load` column."""
        loads = self.loads()
        folders = self._live_folders(loads, seasons)
        df = scanned_df = self._scan(list(folders)).filter(key_filter)
        if self.history is None:
            # A load can only supersede older rows, so after a full rebuild this is a plain scan.
            min_load_number = min(folders.values(), default=math.inf)
            loads = [load for load in loads if load.number > min_load_number]
        else:
            history_df = filter_seasons(self.history, seasons).filter(key_filter)
            df = history_df.selectExpr("*", "0L AS load").unionByName(df)

        upsert_numbers = [str(load.number) for load in loads if load.change == "upsert"]
        if upsert_numbers:
            updates_df = scanned_df.filter(f"load IN ({', '.join(upsert_numbers)})")
            df = _drop_superseded(df, updates_df, self.key)
        if any(load.change == "replace" for load in loads):
            df = _drop_superseded(df, self._lists(loads, seasons), CHAMPIONSHIP_KEYS)
        return df


def get_championships_to_replace(tables: Sequence[Table], df: DataFrame) -> DataFrame:
    """Return the distinct championship keys in `df`, checkpointed for reuse across tables.

    If all tables are new there is nothing to replace, so the keys are not materialized.
    """
    championships = df.selectExpr(*CHAMPIONSHIP_KEYS).distinct()
    return (
        championships
        if all(table.is_new() for table in tables)
        else checkpoint(championships)
    )


def _latest_mergeable_loads(loads: Sequence[Load], max_tier: int) -> list[Load]:
    """Return the trailing loads up to `max_tier`, all appends or all upserts, newest first."""

    def is_mergeable(load: Load) -> bool:
        return load.tier <= max_tier and load.change == loads[-1].change != "replace"

    return list(takewhile(is_mergeable, reversed(loads)))


def _season_folder(year: int | None) -> str:
    return f"season={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"


def _drop_superseded(
    df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows whose key appears in `updates_df` with a higher load number."""
    latest_df = updates_df.groupBy(*key).agg(*aliased_exprs(latest_load="max(load)"))
    return null_safe_join(df, latest_df, key, "left_anti", "load < latest_load")
