"""Run lap timing jobs against a lake, or predefined queries on a directory of tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lapworks import catalogue, schemas
from lapworks.errors import JobError
from lapworks.gold import jobs as gold
from lapworks.gold import publishing
from lapworks.gold.site import publish_index
from lapworks.ingest.jobs import IngestJob
from lapworks.ingest.routing import plan_routes, release_laps
from lapworks.ingest.selection import SESSION_TYPES, IngestPolicy
from lapworks.plans.incremental import refresh_changed
from lapworks.plans.refresh import STAGES, RefreshPipeline
from lapworks.session import build_session
from lapworks.silver import jobs as silver
from lapworks.silver.cleaning import as_raw_laps
from lapworks.sources import landed
from lapworks.sources.inputs import (
    InputSelection,
    filter_seasons,
    input_path,
    read_input,
    require_rows,
)
from lapworks.sources.lake import Lake
from lapworks.streaming import ingest as live_ingest
from lapworks.streaming import telemetry as live_telemetry
from lapworks.streaming import timing as live_timing
from lapworks.streaming.streams import watch_folder
from lapworks.telemetry.briefing import EventFilter, build_event_briefing

log = logging.getLogger("lapworks")

Arguments = argparse.Namespace
STREAMS = (
    "ingest",
    "manifest",
    "pace",
    "laps",
    "board",
    "standings",
    "runs",
    "tagging",
)

_OPTIONS = {
    "--lake": dict(required=True, help="root folder or URI of the lake"),
    "--bronze-history": dict(
        help="Parquet laps stored before the lake existed; read in place"
    ),
    "--inputs": dict(
        required=True, help="folder of the delivered tables, as <name>.parquet"
    ),
    "--seasons": dict(type=int, nargs="+", help="years to process; by default all"),
    "--run-time": dict(
        type=datetime.fromisoformat, help="ISO 8601 time; by default now"
    ),
    "--run-id": dict(help="name of the run; repeating it stores nothing twice"),
    "--session-types": dict(nargs="+", choices=SESSION_TYPES, default=SESSION_TYPES),
    "--no-skip": dict(
        action="store_true", help="also take sessions that are already stored"
    ),
    "--force": dict(action="store_true", help="reload the newest completed round"),
    "--no-fallback": dict(
        action="store_true", help="fail on a session that has no laps"
    ),
    "--backfill": dict(action="store_true", help="take every missing session"),
    "--strict": dict(
        action="store_true", help="let one unusable lap fail its championship"
    ),
    "--silver-file": dict(help="Parquet file to read if the lake has no silver"),
    "--variant": dict(
        choices=["sessions", "stored-types", "pooled"], default="sessions"
    ),
    "--title": dict(default=publishing.TITLE),
    "--tagline": dict(default=publishing.TAGLINE),
    "--stages": dict(nargs="+", choices=STAGES, default=STAGES),
    "--every": dict(
        help="trigger interval such as '1 minute'; by default catch up and stop"
    ),
    "--files-per-batch": dict(type=int),
    "--output": dict(
        help="new folder for the result as Parquet; by default show its first rows"
    ),
    "--from-lake": dict(
        help="lake whose bronze takes the place of the bronze_laps table"
    ),
    "--place": dict(help="part of an event's name or venue"),
    "--session-type": dict(help="such as Q or R"),
    "--driver": dict(help="driver code"),
    "--places": dict(nargs="+", required=True, help="parts of events' names or venues"),
    "--types": dict(nargs="+", help="session types such as Q and R; by default all"),
    "--drivers": dict(nargs="+", help="driver codes; by default all"),
    "--traces": dict(required=True, help="new folder for the speed traces as Parquet"),
    "folder": dict(help="folder to read, at any depth"),
    "export": dict(choices=["reports", "standings", "laps"]),
    "stream": dict(choices=STREAMS),
    "table": dict(choices=Lake.table_names(), metavar="table"),
    "query": dict(choices=sorted(catalogue.queries()), metavar="query"),
}
_LAKE = ("--lake", "--bronze-history")
_TRACE_FILTERS = ("place", "session_type", "driver")
_COMMANDS: dict[str, tuple[Callable[[Arguments], None], Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable:
    def register(handler: Callable[[Arguments], None]) -> Callable[[Arguments], None]:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_lake(args: Arguments) -> Lake:
    return Lake(_get_spark(), args.lake, args.bronze_history)


@_register_command("refresh", *_LAKE, "--inputs", "--seasons", "--run-time", "--stages")
def _refresh(args: Arguments) -> None:
    """Run all stages from ingest to publishing. Reuse the run time to resume an interrupted run."""
    pipeline = RefreshPipeline(
        IngestJob.from_folder(
            _open_lake(args), args.inputs, args.run_time, args.seasons
        )
    )
    pipeline.run(args.stages)
    pipeline.summary().show()


@_register_command("refresh-changed", *_LAKE, "--seasons", "--run-time")
def _refresh_changed(args: Arguments) -> None:
    """Rebuild and publish only the championships whose bronze data has changed."""
    lake = _open_lake(args)
    changed = refresh_changed(lake, args.seasons)
    log.info("rebuilt %d championship(s)", changed.count())
    if not changed.isEmpty():
        reports = lake.reports.read_matching(changed, changed.columns)
        publishing.publish_reports(lake, reports, changed)
        publishing.publish_leaders(lake, args.run_time, args.seasons)
        publish_index(lake, args.seasons)


@_register_command(
    "ingest",
    *_LAKE,
    "--inputs",
    "--seasons",
    "--run-time",
    "--run-id",
    "--session-types",
    "--no-skip",
    "--force",
    "--no-fallback",
    "--backfill",
)
def _ingest(args: Arguments) -> None:
    """Ingest each championship's latest missing race and sprint into bronze."""
    policy = IngestPolicy(
        args.session_types,
        not args.no_skip,
        args.force,
        not args.no_fallback,
        args.backfill,
    )
    job = IngestJob.from_folder(
        _open_lake(args), args.inputs, args.run_time, args.seasons, policy
    )
    job.run(args.run_id).raise_on_failure()
    require_rows(job.completed(), "completed round in the schedule")


@_register_command("release", *_LAKE, "--inputs", "--run-time")
def _release(args: Arguments) -> None:
    """Release held laps into bronze once their round has taken place."""
    lake = _open_lake(args)
    schedule = read_input(_get_spark(), args.inputs, "event_schedule")
    release_laps(lake, plan_routes(lake, schedule, args.run_time), args.run_time)


@_register_command("import-text", "folder", *_LAKE, "--run-id")
def _import_text(args: Arguments) -> None:
    """Ingest laps from JSON Lines or CSV files and quarantine malformed lines."""
    lines = landed.read_lines(_get_spark(), args.folder)
    parsed = landed.parse_json_lines(lines).unionByName(landed.parse_csv_lines(lines))
    landed.store_landed(_open_lake(args), parsed, args.run_id)


@_register_command("silver", *_LAKE, "--seasons", "--strict")
def _silver(args: Arguments) -> None:
    """Build silver from bronze using the classic cleaning rules."""
    if not args.strict:
        silver.build_silver(_open_lake(args), args.seasons)
        return
    failed = silver.build_silver_strictly(_open_lake(args), args.seasons).filter(
        "bad_rows > 0"
    )
    if failed_count := failed.count():
        failed.show()
        raise JobError(
            f"{failed_count} championship(s) have unusable laps and were not written"
        )


@_register_command("corrected", *_LAKE, "--seasons")
def _corrected(args: Arguments) -> None:
    """Rebuild the laps and session results using the corrected rules."""
    lake = _open_lake(args)
    gold.store_classifications(lake, silver.build_session_laps(lake, args.seasons))


@_register_command("merge", *_LAKE, "--inputs", "--seasons")
def _merge(args: Arguments) -> None:
    """Upsert the feed's new and corrected laps into the corrected lap table."""
    feed = filter_seasons(
        read_input(_get_spark(), args.inputs, "feed_laps"), args.seasons
    )
    silver.merge_corrections(_open_lake(args), feed)


@_register_command("reports", *_LAKE, "--seasons", "--silver-file", "--variant")
def _reports(args: Arguments) -> None:
    """Build session reports from silver."""
    report_job = {
        "sessions": gold.store_reports,
        "stored-types": gold.store_reports_by_type,
        "pooled": gold.store_pooled_reports,
    }[args.variant]
    lake = _open_lake(args)
    report_job(lake, gold.load_silver(lake, args.seasons, args.silver_file))


@_register_command("standings", *_LAKE, "--seasons")
def _standings(args: Arguments) -> None:
    """Aggregate session reports into driver and team standings."""
    lake = _open_lake(args)
    gold.store_standings(lake, gold.load_reports(lake, args.seasons))
    publish_index(lake, args.seasons)


@_register_command("leader", *_LAKE, "--seasons", "--run-time", "--title", "--tagline")
def _leader(args: Arguments) -> None:
    """Publish each championship's leader as a JSON document."""
    lake = _open_lake(args)
    publishing.publish_leaders(
        lake, args.run_time, args.seasons, args.title, args.tagline
    )
    publish_index(lake, args.seasons)


@_register_command("export", "export", *_LAKE, "--seasons")
def _export(args: Arguments) -> None:
    """Export reports as JSON arrays, or standings or laps as CSV."""
    lake = _open_lake(args)
    if args.export == "reports":
        publishing.publish_reports(lake, gold.load_reports(lake, args.seasons))
        publish_index(lake, args.seasons)
    elif args.export == "standings":
        drivers = require_rows(lake.driver_standings.read(args.seasons), "standings")
        publishing.export_standings_csv(
            lake, drivers, lake.team_standings.read(args.seasons)
        )
    else:
        silver.export_for_inspection(lake, args.seasons)


@_register_command(
    "stream", "stream", *_LAKE, "--inputs", "--run-time", "--every", "--files-per-batch"
)
def _stream(args: Arguments) -> None:
    """Run a streaming job that updates a table as files arrive in the input directories."""
    lake = _open_lake(args)

    def read_stream(table_name: str) -> DataFrame:
        input_dir = input_path(args.inputs, table_name)
        return watch_folder(
            lake.spark, input_dir, schemas.INPUTS[table_name], args.files_per_batch
        )

    match args.stream:
        case "ingest":
            schedule = read_input(lake.spark, args.inputs, "event_schedule")
            job = live_ingest.route_laps
            inputs = [read_stream("feed_laps"), schedule, args.run_time]
        case "manifest":
            job = live_ingest.track_latest_attempts
            inputs = [read_stream("ingest_log")]
        case "pace":
            job = live_ingest.monitor_pace
            inputs = [read_stream("feed_laps")]
        case "laps":
            job = live_timing.keep_laps_clean
            inputs = [as_raw_laps(read_stream("feed_laps"))]
        case "board":
            job = live_timing.keep_leaderboard
            inputs = [as_raw_laps(read_stream("feed_laps"))]
        case "standings":
            job = live_timing.keep_standings
            inputs = [read_stream("bronze_laps")]
        case "runs":
            job = live_telemetry.keep_logging_runs
            inputs = [read_stream("car_samples")]
        case _:
            job = live_telemetry.tag_samples
            inputs = [read_stream("bronze_laps"), read_stream("car_samples")]
    job(lake, *inputs, every=args.every).awaitTermination()


@_register_command("compact", "table", *_LAKE, "--seasons")
def _compact(args: Arguments) -> None:
    """Compact a table's loads into one and print the directories that are no longer read."""
    table = getattr(_open_lake(args), args.table)
    for obsolete_dir in [*table.compact(args.seasons), *table.merged_folders()]:
        print(obsolete_dir)


@_register_command(
    "briefing",
    *_LAKE,
    "--inputs",
    "--seasons",
    "--places",
    "--types",
    "--drivers",
    "--traces",
    "--output",
)
def _briefing(args: Arguments) -> None:
    """Show the finishing order and best laps of matching events, and write their speed traces."""
    event_filter = EventFilter(args.places, args.seasons, args.types, args.drivers)
    _write_or_show(
        build_event_briefing(_open_lake(args), args.inputs, event_filter, args.traces),
        args.output,
    )


@_register_command(
    "query",
    "query",
    "--inputs",
    "--from-lake",
    "--seasons",
    "--place",
    "--session-type",
    "--driver",
    "--output",
)
def _query(args: Arguments) -> None:
    """Run a predefined query on a directory of tables, optionally reading laps from a lake."""
    query = catalogue.queries()[args.query]
    if (args.from_lake or args.seasons) and not catalogue.is_read_only(query):
        raise JobError(
            f"{args.query} plays a job through; to run that on a lake, use its command"
        )
    filters = {name: value for name in _TRACE_FILTERS if (value := getattr(args, name))}
    if unsupported := filters.keys() - inspect.signature(query).parameters.keys():
        raise JobError(
            f"{args.query} cannot be narrowed by {', '.join(sorted(unsupported))}"
        )
    bronze = (
        silver.load_bronze(Lake(_get_spark(), args.from_lake))
        if args.from_lake
        else None
    )
    _write_or_show(
        query(
            _get_spark(), InputSelection(args.inputs, args.seasons, bronze), **filters
        ),
        args.output,
    )


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()


@_register_command("list")
def _list(_: Arguments) -> None:
    """List the predefined queries."""
    for name, query in catalogue.queries().items():
        print(f"{name:28}{query.__doc__}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(prog="lapworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(
            run=handler, run_time=datetime.now(UTC).replace(microsecond=0)
        )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
