"""Event briefings: official results and each car's fastest lap with its speed trace."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapworks.analysis.official import get_ordered_results
from lapworks.analysis.pace import fastest_laps
from lapworks.functions.clauses import aliased_exprs
from lapworks.functions.text import normalise_code
from lapworks.ingest.schedule import find_events
from lapworks.keys import CAR_KEYS, LAP_KEYS, ROUND_KEYS
from lapworks.operators.joins import prefilter_by_keys
from lapworks.silver.cleaning import session_laps
from lapworks.sources.inputs import Seasons, filter_seasons, read_input
from lapworks.sources.lake import Lake
from lapworks.telemetry.traces import TRACE_COLUMNS, join_samples_to_laps, with_distance
from lapworks.workspace import materialize_as_parquet


@dataclass(frozen=True)
class EventFilter:
    """Briefing filters. Each place selects one round per championship; None disables a filter."""

    places: Sequence[str]
    seasons: Seasons = None
    session_types: Sequence[str] | None = None
    drivers: Sequence[str] | None = None


def build_event_briefing(
    lake: Lake, data_dir: str, event_filter: EventFilter, trace_dir: str
) -> DataFrame:
    """Return one row per searched place and car that has a result or a fastest lap.

    Traces are written to `trace_dir`, which must not already exist. Laps are read from the bronze
    table and all other inputs from `data_dir`. A car matches the driver filter if the driver code
    on either its result or its fastest lap matches.
    """
    schedule = filter_seasons(
        read_input(lake.spark, data_dir, "event_schedule"), event_filter.seasons
    )
    events = materialize_as_parquet(
        find_events(schedule, event_filter.places).selectExpr(
            "search_term", *ROUND_KEYS, "event_name"
        )
    )
    matches_session_type = _is_in_codes("session_type", event_filter.session_types)

    def read_filtered_input(table_name: str) -> DataFrame:
        df = filter_seasons(
            read_input(lake.spark, data_dir, table_name), event_filter.seasons
        )
        return df.filter(matches_session_type)

    laps = session_laps(
        prefilter_by_keys(lake.bronze.read(event_filter.seasons), events, ROUND_KEYS)
    )
    best_laps = fastest_laps(laps.filter(matches_session_type))
    results = get_ordered_results(
        prefilter_by_keys(read_filtered_input("session_results"), events, ROUND_KEYS)
    )
    cars = materialize_as_parquet(
        best_laps.selectExpr(*LAP_KEYS, "driver", "session_time", "lap_time")
        .join(results, CAR_KEYS, "full")
        .join(events, ROUND_KEYS, "left_semi")
        .filter(
            _is_in_codes("driver", event_filter.drivers)
            | _is_in_codes(normalise_code("abbreviation"), event_filter.drivers)
        )
    )

    samples = prefilter_by_keys(read_filtered_input("car_samples"), cars, CAR_KEYS)
    lap_intervals = cars.selectExpr(*LAP_KEYS, "driver", "session_time", "lap_time")
    traces = with_distance(join_samples_to_laps(lap_intervals, samples)).selectExpr(
        *TRACE_COLUMNS
    )
    traces.write.parquet(trace_dir)
    saved_traces = lake.spark.read.schema(traces.schema).parquet(trace_dir)
    trace_stats = saved_traces.groupBy(*CAR_KEYS).agg(
        *aliased_exprs(
            sample_count="count(*)",
            top_speed="max(speed)",
            distance_m="max_by(distance_m, sample_time)",
        )
    )
    return (
        cars.join(trace_stats, CAR_KEYS, "left")
        .join(events, ROUND_KEYS)
        .fillna(0, "sample_count")
        .selectExpr(
            "search_term",
            *CAR_KEYS,
            "event_name",
            "result_order",
            "abbreviation",
            "team_name",
            "finish_position",
            "driver",
            "lap_number",
            "lap_time",
            "sample_count",
            "top_speed",
            "distance_m",
        )
    )


def _is_in_codes(code_expr: str, codes: Sequence[str] | None) -> Column:
    if codes is None:
        return F.lit(True)
    return F.expr(code_expr).isin([code.strip().upper() for code in codes])
