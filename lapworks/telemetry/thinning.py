"""Error-bounded downsampling of speed traces for charts."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from lapworks.keys import CAR_KEYS
from lapworks.session import ship_module_by_value

ship_module_by_value(__name__)


def simplify_polyline(
    times: Sequence[int], values: Sequence[float], tolerance: float
) -> list[int]:
    """Return indices of the fewest points whose polyline is within `tolerance` of every value.

    This is the shortest path over admissible shortcuts (Imai and Iri, 1988). A shortcut is
    admissible if its slope lies in the intersection of the tolerance cones of all skipped points.
    """
    num_points = len(times)
    min_hops = list(range(num_points))
    predecessors = list(range(-1, num_points - 1))
    for start in range(num_points - 1):
        if min_hops[start] + 1 >= min_hops[-1]:
            continue
        min_slope, max_slope = -math.inf, math.inf
        for end in range(start + 1, num_points):
            dt = times[end] - times[start]
            dv = values[end] - values[start]
            is_admissible = end == start + 1 or min_slope <= dv / dt <= max_slope
            if is_admissible and min_hops[start] + 1 < min_hops[end]:
                min_hops[end], predecessors[end] = min_hops[start] + 1, start
            min_slope = max(min_slope, (dv - tolerance) / dt)
            max_slope = min(max_slope, (dv + tolerance) / dt)
            if min_slope > max_slope or not math.isfinite(dv):
                break
    path = [num_points - 1]
    while path[-1] > 0:
        path.append(predecessors[path[-1]])
    return path[::-1]


def simplify_traces(traces: DataFrame, tolerance_kmh: float = 5.0) -> DataFrame:
    """Downsample each lap's trace to the fewest samples that keep speed error within tolerance."""
    # Leave a small margin so floating-point error cannot push a boundary point over the limit.
    tolerance = tolerance_kmh * (1 - 1e-9)

    def downsample_trace(trace: pa.Table) -> pa.Table:
        trace = trace.sort_by("sample_time")
        times = trace["sample_time"].to_pylist()
        speeds = trace["speed"].to_pylist()
        return trace.take(simplify_polyline(times, speeds, tolerance))

    points = traces.selectExpr(*CAR_KEYS, "sample_time", "speed", "distance_m")
    return points.groupBy(*CAR_KEYS).applyInArrow(downsample_trace, points.schema)
