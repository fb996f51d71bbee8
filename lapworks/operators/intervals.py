"""Point-in-interval range joins and numbering of consecutive runs (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapworks.functions.clauses import CUMULATIVE_FRAME, over

# Bin IDs wrap around at this count, which caps how many times a very long interval is replicated.
BIN_COUNT = 1024


def bin_expr(at: str, slot_width: int) -> str:
    """Return SQL for a point's bin ID, as used by `join_points_to_intervals`."""
    return f"pmod(({at}) div {slot_width}, {BIN_COUNT})"


def join_points_to_intervals(
    points: DataFrame,
    intervals: DataFrame,
    join_keys: Sequence[str],
    *,
    at: str,
    start: str,
    end: str,
    slot_width: int,
    slot: str | None = None,
) -> DataFrame:
    """Join each point to every interval with the same key that contains it, bounds inclusive.

    `at`, `start` and `end` are integers on one axis. The axis is binned and the bin ID is added to
    the join key, so a point is compared only with nearby intervals and a hot key is spread over
    many tasks. `slot_width` affects only performance; a typical interval length works best.
    Points partitioned by `join_keys` and a `slot` column computed with `bin_expr` are not shuffled.
    """
    first_bin = f"({start}) div {slot_width}"
    last_bin = f"({end}) div {slot_width}"
    covered_bins = (
        f"sequence({first_bin}, least({last_bin}, {first_bin} + {BIN_COUNT - 1}))"
    )
    key_aliases = {name: f"_span_{name}" for name in join_keys}
    binned_intervals = (
        intervals.filter(f"{start} <= {end}")
        .selectExpr("*", f"explode({covered_bins}) AS _slot")
        .withColumnsRenamed(key_aliases)
    )
    join_conditions = [
        *(f"{name} = {alias}" for name, alias in key_aliases.items()),
        f"{slot or bin_expr(at, slot_width)} = pmod(_slot, {BIN_COUNT})",
        f"{at} >= {start} AND {at} <= {end}",
    ]
    return points.join(binned_intervals, F.expr(" AND ".join(join_conditions))).drop(
        "_slot", *key_aliases.values()
    )


def with_run_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    start_condition: str,
    output_col: str,
) -> DataFrame:
    """Number the runs of consecutive rows in each group, starting at 1.

    `start_condition` is true on a run's first row and may use `lag` over the same group and order.
    Intended for groups of bounded size, such as one car's samples or one driver's races.
    """
    return (
        df.selectExpr("*", f"{start_condition} AS _starts_run")
        .selectExpr(
            "*",
            f"count_if(_starts_run) {over(group_cols, order_by, CUMULATIVE_FRAME)} AS {output_col}",
        )
        .drop("_starts_run")
    )
