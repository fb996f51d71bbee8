"""Tests that approximate statistics match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from lapworks.catalogue import prepend_ctes
from lapworks.quality import queries, sketches
from tests.builders import values
from tests.compare import connect


def run_exact_query(input_dir, sql):
    statement = f"-- uses: typed_laps\nWITH laps AS (FROM typed_laps WHERE origin = 'bronze') {sql}"
    return connect(input_dir).sql(prepend_ctes(statement)).fetchall()


def test_approx_quantiles_have_at_most_one_percent_rank_error(spark, any_dir):
    groups = run_exact_query(
        any_dir,
        "SELECT season, coalesce(nullif(tyre_compound, ''), 'UNKNOWN'), list_sort(list(lap_time))"
        " FROM laps WHERE lap_time > 0 GROUP BY ALL",
    )
    times_by_group = {
        (season, compound): sorted_times for season, compound, sorted_times in groups
    }
    rows = queries.approx_lap_time_quantiles(spark, any_dir).collect()
    assert len(rows) == len(times_by_group) * len(sketches.PERCENTILES)
    for season, compound, pct, count, lap_time in rows:
        sorted_times = times_by_group[season, compound]
        assert count == len(sorted_times) and lap_time in sorted_times
        assert 100 * bisect_left(sorted_times, lap_time) <= (pct + 1) * count
        assert 100 * bisect_right(sorted_times, lap_time) >= (pct - 1) * count


def test_approx_distinct_counts_are_within_five_percent(spark, any_dir):
    expected_rows = run_exact_query(
        any_dir,
        "SELECT coalesce(season::VARCHAR, 'all'), count(*),"
        " count(DISTINCT (series_id, driver)) FILTER (driver <> ''),"
        " count(DISTINCT nullif(team, '')) FROM laps GROUP BY ROLLUP (season)",
    )
    rows = queries.approx_distinct_drivers(spark, any_dir).collect()
    for row, expected in zip(sorted(rows), sorted(expected_rows), strict=True):
        assert row[:2] == expected[:2] and row[2:] == pytest.approx(
            expected[2:], rel=0.05, abs=2
        )


def test_approx_frequent_teams_has_no_false_negatives(spark, any_dir):
    counts = dict(
        run_exact_query(any_dir, "SELECT team, count(team) FROM laps GROUP BY team")
    )
    total = sum(counts.values())
    rows = queries.approx_frequent_teams(spark, any_dir).collect()
    assert {row.team for row in rows} >= {
        team for team in counts if counts[team] >= total / 100
    }
    for team, estimate, total_rows in rows:
        assert total_rows == total and counts[team] >= total / 200
        assert abs(estimate - counts[team]) <= total / 200


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    bronze_df = spark.range(0, 300_000, 1, 4).selectExpr(
        "1L AS series_id",
        "2026 AS season",
        "string(id) AS driver",
        "if(id % 3 = 0, 'huge', if(id % 90 = 1, 'large', string(id))) AS team",
    )
    assert values(sketches.find_frequent_teams(bronze_df), "team") == ["huge", "large"]
    estimates = values(
        sketches.estimate_distinct_drivers_and_teams(bronze_df), "drivers"
    )
    assert estimates == pytest.approx([300_000] * 2, rel=0.05)
    duplicated_df = bronze_df.union(bronze_df).repartition(3)
    assert (
        values(sketches.estimate_distinct_drivers_and_teams(duplicated_df), "drivers")
        == estimates
    )
