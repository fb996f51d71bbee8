"""Check that every query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lapworks import catalogue
from tests.compare import assert_same_rows, connect, fetch

QUERIES = catalogue.queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & catalogue.list_sql_files().keys())
# Together, these queries cover every operator with a separate code path for large groups.
SIZE_AWARE_QUERIES = [
    "race_only_report",
    "standings_csv_export",
    "driver_lap_counts",
    "lap_time_outliers",
    "standings_countback",
    "season_roster",
    "driver_careers",
    "teammate_comparison",
    "pit_stops",
    "lap_chart",
    "caution_periods",
    "lap_telemetry",
]
CASES = [
    *(
        (name, "spark", dir_fixture)
        for dir_fixture in ("data_dir", "awkward_dir")
        for name in QUERIES_WITH_SQL
    ),
    *((name, "cramped_spark", "awkward_dir") for name in SIZE_AWARE_QUERIES),
]


@pytest.fixture(scope="module")
def outcomes(request):
    """Run the selected cases in a thread pool, since one small query cannot use all cores."""

    def check_query(name, spark, input_dir):
        expected = fetch(connect(input_dir), catalogue.load_query_sql(name))
        assert len(expected) > 0, "the tables do not exercise this query"
        assert_same_rows(QUERIES[name](spark, input_dir), expected)

    items = [item for item in request.session.items if "outcomes" in item.fixturenames]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(check_query, case[0], *map(request.getfixturevalue, case[1:]))
        for case in (item.callspec.params["case"] for item in items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(outcomes, case):
    outcomes[case].result()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
