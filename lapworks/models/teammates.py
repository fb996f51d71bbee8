"""Connected components of drivers linked through shared teams.

The graph is bipartite: drivers link to team-seasons rather than to each other, so a team of any
size adds only one edge per member. A small series uses breadth-first search in a single task,
and a large series uses join-based label propagation.
"""

from collections import defaultdict, deque

import pyarrow as pa
from pyspark.sql import DataFrame

from lapworks.functions.clauses import aliased_exprs
from lapworks.keys import CHAMPIONSHIP_KEYS, DRIVER_KEYS
from lapworks.operators.groups import transform_by_group_size
from lapworks.operators.joins import null_safe_join, with_group_aggregates
from lapworks.schemas import to_ddl
from lapworks.session import ship_module_by_value
from lapworks.workspace import checkpoint

ship_module_by_value(__name__)

_TEAM_KEY = [*CHAMPIONSHIP_KEYS, "team"]
_COMPONENTS_SCHEMA = {
    "series_id": "bigint",
    "driver": "string",
    "group_driver": "string",
    "group_size": "bigint",
    "hops": "bigint",
}


def find_teammate_components(results: DataFrame) -> DataFrame:
    """Return each driver's component, labelled by its lowest driver code, and hops to that root."""
    memberships = (
        results.filter("driver IS NOT NULL").selectExpr(*_TEAM_KEY, "driver").distinct()
    )
    return transform_by_group_size(
        memberships,
        ["series_id"],
        ordinary=lambda df: df.groupBy("series_id").applyInArrow(
            _find_series_components, to_ddl(_COMPONENTS_SCHEMA)
        ),
        large=_propagate_labels,
    )


def _find_series_components(memberships: pa.Table) -> pa.Table:
    teams_by_driver = defaultdict(list)
    drivers_by_team = defaultdict(list)
    for row in memberships.to_pylist():
        team_key = row["season"], row["team"]
        teams_by_driver[row["driver"]].append(team_key)
        if row["team"] is not None:
            drivers_by_team[team_key].append(row["driver"])

    series_id = memberships["series_id"][0].as_py()
    rows_by_driver = {}
    for root in sorted(teams_by_driver):
        if root in rows_by_driver:
            continue
        hops, queue = {root: 0}, deque([root])
        while queue:
            driver = queue.popleft()
            for team_key in teams_by_driver[driver]:
                unvisited = [
                    teammate
                    for teammate in drivers_by_team.pop(team_key, ())
                    if teammate not in hops
                ]
                hops.update(dict.fromkeys(unvisited, hops[driver] + 1))
                queue.extend(unvisited)
        rows_by_driver.update(
            {
                member: (series_id, member, root, len(hops), hops[member])
                for member in hops
            }
        )
    return pa.table(
        [list(column) for column in zip(*rows_by_driver.values())],
        names=list(_COMPONENTS_SCHEMA),
    )


def _propagate_labels(memberships: DataFrame) -> DataFrame:
    """Propagate the minimum (root driver, hops) label between teammates until convergence."""
    edges = checkpoint(memberships.filter("team IS NOT NULL"))
    labels = checkpoint(
        memberships.selectExpr(*DRIVER_KEYS)
        .distinct()
        .selectExpr(
            "*", "struct(driver AS first, 0L AS hops) AS label", "true AS changed"
        )
    )
    while not labels.filter("changed").isEmpty():
        team_labels = (
            edges.join(labels.filter("changed"), DRIVER_KEYS)
            .groupBy(*_TEAM_KEY)
            .agg(
                *aliased_exprs(
                    offer="min(struct(label.first AS first, label.hops + 1 AS hops))"
                )
            )
        )
        candidate_labels = (
            null_safe_join(edges, team_labels, _TEAM_KEY)
            .groupBy(*DRIVER_KEYS)
            .agg(*aliased_exprs(offer="min(offer)"))
        )
        labels = checkpoint(
            labels.join(candidate_labels, DRIVER_KEYS, "left").selectExpr(
                *DRIVER_KEYS,
                "least(label, offer) AS label",
                "(offer < label) IS TRUE AS changed"
            )
        )
    components = labels.selectExpr(
        *DRIVER_KEYS, "label.first AS group_driver", "label.hops"
    )
    components_with_size = with_group_aggregates(
        components, ["series_id", "group_driver"], group_size="count(*)"
    )
    return components_with_size.selectExpr(*_COMPONENTS_SCHEMA)
