"""Registry of built-in queries and their reference SQL.

Every package has a `queries` module of functions that take a SparkSession and a data directory.
Its `sql` directory holds equivalent DuckDB SQL, written for clarity rather than scale. The tests
validate each query against this reference.
"""

import inspect
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "ingest",
    "silver",
    "gold",
    "plans",
    "quality",
    "analysis",
    "telemetry",
    "models",
    "streaming",
)


def queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = [import_module(f"lapworks.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def is_read_only(query: Query) -> bool:
    """Return whether a query only transforms its input tables rather than running a full job."""
    package = query.__module__.split(".")[1]
    return package in ("quality", "analysis", "telemetry", "models")


def list_sql_files() -> dict[str, Path]:
    """Return SQL file paths keyed by query or shared CTE name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_query_sql(name: str) -> str:
    """Load a query as a single DuckDB statement over views named after the input tables."""
    return prepend_ctes(list_sql_files()[name].read_text(encoding="utf-8"))


def prepend_ctes(statement: str) -> str:
    """Prepend the CTEs on a statement's `-- uses:` line, including transitive dependencies."""
    paths = list_sql_files()
    cte_sql: dict[str, str] = {}
    pending = _parse_dependencies(statement)
    while pending:
        name = pending.pop()
        if name not in cte_sql:
            cte_sql[name] = paths[name].read_text(encoding="utf-8")
            pending += _parse_dependencies(cte_sql[name])
    if not cte_sql:
        return statement
    dependency_order = TopologicalSorter(
        {name: _parse_dependencies(sql) for name, sql in cte_sql.items()}
    ).static_order()
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte_sql[name]})" for name in dependency_order
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _parse_dependencies(statement: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", statement, re.MULTILINE)
    return match[1].split(", ") if match else []
