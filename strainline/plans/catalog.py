"""Lookup of queries and their SQL definitions by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from strainline.plans import (
    checkins,
    days,
    history,
    models,
    records,
    risk,
    streams,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def get_named_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in (uploads, records, days, history, checkins, risk, models, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Return a complete DuckDB statement for each query that has a file in the ``sql`` folder.

    Each file declares its dependencies in a comment that begins with ``Uses:``.
    """
    query_names = [
        name for name in get_named_queries() if (_SQL_FOLDER / f"{name}.sql").is_file()
    ]
    return {name: build_sql_definition(name) for name in query_names}


def build_sql_definition(name: str) -> str:
    """Build the statement for one SQL file, including its transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_sql_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_sql_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    sql_by_name = {}
    for dependencies in _USES_PATTERN.findall(sql):
        for dependency in dependencies.split(", "):
            sql_by_name |= _resolve_sql_dependencies(dependency)
    return {**sql_by_name, name: sql}
