"""Helpers for quoting column names and exploding a row into a fixed number of rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def exactly_named(name: str) -> Column:
    """Reference a column by its quoted name, as names from files may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Emit one row per mapping of column name to expression or literal."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Add columns behind a predicate pushdown barrier so downstream filters do not recompute them.

    Catalyst inlines a projected expression into every filter that it pushes below the projection.
    It does not push past a generator, so expensive string parsing placed here runs once per row.
    """
    return explode_rows([columns])
