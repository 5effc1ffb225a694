"""Helpers for comparing DataFrames with expected results from DuckDB or plain Python."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strainline.plans.catalog import build_sql_definition
from strainline.sources.warehouse import TABLE_SCHEMAS, table_path


def run_sql(warehouse: str, query: str, **table_overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query against a warehouse, optionally overriding or adding tables."""
    with duckdb.connect() as connection:
        for name in {*TABLE_SCHEMAS, *table_overrides}:
            if name in table_overrides:
                connection.register(name, table_overrides[name])
            else:
                path = table_path(warehouse, name)
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def run_sql_definition(
    warehouse: str, name: str, **table_overrides: pa.Table
) -> pa.Table:
    """Run the named SQL definition from the library's catalog and return its result."""
    return run_sql(warehouse, build_sql_definition(name), **table_overrides)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) of a small DataFrame, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the schemas and rows match, ignoring row order. Doubles may differ by 1e-9."""
    actual_table = _sort_table(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    )
    expected_table = _sort_table(expected)
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for name in actual_table.column_names:
        actual_col = actual_table[name]
        expected_col = expected_table[name]
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-12, atol=1e-9
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                is_equal
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        assert (
            actual_table.take(mismatches[:3]).to_pylist()
            == expected_table.take(mismatches[:3]).to_pylist()
        )


def _sort_table(table: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return pa.string() if dtype in (pa.large_string(), pa.string_view()) else dtype

    table = table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
