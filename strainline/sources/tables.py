"""Read and write Parquet tables with explicit schemas."""

from collections.abc import Iterable, Mapping
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strainline.schemas import Schema, to_ddl
from strainline.session import run_concurrently
from strainline.sources import folders


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or folder, raising an error that names a missing path or missing columns."""
    folders.require_exists(spark, path)
    try:
        stored_columns = {name.lower() for name in spark.read.parquet(path).columns}
    except AnalysisException as exc:
        # Treat a folder with no data files as an empty table.
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        stored_columns = set(schema)
    if missing_columns := [name for name in schema if name not in stored_columns]:
        raise ValueError(
            f"{path} lacks the required columns {', '.join(missing_columns)}"
        )
    return spark.read.schema(to_ddl(schema)).parquet(path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Create or overwrite a table and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    folders.require_replaceable(spark, path)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently, each to a subfolder of ``output_dir`` named after it."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_table, df, folders.join_path(output_dir, name))
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def create_small_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as a model's coefficients."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), arrow_schema(schema)))


def arrow_schema(schema: Schema) -> pa.Schema:
    """Convert a schema to the Arrow schema Spark uses to exchange data with Python workers."""
    return to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
