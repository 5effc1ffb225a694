"""Read input tables from a warehouse, a folder that stores each table as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from strainline import schemas
from strainline.sources import folders
from strainline.sources.tables import read_table

TABLE_SCHEMAS = {
    "wearable_records": schemas.RECORDS_SCHEMA,
    "export_files": schemas.EXPORT_FILES_SCHEMA,
    "daily_history": schemas.DAILY_SCHEMA,
    "checkins": schemas.CHECKINS_SCHEMA,
    "checkin_files": schemas.CHECKIN_FILES_SCHEMA,
    "risk_rules": schemas.RISK_RULES_SCHEMA,
    "saved_models": schemas.SAVED_MODELS_SCHEMA,
}


def table_path(warehouse_dir: str, table_name: str) -> str:
    """Return the path of a table in the warehouse."""
    return folders.join_path(warehouse_dir, f"{table_name}.parquet")


def load(spark: SparkSession, warehouse_dir: str, table_name: str) -> DataFrame:
    """Read a warehouse table with its declared schema, without transforming it."""
    return read_table(
        spark, table_path(warehouse_dir, table_name), TABLE_SCHEMAS[table_name]
    )
