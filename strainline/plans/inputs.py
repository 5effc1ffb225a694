"""Shared helpers for loading and staging query inputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strainline.operators.features import build_combined_dataset
from strainline.operators.scoring import add_risk
from strainline.schemas import COMBINED_SCHEMA
from strainline.session import run_concurrently
from strainline.sources.csv_tables import write_csv
from strainline.sources.scratch import create_scratch_folder
from strainline.sources.uploads import EXPORT_UPLOAD, SHEET_UPLOAD, unpack_archive
from strainline.sources.warehouse import load

_UPLOAD_KINDS = {"export_files": EXPORT_UPLOAD, "checkin_files": SHEET_UPLOAD}


def load_combined_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the daily history, join it with the check-ins and add the rolling features."""
    return build_combined_dataset(
        load(spark, warehouse, "daily_history"), load(spark, warehouse, "checkins")
    )


def load_scored_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the combined rows and score them with the standard rules."""
    return add_risk(load_combined_rows(spark, warehouse))


def as_files(spark: SparkSession, warehouse: str, archive: str) -> str:
    """Unpack a warehouse archive into a scratch folder and return its path."""
    folder = create_scratch_folder(spark, archive)
    unpack_archive(load(spark, warehouse, archive), folder, _UPLOAD_KINDS[archive])
    return folder


def stage_upload_folders(spark: SparkSession, warehouse: str) -> list[str]:
    """Unpack the exports and check-in sheets into separate scratch folders and return their paths."""
    return run_concurrently(
        spark,
        *(partial(as_files, spark, warehouse, archive) for archive in _UPLOAD_KINDS)
    )


def as_csv(rows: DataFrame) -> str:
    """Write the rows as CSV to a scratch folder and return its path."""
    folder = create_scratch_folder(rows.sparkSession, "csv")
    write_csv(rows, folder)
    return folder


def stage_combined_csv(spark: SparkSession, warehouse: str) -> str:
    """Write the combined table as CSV to a scratch folder and return its path."""
    return as_csv(load_combined_rows(spark, warehouse).select(*COMBINED_SCHEMA))


def create_output_folder(spark: SparkSession) -> str:
    """Create a scratch folder for a job's output tables and return its path."""
    return create_scratch_folder(spark, "output")
