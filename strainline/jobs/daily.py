"""Pipeline stage 1: aggregate raw records or XML exports into the ``daily_metrics`` CSV."""

from pyspark.sql import DataFrame, SparkSession

from strainline import schemas
from strainline.jobs.ingest import list_export_uploads
from strainline.operators.daily import aggregate_daily_metrics
from strainline.operators.snapshots import get_latest_exports
from strainline.sources import folders
from strainline.sources.csv_tables import WriteResult, write_sorted_csv
from strainline.sources.exports import (
    validate_exports,
    explode_export_records,
    is_valid_export,
    parse_exports,
    rejected_exports,
)
from strainline.sources.scratch import materialize
from strainline.sources.tables import read_table, write_table
from strainline.sources.uploads import EXPORT_UPLOAD

DAILY_TABLE = "daily_metrics"


def daily_from_records(spark: SparkSession, records: str, output: str) -> WriteResult:
    """Aggregate a table of raw records into four metrics per subject and day."""
    daily_df = aggregate_daily_metrics(
        read_table(spark, records, schemas.RECORDS_SCHEMA)
    )
    return write_sorted_csv(
        daily_df, folders.join_path(output, DAILY_TABLE), schemas.DAY_KEY
    )


def daily_from_exports(spark: SparkSession, exports: str, output: str) -> WriteResult:
    """Aggregate each subject's latest valid XML export by day, and write ``rejected_exports``."""
    daily_df = current_export_days(spark, exports, output)
    return write_sorted_csv(
        daily_df, folders.join_path(output, DAILY_TABLE), schemas.DAY_KEY
    )


def current_export_days(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Compute the daily metrics for ``daily_from_exports``, and write ``rejected_exports``.

    Older exports are only checked for well-formedness.
    """
    uploads_df = list_export_uploads(spark, exports)
    validation_df = materialize(validate_exports(uploads_df), "verdicts")
    write_table(
        rejected_exports(validation_df), folders.join_path(output, "rejected_exports")
    )
    latest_df = get_latest_exports(validation_df.filter(is_valid_export()))
    parsed_df = parse_exports(
        uploads_df.join(latest_df, EXPORT_UPLOAD.identity, "left_semi")
    )
    return aggregate_daily_metrics(explode_export_records(parsed_df), "export_id")
