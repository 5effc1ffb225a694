"""Queries that join check-ins with daily metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strainline import schemas
from strainline.jobs import combined, upserts
from strainline.operators import checkins, profiling, recovery
from strainline.plans.inputs import as_csv, load_combined_rows, create_output_folder
from strainline.session import run_concurrently
from strainline.sources.csv_tables import read_checkin_csv, read_combined_csv
from strainline.sources.warehouse import load, table_path


def checkin_csv_scan(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the check-ins after a CSV round trip, as a job would read them."""
    return read_checkin_csv(spark, as_csv(load(spark, warehouse, "checkins")))


def checkin_corrections_upsert(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert late entries and corrections, returning the current check-in per subject and date."""
    return upserts.apply_corrections(
        spark, table_path(warehouse, "checkins"), create_output_folder(spark)
    )


def merge_checkins(spark: SparkSession, warehouse: str) -> DataFrame:
    """Inner join check-ins with the wearable metrics for the same subject and date."""
    return checkins.match_days_salted(
        *_load_days_and_checkins(spark, warehouse)
    ).select(*schemas.MATCHED_SCHEMA)


def merge_coverage(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the matched and unmatched days and check-ins per subject."""
    return checkins.compute_match_coverage(*_load_days_and_checkins(spark, warehouse))


def combined_dataset(spark: SparkSession, warehouse: str) -> DataFrame:
    """Join daily metrics with check-ins and add rolling baselines and training load."""
    input_paths = run_concurrently(
        spark,
        *(partial(as_csv, df) for df in _load_days_and_checkins(spark, warehouse))
    )
    job_result = combined.combine_tables(
        spark, *input_paths, create_output_folder(spark)
    )
    return read_combined_csv(spark, job_result.combined.path)


def null_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile the data type and missing values of each column in the combined table."""
    return profiling.profile_nulls(
        load_combined_rows(spark, warehouse).select(*schemas.COMBINED_SCHEMA)
    )


def activity_next_day_recovery(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarize each subject's next-day recovery after grappling, lifting, both or rest."""
    return recovery.summarize_recovery_by_activity(
        *_load_days_and_checkins(spark, warehouse)
    )


def _load_days_and_checkins(spark: SparkSession, warehouse: str) -> list[DataFrame]:
    return [
        load(spark, warehouse, table_name)
        for table_name in ("daily_history", "checkins")
    ]
