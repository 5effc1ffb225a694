"""Queries that aggregate raw records into daily metrics."""

from pyspark.sql import DataFrame, SparkSession

from strainline.jobs import upserts
from strainline.jobs.daily import daily_from_records
from strainline.operators import daily, profiling
from strainline.plans.inputs import create_output_folder
from strainline.schemas import METRICS
from strainline.sources.csv_tables import read_daily_csv
from strainline.sources.scratch import materialize
from strainline.sources.warehouse import load, table_path

_RECORDS_TABLE = "wearable_records"


def daily_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate resting heart rate, HRV, sleep and exercise per subject and local date."""
    job_result = daily_from_records(
        spark, table_path(warehouse, _RECORDS_TABLE), create_output_folder(spark)
    )
    return read_daily_csv(spark, job_result.path)


def daily_resting_hr(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the mean resting heart rate for each day with resting heart rate records."""
    return daily.daily_series(load(spark, warehouse, _RECORDS_TABLE), "resting_hr")


def daily_hrv(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the mean heart rate variability (HRV) for each day with HRV records."""
    return daily.daily_series(load(spark, warehouse, _RECORDS_TABLE), "hrv")


def daily_sleep_hours(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the hours asleep per day, attributing each asleep segment to its end date."""
    return daily.daily_series(load(spark, warehouse, _RECORDS_TABLE), "sleep_hours")


def daily_workout_minutes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the exercise minutes for each day with exercise records."""
    return daily.daily_series(load(spark, warehouse, _RECORDS_TABLE), "workout_minutes")


def align_daily_series(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the four daily series separately and align them by subject and date."""
    records_df = load(spark, warehouse, _RECORDS_TABLE)
    return daily.align_series(
        *(daily.daily_series(records_df, metric) for metric in METRICS)
    )


def deduplicated_daily_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return deduplicated daily metrics and how much re-uploaded records had inflated them."""
    return daily.aggregate_deduplicated_metrics(load(spark, warehouse, _RECORDS_TABLE))


def late_record_restatement(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the days affected by late-arriving records, with their metrics before and after."""
    return daily.restate_late_days(load(spark, warehouse, _RECORDS_TABLE))


def daily_metrics_upsert(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the daily history after upserting the daily metrics from the landed records."""
    history_path = table_path(warehouse, "daily_history")
    records_path = table_path(warehouse, _RECORDS_TABLE)
    return upserts.merge_fresh_days(
        spark, history_path, records_path, create_output_folder(spark)
    )


def cohort_summary_statistics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarize the distribution of each daily metric across all subjects, with exact quartiles."""
    daily_df = daily.aggregate_daily_metrics(load(spark, warehouse, _RECORDS_TABLE))
    return profiling.describe_cohort(materialize(daily_df, "days"))
