"""Queries on raw wearable records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline import schemas
from strainline.functions.times import SECONDS_PER_HOUR
from strainline.jobs import exploration, ingest
from strainline.operators import records, sketches, sleep
from strainline.plans.inputs import create_output_folder
from strainline.sources.warehouse import load, table_path

_RECORDS_TABLE = "wearable_records"


def filter_by_type(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the raw resting heart rate records."""
    return records.filter_record_types(
        load(spark, warehouse, _RECORDS_TABLE), schemas.RESTING_HR_TYPE
    )


def asleep_stage_filter(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the raw sleep records whose stage counts as asleep."""
    return load(spark, warehouse, _RECORDS_TABLE).filter(records.is_asleep())


def typed_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the numeric records with their parsed reading, start timestamp and local date."""
    return records.parse_numeric_readings(load(spark, warehouse, _RECORDS_TABLE))


def sleep_intervals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each asleep segment with its duration in hours and the date it is attributed to."""
    segments = records.extract_sleep_segments(load(spark, warehouse, _RECORDS_TABLE))
    hours = F.col("sleep_seconds") / SECONDS_PER_HOUR
    return segments.withColumn("sleep_hours", hours).drop("sleep_seconds")


def sleep_nights(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return sleep sessions dated by wake time, with actual time asleep and awakenings."""
    return sleep.sessionize_sleep(load(spark, warehouse, _RECORDS_TABLE))


def overnight_hrv(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return daily heart rate variability, split into asleep and awake readings."""
    return sleep.hrv_by_sleep_state(load(spark, warehouse, _RECORDS_TABLE))


def record_validation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count each subject's used, irrelevant and invalid records."""
    return ingest.audit_records(
        spark, table_path(warehouse, _RECORDS_TABLE), create_output_folder(spark)
    )


def record_type_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count records and subjects per record type and overall."""
    return records.cohort_type_counts(
        records.count_types(load(spark, warehouse, _RECORDS_TABLE))
    )


def top_record_types(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each subject's 20 most frequent record types."""
    return records.get_top_types(
        records.count_types(load(spark, warehouse, _RECORDS_TABLE))
    )


def record_preview(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each subject's first three records."""
    return records.get_earliest_records(load(spark, warehouse, _RECORDS_TABLE))


def exploration_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile each subject's data volume, missing values and implausible values."""
    return exploration.explore_records(
        spark, table_path(warehouse, _RECORDS_TABLE), create_output_folder(spark)
    )


def approx_reading_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate quantiles for each numeric record type, for setting plausibility bounds."""
    return sketches.estimate_reading_quantiles(load(spark, warehouse, _RECORDS_TABLE))


def approx_active_subjects(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate distinct active subjects per date and over trailing 7- and 28-day windows."""
    return sketches.estimate_active_subjects(load(spark, warehouse, _RECORDS_TABLE))
