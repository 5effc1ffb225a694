"""Exploratory profiling of raw records: coverage, missing data and implausible values."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strainline import schemas
from strainline.operators.daily import aggregate_daily_metrics
from strainline.operators.gaps import list_missing_days
from strainline.operators.profiling import (
    correlate_metrics,
    describe_subjects,
    first_days,
    summarize_subjects,
)
from strainline.operators.records import count_types, get_top_types
from strainline.session import run_concurrently
from strainline.sources.scratch import materialize
from strainline.sources.tables import read_table, write_tables


def explore_records(spark: SparkSession, records: str, output: str) -> DataFrame:
    """Write per-subject profiling reports on records and daily metrics, and return the overview."""
    records_df = read_table(spark, records, schemas.RECORDS_SCHEMA)
    type_counts_df, daily_df = run_concurrently(
        spark,
        partial(materialize, count_types(records_df), "type-counts"),
        partial(materialize, aggregate_daily_metrics(records_df), "days"),
    )
    reports = write_tables(
        output,
        overview=summarize_subjects(type_counts_df, daily_df),
        top_record_types=get_top_types(type_counts_df),
        first_days=first_days(daily_df),
        first_missing_days=first_days(list_missing_days(daily_df), date="missing_date"),
        summary_statistics=describe_subjects(daily_df),
        correlations=correlate_metrics(daily_df),
    )
    return reports["overview"]
