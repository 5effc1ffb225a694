"""Entry points that run the streaming jobs on input folders.

Each job processes the files that have arrived since its last run and then stops. If ``every`` is
set to a trigger interval, it runs continuously instead.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strainline.operators.scoring import STANDARD_RULE_SET, read_rules
from strainline.schemas import (
    CHECKINS_SCHEMA,
    DAILY_SCHEMA,
    RECORDS_SCHEMA,
    SAVED_MODELS_SCHEMA,
)
from strainline.sources.tables import read_table
from strainline.streaming.daily import ExportRefresh, LiveDailyMetrics
from strainline.streaming.feeds import read_file_stream, read_table_stream
from strainline.streaming.landing import RecordDeduplicationJob, IngestQualityJob
from strainline.streaming.risk import LatestPredictionsJob, RiskAlertsJob
from strainline.streaming.sessions import SleepSessionizationJob, InactivityMonitorJob


def follow_exports(
    spark: SparkSession, exports: str, output: str, every: str = ""
) -> DataFrame:
    """Refresh each subject's daily metrics from their latest valid XML export in a folder."""
    job = ExportRefresh(spark, output)
    write_rejected = partial(job.list_rejected, exports)
    return job.run(read_file_stream(spark, exports), every=every, chore=write_rejected)


def follow_days(
    spark: SparkSession, records: str, output: str, every: str = ""
) -> DataFrame:
    """Update the daily metrics as record files arrive."""
    return LiveDailyMetrics(spark, output).run(
        read_table_stream(spark, records, RECORDS_SCHEMA), every=every
    )


def follow_records(
    spark: SparkSession, records: str, output: str, every: str = ""
) -> DataFrame:
    """Deduplicate and store incoming records."""
    return RecordDeduplicationJob(spark, output).run(
        read_table_stream(spark, records, RECORDS_SCHEMA), every=every
    )


def follow_quality(
    spark: SparkSession, records: str, output: str, every: str = ""
) -> DataFrame:
    """Maintain hourly volume and data quality metrics for incoming records."""
    return IngestQualityJob(spark, output).run(
        read_table_stream(spark, records, RECORDS_SCHEMA), every=every
    )


def follow_sleeps(
    spark: SparkSession, records: str, output: str, every: str = ""
) -> DataFrame:
    """Group incoming records into sleep sessions."""
    return SleepSessionizationJob(spark, output).run(
        read_table_stream(spark, records, RECORDS_SCHEMA), every=every
    )


def follow_silences(
    spark: SparkSession, records: str, output: str, every: str = ""
) -> DataFrame:
    """Report subjects whose uploads have stopped for more than three days."""
    return InactivityMonitorJob(spark, output).run(
        read_table_stream(spark, records, RECORDS_SCHEMA), every=every
    )


def follow_alerts(
    spark: SparkSession,
    records: str,
    checkins: str,
    output: str,
    every: str = "",
    rules: str = "",
    rule_set: str = STANDARD_RULE_SET,
) -> DataFrame:
    """Maintain a table of high-risk alerts as records and check-ins arrive.

    Scores use ``rule_set`` from the ``rules`` table, or the standard rules by default.
    Rule changes apply only to future scoring; use a new output folder to rescore everything.
    """
    streams = read_table_stream(spark, records, RECORDS_SCHEMA), read_table_stream(
        spark, checkins, CHECKINS_SCHEMA
    )
    return RiskAlertsJob(spark, output, read_rules(spark, rules, rule_set)).run(
        *streams, every=every
    )


def follow_predictions(
    spark: SparkSession,
    checkins: str,
    history: str,
    models: str,
    output: str,
    every: str = "",
) -> DataFrame:
    """Update each subject's latest prediction as check-ins arrive."""
    history_df = read_table(spark, history, DAILY_SCHEMA)
    models_df = read_table(spark, models, SAVED_MODELS_SCHEMA)
    job = LatestPredictionsJob(spark, output, history_df, models_df)
    return job.run(read_table_stream(spark, checkins, CHECKINS_SCHEMA), every=every)
