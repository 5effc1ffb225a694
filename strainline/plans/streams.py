"""Queries that replay warehouse tables through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from strainline.plans.inputs import create_output_folder
from strainline.sources.scratch import create_scratch_folder
from strainline.sources.uploads import EXPORT_UPLOAD
from strainline.sources.warehouse import load
from strainline.streaming.daily import ExportRefresh, LiveDailyMetrics
from strainline.streaming.feeds import replay_archive, replay_table
from strainline.streaming.landing import RecordDeduplicationJob, IngestQualityJob
from strainline.streaming.risk import LatestPredictionsJob, RiskAlertsJob
from strainline.streaming.sessions import SleepSessionizationJob, InactivityMonitorJob


def stream_export_refresh(spark: SparkSession, warehouse: str) -> DataFrame:
    """Keep each subject's daily metrics in sync with their latest valid export."""
    job = ExportRefresh(spark, create_output_folder(spark))
    exports_path = create_scratch_folder(spark, "exports")
    daily_df = job.run(
        replay_archive(
            load(spark, warehouse, "export_files"), exports_path, EXPORT_UPLOAD
        )
    )
    job.list_rejected(exports_path)
    return daily_df


def stream_daily_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute daily metrics, updating any day affected by late-arriving records."""
    return LiveDailyMetrics(spark, create_output_folder(spark)).run(
        _replay_records(spark, warehouse)
    )


def stream_record_dedup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Deduplicate records that were sent more than once."""
    return RecordDeduplicationJob(spark, create_output_folder(spark)).run(
        _replay_records(spark, warehouse)
    )


def stream_ingest_quality(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report hourly volume, records with no type, invalid timestamps and late uploads."""
    return IngestQualityJob(spark, create_output_folder(spark)).run(
        _replay_records(spark, warehouse)
    )


def stream_sleep_nights(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build sleep sessions, extending and merging them as segments arrive."""
    return SleepSessionizationJob(spark, create_output_folder(spark)).run(
        _replay_records(spark, warehouse)
    )


def stream_silent_subjects(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect gaps of more than three days in each subject's uploads."""
    return InactivityMonitorJob(spark, create_output_folder(spark)).run(
        _replay_records(spark, warehouse)
    )


def stream_risk_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the high-risk alerts still active after all records and check-ins have arrived."""
    checkins = replay_table(load(spark, warehouse, "checkins"))
    return RiskAlertsJob(spark, create_output_folder(spark)).run(
        _replay_records(spark, warehouse), checkins
    )


def stream_model_scoring(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each saved classifier's prediction for each subject's latest check-in."""
    daily_df = load(spark, warehouse, "daily_history")
    models = load(spark, warehouse, "saved_models")
    checkins = replay_table(load(spark, warehouse, "checkins"))
    return LatestPredictionsJob(
        spark, create_output_folder(spark), daily_df, models
    ).run(checkins)


def _replay_records(spark: SparkSession, warehouse: str) -> DataFrame:
    return replay_table(load(spark, warehouse, "wearable_records"))
