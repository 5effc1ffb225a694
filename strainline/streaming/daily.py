"""Streaming jobs that update daily metrics from incoming records or exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline import schemas
from strainline.operators.daily import get_contributions, metric_aggregates
from strainline.operators.snapshots import (
    filter_to_latest_export,
    to_daily_table,
    aggregate_exports,
)
from strainline.schemas import DAY_KEY
from strainline.session import get_shuffle_partitions
from strainline.sources import folders
from strainline.sources.exports import parse_exports, rejected_exports
from strainline.sources.files import list_files
from strainline.sources.scratch import materialize
from strainline.sources.tables import write_table
from strainline.sources.uploads import EXPORT_UPLOAD, uploads_from_files
from strainline.streaming.job import StreamJob

_LIVE_DAILY_SCHEMA = {
    **schemas.DAILY_SCHEMA,
    "record_count": "bigint",
    "last_received_at": "timestamp",
}
_EXPORT_ROWS_SCHEMA = {**schemas.EXPORT_DAILY_SCHEMA, "received_at": "timestamp"}
_REJECTED_SCHEMA = {
    **{name: schemas.EXPORT_FILES_SCHEMA[name] for name in EXPORT_UPLOAD.identity},
    "status": "string",
    "reason": "string",
}


class LiveDailyMetrics(StreamJob):
    """Aggregates a record stream into daily metrics, with running totals in Spark's state store."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.days = self.keyed_table("daily_metrics", _LIVE_DAILY_SCHEMA, DAY_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            get_contributions(stream)
            .groupBy(*DAY_KEY)
            .agg(
                *metric_aggregates(),
                F.count("*").alias("record_count"),
                F.max("received_at").alias("last_received_at"),
            )
        )

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        self.days.upsert(version, batch_df)

    def result(self) -> DataFrame:
        return self.days.read()


class ExportRefresh(StreamJob):
    """Refreshes each subject's daily metrics from the latest valid export in a file stream.

    A marker row with a null date is stored alongside the daily rows, so even an export with no
    daily rows supersedes older exports.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.subjects = self.keyed_table(
            "daily_metrics", _EXPORT_ROWS_SCHEMA, ["subject_id"]
        )
        self.rejections = self.append_table(
            "rejections", _REJECTED_SCHEMA, ["subject_id", "export_id"]
        )

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        uploads = uploads_from_files(
            batch_df, EXPORT_UPLOAD, get_shuffle_partitions(batch_df)
        )
        aggregated_df = materialize(
            aggregate_exports(parse_exports(uploads)), "export-days"
        )
        self.rejections.append(version, rejected_exports(aggregated_df))

        ordering_key = F.struct("received_at", "export_id")
        stored_df = self.subjects.read_for(
            aggregated_df.select("subject_id").distinct(), before=version
        )
        markers_df = stored_df.filter(F.col("local_date").isNull())
        updates_df = (
            filter_to_latest_export(aggregated_df)
            .join(
                markers_df.select("subject_id", ordering_key.alias("held")),
                "subject_id",
                "left",
            )
            .filter(F.col("held").isNull() | (ordering_key > F.col("held")))
        )
        self.subjects.upsert(version, updates_df)

    def result(self) -> DataFrame:
        return to_daily_table(self.subjects.read())

    def list_rejected(self, folder: str) -> DataFrame:
        """Write the ``rejected_exports`` table, including empty files, which the file stream skips."""
        empty_files_df = list_files(self.spark, folder).filter(F.col("size") == 0)
        skipped_df = parse_exports(
            uploads_from_files(
                empty_files_df, EXPORT_UPLOAD, get_shuffle_partitions(empty_files_df)
            )
        )
        rejected_df = (
            self.rejections.read().unionByName(rejected_exports(skipped_df)).distinct()
        )
        return write_table(
            rejected_df, folders.join_path(self.output, "rejected_exports")
        )
