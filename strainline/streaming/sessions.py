"""Streaming sessionization of sleep and uploads, extending and merging sessions as records arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strainline.functions.times import SECONDS_PER_HOUR, seconds_between
from strainline.operators.intervals import merge_intervals
from strainline.operators.records import extract_sleep_segments
from strainline.operators.sleep import MAX_WAKE_SECONDS
from strainline.sources.scratch import materialize
from strainline.streaming.job import StreamJob

# A subject is inactive after more than this many hours without an upload.
INACTIVITY_THRESHOLD_HOURS = 72

_SESSION_SCHEMA = {
    "subject_id": "bigint",
    "start_time": "timestamp",
    "end_time": "timestamp",
}
_SESSION_KEY = ["subject_id", "start_time"]
_SLEEP_TOTALS_SCHEMA = {"segment_count": "bigint", "sleep_seconds": "double"}


class SleepSessionizationJob(StreamJob):
    """Groups sleep segments into sessions. A late segment may merge two stored sessions."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.sleeps = self.keyed_table(
            "sleeps", {**_SESSION_SCHEMA, **_SLEEP_TOTALS_SCHEMA}, _SESSION_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        segments = extract_sleep_segments(stream).withColumn("segment_count", F.lit(1))
        return segments.select(*_SESSION_SCHEMA, *_SLEEP_TOTALS_SCHEMA)

    def absorb(self, batch: DataFrame, version: int) -> None:
        incoming_df = materialize(self._fuse(batch), "sleeps")
        earliest_starts = incoming_df.groupBy("subject_id").agg(
            F.min("start_time").alias("earliest")
        )
        is_merge_candidate = (
            seconds_between(F.col("end_time"), F.col("earliest")) <= MAX_WAKE_SECONDS
        )
        existing_df = (
            self.sleeps.read_for(earliest_starts, before=version)
            .filter(is_merge_candidate)
            .drop("earliest")
        )
        self.sleeps.revise(
            version, existing_df, self._fuse(existing_df.unionByName(incoming_df))
        )

    def result(self) -> DataFrame:
        return self.sleeps.read().select(
            "subject_id",
            F.col("start_time").alias("sleep_start"),
            F.col("end_time").alias("sleep_end"),
            "segment_count",
            (F.col("sleep_seconds") / SECONDS_PER_HOUR).alias("summed_hours"),
        )

    @staticmethod
    def _fuse(intervals: DataFrame) -> DataFrame:
        return merge_intervals(
            intervals, MAX_WAKE_SECONDS, dict.fromkeys(_SLEEP_TOTALS_SCHEMA, F.sum)
        )


class InactivityMonitorJob(StreamJob):
    """Reports each subject's inactivity periods, closing a period when uploads resume.

    Each upload session is stored with the start time of the next, which is null until uploads
    resume. The current time is the latest arrival time across all subjects. It is stored separately
    and applied at read time, so a subject can become inactive without its rows being rewritten.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.runs = self.keyed_table(
            "upload_runs", {**_SESSION_SCHEMA, "resumed_at": "timestamp"}, _SESSION_KEY
        )
        self.clock = self.append_table(
            "newest_arrivals", {"end_time": "timestamp"}, ["end_time"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("subject_id", "received_at", "received_at").toDF(
            *_SESSION_SCHEMA
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        incoming_df = materialize(self._fuse(batch), "upload-runs")
        existing_df = self.runs.read_for(
            incoming_df.select("subject_id").distinct(), before=version
        )
        sessions_df = self._fuse(
            existing_df.select(*_SESSION_SCHEMA).unionByName(incoming_df)
        )
        window = Window.partitionBy("subject_id").orderBy("start_time")
        resumed_at = F.lead("start_time").over(window)
        self.runs.revise(
            version, existing_df, sessions_df.withColumn("resumed_at", resumed_at)
        )
        self.clock.append(version, incoming_df.agg(F.max("end_time").alias("end_time")))

    def result(self) -> DataFrame:
        latest_arrival_micros = (
            self.clock.read().agg(F.max(F.unix_micros("end_time"))).first()[0]
        )
        current_time = F.timestamp_micros(F.lit(latest_arrival_micros).cast("bigint"))
        gap_hours = (
            seconds_between(F.col("end_time"), F.coalesce("resumed_at", current_time))
            / SECONDS_PER_HOUR
        )
        silent_since = F.col("end_time").alias("silent_since")
        silent_hours = gap_hours.alias("silent_hours")
        inactive_periods = self.runs.read().filter(
            gap_hours > INACTIVITY_THRESHOLD_HOURS
        )
        return inactive_periods.select(
            "subject_id", silent_since, "resumed_at", silent_hours
        )

    @staticmethod
    def _fuse(intervals: DataFrame) -> DataFrame:
        return merge_intervals(
            intervals, INACTIVITY_THRESHOLD_HOURS * SECONDS_PER_HOUR, kept={}
        )
