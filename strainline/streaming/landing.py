"""Streaming jobs for deduplicated record ingestion and data quality monitoring.

Both jobs look up earlier rows in their own tables rather than in Spark's state store, which would
have to retain every record indefinitely and would shuffle all duplicates of a record to one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline import schemas
from strainline.functions.rows import with_pushdown_barrier
from strainline.functions.times import (
    SECONDS_PER_HOUR,
    parse_instant,
    seconds_between,
    utc_hour,
)
from strainline.sources.scratch import materialize
from strainline.sources.versioned import prefilter_by_join_keys
from strainline.streaming.job import StreamJob

# A record is late if it arrives more than this many hours after its start time.
LATE_THRESHOLD_HOURS = 72

_RECORD_SCHEMA = {
    name: dtype
    for name, dtype in schemas.RECORDS_SCHEMA.items()
    if name != "received_at"
}
_LANDING_SORT_COLUMNS = ["day", "subject_id", "start_date"]
_ERROR_COUNTS_SCHEMA = dict.fromkeys(
    ("untyped_count", "bad_start_count", "late_count"), "bigint"
)
_HOURLY_COUNT_SCHEMA = {"hour_start": "timestamp", "record_count": "bigint"}


class RecordDeduplicationJob(StreamJob):
    """Writes each distinct record once, no matter how late its duplicates arrive."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.landed = self.append_table(
            "records", {**_RECORD_SCHEMA, "day": "int"}, _LANDING_SORT_COLUMNS
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        epoch_day = F.zeroifnull(
            F.unix_date(F.substring("start_date", 1, 10).try_cast("date"))
        )
        return stream.select(*_RECORD_SCHEMA, epoch_day.alias("day"))

    def absorb(self, batch: DataFrame, version: int) -> None:
        """Deduplicate the batch against the stored records and append the new ones.

        Duplicates share a subject and start day, so only stored rows with those keys are compared.
        Finding the keys takes an extra pass over the batch, which the first batch skips.
        """
        existing_df = self.landed.read(version)
        if version > 0:
            batch_keys = materialize(
                batch.select("subject_id", "day").distinct(), "touched"
            )
            candidates_df = prefilter_by_join_keys(
                existing_df, batch_keys, "day", "subject_id"
            )
            existing_df = candidates_df.join(
                batch_keys, batch_keys.columns, "left_semi"
            )
        new_records_df = (
            batch.withColumn("known", F.lit(False))
            .unionByName(existing_df.withColumn("known", F.lit(True)))
            .groupBy(*batch.columns)
            .agg(F.bool_or("known").alias("known"))
            .filter(~F.col("known"))
        )
        self.landed.append(version, new_records_df.sortWithinPartitions("day"))

    def result(self) -> DataFrame:
        return self.landed.read().drop("day")


class IngestQualityJob(StreamJob):
    """Counts records, distinct subjects and data quality errors per UTC hour of arrival."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        subject_hour_schema = {
            **_HOURLY_COUNT_SCHEMA,
            "subject_id": "bigint",
            **_ERROR_COUNTS_SCHEMA,
        }
        hourly_schema = {
            **_HOURLY_COUNT_SCHEMA,
            "subject_count": "bigint",
            **_ERROR_COUNTS_SCHEMA,
        }
        self.tallies = self.append_table(
            "subject_hours", subject_hour_schema, ["hour_start", "subject_id"]
        )
        self.hours = self.keyed_table("hourly_quality", hourly_schema, ["hour_start"])

    def absorb(self, batch: DataFrame, version: int) -> None:
        self.tallies.append(version, self._tally(batch))
        affected_hours = (
            self.tallies.read(since=version).select("hour_start").distinct()
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("record_count", *_ERROR_COUNTS_SCHEMA)
        )
        hourly_df = (
            prefilter_by_join_keys(self.tallies.read(), affected_hours, "hour_start")
            .join(affected_hours, "hour_start", "left_semi")
            .groupBy("hour_start")
            .agg(F.count_distinct("subject_id").alias("subject_count"), *sum_exprs)
        )
        self.hours.upsert(version, hourly_df)

    def result(self) -> DataFrame:
        return self.hours.read()

    @staticmethod
    def _tally(records: DataFrame) -> DataFrame:
        received_at = F.col("received_at")
        delay = F.col("delay")
        start_time = parse_instant(F.col("start_date"))
        return (
            records.select(
                "*",
                with_pushdown_barrier(delay=seconds_between(start_time, received_at)),
            )
            .groupBy(utc_hour(received_at).alias("hour_start"), "subject_id")
            .agg(
                F.count("*").alias("record_count"),
                F.count_if(F.col("record_type").isNull()).alias("untyped_count"),
                F.count_if(delay.isNull()).alias("bad_start_count"),
                F.count_if(delay > LATE_THRESHOLD_HOURS * SECONDS_PER_HOUR).alias(
                    "late_count"
                ),
            )
        )
