"""Base class for streaming jobs, each with one output folder, one checkpoint and versioned batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.schemas import Schema
from strainline.session import (
    SHUFFLE_PARTITIONS_SETTING,
    get_shuffle_partitions,
    unless_configured,
)
from strainline.sources import folders
from strainline.sources.scratch import short_lived_scratch
from strainline.sources.versioned import AppendTable, KeyedTable

_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Merges each micro-batch into versioned tables in an output folder.

    Batch n writes version n of every table, using only its own rows and earlier versions. Writes
    are therefore idempotent: a batch that Spark retries after a restart takes effect exactly once.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output

    def run(
        self,
        *streams: DataFrame,
        every: str = "",
        chore: Callable[[], object] = lambda: None
    ) -> DataFrame:
        """Process all data that has arrived since the last run and return the result.

        With a trigger interval such as ``every="5 minutes"``, run until the query is stopped.
        The ``chore`` callback runs once per interval, even with no new data, and again at the end.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", folders.join_path(self.output, "checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
        )
        with unless_configured(
            self.spark, _build_stream_config(get_shuffle_partitions(streams[0]))
        ):
            query = writer.start()
            timeout_seconds = _interval_to_seconds(self.spark, every) if every else None
            try:
                while query.awaitTermination(timeout_seconds) is False:
                    chore()
            finally:
                query.stop()
        chore()
        return self.result()

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into the single stream that is processed in micro-batches."""
        return reduce(DataFrame.unionByName, streams)

    @abstractmethod
    def absorb(self, batch_df: DataFrame, version: int) -> None:
        """Process a micro-batch and write the given version of the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def keyed_table(self, name: str, schema: Schema, key: Sequence[str]) -> KeyedTable:
        """Return a table in the output folder that supports upserts by ``key``."""
        return KeyedTable(self.spark, folders.join_path(self.output, name), schema, key)

    def append_table(
        self, name: str, schema: Schema, sort_columns: Sequence[str]
    ) -> AppendTable:
        """Return an append-only table in the output folder, sorted for lookups by ``sort_columns``."""
        return AppendTable(
            self.spark, folders.join_path(self.output, name), schema, sort_columns
        )

    def _on_batch(self, batch_df: DataFrame, version: int) -> None:
        with short_lived_scratch():
            self.absorb(batch_df, version)


def _interval_to_seconds(spark: SparkSession, interval: str) -> int:
    interval_end = F.timestamp_seconds(F.lit(0)) + F.lit(interval).cast("interval")
    return max(spark.range(1).select(F.unix_seconds(interval_end)).first()[0], 1)


def _build_stream_config(num_partitions: int) -> dict[str, str]:
    return {
        SHUFFLE_PARTITIONS_SETTING: str(num_partitions),
        # No watermark evicts state, so keep it on disk in RocksDB and checkpoint only the changelog.
        "spark.sql.streaming.stateStore.providerClass": _STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # A batch may contain thousands of small files, so avoid launching one task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_partitions),
        "spark.sql.files.openCostInBytes": "256k",
        # Spark's default timestamp encoding (INT96) does not support predicate pushdown.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
