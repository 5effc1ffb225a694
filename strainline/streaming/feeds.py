"""File-based streaming sources, and replay of stored tables as streams to backfill a new job."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from strainline.schemas import Schema, to_ddl
from strainline.sources import folders
from strainline.sources.files import relative_path
from strainline.sources.scratch import create_scratch_folder
from strainline.sources.uploads import UploadKind, unpack_archive

# Split a large backlog into micro-batches of this many files, so progress survives a restart.
FILES_PER_BATCH = 100_000

REPLAY_BATCHES = 3

_MIN_FILES_PER_BATCH = 4
_MAX_FILE_ROWS = 1_000_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_table_stream(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the rows of Parquet files as they arrive in a folder."""
    return (
        _create_stream_reader(spark, folder, files_per_batch)
        .schema(to_ddl(schema))
        .parquet(folder)
    )


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the metadata (``uri``, ``modified``, ``name``) of non-empty files arriving in a folder."""
    files_df = _create_stream_reader(spark, folder, files_per_batch).load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA
    )
    files_df = files_df.select("_metadata.file_path", "modificationTime").toDF(
        "uri", "modified"
    )
    return files_df.withColumn(
        "name", relative_path(F.col("uri"), folders.qualify_path(spark, folder))
    )


def replay_table(df: DataFrame, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a stored table as a stream of roughly ``num_batches`` or more micro-batches."""
    spark = df.sparkSession
    folder = folders.join_path(create_scratch_folder(spark, "replay"), "rows")
    rows_per_file = min(
        math.ceil(df.count() / num_batches / _MIN_FILES_PER_BATCH), _MAX_FILE_ROWS
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    num_files = len(folders.list_entry_names(spark, folder)) - 1
    return read_table_stream(
        spark, folder, dict(df.dtypes), _files_per_batch(num_files, num_batches)
    )


def replay_archive(archive_df: DataFrame, folder: str, kind: UploadKind) -> DataFrame:
    """Unpack an archive into a folder and stream it in ``REPLAY_BATCHES`` or more micro-batches."""
    num_files = unpack_archive(archive_df, folder, kind)
    return read_file_stream(
        archive_df.sparkSession, folder, _files_per_batch(num_files, REPLAY_BATCHES)
    )


def _files_per_batch(num_files: int, num_batches: int) -> int:
    return min(math.ceil(num_files / num_batches), FILES_PER_BATCH)


def _create_stream_reader(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataStreamReader:
    folders.require_exists(spark, folder)
    # By default Spark ignores new files that are over a week older than the latest file it has seen.
    return spark.readStream.options(
        maxFileAge="36500d",
        maxFilesPerTrigger=max(files_per_batch, 1),
        recursiveFileLookup=True,
    )
