"""Files uploaded by subjects, stored either in a folder or in an archive table.

In a folder, metadata comes from tags in each file's relative path, as in
``subject_42/upload_7-received_123.xml``, where the timestamp is in epoch microseconds. The upload
id is read only from the base name. If a tag is missing, the subject defaults to
``DEFAULT_SUBJECT_ID``, the id to a hash of the path, and the timestamp to the modification time.
An upload whose content was lost has a marker file ending in ``.xml.missing`` or ``.csv.missing``.

A file is *misnamed* if a tag cannot be parsed, or if a file with different content has the same tags.

An archive is a Parquet table with one row per file and a name ending in ``.parquet``.

In both cases an upload is a row with its id, ``subject_id`` and ``received_at``, plus the file's
``uri`` or ``content``. Files are opened only by the task that parses them.
"""

import io
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strainline import schemas
from strainline.sources import folders
from strainline.sources.files import TaskFileSystem, list_files
from strainline.sources.scratch import materialize_with_aggregates
from strainline.sources.tables import arrow_schema, read_table, create_small_table

MISSING_SUFFIX = ".missing"

_FILE_COLUMNS = ("uri", "twin", "misnamed")
_TASK_BYTES = 128 * 2**20
_CHUNKS_PER_BATCH = 128

# Takes an open file, or None for a missing one, and yields its content in chunks of bounded size.
Parser = Callable[[BinaryIO | None], Iterator[Mapping]]


@dataclass(frozen=True)
class UploadKind:
    """An upload file type and the schema of its archive table."""

    extension: str
    id_column: str
    text_column: str
    archive: schemas.Schema

    @property
    def identity(self) -> list[str]:
        """The key columns that identify an upload."""
        return [self.id_column, "subject_id", "received_at"]


EXPORT_UPLOAD = UploadKind("xml", "export_id", "xml_text", schemas.EXPORT_FILES_SCHEMA)
SHEET_UPLOAD = UploadKind("csv", "file_id", "csv_text", schemas.CHECKIN_FILES_SCHEMA)


def read_uploads(spark: SparkSession, path: str, kind: UploadKind) -> DataFrame:
    """Read uploads from a folder, a single file or an archive. Raise if the path does not exist.

    The file listing is materialized, so a retried task cannot pick up files that arrived later.
    """
    if path.rstrip("/").endswith(".parquet"):
        return uploads_from_archive(read_table(spark, path, kind.archive), kind)
    files_df, totals = materialize_with_aggregates(
        list_files(spark, path), "listing", size=F.sum("size")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (totals["size"] or 0) // _TASK_BYTES
    )
    return uploads_from_files(files_df, kind, num_partitions)


def empty_uploads(spark: SparkSession, kind: UploadKind) -> DataFrame:
    """Return an empty DataFrame with the uploads schema."""
    return uploads_from_archive(create_small_table(spark, [], kind.archive), kind)


def uploads_from_archive(archive_df: DataFrame, kind: UploadKind) -> DataFrame:
    """Convert an archive table to the uploads schema."""
    content = F.col(kind.text_column).cast("binary").alias("content")
    null_file_columns = (
        F.lit(None).cast("string").alias(name) for name in _FILE_COLUMNS
    )
    return archive_df.select(*kind.identity, *null_file_columns, content)


def uploads_from_files(
    files_df: DataFrame, kind: UploadKind, num_partitions: int
) -> DataFrame:
    """Convert a file listing (``uri``, ``name``, ``modified``) to uploads, partitioned by upload key.

    Among files with the same tags, the first by path is canonical and the duplicates hold its URI
    in ``twin``.
    """
    uri, name = F.col("uri"), F.col("name")

    def extract_tag(pattern: str, source: Column = name) -> Column:
        return F.nullif(
            F.regexp_extract(source, rf"(?s)\A.*(?<![A-Za-z0-9]){pattern}", 1),
            F.lit(""),
        )

    tags = (
        extract_tag("upload_(-?[0-9]+)", F.substring_index(name, "/", -1)),
        extract_tag("subject_(-?[A-Za-z0-9]+)"),
        extract_tag("received_(-?[0-9]+)"),
    )
    upload_id, subject_id, received_micros = (tag.try_cast("bigint") for tag in tags)
    invalid_tag = F.coalesce(
        *(F.when(tag.try_cast("bigint").isNull(), tag) for tag in tags)
    )
    key_columns = {
        kind.id_column: F.coalesce(
            F.when(invalid_tag.isNull(), upload_id), F.xxhash64(uri)
        ),
        "subject_id": F.coalesce(subject_id, F.lit(schemas.DEFAULT_SUBJECT_ID)),
        "received_at": F.coalesce(F.timestamp_micros(received_micros), "modified"),
    }
    is_data_file = F.lower(name).endswith(f".{kind.extension}")
    canonical_uri = F.first(uri).over(
        Window.partitionBy(*key_columns).orderBy(F.desc(is_data_file), uri)
    )
    return (
        files_df.filter(
            is_data_file | name.endswith(f".{kind.extension}{MISSING_SUFFIX}")
        )
        .withColumns(key_columns)
        .repartition(num_partitions, *key_columns)
        .withColumn("twin", F.nullif(canonical_uri, uri))
        .filter(is_data_file | F.col("twin").isNull())
        .select(
            *key_columns,
            F.when(is_data_file, uri).alias("uri"),
            "twin",
            F.concat(name, F.lit(" has the unreadable tag value "), invalid_tag).alias(
                "misnamed"
            ),
            F.lit(None).cast("binary").alias("content"),
        )
    )


def parse_uploads(
    uploads: DataFrame, parser: Parser, chunk_schema: schemas.Schema
) -> DataFrame:
    """Return one row per chunk that ``parser`` yields, so row size stays bounded for large files.

    Exact duplicates of a canonical file are dropped. A misnamed file produces a single row with
    only its key and the reason in ``misnamed``.
    """
    key_schema = dict(uploads.drop(*_FILE_COLUMNS, "content").dtypes)
    chunk_schema = {**chunk_schema, "misnamed": "string"}
    chunk_arrow_schema = arrow_schema(chunk_schema)

    def parse_file(
        fs: TaskFileSystem, uri, canonical_uri, misnamed_reason, content
    ) -> Iterator[Mapping]:
        if misnamed_reason:
            yield {"misnamed": misnamed_reason}
        elif canonical_uri:
            if fs.digest(uri) != fs.digest(canonical_uri):
                yield {
                    "misnamed": f"{uri} differs from {canonical_uri}, which has the same tags"
                }
        elif uri is None and content is None:
            yield from parser(None)
        else:
            with fs.open(uri) if uri else io.BytesIO(content) as file:
                yield from parser(file)

    def iter_chunks(
        batch: pa.RecordBatch, fs: TaskFileSystem
    ) -> Iterator[tuple[int, Mapping]]:
        for row_index, row in enumerate(
            zip(*batch.select([*_FILE_COLUMNS, "content"]).columns)
        ):
            for chunk in parse_file(fs, *(value.as_py() for value in row)):
                yield row_index, chunk

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem()
        for batch in batches:
            for indexed_chunks in batched(iter_chunks(batch, fs), _CHUNKS_PER_BATCH):
                row_indices, chunks = map(list, zip(*indexed_chunks))
                key_batch = batch.select(list(key_schema)).take(row_indices)
                chunk_batch = pa.RecordBatch.from_pylist(chunks, chunk_arrow_schema)
                yield pa.record_batch(
                    [*key_batch.columns, *chunk_batch.columns],
                    [*key_schema, *chunk_schema],
                )

    return uploads.mapInArrow(
        parse_batches, schemas.to_ddl({**key_schema, **chunk_schema})
    )


def unpack_archive(archive_df: DataFrame, folder: str, kind: UploadKind) -> int:
    """Write each archive row to its own file under ``folder`` and return the file count.

    Each partition writes to its own subfolder. Retries are idempotent: they rewrite the same files.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem()
        for batch in batches:
            for uri, content in zip(batch["uri"], batch["content"]):
                fs.write(uri.as_py(), content.as_py() or b"")
            yield batch.select(["uri"])

    root = folders.qualify_path(archive_df.sparkSession, folder)
    tags = "subject_id", kind.id_column, F.unix_micros("received_at")
    suffix = F.when(F.col("content").isNull(), MISSING_SUFFIX).otherwise("")
    file_name = F.format_string(
        f"subject_%d-upload_%d-received_%d.{kind.extension}%s", *tags, suffix
    )
    uri = F.concat_ws("/", F.lit(root), F.spark_partition_id(), file_name).alias("uri")
    files_df = uploads_from_archive(archive_df, kind).select(uri, "content")
    return files_df.mapInArrow(write_files, "uri string").count()
