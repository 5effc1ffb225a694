"""File listing and I/O inside Spark tasks, using Arrow file systems.

Spark's whole-file sources are unsuitable for uploads: they list all files in a single process,
silently skip empty files, and cannot load files larger than 2 GB.
"""

import hashlib
import io
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.schemas import to_ddl
from strainline.sources import folders
from strainline.sources.tables import arrow_schema, create_small_table

ENTRIES_PER_BATCH = 10_000

_FILE_ENTRY_SCHEMA = {
    "uri": "string",
    "is_file": "boolean",
    "size": "bigint",
    "modified": "timestamp",
}
_READ_BYTES = 2**20

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3"}


class TaskFileSystem:
    """Per-task file access by URI, caching one connection per file system."""

    def __init__(self):
        self._connect = lru_cache(FileSystem.from_uri)

    def locate(self, uri: str) -> tuple[FileSystem, str]:
        """Resolve a URI to its file system and the path within it."""
        scheme, authority, path, *_ = urlsplit(uri)
        fs, root = self._connect(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/")
        return fs, root.rstrip("/") + unquote(path)

    def open(self, uri: str) -> io.BufferedReader:
        """Open a file for reading."""
        fs, path = self.locate(uri)
        return io.BufferedReader(fs.open_input_file(path), _READ_BYTES)

    def write(self, uri: str, content: bytes) -> None:
        """Create or overwrite a file, creating parent folders as needed."""
        fs, path = self.locate(uri)
        fs.create_dir(path.rpartition("/")[0])
        with fs.open_output_stream(path) as file:
            file.write(content)

    def digest(self, uri: str) -> bytes:
        """Return the SHA-256 digest of a file's content."""
        with self.open(uri) as file:
            return hashlib.file_digest(file, "sha256").digest()

    def entries(self, uri: str, recursive: bool) -> Iterator[dict]:
        """Yield metadata for a single file or a folder's entries, listing one subfolder at a time."""
        fs, path = self.locate(uri)
        for entry in _iter_children(fs, path):
            entry_uri = uri + quote(entry.path.removeprefix(path))
            if recursive and entry.type == FileType.Directory:
                yield from self.entries(entry_uri, recursive)
            elif entry.type in (FileType.File, FileType.Directory):
                yield dict(
                    zip(
                        _FILE_ENTRY_SCHEMA,
                        (entry_uri, entry.is_file, entry.size, entry.mtime),
                    )
                )


def _iter_children(fs: FileSystem, path: str) -> Iterator[FileInfo]:
    """Yield a folder's entries, or the file itself.

    Local folders are scanned lazily. On other file systems, Arrow can only list eagerly.
    """
    if (path_info := fs.get_file_info(path)).is_file:
        yield path_info
    elif isinstance(fs, LocalFileSystem):
        with os.scandir(path) as entries:
            yield from (fs.get_file_info(entry.path) for entry in entries)
    else:
        yield from fs.get_file_info(FileSelector(path))


def relative_path(uri: Column, root_uri: str) -> Column:
    """Return a file's URL-decoded path relative to a root URI, always keeping the file name."""
    depth = len([part for part in urlsplit(root_uri).path.split("/") if part])
    encoded_path = F.regexp_replace(
        uri, rf"\A[^/]*(//[^/]*)?/(?:[^/]+/){{0,{depth}}}", ""
    )
    return F.coalesce(
        F.try_url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))),
        encoded_path,
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the files at a path, with ``uri``, ``size``, ``modified`` and ``name``.

    Top-level subfolders are distributed across tasks and listed in parallel.
    """
    folders.require_exists(spark, path)
    entry_schema = arrow_schema(_FILE_ENTRY_SCHEMA)
    root_uri = folders.qualify_path(spark, path)

    def expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs = TaskFileSystem()
            for batch in batches:
                yield batch.filter(batch["is_file"]).cast(entry_schema)
                folder_uris = (
                    batch["uri"].filter(pc.invert(batch["is_file"])).to_pylist()
                )
                child_entries = (
                    entry for uri in folder_uris for entry in fs.entries(uri, recursive)
                )
                for chunk in batched(child_entries, ENTRIES_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(chunk, entry_schema)

        return entries_df.mapInArrow(list_folders, to_ddl(_FILE_ENTRY_SCHEMA))

    root_df = create_small_table(
        spark, [{"uri": root_uri, "is_file": False}], _FILE_ENTRY_SCHEMA
    )
    top_level_df = expand_folders(root_df, recursive=False).repartition(
        spark.sparkContext.defaultParallelism, "uri"
    )
    files_df = (
        expand_folders(top_level_df, recursive=True).filter("is_file").drop("is_file")
    )
    return files_df.withColumn("name", relative_path(F.col("uri"), root_uri))
