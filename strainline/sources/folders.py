"""Path utilities built on the Hadoop FileSystem API, supporting any path that Spark can read."""

from pyspark.sql import SparkSession

# Spark writes this file last, after all part files are committed.
SUCCESS_MARKER = "_SUCCESS"

# File name prefixes of Spark's data and metadata files.
_OUTPUT_PREFIXES = ("part-", "_", ".")


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto a folder path."""
    return "/".join([folder.rstrip("/"), *names])


def locate(spark: SparkSession, path: str):
    """Resolve a path to its Hadoop ``FileSystem`` and ``Path`` objects."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would resolve the path to."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a folder."""
    fs, hadoop_path = locate(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the input path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input {path} does not exist")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if overwriting the path would delete anything but Spark output."""
    if not all(
        name.startswith(_OUTPUT_PREFIXES) for name in list_entry_names(spark, path)
    ):
        raise FileExistsError(f"Output {path} holds files that are not part of a table")


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def get_completion_time(spark: SparkSession, path: str) -> int | None:
    """Return the ``_SUCCESS`` marker's modification time in epoch milliseconds, or None if missing."""
    fs, marker_path = locate(spark, join_path(path, SUCCESS_MARKER))
    return (
        fs.getFileStatus(marker_path).getModificationTime()
        if fs.exists(marker_path)
        else None
    )
