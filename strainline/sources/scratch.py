"""Intermediate tables in the cluster's shared checkpoint folder.

They are stored outside the executors, so losing an executor never forces them to be recomputed.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from strainline.session import is_local
from strainline.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    path = folders.join_path(
        _get_shared_folder(spark), f"strainline-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = folders.locate(spark, path)
    fs.mkdirs(hadoop_path)
    if stack := _cleanup_stack.get():
        stack.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running streams do not accumulate them."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage."""
    spark = rows.sparkSession
    path = folders.join_path(create_scratch_folder(spark, label), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_aggregates(
    rows: DataFrame, label: str, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with a dict of the given global aggregates."""
    stored_df = materialize(rows, label)
    return (
        stored_df,
        stored_df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict(),
    )


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
