"""Helpers for routing binary messages between tasks and materializing the results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from strainline.llm.batches import iter_rows
from strainline.session import unless_configured
from strainline.sources import folders
from strainline.sources.scratch import materialize, create_scratch_folder

MESSAGE_SCHEMA = "address long, kind long, sender long, content binary"

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "kind": pa.int64(),
        "sender": pa.int64(),
        "content": pa.binary(),
    }
)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def make_message(
    address: int, content: bytes, kind: int = 0, sender: int = 0
) -> pa.RecordBatch:
    """Build a single-row batch that carries ``content`` to the task handling ``address``."""
    return pa.record_batch(
        [[address], [kind], [sender], [content]], _MESSAGE_ARROW_SCHEMA
    )


def route_messages(
    messages: DataFrame,
    num_partitions: int,
    handler: Callable,
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Shuffle by address, then call ``handler`` with each address and its messages, sorted by kind."""

    def dispatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address, group in groupby(iter_rows(batches), itemgetter("address")):
            yield from handler(address, group)

    sorted_messages = messages.repartition(
        num_partitions, "address"
    ).sortWithinPartitions("address", "kind")
    return sorted_messages.mapInArrow(dispatch, schema)


def materialize_and_free_shuffle(rows: DataFrame, label: str) -> DataFrame:
    """Like ``materialize``, but have Spark delete the upstream shuffle files immediately."""
    with unless_configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, label)


@contextmanager
def stored_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize_and_free_shuffle``, but in a temporary folder that is deleted on exit."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, label)
    path = folders.join_path(folder, "rows")
    try:
        with unless_configured(spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        fs, folder_path = folders.locate(spark, folder)
        fs.delete(folder_path, True)


def serialise_batch(batch: pa.RecordBatch) -> bytes:
    """Serialise a batch of any schema to Arrow IPC bytes, for use as a message payload."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialise_batch(content: bytes) -> pa.RecordBatch:
    """Deserialise a batch produced by ``serialise_batch``."""
    return pa.ipc.open_stream(content).read_next_batch()
