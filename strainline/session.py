"""SparkSession creation and session utilities."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing an expression's Python call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training iterations and micro-batches repeat the same plans. Let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    Cluster size, shuffle partitions and ``spark.checkpoint.dir`` are left to the deployment. No
    result depends on the session time zone, so that is not pinned either.
    """
    builder = SparkSession.builder.appName("strainline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Clone the session and its configuration to isolate work that uses an ``Observation``.

    In Spark 4.1, an ``Observation`` makes its session non-serializable, which breaks MLlib
    prediction in that session.
    """
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the shuffle partition count, defaulting to one per core in local mode if unset.

    Repartitioning with an explicit count stops AQE from coalescing partitions that are small but
    expensive to process.
    """
    spark = rows.sparkSession
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings for the duration of the block, skipping any that are already configured."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block. Partitions lost to executor failure are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so that none waits on another's straggler tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
