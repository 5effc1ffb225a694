"""Merge each subject's ``start_time``/``end_time`` intervals into runs (gaps and islands).

Runs have the same columns as intervals, so they can be merged incrementally with newer intervals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainline.functions.times import SECONDS_PER_DAY, seconds_between
from strainline.operators.ordering import Accumulators


def merge_intervals(
    intervals: DataFrame, gap_seconds: int, kept: Accumulators
) -> DataFrame:
    """Merge intervals that start at most ``gap_seconds`` after the latest preceding end time.

    Intervals that start within ``gap_seconds`` of each other always merge, so they are
    pre-aggregated before the shuffle. Each subject's partition size is then bounded by elapsed
    time rather than by its input row count.
    """
    bucketed_df = intervals.groupBy("subject_id", _time_bucket(gap_seconds)).agg(
        *run_aggregates(kept)
    )
    grouped_runs = assign_run_ids(bucketed_df, ["subject_id"], gap_seconds).groupBy(
        "subject_id", "run"
    )
    return grouped_runs.agg(*run_aggregates(kept)).drop("run")


def fuse_overlaps_by_day(intervals: DataFrame, kept: Accumulators) -> DataFrame:
    """Merge overlapping intervals per day to shrink skewed subjects, preserving time coverage."""
    bucketed_df = intervals.groupBy("subject_id", _time_bucket(1)).agg(
        *run_aggregates(kept)
    )
    keys = ["subject_id", "period"]
    runs_df = assign_run_ids(
        bucketed_df.withColumn("period", _time_bucket(SECONDS_PER_DAY)),
        keys,
        gap_seconds=0,
    )
    return (
        runs_df.groupBy(*keys, "run").agg(*run_aggregates(kept)).drop("period", "run")
    )


def assign_run_ids(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``pause`` (seconds since the latest preceding end time) and ``run`` (the run ID)."""
    window = Window.partitionBy(*keys).orderBy("start_time")
    max_prior_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_pause_df = intervals.withColumn(
        "pause", seconds_between(max_prior_end, F.col("start_time"))
    )
    return with_pause_df.withColumn(
        "run", F.count_if(F.col("pause") > gap_seconds).over(window)
    )


def run_aggregates(kept: Accumulators) -> list[Column]:
    """Return aggregate expressions for a run's start time, end time and the ``kept`` columns."""
    accumulators = {"start_time": F.min, "end_time": F.max, **kept}
    return [agg_fn(name).alias(name) for name, agg_fn in accumulators.items()]


def _time_bucket(seconds: int) -> Column:
    return F.floor(F.unix_seconds("start_time") / seconds).alias("period")
