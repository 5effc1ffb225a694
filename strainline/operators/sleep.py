"""Sleep sessionization and HRV by sleep state."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.functions.numbers import parse_number, sum_if
from strainline.functions.rows import with_pushdown_barrier
from strainline.functions.times import (
    SECONDS_PER_HOUR,
    parse_instant,
    seconds_between,
    written_date,
)
from strainline.operators.intervals import fuse_overlaps_by_day, assign_run_ids
from strainline.operators.ordering import Grouping, accumulate, accumulate_in_blocks
from strainline.operators.records import is_asleep, is_type, extract_sleep_segments
from strainline.schemas import DAY_KEY, HRV_TYPE

# An awake gap longer than this ends a sleep session.
MAX_WAKE_SECONDS = SECONDS_PER_HOUR


def sessionize_sleep(
    records_df: DataFrame, max_wake_seconds: int = MAX_WAKE_SECONDS
) -> DataFrame:
    """Group asleep segments into sleep sessions, each dated by its wake date.

    Each gap within a session that no segment covers counts as an awakening. Time asleep is the
    session duration minus those gaps, so overlapping segments are not double-counted.
    """
    segment_seconds = F.col("sleep_seconds")
    gap_seconds = F.col("pause")

    def seconds_in_stage(stage: str) -> Column:
        return F.when(F.col("stage").endswith(stage), segment_seconds).otherwise(0.0)

    durations = {
        "summed": segment_seconds,
        "deep": seconds_in_stage("Deep"),
        "rem": seconds_in_stage("REM"),
    }
    merge_aggs = {
        "local_date": F.max,
        "segments": F.sum,
        **dict.fromkeys(durations, F.sum),
    }
    segments_df = Grouping.measure(records_df, "subject_id").route(
        extract_sleep_segments(records_df).withColumns(
            {"segments": F.lit(1), **durations}
        ),
        ordinary=lambda df: df.drop("stage", "sleep_seconds"),
        crowded=partial(fuse_overlaps_by_day, kept=merge_aggs),
    )
    session_start = F.min("start_time")
    session_end = F.max("end_time")
    is_awakening = (gap_seconds > 0) & (gap_seconds <= max_wake_seconds)
    asleep_seconds = seconds_between(session_start, session_end) - sum_if(
        is_awakening, gap_seconds
    )
    return (
        assign_run_ids(segments_df, ["subject_id"], max_wake_seconds)
        .groupBy("subject_id", "run")
        .agg(
            session_start.alias("sleep_start"),
            session_end.alias("sleep_end"),
            F.max("local_date").alias("wake_date"),
            F.sum("segments").alias("segment_count"),
            *(
                (F.sum(name) / SECONDS_PER_HOUR).alias(f"{name}_hours")
                for name in durations
            ),
            (asleep_seconds / SECONDS_PER_HOUR).alias("asleep_hours"),
            F.count_if(is_awakening).alias("awakenings"),
        )
        .drop("run")
    )


def hrv_by_sleep_state(records_df: DataFrame) -> DataFrame:
    """Count and average each day's HRV readings, split by sleep state (asleep or awake).

    To avoid a range join, readings and segments share one timeline per subject. A reading counts
    as asleep if the running maximum of the segment end times is later than its timestamp.
    """
    accumulate_kwargs = {
        "keys": ["subject_id"],
        "order": "start",
        "accumulators": {"end": F.max},
    }

    def accumulate_skewed(events_df: DataFrame) -> DataFrame:
        reading_aggs = (F.sum(name).alias(name) for name in ("readings", "reading_sum"))
        per_timestamp_df = events_df.groupBy(*DAY_KEY, "start").agg(
            F.max("end").alias("end"), *reading_aggs
        )
        return accumulate_in_blocks(per_timestamp_df, **accumulate_kwargs)

    grouping = Grouping.measure(records_df, "subject_id")
    timeline_df = grouping.route(
        _build_timeline(records_df),
        partial(accumulate, **accumulate_kwargs),
        accumulate_skewed,
    )
    is_during_sleep = F.coalesce(F.col("running_end") > F.col("start"), F.lit(False))
    agg_exprs = []
    for state, condition in (("asleep", is_during_sleep), ("awake", ~is_during_sleep)):
        reading_count = sum_if(condition, F.col("readings"))
        mean_hrv = F.try_divide(sum_if(condition, F.col("reading_sum")), reading_count)
        agg_exprs += [
            reading_count.alias(f"{state}_readings"),
            mean_hrv.alias(f"{state}_hrv"),
        ]
    return timeline_df.filter(F.col("readings") > 0).groupBy(*DAY_KEY).agg(*agg_exprs)


def _build_timeline(records_df: DataFrame) -> DataFrame:
    """Build a timeline of asleep segments (with ``end``) and HRV readings (with ``local_date``)."""
    is_hrv = is_type(HRV_TYPE)
    parsed_cols = with_pushdown_barrier(
        start=parse_instant(F.col("start_date")),
        end=F.when(~is_hrv, parse_instant(F.col("end_date"))),
        local_date=F.when(is_hrv, written_date(F.col("start_date"))),
        reading_sum=F.when(is_hrv, parse_number(F.col("value_text"))),
    )
    return (
        records_df.filter(is_hrv | is_asleep())
        .select("subject_id", parsed_cols)
        .filter(F.col("start").isNotNull())
        .withColumn("readings", F.col("reading_sum").isNotNull().cast("bigint"))
    )
