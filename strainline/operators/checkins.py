"""Join manually entered check-ins to daily wearable metrics."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainline.functions.numbers import finite, sum_if
from strainline.operators.daily import nullify_non_finite_metrics
from strainline.operators.ordering import Grouping
from strainline.schemas import CHECKIN_ANSWERS, DAY_KEY

_RATING_COLUMNS = [name for name, dtype in CHECKIN_ANSWERS.items() if dtype == "double"]
_NUM_SALT_BUCKETS = 64


def nullify_non_finite_ratings(checkins: DataFrame) -> DataFrame:
    """Replace NaN and infinite ratings with null. Ranges are not validated."""
    return checkins.withColumns({name: finite(F.col(name)) for name in _RATING_COLUMNS})


def match_days(days: DataFrame, checkins: DataFrame, *also_on: str) -> DataFrame:
    """Inner join check-ins to wearable days, returning one row per matched check-in."""
    return nullify_non_finite_metrics(days).join(
        nullify_non_finite_ratings(checkins), [*DAY_KEY, *also_on]
    )


def match_busy_days(days: DataFrame, checkins: DataFrame) -> DataFrame:
    """Run ``match_days`` as a salted join, for the few skewed subjects with very many check-ins.

    Each day is replicated once per salt bucket, so pass only the days of those subjects.
    """
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    checkin_salt = F.pmod(
        F.hash(*_tie_breaker_columns(checkins)), F.lit(_NUM_SALT_BUCKETS)
    )
    salted_days = days.withColumn("_salt", all_salts).hint("shuffle_hash")
    return match_days(
        salted_days, checkins.withColumn("_salt", checkin_salt), "_salt"
    ).drop("_salt")


def match_days_salted(days: DataFrame, checkins: DataFrame) -> DataFrame:
    """Run ``match_days``, salting only skewed subjects to spread their check-ins across tasks."""
    grouping = Grouping.measure(checkins, "subject_id")
    match_skewed = partial(match_busy_days, grouping.crowded_part(days))
    return grouping.route(checkins, partial(match_days, days), match_skewed)


def history_sort_keys(df: DataFrame) -> list[Column]:
    """Return the sort keys for a subject's rows: date, then the check-in tie-breakers."""
    return [
        F.asc_nulls_last(name) for name in ["local_date", *_tie_breaker_columns(df)]
    ]


def get_last_n_rows(df: DataFrame, n: int, *extra_keys: Column) -> DataFrame:
    """Return the last ``n`` check-ins by date, then id, per subject and any ``extra_keys``.

    Spark also applies the limit before the shuffle, so a skewed subject shuffles few rows per task.
    """
    newest_first = Window.partitionBy("subject_id", *extra_keys).orderBy(
        F.desc("local_date"), F.desc("checkin_id")
    )
    ranked_df = df.withColumn("age", F.row_number().over(newest_first))
    return ranked_df.filter(F.col("age") <= n).drop("age")


def get_latest_per_day(checkins: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the most recently entered check-in per subject and date, plus any ``aggregates``."""
    latest = F.max(F.struct("entered_at", "checkin_id", *CHECKIN_ANSWERS)).alias(
        "latest"
    )
    return (
        nullify_non_finite_ratings(checkins)
        .filter(F.col("local_date").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(latest, *aggregates)
        .select("*", "latest.*")
        .drop("latest")
    )


def compute_match_coverage(days: DataFrame, checkins: DataFrame) -> DataFrame:
    """Count, per subject, the days and check-ins that ``match_days`` matches and drops."""
    tagged_df = days.select(*DAY_KEY, F.lit(True).alias("is_day")).unionByName(
        checkins.select(*DAY_KEY, F.lit(False).alias("is_day"))
    )
    daily_counts_df = tagged_df.groupBy(*DAY_KEY).agg(
        F.count_if("is_day").alias("days"),
        F.count_if(~F.col("is_day")).alias("checkins"),
    )
    day_count = F.col("days")
    checkin_count = F.col("checkins")
    is_matched = F.col("local_date").isNotNull() & (day_count > 0) & (checkin_count > 0)
    return daily_counts_df.groupBy("subject_id").agg(
        F.sum(day_count).alias("daily_rows"),
        F.sum(checkin_count).alias("checkin_rows"),
        sum_if(is_matched, checkin_count).alias("merged_rows"),
        sum_if(~is_matched, day_count).alias("days_without_checkin"),
        sum_if(~is_matched, checkin_count).alias("checkins_without_day"),
    )


def _tie_breaker_columns(checkins: DataFrame) -> list[str]:
    """Return tie-breakers. Sheet rows have no id, so use scored ratings, then file and line."""
    if "checkin_id" in checkins.columns and "file_id" not in checkins.columns:
        return ["checkin_id"]
    candidates = (
        "checkin_id",
        "fatigue",
        "soreness",
        "file_id",
        "line_no",
        *CHECKIN_ANSWERS,
    )
    return [name for name in dict.fromkeys(candidates) if name in checkins.columns]
