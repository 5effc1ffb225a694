"""Lagged effects of training on recovery metrics, and weekly training strain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.functions.times import week_start
from strainline.operators.checkins import get_latest_per_day
from strainline.operators.daily import nullify_non_finite_metrics
from strainline.operators.features import (
    day_number_window,
    next_day_value,
    with_day_number,
)
from strainline.operators.profiling import correlate_pairs
from strainline.schemas import DAY_KEY

RECOVERY_METRICS = ("resting_hr", "hrv", "sleep_hours")

# Maps a day's (bjj, lifting) flags to its activity label.
ACTIVITIES = {(0, 0): "rest", (1, 0): "bjj", (0, 1): "lifting", (1, 1): "both"}


def correlate_lagged_load(daily_df: DataFrame, max_lag: int = 7) -> DataFrame:
    """Correlate each subject's workout load with recovery metrics 1 to ``max_lag`` days later."""
    lags = range(1, max_lag + 1)
    lagged_load_cols = {
        f"load_{lag}": F.max("workout_minutes").over(
            day_number_window().rangeBetween(-lag, -lag)
        )
        for lag in lags
    }
    column_pairs = {
        (metric, lag): (f"load_{lag}", metric)
        for metric in RECOVERY_METRICS
        for lag in lags
    }
    lagged_df = with_day_number(nullify_non_finite_metrics(daily_df)).withColumns(
        lagged_load_cols
    )
    return correlate_pairs(lagged_df, ["metric", "lag_days"], column_pairs)


def summarize_recovery_by_activity(
    daily_df: DataFrame, checkins_df: DataFrame
) -> DataFrame:
    """Average the next-day ratings and resting HR and HRV changes per subject and activity."""

    def next_day_change(metric: str) -> Column:
        return next_day_value(metric) - F.col(metric)

    activity = F.coalesce(
        *(
            F.when((F.col("bjj") == bjj) & (F.col("lifting") == lifting), name)
            for (bjj, lifting), name in ACTIVITIES.items()
        )
    )
    metric_cols = {
        "mean_intensity": F.col("intensity"),
        "next_soreness": next_day_value("soreness"),
        "next_fatigue": next_day_value("fatigue"),
        "resting_hr_change": next_day_change("resting_hr"),
        "hrv_change": next_day_change("hrv"),
    }
    return (
        get_latest_per_day(checkins_df)
        .join(nullify_non_finite_metrics(daily_df), DAY_KEY, "full")
        .withColumns({"activity": activity, **metric_cols})
        .filter(F.col("activity").isNotNull())
        .groupBy("subject_id", "activity")
        .agg(
            F.count("*").alias("day_count"),
            *(F.avg(name).alias(name) for name in metric_cols),
        )
    )


def compute_weekly_strain(daily_df: DataFrame) -> DataFrame:
    """Compute each subject's weekly load, monotony and strain, following Foster (1998).

    Monotony is mean daily workout minutes divided by their standard deviation, so it is high when
    there are no easy days. Strain is load times monotony. A recorded day with no workout counts as
    a rest day.
    """
    minutes = F.zeroifnull("workout_minutes")
    has_variance = F.min(minutes) < F.max(minutes)
    return (
        nullify_non_finite_metrics(daily_df)
        .groupBy("subject_id", week_start(F.col("local_date")).alias("week_start"))
        .agg(
            F.count("*").alias("day_count"),
            F.count_if(minutes == 0).alias("rest_days"),
            F.sum(minutes).alias("weekly_load"),
            F.when(has_variance, F.try_divide(F.avg(minutes), F.stddev(minutes))).alias(
                "monotony"
            ),
        )
        .withColumn("strain", F.col("weekly_load") * F.col("monotony"))
    )
