"""Risk trends over time. Check-ins are aggregated to one row per date before any window is applied."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strainline.functions.rows import explode_rows
from strainline.functions.times import week_start
from strainline.operators.daily import nullify_non_finite_metrics
from strainline.operators.features import next_day_value
from strainline.operators.ordering import add_global_rank
from strainline.operators.scoring import (
    HIGH_RISK_THRESHOLD,
    MEDIUM_RISK_THRESHOLD,
    score_to_risk_level,
)
from strainline.schemas import DAY_KEY, METRICS, RISK_LEVELS
from strainline.sources.scratch import materialize

SLEEP_GOAL_HOURS = 7


def get_max_risk_per_day(scored_df: DataFrame) -> DataFrame:
    """Return the maximum risk score and its risk level for each subject and date."""
    max_score = F.max("risk_score")
    return scored_df.groupBy(*DAY_KEY).agg(
        max_score.alias("risk_score"),
        score_to_risk_level(max_score).alias("risk_level"),
    )


def find_episodes(scored_df: DataFrame) -> DataFrame:
    """Find runs of consecutive high-risk dates and the first low-risk date after each run."""
    score = F.col("risk_score")
    date_desc_window = Window.partitionBy("subject_id").orderBy(F.desc("local_date"))
    next_low_date = F.min(
        F.when(score < MEDIUM_RISK_THRESHOLD, F.col("local_date"))
    ).over(date_desc_window)
    # Gaps and islands: in descending order, date + row number is constant across consecutive dates.
    episode_key = F.date_add("local_date", F.row_number().over(date_desc_window))
    return (
        get_max_risk_per_day(scored_df)
        .withColumn("next_low_date", next_low_date)
        .filter(score >= HIGH_RISK_THRESHOLD)
        .withColumn("episode", episode_key)
        .groupBy("subject_id", "episode")
        .agg(
            F.min("local_date").alias("first_date"),
            F.max("local_date").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            F.max(score).alias("peak_score"),
            F.min("next_low_date").alias("recovery_date"),
        )
        .withColumn("recovery_days", F.datediff("recovery_date", "last_date"))
        .drop("episode")
    )


def profile_around_episodes(
    daily_df: DataFrame, scored_df: DataFrame, max_offset_days: int = 7
) -> DataFrame:
    """Average each metric's deviation from the subject's mean, by day offset from episode start."""
    subject_window = Window.partitionBy("subject_id")
    deviations = {
        metric: F.col(metric) - F.avg(metric).over(subject_window) for metric in METRICS
    }
    return (
        find_episodes(scored_df)
        .withColumn(
            "day_offset",
            F.explode(F.sequence(F.lit(-max_offset_days), F.lit(max_offset_days))),
        )
        .withColumn("local_date", F.date_add("first_date", "day_offset"))
        .join(nullify_non_finite_metrics(daily_df).withColumns(deviations), DAY_KEY)
        .groupBy("day_offset")
        .agg(
            F.count("*").alias("day_count"),
            *(F.avg(metric).alias(f"{metric}_deviation") for metric in METRICS),
        )
    )


def count_transitions(scored_df: DataFrame) -> DataFrame:
    """Count risk level transitions between consecutive dates, including pairs with a zero count."""
    current_level = F.col("risk_level")
    next_level = F.col("next_level")
    level_pairs = list(product(RISK_LEVELS, repeat=2))
    counts_df = (
        get_max_risk_per_day(scored_df)
        .withColumn("next_level", next_day_value("risk_level"))
        .agg(
            *(
                F.count_if((current_level == a) & (next_level == b)).alias(f"{a}_{b}")
                for a, b in level_pairs
            )
        )
    )
    outgoing_totals = {
        a: sum(F.col(f"{a}_{b}") for b in RISK_LEVELS) for a in RISK_LEVELS
    }
    transitions = explode_rows(
        {
            "from_level": a,
            "to_level": b,
            "transition_count": F.col(f"{a}_{b}"),
            "probability": F.try_divide(f"{a}_{b}", outgoing_totals[a]),
        }
        for a, b in level_pairs
    )
    return counts_df.select(transitions)


def rank_subjects_by_risk(scored_df: DataFrame, recent_days: int = 28) -> DataFrame:
    """Rank all subjects by latest score, then by recent high-risk days, then by data freshness.

    "Recent" is relative to the latest date in the data, so reruns produce the same ranking.
    """
    latest_row = F.max(F.struct("local_date", "checkin_id", "risk_score", "risk_level"))
    days_before_latest = F.datediff(
        F.max("local_date").over(Window.partitionBy("subject_id")), "local_date"
    )
    is_recent_high_candidate = (F.col("worst_score") >= HIGH_RISK_THRESHOLD) & (
        days_before_latest < recent_days
    )
    subjects_df = materialize(
        scored_df.groupBy(*DAY_KEY)
        .agg(latest_row.alias("last"), F.max("risk_score").alias("worst_score"))
        .withColumn("high_date", F.when(is_recent_high_candidate, F.col("local_date")))
        .groupBy("subject_id")
        .agg(
            F.max("last").alias("last"), F.collect_list("high_date").alias("high_dates")
        ),
        "subjects",
    )
    max_date = F.lit(subjects_df.agg(F.max("last.local_date")).first()[0]).cast("date")
    recent_high_dates = F.filter(
        "high_dates", lambda date: F.datediff(max_date, date) < recent_days
    )
    status_df = subjects_df.select(
        "subject_id",
        "last.*",
        F.datediff(max_date, "last.local_date").alias("days_stale"),
        F.size(recent_high_dates).alias("recent_high_days"),
    )
    sort_order = [F.desc("risk_score"), F.desc("recent_high_days"), F.asc("days_stale")]
    return add_global_rank(
        status_df, [*sort_order, F.asc("subject_id")], "attention_rank"
    )


def summarize_weeks(daily_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Aggregate recovery, sleep goal, load and high-risk days per subject and Monday-to-Sunday week."""
    week_window = Window.partitionBy("subject_id").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(week_window)) == 7
    )
    weekly_load = F.col("total_workout_minutes")
    wearable_aggs = {
        "day_count": F.count_if(F.col("risk_score").isNull()),
        "mean_resting_hr": F.avg("resting_hr"),
        "mean_hrv": F.avg("hrv"),
        "mean_sleep_hours": F.avg("sleep_hours"),
        "total_workout_minutes": F.sum("workout_minutes"),
        "sleep_goal_days": F.count_if(F.col("sleep_hours") >= SLEEP_GOAL_HOURS),
    }
    return (
        nullify_non_finite_metrics(daily_df)
        .unionByName(get_max_risk_per_day(scored_df), allowMissingColumns=True)
        .groupBy("subject_id", week_start(F.col("local_date")).alias("week_start"))
        .agg(
            *(agg_expr.alias(name) for name, agg_expr in wearable_aggs.items()),
            F.count("risk_score").alias("scored_days"),
            F.count_if(F.col("risk_score") >= HIGH_RISK_THRESHOLD).alias("high_days"),
        )
        .select(
            "subject_id",
            "week_start",
            *wearable_aggs,
            F.when(
                is_consecutive_week, weekly_load - F.lag(weekly_load).over(week_window)
            ).alias("load_change"),
            "scored_days",
            "high_days",
        )
    )
