"""Queries on rule-based overload scores."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from strainline import schemas
from strainline.jobs import backfill, combined, upserts
from strainline.operators import features, risk_history, rule_analysis, scoring
from strainline.plans.inputs import (
    stage_combined_csv,
    load_combined_rows,
    create_output_folder,
    load_scored_rows,
    stage_upload_folders,
)
from strainline.sources.warehouse import load, table_path

RESCORE_CUTOFF = datetime(2024, 2, 1, tzinfo=UTC)


def training_dataset(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the saved combined table with recomputed features, risk scores and risk levels."""
    scored_df = combined.load_scored(spark, stage_combined_csv(spark, warehouse))
    return scored_df.select(*schemas.COMBINED_SCHEMA, *schemas.RISK_SCHEMA)


def records_to_risk_days(spark: SparkSession, warehouse: str) -> DataFrame:
    """Identify the days each subject was at risk of overload, starting from raw records."""
    records_path = table_path(warehouse, "wearable_records")
    checkins_path = table_path(warehouse, "checkins")
    return combined.score_records(
        spark, records_path, checkins_path, create_output_folder(spark)
    )


def full_history_backfill(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backfill each subject's scored history from all three daily and both check-in sources."""
    history_path, records_path, checkins_path = (
        table_path(warehouse, name)
        for name in ("daily_history", "wearable_records", "checkins")
    )
    exports_path, sheets_path = stage_upload_folders(spark, warehouse)
    input_paths = history_path, records_path, exports_path, checkins_path, sheets_path
    return backfill.backfill_history(
        spark, *input_paths, create_output_folder(spark)
    ).select(
        *("subject_id", "row_no", "local_date", "checkin_id", "day_source"),
        *schemas.METRICS,
        *("fatigue", "soreness"),
        *schemas.RISK_SCHEMA,
    )


def incremental_rescore(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the stored scores after upserting check-ins entered at or after ``RESCORE_CUTOFF``."""
    history_path = table_path(warehouse, "daily_history")
    checkins_path = table_path(warehouse, "checkins")
    return upserts.rescore_arrivals(
        spark, history_path, checkins_path, RESCORE_CUTOFF, create_output_folder(spark)
    )


def rule_set_scoring(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score every row of the combined table under each configured rule set."""
    combined_df = load_combined_rows(spark, warehouse)
    rules_df = load(spark, warehouse, "risk_rules")
    return scoring.score_rule_sets(
        combined_df, rules_df, [*schemas.DAY_KEY, "checkin_id"]
    )


def risk_threshold_sweep(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the risk level distribution over a grid of the three tunable thresholds."""
    return rule_analysis.sweep_thresholds(load_scored_rows(spark, warehouse))


def risk_rule_patterns(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count how often each combination of rules fires together."""
    return rule_analysis.count_rule_patterns(load_scored_rows(spark, warehouse))


def readiness_by_risk_score(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarize self-reported readiness by risk score, as a sanity check on the rules."""
    return rule_analysis.readiness_per_score(load_scored_rows(spark, warehouse))


def checkin_rate_by_risk(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the check-in rate by wearable-only risk score, to see if riskier days get skipped more."""
    daily_df = scoring.add_risk(
        features.add_daily_features(load(spark, warehouse, "daily_history"))
    )
    return rule_analysis.checkin_rate_per_score(
        daily_df, load(spark, warehouse, "checkins")
    )


def high_risk_episodes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find episodes of consecutive high-risk days and the time taken to return to low risk."""
    return risk_history.find_episodes(load_scored_rows(spark, warehouse))


def episode_lead_up(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile the four daily metrics in the weeks before and after an episode starts."""
    daily_df = load(spark, warehouse, "daily_history")
    return risk_history.profile_around_episodes(
        daily_df, load_scored_rows(spark, warehouse)
    )


def risk_level_transitions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count day-to-day transitions between risk levels."""
    return risk_history.count_transitions(load_scored_rows(spark, warehouse))


def latest_risk_status(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank all subjects by risk to prioritize coach review."""
    return risk_history.rank_subjects_by_risk(load_scored_rows(spark, warehouse))


def weekly_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarize recovery, sleep goal, load and high-risk days per subject and week."""
    daily_df = load(spark, warehouse, "daily_history")
    return risk_history.summarize_weeks(daily_df, load_scored_rows(spark, warehouse))
