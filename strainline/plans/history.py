"""Queries that read only the daily history table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strainline.model.profiles import profile_subjects
from strainline.operators import (
    baselines,
    features,
    gaps,
    outliers,
    profiling,
    recovery,
)
from strainline.operators.daily import nullify_non_finite_metrics
from strainline.operators.scoring import add_risk
from strainline.plans.inputs import as_csv
from strainline.schemas import DAY_KEY, METRICS, RISK_SCHEMA
from strainline.sources.csv_tables import read_daily_csv
from strainline.sources.warehouse import load

_HISTORY_TABLE = "daily_history"
_SLEEP_WINDOW_SIZES = (3, 7, 14, 28)


def daily_csv_scan(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the daily history after a CSV round trip, as a job would read it."""
    return read_daily_csv(spark, as_csv(load(spark, warehouse, _HISTORY_TABLE)))


def head_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each subject's first ten days."""
    return profiling.first_days(
        nullify_non_finite_metrics(load(spark, warehouse, _HISTORY_TABLE))
    )


def summary_statistics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute count, mean, spread, min, max and quartiles of each subject's metrics and dates."""
    return profiling.describe_subjects(load(spark, warehouse, _HISTORY_TABLE))


def correlation_matrix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the pairwise correlations between the four metrics for each subject."""
    return profiling.correlate_metrics(load(spark, warehouse, _HISTORY_TABLE))


def cohort_daily_trend(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the cohort mean and interquartile band of each metric per date."""
    return profiling.cohort_trend(load(spark, warehouse, _HISTORY_TABLE))


def calendar_spine(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each subject's daily metrics on a continuous date spine for charting."""
    return gaps.fill_calendar(load(spark, warehouse, _HISTORY_TABLE))


def missing_days(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the dates missing from each subject's history and the gap each belongs to."""
    return gaps.list_missing_days(load(spark, warehouse, _HISTORY_TABLE))


def plausibility_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count each subject's days with a physiologically implausible heart rate or sleep duration."""
    daily_df = nullify_non_finite_metrics(load(spark, warehouse, _HISTORY_TABLE))
    return daily_df.groupBy("subject_id").agg(*outliers.implausible_day_counts())


def metric_outliers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the daily values that are implausible or far outside the subject's usual range."""
    return outliers.flag_outliers(load(spark, warehouse, _HISTORY_TABLE))


def personal_plausible_ranges(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each subject's range for every metric by sigma clipping until no outliers remain."""
    return outliers.sigma_clip_by_subject(load(spark, warehouse, _HISTORY_TABLE))


def sleep_rolling_avg(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each subject's rolling sleep average over the last 3, 7, 14 and 28 recorded days."""
    build_sleep_columns = partial(features.sleep_columns, widths=_SLEEP_WINDOW_SIZES)
    features_df = features.add_daily_features(
        load(spark, warehouse, _HISTORY_TABLE), build_sleep_columns
    )
    return features_df.drop("resting_hr", "hrv", "workout_minutes")


def resting_hr_baseline(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare each day's resting heart rate with the mean of the last seven recorded days."""
    build_baseline_columns = partial(features.baseline_columns, metric="resting_hr")
    features_df = features.add_daily_features(
        load(spark, warehouse, _HISTORY_TABLE), build_baseline_columns
    )
    return features_df.drop("hrv", "sleep_hours", "workout_minutes")


def hrv_baseline(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare each day's HRV with the mean of the last seven recorded days."""
    build_baseline_columns = partial(features.baseline_columns, metric="hrv")
    features_df = features.add_daily_features(
        load(spark, warehouse, _HISTORY_TABLE), build_baseline_columns
    )
    return features_df.drop("resting_hr", "sleep_hours", "workout_minutes")


def training_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute acute and chronic training load over the last three and seven recorded days."""
    features_df = features.add_daily_features(
        load(spark, warehouse, _HISTORY_TABLE), features.load_columns
    )
    return features_df.drop("resting_hr", "hrv", "sleep_hours")


def calendar_window_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute baselines and the acute-to-chronic load ratio over calendar-day windows."""
    return features.add_calendar_features(load(spark, warehouse, _HISTORY_TABLE)).drop(
        *METRICS
    )


def adaptive_baselines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute baselines for the heart metrics that adapt gradually and are robust to outliers."""
    return baselines.track_baselines(load(spark, warehouse, _HISTORY_TABLE))


def wearable_only_risk(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score every day using only the rules that do not require a check-in."""
    scored_df = add_risk(
        features.add_daily_features(load(spark, warehouse, _HISTORY_TABLE))
    )
    return scored_df.select(*DAY_KEY, *RISK_SCHEMA)


def lagged_load_correlation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Correlate each subject's training load with recovery metrics at lags of one to seven days."""
    return recovery.correlate_lagged_load(load(spark, warehouse, _HISTORY_TABLE))


def training_monotony(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each subject's weekly training load, monotony (lack of variation) and resulting strain."""
    return recovery.compute_weekly_strain(load(spark, warehouse, _HISTORY_TABLE))


def subject_clusters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Cluster the subjects into four recovery profiles."""
    return profile_subjects(load(spark, warehouse, _HISTORY_TABLE))
