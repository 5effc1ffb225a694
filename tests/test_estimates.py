"""Tests for results guaranteed only within error bounds: sketches, the forecast and clustering."""

from datetime import timedelta

import numpy as np
import pytest

from strainline import schemas
from strainline.model.profiles import profile_subjects
from strainline.operators.sketches import (
    estimate_active_subjects,
    estimate_reading_quantiles,
)
from strainline.plans import history, models, records
from tests.brute_force import split_train_test, load_labelled_examples
from tests.building import daily, make_dataframe
from tests.comparing import run_sql_definition, to_sorted_tuples


def assert_approx_quantile(
    values: np.ndarray, estimate: float, quantile: float
) -> None:
    assert np.sum(values < estimate - 1e-9) <= (quantile + 0.001) * len(values) + 1
    assert np.sum(values <= estimate + 1e-9) >= (quantile - 0.001) * len(values) - 1


def test_reading_quantiles_are_observed_values_within_rank_error(spark, warehouse):
    readings = (
        run_sql_definition(warehouse, "parsed_records")
        .to_pandas()[["record_type", "reading"]]
        .dropna()
    )
    actual = records.approx_reading_quantiles(spark, warehouse).collect()
    assert len(actual) == 7 * readings.record_type.nunique()
    for record_type, percentile, count, estimate in actual:
        values = readings.reading[readings.record_type == record_type].to_numpy()
        assert count == len(values) and estimate in values
        assert_approx_quantile(values, estimate, percentile / 100)


def test_feature_medians_are_within_rank_error(spark, warehouse):
    train, _ = split_train_test(load_labelled_examples(warehouse))
    actual = models.approx_feature_medians(spark, warehouse).collect()
    assert [row.feature for row in actual] == list(schemas.MODEL_FEATURES)
    for feature, count, null_count, estimate in actual:
        assert (count, null_count) == (
            train[feature].count(),
            train[feature].isna().sum(),
        )
        assert_approx_quantile(train[feature].dropna().to_numpy(), estimate, 0.5)


def test_active_subject_counts_are_exact_for_small_cohort(spark, warehouse):
    subject_days = (
        run_sql_definition(warehouse, "parsed_records")
        .select(["subject_id", "start_day"])
        .drop_null()
    )
    subject_days = subject_days.to_pandas()

    def count_active_subjects(date, window_days: int) -> int:
        return subject_days.subject_id[
            subject_days.start_day.between(date - timedelta(window_days - 1), date)
        ].nunique()

    assert to_sorted_tuples(records.approx_active_subjects(spark, warehouse)) == [
        (
            date,
            count,
            *(count_active_subjects(date, window_days) for window_days in (1, 7, 28)),
        )
        for date, count in subject_days.groupby("start_day").size().items()
    ]


def test_estimates_stay_within_bounds_when_cohort_exceeds_sketch_size(spark):
    num_subjects = 150_000
    cohort_df = spark.range(0, num_subjects, 1, 7).selectExpr(
        "id AS subject_id",
        "'Steps' AS record_type",
        "string(id) AS value_text",
        "format_string('2024-03-0%d 08:00:00 +0000', 1 + id % 2) AS start_date",
    )
    _, second_day = to_sorted_tuples(estimate_active_subjects(cohort_df))
    assert second_day[2:] == pytest.approx(
        (num_subjects / 2, num_subjects, num_subjects), rel=0.05
    )
    assert (
        to_sorted_tuples(estimate_active_subjects(cohort_df.union(cohort_df)))[1][2:]
        == second_day[2:]
    )
    for _, percentile, _, estimate in estimate_reading_quantiles(cohort_df).collect():
        assert_approx_quantile(np.arange(num_subjects), estimate, percentile / 100)


def test_forecast_beats_persistence_and_base_rate_baselines(spark, sample):
    daily_scores = run_sql_definition(sample, "scored_dates").to_pandas()
    next_day_scores = daily_scores.assign(
        local_date=daily_scores.local_date - timedelta(1)
    )
    pairs = daily_scores.merge(next_day_scores, on=schemas.DAY_KEY).sort_values(
        schemas.DAY_KEY
    )
    pairs["outcome"] = pairs.risk_score_y >= 6
    outcomes_by_subject = pairs.groupby("subject_id").outcome
    is_train = (
        outcomes_by_subject.cumcount() < outcomes_by_subject.transform("size") * 4 // 5
    )

    forecast = (
        models.next_day_risk_forecast(spark, sample)
        .toPandas()
        .sort_values(schemas.DAY_KEY)
    )
    test_pairs = pairs[~is_train][[*schemas.DAY_KEY, "risk_score_x", "outcome"]]
    assert forecast.iloc[:, :4].to_numpy().tolist() == test_pairs.to_numpy().tolist()
    is_high = forecast.next_is_high
    probability = forecast.p_next_high
    assert probability.between(0, 1).all()
    # The mean rank of the positive (high-risk) outcomes increases monotonically with ROC AUC.
    assert (
        probability.rank()[is_high].mean() > forecast.today_score.rank()[is_high].mean()
    )
    assert np.mean((probability - is_high) ** 2) < np.mean(
        (pairs.outcome[is_train].mean() - is_high) ** 2
    )


def compute_min_inertia(points: np.ndarray, num_restarts: int = 300) -> float:
    rng = np.random.default_rng(0)
    min_inertia = np.inf
    for _ in range(num_restarts):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(25):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == k].mean(axis=0) for k in np.unique(assignments)]
            )
        min_inertia = min(min_inertia, squared_distances.min(axis=1).sum())
    return min_inertia


def test_profile_clusters_are_converged_and_near_optimal(spark, warehouse):
    daily_metrics = run_sql_definition(warehouse, "finite_days").to_pandas()
    means = daily_metrics.groupby("subject_id")[list(schemas.METRICS)].mean().dropna()
    clusters = history.subject_clusters(spark, warehouse).toPandas()
    clusters = clusters.set_index("subject_id").sort_index()
    np.testing.assert_allclose(clusters.iloc[:, :4], means)

    points = (means - means.mean()) / means.std(ddof=0)
    centroids = points.groupby(clusters.profile).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.resting_hr.is_monotonic_increasing
    )
    np.testing.assert_allclose(clusters.distance, distances.min(axis=1), atol=1e-9)
    assert np.sum(clusters.distance**2) <= 1.1 * compute_min_inertia(points.to_numpy())


def test_profile_count_does_not_exceed_distinct_feature_vectors(spark):
    shared_metrics = {"hrv": 40.1, "sleep_hours": 7.1, "workout_minutes": 0.0}
    daily_rows = [
        daily(0, subject_id, resting_hr=70.0 - subject_id // 3, **shared_metrics)
        for subject_id in range(6)
    ]
    profiles_df = profile_subjects(
        make_dataframe(spark, daily_rows, schemas.DAILY_SCHEMA)
    )
    assert to_sorted_tuples(profiles_df, "subject_id", "profile", "distance") == [
        (subject_id, 1 - subject_id // 3, 0) for subject_id in range(6)
    ]
