"""Test reports on small synthetic datasets against hand-computed results. Day 0 is a Wednesday."""

import math

import pytest

from strainline import schemas
from strainline.plans.catalog import get_named_queries
from strainline.session import unless_configured
from tests.building import at, make_checkin, daily, day, write_warehouse
from tests.comparing import to_sorted_tuples

# Maps each risk score to the (sleep, fatigue, soreness) values that produce it.
INPUTS_BY_SCORE = {
    0: (7.0, 1.0, 1.0),
    2: (7.0, 8.0, 1.0),
    4: (7.0, 8.0, 8.0),
    6: (5.0, 8.0, 8.0),
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables: list[dict]):
        return get_named_queries()[name](
            spark, write_warehouse(tmp_path / name, **tables)
        )

    return run_query


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def make_daily_series(metric: str, *values, subject: int = 1) -> list[dict]:
    return [
        daily(day_offset, subject, **{metric: value})
        for day_offset, value in enumerate(values)
    ]


def make_tables_with_scores(*subject_scores: dict[int, int]) -> dict[str, list[dict]]:
    """Build input tables from one {day offset: risk score} dict per subject, with subject IDs from 1."""
    days, checkins = [], []
    for subject, scores in enumerate(subject_scores, 1):
        for day_offset, (sleep, fatigue, soreness) in zip(
            scores, map(INPUTS_BY_SCORE.get, scores.values())
        ):
            days.append(daily(day_offset, subject, sleep_hours=sleep))
            checkins.append(
                make_checkin(
                    len(days), day_offset, subject, fatigue=fatigue, soreness=soreness
                )
            )
    return {"daily_history": days, "checkins": checkins}


def make_prediction_tables() -> dict[str, list[dict]]:
    """Build a saved model and test rows scored 0, 4, 6 and 6. P(high) is 0.5 for the first, else 0.755."""
    low_row = {
        **dict.fromkeys(schemas.SAVED_MODELS_SCHEMA, 0.0),
        "model_name": "m",
        "risk_level": "low",
    }
    weight = math.log(0.755 / 0.245) / 7
    high_row = {
        **low_row,
        "risk_level": "high",
        "intercept": -weight,
        "w_soreness": weight,
    }
    return {
        **make_tables_with_scores({0: 0}, {0: 4}, {0: 6}, {0: 6}),
        "saved_models": [low_row, high_row],
    }


def test_baseline_update_is_clipped_across_arrow_batches(run, spark):
    with unless_configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        result_df = run(
            "adaptive_baselines",
            daily_history=make_daily_series("hrv", 60, None, 62, 100),
        )
        rows = to_sorted_tuples(result_df, "metric_value", "deviation", "baseline")
    assert rows == [(60, None, 60), (62, 2, 60.5), (100, 39.5, 61.75)]


def test_plausible_ranges_exclude_masked_outliers(run):
    days = make_daily_series("hrv", *[50] * 12, 60, 1000) + make_daily_series(
        "hrv", 9, subject=2
    )
    assert to_sorted_tuples(run("personal_plausible_ranges", daily_history=days)) == [
        (1, "hrv", 2, 12, 2, 50, 0, 50, 50),
        (2, "hrv", 0, 1, 0, 9, None, 9, 9),
    ]


def test_quartiles_are_interpolated(run):
    result_df = run(
        "summary_statistics",
        daily_history=make_daily_series("hrv", 1, 2, math.nan, 3, 4),
    )
    assert to_sorted_tuples(
        result_df.filter("column_name LIKE '%hr%'").drop("subject_id")
    ) == approx_rows(
        ("hrv", 4, 2.5, math.sqrt(5 / 3), 1, 1.75, 2.5, 3.25, 4),
        ("resting_hr", 0, *[None] * 7),
    )


def test_day_with_null_metrics_is_observed_not_missing(run):
    days = [daily(0, hrv=1), daily(3), daily(9, subject=2)]
    assert to_sorted_tuples(
        run("calendar_spine", daily_history=days), "local_date", "observed", "hrv"
    ) == [
        *[(day(0), True, 1), (day(1), False, None), (day(2), False, None)],
        *[(day(3), True, None), (day(9), True, None)],
    ]
    missing_df = run("missing_days", daily_history=[*days, daily(5)]).drop("subject_id")
    assert to_sorted_tuples(missing_df) == [
        (day(1), day(1), 2, 3),
        (day(2), day(1), 2, 3),
        (day(4), day(4), 1, 3),
    ]


def test_coverage_counts_duplicate_and_undated_checkins(run):
    checkins = [
        make_checkin(1, 0),
        make_checkin(2, 0),
        make_checkin(3, None),
        make_checkin(4, 5),
        make_checkin(5, 0, 2),
    ]
    result_df = run(
        "merge_coverage", daily_history=[daily(0), daily(1)], checkins=checkins
    )
    assert to_sorted_tuples(result_df) == [(1, 2, 4, 2, 1, 2), (2, 0, 1, 0, 0, 1)]


def test_value_equal_to_iqr_fence_or_range_bound_is_not_an_outlier(run):
    days = make_daily_series("hrv", 7, 10, 11, 12, 16) + make_daily_series(
        "resting_hr", 29, 30, subject=2
    )
    assert to_sorted_tuples(run("metric_outliers", daily_history=days)) == [
        (1, day(4), "hrv", 16, 7, 15, True, False),
        (2, day(0), "resting_hr", 29, 28.5, 30.5, False, True),
    ]


def test_lags_use_calendar_days(run):
    load_and_hrv_by_day = {0: (10, 9), 1: (20, 3), 2: (30, 2), 4: (40, 5)}
    days = [
        daily(n, workout_minutes=load, hrv=hrv)
        for n, (load, hrv) in load_and_hrv_by_day.items()
    ]
    result_df = run("lagged_load_correlation", daily_history=days).filter(
        "metric = 'hrv'"
    )
    assert to_sorted_tuples(result_df, "lag_days", "pair_count", "correlation")[
        :5
    ] == approx_rows((1, 2, -1), (2, 2, 1), (3, 1, None), (4, 1, None), (5, 0, None))


def test_recovery_uses_latest_checkin_and_next_calendar_day(run):
    checkins = [
        make_checkin(9, 0, bjj=0, lifting=0),
        make_checkin(1, 0, entered=at(1), bjj=1, lifting=0, intensity=8),
        make_checkin(2, 1, bjj=0, lifting=0, intensity=0, soreness=6, fatigue=5),
        make_checkin(3, 3, bjj=2, lifting=0, soreness=1, fatigue=1),
    ]
    days = [
        daily(0, resting_hr=50, hrv=70),
        daily(1, resting_hr=54, hrv=60),
        daily(3, hrv=1),
    ]
    assert to_sorted_tuples(
        run("activity_next_day_recovery", daily_history=days, checkins=checkins)
    ) == [
        (1, "bjj", 1, 8, 6, 5, 4, -10),
        (1, "rest", 1, 0, None, None, None, None),
    ]


def test_unscored_day_ends_episode_and_breaks_transition(run):
    tables = make_tables_with_scores({0: 6, 1: 6, 3: 6, 4: 4, 5: 2, 6: 6})
    assert to_sorted_tuples(run("high_risk_episodes", **tables).drop("subject_id")) == [
        (day(0), day(1), 2, 6, day(5), 4),
        (day(3), day(3), 1, 6, day(5), 2),
        (day(6), day(6), 1, 6, None, None),
    ]
    transitions = to_sorted_tuples(run("risk_level_transitions", **tables))
    assert len(transitions) == 9 and [row for row in transitions if row[2]] == [
        *[("high", "high", 1, 0.5), ("high", "medium", 1, 0.5)],
        *[("low", "high", 1, 1), ("medium", "low", 1, 1)],
    ]


def test_recent_high_days_uses_28_day_window(run):
    result_df = run(
        "latest_risk_status",
        **make_tables_with_scores({2: 6, 30: 2}, {3: 6, 29: 2}, {0: 4})
    )
    assert to_sorted_tuples(
        result_df, "attention_rank", "subject_id", "days_stale", "recent_high_days"
    ) == [
        (1, 3, 30, 0),
        (2, 2, 1, 1),
        (3, 1, 0, 0),
    ]


def test_weeks_start_on_monday_and_compare_only_to_previous_calendar_week(run):
    tables = make_tables_with_scores({3: 6, 4: 0, 5: 0, 19: 0})
    for row, minutes in zip(tables["daily_history"], (10, 20, 45, 5)):
        row["workout_minutes"] = minutes
    result_df = run("weekly_summary", **tables).drop(
        "subject_id", "mean_resting_hr", "mean_hrv"
    )
    assert to_sorted_tuples(result_df) == [
        (day(-2), 2, 6, 30, 1, None, 2, 1),
        (day(5), 1, 7, 45, 1, 15, 1, 0),
        (day(19), 1, 7, 5, 1, None, 1, 0),
    ]


def test_load_equal_to_threshold_adds_no_risk_points(run):
    tables = make_tables_with_scores({0: 4})
    tables["daily_history"][0]["workout_minutes"] = 120
    rows = to_sorted_tuples(
        run("risk_threshold_sweep", **tables).drop("resting_hr_rise", "hrv_drop")
    )
    unchanged_rows = [(threshold, 0, 1, 0, 0, 0) for threshold in (120, 150, 180)]
    assert rows == sorted([(90, 0, 0, 1, 1, 1), *unchanged_rows] * 16)


def test_drift_is_kolmogorov_smirnov_statistic(run):
    checkins = [
        make_checkin(n, n, fatigue=value)
        for n, value in enumerate([1, 2, 3, 4, None, 3, 9])
    ]
    result_df = run(
        "feature_drift", daily_history=list(map(daily, range(7))), checkins=checkins
    )
    assert to_sorted_tuples(result_df.filter("feature IN ('fatigue', 'soreness')")) == [
        ("fatigue", 4, 2, 1, 0, 2.5, 6, 0.5),
        ("soreness", 0, 0, 5, 2, None, None, None),
    ]


def test_probability_equal_to_threshold_triggers_alert(run):
    curve = to_sorted_tuples(
        run("high_risk_threshold_curve", **make_prediction_tables()).drop("model_name")
    )
    assert [curve[percent - 1] for percent in (50, 51, 75, 76)] == approx_rows(
        (50, 2, 2, 0, 0.5, 1),
        (51, 2, 1, 0, 2 / 3, 1),
        (75, 2, 1, 0, 2 / 3, 1),
        (76, 0, 0, 2, 0, 0),
    )


def test_calibration_bin_includes_lower_bound_and_auc_counts_ties_as_half(run):
    bins = to_sorted_tuples(run("high_risk_calibration", **make_prediction_tables()))
    assert bins == approx_rows(("m", 5, 1, 0.5, 0), ("m", 7, 3, 0.755, 2 / 3))
    assert to_sorted_tuples(
        run("high_risk_ranking", **make_prediction_tables())
    ) == approx_rows(("m", 4, 2, 0.75, 2 / 3))


def test_episode_lead_up_uses_seven_day_lookback(run):
    result_df = run(
        "episode_lead_up", **make_tables_with_scores({0: 0, 1: 0, 8: 6, 9: 6})
    )
    rows = to_sorted_tuples(
        result_df, "day_offset", "day_count", "sleep_hours_deviation"
    )
    assert rows == [(-7, 1, 1), (0, 1, -1), (1, 1, -1)]


def test_monotony_is_null_for_zero_variance_week(run):
    days = make_daily_series("workout_minutes", None, 30, 60) + make_daily_series(
        "workout_minutes", 20, 20, subject=2
    )
    result_df = run("training_monotony", daily_history=days).drop("week_start")
    assert to_sorted_tuples(result_df) == approx_rows(
        (1, 3, 1, 90, 1, 90), (2, 2, 0, 40, None, None)
    )


def test_checkin_rate_counts_day_with_multiple_checkins_once(run):
    days = make_daily_series("sleep_hours", 6, 5.9, 4)
    checkins = [make_checkin(1, 0), make_checkin(2, 1), make_checkin(3, 1)]
    result_df = run("checkin_rate_by_risk", daily_history=days, checkins=checkins)
    assert to_sorted_tuples(result_df) == [(0, 1, 1, 1), (2, 2, 1, 0.5)]
