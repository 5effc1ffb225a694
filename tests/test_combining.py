"""Tests that joining daily metrics with check-ins counts input rows without an extra scan."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from strainline.jobs.combined import combine_tables
from strainline.operators.ordering import GROUP_ROWS_SETTING
from strainline.session import clone_session, unless_configured
from tests.building import CHECKIN_CSV_HEADER, day
from tests.measuring import measure_row_io

# Synthetic join keys covering duplicate, missing and unparseable values.
EDGE_CASE_JOIN_KEYS = [
    f"1,{day(0)}",
    f"1,{day(0)}",
    f",{day(0)}",
    f"nobody,{day(0)}",
    "1,",
    "1,soon",
    ",",
]


@pytest.fixture
def combine_keys(spark, inbox, output):
    """Return a function that writes and joins CSV files with one row per given (subject, date) key."""

    def run(day_keys: list[str], checkin_keys: list[str]):
        daily_path = inbox / "days.csv"
        checkins_path = inbox / "checkins.csv"
        daily_lines = "".join(f"{key},60,,5,70\n" for key in day_keys)
        daily_path.write_text(
            f"subject_id,date,resting_hr,hrv,sleep_hours,workout_minutes\n{daily_lines}"
        )
        checkin_lines = "".join(f"7,{key},8,1,1,0,0,0\n" for key in checkin_keys)
        checkins_path.write_text(
            f"checkin_id,subject_id,{CHECKIN_CSV_HEADER}\n{checkin_lines}"
        )
        return combine_tables(spark, str(daily_path), str(checkins_path), output)

    return run


def test_row_counts_need_no_extra_scan(spark, inbox, combine_keys):
    keys = [f"{n % 50},{day(n // 50)}" for n in range(1000)]
    rows_read, _ = measure_row_io(spark, lambda: combine_keys(keys, keys), inbox)
    # Both sides are parsed and joined, and the check-ins are scanned to detect skewed subjects.
    assert rows_read // len(keys) == 5


@pytest.mark.parametrize(
    ("days", "checkins", "matched"),
    [
        (EDGE_CASE_JOIN_KEYS, EDGE_CASE_JOIN_KEYS[1:], 2),
        (EDGE_CASE_JOIN_KEYS, EDGE_CASE_JOIN_KEYS, 4),
        ([], EDGE_CASE_JOIN_KEYS, 0),
        (EDGE_CASE_JOIN_KEYS, [], 0),
    ],
)
def test_counts_all_rows_for_edge_case_and_empty_inputs(
    combine_keys, days, checkins, matched
):
    result = combine_keys(days, checkins)
    assert (result.daily_rows, result.checkin_rows) == (len(days), len(checkins))
    assert result.combined.row_count == result.combined.null_counts["hrv"] == matched


def test_ml_models_still_predict_in_caller_session(spark, combine_keys):
    combine_keys(EDGE_CASE_JOIN_KEYS, EDGE_CASE_JOIN_KEYS)
    train_df = spark.createDataFrame(
        [(n, Vectors.dense(n)) for n in (0.0, 1.0)], ["label", "features"]
    )
    predictions_df = LogisticRegression(maxIter=1).fit(train_df).transform(train_df)
    assert [row.prediction for row in predictions_df.collect()] == [0, 1]


def test_cloned_session_inherits_current_config(spark):
    with unless_configured(spark, {GROUP_ROWS_SETTING: "7"}):
        assert clone_session(spark).conf.getAll == spark.conf.getAll
