"""Tests for record previews, daily aggregation and sleep sessionization."""

import random
from datetime import date

import pytest

from strainline import schemas
from strainline.operators.daily import aggregate_daily_metrics
from strainline.operators.records import get_earliest_records, filter_record_types
from strainline.operators.sleep import sessionize_sleep, hrv_by_sleep_state
from strainline.schemas import EXERCISE_TYPE, HRV_TYPE, RESTING_HR_TYPE, SLEEP_TYPE
from tests.building import (
    SLEEP_STAGE_PREFIX,
    at,
    day,
    make_dataframe,
    make_record,
    make_sleep_segment,
    format_timestamp,
)
from tests.comparing import to_sorted_tuples


def test_type_filter_matches_exactly_and_keeps_values_as_strings(spark):
    record_types = [RESTING_HR_TYPE, RESTING_HR_TYPE, HRV_TYPE, HRV_TYPE.lower(), None]
    records_df = make_dataframe(
        spark,
        [make_record(record_type, "42.5", None) for record_type in record_types],
        schemas.RECORDS_SCHEMA,
    )
    assert filter_record_types(records_df, RESTING_HR_TYPE).count() == 2
    assert to_sorted_tuples(
        filter_record_types(records_df, HRV_TYPE), "value_text"
    ) == [("42.5",)]
    assert filter_record_types(records_df, "Unheard").isEmpty()
    assert filter_record_types(records_df.limit(0), HRV_TYPE).isEmpty()


def test_readings_are_grouped_by_start_date_and_sleep_by_end_date(spark):
    def local_ts(day_and_time: str) -> str:
        return f"2030-05-{day_and_time}:00 +0200"

    records = [
        make_record(RESTING_HR_TYPE, "50", local_ts("01 00:30")),
        make_record(RESTING_HR_TYPE, "55", local_ts("01 20:00")),
        make_record(RESTING_HR_TYPE, "n/a", local_ts("01 21:00")),
        make_record(EXERCISE_TYPE, "n/a", local_ts("02 09:00")),
        make_record(
            SLEEP_TYPE,
            SLEEP_STAGE_PREFIX + "AsleepCore",
            local_ts("01 22:00"),
            local_ts("01 23:30"),
        ),
        make_record(
            SLEEP_TYPE,
            SLEEP_STAGE_PREFIX + "AsleepDeep",
            local_ts("01 23:30"),
            local_ts("02 03:30"),
        ),
        make_record(
            SLEEP_TYPE,
            SLEEP_STAGE_PREFIX + "AsleepREM",
            local_ts("02 03:00"),
            local_ts("02 04:00"),
        ),
        make_record(
            SLEEP_TYPE,
            SLEEP_STAGE_PREFIX + "InBed",
            local_ts("02 22:00"),
            local_ts("03 06:00"),
        ),
        make_record(
            SLEEP_TYPE,
            SLEEP_STAGE_PREFIX + "Asleep",
            local_ts("03 01:00"),
            local_ts("03 01:00"),
        ),
        make_record("StepCount", "900", local_ts("03 12:00")),
        make_record(HRV_TYPE, "NaN", local_ts("04 12:00")),
    ]
    assert to_sorted_tuples(
        aggregate_daily_metrics(make_dataframe(spark, records, schemas.RECORDS_SCHEMA))
    ) == [
        (1, date(2030, 5, 1), 52.5, None, 1.5, None),
        (1, date(2030, 5, 2), None, None, 5.0, 0.0),
        (1, date(2030, 5, 4), None, None, None, None),
    ]


def test_sleep_session_spans_one_hour_gap_and_counts_overlaps_once(spark):
    segments = [
        make_sleep_segment(10, 14, "AsleepDeep"),
        make_sleep_segment(11, 12),
        make_sleep_segment(14, 15),
        make_sleep_segment(16, 17),
    ]
    records_df = make_dataframe(
        spark,
        [*segments, make_sleep_segment(18.25, 19, "AsleepREM")],
        schemas.RECORDS_SCHEMA,
    )
    sessions_df = sessionize_sleep(records_df).drop(
        "subject_id", "sleep_start", "sleep_end"
    )
    assert to_sorted_tuples(sessions_df) == [
        (day(1), 1, 0.75, 0, 0.75, 0.75, 0),
        (day(1), 4, 7, 4, 0, 6, 1),
    ]


def test_sleep_segment_is_start_inclusive_and_end_exclusive(spark):
    readings = [
        make_record(HRV_TYPE, value, format_timestamp(at(hour)))
        for value, hour in [("40", 1), ("60", 2)]
    ]
    records_df = make_dataframe(
        spark,
        [make_sleep_segment(1, 2), make_sleep_segment(1, 2), *readings],
        schemas.RECORDS_SCHEMA,
    )
    assert to_sorted_tuples(hrv_by_sleep_state(records_df)) == [
        (1, day(0), 1, 40, 1, 60)
    ]


def get_max_sort_or_shuffle_rows(plan, feeds_sort_or_shuffle: bool = False) -> int:
    """Return the maximum input row count of any sort or shuffle in an executed plan."""
    output_rows_metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    row_count = (
        output_rows_metric.get().value()
        if feeds_sort_or_shuffle and output_rows_metric.isDefined()
        else 0
    )
    feeds_sort_or_shuffle = plan.nodeName() in ("Sort", "Exchange") or (
        feeds_sort_or_shuffle and not output_rows_metric.isDefined()
    )
    child_plans = [children.apply(n) for n in range(children.size())]
    if plan.nodeName() == "AdaptiveSparkPlan":
        child_plans = [plan.executedPlan()]
    elif plan.nodeName().endswith("QueryStage"):
        child_plans = [plan.plan()]
    return max(
        [
            row_count,
            *(
                get_max_sort_or_shuffle_rows(child, feeds_sort_or_shuffle)
                for child in child_plans
            ),
        ]
    )


def test_preview_does_not_sort_or_shuffle_full_history(spark):
    rows = [
        make_record(HRV_TYPE, str(n), None, subject=n % 2, received=at(n))
        for n in range(4000)
    ]
    preview_df = get_earliest_records(
        make_dataframe(spark, rows, schemas.RECORDS_SCHEMA)
    )
    assert sorted(row.value_text for row in preview_df.collect()) == list("012345")
    assert (
        6
        <= get_max_sort_or_shuffle_rows(preview_df._jdf.queryExecution().executedPlan())
        < 100
    )


@pytest.mark.parametrize(
    "slots, limit", [(1 << 20, 3), (1 << 20, 1), (16, 3), (1, 7), (16, 0)]
)
def test_preview_is_exact_with_ties_duplicates_and_nulls(
    spark, monkeypatch, slots, limit
):
    monkeypatch.setattr("strainline.operators.records.CUTOFF_SLOTS", slots)
    rng, rows, expected = random.Random(0), [], {}
    for subject in [None, *range(60)]:
        times = [None, *map(at, range(rng.choice([0, 1, 4, 50, 500])))]
        readings = [
            (rng.choice(times), rng.choice(["a", "é", None])) for _ in range(80)
        ]
        readings = readings[: rng.choice([1, 2, 5, 80, 80, 80])]
        rows += [
            make_record(HRV_TYPE, v, None, subject=subject, received=time)
            for time, v in readings
        ]
        readings.sort(key=lambda pair: [(field is None, field) for field in pair])
        for row_no, (time, value) in enumerate(readings[:limit], 1):
            expected[subject, row_no] = time, value
    actual = (
        get_earliest_records(make_dataframe(spark, rows, schemas.RECORDS_SCHEMA), limit)
        .toArrow()
        .to_pylist()
    )
    assert len(actual) == len(expected)
    assert expected == {
        (row["subject_id"], row["row_no"]): (row["received_at"], row["value_text"])
        for row in actual
    }
