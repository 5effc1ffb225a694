"""Tests for streaming jobs, including restarts between inputs and micro-batch replay."""

import uuid
from collections import Counter
from pathlib import Path

import pytest

from strainline import schemas
from strainline.jobs.combined import score_records
from strainline.sources.warehouse import table_path
from strainline.streaming import commands
from strainline.streaming.daily import ExportRefresh
from strainline.streaming.landing import RecordDeduplicationJob
from tests.building import (
    FATIGUE_RULE,
    at,
    make_checkin,
    day,
    make_export_xml,
    make_dataframe,
    read_rows,
    make_record,
    make_sleep_segment,
    format_timestamp,
    write_rows,
)
from tests.comparing import assert_tables_equal, run_sql_definition, to_sorted_tuples


def write_stream_input(
    folder: Path, rows: list[dict], schema: schemas.Schema = schemas.RECORDS_SCHEMA
) -> str:
    write_rows(folder / f"{uuid.uuid4().hex}.parquet", rows, schema)
    return str(folder)


def delete_last_checkpoint_commit(output: str) -> None:
    """Delete the last checkpoint commit to simulate a job stopping after writing its tables."""
    commits_dir = Path(output, "checkpoint", "commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for entry in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        entry.unlink()


@pytest.mark.parametrize(
    ("follow", "inputs", "definition"),
    [
        (commands.follow_days, ["records"], "stream_daily_metrics"),
        (commands.follow_records, ["records"], "stream_record_dedup"),
        (commands.follow_quality, ["records"], "stream_ingest_quality"),
        (commands.follow_sleeps, ["records"], "stream_sleep_nights"),
        (commands.follow_silences, ["records"], "stream_silent_subjects"),
        (commands.follow_alerts, ["records", "checkins"], "stream_risk_alerts"),
        (
            commands.follow_predictions,
            ["checkins", "days", "models"],
            "stream_model_scoring",
        ),
    ],
)
def test_input_is_processed_exactly_once_across_restart(
    spark, hostile, inbox, output, follow, inputs, definition
):
    def run_stream(row_slice: slice):
        records = read_rows(hostile, "wearable_records")[row_slice]
        checkins = read_rows(hostile, "checkins")[row_slice]
        paths = {
            "records": write_stream_input(inbox / "records", records),
            "checkins": write_stream_input(
                inbox / "checkins", checkins, schemas.CHECKINS_SCHEMA
            ),
            "days": table_path(hostile, "daily_history"),
            "models": table_path(hostile, "saved_models"),
        }
        return follow(spark, *(paths[name] for name in inputs), output)

    run_stream(slice(0, None, 2))
    delete_last_checkpoint_commit(output)
    assert_tables_equal(
        run_stream(slice(1, None, 2)), run_sql_definition(hostile, definition)
    )


@pytest.mark.parametrize("first_rows", [0, 3, 6])
def test_malformed_records_are_deduplicated_across_batches(spark, output, first_rows):
    # Synthetic records with null, empty and unparseable fields.
    malformed_rows = [
        {"subject_id": 1},
        {"subject_id": 1, "unit": ""},
        {"subject_id": 1, "start_date": "soon"},
        {"subject_id": 1, "start_date": "Soon"},
        {"subject_id": 1, "start_date": format_timestamp(at(0))},
        {"subject_id": 2},
    ]
    null_subject_row = {"subject_id": None, "unit": "ms"}
    first_batch, second_batch = (
        ([*malformed_rows[:first_rows], null_subject_row], malformed_rows)
        if first_rows
        else ([], [*malformed_rows, null_subject_row])
    )
    job = RecordDeduplicationJob(spark, output)
    for version, rows in [
        (0, first_batch),
        (0, first_batch),
        (1, second_batch),
        (2, []),
    ]:
        job.absorb(
            job.prepare(make_dataframe(spark, rows * 2, schemas.RECORDS_SCHEMA)),
            version,
        )
    deduplicated_df = job.result()
    expected = {
        tuple(map(row.get, deduplicated_df.columns))
        for row in [*malformed_rows, null_subject_row]
    }
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(expected)


def test_late_segment_merges_two_stored_sleep_sessions(spark, inbox, output):
    def run_stream(*segments):
        sessions_df = commands.follow_sleeps(
            spark, write_stream_input(inbox, list(segments)), output
        )
        return to_sorted_tuples(sessions_df, "segment_count", "summed_hours")

    assert run_stream(
        make_sleep_segment(0, 2), make_sleep_segment(5, 8), make_sleep_segment(30, 34)
    ) == [(1, 2), (1, 3), (1, 4)]
    assert run_stream(make_sleep_segment(3, 4)) == [(1, 4), (3, 6)]


def test_inactivity_period_is_stored_while_open_and_closed_when_uploads_resume(
    spark, inbox, output
):
    def run_stream(*uploads):
        rows = [
            {"subject_id": subject, "received_at": at(hour)}
            for subject, hour in uploads
        ]
        inactivity_df = commands.follow_silences(
            spark, write_stream_input(inbox, rows), output
        )
        return to_sorted_tuples(
            inactivity_df.selectExpr("subject_id", "resumed_at IS NULL", "silent_hours")
        )

    assert run_stream((1, 0), (2, 0), (2, 72)) == []
    assert run_stream((2, 73)) == [(1, True, 73)]
    assert run_stream((1, 80.5)) == [(1, False, 80.5)]


def test_late_sleep_segment_retracts_alert(spark, inbox, output):
    checkins = [make_checkin(7, 0, fatigue=9.0, soreness=9.0)]
    checkins = write_stream_input(inbox / "checkins", checkins, schemas.CHECKINS_SCHEMA)

    def run_stream(*segments):
        records_path = write_stream_input(inbox / "records", list(segments))
        return to_sorted_tuples(
            commands.follow_alerts(spark, records_path, checkins, output)
        )

    assert run_stream(make_sleep_segment(-10, -6)) == [(1, day(0), 7, 6)]
    assert run_stream(make_sleep_segment(-6, -3)) == []


def test_only_newer_valid_export_replaces_subject_daily_metrics(spark, inbox, output):
    def run_stream(file_name: str, *hours: int):
        readings = [
            make_record(schemas.HRV_TYPE, "40", format_timestamp(at(hour)))
            for hour in hours
        ]
        (inbox / file_name).write_text(make_export_xml(readings))
        return to_sorted_tuples(
            commands.follow_exports(spark, str(inbox), output),
            "export_id",
            "local_date",
        )

    assert run_stream("upload_5-received_100.xml", 0, 24) == [(5, day(0)), (5, day(1))]
    # Two synthetic corrupt exports, both newer than every valid export.
    (inbox / "upload_8-received_900.xml").write_text("<cut")
    (inbox / "upload_9-received_900.xml").touch()
    assert run_stream("upload_6-received_100.xml", 24) == [(6, day(1))]
    delete_last_checkpoint_commit(output)
    assert run_stream("upload_1-received_300.xml") == []
    assert run_stream("upload_7-received_200.xml", 0) == []
    assert to_sorted_tuples(
        spark.read.parquet(f"{output}/rejected_exports"), "export_id"
    ) == [(8,), (9,)]


def test_custom_rules_apply_to_scores_and_alerts(spark, inbox, output):
    records_path = write_stream_input(inbox / "records", [make_sleep_segment(-10, -2)])
    checkins_path = write_stream_input(
        inbox / "checkins", [make_checkin(7, 0, fatigue=7.0)], schemas.CHECKINS_SCHEMA
    )
    rules_path = write_stream_input(
        inbox / "rules", [FATIGUE_RULE], schemas.RISK_RULES_SCHEMA
    )
    rule_options = {"rules": rules_path, "rule_set": "wary"}
    assert to_sorted_tuples(
        score_records(spark, records_path, checkins_path, output), "risk_level"
    ) == [("low",)]
    assert to_sorted_tuples(
        score_records(spark, records_path, checkins_path, output, **rule_options),
        "risk_score",
    ) == [(6,)]
    alerts_df = commands.follow_alerts(
        spark, records_path, checkins_path, output, **rule_options
    )
    assert to_sorted_tuples(alerts_df) == [(1, day(0), 7, 6)]
    with pytest.raises(ValueError, match="no usable rule in the set standard"):
        score_records(spark, records_path, checkins_path, output, rules_path)


def test_active_stream_reports_empty_file_as_rejected(
    spark, inbox, output, monkeypatch
):
    original_list_rejected = ExportRefresh.list_rejected
    calls = []

    def list_then_interrupt(job: ExportRefresh, folder: str) -> None:
        calls.append(
            (
                len(spark.streams.active),
                to_sorted_tuples(original_list_rejected(job, folder), "export_id"),
            )
        )
        (inbox / "upload_9.xml").touch()
        if len(calls) == 2:
            raise InterruptedError

    monkeypatch.setattr(ExportRefresh, "list_rejected", list_then_interrupt)
    with pytest.raises(InterruptedError):
        commands.follow_exports(spark, str(inbox), output, every="1 second")
    assert calls == [(1, []), (1, [(9,)])] and not spark.streams.active
