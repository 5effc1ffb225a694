"""Tests for batch job outputs, reporting and rerun behaviour."""

import logging
import os
from datetime import UTC, datetime
from pathlib import Path

import pytest

from strainline import cli, schemas
from strainline.jobs.combined import combine_tables, load_scored
from strainline.jobs.end_to_end import run_all
from strainline.jobs.exploration import explore_records
from strainline.jobs.ingest import audit_records
from strainline.jobs.upserts import (
    LatestCheckinsTable,
    apply_corrections,
    merge_fresh_days,
    rescore_arrivals,
)
from strainline.sources.uploads import EXPORT_UPLOAD, SHEET_UPLOAD, unpack_archive
from strainline.sources.warehouse import load, table_path
from tests.building import (
    FATIGUE_RULE,
    CHECKIN_CSV_HEADER,
    at,
    make_checkin,
    day,
    make_export_xml,
    make_dataframe,
    make_record,
    make_sleep_segment,
    format_timestamp,
    write_rows,
)
from tests.comparing import assert_tables_equal, run_sql_definition, to_sorted_tuples


def interrupt_last_write(table_dir: str) -> None:
    """Delete the last ``_SUCCESS`` marker to simulate a job interrupted just before commit."""
    max(Path(table_dir).rglob("_SUCCESS")).unlink()


def test_combine_reports_counts_and_load_recomputes_features(
    spark, inbox, output, caplog
):
    daily_path = inbox / "days.csv"
    checkins_path = inbox / "checkins.csv"
    daily_lines = "".join(f"{day(n)},60,,5,70,9000,calm\n" for n in range(3))
    daily_path.write_text(
        f"date,resting_hr,hrv,sleep_hours,workout_minutes,steps,mood\n{daily_lines}"
    )
    checkin_lines = "".join(f"{day(n)},8,1,1,0,0,0,fine\n" for n in (0, 2, 5, 6))
    checkins_path.write_text(f"{CHECKIN_CSV_HEADER},mood\n{checkin_lines}")
    with caplog.at_level(logging.INFO, "strainline"):
        result = combine_tables(spark, str(daily_path), str(checkins_path), output)
    assert (result.daily_rows, result.checkin_rows, result.combined.row_count) == (
        3,
        4,
        2,
    )
    assert result.combined.null_counts["hrv"] == 2
    assert "Of 3 days and 4 check-ins, 2 rows matched" in caplog.text

    stale_path = inbox / "stale.csv"
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(output).glob("combined/part-*"))
    ]
    lines = [parts[0][0], *(line for part in parts for line in part[1:])]
    stale_path.write_text("\n".join(lines).replace("140.0", "1.0"))
    scored_df = load_scored(spark, str(stale_path))
    assert to_sorted_tuples(
        scored_df, "workout_load_3d_sum", "risk_score", "mood", "mood_daily", "steps"
    ) == [
        (70, 4, "fine", "calm", "9000"),
        (140, 6, "fine", "calm", "9000"),
    ]


def test_interrupted_run_resumes_at_first_incomplete_stage(
    spark, hostile, inbox, output
):
    exports_dir = str(inbox / "exports")
    sheets_dir = str(inbox / "sheets")
    unpack_archive(load(spark, hostile, "export_files"), exports_dir, EXPORT_UPLOAD)
    unpack_archive(load(spark, hostile, "checkin_files"), sheets_dir, SHEET_UPLOAD)

    def run_pipeline() -> tuple[list, set[str]]:
        existing_parts = set(Path(output).glob("*/part-*"))
        confusion_matrix = to_sorted_tuples(
            run_all(spark, exports_dir, sheets_dir, output).confusion_matrix
        )
        return confusion_matrix, {
            part.parent.name
            for part in set(Path(output).glob("*/part-*")) - existing_parts
        }

    confusion_matrix, written_tables = run_pipeline()
    downstream_tables = {
        "combined",
        "split_sizes",
        "model",
        "classification_report",
        "confusion_matrix",
    }
    assert written_tables >= {
        "daily_metrics",
        "rejected_exports",
        "refused_sheets",
        *downstream_tables,
    }
    assert run_pipeline() == (confusion_matrix, set())

    interrupt_last_write(f"{output}/combined")
    next(Path(output).glob("combined/part-*")).write_text("half a li")
    assert run_pipeline() == (confusion_matrix, downstream_tables)

    assert {"notes", "extras"} <= set(load_scored(spark, f"{output}/combined").columns)

    backdated_path = Path(exports_dir, "upload_999-received_0.xml")
    backdated_path.write_text("<cut")
    os.utime(backdated_path, (1, 1))
    assert run_pipeline() == (
        confusion_matrix,
        {"daily_metrics", "rejected_exports", *downstream_tables},
    )

    backdated_path.unlink()
    with pytest.raises(FileNotFoundError, match="elsewhere"):
        run_all(spark, exports_dir, str(inbox / "elsewhere"), output)
    assert (
        spark.read.parquet(f"{output}/rejected_exports")
        .where("export_id = 999")
        .isEmpty()
    )


def test_exploration_writes_reports(spark, hostile, output):
    explore_records(spark, table_path(hostile, "wearable_records"), output)
    daily_metrics = run_sql_definition(hostile, "daily_metrics")
    report_definitions = {
        "top_record_types": "top_record_types",
        "first_days": "head_rows",
        "summary_statistics": "summary_statistics",
        "correlations": "correlation_matrix",
    }
    for report, definition in report_definitions.items():
        expected = run_sql_definition(hostile, definition, daily_history=daily_metrics)
        assert_tables_equal(spark.read.parquet(f"{output}/{report}"), expected)
    missing_days = run_sql_definition(
        hostile, "missing_days", daily_history=daily_metrics
    ).to_pandas()
    first_ten = (
        missing_days.sort_values(["subject_id", "missing_date"])
        .groupby("subject_id")
        .head(10)
    )
    actual = to_sorted_tuples(spark.read.parquet(f"{output}/first_missing_days"))
    assert actual == list(first_ten.itertuples(index=False))


def test_only_invalid_records_are_quarantined(spark, inbox, output):
    invalid_records = {
        "no_type": make_record(None, "1", format_timestamp(at(0))),
        "bad_time": make_record(schemas.HRV_TYPE, " 1", "noon"),
        "bad_length": make_sleep_segment(2, 1),
        "not_a_number": make_record(schemas.HRV_TYPE, "n/a", format_timestamp(at(0))),
    }
    other_records = [
        make_sleep_segment(1, 2),
        make_sleep_segment(1, 2, "InBed"),
        make_record("Steps", None, None),
    ]
    records_path = write_rows(
        inbox / "records.parquet",
        [*invalid_records.values(), *other_records],
        schemas.RECORDS_SCHEMA,
    )
    audit_records(spark, records_path, output)
    quarantined = spark.read.parquet(f"{output}/quarantine").toArrow().to_pylist()
    assert (
        len(quarantined) == 4
        and {row.pop("outcome"): row for row in quarantined} == invalid_records
    )


def test_daily_upsert_recovers_from_interruption_and_is_idempotent(
    spark, hostile, output
):
    input_paths = table_path(hostile, "daily_history"), table_path(
        hostile, "wearable_records"
    )
    expected = run_sql_definition(hostile, "daily_metrics_upsert")
    merge_fresh_days(spark, *input_paths, output)
    interrupt_last_write(output)
    assert_tables_equal(merge_fresh_days(spark, *input_paths, output), expected)
    rerun_df = merge_fresh_days(spark, *input_paths, output)
    assert_tables_equal(
        rerun_df.drop("merge_action"), expected.drop_columns("merge_action")
    )


def test_rescoring_recovers_from_interruption_and_is_idempotent(spark, hostile, output):
    input_paths = table_path(hostile, "daily_history"), table_path(hostile, "checkins")
    cutoff = datetime(2024, 2, 1, tzinfo=UTC)
    expected = run_sql_definition(hostile, "incremental_rescore")
    rescore_arrivals(spark, *input_paths, cutoff, output)
    interrupt_last_write(output)
    assert_tables_equal(rescore_arrivals(spark, *input_paths, cutoff, output), expected)
    rerun_df = rescore_arrivals(spark, *input_paths, cutoff, output).where(
        "merge_action = 'kept'"
    )
    score_columns = ["checkin_id", "risk_score"]
    assert_tables_equal(rerun_df.select(score_columns), expected.select(score_columns))


def test_checkin_upsert_handles_out_of_order_replayed_and_extended_batches(
    spark, output
):
    original = make_checkin(9, 0, entered=at(0), fatigue=9.0)
    correction = make_checkin(1, 0, entered=at(2))
    late_arrival = make_checkin(2, 0, entered=at(1))
    batches = [
        ("b", [correction]),
        ("a", [original]),
        ("b", [correction, late_arrival]),
    ]
    table = LatestCheckinsTable(spark, output)
    for batch_name, rows in batches:
        table.load(batch_name, make_dataframe(spark, rows, schemas.CHECKINS_SCHEMA))
    assert to_sorted_tuples(table.read(), "checkin_id", "fatigue", "version_count") == [
        (1, None, 3)
    ]


def test_corrections_apply_once_after_restart_and_undated_rows_are_quarantined(
    spark, hostile, output
):
    checkins_path = table_path(hostile, "checkins")
    apply_corrections(spark, checkins_path, output)
    interrupt_last_write(f"{output}/current_checkins")
    expected = run_sql_definition(hostile, "checkin_corrections_upsert")
    assert_tables_equal(apply_corrections(spark, checkins_path, output), expected)
    undated_df = load(spark, hostile, "checkins").where("local_date IS NULL")
    quarantined_df = spark.read.parquet(f"{output}/undated_checkins")
    assert to_sorted_tuples(quarantined_df, "checkin_id") == to_sorted_tuples(
        undated_df, "checkin_id"
    )


def test_cli_runs_pipeline_for_single_subject(spark, inbox, output, capsys):
    records = [make_sleep_segment(24 * n, 24 * n + 5 + n % 3) for n in range(30)]
    for record_type in schemas.NUMERIC_TYPES:
        records += [
            make_record(record_type, str(30 + n % 7), format_timestamp(at(24 * n)))
            for n in range(30)
        ]
    (inbox / "Export.xml").write_text(make_export_xml(records))
    checkin_lines = [f"{day(n)},{6 + n % 4},{5 + n % 5},5,0,1,5" for n in range(30)]
    (inbox / "ratings.csv").write_text("\n".join([CHECKIN_CSV_HEADER, *checkin_lines]))

    cli.main(["daily-from-exports", str(inbox / "Export.xml"), output])
    cli.main(
        [
            "combine-tables",
            f"{output}/daily_metrics",
            str(inbox / "ratings.csv"),
            output,
        ]
    )
    rules_path = write_rows(
        inbox / "rules.parquet", [FATIGUE_RULE], schemas.RISK_RULES_SCHEMA
    )
    options = ["--rules", rules_path, "--rule-set", "wary", "--train-share", "0.4"]
    cli.main(["train-pooled", f"{output}/combined", output, *options])
    expected_sizes = [
        ("test", "high", 13),
        ("test", "low", 5),
        ("train", "high", 9),
        ("train", "low", 3),
    ]
    assert (
        to_sorted_tuples(spark.read.parquet(f"{output}/split_sizes")) == expected_sizes
    )
    cli.main(["apply-models", f"{output}/combined", f"{output}/model", output])
    assert "weighted avg" in capsys.readouterr().out
    assert spark.read.parquet(f"{output}/predictions").count() == 30


def test_cli_reports_missing_input(spark, output, capsys):
    with pytest.raises(SystemExit):
        cli.main(["train-pooled", f"{output}/nothing", output])
    assert "nothing does not exist" in capsys.readouterr().err
