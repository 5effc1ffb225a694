"""Tests for check-in sheet ingestion. The malformed files are synthetic test data."""

import os
from datetime import date

import pytest

from strainline import schemas
from strainline.jobs.ingest import land_sheets
from strainline.plans import uploads
from strainline.sources.csv_tables import read_checkin_csv
from tests.brute_force import parse_checkins, parse_csv_rows
from tests.building import CHECKIN_CSV_HEADER, to_arrow_table, read_rows
from tests.comparing import assert_tables_equal, to_sorted_tuples

ANSWER_RANGES = dict(
    zip(schemas.CHECKIN_ANSWERS, [(1, 10), (1, 10), (1, 10), (0, 1), (0, 1), (0, 10)])
)


def test_ingest_parses_accepted_sheets_into_typed_rows(spark, warehouse):
    schema = {
        "file_id": "bigint",
        **schemas.DAY_KEY_SCHEMA,
        **schemas.CHECKIN_ANSWERS,
        "notes": "string",
    }
    expected = [
        row
        for file in read_rows(warehouse, "checkin_files")
        for row in parse_checkins(file)
    ]
    assert_tables_equal(
        uploads.checkin_csv_ingest(spark, warehouse), to_arrow_table(expected, schema)
    )


def test_validation_reports_status_for_every_sheet(spark, warehouse):
    def get_status(text: str | None) -> tuple:
        if not (lines := parse_csv_rows(text)):
            return "missing" if text is None else "empty", None
        missing_columns = ",".join(
            name for name in CHECKIN_CSV_HEADER.split(",") if name not in lines[0]
        )
        return (
            ("bad_header", missing_columns) if missing_columns else ("accepted", None)
        )

    def is_out_of_range(row: dict) -> bool:
        return any(
            row[name] is not None and not low <= row[name] <= high
            for name, (low, high) in ANSWER_RANGES.items()
        )

    def get_quality_counts(rows: list[dict]) -> tuple:
        dates = [row["local_date"] for row in rows if row["local_date"]]
        duplicate_count = len(dates) - len(set(dates))
        return (
            len(rows),
            len(rows) - len(dates),
            duplicate_count,
            sum(map(is_out_of_range, rows)),
        )

    def build_expected_row(file: dict) -> tuple:
        ids = file["file_id"], file["subject_id"]
        return (
            *ids,
            *get_status(file["csv_text"]),
            *get_quality_counts(parse_checkins(file)),
        )

    files = read_rows(warehouse, "checkin_files")
    assert to_sorted_tuples(
        uploads.checkin_file_validation(spark, warehouse)
    ) == sorted(map(build_expected_row, files))


def test_extra_columns_are_kept_and_rejected_sheets_list_missing_columns(
    spark, inbox, output
):
    header = f"weight.kg,{CHECKIN_CSV_HEADER},mood"
    (inbox / "upload_1.csv").write_text(f"{header}\n75,2024-01-01,1,2,3,0,1,4\n")
    (inbox / "upload_2.csv").write_text("date,fatigue,readiness,bjj,lifting\n" * 2500)
    ingested_df = land_sheets(spark, str(inbox), output)
    assert to_sorted_tuples(ingested_df, "soreness", "extras") == [
        (2, {"weight.kg": "75", "mood": None})
    ]
    rejected_df = spark.read.parquet(f"{output}/refused_sheets")
    assert to_sorted_tuples(rejected_df) == [
        (2, schemas.DEFAULT_SUBJECT_ID, "bad_header", "soreness,intensity", None)
    ]


def test_long_sheets_and_notes_are_not_truncated(spark, inbox, output):
    note = "line\n" * 100_000
    lines = [f"2024-01-01,{line_no},1,1,0,0,0," for line_no in range(1, 2501)]
    (inbox / "upload_1.csv").write_text(
        "\n".join([f"{CHECKIN_CSV_HEADER},notes", *lines]) + f'"{note}"'
    )
    rows = to_sorted_tuples(
        land_sheets(spark, str(inbox), output), "line_no", "fatigue", "notes"
    )
    assert rows == [
        (line_no, line_no, note if line_no == 2500 else None)
        for line_no in range(1, 2501)
    ]


def test_both_readers_cast_malformed_values_consistently(spark, inbox, output):
    dates = ["2024-03", "2024", "2024-03-06 junk", "2024-03-07"]
    lines = [f"{text},8d,0x1p3, 7 ,1.0,0.5,6.2e1" for text in dates]
    (inbox / "mine.csv").write_text("\n".join([CHECKIN_CSV_HEADER, *lines]))
    expected_answers = (None, None, 7, 1, None, 62)
    for df in (
        land_sheets(spark, str(inbox), output),
        read_checkin_csv(spark, str(inbox)),
    ):
        actual = to_sorted_tuples(df, "local_date", *schemas.CHECKIN_ANSWERS)
        assert actual == [(None, *expected_answers)] * 3 + [
            (date(2024, 3, 7), *expected_answers)
        ]


def test_sheets_with_same_folder_and_mtime_are_not_merged(spark, tmp_path, output):
    root = tmp_path / "subject_9" / "upload_2024" / "sheets"
    (root / "upload_5").mkdir(parents=True)
    for fatigue in (1, 2, 3):
        sheet_path = root / "upload_5" / f"week {fatigue}.csv"
        sheet_path.write_text(f"{CHECKIN_CSV_HEADER}\n2024-01-01,{fatigue},1,1,0,0,0")
        os.utime(sheet_path, (1, 1))
    ingested_df = land_sheets(spark, str(root), output)
    assert to_sorted_tuples(ingested_df, "subject_id", "fatigue") == [
        (schemas.DEFAULT_SUBJECT_ID, n) for n in (1, 2, 3)
    ]


def test_missing_folder_error_includes_path(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError, match="no-such-folder"):
        land_sheets(spark, str(tmp_path / "no-such-folder"), output)
