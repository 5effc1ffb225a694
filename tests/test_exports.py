"""Tests for XML export ingestion. The malformed files are synthetic."""

from collections import Counter

import pytest

from strainline import schemas
from strainline.jobs.daily import daily_from_exports
from strainline.jobs.ingest import compare_exports, inspect_exports, land_exports
from strainline.plans import streams, uploads
from strainline.sources.csv_tables import read_daily_csv
from tests.brute_force import (
    compute_latest_export_daily,
    parse_export_records,
    load_valid_exports,
)
from tests.building import (
    to_arrow_table,
    at,
    day,
    make_export_xml,
    read_rows,
    make_record,
    format_timestamp,
)
from tests.comparing import assert_tables_equal, to_sorted_tuples

LANDED_SCHEMA = {"export_id": "bigint", "subject_id": "bigint"} | dict.fromkeys(
    schemas.RECORD_FIELDS, "string"
)


def make_heart_rate_export(*values: int) -> str:
    return make_export_xml(
        [
            make_record(schemas.RESTING_HR_TYPE, str(v), format_timestamp(at(0)))
            for v in values
        ]
    )


def test_ingest_lands_records_from_well_formed_files(spark, warehouse):
    expected = [
        dict(zip(LANDED_SCHEMA, [export["export_id"], export["subject_id"], *fields]))
        for export in load_valid_exports(warehouse)
        for fields in export["records"]
    ]
    assert_tables_equal(
        uploads.xml_export_ingest(spark, warehouse),
        to_arrow_table(expected, LANDED_SCHEMA),
    )


def test_inspection_reports_status_for_every_file(spark, warehouse):
    counted_types = (
        schemas.RESTING_HR_TYPE,
        schemas.HRV_TYPE,
        schemas.SLEEP_TYPE,
        schemas.EXERCISE_TYPE,
    )
    expected = []
    for export in read_rows(warehouse, "export_files"):
        records = parse_export_records(export["xml_text"])
        error_status = "missing" if export["xml_text"] is None else "malformed"
        type_counts = Counter(fields[0] for fields in records or [])
        status_row = (
            export["export_id"],
            export["subject_id"],
            error_status if records is None else "ok",
        )
        expected.append(
            (
                *status_row,
                type_counts.total(),
                *(type_counts[name] for name in counted_types),
            )
        )

    assert to_sorted_tuples(uploads.export_inspection(spark, warehouse)) == sorted(
        expected
    )
    rejected_rows = to_sorted_tuples(
        uploads.xml_bad_input(spark, warehouse), "export_id", "subject_id", "status"
    )
    assert rejected_rows == sorted(row[:3] for row in expected if row[2] != "ok")


@pytest.mark.parametrize(
    "query", [uploads.export_to_daily_metrics, streams.stream_export_refresh]
)
def test_daily_metrics_use_latest_valid_export(spark, warehouse, query):
    assert_tables_equal(query(spark, warehouse), compute_latest_export_daily(warehouse))


def test_changes_are_counted_against_previous_valid_export(spark, warehouse):
    expected, previous_by_subject = [], {}
    for export in load_valid_exports(warehouse):
        previous_id, previous = previous_by_subject.get(
            export["subject_id"], (None, Counter())
        )
        current = Counter(export["records"])
        counts = [
            records.total()
            for records in (current - previous, previous - current, current & previous)
        ]
        expected.append(
            (export["export_id"], export["subject_id"], previous_id, *counts)
        )
        previous_by_subject[export["subject_id"]] = export["export_id"], current
    assert to_sorted_tuples(uploads.export_changes(spark, warehouse)) == sorted(
        expected
    )


def test_change_table_contains_added_and_removed_records(spark, inbox, output):
    (inbox / "upload_1-received_100.xml").write_text(make_heart_rate_export(50, 50, 60))
    (inbox / "upload_2-received_200.xml").write_text(make_heart_rate_export(50, 60, 70))
    compare_exports(spark, str(inbox), output)
    changes_df = spark.read.parquet(f"{output}/record_changes").filter("export_id = 2")
    assert to_sorted_tuples(changes_df, "value_text", "change", "copies") == [
        ("50", "removed", 1),
        ("70", "added", 1),
    ]


def test_parses_only_record_elements(spark, inbox, output):
    (inbox / "upload_1-received_0.xml").write_text(
        """<?xml version="1.0"?><!DOCTYPE x [<!ENTITY who "me">]>
        <x><!-- <Record type="comment"/> --><![CDATA[<Record type="cdata"/>]]>
        <record type="lower"/><LabRecord type="lab"/><RecordSummary type="summary"/>
        <Record unit='' other="1"
                type='&who; &amp; &#47;'><Entry value="child"/><Record value=" 5 "/></Record></x>"""
    )
    landed_df = land_exports(spark, str(inbox), output)
    assert to_sorted_tuples(landed_df, "record_type", "value_text", "unit") == [
        (None, " 5 ", None),
        ("me & /", None, ""),
    ]


def test_large_file_is_accepted_or_rejected_atomically(spark, inbox):
    xml_text = make_heart_rate_export(*range(70_000))
    (inbox / "upload_1-received_0.xml").write_text(xml_text)
    (inbox / "upload_2-received_0.xml").write_text(xml_text[:-1])
    inspection_df = inspect_exports(spark, str(inbox))
    assert to_sorted_tuples(inspection_df, "status", "record_count") == [
        ("malformed", 0),
        ("ok", 70_000),
    ]


def test_rerun_overwrites_tables_and_lists_rejected_exports(spark, inbox, output):
    (inbox / "upload_1-received_0.xml").write_text(make_heart_rate_export(50, 50))
    (inbox / "upload_2-received_0.xml").write_text("<a></b>")
    (inbox / "upload_3-received_0.xml").touch()
    (inbox / "upload_4-received_0.xml.missing").touch()
    (inbox / "readme.txt").write_text("not an export")
    land_exports(spark, str(inbox), output)
    assert land_exports(spark, str(inbox), output).count() == 2
    assert to_sorted_tuples(
        spark.read.parquet(f"{output}/rejected_exports"), "export_id", "reason"
    ) == [
        (2, "mismatched tag: line 1, column 5"),
        (3, "no element found: line 1, column 0"),
        (4, "the file never arrived"),
    ]


def test_deduplicates_redelivered_export(spark, inbox):
    for directory in (inbox / "monday", inbox / "retries" / "tuesday"):
        directory.mkdir(parents=True)
        (directory / "upload_1-received_0.xml").write_text(make_heart_rate_export(50))
    (inbox / "upload_1-received_0.xml.missing").touch()
    assert to_sorted_tuples(
        inspect_exports(spark, str(inbox)), "status", "record_count"
    ) == [("ok", 1)]


def test_missing_directory_returns_empty_dataframe_with_full_schema(
    spark, tmp_path, output
):
    landed_df = land_exports(spark, str(tmp_path / "absent"), output)
    assert dict(landed_df.dtypes) == LANDED_SCHEMA
    assert landed_df.isEmpty()


def test_untagged_files_infer_subject_from_directory(spark, inbox, output):
    (inbox / "subject_42").mkdir()
    (inbox / "subject_42" / "März 100% #1.xml").write_text(
        make_heart_rate_export(50, 60)
    )
    (inbox / "2024_03_01.xml").write_text(make_heart_rate_export(70))
    daily_df = read_daily_csv(spark, daily_from_exports(spark, str(inbox), output).path)
    assert to_sorted_tuples(daily_df, "subject_id", "local_date", "resting_hr") == [
        (schemas.DEFAULT_SUBJECT_ID, day(0), 70),
        (42, day(0), 55),
    ]


def test_flat_directory_larger_than_listing_batch_keeps_subjects_separate(
    spark, inbox, monkeypatch
):
    monkeypatch.setattr("strainline.sources.files.ENTRIES_PER_BATCH", 4)
    for subject_id in range(1, 12):
        (inbox / f"subject_{subject_id}_export.xml").write_text(
            make_heart_rate_export(*range(subject_id))
        )
    inspection_df = inspect_exports(spark, str(inbox))
    assert to_sorted_tuples(inspection_df, "subject_id", "record_count") == [
        (n, n) for n in range(1, 12)
    ]


def test_rejects_conflicting_and_unparseable_filename_tags(spark, inbox, output):
    names = [
        "a-upload_1-received_0",
        "b-upload_1-received_0",
        "subject_ann",
        "upload_" + "9" * 20,
    ]
    for value, name in enumerate(names):
        (inbox / f"{name}.xml").write_text(make_heart_rate_export(value))
    assert to_sorted_tuples(
        land_exports(spark, str(inbox), output), "export_id", "value_text"
    ) == [(1, "0")]
    rejected_df = spark.read.parquet(f"{output}/rejected_exports").filter(
        "status = 'misnamed'"
    )
    reasons = [reason for (reason,) in to_sorted_tuples(rejected_df, "reason")]
    assert all(name in reason for name, reason in zip(names[1:], reasons, strict=True))


def test_ignores_dtd_attribute_defaults(spark, inbox, output):
    (inbox / "a.xml").write_text(
        '<!DOCTYPE x [<!ATTLIST Record unit CDATA "ms">]><x><Record/></x>'
    )
    assert to_sorted_tuples(land_exports(spark, str(inbox), output), "unit") == [
        (None,)
    ]
