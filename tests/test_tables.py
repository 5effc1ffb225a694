"""Tests for CSV tables, versioned tables and scratch folders."""

from itertools import product
from pathlib import Path

import pytest

from strainline import schemas
from strainline.session import unless_configured
from strainline.sources.csv_tables import (
    write_sorted_csv,
    read_checkin_csv,
    read_daily_csv,
    write_csv,
)
from strainline.sources.scratch import (
    SHARED_FOLDER_SETTING,
    create_scratch_folder,
    short_lived_scratch,
)
from strainline.sources.tables import read_table, write_table
from strainline.sources.versioned import (
    SNAPSHOT_INTERVAL,
    AppendTable,
    KeyedTable,
    prefilter_by_join_keys,
)
from tests.building import (
    FIRST_DAY_NOON,
    CHECKIN_CSV_HEADER,
    make_checkin,
    daily,
    day,
    make_dataframe,
)
from tests.comparing import to_sorted_tuples
from tests.measuring import measure_row_io

KEY_VALUE_SCHEMA = {"key": "int", "value": "int"}


def pairs(spark, values: dict):
    return make_dataframe(
        spark,
        [dict(zip(KEY_VALUE_SCHEMA, pair)) for pair in values.items()],
        KEY_VALUE_SCHEMA,
    )


def test_sorted_csv_writes_nulls_as_empty_fields_and_round_trips(spark, output):
    daily_df = make_dataframe(
        spark,
        [daily(1, 2, hrv=1 / 3), daily(1, hrv=1e-7), daily(0)],
        schemas.DAILY_SCHEMA,
    )
    write_stats = write_sorted_csv(daily_df, output, schemas.DAY_KEY)
    parts = [
        part.read_text().splitlines() for part in sorted(Path(output).glob("part-*"))
    ]
    assert {part[0] for part in parts} == {",".join(schemas.DAILY_SCHEMA)}
    assert [line for part in parts for line in part[1:]] == [
        "1,2023-12-20,,,,",
        "1,2023-12-21,,1.0E-7,,",
        "2,2023-12-21,,0.3333333333333333,,",
    ]
    assert (write_stats.row_count, list(write_stats.null_counts.values())) == (
        3,
        [0, 0, 3, 1, 3, 3],
    )
    assert to_sorted_tuples(read_daily_csv(spark, output)) == to_sorted_tuples(daily_df)


def test_single_subject_csv_resolves_columns_by_name_and_keeps_extra_columns(
    spark, inbox
):
    header = "intensity,lifting,bjj,my.note,readiness,soreness,fatigue,date"
    (inbox / "mine.csv").write_text(
        f'{header}\n6,1.0,yes,"two\nlines",3,NaN,1.5,2023-12-20\n'
    )
    (row,) = read_checkin_csv(spark, str(inbox / "mine.csv")).collect()
    assert row == (
        schemas.DEFAULT_SUBJECT_ID,
        day(0),
        1.5,
        None,
        3,
        None,
        1,
        6,
        "two\nlines",
    )


def test_csv_reader_handles_byte_order_mark_and_unnamed_column(spark, inbox):
    text = f"\ufeff{CHECKIN_CSV_HEADER},notes,\r\n2023-12-20,1,2,3,0,1,4,sore,\r\n"
    (inbox / "saved.csv").write_text(text, encoding="utf-8", newline="")
    (row,) = read_checkin_csv(spark, str(inbox / "saved.csv")).collect()
    assert row == (schemas.DEFAULT_SUBJECT_ID, day(0), 1, 2, 3, 0, 1, 4, "sore", None)


def test_csv_errors_report_missing_columns_and_paths(spark, inbox):
    (inbox / "short.csv").write_text("date,fatigue,readiness,bjj,intensity\n")
    with pytest.raises(
        ValueError, match="short.csv lacks the required columns soreness, lifting"
    ):
        read_checkin_csv(spark, str(inbox / "short.csv"))
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_daily_csv(spark, str(inbox / "absent.csv"))


def test_csv_files_with_mismatched_headers_raise(spark, inbox):
    columns = CHECKIN_CSV_HEADER.split(",")
    (inbox / "a.csv").write_text(",".join(columns) + "\n2024-01-01,1,2,3,0,0,4\n")
    (inbox / "b.csv").write_text(
        ",".join(reversed(columns)) + "\n4,0,0,3,2,1,2024-01-01\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_checkin_csv(spark, str(inbox)).collect()


def test_csv_round_trip_preserves_microseconds(spark, output):
    checkins_df = make_dataframe(
        spark,
        [make_checkin(1, 0, entered=FIRST_DAY_NOON.replace(microsecond=7))],
        schemas.CHECKINS_SCHEMA,
    )
    write_csv(checkins_df, output)
    assert to_sorted_tuples(read_checkin_csv(spark, output)) == to_sorted_tuples(
        checkins_df
    )


def test_read_table_reports_missing_columns(spark, inbox, output):
    write_table(pairs(spark, {1: 1}), output)
    with pytest.raises(ValueError, match="lacks the required columns other"):
        read_table(spark, output, {**KEY_VALUE_SCHEMA, "other": "int"})
    assert read_table(spark, str(inbox), KEY_VALUE_SCHEMA).isEmpty()


def test_write_table_does_not_overwrite_unrelated_files(spark, inbox):
    (inbox / "diary.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(inbox))
    assert (inbox / "diary.txt").exists()


def test_keyed_table_matches_reference_dict_across_snapshot(spark, output):
    table, expected = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"]), {}
    for version in range(SNAPSHOT_INTERVAL + 2):
        revised_keys = [
            key for key in (version - 3, version - 4) if key % 3 and key in expected
        ]
        old_values = {key: expected.pop(key) for key in revised_keys}
        new_values = {version: version or None, version - 3: -version}
        table.revise(version, pairs(spark, old_values), pairs(spark, new_values))
        expected |= new_values
        if version >= SNAPSHOT_INTERVAL - 1:
            assert dict(to_sorted_tuples(table.read())) == expected
            assert dict(to_sorted_tuples(table.changed_in(version))) == new_values
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_append_table_compacts_and_deletes_only_its_own_folders(
    spark, output, monkeypatch
):
    monkeypatch.setattr("strainline.sources.versioned.SNAPSHOT_INTERVAL", 2)
    AppendTable(spark, output, KEY_VALUE_SCHEMA, ["key"]).append(
        0, pairs(spark, {0: 0})
    )
    table = AppendTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    for version in (1, 2, 3, 4, 4, 5, 6):
        table.append(version, pairs(spark, {version: version}))
    remaining_versions = [
        [int(n) for n in folder.name.split("-")]
        for folder in sorted(Path(output).iterdir())
    ]
    assert remaining_versions == [[0], [0, 4], [4], [4, 6], [5], [6]]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert to_sorted_tuples(table.read()) == [(n, n) for n in range(7)]
    max(Path(output).glob("*-*/_SUCCESS")).unlink()
    assert to_sorted_tuples(table.read(before=6)) == [(n, n) for n in range(6)]


def test_keyed_table_deletes_versions_superseded_by_two_snapshots(
    spark, output, monkeypatch
):
    monkeypatch.setattr("strainline.sources.versioned.SNAPSHOT_INTERVAL", 2)
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    for version in (0, 1, 2, 3, 4, 4):
        table.upsert(version, pairs(spark, {version % 4: version}))
    assert sorted(int(folder.name) for folder in Path(output).iterdir()) == [2, 3, 4]
    assert to_sorted_tuples(table.read()) == [(0, 4), (1, 1), (2, 2), (3, 3)]


def test_uncommitted_version_is_ignored_and_can_be_rewritten(spark, output):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    table.upsert(0, pairs(spark, {1: 1, 2: 2}))
    table.upsert(1, pairs(spark, {1: -1}))
    max(Path(output).glob("*/_SUCCESS")).unlink()
    assert to_sorted_tuples(table.read()) == [(1, 1), (2, 2)]
    for _ in range(2):
        table.upsert(1, pairs(spark, {2: 20}))
    assert to_sorted_tuples(table.read()) == [(1, 1), (2, 20)]
    with pytest.raises(ValueError, match="expects version 2"):
        table.upsert(0, pairs(spark, {}))


def test_scratch_uses_shared_folder_and_cleans_up_short_lived_folders(spark):
    persistent_dir = Path(create_scratch_folder(spark, "lasting"))
    with short_lived_scratch():
        temporary_dir = Path(create_scratch_folder(spark, "passing"))
        assert temporary_dir.is_dir()
    assert persistent_dir.parent == Path(spark.conf.get(SHARED_FOLDER_SETTING))
    assert persistent_dir.is_dir() and not temporary_dir.exists()


def test_existing_spark_config_is_not_overridden(spark):
    with unless_configured(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.example": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") != "99"
        assert spark.conf.get("spark.example") == "on"
    assert spark.conf.get("spark.example", None) is None


def test_prefilter_on_two_columns_scans_join_keys_once(spark, inbox, output):
    keys_df = write_table(pairs(spark, {n: n % 5 for n in range(1000)}), output)
    row_io = measure_row_io(
        spark, lambda: prefilter_by_join_keys(keys_df, keys_df, "value", "key"), inbox
    )
    assert row_io == (1000, 0)


@pytest.mark.parametrize(
    "sizes",
    [
        (0, 0),
        (3, 0),
        (256, 256),
        (256, 257),
        (257, 256),
        (3, 600),
        (512, 9),
        (600, 600),
    ],
)
def test_prefilter_applies_to_every_low_cardinality_column(spark, sizes):
    # Synthetic duplicate rows, padded with nulls where a column has fewer distinct values.
    key_rows = [
        [n if n < size else None for size in sizes] for n in range(max(sizes))
    ] * 2
    stored_rows = list(product([None, 0, 2, 8, 255, 256, 700], repeat=2))
    dfs = (
        make_dataframe(
            spark, [dict(zip(KEY_VALUE_SCHEMA, row)) for row in rows], KEY_VALUE_SCHEMA
        )
        for rows in (stored_rows, key_rows)
    )
    assert to_sorted_tuples(prefilter_by_join_keys(*dfs, *KEY_VALUE_SCHEMA)) == [
        row
        for row in stored_rows
        if all(size > 256 or n in range(size) for n, size in zip(row, sizes))
    ]
