"""Parsing and validation of manually maintained check-in sheets.

Each sheet has its own header, but Spark's CSV source applies one header to all files. Python tasks
therefore only split each sheet into fields, and Spark then maps the fields to typed columns.
"""

import csv
import io
import sys
from collections.abc import Iterator
from itertools import batched, islice
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.functions.numbers import parse_number, whole_number
from strainline.functions.rows import with_pushdown_barrier
from strainline.functions.times import parse_date
from strainline.schemas import (
    CHECKIN_ANSWERS,
    CHECKINS_SCHEMA,
    COMBINED_SCHEMA,
    RISK_SCHEMA,
)
from strainline.sources.uploads import parse_uploads

REQUIRED_COLUMNS = ("date", *CHECKIN_ANSWERS)

# Inclusive (min, max) range for each answer. Out-of-range values are counted, not dropped.
ANSWER_RANGES = {
    "fatigue": (1, 10),
    "soreness": (1, 10),
    "readiness": (1, 10),
    "bjj": (0, 1),
    "lifting": (0, 1),
    "intensity": (0, 10),
}

# File-level validation result. The status is accepted, missing, empty, bad_header or misnamed.
VALIDATION_COLUMNS = ["file_id", "subject_id", "status", "missing_columns"]

MAX_EXTRA_COLUMNS = 200

# Column names used downstream to build the combined table. Extra columns must not collide with them.
_RESERVED_COLUMNS = (
    *CHECKINS_SCHEMA,
    *COMBINED_SCHEMA,
    *RISK_SCHEMA,
    "export_id",
    "row_no",
    "group_rows",
)

_CHUNK_SCHEMA = {
    "header": "array<string>",
    "lines": "array<struct<line_no bigint, fields array<string>>>",
}
_CHUNK_LINES = 1000


def parse_sheets(uploads: DataFrame) -> DataFrame:
    """Parse each upload into one or more chunks with ``VALIDATION_COLUMNS``, ``header`` and ``lines``.

    ``lines`` is null unless the sheet is accepted.
    """
    return _with_validation_status(
        parse_uploads(uploads, _parse_sheet_chunks, _CHUNK_SCHEMA)
    )


def _with_validation_status(chunks_df: DataFrame) -> DataFrame:
    header = F.col("header")
    missing_columns = F.array_except(F.lit(list(REQUIRED_COLUMNS)), header)
    status = (
        F.when(F.col("misnamed").isNotNull(), "misnamed")
        .when(header.isNull(), "missing")
        .when(F.size(header) == 0, "empty")
        .when(F.size(missing_columns) > 0, "bad_header")
        .otherwise("accepted")
    )
    return chunks_df.withColumns(
        {
            "status": status,
            "missing_columns": F.when(
                status == "bad_header", F.array_join(missing_columns, ",")
            ),
            "lines": F.when(status == "accepted", F.col("lines")),
        }
    )


def extract_checkins(sheets: DataFrame) -> DataFrame:
    """Return one typed row per line of the accepted sheets, with unknown columns in ``extras``."""
    extra_names = F.array_except("header", F.lit([*REQUIRED_COLUMNS, "notes"]))
    lines_df = sheets.select("file_id", "subject_id", "header", F.inline("lines"))
    return _with_typed_fields(lines_df).select(
        "file_id",
        "subject_id",
        "line_no",
        "local_date",
        *CHECKIN_ANSWERS,
        _get_field("notes").alias("notes"),
        F.map_from_arrays(extra_names, F.transform(extra_names, _get_field)).alias(
            "extras"
        ),
    )


def with_extra_columns(checkins: DataFrame) -> DataFrame:
    """Promote the most frequent ``extras`` keys in materialized ``extract_checkins`` output to columns.

    Other keys, including those that are taken or invalid as column names, stay in ``extras`` as JSON.
    """
    names_df = checkins.select(F.explode(F.map_keys("extras")).alias("name"))
    valid_names_df = (
        names_df.filter(F.col("name").rlike(r"\A[\p{L}\p{N}]\P{Cc}*\z"))
        .groupBy("name")
        .count()
    )
    used_names = {*checkins.columns, *_RESERVED_COLUMNS}
    promoted_names = []
    for name, _ in valid_names_df.orderBy(F.desc("count"), "name").take(
        MAX_EXTRA_COLUMNS
    ):
        if name.lower() not in used_names:
            used_names.add(name.lower())
            promoted_names.append(name)
    remaining_extras = F.map_filter(
        "extras", lambda name, value: ~name.isin(promoted_names) & value.isNotNull()
    )
    return checkins.select(
        *checkins.drop("extras").columns,
        *(
            F.try_element_at("extras", F.lit(name)).alias(name)
            for name in promoted_names
        ),
        F.when(F.size(remaining_extras) > 0, F.to_json(remaining_extras)).alias(
            "extras"
        ),
    )


def refused_sheets(uploads: DataFrame) -> DataFrame:
    """Return one row per rejected sheet, with its missing columns or its ``misnamed`` reason.

    Only the first chunk of each sheet is parsed.
    """
    first_chunks_df = parse_uploads(
        uploads, lambda file: islice(_parse_sheet_chunks(file), 1), _CHUNK_SCHEMA
    )
    return (
        _with_validation_status(first_chunks_df)
        .filter("status != 'accepted'")
        .select(*VALIDATION_COLUMNS, "misnamed")
    )


def summarize_sheet_quality(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet with its validation status and data quality counts."""
    out_of_range = F.lit(False)
    for name, (min_value, max_value) in ANSWER_RANGES.items():
        out_of_range |= ~F.col(name).between(min_value, max_value)
    row_count = F.count("line_no")
    dated_row_count = F.count("local_date")
    return (
        _with_typed_fields(
            sheets.select(*VALIDATION_COLUMNS, "header", F.inline_outer("lines"))
        )
        .groupBy(*VALIDATION_COLUMNS)
        .agg(
            row_count.alias("row_count"),
            (row_count - dated_row_count).alias("undated_rows"),
            (dated_row_count - F.count_distinct("local_date")).alias("repeated_dates"),
            F.count_if(out_of_range).alias("out_of_range_rows"),
        )
    )


def _get_field(name: Column | str) -> Column:
    """Return the field under the first matching header, or null if it is empty or missing."""
    return F.nullif(
        F.get("fields", (F.array_position("header", name) - 1).cast("int")), F.lit("")
    )


def _with_typed_fields(lines_df: DataFrame) -> DataFrame:
    raw_fields = with_pushdown_barrier(
        **{name: _get_field(name) for name in REQUIRED_COLUMNS}
    )
    numeric_fields = with_pushdown_barrier(
        **{name: parse_number(F.col(name)) for name in CHECKIN_ANSWERS}
    )
    int_fields = {
        name: whole_number(F.col(name))
        for name, dtype in CHECKIN_ANSWERS.items()
        if dtype == "int"
    }
    return (
        lines_df.select("*", raw_fields)
        .select(
            *lines_df.columns,
            parse_date(F.col("date")).alias("local_date"),
            numeric_fields,
        )
        .withColumns(int_fields)
    )


def _parse_sheet_chunks(file: BinaryIO | None) -> Iterator[dict]:
    if file is None:
        yield {"header": None}
        return
    csv.field_size_limit(sys.maxsize)
    text_stream = io.TextIOWrapper(file, "utf-8-sig", errors="replace", newline="")
    lines = filter(None, csv.reader(text_stream))
    header = next(lines, [])
    chunks = batched(enumerate(lines, start=1), _CHUNK_LINES)
    yield {"header": header, "lines": next(chunks, ())}
    for chunk in chunks:
        yield {"header": header, "lines": chunk}
