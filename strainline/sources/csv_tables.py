"""Readers and writers for CSV tables, the main jobs' interchange and user-facing output format."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strainline import schemas
from strainline.functions.numbers import parse_number, whole_number
from strainline.functions.rows import exactly_named
from strainline.functions.statistics import null_counts
from strainline.functions.times import parse_date
from strainline.session import cached
from strainline.sources import folders

logger = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_COLUMN_ALIASES = {"date": "local_date"}

# Check-ins from sheets have no ID, so they are identified by source file and line number.
_LINE_ORIGIN_SCHEMA = {"file_id": "bigint", "line_no": "bigint"}


@dataclass(frozen=True)
class WriteResult:
    """Output path, row count and per-column null counts of a written table."""

    path: str
    row_count: int
    null_counts: dict[str, int]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read a CSV file or folder, resolving columns by header name.

    Unparseable values become null, and columns not in the schema are kept as strings. A
    single-subject file may omit ``subject_id`` and use ``date`` as an alias for ``local_date``.
    Fails with a descriptive error if the path or a column not listed in ``optional`` is missing,
    or if headers differ between files.
    """
    folders.require_exists(spark, path)
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    column_names = (
        header
        if "local_date" in header
        else [_COLUMN_ALIASES.get(name, name) for name in header]
    )
    if missing_cols := [
        name for name in schema if name not in {*column_names, *optional, "subject_id"}
    ]:
        raise ValueError(f"{path} lacks the required columns {', '.join(missing_cols)}")

    raw_schema = StructType([StructField(name, StringType()) for name in header])
    extra_cols = [exactly_named(name) for name in column_names if name not in schema]
    reader = spark.read.options(
        **_CSV_OPTIONS,
        # Extra columns may hold free text with line breaks, but multiLine makes files unsplittable.
        multiLine=bool(extra_cols),
        # For folders, disabling enforceSchema makes Spark validate each header against the schema.
        enforceSchema=folders.is_file(spark, path),
    )
    df = reader.csv(path, raw_schema).toDF(*column_names)
    if "subject_id" not in column_names:
        df = df.withColumn(
            "subject_id", F.lit(schemas.DEFAULT_SUBJECT_ID).cast("bigint")
        )
    typed_cols = [
        _parse_field(F.col(name), data_type).alias(name)
        for name, data_type in schema.items()
        if name in df.columns
    ]
    return df.select(*typed_cols, *extra_cols)


def read_daily_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a daily metrics table, including each day's source ``export_id`` if present."""
    return read_csv(spark, path, schemas.EXPORT_DAILY_SCHEMA, optional=["export_id"])


def read_checkin_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read check-ins. Only the date and the six answer columns are required."""
    schema = {**schemas.CHECKINS_SCHEMA, **_LINE_ORIGIN_SCHEMA}
    return read_csv(
        spark, path, schema, optional=["checkin_id", "entered_at", *_LINE_ORIGIN_SCHEMA]
    )


def read_combined_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the table of joined daily metrics and check-ins. Rolling features are optional."""
    lineage_schema = {"export_id": "bigint", **_LINE_ORIGIN_SCHEMA}
    optional = ["checkin_id", *lineage_schema, *schemas.ROLLING_FEATURES]
    return read_csv(
        spark, path, {**schemas.COMBINED_SCHEMA, **lineage_schema}, optional
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Create or overwrite a folder of CSV files with headers, writing nulls as empty fields."""
    folders.require_replaceable(df.sparkSession, path)
    df.write.options(**_CSV_OPTIONS).mode("overwrite").csv(path)


def write_sorted_csv(
    df: DataFrame, path: str, sort_cols: Sequence[Column | str]
) -> WriteResult:
    """Write globally sorted rows to CSV files in file name order, and log row and null counts."""
    with cached(df):
        row_count, nulls_per_column = df.agg(F.count("*"), null_counts(df)).first()
        write_csv(df.orderBy(*sort_cols), path)
    result = WriteResult(path, row_count, dict(zip(df.columns, nulls_per_column)))
    logger.info(
        "Wrote %d rows to %s; nulls: %s", result.row_count, path, result.null_counts
    )
    return result


def _parse_field(raw_col: Column, data_type: str) -> Column:
    """Parse a field as strictly as in a check-in sheet. Spreadsheets may write the flag 1 as 1.0."""
    if data_type in ("double", "int"):
        return (
            parse_number(raw_col)
            if data_type == "double"
            else whole_number(parse_number(raw_col))
        )
    return parse_date(raw_col) if data_type == "date" else raw_col.try_cast(data_type)
