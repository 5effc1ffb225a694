"""Ingest uploaded files into tables and report rejected files and records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline import schemas
from strainline.operators.records import (
    count_outcomes,
    tally_outcomes,
    get_invalid_records,
)
from strainline.operators.snapshots import (
    diff_export_records,
    count_changes,
    add_previous_export_id,
)
from strainline.sources import folders
from strainline.sources.exports import (
    validate_exports,
    count_export_records,
    explode_export_records,
    is_valid_export,
    parse_exports,
    rejected_exports,
)
from strainline.sources.scratch import materialize
from strainline.sources.sheets import (
    summarize_sheet_quality,
    parse_sheets,
    refused_sheets,
    extract_checkins,
)
from strainline.sources.tables import read_table, write_table, write_tables
from strainline.sources.uploads import (
    EXPORT_UPLOAD,
    SHEET_UPLOAD,
    empty_uploads,
    read_uploads,
)

logger = logging.getLogger(__name__)


def list_export_uploads(spark: SparkSession, exports: str) -> DataFrame:
    """List the exports at a path without opening them. A missing path means no uploads yet."""
    if folders.exists(spark, exports):
        return read_uploads(spark, exports, EXPORT_UPLOAD)
    logger.warning("There are no exports at %s", exports)
    return empty_uploads(spark, EXPORT_UPLOAD)


def read_exports(spark: SparkSession, exports: str) -> DataFrame:
    """Parse the exports at a path, if there are any."""
    return parse_exports(list_export_uploads(spark, exports))


def read_sheets(spark: SparkSession, sheets: str) -> DataFrame:
    """Parse the check-in sheets at a path. Raises an error naming the path if it is missing."""
    return parse_sheets(read_uploads(spark, sheets, SHEET_UPLOAD))


def land_exports(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Ingest XML export records into ``export_records``, and write ``rejected_exports``."""
    uploads_df = list_export_uploads(spark, exports)
    output_tables = write_tables(
        output,
        export_records=explode_export_records(parse_exports(uploads_df)),
        rejected_exports=rejected_exports(validate_exports(uploads_df)),
    )
    return output_tables["export_records"]


def inspect_exports(spark: SparkSession, exports: str) -> DataFrame:
    """Report the parse status and record count of each XML export."""
    return count_export_records(read_exports(spark, exports))


def compare_exports(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Diff each export against the previous one, writing the differences to ``record_changes``.

    Returns the counts of added and removed records per export.
    """
    valid_df = read_exports(spark, exports).filter(is_valid_export())
    parsed_df = materialize(
        valid_df.withColumn("record_count", F.size("records")), "records"
    )
    record_counts_df = parsed_df.groupBy(*EXPORT_UPLOAD.identity).agg(
        F.sum("record_count").alias("record_count")
    )
    export_pairs_df = materialize(add_previous_export_id(record_counts_df), "exports")
    changes_df = diff_export_records(explode_export_records(parsed_df), export_pairs_df)
    return count_changes(
        write_table(changes_df, folders.join_path(output, "record_changes")),
        export_pairs_df,
    )


def land_sheets(spark: SparkSession, sheets: str, output: str) -> DataFrame:
    """Ingest check-in sheet rows into ``sheet_checkins``, and write ``refused_sheets``."""
    uploads_df = read_uploads(spark, sheets, SHEET_UPLOAD)
    output_tables = write_tables(
        output,
        sheet_checkins=extract_checkins(parse_sheets(uploads_df)),
        refused_sheets=refused_sheets(uploads_df),
    )
    return output_tables["sheet_checkins"]


def validate_sheets(spark: SparkSession, sheets: str, output: str) -> DataFrame:
    """Write each check-in sheet's validation status and quality warnings to ``sheet_verdicts``."""
    validation_df = summarize_sheet_quality(read_sheets(spark, sheets))
    return write_table(validation_df, folders.join_path(output, "sheet_verdicts"))


def audit_records(spark: SparkSession, records: str, output: str) -> DataFrame:
    """Write invalid raw records to ``quarantine`` and counts by outcome to ``record_outcomes``."""
    outcome_counts_df = materialize(
        tally_outcomes(read_table(spark, records, schemas.RECORDS_SCHEMA)), "audit"
    )
    output_tables = write_tables(
        output,
        quarantine=get_invalid_records(outcome_counts_df),
        record_outcomes=count_outcomes(outcome_counts_df),
    )
    return output_tables["record_outcomes"]
