"""Run the three main jobs as a single resumable pipeline."""

import logging
from collections.abc import Sequence
from dataclasses import fields
from fractions import Fraction
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from strainline.jobs.combined import COMBINED_TABLE, Combination, combine_tables
from strainline.jobs.daily import DAILY_TABLE, daily_from_exports
from strainline.jobs.ingest import land_sheets
from strainline.jobs.training import Evaluation, train_pooled
from strainline.model.split import MIN_ROWS, TRAIN_FRACTION
from strainline.operators.scoring import STANDARD_RULE_SET, read_rules
from strainline.session import run_concurrently
from strainline.sources import folders
from strainline.sources.csv_tables import write_csv
from strainline.sources.files import list_files
from strainline.sources.sheets import with_extra_columns
from strainline.sources.tables import read_table, create_small_table, write_table

logger = logging.getLogger(__name__)

CHECKIN_TABLE = "checkins"

_MANIFEST_SCHEMA = {"sources": "string"}


def run_all(
    spark: SparkSession,
    exports: str,
    sheets: str,
    output: str,
    rules: str = "",
    rule_set: str = STANDARD_RULE_SET,
    train_share: Fraction = TRAIN_FRACTION,
    min_rows: int = MIN_ROWS,
) -> Evaluation:
    """Run the full pipeline from XML exports and check-in sheets to a saved, evaluated classifier.

    A stage is skipped if its output tables are complete and its input files and settings are
    unchanged. An interrupted run therefore resumes at the first incomplete stage, and partially
    written or stale tables are never read. The options are the same as for ``train_pooled``.
    """
    daily_path, checkins_path, combined_path = (
        folders.join_path(output, name)
        for name in (DAILY_TABLE, CHECKIN_TABLE, COMBINED_TABLE)
    )
    result_paths = [
        folders.join_path(output, field.name) for field in fields(Evaluation)
    ]
    stages = [
        (daily_from_exports, [exports], [daily_path], []),
        (_checkins_from_sheets, [sheets], [checkins_path], []),
        (combine_tables, [daily_path, checkins_path], [combined_path], []),
        (
            train_pooled,
            [combined_path],
            result_paths,
            [rules, rule_set, train_share, min_rows],
        ),
    ]
    current_rules = read_rules(spark, rules, rule_set)
    for job, input_paths, table_paths, options in stages:
        manifest_path = folders.join_path(output, "receipts", job.__name__.lstrip("_"))
        input_fingerprints = [_fingerprint_path(spark, path) for path in input_paths]
        fingerprint = repr(
            [input_fingerprints, options, current_rules]
            if options
            else input_fingerprints
        )
        if _read_source_fingerprint(spark, table_paths, manifest_path) == fingerprint:
            logger.info("Keeping the finished %s", ", ".join(table_paths))
        else:
            job(spark, *input_paths, output, *options)
            write_table(
                create_small_table(
                    spark, [{"sources": fingerprint}], _MANIFEST_SCHEMA
                ).coalesce(1),
                manifest_path,
            )
    return Evaluation(*map(spark.read.parquet, result_paths))


def combine_uploads(
    spark: SparkSession, exports: str, sheets: str, output: str
) -> Combination:
    """Build the ``combined`` CSV from XML exports and check-in sheets, keeping extra columns."""
    stages = (daily_from_exports, exports), (_checkins_from_sheets, sheets)
    run_concurrently(
        spark, *(partial(job, spark, input_path, output) for job, input_path in stages)
    )
    table_paths = (
        folders.join_path(output, name) for name in (DAILY_TABLE, CHECKIN_TABLE)
    )
    return combine_tables(spark, *table_paths, output)


def _checkins_from_sheets(spark: SparkSession, sheets: str, output: str) -> None:
    checkins_df = with_extra_columns(land_sheets(spark, sheets, output))
    write_csv(checkins_df, folders.join_path(output, CHECKIN_TABLE))


def _read_source_fingerprint(
    spark: SparkSession, table_paths: Sequence[str], manifest_path: str
) -> str | None:
    """Read the source fingerprint from a stage's manifest.

    Returns None if the manifest or any table is incomplete, or a table is newer than the manifest.
    """
    completion_times = [
        folders.get_completion_time(spark, path)
        for path in (*table_paths, manifest_path)
    ]
    if None in completion_times or completion_times[-1] < max(completion_times):
        return None
    return read_table(spark, manifest_path, _MANIFEST_SCHEMA).first().sources


def _fingerprint_path(spark: SparkSession, path: str) -> tuple | None:
    """Return the path, its file count and an order-independent hash of URIs, sizes and mtimes."""
    if not folders.exists(spark, path):
        return None
    metadata_hash = F.xxhash64("uri", "size", "modified")
    return (
        path,
        *list_files(spark, path).agg(F.count("*"), F.bit_xor(metadata_hash)).first(),
    )
