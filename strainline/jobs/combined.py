"""Pipeline stage 2: join daily metrics and check-ins into the ``combined`` CSV and score risk."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strainline import schemas
from strainline.functions.rows import exactly_named
from strainline.operators.checkins import history_sort_keys
from strainline.operators.daily import aggregate_daily_metrics
from strainline.operators.features import add_features, build_combined_dataset
from strainline.operators.scoring import (
    STANDARD_RULE_SET,
    add_risk,
    read_rules,
    score_checkins,
)
from strainline.session import run_concurrently, clone_session
from strainline.sources import folders
from strainline.sources.csv_tables import (
    WriteResult,
    write_sorted_csv,
    read_checkin_csv,
    read_combined_csv,
    read_daily_csv,
)
from strainline.sources.scratch import materialize
from strainline.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)

COMBINED_TABLE = "combined"


@dataclass(frozen=True)
class Combination:
    """Row counts of the two inputs and the write result of the joined table."""

    daily_rows: int
    checkin_rows: int
    combined: WriteResult


def combine_tables(
    spark: SparkSession, daily: str, checkins: str, output: str
) -> Combination:
    """Join the daily metrics CSV with a check-in CSV, and add baselines and training load.

    Extra columns from both are kept. Conflicting names get a ``_daily`` or ``_checkin`` suffix.
    """
    spark = clone_session(spark)
    checkins_df = read_checkin_csv(spark, checkins).drop("entered_at")
    checkins_df = _suffix_conflicting_columns(
        checkins_df, schemas.CHECKINS_SCHEMA, schemas.EXPORT_DAILY_SCHEMA, "checkin"
    )
    daily_df = _suffix_conflicting_columns(
        read_daily_csv(spark, daily), schemas.DAILY_SCHEMA, checkins_df.columns, "daily"
    )
    materialized = run_concurrently(
        spark,
        partial(_materialize_and_count, daily_df),
        partial(_materialize_and_count, checkins_df),
    )
    (daily_df, checkins_df), row_counts = zip(*materialized)
    write_result = _save_combined(build_combined_dataset(daily_df, checkins_df), output)
    logger.info(
        "Of %d days and %d check-ins, %d rows matched",
        *row_counts,
        write_result.row_count,
    )
    return Combination(*row_counts, write_result)


def _materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize typed rows from a ``clone_session`` session, counting them during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count("*").alias("rows")), "typed"
    )
    return materialized_df, observation.get["rows"]


def _suffix_conflicting_columns(
    rows: DataFrame,
    schema_cols: Iterable[str],
    reserved_cols: Iterable[str],
    suffix: str,
) -> DataFrame:
    conflicts = {name.lower() for name in reserved_cols}.difference(schema_cols)
    return rows.toDF(
        *(f"{c}_{suffix}" if c.lower() in conflicts else c for c in rows.columns)
    )


def _save_combined(rows: DataFrame, output: str) -> WriteResult:
    """Write the combined rows sorted by subject and date, with extra columns last."""
    schema_cols = [name for name in schemas.COMBINED_SCHEMA if name in rows.columns]
    extra_cols = rows.drop(*schema_cols, "row_no", "group_rows").columns
    output_df = rows.select(*schema_cols, *map(exactly_named, extra_cols))
    sort_keys = ["subject_id", *history_sort_keys(rows)]
    return write_sorted_csv(
        output_df, folders.join_path(output, COMBINED_TABLE), sort_keys
    )


def load_scored(
    spark: SparkSession,
    combined: str,
    rules: str = "",
    rule_set: str = STANDARD_RULE_SET,
) -> DataFrame:
    """Read the combined CSV and add risk labels. Features are recomputed, so edits take effect."""
    risk_rules = read_rules(spark, rules, rule_set)
    combined_df = read_combined_csv(spark, combined).drop(*schemas.ROLLING_FEATURES)
    return add_risk(add_features(materialize(combined_df, "matched")), risk_rules)


def score_records(
    spark: SparkSession,
    records: str,
    checkins: str,
    output: str,
    rules: str = "",
    rule_set: str = STANDARD_RULE_SET,
) -> DataFrame:
    """Compute risk scores directly from raw record and check-in tables, and write ``risk_days``.

    Scoring uses ``rule_set`` from the ``rules`` table, or the standard rules by default.
    """
    daily_df = aggregate_daily_metrics(
        read_table(spark, records, schemas.RECORDS_SCHEMA)
    )
    checkins_df = read_table(spark, checkins, schemas.CHECKINS_SCHEMA)
    scored_df = score_checkins(
        daily_df, checkins_df, read_rules(spark, rules, rule_set)
    )
    risk_days_df = scored_df.select(
        *schemas.DAY_KEY,
        "checkin_id",
        *schemas.METRICS,
        "fatigue",
        "soreness",
        *schemas.RISK_SCHEMA,
    )
    return write_table(risk_days_df, folders.join_path(output, "risk_days"))
