"""Backfill each subject's full scored history from all daily metric and check-in sources."""

import logging
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline import schemas
from strainline.jobs.daily import current_export_days
from strainline.jobs.ingest import land_sheets
from strainline.operators.daily import (
    nullify_non_finite_metrics,
    aggregate_daily_metrics,
)
from strainline.operators.scoring import score_checkins
from strainline.session import run_concurrently
from strainline.sources import folders
from strainline.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)


def backfill_history(
    spark: SparkSession,
    history: str,
    records: str,
    exports: str,
    checkins: str,
    sheets: str,
    output: str,
) -> DataFrame:
    """Write ``unified_days`` and ``scored_history``, computing baselines across all sources.

    Each daily row comes from a single source, in priority order: latest export, records, history.
    """
    export_daily_df, sheet_checkins_df = run_concurrently(
        spark,
        partial(current_export_days, spark, exports, output),
        partial(land_sheets, spark, sheets, output),
    )
    daily_df = _merge_by_source_priority(
        export=export_daily_df,
        records=aggregate_daily_metrics(
            read_table(spark, records, schemas.RECORDS_SCHEMA)
        ),
        history=read_table(spark, history, schemas.DAILY_SCHEMA),
    )
    daily_df = write_table(
        nullify_non_finite_metrics(daily_df), folders.join_path(output, "unified_days")
    )
    checkins_df = read_table(spark, checkins, schemas.CHECKINS_SCHEMA).drop(
        "entered_at"
    )
    checkins_df = checkins_df.unionByName(
        sheet_checkins_df.drop("notes", "extras"), allowMissingColumns=True
    )
    scored_df = score_checkins(daily_df, checkins_df).drop("group_rows")
    scored_df = write_table(scored_df, folders.join_path(output, "scored_history"))
    row_counts = run_concurrently(
        spark, daily_df.count, checkins_df.count, scored_df.count
    )
    logger.info("Of %d days and %d check-ins, %d rows matched", *row_counts)
    return scored_df


def _merge_by_source_priority(**sources: DataFrame) -> DataFrame:
    """Keep each subject-day from the first source containing it, recorded in ``day_source``."""

    def tag_source(priority: int, name: str) -> DataFrame:
        day = F.struct(
            F.lit(priority).alias("rank"),
            F.lit(name).alias("day_source"),
            *schemas.METRICS
        )
        return sources[name].select(*schemas.DAY_KEY, day.alias("day"))

    candidates_df = reduce(
        lambda acc, df: acc.union(df), starmap(tag_source, enumerate(sources))
    )
    deduplicated_df = candidates_df.groupBy(*schemas.DAY_KEY).agg(
        F.min("day").alias("day")
    )
    return deduplicated_df.select(*schemas.DAY_KEY, "day.*").drop("rank")
