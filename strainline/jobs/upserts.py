"""Incremental upsert jobs. Each job can be safely interrupted and rerun."""

import operator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline import schemas
from strainline.functions.times import utc_quarter
from strainline.operators.checkins import get_latest_per_day
from strainline.operators.daily import (
    nullify_non_finite_metrics,
    aggregate_daily_metrics,
)
from strainline.operators.scoring import (
    get_earliest_change_dates,
    rescore_since,
    score_checkins,
)
from strainline.schemas import CHECKIN_ANSWERS, DAY_KEY
from strainline.sources import folders
from strainline.sources.tables import read_table, write_table
from strainline.sources.versioned import KeyedTable

_STORED_DAYS_SCHEMA = {**schemas.DAILY_SCHEMA, "merge_action": "string"}
_STORED_SCORES_SCHEMA = {
    **schemas.DAY_KEY_SCHEMA,
    "checkin_id": "bigint",
    **schemas.RISK_SCHEMA,
    "old_risk_score": "int",
}
_CURRENT_CHECKIN_SCHEMA = {
    **schemas.DAY_KEY_SCHEMA,
    "checkin_id": "bigint",
    **schemas.CHECKINS_SCHEMA,
}
_STORED_CHECKINS_SCHEMA = {
    **_CURRENT_CHECKIN_SCHEMA,
    "batch_counts": "map<string, bigint>",
}


def get_days_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that ``merge_fresh_days`` maintains in the output directory."""
    return KeyedTable(
        spark, folders.join_path(output, "stored_days"), _STORED_DAYS_SCHEMA, DAY_KEY
    )


def merge_fresh_days(
    spark: SparkSession, history: str, records: str, output: str
) -> DataFrame:
    """Aggregate new records by day and upsert them into ``stored_days``, seeded from the history.

    An incoming day overwrites the entire stored row. Returns the table with this run's
    ``merge_action`` for each day.
    """
    table = get_days_table(spark, output)
    if table.next_version() == 0:
        history_df = nullify_non_finite_metrics(
            read_table(spark, history, schemas.DAILY_SCHEMA)
        )
        table.upsert(0, history_df.withColumn("merge_action", F.lit("inserted")))

    version = table.next_version()
    existing_df = table.read(version).select(
        *DAY_KEY, F.lit("updated").alias("merge_action")
    )
    incoming_df = aggregate_daily_metrics(
        read_table(spark, records, schemas.RECORDS_SCHEMA)
    )
    table.upsert(
        version,
        incoming_df.join(existing_df, DAY_KEY, "left").fillna(
            {"merge_action": "inserted"}
        ),
    )
    action = F.when(F.col("version") == version, F.col("merge_action")).otherwise(
        "kept"
    )
    return (
        table.read(with_version=True).withColumn("merge_action", action).drop("version")
    )


class LatestCheckinsTable:
    """A persisted table of the most recently entered check-in per subject and date.

    Each row tracks its check-in count per batch, so batches can be loaded in any order.
    Reloading a batch, even with additional rows, overwrites that batch's count.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _STORED_CHECKINS_SCHEMA, DAY_KEY)

    def load(self, batch_name: str, checkins: DataFrame) -> None:
        """Upsert one batch, skipping check-ins with a null date."""
        version = self._table.next_version()
        entry = F.struct("entered_at", "checkin_id", *CHECKIN_ANSWERS)
        batch_count = F.create_map(F.lit(batch_name), F.count("*")).alias("count")
        incoming_df = get_latest_per_day(checkins, batch_count).select(
            *DAY_KEY, entry.alias("arrived"), "count"
        )
        other_counts = F.map_filter(
            "batch_counts", lambda name, _: name != batch_name
        ).alias("others")
        min_date = checkins.agg(F.min("local_date")).first()[0]
        candidates_df = self._table.read(version).filter(
            F.col("local_date") >= min_date
        )
        existing_df = candidates_df.select(
            *DAY_KEY, entry.alias("stored"), other_counts
        )
        merged_df = incoming_df.join(existing_df, DAY_KEY, "left").select(
            *DAY_KEY,
            F.greatest("arrived", "stored").alias("entry"),
            F.coalesce(F.map_concat("others", "count"), "count").alias("batch_counts"),
        )
        self._table.upsert(version, merged_df.select("*", "entry.*"))

    def read(self) -> DataFrame:
        """Return the latest check-ins, with the total number entered per subject and date."""
        total = F.aggregate(
            F.map_values("batch_counts"), F.lit(0).cast("bigint"), operator.add
        )
        return self._table.read().select(
            *_CURRENT_CHECKIN_SCHEMA, total.alias("version_count")
        )


def apply_corrections(spark: SparkSession, checkins: str, output: str) -> DataFrame:
    """Upsert check-ins into ``current_checkins``, one batch per UTC quarter of ``entered_at``.

    Check-ins with a null date are quarantined in ``undated_checkins``.
    """
    checkins_df = read_table(spark, checkins, schemas.CHECKINS_SCHEMA)
    undated_df = checkins_df.filter(F.col("local_date").isNull())
    write_table(undated_df, folders.join_path(output, "undated_checkins"))

    table = LatestCheckinsTable(spark, folders.join_path(output, "current_checkins"))
    entered_micros = F.unix_micros("entered_at")
    quarters_df = checkins_df.groupBy(utc_quarter(F.col("entered_at"))).agg(
        F.min(entered_micros), F.max(entered_micros)
    )
    for quarter, *bounds in sorted(quarters_df.collect()):
        start, end = (F.timestamp_micros(F.lit(bound)) for bound in bounds)
        table.load(quarter, checkins_df.filter(F.col("entered_at").between(start, end)))
    return table.read()


def get_scores_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that ``rescore_arrivals`` maintains in the output directory."""
    return KeyedTable(
        spark,
        folders.join_path(output, "stored_scores"),
        _STORED_SCORES_SCHEMA,
        ["checkin_id"],
    )


def rescore_arrivals(
    spark: SparkSession, history: str, checkins: str, cutoff: datetime, output: str
) -> DataFrame:
    """Incrementally update ``stored_scores`` with check-ins entered at or after the cutoff.

    The table is seeded with the scores as of the cutoff. A backdated check-in shifts the windows
    of later rows, so those are rescored too. Returns the table with this run's ``merge_action``
    for each row.
    """
    history_df = read_table(spark, history, schemas.DAILY_SCHEMA)
    checkins_df = read_table(spark, checkins, schemas.CHECKINS_SCHEMA)
    is_new = F.col("entered_at") >= cutoff
    table = get_scores_table(spark, output)
    if table.next_version() == 0:
        initial_df = score_checkins(history_df, checkins_df.filter(~is_new))
        table.upsert(0, initial_df.withColumn("old_risk_score", F.lit(None)))

    version = table.next_version()
    score = F.col("risk_score")
    old_score = F.col("old_risk_score")
    existing_df = table.read(version).select(
        "checkin_id", score.alias("old_risk_score")
    )
    rescored_df = rescore_since(
        history_df, checkins_df, get_earliest_change_dates(checkins_df.filter(is_new))
    )
    joined_df = rescored_df.join(existing_df, "checkin_id", "left")
    table.upsert(version, joined_df.filter(~score.eqNullSafe(old_score)))

    is_unchanged = F.col("version") < version
    action = (
        F.when(is_unchanged, "kept")
        .when(old_score.isNull(), "inserted")
        .otherwise("rescored")
    )
    return (
        table.read(with_version=True)
        .withColumn("merge_action", action)
        .withColumn("old_risk_score", F.when(is_unchanged, score).otherwise(old_score))
        .drop("version")
    )
