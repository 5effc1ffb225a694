"""Aggregation and diffing of exports, each of which is a full snapshot of a subject's records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.functions.numbers import sum_if
from strainline.functions.rows import explode_rows
from strainline.operators.daily import metric_aggregates, with_contribution
from strainline.operators.ordering import SkewAwareWindow
from strainline.schemas import DAY_KEY, METRICS, RECORD_FIELDS
from strainline.sources.exports import VALIDATION_COLUMNS, is_valid_export


def aggregate_exports(exports_df: DataFrame) -> DataFrame:
    """Aggregate each parsed export into daily metrics, plus one file-level row with a null date.

    A file's records share a partition, so they are aggregated by day before the shuffle.
    """
    records_with_sentinel = F.concat(F.array(F.lit(None)), "records")
    records_df = exports_df.select(
        *VALIDATION_COLUMNS, F.inline_outer(records_with_sentinel)
    )
    return (
        with_contribution(records_df)
        .groupBy(*VALIDATION_COLUMNS, "local_date")
        .agg(*metric_aggregates())
    )


def get_latest_exports(files_df: DataFrame) -> DataFrame:
    """Return each subject's most recently received export, breaking ties by highest export ID."""
    latest_export = F.max(F.struct("received_at", "export_id")).alias("newest")
    return (
        files_df.groupBy("subject_id")
        .agg(latest_export)
        .select("subject_id", "newest.*")
    )


def filter_to_latest_export(aggregated_df: DataFrame) -> DataFrame:
    """Filter the output of ``aggregate_exports`` to each subject's latest valid export."""
    valid_df = aggregated_df.filter(is_valid_export())
    files_df = valid_df.filter(F.col("local_date").isNull())
    return valid_df.join(
        get_latest_exports(files_df), ["subject_id", "export_id"], "left_semi"
    )


def to_daily_table(aggregated_df: DataFrame) -> DataFrame:
    """Convert aggregated exports to a daily table that includes each row's source ``export_id``."""
    return aggregated_df.filter(F.col("local_date").isNotNull()).select(
        *DAY_KEY, "export_id", *METRICS
    )


def add_previous_export_id(files_df: DataFrame) -> DataFrame:
    """Add ``previous_export_id``, the ID of the subject's previously received export."""
    export_window = SkewAwareWindow(
        keys=["subject_id"],
        order=[F.col("received_at"), F.col("export_id")],
        columns=lambda window: {"previous_export_id": F.lag("export_id").over(window)},
        lookback=1,
    )
    return export_window.add_to(files_df).drop("row_no", "group_rows")


def diff_export_records(
    records_df: DataFrame, export_history_df: DataFrame
) -> DataFrame:
    """Return the records added or removed by each export, with their count in ``copies``.

    Each record counts +1 for its own export and -1 for the next, so a single aggregation diffs
    all consecutive exports with null-safe equality.
    """
    next_exports_df = export_history_df.filter(
        F.col("previous_export_id").isNotNull()
    ).select(
        F.col("previous_export_id").alias("export_id"),
        F.col("export_id").alias("next_export_id"),
    )
    signed_entries = explode_rows(
        [
            {"export_id": F.col("export_id"), "sign": 1},
            {"export_id": F.col("next_export_id"), "sign": -1},
        ]
    )
    net_change = F.sum("sign")
    return (
        records_df.join(next_exports_df, "export_id", "left")
        .select("subject_id", *RECORD_FIELDS, signed_entries)
        .filter(F.col("export_id").isNotNull())
        .groupBy("export_id", "subject_id", *RECORD_FIELDS)
        .agg(
            F.when(net_change > 0, "added").otherwise("removed").alias("change"),
            F.abs(net_change).alias("copies"),
        )
        .filter(F.col("copies") > 0)
    )


def count_changes(changes_df: DataFrame, export_history_df: DataFrame) -> DataFrame:
    """Count the added, removed and unchanged records per export."""
    change_type = F.col("change")
    copies = F.col("copies")
    totals_df = changes_df.groupBy("export_id").agg(
        sum_if(change_type == "added", copies).alias("added"),
        sum_if(change_type == "removed", copies).alias("removed"),
    )
    return export_history_df.join(totals_df, "export_id", "left").select(
        "export_id",
        "subject_id",
        "previous_export_id",
        F.zeroifnull("added").alias("added_records"),
        F.zeroifnull("removed").alias("removed_records"),
        (F.col("record_count") - F.zeroifnull("added")).alias("unchanged_records"),
    )
