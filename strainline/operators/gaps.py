"""Detect and fill date gaps for each subject, using ``lead`` to avoid a join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainline.operators.daily import nullify_non_finite_metrics
from strainline.operators.features import date_window
from strainline.schemas import METRICS


def fill_calendar(daily_df: DataFrame) -> DataFrame:
    """Return one row per date in each subject's date range, with null metrics for missing dates."""
    is_observed = F.col("offset") == 0
    return (
        nullify_non_finite_metrics(daily_df)
        .withColumn("gap_days", _days_missing_after())
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "gap_days")))
        .select(
            "subject_id",
            F.date_add("local_date", "offset").alias("local_date"),
            is_observed.alias("observed"),
            *(F.when(is_observed, F.col(metric)).alias(metric) for metric in METRICS),
        )
    )


def list_missing_days(daily_df: DataFrame) -> DataFrame:
    """Return each date missing from a subject's date range, with its gap's start and length."""
    unbounded_window = date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        daily_df.withColumn("gap_days", _days_missing_after())
        .filter(F.col("gap_days") > 0)
        .withColumn("subject_missing_days", F.sum("gap_days").over(unbounded_window))
        .withColumn("offset", F.explode(F.sequence(F.lit(1), "gap_days")))
        .select(
            "subject_id",
            F.date_add("local_date", "offset").alias("missing_date"),
            F.date_add("local_date", 1).alias("gap_start"),
            F.col("gap_days").cast("bigint"),
            "subject_missing_days",
        )
    )


def _days_missing_after() -> Column:
    return F.zeroifnull(
        F.datediff(F.lead("local_date").over(date_window()), "local_date") - 1
    )
