"""Aggregate raw records into four metrics per subject and local day."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline import schemas
from strainline.functions.numbers import finite, parse_number
from strainline.functions.rows import with_pushdown_barrier, explode_rows
from strainline.functions.times import (
    SECONDS_PER_HOUR,
    parse_instant,
    seconds_between,
    utc_date,
    written_date,
)
from strainline.operators.records import is_asleep, is_type, filter_record_types
from strainline.schemas import DAY_KEY, METRICS

METRIC_TYPES = {
    "resting_hr": schemas.RESTING_HR_TYPE,
    "hrv": schemas.HRV_TYPE,
    "sleep_hours": schemas.SLEEP_TYPE,
    "workout_minutes": schemas.EXERCISE_TYPE,
}


def with_contribution(records_df: DataFrame) -> DataFrame:
    """Add each record's ``amount`` and the ``local_date`` it is attributed to.

    The amount is the numeric reading, or the duration in seconds for sleep. Readings use their
    start date and sleep uses its end date. The date is null if the record contributes to no metric.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    is_numeric = is_type(*schemas.NUMERIC_TYPES)
    amount = F.when(is_numeric, parse_number(F.col("value_text"))).when(
        is_asleep(), seconds_between(parse_instant(start), parse_instant(end))
    )
    end_day = F.substring(end, 1, 10).try_cast("date")
    local_date = F.when(is_numeric, written_date(start)).when(
        F.col("amount") > 0, end_day
    )
    return records_df.select("*", with_pushdown_barrier(amount=amount)).select(
        "*", with_pushdown_barrier(local_date=local_date)
    )


def get_contributions(records_df: DataFrame) -> DataFrame:
    """Return the records that contribute to a daily metric, with ``amount`` and ``local_date``."""
    candidates_df = records_df.filter(is_type(*schemas.NUMERIC_TYPES) | is_asleep())
    return with_contribution(candidates_df).filter(F.col("local_date").isNotNull())


def metric_aggregates(
    condition: Column | None = None, prefix: str = ""
) -> list[Column]:
    """Build the four metric aggregates over contributions, optionally filtered by ``condition``.

    A metric without records is null. Exercise records that are all unparseable sum to 0.
    """

    def metric_amount(metric: str, amount: Column) -> Column:
        is_metric_type = is_type(METRIC_TYPES[metric])
        return F.when(
            is_metric_type if condition is None else is_metric_type & condition, amount
        )

    amount = F.col("amount")
    metrics = {
        "resting_hr": F.avg(metric_amount("resting_hr", amount)),
        "hrv": F.avg(metric_amount("hrv", amount)),
        "sleep_hours": F.sum(metric_amount("sleep_hours", amount)) / SECONDS_PER_HOUR,
        "workout_minutes": F.sum(
            metric_amount("workout_minutes", F.zeroifnull(amount))
        ),
    }
    return [metric.alias(prefix + name) for name, metric in metrics.items()]


def aggregate_daily_metrics(records_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate metrics per subject, day and any ``extra_keys``, in one scan and one shuffle."""
    return (
        get_contributions(records_df)
        .groupBy(*DAY_KEY, *extra_keys)
        .agg(*metric_aggregates())
    )


def daily_series(records_df: DataFrame, metric: str) -> DataFrame:
    """Return one metric for the days that have records for it, reading only its record type."""
    return aggregate_daily_metrics(
        filter_record_types(records_df, METRIC_TYPES[metric])
    ).select(*DAY_KEY, metric)


def align_series(*series_dfs: DataFrame) -> DataFrame:
    """Merge daily series into one row per subject and day, keeping days present in any input."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), series_dfs
    )
    metrics = (F.max(name).alias(name) for name in union_df.drop(*DAY_KEY).columns)
    return union_df.groupBy(*DAY_KEY).agg(*metrics)


def aggregate_deduplicated_metrics(records_df: DataFrame) -> DataFrame:
    """Deduplicate re-uploaded records, then aggregate daily metrics and the dropped totals."""
    deduplicated_df = (
        filter_record_types(records_df, *schemas.DAILY_TYPES)
        .groupBy("subject_id", *schemas.RECORD_FIELDS)
        .agg((F.count("*") - 1).alias("surplus"))
    )

    def sum_duplicate_amounts(record_type: str) -> Column:
        return F.zeroifnull(
            F.sum(F.when(is_type(record_type), F.col("surplus") * F.col("amount")))
        )

    return (
        get_contributions(deduplicated_df)
        .groupBy(*DAY_KEY)
        .agg(
            *metric_aggregates(),
            F.sum("surplus").alias("dropped_records"),
            (sum_duplicate_amounts(schemas.SLEEP_TYPE) / SECONDS_PER_HOUR).alias(
                "dropped_sleep_hours"
            ),
            sum_duplicate_amounts(schemas.EXERCISE_TYPE).alias(
                "dropped_workout_minutes"
            ),
        )
    )


def restate_late_days(records_df: DataFrame, grace_days: int = 2) -> DataFrame:
    """For days with records arriving after the grace period, return on-time and restated metrics."""
    is_late = F.datediff(utc_date(F.col("received_at")), "local_date") > grace_days
    late = F.col("late")
    return (
        get_contributions(records_df)
        .withColumn("late", is_late)
        .groupBy(*DAY_KEY)
        .agg(
            F.count_if(~late).alias("on_time_records"),
            F.count_if(late).alias("late_records"),
            *metric_aggregates(~late, prefix="early_"),
            *metric_aggregates(),
        )
        .filter(F.col("late_records") > 0)
    )


def nullify_non_finite_metrics(daily_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite daily metrics with null."""
    return daily_df.withColumns({metric: finite(F.col(metric)) for metric in METRICS})


def unpivot_metrics(daily_df: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot to long format, with one ``metric`` and ``metric_value`` row per finite value.

    Unlike ``DataFrame.unpivot``, this preserves Spark's knowledge of the input partitioning.
    """
    metric_rows = explode_rows(
        {"metric": name, "metric_value": F.col(name)} for name in metrics
    )
    return daily_df.select(*DAY_KEY, metric_rows).filter(
        finite(F.col("metric_value")).isNotNull()
    )


def collect_metric_series(
    daily_df: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return the sorted ``series``, ``mean`` and ``spread`` (stddev) per subject and ``metric``.

    A subject has at most one value per day, so array size is bounded by the number of days.
    """
    metric_summaries = (
        F.struct(
            F.lit(name).alias("metric"),
            F.sort_array(F.collect_list(name)).alias("series"),
            F.avg(name).alias("mean"),
            F.stddev(name).alias("spread"),
        )
        for name in metrics
    )
    subjects_df = (
        nullify_non_finite_metrics(daily_df)
        .groupBy("subject_id")
        .agg(F.array(*metric_summaries).alias("metrics"))
    )
    return subjects_df.select("subject_id", F.inline_outer("metrics"))
