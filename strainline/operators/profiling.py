"""Data profiling: null counts, distributions and correlations."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strainline.functions.rows import explode_rows
from strainline.functions.statistics import (
    null_counts,
    pair_count,
    pearson_correlation,
    sorted_array_quantile,
)
from strainline.operators.daily import (
    nullify_non_finite_metrics,
    collect_metric_series,
    unpivot_metrics,
)
from strainline.operators.outliers import implausible_day_counts
from strainline.operators.quantiles import QUARTILES, exact_quantiles
from strainline.schemas import METRICS


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, the total row count and its null count."""
    totals_df = df.agg(F.count("*").alias("row_count"), null_counts(df).alias("nulls"))
    column_profiles = explode_rows(
        {
            "column_name": name,
            "data_type": dtype,
            "row_count": F.col("row_count"),
            "null_count": F.col("nulls")[index],
        }
        for index, (name, dtype) in enumerate(df.dtypes)
    )
    return totals_df.select(column_profiles)


def first_days(
    daily_df: DataFrame, limit: int = 10, date: str = "local_date"
) -> DataFrame:
    """Return each subject's earliest ``limit`` rows. Expects one row per subject and date."""
    row_number = F.row_number().over(Window.partitionBy("subject_id").orderBy(date))
    return (
        daily_df.withColumn("day_no", row_number)
        .filter(F.col("day_no") <= limit)
        .drop("day_no")
    )


def summarize_subjects(type_counts_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return each subject's record and type counts, date coverage and data quality counts."""
    first_date = F.min("local_date")
    last_date = F.max("local_date")
    record_stats_df = type_counts_df.groupBy("subject_id").agg(
        F.sum("record_count").alias("record_count"),
        F.count("record_type").alias("type_count"),
    )
    day_stats_df = daily_df.groupBy("subject_id").agg(
        F.count("*").alias("day_count"),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        (F.datediff(last_date, first_date) + 1 - F.count("*")).alias(
            "missing_day_count"
        ),
        *(
            F.count_if(F.col(metric).isNull()).alias(f"{metric}_nulls")
            for metric in METRICS
        ),
        *implausible_day_counts(),
    )
    return record_stats_df.join(day_stats_df, "subject_id", "left").fillna(0)


def describe_subjects(daily_df: DataFrame) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles of each subject's metrics and dates.

    Dates are expressed as days since the Unix epoch and have a null standard deviation.
    """
    numeric_df = daily_df.withColumn(
        "local_date", F.unix_date("local_date").cast("double")
    )
    series, metric = F.col("series"), F.col("metric")
    return collect_metric_series(numeric_df, [*METRICS, "local_date"]).select(
        "subject_id",
        metric.alias("column_name"),
        F.size(series).cast("bigint").alias("value_count"),
        F.col("mean").alias("mean_value"),
        F.when(metric != "local_date", F.col("spread")).alias("std_value"),
        F.array_min(series).alias("min_value"),
        *(
            sorted_array_quantile(series, q).alias(name)
            for name, q in QUARTILES.items()
        ),
        F.array_max(series).alias("max_value"),
    )


def describe_cohort(daily_df: DataFrame) -> DataFrame:
    """Like ``describe_subjects``, but across all subjects. ``daily_df`` should be materialized."""
    values_df = nullify_non_finite_metrics(daily_df).unpivot(
        "subject_id", list(METRICS), "metric", "value"
    )
    all_metrics_df = daily_df.sparkSession.range(1).select(
        explode_rows({"metric": m} for m in METRICS)
    )
    subject_with_value = F.when(F.col("value").isNotNull(), F.col("subject_id"))
    stats_df = (
        values_df.unionByName(all_metrics_df, allowMissingColumns=True)
        .groupBy("metric")
        .agg(
            F.count_distinct(subject_with_value).alias("subject_count"),
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean_value"),
            F.stddev("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    quartiles_df = exact_quantiles(values_df, ["metric"], "value", QUARTILES).select(
        "metric", *QUARTILES
    )
    summary_df = stats_df.join(quartiles_df, "metric", "left")
    return summary_df.select(
        *stats_df.drop("max_value").columns, *QUARTILES, "max_value"
    )


def cohort_trend(daily_df: DataFrame) -> DataFrame:
    """Return the cohort's mean and exact quartiles per date and metric."""
    values_df = unpivot_metrics(daily_df)
    quartiles_df = exact_quantiles(
        values_df, ["local_date", "metric"], "metric_value", QUARTILES
    )
    return quartiles_df.withColumnRenamed("value_count", "subject_count")


def correlate_pairs(
    df: DataFrame,
    label_cols: Sequence[str],
    column_pairs: Mapping[tuple, tuple[str, str]],
) -> DataFrame:
    """Compute per-subject Pearson correlations for several column pairs in one pass.

    ``column_pairs`` maps each tuple of ``label_cols`` values to the two columns to correlate.
    """
    x, y = F.col("values")[0], F.col("values")[1]
    exploded_pairs = F.posexplode(
        F.array(*(F.array(*pair) for pair in column_pairs.values()))
    )
    label_exprs = (
        F.lit(list(label_values))[F.col("pair")] for label_values in zip(*column_pairs)
    )
    return (
        df.select("subject_id", exploded_pairs.alias("pair", "values"))
        .groupBy("subject_id", "pair")
        .agg(
            pair_count(x, y).alias("pair_count"),
            pearson_correlation(x, y).alias("correlation"),
        )
        .select(
            "subject_id",
            *(expr.alias(name) for expr, name in zip(label_exprs, label_cols)),
            "pair_count",
            "correlation",
        )
    )


def correlate_metrics(daily_df: DataFrame) -> DataFrame:
    """Return each subject's correlation matrix of the four metrics, with one row per cell."""
    column_pairs = {pair: pair for pair in combinations_with_replacement(METRICS, 2)}
    upper_triangle_df = correlate_pairs(
        nullify_non_finite_metrics(daily_df).repartition("subject_id"),
        ["a", "b"],
        column_pairs,
    )
    symmetric_pairs = F.explode(
        F.array_distinct(F.array(F.array("a", "b"), F.array("b", "a")))
    )
    return upper_triangle_df.withColumn("cell", symmetric_pairs).select(
        "subject_id",
        F.col("cell")[0].alias("metric_a"),
        F.col("cell")[1].alias("metric_b"),
        "pair_count",
        "correlation",
    )
