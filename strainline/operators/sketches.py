"""Approximate cohort-wide statistics using mergeable sketches, which avoid shuffling raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.functions.numbers import parse_number
from strainline.functions.rows import with_pushdown_barrier
from strainline.functions.times import written_date

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# KLL sketches are exact up to this many values, with a rank error of about 0.02% beyond that.
_READING_SKETCH_SIZE = 16_384

# Theta sketches are exact up to 2**14 subjects, with a standard error of 0.8% beyond that.
_SUBJECT_SKETCH_BITS = 14

# Number of salt buckets in which a hot key's sketches are merged before the final merge.
_MERGE_BUCKETS = 32


def estimate_reading_quantiles(
    records_df: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate quantiles of the numeric readings per record type. Every estimate is an observed value.

    Each scan task sketches its own rows, and each type's sketches are then merged in two stages.
    """
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    merged_sketch = F.kll_merge_agg_double("sketch", _READING_SKETCH_SIZE)
    return (
        records_df.select(
            "record_type",
            with_pushdown_barrier(reading=parse_number(F.col("value_text"))),
        )
        .dropna()
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("record_type", "lane")
        .agg(F.kll_sketch_agg_double("reading", _READING_SKETCH_SIZE).alias("sketch"))
        .groupBy("record_type")
        .agg(
            F.kll_sketch_get_n_double(merged_sketch).alias("value_count"),
            F.kll_sketch_get_quantile_double(merged_sketch, probabilities).alias(
                "estimates"
            ),
        )
        .select(
            "record_type",
            "value_count",
            F.posexplode("estimates").alias("index", "estimate"),
        )
        .select(
            "record_type",
            F.lit(list(percentiles))[F.col("index")].alias("quantile_percent"),
            "value_count",
            "estimate",
        )
    )


def estimate_medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's value count, null count and approximate median in a single pass."""
    feature_stats = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.percentile_approx(name, 0.5, QUANTILE_ACCURACY).alias("median_estimate"),
        )
        for name in features
    )
    return df.agg(F.array(*feature_stats).alias("features")).select(
        F.inline("features")
    )


def estimate_active_subjects(
    records_df: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct subjects over trailing windows of days, for each date with records.

    Theta sketches retain the smallest hashes, so duplicates and row order do not affect estimates.
    """
    daily_sketches_df = (
        records_df.select(
            "subject_id", with_pushdown_barrier(date=written_date(F.col("start_date")))
        )
        .filter(F.col("date").isNotNull())
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("date", "lane")
        .agg(
            F.count("*").alias("records"),
            F.theta_sketch_agg("subject_id", _SUBJECT_SKETCH_BITS).alias("subjects"),
        )
        .groupBy("date")
        .agg(
            F.sum("records").alias("records"),
            F.theta_union_agg("subjects", _SUBJECT_SKETCH_BITS).alias("subjects"),
        )
    )
    day_offset = F.col("age")
    window_sketches = {
        size: F.theta_union_agg(
            F.when(day_offset < size, F.col("subjects")), _SUBJECT_SKETCH_BITS
        )
        for size in window_sizes
    }
    return (
        daily_sketches_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
        )
        .groupBy(F.date_add("date", day_offset).alias("local_date"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("records"))).alias("record_count"),
            *(
                F.theta_sketch_estimate(sketch).alias(f"active_{size}d")
                for size, sketch in window_sketches.items()
            ),
        )
        .filter(F.col("record_count").isNotNull())
    )
