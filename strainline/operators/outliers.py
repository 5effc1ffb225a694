"""Detect daily values that are physiologically implausible or outliers for the subject."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainline.functions.numbers import TOLERANCE, compare_with_tolerance
from strainline.functions.rows import explode_rows
from strainline.operators.daily import nullify_non_finite_metrics, collect_metric_series
from strainline.schemas import DAY_KEY, METRICS, to_ddl

# Physiologically plausible ranges for resting heart rate (bpm) and sleep (hours).
PLAUSIBLE_RANGES = {"resting_hr": (30, 120), "sleep_hours": (1, 16)}
_SHORT_NAMES = {"resting_hr": "hr", "sleep_hours": "sleep"}

_CLIP_STATS_SCHEMA = {
    "rounds": "int",
    "kept_count": "bigint",
    "removed_count": "bigint",
    "mean_value": "double",
    "std_value": "double",
    "min_value": "double",
    "max_value": "double",
}


def implausible_day_counts() -> list[Column]:
    """Return aggregates that count the days beyond each plausible bound, e.g. ``hr_below_30``."""
    return [
        F.count_if(compare_with_tolerance(F.col(metric), comparison, bound)).alias(
            f"{_SHORT_NAMES[metric]}_{side}_{bound}"
        )
        for metric, (low, high) in PLAUSIBLE_RANGES.items()
        for side, comparison, bound in (("below", "<", low), ("above", ">", high))
    ]


def flag_outliers(daily_df: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return values that are implausible or outside the subject's Tukey (IQR) fences."""
    value = F.col("metric_value")
    subject_window = Window.partitionBy("subject_id")
    quartile_cols = {
        f"{m}_quartiles": F.percentile(m, [0.25, 0.75]).over(subject_window)
        for m in METRICS
    }
    unpivoted_metrics = explode_rows(
        {
            "metric": metric,
            "metric_value": F.col(metric),
            "quartiles": F.col(quartile_col),
        }
        for metric, quartile_col in zip(METRICS, quartile_cols)
    )
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    low_fence = q1 - iqr_multiplier * (q3 - q1)
    high_fence = q3 + iqr_multiplier * (q3 - q1)
    is_implausible = F.lit(False)
    for metric, (low, high) in PLAUSIBLE_RANGES.items():
        is_implausible |= (F.col("metric") == metric) & ~value.between(low, high)
    return (
        nullify_non_finite_metrics(daily_df)
        .withColumns(quartile_cols)
        .select(*DAY_KEY, unpivoted_metrics)
        .select(
            *DAY_KEY,
            "metric",
            value,
            low_fence.alias("low_fence"),
            high_fence.alias("high_fence"),
            (
                compare_with_tolerance(value, "<", low_fence)
                | compare_with_tolerance(value, ">", high_fence)
            ).alias("unusual"),
            is_implausible.alias("implausible"),
        )
        .filter(F.col("unusual") | F.col("implausible"))
    )


def sigma_clip_by_subject(daily_df: DataFrame, num_sigmas: float = 3.0) -> DataFrame:
    """Return summary statistics per subject and metric after iterative sigma clipping.

    A series has at most one value per day, so it is clipped to convergence within a single task,
    which avoids one shuffle per iteration.
    """

    @F.arrow_udf(to_ddl(_CLIP_STATS_SCHEMA))
    def clip(series: pa.Array) -> pa.Array:
        return _sigma_clip_batch(series, num_sigmas)

    return (
        collect_metric_series(daily_df)
        .filter(F.size("series") > 0)
        .select("subject_id", "metric", clip("series").alias("clipped"))
        .select("subject_id", "metric", "clipped.*")
    )


def _sigma_clip_batch(series: pa.ListArray, num_sigmas: float) -> pa.StructArray:
    """Apply vectorized sigma clipping to a batch of sorted series."""
    values = series.flatten().to_numpy()
    lengths = series.value_lengths().to_numpy()
    series_ids = np.repeat(np.arange(len(series)), lengths)
    iterations = np.zeros(len(series), dtype=np.int32)
    while True:
        inlier_counts = np.bincount(series_ids)
        mean = np.bincount(series_ids, values) / inlier_counts
        deviation = np.abs(values - mean[series_ids])
        stddev = np.sqrt(
            np.bincount(series_ids, deviation**2) / np.maximum(inlier_counts - 1, 1)
        )
        is_outlier = deviation > num_sigmas * stddev[series_ids] + TOLERANCE
        if not is_outlier.any():
            break
        iterations[np.unique(series_ids[is_outlier])] += 1
        values = values[~is_outlier]
        series_ids = series_ids[~is_outlier]
    end_offsets = np.cumsum(inlier_counts)
    min_values = values[end_offsets - inlier_counts]
    max_values = values[end_offsets - 1]
    stddev = pa.array(stddev, mask=inlier_counts < 2)
    stats = [
        iterations,
        inlier_counts,
        lengths - inlier_counts,
        mean,
        stddev,
        min_values,
        max_values,
    ]
    return pa.StructArray.from_arrays(stats, list(_CLIP_STATS_SCHEMA))
