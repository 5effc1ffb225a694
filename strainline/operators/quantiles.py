"""Exact quantiles for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainline.functions.rows import with_pushdown_barrier
from strainline.functions.statistics import interpolate_at
from strainline.operators.ordering import (
    Grouping,
    get_max_group_rows,
    with_running_totals,
)
from strainline.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Values are much smaller than full rows, so a task can hold this multiple of the group row limit.
_GROUPS_IN_MEMORY = 20

# Log-scale histogram bins ("cells") per factor of e, giving a relative bin width of about 0.4%.
_CELL_RESOLUTION = 256


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight_col: str | None = None,
) -> DataFrame:
    """Return ``value_count``, ``mean_value`` and exact, linearly interpolated quantiles per group.

    Values must be finite or null, and ``weight_col`` holds optional frequency weights. Groups with
    only nulls are omitted. ``df`` is scanned more than once and should be materialized.

    Spark's ``percentile`` collects a group's distinct values in a single task, so it is only used
    when the total number of values is small.
    """
    value, count = F.col("value"), F.col("count")
    values_df = df.filter(F.col(value_col).isNotNull()).select(
        *keys,
        F.col(value_col).alias("value"),
        (F.col(weight_col) if weight_col else F.lit(1)).alias("count"),
    )
    if _row_count_exceeds(values_df, _GROUPS_IN_MEMORY * get_max_group_rows(df)):
        return _quantiles_via_histogram(values_df, keys, quantiles)
    percentiles = F.percentile(value, list(quantiles.values()), count)
    return values_df.groupBy(*keys).agg(
        F.sum(count).alias("value_count"),
        (F.sum(count * value) / F.sum(count)).alias("mean_value"),
        *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
    )


def _row_count_exceeds(df: DataFrame, threshold: int) -> bool:
    """Check for more than ``threshold`` rows, scanning only as many partitions as needed."""
    return bool(df.select().offset(threshold).take(1))


def _quantiles_via_histogram(
    values_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles by sorting only the coarse histogram bins that contain the target ranks."""
    value = F.col("value")
    bin_id = (F.signum(value) * F.floor(F.log1p(F.abs(value)) * _CELL_RESOLUTION)).cast(
        "int"
    )
    values_df = values_df.select("*", with_pushdown_barrier(cell=bin_id))
    bin_keys = [*keys, "cell"]
    summary_cols = ["value_count", "mean_value"]
    positions = {name: (F.col("value_count") - 1) * q for name, q in quantiles.items()}

    bins_df = materialize(
        _find_cells_for_ranks(values_df, keys, list(positions.values())), "cells"
    )
    candidates_df = (
        values_df.join(bins_df, bin_keys)
        .groupBy(*bin_keys, *summary_cols, "before", "value")
        .agg(F.sum("count").alias("count"))
    )
    grouping = Grouping.measure(bins_df, *bin_keys, size=F.col("most_distinct"))
    ranked_df = with_running_totals(candidates_df, grouping, "value", ["count"])

    def value_at_rank(rank: Column) -> Column:
        return F.min(
            F.when(F.col("before") + F.col("running_count") > rank, F.col("value"))
        )

    quantile_cols = (
        interpolate_at(value_at_rank, position).alias(name)
        for name, position in positions.items()
    )
    return ranked_df.groupBy(*keys, *summary_cols).agg(*quantile_cols)


def _find_cells_for_ranks(
    values_df: DataFrame, keys: Sequence[str], positions: list[Column]
) -> DataFrame:
    """Return the histogram bins that contain the floor or ceiling of any zero-based position."""
    bin_count = F.col("size")
    preceding_count = F.col("before")
    max_distinct = F.when(F.min("value") == F.max("value"), 1).otherwise(F.count("*"))
    group_window = Window.partitionBy(*keys)
    contains_target_rank = F.lit(False)
    for position in positions:
        contains_target_rank |= (F.ceil(position) >= preceding_count) & (
            F.floor(position) < preceding_count + bin_count
        )
    return (
        values_df.groupBy(*keys, "cell")
        .agg(
            F.sum("count").alias("size"),
            F.sum(F.col("count") * F.col("value")).alias("value_sum"),
            max_distinct.alias("most_distinct"),
        )
        .withColumns(
            {
                "before": F.sum(bin_count).over(group_window.orderBy("cell"))
                - bin_count,
                "value_count": F.sum(bin_count).over(group_window),
                "mean_value": F.sum("value_sum").over(group_window)
                / F.sum(bin_count).over(group_window),
            }
        )
        .filter(contains_target_rank)
    )
