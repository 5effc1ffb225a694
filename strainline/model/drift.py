"""Measure feature drift between the training and test splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.functions.numbers import sum_if
from strainline.model.split import TEST, TRAIN, add_split_column
from strainline.operators.ordering import Grouping, with_running_totals
from strainline.schemas import MODEL_FEATURES
from strainline.sources.scratch import materialize
from strainline.sources.tables import create_small_table

# Round to this many decimals so floating-point summation order does not affect equality.
_DECIMALS = 6

_SPLITS = (TRAIN, TEST)


def measure_drift(scored_df: DataFrame) -> DataFrame:
    """Compute each feature's per-split counts and means and exact Kolmogorov-Smirnov distance."""
    value_counts_df = materialize(_aggregate_feature_values(scored_df), "tallies")
    is_not_null = F.col("value").isNotNull()

    def count_rows(split: str, condition: Column) -> Column:
        return sum_if(condition, F.col(split))

    feature_rows = ({"feature": name} for name in MODEL_FEATURES)
    placeholders_df = create_small_table(
        scored_df.sparkSession, feature_rows, {"feature": "string"}
    )
    summary_df = (
        value_counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            *(
                count_rows(split, is_not_null).alias(f"{split}_values")
                for split in _SPLITS
            ),
            *(
                count_rows(split, ~is_not_null).alias(f"{split}_nulls")
                for split in _SPLITS
            ),
            *(
                F.try_divide(
                    F.sum(f"{split}_sum"), count_rows(split, is_not_null)
                ).alias(f"{split}_mean")
                for split in _SPLITS
            ),
        )
    )

    non_null_df = value_counts_df.filter(is_not_null).select(
        "feature", "value", *_SPLITS
    )
    feature_grouping = Grouping.measure(non_null_df, "feature")
    cumulative_df = with_running_totals(non_null_df, feature_grouping, "value", _SPLITS)
    train_cdf, test_cdf = (F.try_divide(f"running_{s}", f"{s}_values") for s in _SPLITS)
    # The summary is safe to broadcast: it has one row for each of the six features.
    distances_df = (
        cumulative_df.join(F.broadcast(summary_df), "feature")
        .groupBy("feature")
        .agg(F.max(F.abs(train_cdf - test_cdf)).alias("ks_distance"))
    )
    return summary_df.join(distances_df, "feature", "left")


def _aggregate_feature_values(scored_df: DataFrame) -> DataFrame:
    """Compute each split's row count and unrounded sum per feature and rounded value."""
    aggregations = []
    for split in _SPLITS:
        in_split = F.col("split_name") == split
        aggregations.append(F.count_if(in_split).alias(split))
        aggregations.append(sum_if(in_split, F.col("exact")).alias(f"{split}_sum"))
    return (
        add_split_column(scored_df)
        .unpivot("split_name", list(MODEL_FEATURES), "feature", "exact")
        .groupBy("feature", F.round("exact", _DECIMALS).alias("value"))
        .agg(*aggregations)
    )
