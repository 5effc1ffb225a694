"""Preprocessing learned from the training data: median imputation and class weights."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.operators.quantiles import exact_quantiles
from strainline.schemas import MODEL_FEATURES


def count_feature_values(examples_df: DataFrame) -> DataFrame:
    """Count ``rows`` per split, ``feature`` and ``value``. Readings have low cardinality."""
    long_df = examples_df.unpivot(
        "split_name", list(MODEL_FEATURES), "feature", "value"
    )
    return long_df.groupBy(*long_df.columns).agg(F.count("*").alias("rows"))


def feature_medians(value_counts_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the exact ``median`` of each ``feature`` that has a value. Scans the input twice."""
    medians_df = exact_quantiles(
        value_counts_df, [*keys, "feature"], "value", {"median": 0.5}, "rows"
    )
    return medians_df.select(*keys, "feature", "median")


def require_medians(medians: Mapping[str, float], features: Sequence[str]) -> None:
    """Raise ``ValueError`` listing any features that have no median to impute with."""
    if missing := [name for name in features if name not in medians]:
        raise ValueError(f"No training row has a value for {', '.join(missing)}")


def impute_medians(examples_df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Replace null features with their medians, and count them per row in ``filled_count``."""
    require_medians(medians, list(MODEL_FEATURES))
    filled_count = sum(F.col(name).isNull().cast("int") for name in MODEL_FEATURES)
    return examples_df.withColumn("filled_count", filled_count).fillna(dict(medians))


def compute_class_weights(train_df: DataFrame) -> DataFrame:
    """Return each risk level's row count, frequency rank and balanced class weight."""
    counts_df = train_df.groupBy("risk_level").agg(F.count("*").alias("row_count"))
    levels_by_count_desc = F.sort_array(
        F.collect_list(F.struct(-F.col("row_count"), *counts_df.columns))
    )
    return (
        counts_df.agg(
            levels_by_count_desc.alias("levels"), F.avg("row_count").alias("even_share")
        )
        .select("even_share", F.posexplode("levels").alias("place", "level"))
        .select(
            "level.risk_level",
            "level.row_count",
            (F.col("place") + 1).alias("frequency_rank"),
            (F.col("even_share") / F.col("level.row_count")).alias("class_weight"),
        )
    )
