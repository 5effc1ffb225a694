"""Evaluate predictions against the rule-based labels, for any number of models at once.

Each metric first aggregates the predictions into a few counts per model. ``models_df`` has a
``model_name`` column; every model in it is reported even if it has no predictions.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainline.functions.numbers import ratio_or_zero, sum_if
from strainline.functions.rows import explode_rows
from strainline.model.classifier import probability
from strainline.operators.ordering import Grouping, with_running_totals
from strainline.schemas import RISK_LEVELS
from strainline.sources.scratch import materialize

MACRO_AVERAGE = "macro avg"
WEIGHTED_AVERAGE = "weighted avg"
_LABELS = [*RISK_LEVELS, MACRO_AVERAGE, WEIGHTED_AVERAGE]

# Probabilities equal to this many decimals tie, so floating-point error does not affect ranking.
_RANKING_DECIMALS = 9


def count_predictions(
    predictions_df: DataFrame, models_df: DataFrame | None = None
) -> DataFrame:
    """Count ``rows`` per model, true ``risk_level`` and ``predicted_level``."""
    return _count_per_model(
        predictions_df, models_df, F.col("risk_level"), F.col("predicted_level")
    )


def confusion_cells(counts_df: DataFrame) -> DataFrame:
    """Return each model's confusion matrix as nine rows, including cells with a zero count."""
    cells = explode_rows(
        {
            "actual_level": actual,
            "cell_level": predicted,
            "actual_index": i,
            "predicted_index": j,
        }
        for (i, actual), (j, predicted) in product(enumerate(RISK_LEVELS), repeat=2)
    )
    in_cell = (F.col("risk_level") == F.col("actual_level")) & (
        F.col("predicted_level") == F.col("cell_level")
    )
    return (
        counts_df.select("*", cells)
        .groupBy(
            "model_name",
            "actual_level",
            "cell_level",
            "actual_index",
            "predicted_index",
        )
        .agg(sum_if(in_cell, F.col("rows")).alias("row_count"))
        .withColumnRenamed("cell_level", "predicted_level")
        .sortWithinPartitions("model_name", "actual_index", "predicted_index")
    )


def report_levels(counts_df: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per model and level, with macro/weighted averages.

    A metric with a zero denominator is 0. Every row also includes the model's accuracy.
    """
    level = F.col("level")
    row_count = F.col("rows")
    support = F.col("support")
    is_actual = F.col("risk_level") == level
    is_predicted = F.col("predicted_level") == level
    true_positives = sum_if(is_actual & is_predicted, row_count)
    actual_count = sum_if(is_actual, row_count)
    predicted_count = sum_if(is_predicted, row_count)
    metrics = {
        "precision": ratio_or_zero(true_positives, predicted_count),
        "recall": ratio_or_zero(true_positives, actual_count),
        "f1": ratio_or_zero(2 * true_positives, predicted_count + actual_count),
    }
    model_window = Window.partitionBy("model_name")
    accuracy = ratio_or_zero(
        F.sum("right").over(model_window), F.sum(support).over(model_window)
    )
    label_weights = explode_rows(
        [
            {"label": level, "weight": 1},
            {"label": MACRO_AVERAGE, "weight": 1},
            {"label": WEIGHTED_AVERAGE, "weight": support},
        ]
    )

    def weighted_mean(name: str) -> Column:
        return ratio_or_zero(
            F.sum(F.col(name) * F.col("weight")), F.sum("weight")
        ).alias(name)

    return (
        counts_df.withColumn("level", F.explode(F.lit(list(RISK_LEVELS))))
        .groupBy("model_name", "level")
        .agg(
            true_positives.alias("right"),
            actual_count.alias("support"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .withColumn("accuracy", accuracy)
        .select("*", label_weights)
        .groupBy("model_name", "label")
        .agg(
            *map(weighted_mean, metrics),
            F.sum(support).alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
        .sortWithinPartitions(
            "model_name", F.array_position(F.lit(_LABELS), F.col("label"))
        )
    )


def summary_metrics(counts_df: DataFrame) -> DataFrame:
    """Return each model's test row count, accuracy, macro F1 and high-risk precision and recall."""

    def get_metric(name: str, label: str) -> Column:
        return F.max(F.when(F.col("label") == label, F.col(name)))

    return (
        report_levels(counts_df)
        .groupBy("model_name")
        .agg(
            get_metric("support", MACRO_AVERAGE).alias("test_rows"),
            get_metric("accuracy", MACRO_AVERAGE).alias("accuracy"),
            get_metric("f1", MACRO_AVERAGE).alias("macro_f1"),
            get_metric("precision", "high").alias("high_precision"),
            get_metric("recall", "high").alias("high_recall"),
        )
    )


def alert_curve(
    predictions_df: DataFrame, models_df: DataFrame | None = None
) -> DataFrame:
    """Compute alert counts, precision and recall at high-risk probability thresholds of 1-99%."""
    p_high = probability("high")
    # Scaling by 100 is inexact, so compare directly to find the highest threshold reached.
    nearest_percent = F.rint(p_high * 100)
    max_threshold = (
        F.when(p_high >= nearest_percent / 100, nearest_percent)
        .otherwise(nearest_percent - 1)
        .alias("reached")
    )
    actual_high = (F.col("risk_level") == "high").alias("truly_high")
    is_alert = F.col("reached") >= F.col("threshold_percent")
    is_high = F.col("truly_high")
    row_count = F.col("rows")
    true_positives = sum_if(is_alert & is_high, row_count)
    false_positives = sum_if(is_alert & ~is_high, row_count)
    false_negatives = sum_if(~is_alert & is_high, row_count)
    return (
        _count_per_model(predictions_df, models_df, actual_high, max_threshold)
        .withColumn("threshold_percent", F.explode(F.sequence(F.lit(1), F.lit(99))))
        .groupBy("model_name", "threshold_percent")
        .agg(
            true_positives.alias("caught"),
            false_positives.alias("false_alarms"),
            false_negatives.alias("missed"),
            ratio_or_zero(true_positives, true_positives + false_positives).alias(
                "precision"
            ),
            ratio_or_zero(true_positives, true_positives + false_negatives).alias(
                "recall"
            ),
        )
    )


def calibration_curve(predictions_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare mean predicted high-risk probability with the observed rate, per model and bin.

    Class-balanced training overestimates the minority class, so this shows the actual rate that
    each predicted probability corresponds to.
    """
    p_high = probability("high")
    bin_index = (
        F.least(F.floor(p_high * num_bins), F.lit(num_bins - 1))
        .cast("int")
        .alias("band")
    )
    return predictions_df.groupBy("model_name", bin_index).agg(
        F.count("*").alias("row_count"),
        F.avg(p_high).alias("mean_p_high"),
        (F.count_if(F.col("risk_level") == "high") / F.count("*")).alias("high_share"),
    )


def ranking_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute each model's ROC AUC and average precision for the high-risk level.

    Ties count as half in the ROC AUC. Both metrics are exact, and null if undefined.
    """
    is_high = F.col("risk_level") == "high"
    sort_key = (-F.round(probability("high"), _RANKING_DECIMALS)).alias("doubt")
    counts_df = predictions_df.groupBy("model_name", sort_key).agg(
        F.count_if(is_high).alias("high"), F.count_if(~is_high).alias("other")
    )
    counts_df = materialize(counts_df, "ranking")
    model_grouping = Grouping.measure(counts_df, "model_name")
    positives = F.col("high")
    negatives = F.col("other")
    true_positives = F.col("running_high")
    concordant_pairs = F.sum(negatives * (true_positives - positives / 2))
    precision = true_positives / (true_positives + F.col("running_other"))
    return (
        with_running_totals(counts_df, model_grouping, "doubt", ["high", "other"])
        .groupBy("model_name")
        .agg(
            F.sum(positives + negatives).alias("test_rows"),
            F.sum(positives).alias("high_rows"),
            F.try_divide(
                F.try_divide(concordant_pairs, F.sum(positives)), F.sum(negatives)
            ).alias("roc_auc"),
            F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
                "average_precision"
            ),
        )
    )


def _count_per_model(
    predictions_df: DataFrame, models_df: DataFrame | None, *keys: Column
) -> DataFrame:
    counts_df = predictions_df.groupBy("model_name", *keys).agg(
        F.count("*").alias("rows")
    )
    if models_df is not None:
        placeholders_df = models_df.select("model_name", F.lit(0).alias("rows"))
        counts_df = counts_df.unionByName(placeholders_df, allowMissingColumns=True)
    return counts_df.repartition("model_name")
