"""Model validation studies: cross-validation, feature ablation and penalty tuning."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.model.classifier import log_probability
from strainline.model.evaluation import summary_metrics, count_predictions
from strainline.model.fitting import (
    FitResult,
    TrialSpec,
    fit_trials,
    label_index,
    predict_held_out,
)
from strainline.model.split import (
    TEST,
    TRAIN,
    is_training_row,
    fraction_row_count,
    split_by_time,
)
from strainline.schemas import MODEL_FEATURES
from strainline.sources.scratch import materialize, materialize_with_aggregates
from strainline.sources.tables import create_small_table

PENALTIES = (1, 10, 100, 1000, 10000)

# Features to drop in each ablation, keyed by the name used in the report.
ABLATION_GROUPS = {
    "none": (),
    **{feature: (feature,) for feature in MODEL_FEATURES},
    "ratings": ("fatigue", "soreness"),
}

_TEST_METRICS = ("accuracy", "macro_f1", "high_recall")


def cross_validate_walk_forward(scored_df: DataFrame, folds: int = 4) -> DataFrame:
    """Split each history into ``folds`` + 1 periods; train on the first k and test on the next."""
    periods = [str(period) for period in range(1, folds + 2)]
    examples_df = _materialize_examples(
        scored_df, F.ceil(F.col("row_no") * len(periods) / F.col("group_rows"))
    )
    trials = [
        TrialSpec(str(k), tuple(periods[:k]), (periods[k],))
        for k in range(1, folds + 1)
    ]
    return _evaluate_fits(examples_df, fit_trials(examples_df, trials)).select(
        F.col("model_name").cast("int").alias("fold"),
        "train_rows",
        "test_rows",
        *_TEST_METRICS,
    )


def cross_validate_by_subject(scored_df: DataFrame, folds: int = 5) -> DataFrame:
    """Run grouped k-fold cross-validation, assigning subjects to folds by id modulo ``folds``."""
    fold_names = [str(fold) for fold in range(folds)]
    examples_df = _materialize_examples(scored_df, F.pmod("subject_id", F.lit(folds)))
    trials = [
        TrialSpec(name, tuple(n for n in fold_names if n != name), (name,))
        for name in fold_names
    ]
    subject_counts_df = examples_df.groupBy(
        F.col("split_name").alias("model_name")
    ).agg(F.count_distinct("subject_id").alias("test_subjects"))
    return subject_counts_df.join(
        _evaluate_fits(examples_df, fit_trials(examples_df, trials)), "model_name"
    ).select(
        F.col("model_name").cast("int").alias("fold"),
        "train_rows",
        "test_rows",
        "test_subjects",
        *_TEST_METRICS,
    )


def ablate_features(
    scored_df: DataFrame, ablation_groups: Mapping[str, Sequence[str]] = ABLATION_GROUPS
) -> DataFrame:
    """Refit without each group of features to measure its effect on the test metrics."""
    examples_df = split_by_time(scored_df).examples
    trials = [
        TrialSpec(name, features=tuple(f for f in MODEL_FEATURES if f not in omitted))
        for name, omitted in ablation_groups.items()
    ]
    return _evaluate_fits(examples_df, _fit_or_raise(examples_df, trials)).select(
        F.col("model_name").alias("left_out"),
        "feature_count",
        "test_rows",
        "objective",
        *_TEST_METRICS,
    )


def tune_penalty(
    scored_df: DataFrame, penalties: Sequence[int] = PENALTIES
) -> DataFrame:
    """Choose the penalty with the lowest loss on a chronological holdout of the training rows."""
    is_fit_row = F.col("row_no") <= fraction_row_count(
        fraction_row_count(F.col("group_rows"))
    )
    examples_df = _materialize_examples(
        scored_df.filter(is_training_row()), F.when(is_fit_row, TRAIN).otherwise(TEST)
    )
    fits = _fit_or_raise(
        examples_df, [TrialSpec(str(penalty), penalty=penalty) for penalty in penalties]
    )

    log_loss = -log_probability(F.col("risk_level"))
    level_weights = F.lit(fits[0].objective().level_weights.tolist())
    weight = F.when(log_loss.isNotNull(), level_weights[label_index()])
    validation_df = (
        predict_held_out(examples_df, fits)
        .groupBy("model_name")
        .agg(
            F.count("*").alias("validation_rows"),
            (F.sum(weight * log_loss) / F.sum(weight)).alias("validation_loss"),
        )
    )
    results_df = validation_df.join(
        _summarize_fits(examples_df, fits), "model_name"
    ).select(
        F.col("model_name").cast("int").alias("penalty"),
        F.col("train_rows").alias("fit_rows"),
        "validation_rows",
        "validation_loss",
        "coefficient_norm",
    )
    best_penalty = F.min_by("penalty", F.struct("validation_loss", -F.col("penalty")))
    results_df, best = materialize_with_aggregates(
        results_df, "penalties", penalty=best_penalty
    )
    return results_df.withColumn("chosen", F.col("penalty") == best["penalty"])


def _materialize_examples(scored_df: DataFrame, split: Column) -> DataFrame:
    split_name = split.cast("string").alias("split_name")
    examples_df = scored_df.select(
        "subject_id", split_name, "risk_level", *MODEL_FEATURES
    )
    return materialize(examples_df, "examples")


def _fit_or_raise(
    examples_df: DataFrame, trials: Sequence[TrialSpec]
) -> list[FitResult]:
    fits = fit_trials(examples_df, trials)
    for fit in fits:
        fit.require_classifier()
    return fits


def _summarize_fits(examples_df: DataFrame, fits: Sequence[FitResult]) -> DataFrame:
    schema = {
        "model_name": "string",
        "train_rows": "bigint",
        "feature_count": "int",
        "objective": "double",
        "coefficient_norm": "double",
    }
    rows = (
        {
            "model_name": fit.trial.name,
            "train_rows": sum(fit.level_rows),
            "feature_count": len(fit.trial.features),
            "objective": fit.loss,
            "coefficient_norm": math.hypot(
                *(w for level in fit.classifier for w in level.weights)
            ),
        }
        for fit in fits
    )
    return create_small_table(examples_df.sparkSession, rows, schema)


def _evaluate_fits(examples_df: DataFrame, fits: Sequence[FitResult]) -> DataFrame:
    """Return one row of test metrics per fit. Metrics are null if the fit has no classifier."""
    summary_df = _summarize_fits(examples_df, fits)
    metrics_df = summary_metrics(
        count_predictions(predict_held_out(examples_df, fits), summary_df)
    )
    was_fitted = F.col("objective").isNotNull()
    masked_metrics = {name: F.when(was_fitted, F.col(name)) for name in _TEST_METRICS}
    return metrics_df.join(summary_df, "model_name").withColumns(masked_metrics)
