"""Per-subject classifiers, each trained and evaluated on that subject's history alone.

Most subjects are fitted within a single task. Those too large for one task use the same distributed
fit as the pooled classifier. Both paths share initialisation, stopping criteria and tie-breaking.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from strainline.model.evaluation import summary_metrics, count_predictions
from strainline.model.fitting import (
    FitResult,
    TrialSpec,
    to_feature_label_arrays,
    fit_trials,
    label_index,
    predict_held_out,
)
from strainline.model.objective import minimise
from strainline.model.split import MIN_ROWS, TEST, TRAIN, add_split_column
from strainline.operators.ordering import get_max_group_rows
from strainline.schemas import MODEL_FEATURES, MODEL_LEVEL_SCHEMA, RISK_LEVELS, to_ddl
from strainline.session import get_shuffle_partitions
from strainline.sources.scratch import (
    materialize,
    materialize_with_aggregates,
    create_scratch_folder,
)
from strainline.sources.tables import arrow_schema, read_table, create_small_table

# The status is trained, not_converged, too_few_rows, empty_feature or one_level.
PERSONAL_FITS_SCHEMA = {
    "subject_id": "bigint",
    "status": "string",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "objective": "double",
    "accuracy": "double",
    "high_recall": "double",
    "levels": f"array<struct<{to_ddl(MODEL_LEVEL_SCHEMA)}>>",
}

# Number of large subjects fitted together in the same passes over the data.
_SUBJECTS_PER_BATCH = 64


def fit_personal_models(scored_df: DataFrame) -> DataFrame:
    """Return one ``PERSONAL_FITS_SCHEMA`` row per subject. ``status`` explains any failed fit."""
    columns = ["subject_id", "group_rows", "split_name", "risk_level", *MODEL_FEATURES]
    is_large = F.col("group_rows") > max(get_max_group_rows(scored_df), MIN_ROWS)
    examples_df, stats = materialize_with_aggregates(
        add_split_column(scored_df).select(*columns),
        "examples",
        long_rows=F.count_if(is_large),
    )
    output_schema = arrow_schema(PERSONAL_FITS_SCHEMA)

    def fit_subject(history: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([_fit_subject_locally(history)], output_schema)

    fits_df = (
        examples_df.filter(~is_large)
        .select("subject_id", "split_name", label_index(), *MODEL_FEATURES)
        .repartition(get_shuffle_partitions(examples_df), "subject_id")
        .groupBy("subject_id")
        .applyInArrow(fit_subject, to_ddl(PERSONAL_FITS_SCHEMA))
    )
    return (
        fits_df.unionByName(_fit_large_subjects(examples_df.filter(is_large)))
        if stats["long_rows"]
        else fits_df
    )


def compare_with_pooled(examples_df: DataFrame) -> DataFrame:
    """Compare each subject's test accuracy under its personal and the pooled classifier."""
    (pooled_fit,) = fit_trials(examples_df, [TrialSpec()])
    pooled_fit.require_classifier()
    is_correct = F.col("predicted_level") == F.col("risk_level")
    pooled_df = (
        predict_held_out(examples_df, [pooled_fit])
        .groupBy("subject_id")
        .agg((F.count_if(is_correct) / F.count("*")).alias("pooled_accuracy"))
    )
    personal_df = fit_personal_models(examples_df).select(
        "subject_id",
        "status",
        "train_rows",
        "test_rows",
        F.col("accuracy").alias("own_accuracy"),
    )
    gain = F.col("own_accuracy") - F.col("pooled_accuracy")
    return personal_df.join(pooled_df, "subject_id").withColumn("gain", gain)


def _fit_subject_locally(history: pa.Table) -> dict:
    is_train = history["split_name"].to_numpy() == TRAIN
    base_row = {
        "subject_id": history["subject_id"][0].as_py(),
        "train_rows": np.count_nonzero(is_train),
        "test_rows": np.count_nonzero(~is_train),
    }
    if len(history) < MIN_ROWS:
        return {**base_row, "status": "too_few_rows"}

    values, labels = to_feature_label_arrays(history.filter(is_train))
    observed = {
        name: column[~np.isnan(column)] for name, column in zip(MODEL_FEATURES, values)
    }
    medians = {
        name: np.median(column) for name, column in observed.items() if len(column)
    }
    fit = FitResult(
        TrialSpec(), np.bincount(labels, minlength=len(RISK_LEVELS)), medians
    )
    if fit.obstacle:
        return {**base_row, **_summarise_fit(fit)}

    optimiser = minimise(fit.objective(), values, labels)
    fit.conclude(optimiser)
    values, labels = to_feature_label_arrays(history.filter(~is_train))
    is_correct = optimiser.objective.predict(optimiser.best, values) == labels
    high_risk_correct = is_correct[labels == RISK_LEVELS.index("high")]
    high_recall = high_risk_correct.mean() if len(high_risk_correct) else 0.0
    return {
        **base_row,
        **_summarise_fit(fit),
        "accuracy": is_correct.mean(),
        "high_recall": high_recall,
    }


def _fit_large_subjects(examples_df: DataFrame) -> DataFrame:
    spark = examples_df.sparkSession
    folder = create_scratch_folder(spark, "fits")
    subjects = examples_df.select("subject_id").distinct().toLocalIterator()
    for batch in batched(subjects, _SUBJECTS_PER_BATCH):
        fits_df = create_small_table(
            spark, _fit_subjects_distributed(examples_df, batch), PERSONAL_FITS_SCHEMA
        )
        fits_df.write.mode("append").parquet(folder)
    return read_table(spark, folder, PERSONAL_FITS_SCHEMA)


def _fit_subjects_distributed(
    examples_df: DataFrame, subjects: Sequence[Row]
) -> Iterator[dict]:
    ids = [subject.subject_id for subject in subjects]
    subject_split = F.concat_ws(" ", "subject_id", "split_name")
    batch_df = examples_df.filter(F.col("subject_id").isin(ids)).withColumn(
        "split_name", subject_split
    )
    batch_df = materialize(batch_df, "histories")
    fits = fit_trials(
        batch_df, [TrialSpec(str(i), (f"{i} {TRAIN}",), (f"{i} {TEST}",)) for i in ids]
    )
    metrics_df = summary_metrics(count_predictions(predict_held_out(batch_df, fits)))
    metrics_by_model = {metrics.model_name: metrics for metrics in metrics_df.collect()}
    for subject_id, fit in zip(ids, fits):
        metrics = metrics_by_model[fit.trial.name]
        yield {
            "subject_id": subject_id,
            "train_rows": sum(fit.level_rows),
            "test_rows": metrics.test_rows,
            "accuracy": None if fit.obstacle else metrics.accuracy,
            "high_recall": None if fit.obstacle else metrics.high_recall,
            **_summarise_fit(fit),
        }


def _summarise_fit(fit: FitResult) -> dict:
    levels = [level.as_row() for level in fit.classifier]
    return {"status": fit.status, "objective": fit.loss, "levels": levels}
