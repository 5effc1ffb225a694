"""Pipeline stage 3: train, save and evaluate classifiers on the combined CSV."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline import schemas
from strainline.jobs.combined import load_scored
from strainline.model.classifier import (
    predict_with_personal,
    predict_with_stored,
    probability,
    save_classifier,
)
from strainline.model.evaluation import (
    confusion_cells,
    report_levels,
    count_predictions,
)
from strainline.model.fitting import TrialSpec, fit_trials
from strainline.model.personal import fit_personal_models
from strainline.model.preparation import (
    feature_medians,
    impute_medians,
    count_feature_values,
)
from strainline.model.split import (
    MIN_ROWS,
    TRAIN_FRACTION,
    Split,
    split_by_time,
    add_split_column,
)
from strainline.operators.scoring import STANDARD_RULE_SET
from strainline.session import cached
from strainline.sources import folders
from strainline.sources.scratch import materialize
from strainline.sources.tables import (
    read_table,
    create_small_table,
    write_table,
    write_tables,
)


@dataclass(frozen=True)
class Evaluation:
    """Output tables from training one classifier. Field names match the table names."""

    split_sizes: DataFrame
    model: DataFrame
    classification_report: DataFrame
    confusion_matrix: DataFrame


def train_pooled(
    spark: SparkSession,
    combined: str,
    output: str,
    rules: str = "",
    rule_set: str = STANDARD_RULE_SET,
    train_share: Fraction = TRAIN_FRACTION,
    min_rows: int = MIN_ROWS,
) -> Evaluation:
    """Train, save and evaluate one classifier for all subjects using a chronological split.

    Labels come from ``rule_set`` in the ``rules`` table, or from the standard rules by default.
    Raises ``ValueError`` if there are too few rows, only one risk level or an all-null feature.
    """
    split = split_by_time(
        load_scored(spark, combined, rules, rule_set), train_share, min_rows
    )
    model_df = fit_and_save(split, output)
    split_sizes_df = split.examples.groupBy("split_name", "risk_level").agg(
        F.count("*").alias("row_count")
    )
    with cached(
        count_predictions(predict_with_stored(split.test, model_df))
    ) as prediction_counts_df:
        output_tables = write_tables(
            output,
            split_sizes=split_sizes_df,
            classification_report=report_levels(prediction_counts_df),
            confusion_matrix=confusion_cells(prediction_counts_df),
        )
    return Evaluation(model=model_df, **output_tables)


def fit_and_save(split: Split, output: str) -> DataFrame:
    """Fit the pooled classifier, write it to ``model``, and return the saved table."""
    (fit,) = fit_trials(split.examples, [TrialSpec()])
    spark = split.examples.sparkSession
    path = folders.join_path(output, "model")
    return save_classifier(spark, fit.require_classifier(), fit.trial.name, path)


def fill_and_save(split: Split, output: str) -> DataFrame:
    """Impute missing features in both splits with training-set medians, and write ``medians``."""
    with cached(count_feature_values(split.train)) as value_counts_df:
        median_rows = feature_medians(value_counts_df).collect()
    imputed_df = impute_medians(split.examples, dict(median_rows))
    schema = {"feature": "string", "median": "double"}
    medians_df = create_small_table(
        imputed_df.sparkSession, (row.asDict() for row in median_rows), schema
    )
    write_table(medians_df.coalesce(1), folders.join_path(output, "medians"))
    return imputed_df


def train_personal(
    spark: SparkSession,
    combined: str,
    output: str,
    rules: str = "",
    rule_set: str = STANDARD_RULE_SET,
) -> DataFrame:
    """Train and evaluate per-subject models, writing ``personal_models`` and ``personal_results``."""
    return fit_personal_and_save(load_scored(spark, combined, rules, rule_set), output)


def fit_personal_and_save(scored_df: DataFrame, output: str) -> DataFrame:
    """Fit and save per-subject models from scored rows, and return the saved results table."""
    fits_df = materialize(fit_personal_models(scored_df), "personal-fits")
    models_df = fits_df.select("subject_id", F.inline("levels"))
    output_tables = write_tables(
        output, personal_models=models_df, personal_results=fits_df.drop("levels")
    )
    return output_tables["personal_results"]


def apply_personal(
    spark: SparkSession, combined: str, trained: str, output: str
) -> DataFrame:
    """Write ``personal_predictions`` using the models in a ``train_personal`` output directory.

    All rows of subjects seen in training are kept, along with the subject's ``status``. Predictions
    are null for subjects without a classifier.
    """
    return predict_personal_and_save(load_scored(spark, combined), trained, output)


def predict_personal_and_save(
    scored_df: DataFrame, trained: str, output: str
) -> DataFrame:
    """Apply per-subject models to scored rows, and return the saved predictions table."""
    spark = scored_df.sparkSession
    status_schema = {"subject_id": "bigint", "status": "string"}
    statuses_df = read_table(
        spark, folders.join_path(trained, "personal_results"), status_schema
    )
    models_df = read_table(
        spark,
        folders.join_path(trained, "personal_models"),
        schemas.PERSONAL_MODELS_SCHEMA,
    )
    subject_models_df = statuses_df.join(models_df, "subject_id", "left")
    predictions_df = predict_with_personal(
        add_split_column(scored_df), subject_models_df
    )
    has_model = F.col("predicted_level").isNotNull()
    probability_cols = (
        F.when(has_model, probability(level)).alias(f"p_{level}")
        for level in schemas.RISK_LEVELS
    )
    predictions_df = predictions_df.select(
        *_get_row_key_columns(scored_df),
        "split_name",
        "status",
        "risk_level",
        "predicted_level",
        *probability_cols,
    )
    return write_table(
        predictions_df, folders.join_path(output, "personal_predictions")
    )


def apply_models(
    spark: SparkSession, combined: str, models: str, output: str
) -> DataFrame:
    """Apply every classifier in a model table to the combined CSV, and write ``predictions``.

    Personal models saved by ``train_personal`` are applied only to their own subject's rows.
    """
    folders.require_exists(spark, models)
    is_personal = "subject_id" in spark.read.parquet(models).columns
    schema = (
        schemas.PERSONAL_MODELS_SCHEMA if is_personal else schemas.SAVED_MODELS_SCHEMA
    )
    models_df = read_table(spark, models, schema)
    return predict_and_save(load_scored(spark, combined), models_df, output)


def predict_and_save(
    combined_df: DataFrame, models_df: DataFrame, output: str
) -> DataFrame:
    """Apply every model to the combined rows, and return the saved predictions table."""
    row_key = _get_row_key_columns(combined_df)
    predicted_level = F.col("predicted_level")
    predict_fn = (
        predict_with_personal
        if "subject_id" in models_df.columns
        else predict_with_stored
    )
    predictions_df = (
        predict_fn(combined_df.select(*row_key, *schemas.MODEL_FEATURES), models_df)
        .filter(predicted_level.isNotNull())
        .select(
            "model_name",
            *row_key,
            predicted_level,
            probability(predicted_level).alias("p_predicted"),
            probability("high").alias("p_high"),
        )
    )
    return write_table(predictions_df, folders.join_path(output, "predictions"))


def _get_row_key_columns(df: DataFrame) -> list[str]:
    candidate_cols = (*schemas.DAY_KEY, "checkin_id", "file_id", "line_no")
    return [name for name in candidate_cols if name in df.columns]
