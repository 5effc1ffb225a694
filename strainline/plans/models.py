"""Queries for classifier preprocessing, training, inference and evaluation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strainline.jobs import end_to_end, rule_sets, training
from strainline.model import drift, evaluation, forecast, personal, studies
from strainline.model.classifier import (
    list_coefficients,
    predict_with_stored,
    probability,
)
from strainline.model.preparation import compute_class_weights
from strainline.model.split import is_training_row, split_by_time
from strainline.operators.sketches import estimate_medians
from strainline.plans.inputs import (
    stage_combined_csv,
    load_combined_rows,
    create_output_folder,
    load_scored_rows,
    stage_upload_folders,
)
from strainline.schemas import DAY_KEY, MODEL_FEATURES, RISK_LEVELS
from strainline.sources.scratch import materialize
from strainline.sources.warehouse import load, table_path

_ROW_KEY = (*DAY_KEY, "checkin_id")


def chronological_split(spark: SparkSession, warehouse: str) -> DataFrame:
    """Split each subject's rows chronologically into training (earlier) and test (later) sets."""
    row_positions = load_combined_rows(spark, warehouse).select(
        *_ROW_KEY, "row_no", "group_rows"
    )
    return split_by_time(row_positions).examples.withColumnRenamed(
        "group_rows", "subject_rows"
    )


def median_impute(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return features and labels, with missing features imputed from the training set medians."""
    split = split_by_time(load_scored_rows(spark, warehouse), min_rows=0)
    return training.fill_and_save(split, create_output_folder(spark)).select(
        "subject_id",
        "checkin_id",
        "split_name",
        *MODEL_FEATURES,
        "filled_count",
        "risk_level",
    )


def approx_feature_medians(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the training set's feature medians in a single pass."""
    train_df = load_scored_rows(spark, warehouse).filter(is_training_row())
    return estimate_medians(train_df, list(MODEL_FEATURES))


def balanced_class_weights(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return training row counts per risk level, and class weights to offset rare high-risk days."""
    return compute_class_weights(
        load_scored_rows(spark, warehouse).filter(is_training_row())
    )


def feature_drift(spark: SparkSession, warehouse: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test sets."""
    return drift.measure_drift(load_combined_rows(spark, warehouse))


def logistic_fit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fit the pooled classifier and return its saved coefficients and imputation values."""
    split = split_by_time(load_scored_rows(spark, warehouse), min_rows=0)
    return list_coefficients(training.fit_and_save(split, create_output_folder(spark)))


def predict_risk(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fit and save the pooled classifier, then return its predictions for the test set."""
    split = split_by_time(load_scored_rows(spark, warehouse), min_rows=0)
    model = training.fit_and_save(split, create_output_folder(spark))
    predictions = predict_with_stored(split.test, model)
    probability_cols = (probability(level).alias(f"p_{level}") for level in RISK_LEVELS)
    return predictions.select(
        *_ROW_KEY, "risk_level", "predicted_level", *probability_cols
    )


def train_and_evaluate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Train a pooled classifier and return its precision, recall and F1."""
    result = training.train_pooled(
        spark, stage_combined_csv(spark, warehouse), create_output_folder(spark)
    )
    return result.classification_report.drop("model_name")


def files_to_evaluated_model(spark: SparkSession, warehouse: str) -> DataFrame:
    """Train a classifier end to end from uploaded files and return its confusion matrix."""
    exports_path, sheets_path = stage_upload_folders(spark, warehouse)
    confusion_df = end_to_end.run_all(
        spark, exports_path, sheets_path, create_output_folder(spark)
    ).confusion_matrix
    actual_rows = (
        F.sum("row_count").over(Window.partitionBy("actual_level")).alias("actual_rows")
    )
    return confusion_df.select(
        "actual_level", "predicted_level", "row_count", actual_rows
    )


def train_personal_models(spark: SparkSession, warehouse: str) -> DataFrame:
    """Train one classifier per subject and return its metrics, or the reason it was skipped."""
    return training.fit_personal_and_save(
        load_scored_rows(spark, warehouse), create_output_folder(spark)
    )


def personal_model_scoring(spark: SparkSession, warehouse: str) -> DataFrame:
    """Train, save and reload each subject's classifier, then predict all of that subject's rows."""
    scored_df = materialize(load_scored_rows(spark, warehouse), "scored")
    output_path = create_output_folder(spark)
    training.fit_personal_and_save(scored_df, output_path)
    return training.predict_personal_and_save(scored_df, output_path, output_path)


def rules_to_evaluated_model(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the alert count and classifier metrics for each configured rule set."""
    input_paths = (
        table_path(warehouse, name)
        for name in ("daily_history", "checkins", "risk_rules")
    )
    return rule_sets.train_rule_sets(spark, *input_paths, create_output_folder(spark))


def personal_versus_pooled(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare each subject's personal classifier with the pooled classifier."""
    return personal.compare_with_pooled(
        split_by_time(load_scored_rows(spark, warehouse)).examples
    )


def saved_model_scoring(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each saved classifier's predictions for every row of the combined table."""
    combined_df = load_combined_rows(spark, warehouse)
    models = load(spark, warehouse, "saved_models")
    return training.predict_and_save(combined_df, models, create_output_folder(spark))


def confusion_matrix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each saved classifier's confusion matrix on the test set."""
    return evaluation.confusion_cells(
        evaluation.count_predictions(*_predict_test_rows(spark, warehouse))
    )


def classification_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each saved classifier's precision, recall and F1 on the test set."""
    return evaluation.report_levels(
        evaluation.count_predictions(*_predict_test_rows(spark, warehouse))
    )


def high_risk_threshold_curve(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return high-risk false negatives and false positives per alert threshold and saved classifier."""
    return evaluation.alert_curve(*_predict_test_rows(spark, warehouse))


def high_risk_calibration(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each saved classifier's calibration curve for the high-risk class."""
    predictions, _ = _predict_test_rows(spark, warehouse)
    return evaluation.calibration_curve(predictions)


def high_risk_ranking(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each saved classifier's exact ROC AUC and average precision for the high-risk class."""
    predictions, _ = _predict_test_rows(spark, warehouse)
    return evaluation.ranking_metrics(predictions)


def walk_forward_validation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the classifier's test metrics over four walk-forward folds."""
    return studies.cross_validate_walk_forward(load_scored_rows(spark, warehouse))


def unseen_subject_validation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the classifier's test metrics for subjects held out from training."""
    return studies.cross_validate_by_subject(load_scored_rows(spark, warehouse))


def regularization_search(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the validation loss at five regularization strengths and identify the best."""
    return studies.tune_penalty(load_scored_rows(spark, warehouse))


def feature_ablation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return test metrics with each feature removed in turn, and with both ratings removed."""
    return studies.ablate_features(load_scored_rows(spark, warehouse))


def next_day_risk_forecast(spark: SparkSession, warehouse: str) -> DataFrame:
    """Forecast the probability of next-day high risk for each subject's later dates."""
    return forecast.forecast_next_day(load_scored_rows(spark, warehouse))


def _predict_test_rows(
    spark: SparkSession, warehouse: str
) -> tuple[DataFrame, DataFrame]:
    """Return the saved classifiers' test set predictions and the saved models table."""
    models = load(spark, warehouse, "saved_models")
    test_df = load_scored_rows(spark, warehouse).filter(~is_training_row())
    return (
        predict_with_stored(test_df.select("risk_level", *MODEL_FEATURES), models),
        models,
    )
