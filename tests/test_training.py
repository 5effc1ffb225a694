"""Test fitted classifiers against a reference solver and Spark MLlib."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from strainline import schemas
from strainline.jobs.training import (
    apply_models,
    fill_and_save,
    fit_and_save,
    fit_personal_and_save,
    train_personal,
)
from strainline.model.classifier import (
    list_coefficients,
    predict_with_stored,
    probability,
)
from strainline.model.fitting import TrialSpec, fit_trials
from strainline.model.preparation import compute_class_weights
from strainline.model.split import split_by_time
from strainline.model.studies import tune_penalty, cross_validate_walk_forward
from strainline.operators.ordering import GROUP_ROWS_SETTING
from strainline.plans import models
from strainline.plans.inputs import stage_combined_csv
from strainline.schemas import MODEL_FEATURES, RISK_LEVELS
from strainline.session import unless_configured
from tests.brute_force import (
    ReferenceObjective,
    split_train_test,
    parse_checkins,
    compute_latest_export_daily,
    load_labelled_examples,
)
from tests.building import (
    FIRST_DAY_NOON,
    SMALL_TASK_ROWS,
    to_arrow_table,
    day,
    read_rows,
)
from tests.comparing import to_sorted_tuples


def make_subject_history(
    levels: list[str], subject: int = 1, **columns
) -> pd.DataFrame:
    """Build one subject's scored rows with the given risk levels and correlated features."""
    signal = np.array([RISK_LEVELS.index(level) for level in levels])
    noise = np.random.default_rng(subject).normal(
        size=(len(MODEL_FEATURES), len(levels))
    )
    position_columns = {"row_no": range(1, len(levels) + 1), "group_rows": len(levels)}
    id_columns = {
        "subject_id": subject,
        "local_date": map(day, position_columns["row_no"]),
        **position_columns,
    }
    features = dict(zip(MODEL_FEATURES, noise + signal / 2))
    return pd.DataFrame({**id_columns, "risk_level": levels, **features, **columns})


def extract_coefficients(terms: pd.DataFrame) -> np.ndarray:
    pivoted = terms.pivot(index="risk_level", columns="term", values="coefficient")
    return (
        pivoted.reindex(RISK_LEVELS).dropna()[["intercept", *MODEL_FEATURES]].to_numpy()
    )


def test_saved_coefficients_minimise_the_objective(spark, warehouse):
    reference = ReferenceObjective(
        split_train_test(load_labelled_examples(warehouse))[0]
    )
    terms = models.logistic_fit(spark, warehouse).toPandas()
    coefficients = extract_coefficients(terms)
    assert reference.loss(coefficients) == pytest.approx(
        reference.loss(reference.optimum()), rel=1e-9
    )
    assert coefficients[:, 0].sum() == pytest.approx(0, abs=1e-9)
    np.testing.assert_allclose(
        terms.fill_value, terms.term.map(reference.medians), atol=1e-9
    )


def test_predictions_match_reference(spark, warehouse):
    train, test = split_train_test(load_labelled_examples(warehouse))
    reference = ReferenceObjective(train)
    predictions = (
        models.predict_risk(spark, warehouse).toPandas().set_index("checkin_id")
    )
    assert sorted(predictions.index) == sorted(test.checkin_id)
    predictions = predictions.loc[test.checkin_id]
    expected_probs = np.exp(reference.log_chances(reference.optimum(), test))
    np.testing.assert_allclose(
        predictions[["p_low", "p_medium", "p_high"]], expected_probs, atol=1e-4
    )
    assert list(predictions.predicted_level) == list(reference.predict(test))
    assert list(predictions.risk_level) == list(test.risk_level)


def test_training_job_metrics_match_reference(spark, warehouse):
    train, test = split_train_test(load_labelled_examples(warehouse))
    report = models.train_and_evaluate(spark, warehouse).toPandas().set_index("label")
    assert set(report.index) == {*RISK_LEVELS, "macro avg", "weighted avg"}
    metrics = {
        "test_rows": report.support["weighted avg"],
        "accuracy": report.accuracy["low"],
        "macro_f1": report.f1["macro avg"],
        "high_recall": report.recall["high"],
    }
    ReferenceObjective(train).assert_test_figures(metrics, test)


def test_training_from_files_matches_reference_confusion_matrix(spark, warehouse):
    parsed_rows = [
        row
        for file in read_rows(warehouse, "checkin_files")
        for row in parse_checkins(file)
    ]
    parsed_rows.sort(
        key=lambda row: [
            (row[name] is None, row[name]) for name in ("fatigue", "soreness")
        ]
    )
    rows_with_ids = [
        {**row, "checkin_id": i, "entered_at": FIRST_DAY_NOON}
        for i, row in enumerate(parsed_rows)
    ]
    days = compute_latest_export_daily(warehouse)
    checkins = to_arrow_table(rows_with_ids, schemas.CHECKINS_SCHEMA)
    train, test = split_train_test(
        load_labelled_examples(warehouse, daily_history=days, checkins=checkins)
    )
    actual = test.risk_level
    predicted = ReferenceObjective(train).predict(test)
    assert to_sorted_tuples(
        models.files_to_evaluated_model(spark, warehouse)
    ) == sorted(
        (a, p, np.sum((actual == a) & (predicted == p)), np.sum(actual == a))
        for a in RISK_LEVELS
        for p in RISK_LEVELS
    )


def test_personal_models_match_per_subject_reference(spark, hostile, small_tasks):
    results = {
        row.subject_id: row
        for row in models.train_personal_models(spark, hostile).collect()
    }
    untrained_statuses = {
        subject: row.status
        for subject, row in results.items()
        if row.status != "trained"
    }
    assert untrained_statuses == {2: "empty_feature", 98: "too_few_rows"}
    for subject, rows in load_labelled_examples(hostile).groupby("subject_id"):
        train, test = split_train_test(rows)
        if subject in untrained_statuses:
            assert results[subject][2:] == (len(train), len(test), None, None, None)
        else:
            ReferenceObjective(train).assert_test_figures(
                results[subject].asDict(), test
            )


def test_personal_models_are_saved_for_trained_subjects_only(
    spark, small_tasks, output
):
    histories = [
        make_subject_history(["low"] * 20, subject=1),
        make_subject_history(["low"] * 100, subject=2),
        make_subject_history(["low", "high"] * 10, subject=3),
        make_subject_history(["medium", "high"] * 50, subject=4),
        make_subject_history(["low", "high"] * 9 + ["low"], subject=5),
    ]
    results = fit_personal_and_save(spark.createDataFrame(pd.concat(histories)), output)
    statuses = [
        status for _, status in to_sorted_tuples(results, "subject_id", "status")
    ]
    assert statuses == ["one_level", "one_level", "trained", "trained", "too_few_rows"]
    saved = to_sorted_tuples(
        spark.read.parquet(f"{output}/personal_models"), "subject_id", "risk_level"
    )
    assert saved == [(3, "high"), (3, "low"), (4, "high"), (4, "medium")]


def test_each_subject_is_evaluated_with_personal_and_pooled_models(spark, hostile):
    examples = load_labelled_examples(hostile)
    pooled_reference = ReferenceObjective(split_train_test(examples)[0])
    results = {
        row.subject_id: row
        for row in models.personal_versus_pooled(spark, hostile).collect()
    }
    assert set(results) == set(examples.subject_id)
    for subject, rows in examples.groupby("subject_id"):
        row, (train, test) = results[subject], split_train_test(rows)
        pooled_reference.assert_test_figures({"accuracy": row.pooled_accuracy}, test)
        if row.status == "trained":
            ReferenceObjective(train).assert_test_figures(
                {"accuracy": row.pooled_accuracy + row.gain}, test
            )
        else:
            assert row.gain is None


def test_overflow_in_one_subject_does_not_affect_others(spark, output):
    overflowing = make_subject_history(["low", "high"] * 10, subject=1)
    valid = make_subject_history(["low", "high"] * 10, 2)
    overflowing.loc[0, "sleep_hours"] = 1e200
    results = fit_personal_and_save(
        spark.createDataFrame(pd.concat([overflowing, valid])), output
    )
    metrics = results.where("subject_id = 2").first().asDict()
    ReferenceObjective(valid[:16]).assert_test_figures(metrics, valid[16:])


def test_single_task_and_distributed_fits_agree_with_extreme_outlier(spark, output):
    histories = [
        make_subject_history(["low", "medium", "low", "high"] * 25, subject)
        for subject in (1, 2)
    ]
    histories[0].loc[0, "fatigue"] = histories[1].loc[3, "fatigue"] = 1e11
    scored_df = spark.createDataFrame(pd.concat(histories))
    single_task_results = to_sorted_tuples(fit_personal_and_save(scored_df, output))
    with unless_configured(spark, {GROUP_ROWS_SETTING: SMALL_TASK_ROWS}):
        distributed_results = to_sorted_tuples(fit_personal_and_save(scored_df, output))
    assert [row[1] for row in single_task_results] == ["trained", "trained"]
    assert distributed_results == [pytest.approx(row) for row in single_task_results]


def test_saved_personal_models_reproduce_reported_accuracy(
    spark, hostile, small_tasks, output
):
    combined_path = stage_combined_csv(spark, hostile)
    reported_df = train_personal(spark, combined_path, output).where(
        "status = 'trained'"
    )
    predictions = apply_models(
        spark, combined_path, f"{output}/personal_models", output
    ).toPandas()
    test_predictions = split_train_test(load_labelled_examples(hostile))[1].merge(
        predictions, on=["subject_id", "checkin_id"]
    )
    accuracy = (
        (test_predictions.risk_level == test_predictions.predicted_level)
        .groupby(test_predictions.subject_id)
        .mean()
    )
    assert accuracy.to_dict() == pytest.approx(
        dict(to_sorted_tuples(reported_df, "subject_id", "accuracy"))
    )


def test_walk_forward_folds(spark, warehouse):
    examples = load_labelled_examples(warehouse)
    results = {
        row.fold: row
        for row in models.walk_forward_validation(spark, warehouse).collect()
    }
    assert sorted(results) == [1, 2, 3, 4]
    for fold, row in results.items():
        train_mask, next_train_mask = (
            examples.row_no * 5 <= k * examples.subject_rows for k in (fold, fold + 1)
        )
        ReferenceObjective(examples[train_mask]).assert_test_figures(
            row.asDict(), examples[next_train_mask & ~train_mask]
        )


def test_unseen_subject_folds(spark, warehouse):
    examples = load_labelled_examples(warehouse)
    results = {
        row.fold: row
        for row in models.unseen_subject_validation(spark, warehouse).collect()
    }
    assert set(results) == set(examples.subject_id % 5)
    for fold, row in results.items():
        test_mask = examples.subject_id % 5 == fold
        assert row.test_subjects == examples[test_mask].subject_id.nunique()
        ReferenceObjective(examples[~test_mask]).assert_test_figures(
            row.asDict(), examples[test_mask]
        )


def test_ablation_refits_without_each_feature(spark, warehouse):
    train, test = split_train_test(load_labelled_examples(warehouse))
    results = {
        row.left_out: row for row in models.feature_ablation(spark, warehouse).collect()
    }
    assert set(results) == {"none", "ratings", *MODEL_FEATURES}
    for name, row in results.items():
        dropped_features = ["fatigue", "soreness"] if name == "ratings" else [name]
        remaining_features = tuple(
            feature for feature in MODEL_FEATURES if feature not in dropped_features
        )
        assert row.feature_count == len(remaining_features)
        ReferenceObjective(train, remaining_features).assert_test_figures(
            row.asDict(), test
        )


def test_penalty_search_takes_validation_set_from_training_rows(spark, warehouse):
    train, _ = split_train_test(load_labelled_examples(warehouse))
    fit_mask = train.row_no <= train.subject_rows * 4 // 5 * 4 // 5
    results = models.regularization_search(spark, warehouse).collect()
    assert sorted(row.penalty for row in results) == [1, 10, 100, 1000, 10000]
    assert [row for row in results if row.chosen] == [
        min(results, key=lambda row: row.validation_loss)
    ]
    for row in results:
        reference = ReferenceObjective(train[fit_mask], penalty=row.penalty)
        validation = train[~fit_mask]
        optimum = reference.optimum()
        weighted_labels = reference.weighted_truth(validation)
        loss = (
            -np.sum(weighted_labels * reference.log_chances(optimum, validation))
            / weighted_labels.sum()
        )
        expected = (
            fit_mask.sum(),
            len(validation),
            loss,
            np.linalg.norm(optimum[:, 1:]),
        )
        assert row[1:5] == pytest.approx(expected, rel=1e-3)


def test_coefficients_match_mllib(spark):
    split = split_by_time(
        spark.createDataFrame(
            make_subject_history(["low", "low", "medium", "high"] * 50)
        )
    )
    (fit,) = fit_trials(split.examples, [TrialSpec()])
    train_df = split.train.join(
        compute_class_weights(split.train), "risk_level"
    ).select(
        array_to_vector(F.array(*MODEL_FEATURES)).alias("features"),
        (F.array_position(F.lit(list(RISK_LEVELS)), F.col("risk_level")) - 1).alias(
            "label"
        ),
        "class_weight",
    )
    params = {"weightCol": "class_weight", "standardization": False, "tol": 1e-10}
    model = LogisticRegression(regParam=1 / split.train_rows, **params).fit(train_df)
    weights = [level.weights for level in fit.classifier]
    np.testing.assert_allclose(weights, model.coefficientMatrix.toArray(), atol=1e-3)


def test_binary_model_gives_log_odds_of_higher_risk_level(spark, output):
    history = make_subject_history(["medium", "medium", "high"] * 20)
    split = split_by_time(spark.createDataFrame(history))
    model = fit_and_save(split, output)
    terms = list_coefficients(model).toPandas()
    assert set(terms.risk_level) == {"high"}
    np.testing.assert_allclose(
        extract_coefficients(terms),
        ReferenceObjective(history[:48]).optimum(),
        atol=1e-4,
    )
    assert set(
        to_sorted_tuples(
            predict_with_stored(split.test, model).select(probability("low"))
        )
    ) == {(0,)}


@pytest.mark.parametrize(("rows", "sizes"), [(20, (16, 4)), (21, (16, 5))])
def test_split_rounds_train_size_down(spark, rows, sizes):
    split = split_by_time(spark.createDataFrame(make_subject_history(["low"] * rows)))
    assert (split.train_rows, split.test_rows) == sizes


def test_split_rejects_too_few_rows(spark):
    with pytest.raises(ValueError, match="at least 20 .* there are 19"):
        split_by_time(spark.createDataFrame(make_subject_history(["low"] * 19)))


def test_rejects_single_class_training_set(spark, output):
    scored_df = spark.createDataFrame(make_subject_history(["low"] * 16 + ["high"] * 4))
    with pytest.raises(ValueError, match="same risk level"):
        fit_and_save(split_by_time(scored_df), output)
    with pytest.raises(ValueError, match="same risk level"):
        tune_penalty(scored_df)


@pytest.mark.parametrize("job", [fit_and_save, fill_and_save])
def test_error_names_feature_without_training_values(spark, output, job):
    scored_df = spark.createDataFrame(make_subject_history(["low", "high"] * 10))
    null_train_fatigue_df = scored_df.withColumn(
        "fatigue", F.when(F.col("row_no") > 16, 5.0)
    )
    with pytest.raises(ValueError, match="value for fatigue"):
        job(split_by_time(null_train_fatigue_df), output)


def test_untrainable_fold_has_row_counts_and_null_metrics(spark):
    scored_df = spark.createDataFrame(
        make_subject_history(["low"] * 5 + ["high", "low"] * 10)
    )
    folds = to_sorted_tuples(cross_validate_walk_forward(scored_df))
    assert folds[0] == (1, 5, 5, None, None, None)
    assert None not in folds[1]


def test_imputes_nulls_with_training_median(spark, output):
    scored_df = spark.createDataFrame(
        make_subject_history(["low"] * 7, fatigue=[1.0, 2.0, 3.0, 4.0, 0.0, 99.0, 0.0])
    )
    filled_df = fill_and_save(
        split_by_time(scored_df.replace(0.0, None), min_rows=0), output
    )
    imputed_rows = to_sorted_tuples(
        filled_df.where("filled_count = 1"), "split_name", "fatigue"
    )
    assert imputed_rows == [("test", 2.5), ("train", 2.5)]
    assert ("fatigue", 2.5) in to_sorted_tuples(spark.read.parquet(f"{output}/medians"))
