"""Test end-to-end pipelines against the reference implementations of their steps."""

import numpy as np
import pytest

from strainline import schemas
from strainline.jobs.rule_sets import train_rule_sets
from strainline.plans import models, risk, uploads
from strainline.sources.warehouse import table_path
from tests.brute_force import (
    ReferenceObjective,
    split_train_test,
    parse_checkins,
    compute_latest_export_daily,
    load_labelled_examples,
)
from tests.building import FIRST_DAY_NOON, to_arrow_table, read_rows
from tests.comparing import assert_tables_equal, run_sql_definition, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("small_tasks")


def load_checkin_file_rows(warehouse: str) -> list[dict]:
    return [
        row
        for file in read_rows(warehouse, "checkin_files")
        for row in parse_checkins(file)
    ]


def score_checkins_in_order(
    warehouse: str, days: list[dict], checkins: list[dict]
) -> list[dict]:
    """Score check-ins that may lack IDs, preserving the other columns from both sides of the join."""
    sort_columns = (
        "local_date",
        "checkin_id",
        "fatigue",
        "soreness",
        "file_id",
        "line_no",
    )
    checkins = sorted(
        checkins,
        key=lambda row: [
            (row.get(name) is None, row.get(name)) for name in sort_columns
        ],
    )
    rows_with_ids = [
        {**row, "checkin_id": i, "entered_at": FIRST_DAY_NOON}
        for i, row in enumerate(checkins)
    ]
    days_by_key = {
        (day["subject_id"], day["local_date"]): day for day in reversed(days)
    }
    tables = to_arrow_table(
        [*days_by_key.values()], schemas.DAILY_SCHEMA
    ), to_arrow_table(rows_with_ids, schemas.CHECKINS_SCHEMA)
    scored = run_sql_definition(
        warehouse, "training_dataset", daily_history=tables[0], checkins=tables[1]
    )
    scored = scored.sort_by("checkin_id")
    row_numbers = scored.to_pandas().groupby("subject_id").cumcount() + 1
    return [
        days_by_key[row["subject_id"], row["local_date"]]
        | checkins[row.pop("checkin_id")]
        | row
        for row in scored.append_column("row_no", [row_numbers]).to_pylist()
    ]


def test_combined_dataset_preserves_notes_and_lineage_columns(spark, warehouse):
    days = compute_latest_export_daily(warehouse).to_pylist()
    result_df = uploads.files_to_combined_dataset(spark, warehouse)
    expected = score_checkins_in_order(
        warehouse, days, load_checkin_file_rows(warehouse)
    )
    assert_tables_equal(result_df, to_arrow_table(expected, dict(result_df.dtypes)))


def test_backfill_takes_each_day_from_highest_priority_source(spark, hostile):
    sources = {
        "export": compute_latest_export_daily(hostile),
        "records": run_sql_definition(hostile, "daily_metrics"),
        "history": run_sql_definition(hostile, "finite_days"),
    }
    days = [
        day | {"day_source": name}
        for name in sources
        for day in sources[name].to_pylist()
    ]
    expected = score_checkins_in_order(
        hostile, days, read_rows(hostile, "checkins") + load_checkin_file_rows(hostile)
    )
    result_df = risk.full_history_backfill(spark, hostile)
    assert_tables_equal(result_df, to_arrow_table(expected, dict(result_df.dtypes)))
    assert {row["day_source"] for row in expected} == set(sources)


def test_each_rule_set_trains_on_its_own_labels(spark, hostile):
    examples = load_labelled_examples(hostile).drop(columns="risk_level")
    labels = run_sql_definition(hostile, "rule_set_scoring").to_pandas()
    results = {
        row.rule_set: row
        for row in models.rules_to_evaluated_model(spark, hostile).collect()
    }
    assert set(results) == set(labels.rule_set)
    assert {row.status for row in results.values()} == {"trained", "one_level"}
    for rule_set, rule_set_labels in labels.groupby("rule_set"):
        train, test = split_train_test(
            examples.merge(rule_set_labels[["checkin_id", "risk_level"]])
        )
        assert results[rule_set][2:5] == (
            (rule_set_labels.risk_level == "high").sum(),
            len(train),
            len(test),
        )
        if train.risk_level.nunique() > 1:
            ReferenceObjective(train).assert_test_figures(
                results[rule_set].asDict(), test
            )
        else:
            assert set(results[rule_set][5:]) == {None}


def test_single_rule_set_with_too_few_rows_saves_no_model(spark, hostile, output):
    input_paths = [
        table_path(hostile, name)
        for name in ("daily_history", "checkins", "risk_rules")
    ]
    rule_set = read_rows(hostile, "risk_rules")[0]["rule_set"]
    results = train_rule_sets(
        spark, *input_paths, output, rule_set=rule_set, min_rows=10**6
    )
    assert to_sorted_tuples(results, "rule_set", "status", "accuracy") == [
        (rule_set, "too_few_rows", None)
    ]
    assert spark.read.parquet(f"{output}/models").isEmpty()


def test_personal_model_predictions_match_per_subject_reference(spark, hostile):
    examples = load_labelled_examples(hostile)
    predictions = (
        models.personal_model_scoring(spark, hostile).toPandas().set_index("checkin_id")
    )
    assert len(predictions) == len(examples)
    for subject, rows in examples.groupby("subject_id"):
        subject_predictions = predictions.loc[rows.checkin_id]
        assert list(subject_predictions.split_name) == list(rows.split_name)
        assert set(subject_predictions.status) == {
            {2: "empty_feature", 98: "too_few_rows"}.get(subject, "trained")
        }
        if set(subject_predictions.status) == {"trained"}:
            reference = ReferenceObjective(split_train_test(rows)[0])
            expected_probs = np.exp(reference.log_chances(reference.optimum(), rows))
            np.testing.assert_allclose(
                subject_predictions[[f"p_{level}" for level in reference.levels]],
                expected_probs,
                atol=1e-4,
            )
        else:
            assert (
                subject_predictions[["predicted_level", "p_low", "p_medium", "p_high"]]
                .isna()
                .all(axis=None)
            )
