"""Tests for rolling features and risk rules, using hand-computed expected values."""

import math

from pyspark.sql import functions as F

from strainline import schemas
from strainline.operators.features import add_daily_features
from strainline.operators.paging import CONFIG_BATCH_SIZE
from strainline.operators.scoring import (
    STANDARD_RULES,
    Rule,
    add_risk,
    score_to_risk_level,
    score_rule_sets,
)
from tests.building import daily, make_dataframe
from tests.comparing import to_sorted_tuples

RULE_INPUTS_SCHEMA = {rule.column: "double" for rule in STANDARD_RULES}

# Rule input column -> (triggering boundary value, non-triggering boundary value, points).
RULE_BOUNDARY_CASES = {
    "sleep_hours": (5.9, 6.0, 2),
    "fatigue": (8.0, 7.5, 2),
    "soreness": (8.0, 7.5, 2),
    "resting_hr_diff_from_7d_mean": (5.1, 5.0, 1),
    "hrv_diff_from_7d_mean": (-5.1, -5.0, 1),
    "workout_load_3d_sum": (121.0, 120.0, 2),
}


def test_rules_trigger_past_threshold_and_ignore_null_and_non_finite_values(spark):
    cases = [
        {
            **{column: boundary[0] for column, boundary in RULE_BOUNDARY_CASES.items()},
            "expected": 10,
        }
    ]
    for column, (triggering, non_triggering, points) in RULE_BOUNDARY_CASES.items():
        cases.append({column: triggering, "expected": points})
        cases += [
            {column: v, "expected": 0}
            for v in (non_triggering, None, math.nan, math.inf, -math.inf)
        ]
    scored_df = add_risk(
        make_dataframe(spark, cases, {**RULE_INPUTS_SCHEMA, "expected": "int"})
    )
    assert scored_df.filter("risk_score IS DISTINCT FROM expected").collect() == []


def test_risk_level_changes_at_three_and_six_points(spark):
    levels = [
        level
        for _, level in to_sorted_tuples(
            spark.range(11).select("id", score_to_risk_level(F.col("id")))
        )
    ]
    assert levels == ["low"] * 3 + ["medium"] * 3 + ["high"] * 5


def test_applies_custom_rules_and_skips_rules_on_missing_columns(spark):
    rules = [
        Rule("tired", "fatigue", ">=", 5, 7),
        Rule("fever", "temperature", ">", 38, 3),
    ]
    scored_df = add_risk(
        make_dataframe(spark, [{"fatigue": 5.0}], {"fatigue": "double"}), rules
    )
    assert to_sorted_tuples(scored_df) == [(5.0, 7, "high")]


def test_rolling_windows_are_row_based_and_span_date_gaps(spark):
    metrics = [(0, 50, None), (1, None, 60), (2, 52, 60), (3, 60, 1)]
    metrics += [(19, None, None), (20, 58, None), (21, 70, None), (22, 60, 10)]
    daily_rows = [
        daily(n, resting_hr=heart_rate, workout_minutes=minutes)
        for n, heart_rate, minutes in metrics
    ]
    scored_df = add_risk(
        add_daily_features(make_dataframe(spark, daily_rows, schemas.DAILY_SCHEMA))
    ).orderBy("local_date")
    columns = [
        name
        for name in schemas.ROLLING_FEATURES
        if name.startswith(("resting", "workout"))
    ]
    assert scored_df.select(*columns, "risk_score").collect() == [
        (None, None, None, None, 0),
        (None, None, 60, 60, 0),
        (None, None, 120, 120, 0),
        (54, 6, 121, 121, 3),
        (54, None, 61, 121, 0),
        (55, 3, 1, 121, 0),
        (58, 12, None, 121, 1),
        (60, 0, 10, 131, 0),
    ]


def test_skips_rules_with_null_fields(spark):
    valid_rule = dict(
        zip(schemas.RISK_RULES_SCHEMA, ["set", "tired", "fatigue", ">", 1.0, 2])
    )
    incomplete_rules = [
        {**valid_rule, name: None}
        for name in schemas.RISK_RULES_SCHEMA
        if name != "rule_set"
    ]
    df = make_dataframe(spark, [{"fatigue": 5.0}], {"fatigue": "double"})
    scored_df = score_rule_sets(
        df,
        make_dataframe(
            spark, [valid_rule, *incomplete_rules], schemas.RISK_RULES_SCHEMA
        ),
        keep=[],
    )
    assert to_sorted_tuples(scored_df) == [("set", 2, "low", "tired")]


def test_large_rule_table_is_processed_in_batches(spark):
    rule_set_ids = range(CONFIG_BATCH_SIZE + 3)
    base_rule = {
        "rule_name": "tired",
        "input_column": "fatigue",
        "comparison": ">",
        "threshold": 1.0,
    }
    rules = [{**base_rule, "rule_set": f"{n:02}", "points": n} for n in rule_set_ids]
    df = make_dataframe(spark, [{"fatigue": 5.0}], {"fatigue": "double"})
    scored_df = score_rule_sets(
        df, make_dataframe(spark, rules, schemas.RISK_RULES_SCHEMA), keep=[]
    )
    assert to_sorted_tuples(scored_df, "rule_set", "risk_score") == [
        (f"{n:02}", n) for n in rule_set_ids
    ]
