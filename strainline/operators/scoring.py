"""Rule-based scoring of overload risk."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from strainline import schemas
from strainline.functions.numbers import COMPARISONS, compare_with_tolerance, finite
from strainline.functions.rows import with_pushdown_barrier
from strainline.operators.checkins import get_last_n_rows, match_days_salted
from strainline.operators.features import (
    LOOKBACK_ROWS,
    add_features,
    build_combined_dataset,
)
from strainline.operators.paging import ConfigBatch, apply_in_batches
from strainline.sources.scratch import materialize
from strainline.sources.tables import read_table

# Minimum scores (inclusive) for the medium and high risk levels.
MEDIUM_RISK_THRESHOLD = 3
HIGH_RISK_THRESHOLD = 6

# Columns that a configured rule may reference.
RULE_INPUTS = (*schemas.METRICS, *schemas.CHECKIN_ANSWERS, *schemas.ROLLING_FEATURES)


@dataclass(frozen=True, order=True)
class Rule:
    """A rule that awards ``points`` when ``column`` satisfies ``comparison`` against ``threshold``."""

    name: str
    column: str
    comparison: str
    threshold: float
    points: int

    def fires(self) -> Column:
        """Return whether the rule fires. Null or non-finite inputs yield false, never null."""
        condition = compare_with_tolerance(
            finite(F.col(self.column)), self.comparison, self.threshold
        )
        return F.coalesce(condition, F.lit(False))


STANDARD_RULE_SET = "standard"

# Default rules. Heart rate is in beats per minute, HRV in ms and load in minutes.
STANDARD_RULES = (
    Rule("short_sleep", "sleep_hours", "<", 6, 2),
    Rule("high_fatigue", "fatigue", ">=", 8, 2),
    Rule("high_soreness", "soreness", ">=", 8, 2),
    Rule("raised_resting_hr", "resting_hr_diff_from_7d_mean", ">", 5, 1),
    Rule("suppressed_hrv", "hrv_diff_from_7d_mean", "<", -5, 1),
    Rule("high_load", "workout_load_3d_sum", ">", 120, 2),
)


def total_points(rules: Sequence[Rule]) -> Column:
    """Sum the points of the rules that fire."""
    rule_points = (F.when(rule.fires(), rule.points).otherwise(0) for rule in rules)
    return sum(rule_points, F.lit(0).cast("bigint"))


def score_to_risk_level(score: Column) -> Column:
    """Map a risk score to its risk level."""
    low, medium, high = schemas.RISK_LEVELS
    return (
        F.when(score >= HIGH_RISK_THRESHOLD, high)
        .when(score >= MEDIUM_RISK_THRESHOLD, medium)
        .otherwise(low)
    )


def add_risk(df: DataFrame, rules: Sequence[Rule] = STANDARD_RULES) -> DataFrame:
    """Add ``risk_score`` and ``risk_level``, skipping rules whose input column is missing."""
    applicable_rules = [rule for rule in rules if rule.column in df.columns]
    score = with_pushdown_barrier(risk_score=total_points(applicable_rules).cast("int"))
    scored_df = df.drop(*schemas.RISK_SCHEMA).select("*", score)
    return scored_df.withColumn("risk_level", score_to_risk_level(F.col("risk_score")))


def score_checkins(
    daily_df: DataFrame, checkins_df: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Join daily metrics with check-ins, add the rolling features and score every row."""
    return add_risk(build_combined_dataset(daily_df, checkins_df), rules)


def read_rules(spark: SparkSession, path: str, rule_set: str) -> Sequence[Rule]:
    """Read a rule set's valid rules from a rule table, or return ``STANDARD_RULES`` if no path is given."""
    if not path:
        if rule_set != STANDARD_RULE_SET:
            raise ValueError(f"The rule set {rule_set} needs a rule table")
        return STANDARD_RULES
    rules_df = read_table(spark, path, schemas.RISK_RULES_SCHEMA).filter(
        F.col("rule_set") == rule_set
    )
    if not (rules := _parse_valid_rules(rules_df.collect(), RULE_INPUTS)):
        raise ValueError(f"{path} has no usable rule in the set {rule_set}")
    return rules


def _parse_valid_rules(
    rule_rows: Sequence[Row], allowed_columns: Collection[str]
) -> list[Rule]:
    return sorted(
        Rule(row.rule_name, row.input_column, row.comparison, row.threshold, row.points)
        for row in rule_rows
        if None not in row.asDict().values()
        and row.input_column in allowed_columns
        and row.comparison in COMPARISONS
        and math.isfinite(row.threshold)
    )


def get_earliest_change_dates(changed_df: DataFrame) -> DataFrame:
    """Return the earliest date among each subject's changed rows as ``since``.

    The result is materialized because Spark only splits a skewed join if neither side is an aggregate.
    """
    earliest_df = changed_df.groupBy("subject_id").agg(
        F.min("local_date").alias("since")
    )
    return materialize(earliest_df.dropna(), "changes")


def rescore_since(
    daily_df: DataFrame,
    checkins_df: DataFrame,
    change_dates_df: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Incrementally rescore the rows on or after the dates from ``get_earliest_change_dates``.

    Older rows are only retained as lookback for the rolling windows, and subjects without
    changes are skipped.
    """
    # Daily rows are unique per subject and date, so unlike check-ins they are safe to join by subject.
    history_df = match_days_salted(
        daily_df.join(change_dates_df, "subject_id"), checkins_df
    )
    is_affected = F.col("local_date") >= F.col("since")
    # Each affected row forms its own group, so the row limit only prunes older rows.
    pruned_df = get_last_n_rows(
        history_df, LOOKBACK_ROWS, F.when(is_affected, F.col("checkin_id"))
    )
    features_df = add_features(materialize(pruned_df, "rescoring"))
    return add_risk(features_df.filter(is_affected), rules).drop(
        "since", "row_no", "group_rows"
    )


def score_rule_sets(
    df: DataFrame, rules_df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Score every row against each rule set in a rule table and list the rules that fired.

    Invalid rules, such as those that reference an unknown column, are skipped.
    """
    available_columns = set(RULE_INPUTS) & set(df.columns)

    def evaluate_rule_set(rule_set: str, rule_rows: Sequence[Row]) -> Column:
        rules = _parse_valid_rules(rule_rows, available_columns)
        fired_rules = F.concat_ws(
            ",", *(F.when(rule.fires(), rule.name) for rule in rules)
        )
        return F.struct(
            F.lit(rule_set).alias("rule_set"),
            total_points(rules).alias("risk_score"),
            fired_rules.alias("fired_rules"),
        )

    def score_batch(rule_sets: ConfigBatch) -> DataFrame:
        """Evaluate each rule set in its own step; one generated method would be too large for the JIT."""
        result_df = df
        result_cols = [f"verdict_{i}" for i in range(len(rule_sets))]
        for col_name, rule_set in zip(result_cols, rule_sets.items()):
            result_df = result_df.select(
                "*", with_pushdown_barrier(**{col_name: evaluate_rule_set(*rule_set)})
            )
        return result_df.select(*keep, F.inline(F.array(*result_cols)))

    level = score_to_risk_level(F.col("risk_score")).alias("risk_level")
    scored_df = apply_in_batches(rules_df, "rule_set", score_batch)
    return scored_df.select("rule_set", *keep, "risk_score", level, "fired_rules")
