"""Run labelling, alerting and training for multiple rule sets at once to compare thresholds."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline import schemas
from strainline.model import evaluation
from strainline.model.fitting import FitResult, TrialSpec, fit_trials, predict_held_out
from strainline.model.split import (
    MIN_ROWS,
    TEST,
    TRAIN,
    TRAIN_FRACTION,
    add_split_column,
)
from strainline.operators.features import build_combined_dataset
from strainline.operators.scoring import score_rule_sets
from strainline.sources.scratch import materialize, materialize_with_aggregates
from strainline.sources.tables import read_table, create_small_table, write_tables

_ROW_KEY = (*schemas.DAY_KEY, "checkin_id")
_OUTCOME_SCHEMA = {"rule_set": "string", "status": "string", "objective": "double"}
_PREDICTION_COUNTS_SCHEMA = dict.fromkeys(
    ("model_name", "risk_level", "predicted_level"), "string"
) | {"rows": "bigint"}


def train_rule_sets(
    spark: SparkSession,
    history: str,
    checkins: str,
    rules: str,
    output: str,
    rule_set: str = "",
    train_share: Fraction = TRAIN_FRACTION,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Generate alerts and train and evaluate a classifier for every rule set, or a selected one.

    Writes ``alerts``, ``models``, ``classification_report``, ``confusion_matrix`` and
    ``rule_set_results``. Returns ``rule_set_results``, whose status gives the reason if a rule set
    could not be trained. Each pass over the data processes all rule sets together.
    """
    rules_df = read_table(spark, rules, schemas.RISK_RULES_SCHEMA).dropna(
        subset="rule_set"
    )
    rules_df = rules_df.filter(F.col("rule_set") == rule_set) if rule_set else rules_df
    rule_set_names = sorted(
        row.rule_set for row in rules_df.select("rule_set").distinct().collect()
    )
    if rule_set and not rule_set_names:
        raise ValueError(f"{rules} has no set {rule_set}")

    daily_df = read_table(spark, history, schemas.DAILY_SCHEMA)
    combined_df = add_split_column(
        build_combined_dataset(
            daily_df, read_table(spark, checkins, schemas.CHECKINS_SCHEMA)
        ),
        train_share,
    )
    labelled_df, split_sizes = materialize_with_aggregates(
        score_rule_sets(
            combined_df, rules_df, [*_ROW_KEY, "split_name", *schemas.MODEL_FEATURES]
        ),
        "examples",
        **{split: F.count_if(F.col("split_name") == split) for split in (TRAIN, TEST)},
    )
    split_sizes = {
        split: size // max(len(rule_set_names), 1)
        for split, size in split_sizes.items()
    }
    examples_df = labelled_df.withColumn(
        "split_name", F.concat_ws(" ", "split_name", "rule_set")
    )
    trials = [
        TrialSpec(name, (f"{TRAIN} {name}",), (f"{TEST} {name}",))
        for name in rule_set_names
    ]
    fits = (
        fit_trials(examples_df, trials)
        if rule_set_names and sum(split_sizes.values()) >= min_rows
        else []
    )

    alerts_df = labelled_df.filter("risk_level = 'high'")
    prediction_counts_df = _evaluate_fits(
        examples_df, [fit for fit in fits if fit.classifier]
    )
    model_rows = (
        {"model_name": fit.trial.name, **level.as_row()}
        for fit in fits
        for level in fit.classifier
    )
    outcomes = [(fit.trial.name, fit.status, fit.loss) for fit in fits]
    outcomes = outcomes or [(name, "too_few_rows", None) for name in rule_set_names]
    outcomes = create_small_table(
        spark, (dict(zip(_OUTCOME_SCHEMA, row)) for row in outcomes), _OUTCOME_SCHEMA
    )
    output_tables = write_tables(
        output,
        alerts=alerts_df.select("rule_set", *_ROW_KEY, "risk_score", "fired_rules"),
        models=create_small_table(spark, model_rows, schemas.SAVED_MODELS_SCHEMA),
        classification_report=evaluation.report_levels(prediction_counts_df),
        confusion_matrix=evaluation.confusion_cells(prediction_counts_df),
        rule_set_results=_results(
            outcomes, alerts_df, split_sizes, prediction_counts_df
        ),
    )
    return output_tables["rule_set_results"]


def _evaluate_fits(examples_df: DataFrame, fits: Sequence[FitResult]) -> DataFrame:
    if not fits:
        return create_small_table(
            examples_df.sparkSession, [], _PREDICTION_COUNTS_SCHEMA
        )
    return materialize(
        evaluation.count_predictions(predict_held_out(examples_df, fits)), "tallies"
    )


def _results(
    outcomes_df: DataFrame,
    alerts_df: DataFrame,
    split_sizes: dict,
    prediction_counts_df: DataFrame,
) -> DataFrame:
    metrics_df = evaluation.summary_metrics(prediction_counts_df).withColumnRenamed(
        "model_name", "rule_set"
    )
    alert_counts_df = outcomes_df.join(
        alerts_df.groupBy("rule_set").count(), "rule_set", "left"
    )
    return alert_counts_df.join(metrics_df, "rule_set", "left").select(
        "rule_set",
        "status",
        F.zeroifnull("count").alias("alert_rows"),
        *(
            F.lit(size).cast("bigint").alias(f"{split}_rows")
            for split, size in split_sizes.items()
        ),
        "objective",
        "accuracy",
        "macro_f1",
        "high_precision",
        "high_recall",
    )
