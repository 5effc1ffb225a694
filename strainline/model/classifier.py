"""Persist linear risk-level classifiers as tables and run inference in the JVM."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.functions.rows import with_pushdown_barrier, explode_rows
from strainline.operators.ordering import Grouping
from strainline.operators.paging import ConfigBatch, apply_in_batches
from strainline.schemas import (
    FILL_COLUMNS,
    MODEL_FEATURES,
    MODEL_LEVEL_SCHEMA,
    RISK_LEVELS,
    SAVED_MODELS_SCHEMA,
    WEIGHT_COLUMNS,
)
from strainline.sources.tables import create_small_table, write_table


@dataclass(frozen=True, order=True)
class Level:
    """A classifier's coefficients for one level. Missing features are imputed from ``fills``."""

    name: str
    intercept: float
    weights: list[float]
    fills: list[float]

    @classmethod
    def from_row(cls, row: Mapping) -> "Level":
        """Build a level from a model table row."""
        weights, fills = (
            [row[name] for name in columns]
            for columns in (WEIGHT_COLUMNS, FILL_COLUMNS)
        )
        return cls(row["risk_level"], row["intercept"], weights, fills)

    def as_row(self) -> dict:
        """Convert the level to a model table row."""
        return dict(
            zip(
                MODEL_LEVEL_SCHEMA,
                [self.name, self.intercept, *self.weights, *self.fills],
            )
        )

    def is_finite(self) -> bool:
        """Return whether all coefficients and fill values are finite."""
        return all(map(math.isfinite, [self.intercept, *self.weights, *self.fills]))


Classifier = Sequence[Level]


def save_classifier(
    spark: SparkSession, classifier: Classifier, name: str, path: str
) -> DataFrame:
    """Write the coefficients and fill values to a model table and return the stored table."""
    rows = ({"model_name": name, **level.as_row()} for level in classifier)
    return write_table(
        create_small_table(spark, rows, SAVED_MODELS_SCHEMA).coalesce(1), path
    )


def list_coefficients(model_df: DataFrame) -> DataFrame:
    """Unpivot a stored classifier into one row per level and term, for inspection.

    For a binary classifier only the more severe level is listed, since its coefficients give the
    log odds against the other.
    """
    severity = F.array_position(F.lit(list(RISK_LEVELS)), F.col("risk_level")).alias(
        "severity"
    )
    levels = F.col("levels")
    reported_levels = F.when(F.size(levels) == 2, F.slice(levels, 2, 1)).otherwise(
        levels
    )
    intercept = {
        "term": "intercept",
        "coefficient": F.col("intercept"),
        "fill_value": None,
    }
    weights = (
        {"term": feature, "coefficient": F.col(weight), "fill_value": F.col(fill)}
        for feature, weight, fill in zip(MODEL_FEATURES, WEIGHT_COLUMNS, FILL_COLUMNS)
    )
    return (
        model_df.agg(
            F.sort_array(F.collect_list(F.struct(severity, *MODEL_LEVEL_SCHEMA))).alias(
                "levels"
            )
        )
        .select(F.inline(reported_levels))
        .select("risk_level", explode_rows([intercept, *weights]))
    )


def predict(
    rows: DataFrame,
    classifiers: Mapping[str, Classifier],
    applicable_models: Column | None = None,
) -> DataFrame:
    """Return one row per input row and classifier, adding ``model_name`` and ``predicted_level``.

    ``applicable_models`` is an optional array column naming the classifiers to apply to each row.
    Ties go to the first level by name. Use ``probability`` and ``log_probability`` on the result.
    """
    level_indices = range(max([1, *map(len, classifiers.values())]))
    model_names = (
        F.lit(list(classifiers)) if applicable_models is None else applicable_models
    )
    coefficients_df = _pivot_classifiers(rows.sparkSession, classifiers, level_indices)
    exploded_df = rows.select("*", F.explode(model_names).alias("model_name"))
    # The broadcast side is no larger than the classifiers that were passed in.
    return _predict_levels(
        exploded_df.join(F.broadcast(coefficients_df), "model_name"),
        exploded_df.columns,
        level_indices,
    )


def predict_with_personal(rows: DataFrame, model_table: DataFrame) -> DataFrame:
    """Like ``predict``, but apply each subject's own classifier under the name ``personal``.

    Rows whose subject is not in ``model_table`` are dropped. Any extra columns in the table must
    be subject-level attributes, and are passed through.
    """
    level_indices = range(len(RISK_LEVELS))
    levels = F.sort_array(F.collect_list(F.struct(*MODEL_LEVEL_SCHEMA)))
    pivoted_columns = (
        F.get(levels, i)[name].alias(f"{name}_{i}")
        for i in level_indices
        for name in MODEL_LEVEL_SCHEMA
    )
    extra_columns = model_table.drop("subject_id", *MODEL_LEVEL_SCHEMA).columns
    coefficients_df = model_table.groupBy("subject_id", *extra_columns).agg(
        *pivoted_columns
    )
    input_df = rows.withColumn("model_name", F.lit("personal"))
    joined_df = Grouping.measure(rows, "subject_id").join(input_df, coefficients_df)
    return _predict_levels(
        joined_df, [*input_df.columns, *extra_columns], level_indices
    )


def _predict_levels(
    rows: DataFrame, kept: Sequence[str], level_indices: range
) -> DataFrame:
    """Predict the risk level for rows already joined to their pivoted coefficient columns."""

    def logit(index: int) -> Column:
        terms = (
            f"{weight}_{index} * coalesce({feature}, {fill}_{index})"
            for feature, weight, fill in zip(
                MODEL_FEATURES, WEIGHT_COLUMNS, FILL_COLUMNS
            )
        )
        return F.expr(f"intercept_{index} + {' + '.join(terms)}")

    def shifted_logit(index: int) -> Column:
        """Subtract the maximum logit from a level's logit so the softmax cannot overflow."""
        level_logit = F.get("scores", index)
        max_logit = F.array_max("scores")
        return F.when(level_logit == max_logit, 0.0).otherwise(
            F.nanvl(level_logit - max_logit, F.lit(-math.inf))
        )

    level_names = F.array(*(f"risk_level_{index}" for index in level_indices))
    logits = with_pushdown_barrier(
        level_names=level_names, scores=F.array(*map(logit, level_indices))
    )
    shifted_logits = with_pushdown_barrier(
        leads=F.array(*map(shifted_logit, level_indices))
    )
    sum_exp = sum(F.zeroifnull(F.exp(F.get("leads", index))) for index in level_indices)
    best_index = F.array_position("leads", 0.0).cast("int") - 1
    return (
        rows.select(*kept, logits)
        .select("*", shifted_logits)
        .withColumn("predicted_level", F.get("level_names", best_index))
        .withColumn("log_total_odds", F.log(sum_exp))
    )


def predict_with_stored(rows: DataFrame, model_table: DataFrame) -> DataFrame:
    """Like ``predict``, but apply every classifier in a model table.

    Levels with non-finite values are ignored. A classifier with no valid levels predicts null.
    """

    def predict_batch(batch: ConfigBatch) -> DataFrame:
        classifiers = {
            name: [
                level for level in map(Level.from_row, level_rows) if level.is_finite()
            ]
            for name, level_rows in batch.items()
        }
        return predict(rows, classifiers)

    return apply_in_batches(model_table, "model_name", predict_batch)


def log_probability(level: Column | str) -> Column:
    """Return the natural log of a level's probability, or null if the model lacks that level."""
    index = F.array_position("level_names", level).cast("int") - 1
    return F.get("leads", index) - F.col("log_total_odds")


def probability(level: Column | str) -> Column:
    """Return a level's predicted probability, or 0 if the model lacks that level."""
    return F.zeroifnull(F.exp(log_probability(level)))


def _pivot_classifiers(
    spark: SparkSession, classifiers: Mapping[str, Classifier], level_indices: range
) -> DataFrame:
    """Return one row per classifier, with its levels sorted by name in index-suffixed columns."""

    def flatten_levels(levels: Iterable[Mapping]) -> dict:
        return {
            f"{k}_{index}": v
            for index, level in enumerate(levels)
            for k, v in level.items()
        }

    rows = (
        {
            "model_name": name,
            **flatten_levels(level.as_row() for level in sorted(levels)),
        }
        for name, levels in classifiers.items()
    )
    schema = {
        "model_name": "string",
        **flatten_levels(MODEL_LEVEL_SCHEMA for _ in level_indices),
    }
    return create_small_table(spark, rows, schema)
