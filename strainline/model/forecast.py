"""Forecast the probability that a subject's next day is high risk."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainline.model.split import is_training_row
from strainline.operators.features import (
    CHRONIC_WINDOW_SIZE,
    date_window,
    next_day_value,
)
from strainline.operators.scoring import HIGH_RISK_THRESHOLD
from strainline.schemas import DAY_KEY
from strainline.sources.scratch import materialize_with_aggregates

# Daily signals, each with its (lower bound, upper bound, default for nulls).
# Clipping stops outliers, such as mistyped ratings or shared-account totals, from skewing the fit.
_SIGNALS = {
    "fatigue": (1, 10, 5),
    "soreness": (1, 10, 5),
    "intensity": (0, 10, 0),
    "sleep_hours": (3, 10, 7),
    "workout_minutes": (0, 120, 0),
    "resting_hr_diff_from_7d_mean": (-10, 10, 0),
    "hrv_diff_from_7d_mean": (-20, 20, 0),
}


def forecast_next_day(scored_df: DataFrame) -> DataFrame:
    """Train on each subject's earlier pairs of consecutive dates and forecast the later ones."""
    is_train = F.col("trains")
    is_high = F.col("next_is_high")
    examples_df, train_counts = materialize_with_aggregates(
        _build_examples(scored_df),
        "forecast",
        rows=F.count_if(is_train),
        high=F.count_if(is_train & is_high),
    )
    if 0 < train_counts["high"] < train_counts["rows"]:
        p_high = _fit_probability_column(
            examples_df.filter(is_train), penalty=1 / train_counts["rows"]
        )
    else:
        p_high = F.lit(train_counts["high"] / max(train_counts["rows"], 1))
    test_df = examples_df.filter(~is_train)
    return test_df.select(
        *DAY_KEY, "today_score", "next_is_high", p_high.alias("p_next_high")
    )


def _fit_probability_column(train_df: DataFrame, penalty: float) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``inputs``."""
    features = array_to_vector("inputs")
    label = F.col("next_is_high").cast("double")
    estimator = LogisticRegression(regParam=penalty, tol=1e-4)
    model = estimator.fit(
        train_df.select(features.alias("features"), label.alias("label"))
    )
    terms = (
        F.col("inputs")[index] * w
        for index, w in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_examples(scored_df: DataFrame) -> DataFrame:
    """Build one example per subject and date with a scored next day. Features use no lookahead."""

    def impute_and_clip(name: str) -> Column:
        lower, upper, default = _SIGNALS[name]
        value = F.coalesce(name, F.lit(default))
        return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))

    score = F.col("today_score")
    minutes = F.col("workout_minutes")
    expanding_window = date_window().rowsBetween(Window.unboundedPreceding, 0)
    chronic_window = date_window().rowsBetween(1 - CHRONIC_WINDOW_SIZE, 0)
    full_window = date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The last two days' exercise is the part of tomorrow's acute load that is already known.
    known_acute_load = F.least(
        F.sum(minutes).over(date_window().rowsBetween(-1, 0)), F.lit(120)
    )
    baseline_signals = [
        score,
        *map(F.col, ("fatigue", "soreness", "sleep_hours")),
        minutes,
    ]
    features = [
        score,
        *map(F.col, _SIGNALS),
        known_acute_load,
        F.avg(score).over(chronic_window),
        *(F.avg(signal).over(expanding_window) for signal in baseline_signals),
    ]
    return (
        scored_df.groupBy(*DAY_KEY)
        .agg(
            F.max("risk_score").alias("today_score"),
            *(F.avg(impute_and_clip(n)).alias(n) for n in _SIGNALS)
        )
        .withColumn("inputs", F.array(*features))
        .withColumn(
            "next_is_high", next_day_value("today_score") >= HIGH_RISK_THRESHOLD
        )
        .filter(F.col("next_is_high").isNotNull())
        .withColumn("row_no", F.row_number().over(date_window()))
        .withColumn("group_rows", F.count("*").over(full_window))
        .select(
            *DAY_KEY, score, "inputs", "next_is_high", is_training_row().alias("trains")
        )
    )
