"""Scoring rule analysis: co-occurrence, threshold sensitivity and validation."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainline.functions.rows import with_pushdown_barrier
from strainline.operators.quantiles import exact_quantiles
from strainline.operators.scoring import (
    HIGH_RISK_THRESHOLD,
    STANDARD_RULES,
    Rule,
    score_to_risk_level,
    total_points,
)
from strainline.schemas import DAY_KEY, RISK_LEVELS
from strainline.sources.scratch import materialize

_STANDARD_RULES_BY_NAME = {rule.name: rule for rule in STANDARD_RULES}


@dataclass(frozen=True)
class ThresholdSweep:
    """Candidate settings for one rule. Each threshold is ``sign`` times the setting."""

    name: str
    rule: Rule
    settings: tuple[int, ...]
    sign: int = 1

    def points(self) -> Column:
        """Return an array column with the row's points at each setting."""
        variants = (
            replace(self.rule, threshold=self.sign * value) for value in self.settings
        )
        return F.array(*(total_points([variant]) for variant in variants))


STANDARD_SWEEPS = (
    ThresholdSweep(
        "resting_hr_rise", _STANDARD_RULES_BY_NAME["raised_resting_hr"], (3, 5, 7, 10)
    ),
    ThresholdSweep(
        "hrv_drop", _STANDARD_RULES_BY_NAME["suppressed_hrv"], (3, 5, 7, 10), sign=-1
    ),
    ThresholdSweep(
        "load_limit", _STANDARD_RULES_BY_NAME["high_load"], (90, 120, 150, 180)
    ),
)


def sweep_thresholds(
    scored_df: DataFrame, sweeps: Sequence[ThresholdSweep] = STANDARD_SWEEPS
) -> DataFrame:
    """Compute the risk level distribution for every combination of settings.

    Rows that score identically at all settings are pre-aggregated before the grid is exploded.
    The subject ID is only retained for rows that are high risk in at least one combination.
    """
    fixed_rules = [
        rule for rule in STANDARD_RULES if all(rule != sweep.rule for sweep in sweeps)
    ]
    sweep_points = {f"{sweep.name}_points": sweep.points() for sweep in sweeps}
    max_score = sum(map(F.array_max, sweep_points), F.col("score"))
    high_risk_subject_id = F.when(
        max_score >= HIGH_RISK_THRESHOLD, F.col("subject_id")
    ).alias("subject_id")
    grid_df = (
        scored_df.select(
            "*", with_pushdown_barrier(score=total_points(fixed_rules), **sweep_points)
        )
        .groupBy(high_risk_subject_id, "risk_level", "score", *sweep_points)
        .agg(F.count("*").alias("rows"))
    )
    zero_count_df = scored_df.sparkSession.range(1).select(F.lit(0).alias("rows"))
    grid_df = grid_df.unionByName(zero_count_df, allowMissingColumns=True)
    for sweep, points_col in zip(sweeps, sweep_points):
        grid_df = (
            grid_df.select(
                "*", F.posexplode(F.lit(list(sweep.settings))).alias("step", sweep.name)
            )
            .withColumn("score", F.col("score") + F.col(points_col)[F.col("step")])
            .drop("step")
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    level = score_to_risk_level(F.col("score"))
    return grid_df.groupBy(*(sweep.name for sweep in sweeps)).agg(
        *(
            count_rows_where(level == name).alias(f"{name}_rows")
            for name in RISK_LEVELS
        ),
        count_rows_where(level != F.col("risk_level")).alias("changed_rows"),
        F.count_distinct(F.when(level == "high", F.col("subject_id"))).alias(
            "high_subjects"
        ),
    )


def count_rule_patterns(scored_df: DataFrame) -> DataFrame:
    """Count each combination of fired rules and compute its share of the rows at its risk level."""
    rule_flags = [rule.fires().alias(rule.name) for rule in STANDARD_RULES]
    level_row_count = F.sum("row_count").over(Window.partitionBy("risk_level"))
    return (
        scored_df.groupBy(*rule_flags, "risk_score", "risk_level")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("subject_id").alias("subject_count"),
        )
        .withColumn("share_of_level", F.col("row_count") / level_row_count)
    )


def checkin_rate_per_score(
    scored_days_df: DataFrame, checkins_df: DataFrame
) -> DataFrame:
    """Compute the fraction of days with a check-in for each wearable-only risk score.

    Training only uses days with a check-in, so a rate that falls as the score rises indicates
    selection bias: high-risk days are underrepresented in the classifier's training data.
    """
    checkin_days_df = (
        checkins_df.select(*DAY_KEY).distinct().withColumn("rated", F.lit(True))
    )
    return (
        scored_days_df.join(checkin_days_df, DAY_KEY, "left")
        .groupBy("risk_score")
        .agg(F.count("*").alias("day_count"), F.count("rated").alias("rated_days"))
        .withColumn("checkin_rate", F.col("rated_days") / F.col("day_count"))
    )


def readiness_per_score(scored_df: DataFrame) -> DataFrame:
    """Summarize self-rated readiness per risk score, both absolute and relative to the subject's mean.

    No rule uses readiness, so a decline as the score rises independently validates the rules.
    """
    rating, row_count = F.col("rating"), F.col("rows")
    valid_rating = F.when(F.col("readiness").between(1, 10), F.col("readiness")).alias(
        "rating"
    )
    rating_counts_df = materialize(
        scored_df.groupBy("subject_id", "risk_score", valid_rating).agg(
            F.count("*").alias("rows")
        ),
        "ratings",
    )
    subject_window = Window.partitionBy("subject_id")
    subject_mean = F.sum("rating_sum").over(subject_window) / F.sum("rated").over(
        subject_window
    )
    means_df = (
        rating_counts_df.groupBy("subject_id", "risk_score")
        .agg(
            F.sum(row_count).alias("all_rows"),
            F.sum(F.when(rating.isNotNull(), row_count)).alias("rated"),
            F.sum(rating * row_count).alias("rating_sum"),
        )
        .withColumn("gap_sum", F.col("rating_sum") - F.col("rated") * subject_mean)
        .groupBy("risk_score")
        .agg(
            F.sum("all_rows").alias("row_count"),
            F.zeroifnull(F.sum("rated")).alias("rated_rows"),
            (F.sum("rating_sum") / F.sum("rated")).alias("mean_readiness"),
            (F.sum("gap_sum") / F.sum("rated")).alias("mean_personal_gap"),
        )
    )
    medians_df = exact_quantiles(
        rating_counts_df, ["risk_score"], "rating", {"median_readiness": 0.5}, "rows"
    )
    return means_df.join(medians_df, "risk_score", "left").select(
        "risk_score",
        "row_count",
        "rated_rows",
        "mean_readiness",
        "median_readiness",
        "mean_personal_gap",
    )
