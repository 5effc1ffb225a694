"""Fit class-balanced logistic regressions on a table of any size.

Each example has a ``split_name``, and a *trial* specifies its training and test splits. All trials
in a study share each pass over the data, so additional trials need no additional scans.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.model.classifier import Classifier, predict
from strainline.model.objective import NewtonOptimiser, Objective
from strainline.model.preparation import (
    feature_medians,
    require_medians,
    count_feature_values,
)
from strainline.model.split import TEST, TRAIN
from strainline.schemas import MODEL_FEATURES, RISK_LEVELS
from strainline.session import cached, run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrialSpec:
    """Configuration for fitting one classifier."""

    name: str = "pooled"
    train: tuple[str, ...] = (TRAIN,)
    test: tuple[str, ...] = (TEST,)
    features: tuple[str, ...] = tuple(MODEL_FEATURES)
    penalty: float = 1.0


@dataclass
class FitResult:
    """The result of fitting a trial. ``classifier`` is empty if ``obstacle`` is set."""

    trial: TrialSpec
    level_rows: Sequence[int]
    medians: Mapping[str, float]
    classifier: Classifier = ()
    loss: float | None = None
    converged: bool = False

    @property
    def obstacle(self) -> str | None:
        """The reason the trial cannot be fitted, if any: ``empty_feature`` or ``one_level``."""
        if not {*self.trial.features} <= {*self.medians}:
            return "empty_feature"
        return "one_level" if np.count_nonzero(self.level_rows) < 2 else None

    @property
    def status(self) -> str:
        """The failure reason if there is one, otherwise ``trained`` or ``not_converged``."""
        return self.obstacle or ("trained" if self.converged else "not_converged")

    def objective(self) -> Objective:
        """Build the objective function that the trial minimises."""
        return Objective(
            self.level_rows, self.medians, self.trial.features, self.trial.penalty
        )

    def conclude(self, optimiser: NewtonOptimiser) -> None:
        """Record the classifier, loss and convergence status of a finished optimiser."""
        self.classifier, self.loss = (
            optimiser.objective.classifier(optimiser.best),
            optimiser.loss,
        )
        self.converged = optimiser.converged

    def require_classifier(self) -> Classifier:
        """Return the classifier, or raise an error explaining why it could not be fitted."""
        require_medians(self.medians, self.trial.features)
        if self.obstacle:
            raise ValueError(
                "Nothing can be learned: all training rows have the same risk level"
            )
        return self.classifier


def fit_trials(examples_df: DataFrame, trials: Sequence[TrialSpec]) -> list[FitResult]:
    """Fit each trial on its training splits of ``examples_df``, which should be materialized."""
    fits = _compute_medians_and_counts(examples_df, trials)
    feasible_fits = {fit.trial: fit for fit in fits if not fit.obstacle}
    optimisers = {
        trial: NewtonOptimiser(fit.objective()) for trial, fit in feasible_fits.items()
    }
    features_df = examples_df.select("split_name", label_index(), *MODEL_FEATURES)
    while active := {
        trial: optimiser
        for trial, optimiser in optimisers.items()
        if not optimiser.done
    }:
        for optimiser, sums in zip(
            active.values(), _aggregate_objective_sums(features_df, active)
        ):
            optimiser.advance(sums)
    for trial, optimiser in optimisers.items():
        feasible_fits[trial].conclude(optimiser)
        logger.info(
            "Fitted %s in %d passes, loss %.6g",
            trial.name,
            optimiser.iterations,
            optimiser.loss,
        )
        if not optimiser.converged:
            logger.warning(
                "The fit of %s has not converged; look for absurd values", trial.name
            )
    return fits


def predict_held_out(examples_df: DataFrame, fits: Sequence[FitResult]) -> DataFrame:
    """Apply each fit to its trial's test splits, using the trial name as the model name."""
    applicable_models = _keys_for_split(
        {fit.trial.name: fit.trial.test for fit in fits}
    )
    test_df = examples_df.filter(
        _in_splits([name for fit in fits for name in fit.trial.test])
    )
    return predict(
        test_df, {fit.trial.name: fit.classifier for fit in fits}, applicable_models
    )


def label_index() -> Column:
    """Encode the row's risk level as its index in ``RISK_LEVELS``."""
    return (F.array_position(F.lit(list(RISK_LEVELS)), F.col("risk_level")) - 1).alias(
        "label"
    )


def to_feature_label_arrays(
    batch: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow data to the feature and label arrays that ``Objective.sums`` expects."""
    features = np.array(
        [batch[name].to_numpy(zero_copy_only=False) for name in MODEL_FEATURES]
    )
    return features, batch["label"].to_numpy()


def _in_splits(split_names: Sequence[str]) -> Column:
    return F.col("split_name").isin(sorted(set(split_names)))


def _keys_for_split(splits_by_key: Mapping[object, Sequence[str]]) -> Column:
    """Return an array of the keys whose splits include the row's split, or null if none do."""
    keys_by_split = defaultdict(list)
    for key, split_names in splits_by_key.items():
        for split_name in split_names:
            keys_by_split[split_name].append(key)
    entries = (F.lit(part) for entry in keys_by_split.items() for part in entry)
    return F.try_element_at(F.create_map(*entries), F.col("split_name"))


def _compute_medians_and_counts(
    examples_df: DataFrame, trials: Sequence[TrialSpec]
) -> list[FitResult]:
    """Compute feature medians and level counts once per distinct training set."""
    train_sets = list(dict.fromkeys(trial.train for trial in trials))
    train_set_index = F.explode(_keys_for_split(dict(enumerate(train_sets))))
    label_counts_df = (
        examples_df.groupBy("split_name", label_index())
        .count()
        .withColumn("row_set", train_set_index)
    )
    with cached(count_feature_values(examples_df)) as value_counts_df:
        median_rows, count_rows = run_concurrently(
            examples_df.sparkSession,
            lambda: feature_medians(
                value_counts_df.withColumn("row_set", train_set_index), "row_set"
            ).collect(),
            label_counts_df.groupBy("row_set", "label").sum("count").collect,
        )
    medians = {train: {} for train in train_sets}
    level_counts = {train: [0] * len(RISK_LEVELS) for train in train_sets}
    for index, feature, median in median_rows:
        medians[train_sets[index]][feature] = median
    for index, label, count in count_rows:
        level_counts[train_sets[index]][label] = count
    return [
        FitResult(trial, level_counts[trial.train], medians[trial.train])
        for trial in trials
    ]


def _aggregate_objective_sums(
    df: DataFrame, optimisers: Mapping[TrialSpec, NewtonOptimiser]
) -> list[np.ndarray]:
    """Sum each optimiser's objective terms at its candidate over its training rows, in one pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            arrays = {
                train: to_feature_label_arrays(
                    batch.filter(pc.is_in(batch["split_name"], pa.array(train)))
                )
                for train in {trial.train for trial in optimisers}
            }
            for index, (trial, optimiser) in enumerate(optimisers.items()):
                totals[index] += optimiser.objective.sums(
                    optimiser.candidate, *arrays[trial.train]
                )
        if totals:
            yield pa.record_batch(
                {"search": list(totals), "sums": list(totals.values())}
            )

    terms_df = (
        df.filter(_in_splits([name for trial in optimisers for name in trial.train]))
        .mapInArrow(sum_partition, "search bigint, sums array<double>")
        .select("search", F.posexplode("sums").alias("place", "term"))
        .groupBy("search", "place")
        .sum("term")
    )
    sums = [[] for _ in optimisers]
    for index, _, term in sorted(terms_df.collect()):
        sums[index].append(term)
    return [np.array(trial_sums) for trial_sums in sums]
