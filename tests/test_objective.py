"""Tests for the training objective's per-task partial sums and the optimiser that uses them."""

import numpy as np
import pytest

from strainline.model.objective import Objective, minimise
from strainline.schemas import MODEL_FEATURES, RISK_LEVELS


@pytest.fixture
def problem() -> tuple[Objective, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    labels = rng.choice(3, 300, p=[0.7, 0.2, 0.1])
    features = rng.normal(size=(len(MODEL_FEATURES), len(labels))) + labels / 2
    features[rng.random(features.shape) < 0.1] = np.nan
    medians = dict(zip(MODEL_FEATURES, np.nanmedian(features, axis=1)))
    return Objective(np.bincount(labels), medians), features, labels


def test_gradient_and_hessian_match_finite_differences(problem):
    objective, features, labels = problem

    def evaluate(params):
        return objective.with_penalty(params, objective.sums(params, features, labels))

    params = np.linspace(-0.5, 0.5, len(objective.origin))
    _, gradient, hessian = evaluate(params)
    for axis, step in enumerate(np.eye(len(params)) * 1e-6):
        forward = evaluate(params + step)
        backward = evaluate(params - step)
        assert (forward[0] - backward[0]) / 2e-6 == pytest.approx(
            gradient[axis], abs=1e-5
        )
        assert (forward[1] - backward[1]) / 2e-6 == pytest.approx(
            hessian[axis], abs=1e-5
        )


def test_sums_are_independent_of_partitioning(problem):
    objective, features, labels = problem
    params = objective.origin + 0.1
    partitions = [slice(0, 0), slice(0, 1), slice(1, None)]
    total = sum(
        objective.sums(params, features[:, partition], labels[partition])
        for partition in partitions
    )
    assert total == pytest.approx(objective.sums(params, features, labels))


def compute_min_loss_with_extreme_outlier(
    objective, features, labels, outlier_index: int
) -> float:
    """Return the minimum loss as one value of the first feature tends to infinity.

    This reference does not use the optimiser under test. In the limit, the outlier row's loss is
    zero if no other class has a larger coefficient for that feature, and infinite otherwise. Each
    subset of the other classes is therefore tied in turn to the outlier class's coefficient, the
    remaining rows are fitted by gradient descent, and the lowest loss that satisfies the
    constraint is returned.
    """
    inlier_mask = np.arange(len(labels)) != outlier_index
    outlier_label = labels[outlier_index]
    centred = np.nan_to_num(features[:, inlier_mask] - objective.fills[:, None])
    design_matrix = np.vstack([np.ones(inlier_mask.sum()), centred])
    one_hot = np.eye(3)[labels[inlier_mask]].T
    sample_weights = objective.level_weights[labels[inlier_mask]]
    losses = []
    penalty_mask = np.arange(len(design_matrix)) > 0
    for tied_classes in (
        [outlier_label],
        [outlier_label, outlier_label - 1],
        [outlier_label, outlier_label - 2],
        [0, 1, 2],
    ):
        coefs = np.zeros((3, len(design_matrix)))
        for _ in range(1500):
            probs = np.exp(coefs @ design_matrix) / np.exp(coefs @ design_matrix).sum(
                axis=0
            )
            coefs -= (
                ((probs - one_hot) * sample_weights) @ design_matrix.T
                + coefs * penalty_mask
            ) / len(labels)
            coefs[tied_classes, 1] = coefs[tied_classes, 1].mean()
        if coefs[outlier_label, 1] == coefs[:, 1].max():
            losses.append(
                np.sum(coefs[:, 1:] ** 2) / 2
                - np.sum(sample_weights * one_hot * np.log(probs))
            )
    return min(losses)


@pytest.mark.parametrize("level", [0, 1, 2])
def test_optimiser_reaches_minimum_despite_extreme_outlier(problem, level):
    objective, features, labels = problem
    outlier_index = np.argmax(labels == level)
    expected_loss = compute_min_loss_with_extreme_outlier(
        objective, features, labels, outlier_index
    )
    for outlier_value in (1e9, 1e11, 1e12, 1e15):
        features[0, outlier_index] = outlier_value
        result = minimise(objective, features, labels)
        assert result.converged and result.loss == pytest.approx(
            expected_loss, rel=1e-6
        )


def test_optimiser_takes_few_iterations_and_reports_non_convergence_at_limit(
    problem, monkeypatch
):
    assert minimise(*problem).iterations <= 10
    monkeypatch.setattr("strainline.model.objective.MAX_ITERATIONS", 2)
    assert not minimise(*problem).converged


def test_prediction_ties_are_broken_by_level_name(problem):
    objective, features, _ = problem
    assert set(objective.predict(objective.origin, features)) == {
        RISK_LEVELS.index("high")
    }


def test_loss_is_insensitive_to_magnitude_of_correctly_classified_outlier(problem):
    objective, features, labels = problem
    losses = []
    for outlier_value in (1e3, 1e9):
        features[0, np.argmax(labels)] = outlier_value
        losses.append(minimise(objective, features, labels).loss)
    assert losses[0] == pytest.approx(losses[1])
