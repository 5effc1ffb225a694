"""The classifier's loss function and a Newton's method optimiser for it.

The loss, gradient and Hessian are sums over rows, so each task computes partial sums and only
those are transferred. Newton's method needs about ten such passes, regardless of feature scaling.

Sums are accumulated separately for each pair of risk levels. An extreme outlier can dominate one
pair's sums, and adding the other pairs' contributions to them would lose those to rounding.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from strainline.model.classifier import Classifier, Level
from strainline.schemas import MODEL_FEATURES, RISK_LEVELS

MAX_ITERATIONS = 1000
_MAX_STALLED_ITERATIONS = 120

# Convergence requires a relative expected loss decrease below _TOLERANCE, and every gradient
# component within _IMBALANCE times the sum of its absolute contributions. The first check is not
# enough: while an outlier dominates the Hessian, the decrease is tiny even far from the minimum.
_TOLERANCE, _IMBALANCE = 1e-11, 5e-3

# A relative loss increase up to this size is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-13

# Probabilities have saturated at 0 or 1 by this magnitude, and squaring more could overflow.
_MAX_MAGNITUDE = 1e30

# Keeps the Hessian invertible when rounding would make it singular.
_DAMPING = 1e-13

# One row of coefficients per level: its intercept, then a weight for each feature.
_COEFFICIENT_SHAPE = (len(RISK_LEVELS), 1 + len(MODEL_FEATURES))
_FIRST, _SECOND = np.triu_indices(len(RISK_LEVELS), k=1)


class Objective:
    """Class-balanced log loss, plus an L2 term of ``penalty`` times half the summed squared weights.

    ``params`` is the vector of free coefficients, which excludes absent levels and unused features.
    The lowest level's intercept is fixed at zero and, with only two levels, so are its weights.
    Features are centred on their medians, so missing values are imputed as zero.
    """

    def __init__(
        self,
        level_counts: Sequence[int],
        medians: Mapping[str, float],
        features: Sequence[str] = tuple(MODEL_FEATURES),
        penalty: float = 1.0,
    ):
        counts = np.asarray(level_counts)
        self.rows = int(counts.sum())
        self.levels = np.flatnonzero(counts)
        self.level_weights = self.rows / (len(self.levels) * np.maximum(counts, 1))
        self.fills = np.array([medians.get(name, 0.0) for name in MODEL_FEATURES])

        self.free = np.outer(
            counts > 0, [True, *(name in features for name in MODEL_FEATURES)]
        )
        self.free[self.levels[0], : 1 if len(self.levels) > 2 else None] = False
        self.ridge = penalty * (np.nonzero(self.free)[1] > 0)
        self.origin = np.zeros(len(self.ridge))

    def predict(self, params: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each row's most probable level, breaking ties alphabetically.

        ``values`` has one row per feature, with NaN for missing values.
        """
        by_name = np.array(sorted(self.levels, key=RISK_LEVELS.__getitem__))
        return by_name[
            (self._coefficients(params)[by_name] @ self._design(values)).argmax(axis=0)
        ]

    def sums(
        self, params: np.ndarray, values: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return a batch's loss, then each pair's gradient, absolute gradient sum and Hessian."""
        design = self._design(values)
        coefficients = self._coefficients(params)
        logits = np.full((len(RISK_LEVELS), len(labels)), -np.inf)
        for level in self.levels:
            mask = labels == level
            coef_diffs = coefficients[self.levels] - coefficients[level]
            logits[np.ix_(self.levels, mask)] = coef_diffs @ design[:, mask]
        max_logit = logits.max(axis=0)
        odds = np.exp(logits - max_logit)
        total_odds = odds.sum(axis=0)
        p_first = odds[_FIRST] / total_odds
        p_second = odds[_SECOND] / total_odds

        weights = self.level_weights[labels]
        is_first = labels == _FIRST[:, None]
        is_second = labels == _SECOND[:, None]
        residuals = weights * (p_first * is_second - p_second * is_first)
        hessians = ((weights * p_first * p_second)[:, None] * design) @ design.T
        by_pair = np.dstack(
            [residuals @ design.T, np.abs(residuals) @ np.abs(design.T), hessians]
        )
        return np.append(weights @ (np.log(total_odds) + max_logit), by_pair)

    def with_penalty(
        self, params: np.ndarray, sums: np.ndarray, basis: np.ndarray | None = None
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the penalised loss, gradient and Hessian, along ``basis`` columns if given."""
        basis = np.eye(len(params)) if basis is None else basis
        jacobians, (gradients, _, hessians) = self._pair_moves(
            basis
        ), _unpack_pair_sums(sums)
        return (
            float(sums[0] + self.ridge @ params**2 / 2),
            np.tensordot(gradients, jacobians) + (self.ridge * params) @ basis,
            (jacobians.mT @ hessians @ jacobians).sum(axis=0)
            + (basis.T * self.ridge) @ basis,
        )

    def total_pull(
        self, params: np.ndarray, sums: np.ndarray, basis: np.ndarray
    ) -> np.ndarray:
        """Return the gradient scale per basis vector, summing absolute row and penalty terms."""
        jacobians, (_, abs_gradients, _) = np.abs(
            self._pair_moves(basis)
        ), _unpack_pair_sums(sums)
        return (
            np.tensordot(abs_gradients, jacobians)
            + (self.ridge * (1 + np.abs(params))) @ basis
        )

    def steady_axes(self, sums: np.ndarray) -> np.ndarray:
        """Return a basis giving each feature's two highest-curvature level pairs separate axes."""
        curvatures = np.diagonal(_unpack_pair_sums(sums)[2], axis1=1, axis2=2)
        levels, features = np.nonzero(self.free)
        flattest_pair = curvatures.argmin(axis=0)[features]
        shifts_all_levels = (levels != _FIRST[flattest_pair]) & (
            levels != _SECOND[flattest_pair]
        )
        return np.where(
            shifts_all_levels, features[:, None] == features, np.eye(len(features))
        )

    def classifier(self, params: np.ndarray) -> Classifier:
        """Build the classifier for ``params``, in the original uncentred feature units."""
        coefficients = self._coefficients(params)[self.levels]
        weights = coefficients[:, 1:]
        intercepts = coefficients[:, 0] - weights @ self.fills
        if len(self.levels) > 2:
            intercepts -= intercepts.mean()
        names = [RISK_LEVELS[level] for level in self.levels]
        fills = self.fills.tolist()
        return [
            Level(*args, fills)
            for args in zip(names, intercepts.tolist(), weights.tolist())
        ]

    def _design(self, values: np.ndarray) -> np.ndarray:
        centred = np.where(np.isnan(values), 0.0, values - self.fills[:, None])
        return np.vstack(
            [np.ones(values.shape[1]), centred.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE)]
        )

    def _pair_moves(self, basis: np.ndarray) -> np.ndarray:
        """Return the Jacobian of each pair's coefficient difference with respect to ``basis``."""
        jacobians = np.zeros((*_COEFFICIENT_SHAPE, len(basis)))
        jacobians[self.free] = basis
        return jacobians[_FIRST] - jacobians[_SECOND]

    def _coefficients(self, params: np.ndarray) -> np.ndarray:
        coefficients = np.zeros(_COEFFICIENT_SHAPE)
        coefficients[self.free] = params
        return coefficients


def _unpack_pair_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    by_pair = sums[1:].reshape(len(_FIRST), _COEFFICIENT_SHAPE[1], -1)
    return by_pair[:, :, 0], by_pair[:, :, 1], by_pair[:, :, 2:]


class NewtonOptimiser:
    """Newton's method with backtracking, starting from the origin.

    Call ``advance`` with the sums at ``candidate`` until ``done``, then read ``best``, ``loss`` and
    ``converged``. The step size is halved when the loss rises, and gradually grows back to 1.
    """

    def __init__(self, objective: Objective):
        self.objective = objective
        self.best = self.candidate = objective.origin
        self.loss = np.inf
        self.iterations = 0
        self.converged = False
        self._step = objective.origin
        self._stride = 1.0
        self._last_gain = 0

    @property
    def done(self) -> bool:
        """Whether the optimiser has converged, stalled or reached the iteration limit."""
        is_stalled = self.iterations - self._last_gain > _MAX_STALLED_ITERATIONS
        return self.converged or is_stalled or self.iterations >= MAX_ITERATIONS

    def advance(self, sums: np.ndarray) -> None:
        """Run one iteration using the sums at the current candidate, and set the next candidate."""
        basis = self.objective.steady_axes(sums)
        loss, gradient, hessian = self.objective.with_penalty(
            self.candidate, sums, basis
        )
        if loss <= self.loss * (1 + _ROUNDING_TOLERANCE):
            step = _newton_step(gradient, hessian)
            gradient_scale = self.objective.total_pull(self.candidate, sums, basis)
            is_stationary = np.all(np.abs(gradient) <= _IMBALANCE * gradient_scale)
            self.converged = bool(
                is_stationary and -gradient @ step / 2 < _TOLERANCE * loss
            )
            if loss < self.loss * (1 - _TOLERANCE):
                self._last_gain = self.iterations
            self.best, self.loss = self.candidate, loss
            self._step, self._stride = basis @ step, min(1.0, 4 * self._stride)
        else:
            self._stride /= 2
        self.candidate = self.best + self._stride * self._step
        self.iterations += 1


def minimise(
    objective: Objective, values: np.ndarray, labels: np.ndarray
) -> NewtonOptimiser:
    """Run the optimiser to completion on in-memory data within a single task."""
    optimiser = NewtonOptimiser(objective)
    while not optimiser.done:
        optimiser.advance(objective.sums(optimiser.candidate, values, labels))
    return optimiser


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Solve for the step with diagonal preconditioning, since feature scales vary widely."""
    scale = 1 / np.sqrt(np.maximum(np.diag(hessian), np.finfo(float).eps))
    scaled = hessian * np.outer(scale, scale)
    np.fill_diagonal(scaled, 1 + _DAMPING)
    return -scale * np.linalg.solve(scaled, scale * gradient)
