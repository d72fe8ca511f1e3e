"""Newton's method for the linear models, using derivatives aggregated in a single pass over the data.

One-hot indicators of a categorical feature are mutually exclusive, so the Hessian block of the highest-cardinality
one is diagonal. That block is eliminated first, leaving a dense matrix over only the few remaining features.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

EPSILON = 1e-12

# A feature is collinear if the features selected so far leave less than this fraction of its squared norm unexplained.
_COLLINEARITY_TOLERANCE = 1e-9
_MAX_SWEEPS = 200


class Hessian(NamedTuple):
    """The symmetric block matrix [[dense, cross'], [cross, diag(diagonal)]]."""

    dense: np.ndarray
    cross: np.ndarray
    diagonal: np.ndarray

    def whole_diagonal(self) -> np.ndarray:
        return np.append(self.dense.diagonal(), self.diagonal)

    def plus_diagonal(self, values: np.ndarray) -> Self:
        top, bottom = self._split(values)
        return type(self)(self.dense + np.diag(top), self.cross, self.diagonal + bottom)

    def times(self, vector: np.ndarray) -> np.ndarray:
        top, bottom = self._split(vector)
        return np.append(
            self.dense @ top + bottom @ self.cross,
            self.cross @ top + self.diagonal * bottom,
        )

    def solve(self, vector: np.ndarray, active_mask: np.ndarray) -> np.ndarray:
        """Solve the linear system restricted to the active features; all other entries are 0."""
        (top, bottom), (inverse, loadings, reciprocals) = self._split(
            vector
        ), self._factors(active_mask)
        top = inverse @ (top - bottom @ loadings)
        return np.append(top, reciprocals * bottom - loadings @ top)

    def inverse_diagonal(self, active_mask: np.ndarray) -> np.ndarray:
        """Return the diagonal of the inverse of the active features' submatrix; all other entries are 0."""
        inverse, loadings, reciprocals = self._factors(active_mask)
        return np.append(
            inverse.diagonal(),
            reciprocals + (loadings @ inverse * loadings).sum(axis=1),
        )

    def independent(self, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates linearly independent of the diagonal block and of earlier candidates."""
        (top, bottom), (schur, _, _) = self._split(candidates.copy()), self._eliminated(
            candidates
        )
        for i in np.flatnonzero(top):
            top[i] = schur[i, i] > _COLLINEARITY_TOLERANCE * self.dense[i, i]
            if top[i]:
                schur -= np.outer(schur[i], schur[i]) / schur[i, i]
        return np.append(top, bottom & (self.diagonal > 0))

    def _split(self, vector: np.ndarray) -> list[np.ndarray]:
        return np.split(vector, [len(self.dense)])

    def _eliminated(
        self, active_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        reciprocals = self._split(active_mask)[1] / np.maximum(
            self.diagonal, EPSILON**2
        )
        loadings = self.cross * reciprocals[:, None]
        return self.dense - self.cross.T @ loadings, loadings, reciprocals

    def _factors(
        self, active_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block inverse factors, clipping small eigenvalues so they stay finite under class separation."""
        (schur, loadings, reciprocals), top = (
            self._eliminated(active_mask),
            self._split(active_mask)[0],
        )
        norms = np.sqrt(np.maximum(self.dense.diagonal()[top], EPSILON**2))
        scale = np.outer(norms, norms)
        inverse = np.zeros_like(schur)
        eigenvalues, eigenvectors = np.linalg.eigh(schur[np.ix_(top, top)] / scale)
        inverse[np.ix_(top, top)] = (
            (eigenvectors / np.maximum(eigenvalues, EPSILON)) @ eigenvectors.T / scale
        )
        return inverse, loadings, reciprocals


class LossEvaluation(NamedTuple):
    """The loss, gradient and Hessian at a given weight vector."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: Hessian

    @classmethod
    def from_sums(
        cls, weights: np.ndarray, n_levels: int, loss: float, derivatives: np.ndarray
    ) -> Self:
        """Build an evaluation from ``Block.derivatives`` summed over all blocks."""
        if not np.isfinite(derivatives).all():
            raise ValueError(
                "The training rows hold features that are null or not finite."
            )
        width = len(weights) - n_levels
        gradient, dense, cross, diagonal = np.split(
            derivatives, np.cumsum([len(weights), width**2, n_levels * width])
        )
        hessian = Hessian(
            dense.reshape(width, width), cross.reshape(n_levels, width), diagonal
        )
        return cls(weights, loss, gradient, hessian)


def limit_passes(
    evaluate: Callable[..., LossEvaluation], max_passes: int, model_name: str
) -> Callable[..., LossEvaluation]:
    """Wrap ``evaluate`` to raise ``ArithmeticError`` if it is called more than ``max_passes`` times."""
    passes = iter(range(max_passes))

    def evaluate_with_limit(*args: object) -> LossEvaluation:
        if next(passes, None) is None:
            raise ArithmeticError(
                f"The {model_name} did not converge in {max_passes} passes."
            )
        return evaluate(*args)

    return evaluate_with_limit


def minimise(
    evaluate: Callable[[np.ndarray], LossEvaluation],
    best: LossEvaluation,
    active_mask: np.ndarray,
    tolerance: float,
) -> LossEvaluation:
    """Update the active weights until the predicted loss decrease is below ``tolerance`` or float precision."""
    while True:
        step = -best.curvature.solve(best.gradient, active_mask)
        if -best.gradient @ step / 2 < max(tolerance, EPSILON * best.loss):
            return best
        best = _backtracking_line_search(evaluate, best, step, 0.0)


def minimise_with_l1(
    evaluate: Callable[[np.ndarray], LossEvaluation], best: LossEvaluation, alpha: float
) -> LossEvaluation:
    """Minimise the loss plus an L1 penalty of strength ``alpha`` using proximal Newton steps."""
    while True:
        tolerance = 1e-4 * alpha + EPSILON * best.curvature.whole_diagonal()
        if _is_optimal(best.weights, best.gradient, alpha, tolerance):
            return best
        best = _backtracking_line_search(
            evaluate,
            best,
            _solve_lasso_subproblem(best, alpha, tolerance / 10) - best.weights,
            alpha,
        )


def _backtracking_line_search(
    evaluate: Callable[[np.ndarray], LossEvaluation],
    best: LossEvaluation,
    step: np.ndarray,
    alpha: float,
) -> LossEvaluation:
    """Try the full step, then shrink it until the penalised loss does not increase."""

    def l1_penalty(weights: np.ndarray) -> float:
        return alpha * np.abs(weights).sum()

    while True:
        trial = evaluate(best.weights + step)
        penalty_delta = l1_penalty(trial.weights) - l1_penalty(best.weights)
        actual_delta = trial.loss - best.loss + penalty_delta
        predicted_delta = best.gradient @ step + penalty_delta
        if actual_delta <= EPSILON * best.loss:
            return trial
        # Choose the next step size by quadratic interpolation from the predicted and actual changes.
        step = step * np.clip(
            predicted_delta / (2 * (predicted_delta - actual_delta)), 0.05, 0.5
        )


def _is_optimal(
    weights: np.ndarray, gradient: np.ndarray, alpha: float, tolerance: np.ndarray
) -> bool:
    """Check the KKT conditions: the L1 penalty cancels the gradient at nonzero weights and bounds it at zero ones."""
    violation = np.where(
        weights == 0,
        np.abs(gradient) - alpha,
        np.abs(gradient + alpha * np.sign(weights)),
    )
    return bool((violation <= tolerance).all())


def _solve_lasso_subproblem(
    point: LossEvaluation, alpha: float, tolerance: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the quadratic approximation of the loss plus the L1 penalty. Reads no data.

    A coordinate descent sweep finds the active set of nonzero weights. These are then solved for jointly, truncating
    each step at the first sign change. Strongly correlated features would otherwise need thousands of sweeps.
    """
    hessian, weights = point.curvature, point.weights.copy()
    width = len(hessian.dense)
    hessian_diag = np.maximum(hessian.whole_diagonal(), EPSILON)

    def compute_gradient() -> np.ndarray:
        return point.gradient + hessian.times(weights - point.weights)

    for _ in range(_MAX_SWEEPS):
        for coords in (*range(width), slice(width, None)):
            rho = (weights * hessian_diag - compute_gradient())[coords]
            weights[coords] = (
                np.sign(rho) * np.maximum(np.abs(rho) - alpha, 0) / hessian_diag[coords]
            )
        for _ in range(width):
            step = -hessian.solve(
                compute_gradient() + alpha * np.sign(weights), weights != 0
            )
            zero_crossings = np.divide(
                -weights, step, out=np.full(len(step), np.inf), where=weights * step < 0
            )
            step_size = min(zero_crossings.min(), 1.0)
            weights = np.where(
                zero_crossings <= step_size, 0.0, weights + step_size * step
            )
            if step_size == 1:
                break
        if _is_optimal(weights, compute_gradient(), alpha, tolerance):
            break
    return weights
