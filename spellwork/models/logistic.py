"""Logistic regression without an intercept, with standard errors and p-values.

The solver uses Newton's method. Rare indicators don't slow its convergence, so it needs only about a dozen passes
over the data. The final pass yields the Fisher information matrix used to compute the standard errors.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from spellwork.features.matrix import FeatureMatrix
from spellwork.models.base import RiskModel, sigmoid, weighted_sum
from spellwork.models.blocks import Block, BlockStatistic, block_sums
from spellwork.models.newton import (
    LossEvaluation,
    limit_passes,
    minimise,
    minimise_with_l1,
)

# Reported when a feature's p-value can't be computed.
FALLBACK_P_VALUE = 0.99

# The fit has converged when the predicted log-likelihood gain from another step is below this value.
CONVERGENCE_TOLERANCE = 1e-5


class Coefficient(NamedTuple):
    """One row of the coefficient table. Features excluded from the fit have no estimate."""

    feature: str
    coefficient: float | None
    std_error: float | None
    p_value: float


@dataclass(frozen=True)
class LogisticModel(RiskModel):
    """A fitted logistic regression with a coefficient and standard error per feature, or None if not estimated."""

    names: list[str]
    coefficients: list[float | None]
    std_errors: list[float | None]

    def score(self, rows: DataFrame) -> DataFrame:
        weights = [coefficient or 0.0 for coefficient in self.coefficients]
        return rows.withColumn("prob", sigmoid(weighted_sum(weights))).drop("features")

    def coefficient_table(self) -> list[Coefficient]:
        """Return one row per feature, sorted by two-sided p-value (rounded to two decimals) and then by name."""
        table = [
            Coefficient(
                name,
                coef,
                se,
                math.erfc(abs(coef / se) / math.sqrt(2)) if se else FALLBACK_P_VALUE,
            )
            for name, coef, se in zip(
                self.names, self.coefficients, self.std_errors, strict=True
            )
        ]
        return sorted(table, key=lambda row: (round(row.p_value, 2), row.feature))

    def leading_features(self, n: int) -> list[tuple[str, float]]:
        return [
            (row.feature, round(row.p_value, 2)) for row in self.coefficient_table()[:n]
        ]


def train_logistic(
    matrix: FeatureMatrix, *, alpha: float = 0.0, maxiter: int = 200
) -> LogisticModel:
    """Fit a logistic regression by maximum likelihood, with an L1 penalty of strength ``alpha``.

    All-zero and linearly dependent features are excluded from an unpenalised fit. Perfect separation produces large
    coefficients and standard errors rather than a failure. Raises if the optimality conditions are not met within
    ``maxiter`` passes.
    """
    if alpha < 0:
        raise ValueError(f"The L1 penalty can't be negative, but got {alpha}.")
    all_features = np.ones(len(matrix.names), bool)
    with block_sums(matrix) as sum_over_blocks:

        def compute_loss(weights: np.ndarray) -> LossEvaluation:
            sums = sum_over_blocks(log_loss(weights))
            return LossEvaluation.from_sums(
                weights, matrix.encoder.widest, sums[0], sums[1:]
            )

        evaluate = limit_passes(compute_loss, maxiter, "logistic fit")
        initial = evaluate(np.zeros(len(all_features)))
        if alpha:
            optimum = minimise_with_l1(evaluate, initial, alpha)
            has_coefficient, has_std_error = (
                all_features,
                optimum.curvature.independent(optimum.weights != 0),
            )
        else:
            has_coefficient = has_std_error = initial.curvature.independent(
                all_features
            )
            optimum = minimise(
                evaluate, initial, has_coefficient, CONVERGENCE_TOLERANCE
            )
    std_errors = np.where(
        has_std_error, np.sqrt(optimum.curvature.inverse_diagonal(has_std_error)), None
    )
    return LogisticModel(
        matrix.names,
        np.where(has_coefficient, optimum.weights, None).tolist(),
        std_errors.tolist(),
    )


def log_loss(weights: np.ndarray) -> BlockStatistic:
    """Build a statistic returning the negative log-likelihood, gradient and Hessian. Supports soft labels in [0, 1]."""

    def compute_block_loss(block: Block) -> np.ndarray:
        logit = block.times(weights)
        y = block.labels.astype(float)
        log_p1 = -np.logaddexp(0, -logit)
        log_p0 = -np.logaddexp(0, logit)
        gradients = (1 - y) * np.exp(log_p1) - y * np.exp(log_p0)
        return np.append(
            -y @ log_p1 - (1 - y) @ log_p0,
            block.derivatives(gradients, np.exp(log_p1 + log_p0)),
        )

    return compute_block_loss
