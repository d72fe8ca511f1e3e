"""A linear support vector machine whose margins are calibrated into probabilities (Platt, 1999).

The hinge loss has no curvature, so Newton's method minimises a softplus approximation with progressively less
smoothing. The slopes of the smoothed hinge give a dual solution, whose duality gap bounds the fit's suboptimality.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellwork.features.matrix import FeatureMatrix
from spellwork.models.base import RiskModel, sigmoid, weighted_sum
from spellwork.models.blocks import Block, BlockStatistic, block_sums
from spellwork.models.logistic import CONVERGENCE_TOLERANCE, log_loss
from spellwork.models.newton import LossEvaluation, limit_passes, minimise

_SMOOTHING_DECAY = 3


@dataclass(frozen=True)
class SvmModel(RiskModel):
    """A fitted linear SVM: the hyperplane, its ``objective`` value, and the Platt scaling slope and offset."""

    names: list[str]
    weights: list[float]
    intercept: float
    objective: float
    slope: float
    offset: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prob`` and ``margin``; a positive margin indicates the long-term class."""
        margins = df.withColumn(
            "margin", weighted_sum(self.weights) + self.intercept
        ).drop("features")
        return margins.withColumn(
            "prob", sigmoid(F.col("margin") * self.slope + self.offset)
        )

    def leading_features(self, n: int) -> list[tuple[str, float]]:
        return sorted(
            zip(self.names, self.weights, strict=True),
            key=lambda pair: (-abs(pair[1]), pair[0]),
        )[:n]


def train_svm(
    matrix: FeatureMatrix,
    *,
    C: float = 1.0,
    tol: float = 1e-4,
    max_iter: int = 500,
    kernel: str = "linear",
    probability: bool = True,
) -> SvmModel:
    """Fit a soft-margin SVM, then calibrate it with Platt scaling on the training margins.

    The objective is ``C`` times the total hinge loss plus half the squared L2 norm; the intercept is not penalised.
    The fit converges to within relative tolerance ``tol`` of the minimum, or raises after ``max_iter`` passes.
    """
    if kernel != "linear" or not probability:
        raise ValueError(
            "Only the linear kernel with probabilities can be fitted across a cluster."
        )
    n_levels, ridge = matrix.encoder.widest, np.append(0.0, np.ones(len(matrix.names)))
    active_mask, smoothing, objective, duality_gap = (
        np.ones(len(ridge), bool),
        1.0,
        np.inf,
        np.inf,
    )

    with block_sums(
        matrix, lambda dense: np.insert(dense, 0, 1.0, axis=1)
    ) as sum_over_blocks:

        def compute_loss(weights: np.ndarray) -> LossEvaluation:
            nonlocal objective, duality_gap
            sums, l2_penalty = (
                C * sum_over_blocks(_smoothed_hinge_loss(weights, smoothing)),
                ridge @ weights**2 / 2,
            )
            objective, duality_gap = sums[0] + l2_penalty, sums[1]
            _, loss, gradient, hessian = LossEvaluation.from_sums(
                weights, n_levels, sums[2], sums[3:]
            )
            return LossEvaluation(
                weights,
                loss + l2_penalty,
                gradient + ridge * weights,
                hessian.plus_diagonal(ridge),
            )

        evaluate, hyperplane = limit_passes(
            compute_loss, max_iter, "support vector machine"
        ), np.zeros(len(ridge))
        while True:
            initial = evaluate(hyperplane)
            hyperplane = minimise(
                evaluate, initial, active_mask, tol * max(objective, 1) / 10
            ).weights
            if duality_gap <= tol * max(objective, 1):
                break
            smoothing /= _SMOOTHING_DECAY
        slope, offset = _fit_platt_scaling(sum_over_blocks, hyperplane, max_iter)
    return SvmModel(
        matrix.names,
        hyperplane[1:].tolist(),
        float(hyperplane[0]),
        float(objective),
        slope,
        offset,
    )


def _smoothed_hinge_loss(weights: np.ndarray, smoothing: float) -> BlockStatistic:
    """Build a block statistic for the hinge loss, the duality gap, and the smoothed loss with its derivatives.

    The duality gap is only valid at a minimum of the smoothed loss.
    """

    def compute_block_loss(block: Block) -> np.ndarray:
        signs = np.where(block.labels, 1.0, -1.0)
        slack = 1 - signs * block.times(weights)
        hinge = np.maximum(slack, 0).sum()
        softplus = np.logaddexp(0, slack / smoothing)
        duals = np.exp(slack / smoothing - softplus)
        derivatives = block.derivatives(
            -signs * duals, duals * np.exp(-softplus) / smoothing
        )
        return np.concatenate(
            [[hinge, hinge - duals @ slack, smoothing * softplus.sum()], derivatives]
        )

    return compute_block_loss


def _fit_platt_scaling(
    sum_over_blocks: Callable[[BlockStatistic], np.ndarray],
    hyperplane: np.ndarray,
    max_passes: int,
) -> list[float]:
    negatives, positives = sum_over_blocks(
        lambda block: np.bincount(block.labels, minlength=2).astype(float)
    )
    # Label smoothing keeps the coefficients finite when the margins separate the classes perfectly.
    positive_target = (positives + 1) / (positives + 2)
    negative_target = 1 / (negatives + 2)

    def compute_loss(coefficients: np.ndarray) -> LossEvaluation:
        loss_fn = log_loss(coefficients)

        def compute_block_loss(block: Block) -> np.ndarray:
            margins = np.column_stack(
                [block.times(hyperplane), np.ones(len(block.labels))]
            )
            single_run = np.array([len(margins)]), np.zeros((1, 0)), np.zeros(1, int)
            return loss_fn(
                Block(
                    margins,
                    np.where(block.labels, positive_target, negative_target),
                    *single_run,
                    0,
                )
            )

        sums = sum_over_blocks(compute_block_loss)
        return LossEvaluation.from_sums(coefficients, 0, sums[0], sums[1:])

    evaluate = limit_passes(compute_loss, max_passes, "calibration")
    initial = evaluate(np.zeros(2))
    return minimise(
        evaluate,
        initial,
        initial.curvature.independent(np.ones(2, bool)),
        CONVERGENCE_TOLERANCE,
    ).weights.tolist()
