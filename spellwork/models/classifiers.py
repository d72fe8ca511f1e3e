"""Decision tree and multilayer perceptron classifiers backed by Spark ML models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellwork.features.matrix import FeatureMatrix
from spellwork.models.base import SEED, RiskModel, labelled_vectors, to_ml_vector
from spellwork.models.lbfgs import descend
from spellwork.models.network import network_losses

# Spark grows trees one level per pass and requires a depth limit. A spell's snapshots are
# near-duplicates, so much deeper trees would only overfit.
TREE_DEPTH = 8

_ITERATIONS_PER_STAGE = 10
_VALIDATION_MODULUS = 5


@dataclass(frozen=True)
class PipelineRiskModel(RiskModel):
    """A fitted Spark ML pipeline whose final stage is a probabilistic classifier."""

    pipeline: PipelineModel
    names: list[str]

    def score(self, rows: DataFrame) -> DataFrame:
        scored_df = self.pipeline.transform(
            rows.withColumn("features", to_ml_vector(len(self.names)))
        )
        return scored_df.select(
            *rows.drop("features").columns,
            vector_to_array(F.col("probability"))[1].alias("prob"),
        )

    def save(self, folder: str) -> dict[str, Any]:
        self.pipeline.save(f"{folder}/pipeline")
        return {"names": self.names}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: Mapping[str, Any]) -> Self:
        return cls(PipelineModel.load(f"{folder}/pipeline"), state["names"])


class TreeModel(PipelineRiskModel):
    """A decision tree or random forest. Feature importance is the normalised decrease in impurity."""

    def leading_features(self, n: int) -> list[tuple[str, float]]:
        importances = self.pipeline.stages[-1].featureImportances.toArray().tolist()
        return sorted(
            zip(self.names, importances, strict=True),
            key=lambda pair: (-pair[1], pair[0]),
        )[:n]


def _fit_pipeline(matrix: FeatureMatrix, *stages: Estimator) -> PipelineModel:
    with labelled_vectors(matrix) as train_df:
        return Pipeline(stages=list(stages)).fit(train_df)


def train_decision_tree(
    matrix: FeatureMatrix,
    *,
    min_samples_leaf: int = 1,
    max_depth: int = TREE_DEPTH,
    criterion: str = "gini",
) -> TreeModel:
    """Fit a decision tree. A row's predicted risk is the fraction of long-term training rows in its leaf."""
    tree = DecisionTreeClassifier(
        minInstancesPerNode=min_samples_leaf,
        maxDepth=max_depth,
        impurity=criterion,
        seed=SEED,
    )
    return TreeModel(_fit_pipeline(matrix, tree), matrix.names)


def train_mlp(
    matrix: FeatureMatrix,
    *,
    hidden_layer_sizes: Sequence[int] = (100,),
    tol: float = 1e-3,
    max_iter: int = 500,
    random_state: int = SEED,
) -> PipelineRiskModel:
    """Fit a multilayer perceptron on standardised inputs, with early stopping.

    A fifth of the spells are held out for validation. Training runs in stages of ten iterations for as long as each
    stage reduces the validation log loss by at least ``tol``. The last such stage is then rerun on all rows.
    Raises ``ArithmeticError`` if the loss is still improving after ``max_iter`` iterations.
    """
    spark = matrix.snapshots.sparkSession
    layer_sizes = [len(matrix.names), *hidden_layer_sizes, 2]
    is_validation = F.xxhash64("application_id") % _VALIDATION_MODULUS == 0
    weights = (
        _init_network(spark, layer_sizes, seed=random_state).stages[0].weights.toArray()
    )
    with network_losses(matrix, layer_sizes, is_validation) as losses:
        best_stage_start, best_loss = weights, float("inf")
        for _ in range(max_iter // _ITERATIONS_PER_STAGE):
            new_weights = descend(losses.training, weights, _ITERATIONS_PER_STAGE)
            val_loss = losses.validation(new_weights)
            if val_loss > best_loss - tol:
                final_weights = losses.for_raw_inputs(
                    descend(losses.overall, best_stage_start, _ITERATIONS_PER_STAGE)
                )
                return PipelineRiskModel(
                    _init_network(spark, layer_sizes, initialWeights=final_weights),
                    matrix.names,
                )
            best_stage_start, best_loss, weights = weights, val_loss, new_weights
    raise ArithmeticError(f"The network did not converge in {max_iter} iterations.")


def _init_network(
    spark: SparkSession, layer_sizes: Sequence[int], **init_params: Any
) -> PipelineModel:
    """Build a network from given or seeded weights via a zero-iteration fit, as Spark ML can only create one by fitting."""
    dummy_cols = array_to_vector(F.array_repeat(F.lit(0.0), layer_sizes[0])).alias(
        "features"
    ), F.lit(0.0).alias("label")
    estimator = MultilayerPerceptronClassifier(
        layers=layer_sizes, maxIter=0, **init_params
    )
    return PipelineModel(
        [estimator.fit(spark.range(1, numPartitions=1).select(*dummy_cols))]
    )
