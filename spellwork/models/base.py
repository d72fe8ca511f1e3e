"""Base class for fitted models, and helpers for scoring and preparing Spark ML training data."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellwork.features.matrix import FeatureMatrix
from spellwork.functions.columns import typed_literal
from spellwork.journeys.snapshots import SNAPSHOT_KEY

SEED = 4321

# Declare both classes so Spark ML doesn't scan the labels or fail when the training data contains only one class.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class RiskModel(ABC):
    """A fitted classifier. Dataclasses with plain-value fields can use the default ``save`` and ``load``."""

    @abstractmethod
    def score(self, rows: DataFrame) -> DataFrame:
        """Replace the ``features`` column with ``prob``, the predicted probability of becoming long-term."""

    def leading_features(self, n: int) -> list[tuple[str, float]]:
        """Return the top ``n`` features with their scores, or a single placeholder if the model has no ranking."""
        return [("n/a", 0.0)]

    def save(self, folder: str) -> dict[str, Any]:
        """Write any large artifacts under ``folder`` and return the remaining state as plain values."""
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: Mapping[str, Any]) -> Self:
        return cls(**state)


def to_ml_vector(size: int) -> Column:
    """Convert the ``features`` column to a Spark ML sparse vector."""

    def to_vector_struct(indices: pa.Array, values: pa.Array) -> pa.Array:
        type_ids = np.zeros(len(indices), np.int8)
        sizes = np.full(len(indices), size, np.int32)
        return pa.StructArray.from_arrays(
            [type_ids, sizes, indices, values], ["type", "size", "indices", "values"]
        )

    return F.arrow_udf(
        lambda features: to_vector_struct(*features.flatten()), VectorUDT()
    )("features")


def weighted_sum(weights: list[float]) -> Column:
    """Return the dot product of the ``features`` column and constant weights."""
    weights_col = typed_literal(weights, "array<double>")
    products = F.zip_with(
        "features.values",
        "features.places",
        lambda value, idx: value * weights_col[idx],
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def sigmoid(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-logit))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def labelled_vectors(matrix: FeatureMatrix) -> Iterator[DataFrame]:
    """Yield a cached Spark ML training DataFrame with ``application_id``, ``features`` and ``label`` columns."""
    label = F.col("ltu").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    num_features = len(matrix.names)
    features = to_ml_vector(num_features).alias(
        "features", metadata={"ml_attr": {"num_attrs": num_features}}
    )
    with cached(
        matrix.laid_out(SNAPSHOT_KEY).rows().select("application_id", features, label)
    ) as train_df:
        yield train_df
