"""Test the MLP trained on blocks against Spark ML's MLP trained on dense vectors."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler

from spellwork.features.encoding import Encoder
from spellwork.features.matrix import FeatureMatrix
from spellwork.models.base import SEED, labelled_vectors
from spellwork.models.classifiers import PipelineRiskModel, train_mlp
from tests.test_models import (
    create_feature_matrix,
    generate_classification_data,
    probabilities,
)


@pytest.mark.parametrize("hidden", [[100], [5, 3], []])
def test_mlp_matches_spark_ml_without_dense_training_data(spark, monkeypatch, hidden):
    features, labels = generate_classification_data(5000)
    numeric_matrix = create_feature_matrix(
        spark, np.column_stack([features, np.full(len(labels), 0.1)]), labels
    )
    category_exprs = (
        "string(application_id div 5 % 4) AS parish",
        "string(application_id div 10 % 3) AS school",
    )
    levels = {"parish": ["1", "2", "3"], "school": ["1", "2"]}
    matrix = FeatureMatrix(
        numeric_matrix.snapshots.selectExpr("*", *category_exprs),
        Encoder(numeric_matrix.encoder.scales, levels),
    )
    layers = [len(matrix.names), *hidden, 2]
    mlp = MultilayerPerceptronClassifier(
        featuresCol="scaled", layers=layers, maxIter=10, seed=SEED
    )
    with labelled_vectors(matrix) as vectors_df:
        scaler = StandardScaler(
            inputCol="features", outputCol="scaled", withMean=True
        ).fit(vectors_df)
        reference_model = PipelineRiskModel(
            PipelineModel([scaler, mlp.fit(scaler.transform(vectors_df))]), matrix.names
        )

    fit_row_counts = []
    original_fit = MultilayerPerceptronClassifier.fit

    def spy_fit(estimator, df):
        fit_row_counts.append(df.count())
        return original_fit(estimator, df)

    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", spy_fit)
    # The second training stage cannot improve by this tolerance, so the first stage is refitted on all rows.
    scores = probabilities(
        train_mlp(matrix, hidden_layer_sizes=hidden, tol=10.0).score(matrix.rows())
    )
    assert scores == pytest.approx(
        probabilities(reference_model.score(matrix.rows())), abs=1e-8
    )
    assert max(fit_row_counts) <= 1
