"""Test the models on synthetic data with a known signal, and check custom solvers against NumPy."""

from datetime import date

import numpy as np
import pytest
from pyspark import SparkContext

from spellwork.features.encoding import IDENTITY_SCALER, Encoder
from spellwork.features.matrix import FeatureMatrix
from spellwork.models import blocks
from spellwork.models.classifiers import train_mlp
from spellwork.models.forest import train_random_forest
from spellwork.models.logistic import FALLBACK_P_VALUE, train_logistic
from spellwork.models.svm import train_svm
from spellwork.operators.frames import create_local_dataframe
from spellwork.runtime import materialize

SMALL_MODEL_PARAMS = {"rf": {"n_estimators": 10}, "adaboost": {"n_estimators": 10}}


def create_feature_matrix(spark, features, labels, num_test_rows=0):
    """Build a matrix of unscaled features ``x0``, ``x1``, etc. The first ``num_test_rows`` rows form the test set."""
    feature_names = [f"x{i}" for i in range(features.shape[1])]
    rows = [
        (
            row_id,
            date(2016, 1, 30),
            "test" if row_id < num_test_rows else "train",
            bool(label),
            *values,
        )
        for row_id, (values, label) in enumerate(
            zip(features.tolist(), labels, strict=True)
        )
    ]
    schema = "application_id long, ref_date date, side string, ltu boolean" + "".join(
        f", {name} double" for name in feature_names
    )
    return FeatureMatrix(
        materialize(create_local_dataframe(spark, rows, schema)),
        Encoder(dict.fromkeys(feature_names, IDENTITY_SCALER), {}),
    )


def generate_classification_data(num_rows=900):
    rng = np.random.default_rng(5)
    features = np.column_stack(
        [rng.normal(size=(num_rows, 3)), rng.random(num_rows) < 0.3]
    )
    return features, rng.random(num_rows) < 1 / (
        1 + np.exp(-features @ [0.0, 2.5, -1.0, 0.5])
    )


def probabilities(scored_df):
    return scored_df.orderBy("application_id").toPandas().prob.to_numpy()


@pytest.mark.parametrize("most_totals", [32, 0], ids=["fetched", "shuffled"])
def test_logistic_fit_returns_maximum_likelihood_estimates_and_standard_errors(
    spark, monkeypatch, most_totals
):
    monkeypatch.setattr(blocks, "_MOST_TOTALS_TO_FETCH", most_totals)
    features, labels = generate_classification_data(5000)
    model = train_logistic(create_feature_matrix(spark, features, labels))

    fitted_probs = 1 / (1 + np.exp(-features @ model.coefficients))
    fisher_information = features.T @ (
        features * (fitted_probs * (1 - fitted_probs))[:, None]
    )
    assert np.abs((labels - fitted_probs) @ features / len(labels)).max() < 1e-4
    assert model.std_errors == pytest.approx(
        np.sqrt(np.diag(np.linalg.inv(fisher_information))), rel=1e-6
    )
    assert [row.feature for row in model.coefficient_table()] == [
        "x1",
        "x2",
        "x3",
        "x0",
    ]


def test_logistic_fit_handles_zero_collinear_and_separating_features(spark):
    features, labels = generate_classification_data()
    separating_feature = labels & (np.arange(len(labels)) < 40)
    degenerate_features = np.column_stack(
        [features, 0 * labels, features[:, 0] - 2 * features[:, 1], separating_feature]
    )
    matrix = create_feature_matrix(spark, degenerate_features, labels)
    model = train_logistic(matrix)

    stats_by_feature = {row.feature: row[1:] for row in model.coefficient_table()}
    assert (
        stats_by_feature["x4"]
        == stats_by_feature["x5"]
        == (None, None, FALLBACK_P_VALUE)
    )
    assert probabilities(model.score(matrix.rows()))[separating_feature].min() > 0.99


def test_l1_penalty_zeroes_noise_coefficient_and_bounds_gradient(spark):
    features, labels = generate_classification_data()
    model = train_logistic(create_feature_matrix(spark, features, labels), alpha=30.0)
    gradient = (labels - 1 / (1 + np.exp(-features @ model.coefficients))) @ features
    assert model.coefficients[0] == 0
    assert gradient[1] == pytest.approx(30, abs=0.1)


def test_failed_fit_raises_descriptive_error(spark):
    features, labels = generate_classification_data(50)
    with pytest.raises(ValueError, match="no training rows"):
        train_logistic(create_feature_matrix(spark, features, labels).test)
    with pytest.raises(ArithmeticError, match="did not converge"):
        train_logistic(create_feature_matrix(spark, features, labels), maxiter=1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        train_svm(create_feature_matrix(spark, features, labels), max_iter=2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        train_mlp(create_feature_matrix(spark, features, labels), max_iter=10)
    features[0, 0] = np.nan
    with pytest.raises(ValueError, match="not finite"):
        train_logistic(create_feature_matrix(spark, features, labels))


def test_seeded_random_forest_is_deterministic_across_core_and_partition_counts(
    spark, monkeypatch
):
    matrix = create_feature_matrix(spark, *generate_classification_data(9000))
    scores = []
    for num_cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        forest = train_random_forest(
            FeatureMatrix(matrix.snapshots.repartition(num_cores), matrix.encoder),
            n_estimators=3,
        )
        scores.append(probabilities(forest.score(matrix.rows())).tolist())
    assert scores[0] == scores[1]
