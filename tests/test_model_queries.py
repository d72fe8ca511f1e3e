"""Test the model training queries using a train/test split of spells."""

import math
from datetime import date

import numpy as np
import pytest

from spellwork.features.matrix import feature_matrix
from spellwork.journeys.register import Register
from spellwork.models.logistic import train_logistic
from spellwork.plans.catalog import all_queries
from spellwork.plans.standard import ACTION_SPLIT
from tests.support import create_event_row, run_reference_sql_as_pandas, write_tables


@pytest.fixture(scope="module")
def sides(medium_dir):
    """Return the train and test matrices in wide format, indexed by snapshot and label."""
    long_pdf = run_reference_sql_as_pandas(medium_dir, "feature_matrix")
    wide_pdf = long_pdf.pivot(
        index=["side", "application_id", "ref_date", "ltu"],
        columns="feature",
        values="value",
    )
    return wide_pdf.loc["train"].fillna(0), wide_pdf.loc["test"].fillna(0)


@pytest.fixture(scope="module")
def outcomes(medium_dir):
    return run_reference_sql_as_pandas(medium_dir, "spell_outcomes").set_index(
        "application_id"
    )


def test_l1_logistic_fit_satisfies_optimality_conditions(spark, medium_dir, sides):
    model = train_logistic(
        feature_matrix(Register.in_folder(spark, medium_dir), ACTION_SPLIT).train,
        alpha=1.0,
    )
    features = sides[0][model.names].to_numpy()
    weights = np.array(model.coefficients)
    labels = sides[0].index.get_level_values("ltu").to_numpy(float)
    gradient = (labels - 1 / (1 + np.exp(-features @ weights))) @ features
    assert (
        0 < np.count_nonzero(weights) < len(weights) and np.abs(gradient).max() <= 1.001
    )
    assert gradient[weights != 0] == pytest.approx(
        np.sign(weights[weights != 0]), abs=0.001
    )


def compute_svm_objective_lower_bound(features, signs):
    """Return a weak-duality lower bound on the SVM objective, solving the dual with an interior-point method."""
    signed_features = features * signs[:, None]
    duals = np.full(len(signs), 0.5)
    barrier = 1.0
    while barrier > 1e-5 or abs(duals @ signs) > 1e-6:
        gradient = (
            signed_features @ (duals @ signed_features)
            - 1
            - barrier * (1 / duals - 1 / (1 - duals))
        )
        inv_diag = 1 / (barrier * (1 / duals**2 + 1 / (1 - duals) ** 2))[:, None]
        scaled_rhs = inv_diag * np.column_stack([gradient, signs])
        woodbury_matrix = np.eye(signed_features.shape[1]) + signed_features.T @ (
            inv_diag * signed_features
        )
        hess_inv_grad, hess_inv_signs = (
            scaled_rhs
            - inv_diag
            * (
                signed_features
                @ np.linalg.solve(woodbury_matrix, signed_features.T @ scaled_rhs)
            )
        ).T
        newton_step = (
            hess_inv_signs
            * (signs @ (hess_inv_grad - duals))
            / (signs @ hess_inv_signs)
            - hess_inv_grad
        )
        step_size = min(
            1, 0.9 / np.maximum(newton_step / (1 - duals), -newton_step / duals).max()
        )
        duals = duals + step_size * newton_step
        barrier = barrier * (1 - step_size / 2)
    return duals.sum() - (duals @ signed_features) @ (duals @ signed_features) / 2


def test_one_hot_encoding_supports_thousands_of_parishes(spark, tmp_path):
    num_parishes = 5200
    start_dates = ["2014-12-01", "2015-12-10"]
    keys = range(2 * num_parishes)
    applications = [
        create_event_row(
            "application", key, key, start_dates[key % 2], dfreguesia=f"P{key // 2}"
        )
        for key in keys
    ]
    cancellations = [
        create_event_row("cancellation", key, key, "2014-12-20") for key in keys[::2]
    ]
    # Add long-term spells to some parishes. Their first month is indistinguishable from a short spell's.
    long_term_keys = range(20_000, 20_400)
    applications += [
        create_event_row(
            "application", key, key, start_dates[0], dfreguesia=f"P{key % 1000}"
        )
        for key in long_term_keys
    ]
    convocations = [
        create_event_row("convocation", key, key, "2014-12-20")
        for key in long_term_keys
    ]
    data_dir = write_tables(
        tmp_path,
        {
            "application": applications,
            "cancellation": cancellations,
            "convocation": convocations,
        },
    )

    features_df = all_queries()["feature_matrix"](spark, data_dir)
    assert (
        features_df.filter("feature LIKE 'region%'")
        .select("feature")
        .distinct()
        .count()
        == num_parishes - 1
    )
    coefficients = (
        all_queries()["logistic_coefficients"](spark, data_dir)
        .toPandas()
        .set_index("feature")
        .coefficient
    )
    assert (
        coefficients.filter(like="region").count() == num_parishes - 1
        and coefficients["region_P7"] > coefficients["region_P4007"]
    )
