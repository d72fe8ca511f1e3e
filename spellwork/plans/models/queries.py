"""Model queries that train on monthly snapshots from the action-date split and score its open spells."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellwork.features.matrix import FeatureMatrix, feature_matrix
from spellwork.journeys.register import Register
from spellwork.models.forest import train_random_forest
from spellwork.models.logistic import train_logistic
from spellwork.models.neighbours import train_neighbours
from spellwork.models.scorer import Scorer
from spellwork.models.svm import train_svm
from spellwork.operators.frames import create_local_dataframe
from spellwork.plans.standard import ACTION_SPLIT
from spellwork.runtime import materialize, new_work_dir


def _build_feature_matrix(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    return feature_matrix(Register.in_folder(spark, data_dir), ACTION_SPLIT)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficient, standard error and p-value for each feature."""
    coefficients = train_logistic(
        _build_feature_matrix(spark, data_dir).train
    ).coefficient_table()
    return create_local_dataframe(
        spark,
        [(*row, rank) for rank, row in enumerate(coefficients, start=1)],
        "feature string, coefficient double, std_error double, p_value double, list_rank int",
    )


def forest_feature_importances(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the random forest's ``top_n`` features by importance."""
    top_features = train_random_forest(
        _build_feature_matrix(spark, data_dir).train
    ).leading_features(top_n)
    ranked = [(rank, *feature) for rank, feature in enumerate(top_features, start=1)]
    return create_local_dataframe(
        spark, ranked, "list_rank int, feature string, importance double"
    )


def svm_feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear SVM's ranked feature weights, with its intercept and objective value."""
    model = train_svm(_build_feature_matrix(spark, data_dir).train)
    ranked = enumerate(model.leading_features(len(model.names)), start=1)
    return create_local_dataframe(
        spark,
        [
            (*feature_weight, model.intercept, model.objective, rank)
            for rank, feature_weight in ranked
        ],
        "feature string, weight double, intercept double, objective double, list_rank int",
    )


def neighbour_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each open spell from the labels of its five nearest training neighbours, with one row per neighbour."""
    matrix = _build_feature_matrix(spark, data_dir)
    neighbours = train_neighbours(matrix.train).neighbours(matrix.test.rows())
    neighbour_columns = (
        "neighbour_id",
        "neighbour_ref_date",
        "neighbour_ltu",
        "distance",
    )
    return neighbours.select(
        "application_id", "neighbour_no", "ltu", *neighbour_columns, "prob"
    )
