"""Tests of evaluation metrics against hand-computed values for six scored spells, three tied at the cutoff."""

from datetime import date

import pytest

from spellwork.evaluation import calibration, curves, metrics
from spellwork.evaluation.metrics import PERCENT, Cutoff
from spellwork.operators.frames import create_local_dataframe
from tests.support import assert_same_rows, collect_rows

SPELLS = [
    (4, 0.5, 7, True),
    (3, 0.5, 2, True),
    (2, 0.5, 1, False),
    (1, 0.9, 7, True),
    (5, 0.2, 1, False),
]
SPELLS += [(6, 0.1, 2, False)]


@pytest.fixture(scope="module")
def scored(spark):
    spells = create_local_dataframe(
        spark,
        SPELLS,
        "application_id long, prob double, months_in_system int, ltu boolean",
    )
    return spells.selectExpr("'model' AS model_id", "'split' AS train_test_id", "*")


def assert_column_values(df, columns, expected):
    assert_same_rows(collect_rows(df.select(columns.split())), expected)


def test_metrics_at_k_breaks_ties_by_lowest_id_and_rounds_percent_cutoffs_up(scored):
    absolute_cutoffs = [Cutoff(0), Cutoff(2), Cutoff(10)]
    expected = [(0, 0, 0, 3, 3), (2, 1, 1, 2, 2), (10, 3, 3, 0, 0)]
    assert_column_values(
        metrics.metrics_at_k(scored, absolute_cutoffs), "k_value tp fp fn tn", expected
    )
    metrics_with_percent = metrics.metrics_at_k(
        scored, [*absolute_cutoffs, Cutoff(34, PERCENT)]
    )
    assert_column_values(
        metrics_with_percent, "k_value tp fp fn tn", [*expected, (34, 2, 1, 1, 2)]
    )


def test_calibration_assigns_boundary_score_to_upper_band(scored):
    # Both bands (two and four spells) have a calibration error of 0.15; the squared errors sum to 0.81.
    expected = [(1, 2, 0.15, 0.0, 0.15, 0.135), (2, 4, 0.6, 0.75, 0.15, 0.135)]
    columns = "risk_band spells mean_risk ltu_rate calibration_error brier_score"
    assert_column_values(
        calibration.score_calibration(scored, bands=2), columns, expected
    )


def test_perfect_predictions_fall_in_outer_bands_with_zero_error(scored):
    perfect_predictions = scored.withColumn("prob", scored.ltu.cast("double"))
    expected = [(1, 3, 0.0, 0.0), (10, 3, 0.0, 0.0)]
    assert_column_values(
        calibration.score_calibration(perfect_predictions),
        "risk_band spells calibration_error brier_score",
        expected,
    )


def test_confusion_labels_and_error_shares_by_group(scored):
    expected_labels = list(enumerate(["TP", "FP", "FN", "FN", "TN", "TN"], start=1))
    assert_column_values(
        metrics.confusion_labels(scored, [2]),
        "application_id class_at_2",
        expected_labels,
    )
    expected_shares = [("1", 0.0, 0.5, 0.0), ("2", 0.0, 0.0, 0.5), ("7", 0.5, 0.0, 0.5)]
    group_errors = metrics.errors_by_group(scored, [2], ["months_in_system"])
    assert_column_values(
        group_errors, "attribute_value tp_share fp_share fn_share", expected_shares
    )


def test_score_equal_to_threshold_is_predicted_positive(scored):
    assert_column_values(
        metrics.threshold_metrics(scored, 0.5),
        "tp fp fn tn baseline_accuracy",
        [(3, 1, 0, 2, 0.5)],
    )


def test_tied_scores_get_half_credit_in_auc_and_share_one_pr_curve_point(scored):
    assert_column_values(curves.roc_auc(scored, 2), "auc auc_top_2", [(8 / 9, 0.5)])
    expected_points = [
        (0.9, 1, 1.0, 1 / 3),
        (0.5, 4, 0.75, 1.0),
        (0.2, 5, 0.6, 1.0),
        (0.1, 6, 0.5, 1.0),
    ]
    assert_column_values(
        curves.precision_recall_curve(scored),
        "threshold flagged precision_flagged recall_flagged",
        expected_points,
    )


def test_mean_precision_weights_runs_equally_regardless_of_size(scored):
    single_row_run = scored.filter("application_id = 1").replace("split", "other")
    expected_points = [(0.5, 1 / 3, 0.75, 0.75), (1.0, 1.0, 0.75, 0.75)]
    curve = curves.precision_at_k_curve(scored.union(single_row_run), [2])
    assert_column_values(
        curve,
        "precision_at_k population_share mean_precision mean_base_rate",
        expected_points,
    )
