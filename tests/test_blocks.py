"""Test the data volume and task count of a pass over the training blocks."""

import numpy as np
import pytest
from pyspark import SparkContext, TaskContext

from spellwork.features.encoding import IDENTITY_SCALER, Encoder
from spellwork.features.matrix import FeatureMatrix
from spellwork.models.blocks import block_sums

SPELLS, MONTHS = 2000, 12


@pytest.fixture(scope="module")
def matrix(spark):
    snapshots_df = spark.range(SPELLS * MONTHS).selectExpr(
        f"id div {MONTHS} AS application_id",
        f"add_months(DATE '2015-01-30', int(id % {MONTHS})) AS ref_date",
        f"id % {MONTHS} AS months",
        "application_id % 7 < 3 AS ltu",
        "string(nullif(application_id % 4, 3)) AS school",
        "string(application_id % 5) AS parish",
    )
    return FeatureMatrix(
        snapshots_df,
        Encoder(
            {"months": IDENTITY_SCALER},
            {"parish": ["1", "2", "3"], "school": ["1", "2"]},
        ),
    ).laid_out()


def test_categories_are_stored_once_per_spell_and_sums_match_dense_matrix(matrix):
    weights = np.linspace(0.1, 1, 6)
    with block_sums(matrix) as sum_over_blocks:
        num_rows, num_runs = sum_over_blocks(
            lambda block: np.array([len(block.labels), len(block.codes)], float)
        )
        sums = sum_over_blocks(
            lambda block: block.derivatives(block.labels - 0.5, block.times(weights))
        )
    assert num_rows == SPELLS * MONTHS and num_runs <= SPELLS

    spell_ids, months = np.divmod(np.arange(SPELLS * MONTHS), MONTHS)
    features = np.column_stack(
        [months, np.eye(4)[spell_ids % 4, 1:3], np.eye(5)[spell_ids % 5, 1:4]]
    )
    hessian = features.T @ (features * (features @ weights)[:, None])
    expected_parts = (
        ((spell_ids % 7 < 3) - 0.5) @ features,
        hessian[:, :3].ravel(),
        hessian.diagonal()[3:],
    )
    assert sums == pytest.approx(np.concatenate(expected_parts))


def test_task_count_is_capped_at_default_parallelism(matrix, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    with block_sums(matrix) as sum_over_blocks:
        blocks_per_task = sum_over_blocks(
            lambda block: np.eye(4)[TaskContext.get().partitionId()]
        )
    assert matrix.tasks == 4 and np.count_nonzero(blocks_per_task) == 2
