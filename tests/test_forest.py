"""Test the random forest against an exhaustive split search and check its memory usage during training."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from spellwork.features.encoding import Encoder
from spellwork.features.matrix import FeatureMatrix
from spellwork.models import blocks, forest
from spellwork.models.classifiers import train_decision_tree
from tests.test_models import (
    create_feature_matrix,
    generate_classification_data,
    probabilities,
)


@pytest.fixture(scope="module")
def matrix(spark):
    """Build a matrix of low-cardinality numeric features and two categoricals that are constant over runs of rows."""
    features, labels = generate_classification_data(3000)
    ids = np.arange(len(labels))
    numeric_matrix = create_feature_matrix(
        spark,
        features.round(),
        (labels | (ids // 5 % 4 == 2)) & (ids // 10 % 3 + ids % 2 < 3),
    )
    category_exprs = (
        "string(application_id div 5 % 4) AS parish",
        "string(application_id div 10 % 3) AS school",
    )
    levels = {"parish": ["1", "2", "3"], "school": ["1", "2"]}
    return FeatureMatrix(
        numeric_matrix.snapshots.selectExpr("*", *category_exprs),
        Encoder(numeric_matrix.encoder.scales, levels),
    ).laid_out()


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_single_tree_with_all_features_matches_decision_tree(matrix, criterion):
    params = {"max_depth": 5, "min_samples_leaf": 20, "criterion": criterion}
    forest_model = forest.train_random_forest(
        matrix, n_estimators=1, max_features="all", **params
    )
    tree_model = train_decision_tree(matrix, **params)
    assert probabilities(forest_model.score(matrix.rows())) == pytest.approx(
        probabilities(tree_model.score(matrix.rows()))
    )
    importances = dict(forest_model.leading_features(9))
    assert importances == pytest.approx(dict(tree_model.leading_features(9)))
    assert importances["parish_2"] > 0 and importances["school_2"] > 0


def test_forest_is_independent_of_aggregation_strategy(matrix, monkeypatch):
    baseline = forest.train_random_forest(matrix, n_estimators=3, max_depth=3)
    monkeypatch.setattr(forest, "_NODES_PER_PASS", 5)
    monkeypatch.setattr(blocks, "_MOST_TOTALS_TO_FETCH", 0)
    monkeypatch.setattr(blocks, "_FIGURES_PER_SLICE", 7)
    assert forest.train_random_forest(matrix, n_estimators=3, max_depth=3) == baseline


def random_block(num_spells, num_numeric, num_flags, num_levels):
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 9, num_spells)
    bins = rng.integers(32, size=(lengths.sum(), num_numeric), dtype=np.uint8)
    indicators = rng.integers(
        2, size=(num_spells, num_flags), dtype=np.uint8
    ), rng.integers(num_levels + 1, size=num_spells)
    return blocks.Block(
        bins, rng.random(len(bins)) < 0.4, lengths, *indicators, num_levels
    )


@pytest.mark.parametrize(
    ("numbers", "flags", "levels"), [(3, 70, 300), (0, 32, 2), (2, 0, 0)]
)
def test_node_histograms_match_bootstrap_sample(numbers, flags, levels):
    block = random_block(400, numbers, flags, levels)
    rng = np.random.default_rng(4)
    indicators = np.hstack(
        [block.flags, np.eye(levels + 1, dtype=int)[block.codes, 1:]]
    )
    features = np.hstack([block.numbers, indicators.repeat(block.lengths, axis=0)])
    num_bins = np.array([32] * numbers + [2] * (flags + levels))
    sample = rng.integers(len(features), size=len(features))
    node_ids = rng.choice([0, 1, 3], len(features))
    candidate_features = np.array([rng.permutation(len(num_bins)) for _ in range(4)])

    for label, counts in enumerate(
        forest._BinnedRows(block).count(sample, node_ids, candidate_features, num_bins)
    ):
        node_samples = [
            sample[(node_ids[sample] == node_id) & (block.labels[sample] == label)]
            for node_id in range(1, 5)
        ]
        expected = [
            np.bincount(features[rows, col], minlength=num_bins[col])
            for rows, cols in zip(node_samples, candidate_features)
            for col in cols
        ]
        assert counts.tolist() == np.concatenate(expected).tolist()


def test_histograms_avoid_allocating_per_row_and_candidate_feature():
    block = random_block(20_000, 16, 0, 0)
    binned_rows = forest._BinnedRows(block)
    num_rows = len(block.labels)
    args = (
        np.arange(num_rows),
        np.ones(num_rows, np.uint8),
        np.arange(16)[None],
        np.full(16, 32),
    )
    tracemalloc.start()
    try:
        binned_rows.count(*args)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 8 * block.numbers.size


def test_features_constant_within_spell_are_counted_once_per_spell(monkeypatch):
    block = random_block(500, 4, 0, 0)
    rng = np.random.default_rng(5)
    bincount = np.bincount
    input_sizes = []
    spell_starts = (block.lengths.cumsum() - block.lengths).repeat(block.lengths)
    features = np.hstack([block.numbers[spell_starts, :3], block.numbers[:, 3:]])
    labels = block.labels[spell_starts]
    sample = rng.integers(len(features), size=len(features))
    node_ids = spell_starts % 3
    candidate_features = np.array([[0, 1], [3, 2]])
    binned_rows = forest._BinnedRows(replace(block, numbers=features, labels=labels))

    def bincount_spy(bin_indices, *args, **kwargs):
        input_sizes.append(len(bin_indices))
        return bincount(bin_indices, *args, **kwargs)

    monkeypatch.setattr(np, "bincount", bincount_spy)
    for label, counts in enumerate(
        binned_rows.count(sample, node_ids, candidate_features, np.full(4, 32))
    ):
        node_samples = [
            sample[(node_ids[sample] == node_id) & (labels[sample] == label)]
            for node_id in (1, 2)
        ]
        expected = [
            bincount(features[rows, col], minlength=32)
            for rows, cols in zip(node_samples, candidate_features)
            for col in cols
        ]
        assert counts.tolist() == np.concatenate(expected).tolist()
    spells_per_node = [
        len(set(spell_starts[node_ids == node_id])) for node_id in (1, 2)
    ]
    assert (
        sum(input_sizes)
        == 2 * spells_per_node[0] + spells_per_node[1] + (node_ids == 2).sum()
    )
