"""Histogram-based random forest (Breiman, 2001), grown one level per pass over the data.

Numeric features are binned once. Each tree's bootstrap sample is regenerated from its seed on every pass rather than
stored, so a cached row takes a few bytes regardless of the number of trees. Tasks emit only per-node histograms.
"""

import math
import sys
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellwork.features.matrix import FeatureMatrix
from spellwork.journeys.snapshots import SNAPSHOT_KEY
from spellwork.models.base import SEED, RiskModel
from spellwork.models.blocks import (
    Block,
    BlockStatistic,
    block_sums,
    split_dense_and_codes,
)
from spellwork.models.classifiers import TreeModel

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A spell's snapshots are near-duplicates, so much deeper trees would only overfit.
FOREST_DEPTH = 8

_MAX_BINS = 32
_WORD_BITS = 32
_BIN_EDGE_SAMPLE_ROWS = 10_000
_NODES_PER_PASS = 32_768
_EPSILON = 1e-12


class Node(NamedTuple):
    """A tree node. Rows above the threshold go to node ``left + 1``, the rest to ``left``. Leaves have ``left`` 0."""

    prob: float
    place: int = 0
    threshold: float = 0.0
    left: int = 0
    gain: float = 0.0


class _FrontierNode(NamedTuple):
    """A leaf that may still be split. ``tried`` holds the indices of its candidate features."""

    tree: int
    node: int
    depth: int
    tried: list[int]


@dataclass(frozen=True)
class Forest(RiskModel):
    """A forest stored as one node list per tree, root first. Feature importance is the normalised impurity decrease."""

    names: list[str]
    levels: int
    trees: list[list[Node]]

    def score(self, rows: DataFrame) -> DataFrame:
        width = len(self.names) - self.levels
        trees = [np.array(tree).T for tree in self.trees]

        def predict_proba(features: pa.Array) -> pa.Array:
            table = np.column_stack(split_dense_and_codes(features, width))
            total = np.zeros(len(features))
            row_offsets = np.arange(len(table)) * (width + 1)
            for probs, feature_ids, thresholds, lefts, _ in trees:
                feature_ids = feature_ids.astype(int)
                lefts = lefts.astype(int)
                node_ids = np.zeros(len(table), int)
                while (left := lefts[node_ids]).any():
                    feature_id = feature_ids[node_ids]
                    value = table.take(row_offsets + np.minimum(feature_id, width))
                    above = np.where(
                        feature_id < width,
                        value > thresholds[node_ids],
                        value == feature_id - width + 1,
                    )
                    node_ids = np.where(left > 0, left + above, node_ids)
                total += probs[node_ids]
            return pa.array(total / len(trees))

        return rows.withColumn(
            "prob", F.arrow_udf(predict_proba, "double")("features")
        ).drop("features")

    def leading_features(self, n: int) -> list[tuple[str, float]]:
        totals = np.zeros(len(self.names))
        for _, feature_ids, _, _, gains in (np.array(tree).T for tree in self.trees):
            totals += np.bincount(feature_ids.astype(int), gains, len(totals)) / (
                gains.sum() or 1
            )
        importances = (totals / (totals.sum() or 1)).tolist()
        return sorted(
            zip(self.names, importances, strict=True),
            key=lambda pair: (-pair[1], pair[0]),
        )[:n]

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, state: Mapping[str, Any]
    ) -> RiskModel:
        """Load a forest, falling back to ``TreeModel`` if it was saved as a Spark ML pipeline."""
        return (
            cls(**state) if "trees" in state else TreeModel.load(spark, folder, state)
        )


def train_random_forest(
    matrix: FeatureMatrix,
    *,
    n_estimators: int = 100,
    min_samples_leaf: int = 1,
    max_features: str | float = "sqrt",
    max_depth: int = FOREST_DEPTH,
    criterion: str = "gini",
    random_state: int = SEED,
) -> Forest:
    """Fit a random forest. ``max_features`` is ``sqrt`` (or ``auto``), ``log2``, ``all``, a count or a fraction."""
    if criterion.lower() not in _IMPURITIES:
        raise ValueError(
            f"Unknown criterion {criterion!r}; use one of {sorted(_IMPURITIES)}."
        )
    if n_estimators < 1 or min_samples_leaf < 1 or max_depth < 0:
        raise ValueError(
            "A forest needs at least one tree, at least one row per leaf and a depth of 0 or more."
        )
    num_features = len(matrix.names)
    impurity = _IMPURITIES[criterion.lower()]
    seed = random_state % 2**64
    num_candidates = _resolve_max_features(max_features, num_features)
    matrix = matrix.laid_out()
    edges = _compute_bin_edges(matrix)
    thresholds = edges + [np.array([0.5])] * (num_features - len(edges))
    bins = np.array([len(feature_edges) + 1 for feature_edges in thresholds])
    trees = [[Node(0.0)] for _ in range(n_estimators)]
    rngs = np.random.default_rng(seed).spawn(n_estimators)

    def to_bins(numeric: np.ndarray) -> np.ndarray:
        if not np.isfinite(numeric).all():
            raise ValueError(
                "The training rows hold features that are null or not finite."
            )
        return np.reshape(
            [np.searchsorted(*pair) for pair in zip(edges, numeric.T)], numeric.T.shape
        ).T

    def make_frontier_node(tree: int, node: int, depth: int) -> _FrontierNode:
        return _FrontierNode(
            tree,
            node,
            depth,
            rngs[tree].choice(num_features, num_candidates, replace=False).tolist(),
        )

    queue = [make_frontier_node(tree, 0, 0) for tree in range(n_estimators)]
    # Use one block per task so the bootstrap samples don't depend on the Arrow batch size.
    with block_sums(matrix, to_bins, np.uint8, math.inf) as sum_over_blocks:
        while queue:
            frontier, queue = sorted(queue[:_NODES_PER_PASS]), queue[_NODES_PER_PASS:]
            num_bins = bins[[leaf.tried for leaf in frontier]]
            counts = sum_over_blocks(
                _label_counts(trees, frontier, thresholds, seed), 2 * num_bins.sum()
            ).reshape(2, -1)
            for leaf, split in zip(
                frontier,
                _find_best_splits(counts, num_bins, impurity, min_samples_leaf),
                strict=True,
            ):
                (prob, gain, candidate_idx, edge, *child_probs), nodes = (
                    split,
                    trees[leaf.tree],
                )
                if gain <= 0 or leaf.depth == max_depth:
                    nodes[leaf.node] = Node(prob)
                    continue
                feature_id = leaf.tried[candidate_idx]
                nodes[leaf.node] = Node(
                    prob,
                    feature_id,
                    float(thresholds[feature_id][edge]),
                    len(nodes),
                    gain,
                )
                for child_prob in child_probs:
                    if 0 < child_prob < 1 and leaf.depth + 1 < max_depth:
                        queue.append(
                            make_frontier_node(leaf.tree, len(nodes), leaf.depth + 1)
                        )
                    nodes.append(Node(child_prob))
    return Forest(
        matrix.names, matrix.encoder.widest, [_prune_tree(nodes) for nodes in trees]
    )


def _gini(share: np.ndarray) -> np.ndarray:
    return 2 * share * (1 - share)


def _entropy(share: np.ndarray) -> np.ndarray:
    return -sum(p * np.log2(np.where(p > 0, p, 1)) for p in (share, 1 - share))


_IMPURITIES = {"gini": _gini, "entropy": _entropy}


def _resolve_max_features(max_features: str | float, size: int) -> int:
    strategy = str(max_features).lower()
    counts = {
        "sqrt": size**0.5,
        "auto": size**0.5,
        "log2": math.log2(size),
        "onethird": size / 3,
        "all": size,
    }
    if strategy in counts:
        return max(math.ceil(counts[strategy]), 1)
    count = (
        min(int(strategy), size)
        if strategy.isdigit()
        else math.ceil(float(strategy) * size)
    )
    if not 0 < count <= size:
        raise ValueError(
            f"max_features must be a positive count or a fraction up to 1, but got {max_features}."
        )
    return count


def _compute_bin_edges(matrix: FeatureMatrix) -> list[np.ndarray]:
    """Compute bin edges for each numeric feature from a sample of rows.

    Edges are the midpoints between distinct values. If there are too many, only those at the quantiles are kept.
    """
    numeric_cols = [
        scale.apply(name).alias(name) for name, scale in matrix.encoder.scales.items()
    ]
    sample_df = matrix.snapshots.filter(
        F.pmod(F.xxhash64(*SNAPSHOT_KEY), F.lit(matrix.size)) < _BIN_EDGE_SAMPLE_ROWS
    )
    edges = []
    for column in (
        sample_df.select(*numeric_cols).toArrow().columns if numeric_cols else []
    ):
        values, counts = np.unique(column.to_numpy(), return_counts=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > _MAX_BINS:
            quantile_indices = np.searchsorted(
                counts.cumsum(), np.arange(1, _MAX_BINS) * counts.sum() / _MAX_BINS
            )
            midpoints = np.unique(midpoints.take(quantile_indices, mode="clip"))
        edges.append(midpoints)
    return edges


def _label_counts(
    trees: list[list[Node]],
    frontier: list[_FrontierNode],
    thresholds: list[np.ndarray],
    seed: int,
) -> BlockStatistic:
    """Build a statistic that counts bootstrapped rows by label, then frontier node, candidate feature and bin."""
    bins = np.array([len(edges) + 1 for edges in thresholds])
    bootstrap = len(trees) > 1
    active_trees = []
    edge_lookup = [
        {threshold: edge for edge, threshold in enumerate(edges.tolist())}
        for edges in thresholds
    ]
    for tree, leaves in groupby(frontier, lambda leaf: leaf.tree):
        splits = [
            (node.place, edge_lookup[node.place].get(node.threshold, 0), node.left)
            for node in trees[tree]
        ]
        active_trees.append(
            (
                tree,
                np.array(splits, np.int32),
                np.array([[leaf.node, *leaf.tried] for leaf in leaves], np.int32),
            )
        )

    def compute_histograms(block: Block) -> np.ndarray:
        rows = _BinnedRows(block)
        num_rows = len(block.labels)
        counts = []
        checksum = zlib.crc32(block.labels.tobytes() + block.numbers.tobytes())
        for tree, splits, leaves in active_trees:
            rng = np.random.default_rng([seed, tree, checksum])
            sample = (
                rng.integers(num_rows, size=num_rows)
                if bootstrap
                else np.arange(num_rows)
            )
            reached = rows.buds_reached(splits.tolist(), leaves[:, 0].tolist())
            counts.append(
                rows.count(sample, reached, leaves[:, 1:].astype(np.intp), bins)
            )
        return np.hstack(counts).ravel()

    return compute_histograms


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values by flat index, skipping the costly bounds check. The indices must be in range."""
    return values.take(indices, mode="wrap")


def _concat_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate non-empty index ranges, returning the indices and the offsets that delimit each range."""
    offsets = np.append(0, (ends - starts).cumsum())
    steps = np.ones(offsets[-1], np.intp)
    steps[offsets[:-1]] = starts - np.append(1, ends)[:-1] + 1
    return steps.cumsum(out=steps), offsets


class _BinnedRows:
    """A block of binned features, laid out for efficient traversal of many trees."""

    def __init__(self, block: Block):
        self._size, self._above = len(block.labels), {}
        # Encode each cell as 2 * bin + label, so a single bincount covers both labels.
        self._cells = np.ascontiguousarray(block.numbers.T) * 2 + block.labels
        # Split runs where the label changes. Each run's flags are bit-packed into words, with its code as the last word.
        run_ids = np.repeat(np.arange(len(block.lengths)), block.lengths)
        is_start = np.diff(2 * run_ids + block.labels, prepend=-1) != 0
        self._runs = is_start.cumsum(dtype=np.int32) - 1
        self._flags = block.flags.shape[1]
        bits = np.packbits(
            np.pad(block.flags, [(0, 0), (0, -self._flags % _WORD_BITS)]),
            axis=1,
            bitorder="little",
        )
        self._words = np.vstack(
            [bits.view("<u4").T, block.codes.astype(np.uint32)]
        ).take(run_ids[is_start], axis=1)
        # One positive row outweighs all negative rows combined, so divmod recovers both label counts from one sum.
        self._worth = np.where(block.labels[is_start], self._size + 1.0, 1.0)
        # Numeric features that are constant within every run are also counted per run.
        self._is_start, self._run_cells = is_start, self._cells.compress(
            is_start, axis=1
        )
        self._is_steady = (self._run_cells.take(self._runs, axis=1) == self._cells).all(
            axis=1
        )

    def buds_reached(self, splits: list[list[int]], frontier: list[int]) -> np.ndarray:
        """Return each row's 1-based frontier index, or 0 if it reaches no frontier node. Rows are routed as bitsets."""
        bit_planes = list(
            np.zeros((len(frontier).bit_length(), (self._size + 7) // 8), np.uint8)
        )
        # Compute the bitwise OR and AND of the leaves' frontier indices under each node. Children follow their parent.
        any_bits = [0] * len(splits)
        for frontier_idx, node in enumerate(frontier, start=1):
            any_bits[node] = frontier_idx
        all_bits = any_bits.copy()
        for node, (_, _, left) in reversed(list(enumerate(splits))):
            if left:
                any_bits[node], all_bits[node] = (
                    any_bits[left] | any_bits[left + 1],
                    all_bits[left] & all_bits[left + 1],
                )
        stack = [(0, ~bit_planes[0], 0)]
        while stack:
            node, row_mask, written_bits = stack.pop()
            (feature_id, edge, left), new_bits = (
                splits[node],
                all_bits[node] & ~written_bits,
            )
            for bit in range(new_bits.bit_length()):
                if new_bits >> bit & 1:
                    bit_planes[bit] |= row_mask
            if left and any_bits[node]:
                above = row_mask & self._rows_above(feature_id, edge)
                stack += [
                    (left, row_mask ^ above, all_bits[node]),
                    (left + 1, above, all_bits[node]),
                ]
        reached = np.zeros(self._size, np.min_scalar_type(len(frontier)))
        for bit in reversed(bit_planes):
            reached += reached
            reached += np.unpackbits(bit, count=self._size)
        return reached

    def count(
        self,
        sample: np.ndarray,
        reached: np.ndarray,
        candidates: np.ndarray,
        bins: np.ndarray,
    ) -> np.ndarray:
        """Build per-label histograms of the sampled rows for each frontier node's candidate features.

        Runs are split into segments whose rows reach the same node. Only numeric features that vary within a run are
        read row by row.
        """
        row_weights = np.zeros(self._size + 1, np.int32)
        is_start = np.append(self._is_start, True)
        np.add.at(row_weights[1:], sample, np.int32(1))
        is_start[1:-1] |= reached[1:] != reached[:-1]
        segment_bounds = np.flatnonzero(is_start)
        nodes = _take_unchecked(reached, segment_bounds[:-1])
        order = nodes.argsort(kind="stable")
        node_bounds = _take_unchecked(nodes, order).searchsorted(
            np.arange(len(candidates) + 1, dtype=nodes.dtype), side="right"
        )
        order, node_bounds = order[node_bounds[0] :], node_bounds - node_bounds[0]
        segment_weights = _take_unchecked(
            np.diff(
                _take_unchecked(row_weights.cumsum(dtype=np.int32), segment_bounds)
            ),
            order,
        ).astype(float)
        run_ids = _take_unchecked(
            _take_unchecked(self._runs, segment_bounds[:-1]), order
        ).astype(np.intp)

        num_bins = bins[candidates]
        is_numeric = candidates < len(self._cells)
        bin_offsets = num_bins.cumsum().reshape(num_bins.shape) - num_bins
        counts = np.zeros(2 * num_bins.sum(), int)

        def fill_histograms(
            mask: np.ndarray,
            table: np.ndarray,
            indices: np.ndarray,
            weights: np.ndarray,
            bounds: np.ndarray,
        ) -> None:
            node_ids = mask.nonzero()[0]
            specs = (
                candidates[mask],
                bounds[node_ids],
                bounds[node_ids + 1],
                2 * bin_offsets[mask],
                2 * num_bins[mask],
            )
            for feature_id, start, end, offset, num_cells in np.transpose(
                specs
            ).tolist():
                if start < end:
                    cell_ids = _take_unchecked(table[feature_id], indices[start:end])
                    counts[offset : offset + num_cells] = np.bincount(
                        cell_ids, weights[start:end], num_cells
                    )

        def fill_histograms_by_row(mask: np.ndarray) -> None:
            sizes = np.diff(node_bounds)
            needs_scan = mask.any(axis=1)
            segments = order[needs_scan.repeat(sizes)]
            rows, offsets = _concat_ranges(
                _take_unchecked(segment_bounds, segments),
                _take_unchecked(segment_bounds[1:], segments),
            )
            fill_histograms(
                mask,
                self._cells,
                rows,
                _take_unchecked(row_weights[1:], rows),
                offsets[np.append(0, (sizes * needs_scan).cumsum())],
            )

        varies_in_run = ~np.append(self._is_steady, True).take(candidates, mode="clip")
        fill_histograms(
            is_numeric & ~varies_in_run,
            self._run_cells,
            run_ids,
            segment_weights,
            node_bounds,
        )
        fill_histograms_by_row(varies_in_run)
        for bin_idx, packed_counts in enumerate(
            self._worth_by_indicator(run_ids, segment_weights, node_bounds, candidates)
        ):
            cells = 2 * (bin_offsets[~is_numeric] + bin_idx)
            counts[cells + 1], counts[cells] = np.divmod(
                packed_counts[~is_numeric].astype(int), self._size + 1
            )
        return counts.reshape(-1, 2).T

    def _worth_by_indicator(
        self,
        run_ids: np.ndarray,
        segment_weights: np.ndarray,
        node_bounds: np.ndarray,
        candidates: np.ndarray,
    ) -> list[np.ndarray]:
        """Return packed label counts per frontier node for rows with each candidate indicator unset and set.

        Each segment is looked up only once.
        """
        words = self._words.take(run_ids, axis=1, mode="wrap")
        packed_counts = segment_weights * _take_unchecked(self._worth, run_ids)
        (word, mask, value), set_counts = self._indicator(
            candidates[:, :, None]
        ), np.zeros(candidates.shape)
        for node, (start, end) in enumerate(pairwise(node_bounds.tolist())):
            if start < end:
                is_set = (words[word[node, :, 0], start:end] & mask[node]) == value[
                    node
                ]
                set_counts[node] = is_set.astype(float) @ packed_counts[start:end]
        return [
            np.diff(np.append(0, packed_counts.cumsum())[node_bounds])[:, None]
            - set_counts,
            set_counts,
        ]

    def _indicator(
        self, feature_ids: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each indicator feature's word index, its bit mask, and the masked value when it is set."""
        idx = np.maximum(feature_ids - len(self._cells), 0)
        is_flag = idx < self._flags
        bit = 1 << (idx % _WORD_BITS)
        mask = np.where(is_flag, bit, 2**_WORD_BITS - 1)
        value = np.where(is_flag, bit, idx - self._flags + 1)
        return (
            np.where(is_flag, idx // _WORD_BITS, -1),
            mask.astype(np.uint32),
            value.astype(np.uint32),
        )

    def _rows_above(self, place: int, edge: int) -> np.ndarray:
        if (place, edge) not in self._above:
            if place < len(self._cells):
                above = self._cells[place] > 2 * edge + 1
            else:
                word, mask, value = self._indicator(place)
                above = _take_unchecked((self._words[word] & mask) == value, self._runs)
            self._above[place, edge] = np.packbits(above)
        return self._above[place, edge]


def _find_best_splits(
    counts: np.ndarray, num_bins: np.ndarray, impurity: Callable, min_samples_leaf: int
) -> Iterator[tuple]:
    """Find the best split for each frontier node.

    Each tuple holds the node's positive rate, the split's gain, candidate index and bin, and the positive rates of
    the left and right children.
    """

    def positive_rate(hist: np.ndarray) -> np.ndarray:
        return hist[1] / np.maximum(hist.sum(axis=0), 1)

    sizes = num_bins.ravel()
    cum_counts = np.pad(counts.cumsum(axis=1), [(0, 0), (1, 0)])
    starts = sizes.cumsum() - sizes
    feature = np.repeat(np.arange(num_bins.size), sizes)
    below = cum_counts[:, 1:] - cum_counts[:, starts].repeat(sizes, axis=1)
    above = cum_counts[:, starts + sizes].repeat(sizes, axis=1) - cum_counts[:, 1:]
    parent, left, right = (
        hist.sum(axis=0) * impurity(positive_rate(hist))
        for hist in (below + above, below, above)
    )
    gains = parent - left - right
    gains[
        (np.minimum(below.sum(axis=0), above.sum(axis=0)) < min_samples_leaf)
        | (gains < _EPSILON * parent)
    ] = 0
    node_offsets = starts[:: num_bins.shape[1]]
    best = node_offsets + [
        node_gains.argmax() for node_gains in np.split(gains, node_offsets[1:])
    ]
    below, above, candidate_idx, bin_offsets = (
        below[:, best],
        above[:, best],
        feature[best] % num_bins.shape[1],
        starts[feature[best]],
    )
    stats = (
        positive_rate(below + above),
        gains[best],
        candidate_idx,
        best - bin_offsets,
        positive_rate(below),
        positive_rate(above),
    )
    return zip(*[stat.tolist() for stat in stats])


def _prune_tree(nodes: list[Node]) -> list[Node]:
    """Collapse splits whose two leaves predict the same class and reindex the remaining nodes."""
    nodes = list(nodes)
    for idx, node in reversed(list(enumerate(nodes))):
        if node.left:
            left, right = nodes[node.left : node.left + 2]
            if (
                not left.left
                and not right.left
                and (left.prob > 0.5) == (right.prob > 0.5)
            ):
                nodes[idx] = Node(node.prob)
    pruned_tree = nodes[:1]
    for idx, node in enumerate(pruned_tree):
        if node.left:
            pruned_tree[idx] = node._replace(left=len(pruned_tree))
            pruned_tree += nodes[node.left : node.left + 2]
    return pruned_tree
