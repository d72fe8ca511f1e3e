"""Approximate nearest neighbour search by cosine similarity, using random-projection forests.

A single tree fitted on a sample partitions the table into roughly shard-sized cells, and each shard builds a forest
over its rows. Each query is routed to its nearest cells, where it probes the nearest leaves of all trees through a
shared priority queue. The candidates are then ranked by exact similarity.

The number of cells and leaves to probe depends on the data, so both are tuned against brute-force search on sample
queries. Clustered embeddings need few probes; unstructured vectors need many, but still reach the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellwork.llm.forest import RandomProjectionForest
from spellwork.llm.tiles import (
    Hits,
    TilingConfig,
    Vectors,
    as_matrix,
    cell_sizes,
    filter_finite_vectors,
    search_tiles,
)
from spellwork.operators.ordered import top_per_key
from spellwork.runtime import materialize

_NUM_TUNING_QUERIES = 128
_SAMPLE_ROWS_PER_CELL = 128


def nearest_by_cosine(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    recall: float = 0.96,
    trees: int = 32,
    leaf_rows: int = 64,
    sample_rows: int = 50_000,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours, with a recall of about ``recall``.

    The result has ``query_id``, a 1-based ``rank``, the row id and ``score``, the exact cosine similarity as a
    double. Ties are broken by the smaller id, and rows with the query's own id are excluded. A query with fewer than
    ``k`` candidates returns all of them, so the result is empty if either input is empty. Results are deterministic.
    Cell boundaries are fitted on at most ``sample_rows`` rows, but every row is indexed.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped. Vectors of different
    dimensions are not compared. Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored.
    """
    # Split the allowed recall loss evenly between cell selection and leaf selection.
    stage_recall = (1 + recall) / 2

    def search_tile(query_block: Vectors, shard: Vectors) -> Hits:
        points = _l2_normalize(shard.values)
        random = np.random.default_rng(seed)
        forest = RandomProjectionForest(points, trees, leaf_rows, random)
        n_leaves = _leaves_for_recall(forest, points, k, stage_recall, random)
        hits = []
        for query_id, query in zip(
            query_block.ids, _l2_normalize(query_block.values), strict=True
        ):
            candidates = forest.candidates(query, n_leaves, k + 1)
            candidates = candidates[shard.ids[candidates] != query_id]
            scores = np.einsum("ij,j->i", points.take(candidates, axis=0), query).clip(
                -1, 1
            )
            top_k = (
                scores >= np.partition(scores, -k)[-k]
                if len(candidates) > k
                else slice(None)
            )
            ids = shard.ids[candidates[top_k]]
            hits.append(Hits(np.full(len(ids), query_id), ids, scores[top_k]))
        return Hits.best_of(hits, k)

    queries, rows = (
        _prepare_vectors(df, id_column, vector_column) for df in (queries, rows)
    )
    # Duplicate vectors tie and ties are broken by the smaller id, so only the first k + 1 copies can be returned.
    rows = materialize(
        top_per_key(rows, ["vector"], ["id"], k + 1, "copy").drop("copy")
    )
    n_cells = max(math.ceil(rows.count() / tiling.shard_rows), 1)
    cells = _Cells.fit(
        _sample_vectors(rows, min(sample_rows, n_cells * _SAMPLE_ROWS_PER_CELL)),
        n_cells,
        seed,
    )
    rows = materialize(
        rows.withColumn(
            "cell", F.arrow_udf(lambda vectors: cells.of(vectors), "int")("vector")
        )
    )
    n_probes = _cells_for_recall(
        cells, _sample_vectors(queries, _NUM_TUNING_QUERIES), rows, k, stage_recall
    )
    sizes = cell_sizes(rows)
    route_udf = F.arrow_udf(
        lambda vectors: cells.nearest(vectors, n_probes, sizes, k + 1), "array<int>"
    )
    queries = materialize(queries.withColumn("cell", route_udf("vector"))).withColumn(
        "cell", F.explode("cell")
    )
    return search_tiles(
        queries, rows, search_tile, k, "double", tiling
    ).withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class _Cells:
    """One cell per tree leaf for vectors of the most common dimension, ``length``, plus a final cell for all others."""

    tree: RandomProjectionForest
    length: int

    @classmethod
    def fit(cls, sample: pa.Table, cells: int, seed: int) -> "_Cells":
        vectors = sample["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        length = int(np.bincount(lengths).argmax()) if len(lengths) else 1
        points = _l2_normalize(as_matrix(vectors.filter(lengths == length), length))
        return cls(
            RandomProjectionForest(
                points, 1, math.ceil(len(points) / cells), np.random.default_rng(seed)
            ),
            length,
        )

    def usual(self, vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and L2-normalized values of the vectors that have the fitted dimension."""
        indices = np.flatnonzero(vectors.value_lengths().to_numpy() == self.length)
        return indices, _l2_normalize(as_matrix(vectors.take(indices), self.length))

    def of(self, vectors: pa.ListArray) -> pa.Array:
        cells, (indices, points) = np.full(
            len(vectors), len(self.tree.members), np.int32
        ), self.usual(vectors)
        cells[indices] = self.tree.leaves_of(points)
        return pa.array(cells)

    def nearest(
        self, vectors: pa.ListArray, n_probes: int, sizes: dict[int, int], at_least: int
    ) -> pa.Array:
        """Return each vector's ``n_probes`` nearest cells, adding more if needed to cover ``at_least`` rows."""
        routes = [[len(self.tree.members)]] * len(vectors)
        for i, point in zip(*self.usual(vectors), strict=True):
            routes[i], row_count = [], 0
            for cell in self.tree.nearest_leaves(point):
                routes[i].append(cell)
                if (row_count := row_count + sizes.get(cell, 0)) >= at_least and len(
                    routes[i]
                ) >= n_probes:
                    break
        return pa.array(routes, pa.list_(pa.int32()))


def _prepare_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = filter_finite_vectors(rows, id_column, vector_column).filter(
        F.exists("vector", lambda x: x != 0)
    )
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64("id")).limit(size).toArrow()


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    scaled = values / np.abs(values).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cells_for_recall(
    cells: _Cells, tuning_queries: pa.Table, rows: DataFrame, k: int, recall: float
) -> int:
    """Return the number of cells the tuning queries must probe to reach ``recall`` over all rows."""
    query_positions, query_vectors = cells.usual(
        tuning_queries["vector"].combine_chunks()
    )
    query_ids = tuning_queries["id"].to_numpy()[query_positions]

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_positions, points = cells.usual(batch["vector"])
            scores = query_vectors @ points.T
            top_indices = np.argsort(-scores, axis=1)[:, : k + 1]
            query_idx = np.indices(top_indices.shape)[0].ravel()
            row_idx = top_indices.ravel()
            hits = batch.select(["id", "cell"]).take(row_positions[row_idx])
            hits = hits.append_column("query", query_idx).append_column(
                "score", scores[query_idx, row_idx].round(12)
            )
            yield hits.filter(hits["id"].to_numpy() != query_ids[query_idx])

    candidates = rows.mapInArrow(
        search_brute_force, "id long, cell int, query long, score double"
    )
    true_nearest = top_per_key(
        candidates, ["query"], [F.desc("score"), "id"], k, "rank"
    ).collect()
    cell_ranks = [
        np.argsort(list(cells.tree.nearest_leaves(query))) + 1
        for query in query_vectors
    ]
    return math.ceil(
        np.quantile(
            [cell_ranks[hit.query][hit.cell] for hit in true_nearest] or [1], recall
        )
    )


def _leaves_for_recall(
    forest: RandomProjectionForest,
    points: np.ndarray,
    k: int,
    recall: float,
    random: np.random.Generator,
) -> int:
    """Return the number of leaves to probe to reach ``recall`` within a shard, using a sample of its rows as queries."""
    probe_counts = []
    for row_idx in random.permutation(len(points))[:_NUM_TUNING_QUERIES]:
        true_nearest = np.argpartition(
            points @ -points[row_idx], min(k, len(points) - 1)
        )[: k + 1]
        missing = set(true_nearest.tolist()) - {row_idx}
        for n_probes, leaf in enumerate(forest.nearest_leaves(points[row_idx]), 1):
            retrieved = missing.intersection(forest.members[leaf].tolist())
            probe_counts += [n_probes] * len(retrieved)
            if not (missing := missing - retrieved):
                break
    return max(math.ceil(np.quantile(probe_counts or [0], recall)), len(forest.roots))
