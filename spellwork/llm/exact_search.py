"""Exact top-k search by integer inner product, using tiled matrix multiplication, partial sorting and a tree merge."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellwork.llm.tiles import (
    Hits,
    TilingConfig,
    Vectors,
    filter_finite_vectors,
    deduplicate_by_id,
    search_tiles,
)

_SCORE_BATCH_SIZE = 1 << 21
_FLOAT64_EXACT_LIMIT = 2.0**52
_INT64_MAX = np.iinfo(np.int64).max
_SELF_MATCH_SCORE = np.iinfo(np.int64).min


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    scale: float = 256.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top ``k`` rows per query by inner product, after quantizing each component x to floor(scale * x).

    The result has ``query_id``, a 1-based ``rank``, the row id and the integer ``score``, clamped to the 64-bit
    range. Ties are broken by the smaller id, and rows with the query's own id are excluded. A query with fewer than
    ``k`` candidates returns all of them, so the result is empty if either input is empty.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors of different
    dimensions are not compared. Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored.
    """

    def search_tile(query_block: Vectors, shard: Vectors) -> Hits:
        query_block, shard = (
            Vectors(side.ids, np.nan_to_num(np.floor(scale * side.values)))
            for side in (query_block, shard)
        )
        step = max(_SCORE_BATCH_SIZE // len(shard), 1)
        return Hits.best_of(
            [
                _select_top_k(query_block[i : i + step], shard, k)
                for i in range(0, len(query_block), step)
            ],
            k,
        )

    inputs = (
        deduplicate_by_id(filter_finite_vectors(df, id_column, vector_column))
        for df in (queries, rows)
    )
    single_cell_inputs = (df.withColumn("cell", F.lit(0)) for df in inputs)
    return search_tiles(
        *single_cell_inputs, search_tile, k, "long", tiling
    ).withColumnRenamed("id", id_column)


def _select_top_k(queries: Vectors, shard: Vectors, k: int) -> Hits:
    """Find each query's k-th highest score without a full sort, then rank only the rows at or above it."""
    scores = _exact_dot_products(queries.values, shard.values)
    scores[queries.ids[:, None] == shard.ids] = _SELF_MATCH_SCORE
    kth = max(len(shard) - k, 0)
    thresholds = np.maximum(
        np.partition(scores, kth, axis=1)[:, [kth]], _SELF_MATCH_SCORE + 1
    )
    query_idx, row_idx = np.nonzero(scores >= thresholds)
    return Hits.best_of(
        [Hits(queries.ids[query_idx], shard.ids[row_idx], scores[query_idx, row_idx])],
        k,
    )


def _exact_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products in float64, falling back to Python ints when a pair's norm product risks precision loss."""
    with np.errstate(all="ignore"):
        scores = (left @ right.T).astype(np.int64)
        left_norms, right_norms = (
            np.sqrt(np.einsum("ij,ij->i", matrix, matrix)) for matrix in (left, right)
        )
        for i in np.flatnonzero(left_norms * right_norms.max() >= _FLOAT64_EXACT_LIMIT):
            for j in np.flatnonzero(
                left_norms[i] * right_norms >= _FLOAT64_EXACT_LIMIT
            ):
                product = sum(
                    int(x) * int(y) for x, y in zip(left[i], right[j], strict=True)
                )
                scores[i, j] = max(-_INT64_MAX, min(product, _INT64_MAX))
    return scores
