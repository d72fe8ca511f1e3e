"""Tiled vector search, where a tile pairs one block of queries with one shard of rows.

Queries are compared with rows in the same ``cell``. Each cell, whatever its size, is hash-partitioned by id into
shards and blocks, so even a heavily duplicated vector causes no skew. Neither side is broadcast or collected, and a
task holds one tile in memory at a time.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spellwork.functions.columns import typed_literal
from spellwork.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class Vectors:
    """Unique ids in ascending order, each with one row of a float64 matrix."""

    ids: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice | np.ndarray) -> "Vectors":
        return Vectors(self.ids[rows], self.values[rows])


@dataclass(frozen=True)
class Hits:
    """Scored (query id, row id) pairs."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray

    @classmethod
    def best_of(cls, parts: list["Hits"], k: int) -> "Hits":
        """Return the top ``k`` hits per query, ordered by query, with ties broken by the smaller row id."""
        queries, rows, scores = map(
            np.concatenate,
            zip(*((p.queries, p.rows, p.scores) for p in parts), strict=True),
        )
        order = np.lexsort((rows, -scores, queries))
        top_k = order[concat_ranges(0, np.unique(queries, return_counts=True)[1]) < k]
        return cls(queries[top_k], rows[top_k], scores[top_k])


@dataclass(frozen=True)
class TilingConfig:
    """Target row counts per shard and per query block, and the number of top-k lists combined per merge."""

    shard_rows: int = 16_384
    block_rows: int = 16_384
    fan_in: int = 64


def filter_finite_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector``, dropping rows where either is null or any component is null or non-finite."""
    vectors_df = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    return vectors_df.filter(
        F.isnotnull("id")
        & F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    )


def deduplicate_by_id(vectors_df: DataFrame) -> DataFrame:
    """Keep the lexicographically smallest vector per id. Vectors are shuffled only if there are duplicate ids."""
    if vectors_df.groupBy("id").count().filter("count > 1").isEmpty():
        return vectors_df
    return vectors_df.groupBy("id").agg(F.min("vector").alias("vector"))


def as_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return (
        vectors.flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(len(vectors), dimension)
    )


def cell_sizes(vectors_df: DataFrame) -> dict[int, int]:
    """Return the row count of each non-empty cell."""
    return dict(vectors_df.groupBy("cell").count().collect())


def search_tiles(
    queries: DataFrame,
    rows: DataFrame,
    search: Callable[[Vectors, Vectors], Hits],
    k: int,
    score_type: str,
    tiling: TilingConfig,
) -> DataFrame:
    """Run ``search`` on every tile and merge the top-k lists into ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs need ``id``, ``vector`` and ``cell`` (a bounded, zero-based index), with ids unique within each cell.
    Only vectors of the same dimension are compared.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    row_counts = cell_sizes(rows)
    query_counts = cell_sizes(queries)
    cells = range(max(row_counts | query_counts, default=0) + 1)
    shard_counts = [
        math.ceil(row_counts.get(cell, 0) / tiling.shard_rows) for cell in cells
    ]
    block_counts = [
        math.ceil(query_counts.get(cell, 0) / tiling.block_rows) for cell in cells
    ]

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = Hits(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, score_type)
        )
        if len(block) and len(shard):
            hits = search(_table_to_vectors(block), _table_to_vectors(shard))
        query_ids, counts = np.unique(hits.queries, return_counts=True)
        entries = pa.StructArray.from_arrays([-hits.scores, hits.rows], ["cost", "id"])
        branch = np.repeat(shard["shard"].to_numpy()[:1], len(query_ids))
        return pa.table(
            {
                "query_id": query_ids,
                "branch": branch,
                "best": to_list_array(entries, counts),
            }
        )

    top_k_df = (
        _group_by_tile(
            queries,
            block=_hash_partition_id(block_counts),
            shard=_explode_partition_ids(shard_counts),
        )
        .cogroup(
            _group_by_tile(
                rows,
                block=_explode_partition_ids(block_counts),
                shard=_hash_partition_id(shard_counts),
            )
        )
        .applyInArrow(
            search_tile,
            f"query_id long, branch long, best array<struct<cost: {score_type}, id: long>>",
        )
    )
    n_branches = sum(shard_counts)
    while n_branches > 1:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        parent = F.floor(F.col("branch") / tiling.fan_in)
        top_k_df = top_k_df.groupBy("query_id", parent.alias("branch")).agg(
            merged.alias("best")
        )
        n_branches = math.ceil(n_branches / tiling.fan_in)
    return top_k_df.select(
        "query_id", F.posexplode("best").alias("place", "hit")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.id",
        (0 - F.col("hit.cost")).alias("score"),
    )


def _cell_partition_range(counts: list[int]) -> tuple[Column, Column]:
    """Return the first partition id and partition count for a row's cell. Ids are consecutive across all cells."""
    return tuple(
        typed_literal(values, "array<long>")[F.col("cell")]
        for values in (lengths_to_offsets(counts).tolist(), counts)
    )


def _hash_partition_id(counts: list[int]) -> Column:
    first_id, n_partitions = _cell_partition_range(counts)
    return first_id + F.pmod(F.xxhash64("id"), n_partitions)


def _explode_partition_ids(counts: list[int]) -> Column:
    first_id, n_partitions = _cell_partition_range(counts)
    return F.explode(
        F.when(n_partitions > 0, F.sequence(first_id, first_id + n_partitions - 1))
    )


def _group_by_tile(vectors_df: DataFrame, block: Column, shard: Column) -> GroupedData:
    tile_keys = [
        block.alias("block"),
        shard.alias("shard"),
        F.size("vector").alias("length"),
    ]
    return (
        vectors_df.toDF(*vectors_df.columns)
        .select("id", "vector", *tile_keys)
        .groupBy("block", "shard", "length")
    )


def _table_to_vectors(table: pa.Table) -> Vectors:
    ids = table["id"].to_numpy()
    values = as_matrix(table["vector"].combine_chunks(), table["length"][0].as_py())
    return Vectors(ids, values)[np.argsort(ids)]
