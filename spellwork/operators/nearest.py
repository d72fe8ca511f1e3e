"""Approximate nearest neighbour search by Euclidean distance, without comparing all pairs.

Implements recursive cluster pruning (Chierichetti et al., 2007). A sample of points become cell leaders, every other
point is assigned to a nearby leader, and a query is compared with the points in its few nearest cells. Finding the
nearest leaders is the same problem up to a hundred times smaller, so leaders are indexed recursively until they are
few enough to broadcast. The cost per row is logarithmic in the number of points.

A vector consists of a dense ``features`` array and a ``code``, the index of the active element in an additional
one-hot encoding of any size; 0 means no element is active.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from spellwork.functions.columns import typed_literal
from spellwork.operators.joins import lookup_join
from spellwork.runtime import materialize

PROBES = 8
RECALL_SAMPLE_SIZE = 300

# A search is accepted if, for this fraction of the sampled queries, the k-th neighbour distance is
# within this factor of the exact distance.
_SHARE_IN_REACH, _TOLERATED_REACH = 0.95, 1.2

_POINTS_PER_CELL = 128
_FEWEST_CELLS = 64
_MAX_BROADCAST_POINTS = 1024
# Cells with more queries or points than this are split into tiles to spread skewed cells across tasks.
_TILE_ROWS = 2048
_ROWS_PER_BUNDLE = 20_000

_VECTOR_COLUMNS = ("id", "features", "code")
_MATCH_SCHEMA = "id long, neighbour_no int, point_id long, distance double"


class CellIndex:
    """Reusable nearest neighbour index that partitions points with a unique ``id`` into cells.

    ``points`` is read more than once, so it should be materialized.
    """

    def __init__(self, points: DataFrame):
        self._points = points = points.select(*_VECTOR_COLUMNS)
        self._size = points.count()
        target_cell_size = max(min(_POINTS_PER_CELL, self._size // _FEWEST_CELLS), 1)
        is_leader = (
            F.pmod(F.xxhash64("id", F.lit(self._size)), F.lit(target_cell_size)) == 0
        )
        leaders = materialize(points.filter(is_leader))
        followers = points.filter(~is_leader)
        self._leaders = (
            _BroadcastIndex(leaders)
            if leaders.count() <= _MAX_BROADCAST_POINTS
            else CellIndex(leaders)
        )
        # Assign each leader to its own cell, so no probed cell is empty and every query finds enough points.
        self._members = materialize(
            self._in_cells(followers, 1).unionByName(
                leaders.withColumn("cell", F.col("id"))
            )
        )

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        probes: int = PROBES,
        checked: int = RECALL_SAMPLE_SIZE,
    ) -> DataFrame:
        """Return ``k`` approximate neighbours per query: ``id``, ``neighbour_no``, ``point_id`` and exact ``distance``.

        The result is validated against an exact search on a sample of ``checked`` queries, and ``probes`` is
        doubled until the distances are within tolerance. ``queries`` is read more than once.
        """
        queries = queries.select(*_VECTOR_COLUMNS)
        probes = max(probes, k)
        exact = _exact_kth_neighbour_distances(
            queries.orderBy(F.xxhash64("features", "code")).limit(checked).toArrow(),
            self._points,
            k,
        )
        while True:
            matches = materialize(self.search(queries, k, probes))
            approx = _kth_neighbour_distances(
                matches.filter(
                    F.array_contains(
                        typed_literal(list(exact), "array<bigint>"), F.col("id")
                    )
                )
            )
            num_within_tolerance = sum(
                approx[query_id] <= _TOLERATED_REACH * exact[query_id]
                for query_id in exact
            )
            # With as many probes as points, every cell has been searched.
            if (
                num_within_tolerance >= _SHARE_IN_REACH * len(exact)
                or probes >= self._size
            ):
                return matches
            probes *= 2

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query's ``k`` nearest points within its ``probes`` nearest cells."""
        query_cells = materialize(self._in_cells(queries, probes))
        tiles = _count_tiles(query_cells, "query_tiles").join(
            _count_tiles(self._members, "point_tiles"), "cell"
        )
        tiles, num_bundles = materialize(tiles), math.ceil(
            (query_cells.count() + self._size + 1) / _ROWS_PER_BUNDLE
        )
        tile_cols = ["cell", "query_tile", "point_tile"]
        exact_search = _make_exact_search(k)

        def salt_and_group(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            salted = lookup_join(df, tiles, ["cell"]).withColumn(
                salt_col, F.pmod(F.xxhash64("id"), f"{salt_col}s")
            )
            salted = salted.withColumn(
                replica_col,
                F.explode(
                    F.sequence(F.lit(0).cast("long"), F.col(f"{replica_col}s") - 1)
                ),
            )
            salted = salted.select(
                *_VECTOR_COLUMNS,
                *tile_cols,
                F.pmod(F.xxhash64(*tile_cols), F.lit(num_bundles)).alias("bundle"),
            )
            return salted.toDF(*salted.columns).groupBy("bundle")

        def search_tiles(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
            def split_by_tile(table: pa.Table) -> list[pa.Table]:
                table = table.sort_by(
                    [(name, "ascending") for name in [*tile_cols, "id"]]
                )
                keys = np.column_stack([table[name].to_numpy() for name in tile_cols])
                boundaries = [
                    0,
                    *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1,
                    len(table),
                ]
                return [
                    table[start:end] for start, end in zip(boundaries, boundaries[1:])
                ]

            def get_tile_key(tile: pa.Table) -> tuple[int, ...]:
                return (
                    tuple(tile[name][0].as_py() for name in tile_cols)
                    if len(tile)
                    else ()
                )

            points_by_tile = {
                get_tile_key(tile): tile for tile in split_by_tile(point_table)
            }
            return pa.concat_tables(
                exact_search(
                    tile, points_by_tile.get(get_tile_key(tile), point_table[:0])
                )
                for tile in split_by_tile(query_table)
            )

        cogrouped = salt_and_group(query_cells, "query_tile", "point_tile").cogroup(
            salt_and_group(self._members, "point_tile", "query_tile")
        )
        return _select_k_nearest(cogrouped.applyInArrow(search_tiles, _MATCH_SCHEMA), k)

    def _in_cells(self, df: DataFrame, probes: int) -> DataFrame:
        return df.join(
            self._leaders.search(df, probes, probes).select(
                "id", F.col("point_id").alias("cell")
            ),
            "id",
        )


class _BroadcastIndex:
    """Brute-force index of the top-level leaders, which are broadcast to every executor."""

    def __init__(self, points: DataFrame):
        self._points = points.sparkSession.sparkContext.broadcast(
            points.toArrow().sort_by("id")
        )

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        broadcast_points = self._points
        exact_search = _make_exact_search(k)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from exact_search(
                    pa.Table.from_batches([batch]), broadcast_points.value
                ).to_batches()

        return queries.mapInArrow(search_batches, _MATCH_SCHEMA)


def _count_tiles(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("cell").agg(F.ceil(F.count("*") / _TILE_ROWS).alias(name))


def _kth_neighbour_distances(matches: DataFrame) -> dict[int, float]:
    return dict(matches.groupBy("id").max("distance").collect())


def _exact_kth_neighbour_distances(
    queries: pa.Table, points: DataFrame, k: int
) -> dict[int, float]:
    """Compute the exact k-th neighbour distance for a small set of queries in one pass over the points."""
    exact_search = _make_exact_search(k)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from exact_search(
                queries, pa.Table.from_batches([batch])
            ).to_batches()

    return _kth_neighbour_distances(
        _select_k_nearest(points.mapInArrow(search_batches, _MATCH_SCHEMA), k)
    )


def _select_k_nearest(candidates: DataFrame, k: int) -> DataFrame:
    distance_window = Window.partitionBy("id").orderBy("distance", "point_id")
    return candidates.withColumn(
        "neighbour_no", F.row_number().over(distance_window)
    ).filter(F.col("neighbour_no") <= k)


def _make_exact_search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-task exact k-NN search. It is a closure so that it is serialized to the executors by value."""
    schema = pa.schema(
        {
            "id": pa.int64(),
            "neighbour_no": pa.int32(),
            "point_id": pa.int64(),
            "distance": pa.float64(),
        }
    )

    def exact_search(queries: pa.Table, points: pa.Table) -> pa.Table:
        if not queries.num_rows or not points.num_rows:
            return schema.empty_table()
        query_matrix = (
            queries["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(queries.num_rows, -1)
        )
        point_matrix = (
            points["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(points.num_rows, -1)
        )
        query_codes = queries["code"].to_numpy()[:, None]
        point_codes = points["code"].to_numpy()
        code_sq_dist = (query_codes != point_codes) * (
            (query_codes > 0).astype(np.int8) + (point_codes > 0)
        )
        similarity = (
            2 * query_matrix @ point_matrix.T
            - (point_matrix**2).sum(axis=1)
            - code_sq_dist
        )
        matches = []
        query_idx = np.arange(len(query_matrix))
        for rank in range(1, min(k, len(point_matrix)) + 1):
            nearest_idx = similarity.argmax(axis=1)
            similarity[query_idx, nearest_idx] = -np.inf
            distances = np.sqrt(
                ((query_matrix - point_matrix[nearest_idx]) ** 2).sum(axis=1)
                + code_sq_dist[query_idx, nearest_idx]
            )
            columns = [
                queries["id"],
                np.full(len(query_idx), rank, np.int32),
                points["id"].take(nearest_idx),
                distances,
            ]
            matches.append(pa.table(columns, schema=schema))
        return pa.concat_tables(matches)

    return exact_search
