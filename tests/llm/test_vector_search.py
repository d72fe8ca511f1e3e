"""Test exact and approximate vector search against brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from spellwork.llm import exact_search, forest_search, queries
from spellwork.llm.exact_search import top_inner_products
from spellwork.llm.forest import RandomProjectionForest
from spellwork.llm.forest_search import nearest_by_cosine
from spellwork.llm.tiles import TilingConfig
from spellwork.operators.frames import create_local_dataframe
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

SMALL_TILES = TilingConfig(shard_rows=40, block_rows=8, fan_in=2)
INVALID_VECTOR_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_top_k(query_rows, corpus_rows, k, score_fn):
    for query_id, query in query_rows:
        scored = [
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


def quantised_product(left, right):
    return sum(
        math.floor(256 * x) * math.floor(256 * y)
        for x, y in zip(left, right, strict=True)
    )


def cosine(left, right):
    return math.sumprod(left, right) / math.hypot(*left) / math.hypot(*right)


def test_exact_search_merges_tiles_and_breaks_ties_by_id(spark):
    vectors = np.random.default_rng(0).normal(size=(200, 2)).round(1)
    vectors[::3] = vectors[0]
    rows = [
        *enumerate(vectors.tolist()),
        (300, [0.0, 0.0]),
        (301, [1.0]),
        (302, [-2.0]),
        (303, [3e6 + 1, 0.1]),
    ]
    rows.append((304, [1e6 + 1 / 256, 0.3]))
    query_rows = rows[::10] + rows[-4:]
    result_df = top_inner_products(
        create_vectors_df(spark, query_rows + INVALID_VECTOR_ROWS + query_rows[:2]),
        create_vectors_df(spark, rows + INVALID_VECTOR_ROWS + rows[:9]),
        5,
        tiling=SMALL_TILES,
    )
    assert_same_rows(
        collect_rows(result_df),
        list(brute_force_top_k(query_rows, rows, 5, quantised_product)),
    )


@pytest.mark.parametrize(
    ("search", "score"),
    [(top_inner_products, quantised_product), (nearest_by_cosine, cosine)],
)
def test_deduplicates_ids_across_vector_dimensions(spark, search, score):
    rows = [(0, [1.0]), (1, [2.0]), (2, [3.0, 4.0]), (3, [5.0, 1.0])]
    vectors_df = create_vectors_df(spark, [*rows, (0, [2.0, 2.0])])
    assert_same_rows(
        collect_rows(search(vectors_df, vectors_df, 5)),
        list(brute_force_top_k(rows, rows, 5, score)),
    )


def test_deduplicates_hot_key_before_tiling(spark, monkeypatch):
    search_tiles = exact_search.search_tiles
    input_counts = []

    def search_tiles_spy(queries_df, corpus_df, *args):
        input_counts.append((queries_df.count(), corpus_df.count()))
        return search_tiles(queries_df, corpus_df, *args)

    monkeypatch.setattr(exact_search, "search_tiles", search_tiles_spy)
    rows = [(vec_id, [vec_id / 8, 1.0]) for vec_id in range(20)]
    vectors_df = create_vectors_df(
        spark, rows + [(7, [float(i), 0.0]) for i in range(1, 500)]
    )
    assert_same_rows(
        collect_rows(top_inner_products(vectors_df, vectors_df, 5)),
        list(brute_force_top_k(rows, rows, 5, quantised_product)),
    )
    assert input_counts == [(20, 20)]


def test_inner_product_saturates_on_int64_overflow(spark):
    vectors_df = create_vectors_df(spark, [(0, [1e30]), (1, [1e30]), (2, [-1e30])])
    result_df = top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 5)
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, 1 - 2**63),
    ]


def test_exact_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.exact_neighbours(spark, medium_dir), medium_dir, "exact_neighbours"
    )


def test_forest_search_returns_all_candidates_when_fewer_than_k_and_skips_invalid_rows(
    spark,
):
    rows = [
        (0, [1.0, 0.0]),
        (1, [3.0, 4.0]),
        (2, [-1e200, 1e200]),
        (3, [3.0, 4.0]),
        (4, [7.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*rows, *rows[:2], (5, [0.0, -0.0]), (6, []), *INVALID_VECTOR_ROWS]
    )
    assert_same_rows(
        collect_rows(nearest_by_cosine(vectors_df, vectors_df, 5)),
        list(brute_force_top_k(rows, rows, 5, cosine)),
    )


def test_forest_search_meets_recall_target_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(6000, 24))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    actual = collect_rows(
        nearest_by_cosine(
            create_vectors_df(spark, rows[::100]),
            create_vectors_df(spark, rows),
            5,
            tiling=TilingConfig(2000, 40),
        )
    )

    expected = list(brute_force_top_k(rows[::100], rows, 5, cosine))
    assert len(actual) == len(expected)
    assert len(
        {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
    ) >= 0.93 * len(expected)
    assert [hit[3] for hit in actual] == pytest.approx(
        [cosine(vectors[hit[0]], vectors[hit[2]]) for hit in actual]
    )
    assert [hit[2] for hit in sorted(actual)[:5]] == [3, 6, 9, 12, 15]


def test_clustered_queries_probe_few_cells(spark, monkeypatch):
    rng = np.random.default_rng(3)
    search_tiles = forest_search.search_tiles
    probe_counts = []

    def search_tiles_spy(queries_df, *args):
        probe_counts.append(queries_df.count())
        return search_tiles(queries_df, *args)

    monkeypatch.setattr(forest_search, "search_tiles", search_tiles_spy)
    vectors = rng.normal(size=(100, 16)).repeat(32, axis=0) + 0.1 * rng.normal(
        size=(3200, 16)
    )
    rows = list(enumerate(vectors.tolist()))
    result_df = nearest_by_cosine(
        create_vectors_df(spark, rows[::50]),
        create_vectors_df(spark, rows),
        5,
        trees=2,
        tiling=TilingConfig(100),
    )
    expected = {hit[::2] for hit in brute_force_top_k(rows[::50], rows, 5, cosine)}
    assert len({hit[::2] for hit in collect_rows(result_df)} & expected) >= 0.93 * len(
        expected
    )
    assert probe_counts[0] / len(rows[::50]) <= 6


def test_forest_finds_neighbours_with_small_candidate_set():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(8000, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = RandomProjectionForest(points, trees=8, leaf_rows=32, random=rng)
    candidates = [
        forest.candidates(query, leaves=16, at_least=6) for query in points[:50]
    ]
    hits = [
        np.isin(np.argsort(-points @ query)[1:6], indices)
        for query, indices in zip(points, candidates)
    ]
    assert max(map(len, candidates)) < 0.07 * len(points) and np.mean(hits) > 0.95


def test_approximate_query_reaches_90_percent_recall(spark, medium_dir):
    records = pq.read_table(f"{medium_dir}/embeddings.parquet").to_pylist()
    rows = [(row["vec_id"], row["embedding"]) for row in records]
    expected = {
        hit[::2]
        for hit in brute_force_top_k(
            [row for row in rows if row[0] % 50 == 0], rows, 5, cosine
        )
    }
    actual = {
        hit[::2]
        for hit in collect_rows(queries.approximate_neighbours(spark, medium_dir))
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize("search", [top_inner_products, nearest_by_cosine])
def test_empty_queries_or_corpus_returns_no_rows(spark, search):
    vectors_df = create_vectors_df(spark, [(1, [1.0])])
    empty_df = create_vectors_df(spark, [])
    assert (
        search(vectors_df, empty_df, 5)
        .union(search(empty_df, vectors_df, 5))
        .union(search(empty_df, empty_df, 5))
        .count()
        == 0
    )
