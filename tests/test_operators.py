"""Test the generic operators against brute-force implementations, with and without key skew."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from spellwork.operators import nearest, ordered
from spellwork.operators.counting import approx_trailing_distinct_counts
from spellwork.operators.distributions import describe_columns, linear_trend
from spellwork.operators.frames import create_local_dataframe
from spellwork.operators.joins import lookup_join, small_lookup_join
from spellwork.operators.quality import DataIntegrityError, require_unique
from spellwork.operators.skew import build_hot_key_predicate
from spellwork.runtime import materialize
from tests.support import assert_same_rows, collect_rows

SCHEMA = "key string, id long, score double, value long"


def generate_skewed_rows(num_rows=900):
    """Generate rows with tied scores and mostly null values. About a third share a hot key and a third have a null key."""
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot", None, f"key {rng.randint(1, 40)}"]),
            row_id,
            rng.choice([0.0, 0.5]),
            rng.randint(-5, 5) if rng.random() < 0.1 and row_id % 300 < 100 else None,
        )
        for row_id in range(num_rows)
    ]


def compute_reference_scan(rows, key_func):
    def sum_non_null(values):
        non_null_values = [value for value in values if value is not None]
        return sum(non_null_values) if non_null_values else None

    for _, group in groupby(
        sorted(rows, key=lambda row: (key_func(row), -row[2], row[1])), key_func
    ):
        group = list(group)
        values = [row[3] for row in group]
        padded = [None, *values, None]
        last_non_null = None
        for i, row in enumerate(group):
            last_non_null = last_non_null if row[3] is None else row[3]
            yield *row, i + 1, sum_non_null(values[: i + 1]), sum_non_null(
                values
            ), last_non_null, padded[i], padded[i + 2]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("session", ["spark", "skewed_spark"])
def test_scan_matches_sequential_reference(request, session, keys):
    rows = generate_skewed_rows()
    result_df = ordered.scan(
        create_local_dataframe(request.getfixturevalue(session), rows, SCHEMA),
        keys,
        [F.desc("score"), "id"],
        number=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        overall=ordered.key_total("value"),
        latest=ordered.forward_fill("value"),
        before=ordered.previous_value("value"),
        after=ordered.next_value("value"),
    )
    assert_same_rows(
        collect_rows(result_df),
        list(compute_reference_scan(rows, lambda row: str(row[0]) if keys else "")),
    )


def test_add_surrogate_key_handles_empty_input(spark):
    assert (
        ordered.add_surrogate_key(
            create_local_dataframe(spark, [], SCHEMA), ["id"]
        ).count()
        == 0
    )


def test_hot_key_predicate_matches_only_keys_exceeding_partition_size(
    spark, skewed_spark
):
    df = create_local_dataframe(skewed_spark, generate_skewed_rows(), SCHEMA)
    assert set(
        collect_rows(df.filter(build_hot_key_predicate(df, ["key"])).select("key"))
    ) == {("hot",), (None,)}
    assert build_hot_key_predicate(df, ["id"]) is None
    assert (
        build_hot_key_predicate(
            create_local_dataframe(spark, generate_skewed_rows(), SCHEMA), ["key"]
        )
        is None
    )


def test_scan_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    # AQE would otherwise coalesce these small partitions into a single task.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(600_000).withColumn(
        "key", F.when(F.col("id") < 200_000, -1).otherwise(F.col("id"))
    )
    running_sum_df = ordered.scan(df, ["key"], ["id"], total=ordered.running_sum("id"))
    partition_stats_df = running_sum_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key") == -1).alias("hot"), F.max("total")
    )
    assert max(row.hot for row in partition_stats_df.collect()) < 100_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(skewed_spark, how):
    df = create_local_dataframe(skewed_spark, generate_skewed_rows(), SCHEMA)
    lookup_df = create_local_dataframe(
        skewed_spark,
        [("hot", 1), ("key 2", 2), (None, 3), ("unused", 4)],
        "key string, extra int",
    )
    assert_same_rows(
        collect_rows(lookup_join(df, lookup_df, ["key"], how)),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_lookup_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            spark.range(3), create_local_dataframe(spark, [(1,)], "id int"), ["id"]
        )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_small_lookup_join_broadcasts_only_within_row_limit(
    spark, capsys, limit, strategy
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = small_lookup_join(session.range(100), session.range(10), ["id"], limit)
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert joined_df.count() == 10


def test_pick_per_key_takes_all_columns_from_same_row(spark):
    df = create_local_dataframe(
        spark, [("a", 1, 0.5, None), ("a", 2, None, 7), ("b", 3, 0.1, 8)], SCHEMA
    )
    first_rows, last_rows = (
        collect_rows(ordered.pick_per_key(df, ["key"], ["id"], last=keep_last))
        for keep_last in (False, True)
    )
    assert_same_rows(first_rows, [("a", 1, 0.5, None), ("b", 3, 0.1, 8)])
    assert_same_rows(last_rows, [("a", 2, None, 7), ("b", 3, 0.1, 8)])


def test_require_unique_reports_duplicate_key(spark):
    df = create_local_dataframe(spark, [(1,), (2,), (2,)], "id long")
    require_unique(df.distinct(), ["id"])
    with pytest.raises(DataIntegrityError, match="'id': 2"):
        require_unique(df, ["id"])


def test_constant_column_has_zero_stddev_and_null_trend(spark):
    df = spark.range(999, numPartitions=7).select(F.lit(0.1).alias("x"), "id")
    assert describe_columns(df, ["x"], []).first().std_value == 0
    assert collect_rows(linear_trend(df, "x", "id")) == [(999, None, None)]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    visits_df = spark.range(300_000).selectExpr(
        "201401 + id % 3 AS period", "id % 200000 AS who"
    )
    estimates = sorted(
        collect_rows(
            approx_trailing_distinct_counts(visits_df, "period", "who", months=2)
        )
    )
    assert [row[2] for row in estimates] == pytest.approx([100_000] * 3, rel=0.03)
    assert [row[3] for row in estimates] == pytest.approx(
        [100_000, 166_667, 166_667], rel=0.03
    )

    estimates_with_duplicates_df = approx_trailing_distinct_counts(
        visits_df.union(visits_df).repartition(5), "period", "who", months=2
    )
    assert [row[2:] for row in sorted(collect_rows(estimates_with_duplicates_df))] == [
        row[2:] for row in estimates
    ]


def compute_actual_and_exact_distances(spark, queries, points, k):
    def create_vectors_df(vectors, first_id):
        rows = [
            (first_id + i, vector, i % 3) for i, vector in enumerate(vectors.tolist())
        ]
        return materialize(
            create_local_dataframe(
                spark, rows, "id long, features array<double>, code long"
            )
        )

    def append_one_hot_columns(vectors):
        return np.column_stack([vectors, np.eye(3)[np.arange(len(vectors)) % 3, 1:]])

    neighbours_pdf = (
        nearest.CellIndex(create_vectors_df(points, 0))
        .nearest(create_vectors_df(queries, len(points)), k)
        .toPandas()
    )
    queries = append_one_hot_columns(queries)
    points = append_one_hot_columns(points)
    neighbours_pdf = neighbours_pdf.sort_values(["id", "neighbour_no"])
    distances = np.linalg.norm(queries[:, None] - points[None], axis=2)
    assert not neighbours_pdf.duplicated(["id", "point_id"]).any()
    assert neighbours_pdf.distance.to_numpy() == pytest.approx(
        distances[neighbours_pdf.id - len(points), neighbours_pdf.point_id]
    )
    return (
        neighbours_pdf.distance.to_numpy().reshape(len(queries), -1),
        np.sort(distances, axis=1)[:, :k],
    )


@pytest.mark.parametrize("size", [3, 100])
def test_knn_search_is_exact_when_every_point_is_a_centroid(spark, size):
    vectors = np.random.default_rng(1).normal(size=(size + 20, 4))
    actual, exact = compute_actual_and_exact_distances(
        spark, vectors[:20], vectors[20:], k=5
    )
    assert actual == pytest.approx(exact)


def test_multilevel_tiled_knn_search_stays_within_tolerance(skewed_spark, monkeypatch):
    small_index_settings = {
        "_MAX_BROADCAST_POINTS": 100,
        "_POINTS_PER_CELL": 8,
        "_FEWEST_CELLS": 32,
        "_TILE_ROWS": 16,
    }
    for setting, value in small_index_settings.items():
        monkeypatch.setattr(nearest, setting, value)
    vectors = np.random.default_rng(2).normal(size=(2150, 5))
    vectors[:50] = vectors[-1]
    actual, exact = compute_actual_and_exact_distances(
        skewed_spark, vectors[:150], vectors[150:], k=5
    )
    assert np.mean(actual[:, -1] <= 1.2 * exact[:, -1]) >= 0.95


def test_knn_search_expands_until_accuracy_target_is_met(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_SHARE_IN_REACH", 1.0)
    monkeypatch.setattr(nearest, "_TOLERATED_REACH", 1.0)
    vectors = np.random.default_rng(3).normal(size=(1230, 12))
    actual, exact = compute_actual_and_exact_distances(
        spark, vectors[:30], vectors[30:], k=5
    )
    assert actual == pytest.approx(exact)


def test_top_per_key_applies_partial_limit_before_shuffle(spark, capsys):
    df = (
        spark.newSession()
        .range(9000, numPartitions=3)
        .withColumn("key", F.least(F.col("id") % 3, F.lit(1)))
    )
    top_df = ordered.top_per_key(df, ["key"], [F.desc("id")], 2000, "rank")
    assert sorted(
        collect_rows(top_df.groupBy("key").agg(F.min("id"), F.max("rank")))
    ) == [(0, 3000, 2000), (1, 6001, 2000)]
    top_df.explain()
    assert "2000, Partial" in capsys.readouterr().out.split("Exchange")[1]
