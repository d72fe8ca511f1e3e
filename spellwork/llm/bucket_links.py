"""Find the similarity edges that remain after each bucket's members have been compared with a single pivot.

The total weight of the shingles a member shares with other classes gives an upper bound on its similarity to any of
them, which prunes documents that only share boilerplate. The remaining candidates are compared exactly, using one
matrix product per bucket tile. Each tile emits only edges between classes it has not already connected, so a
bucket's full set of pairs is never materialized.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from spellwork.llm.arrays import lengths_to_segment_ids
from spellwork.llm.frames import broadcast_if_small
from spellwork.llm.shingles import TfIdf
from spellwork.operators.frames import create_local_dataframe
from spellwork.operators.joins import small_lookup_join
from spellwork.runtime import materialize

_EDGE_SCHEMA = "class_id long, linked_id long"
# Approximate limits for each side of a tile: total weight (a few megabytes of text) and number of texts.
_TILE_WEIGHT = 2_000_000
_TILE_TEXTS = 256


def find_cross_class_edges(
    members: DataFrame, at_most: int, texts: DataFrame, tf_idf: TfIdf, threshold: float
) -> DataFrame:
    """Return class ID pairs that connect all classes whose members share a bucket and meet the similarity threshold.

    ``members`` has columns ``bucket``, ``node``, ``weight`` and ``class_id``, and ``at_most`` is an upper bound on
    its row count. ``texts`` has columns ``node`` and ``text``.
    """
    members = _filter_multi_class_buckets(members, at_most)
    if not (at_most := members.count()):
        return create_local_dataframe(members.sparkSession, [], _EDGE_SCHEMA)
    node_classes = broadcast_if_small(
        members.select("node", "class_id").distinct(), at_most
    )
    shared_weights = broadcast_if_small(
        _cross_class_shared_weight(texts.join(node_classes, "node"), tf_idf), at_most
    )
    # For weights a and b with overlap s, weighted Jaccard similarity is s / (a + b - s), which bounds a match's weight.
    max_match_weight = F.col("shared") * (1 + 1 / threshold) - F.col("weight")
    candidates = materialize(
        members.join(shared_weights, "node").filter(
            max_match_weight >= F.col("lightest")
        )
    )
    return _links_within_tiles(candidates, at_most, texts, tf_idf, threshold)


def _filter_multi_class_buckets(members: DataFrame, at_most: int) -> DataFrame:
    """Keep members of buckets with multiple classes, adding each bucket's largest class and minimum weight."""
    class_stats = members.groupBy("bucket", "class_id").agg(
        F.count("*").alias("size"), F.min("weight").alias("weight")
    )
    bucket_stats = class_stats.groupBy("bucket").agg(
        F.max_by("class_id", "size").alias("largest"),
        F.min("weight").alias("lightest"),
        F.count("*").alias("classes"),
    )
    return materialize(
        small_lookup_join(
            members,
            bucket_stats.filter("classes > 1"),
            ["bucket"],
            at_most=at_most // 2,
        )
    )


def _cross_class_shared_weight(texts: DataFrame, tf_idf: TfIdf) -> DataFrame:
    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = tf_idf.weigh(batch["text"])
            node_keys = batch.select(["node", "class_id"]).take(
                lengths_to_segment_ids(shingles.counts)
            )
            yield node_keys.append_column("shingle", shingles.hashes).append_column(
                "weight", shingles.values
            )

    node_shingles = texts.mapInArrow(
        explode_shingles, "node long, class_id long, shingle long, weight double"
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("class_id") < F.max("class_id")).alias("in_several")
    )
    shared_shingles = materialize(shingle_flags.filter("in_several").select("shingle"))
    return (
        small_lookup_join(node_shingles, shared_shingles, ["shingle"])
        .groupBy("node")
        .agg(F.sum("weight").alias("shared"))
    )


def _links_within_tiles(
    members: DataFrame, at_most: int, texts: DataFrame, tf_idf: TfIdf, threshold: float
) -> DataFrame:
    """Compare the members outside each bucket's largest class with all members of that bucket, tile by tile."""
    is_minority_class = F.col("class_id") != F.col("largest")
    # Integer sums are order-independent, so both sides of the cogroup get the same grid.
    cost = F.least(
        F.greatest(F.ceil("weight"), F.lit(_TILE_WEIGHT // _TILE_TEXTS)),
        F.lit(_TILE_WEIGHT),
    )
    grids = members.groupBy("bucket").agg(
        F.ceil(F.sum(F.when(is_minority_class, cost)) / _TILE_WEIGHT).alias("rows"),
        F.ceil(F.sum(cost) / _TILE_WEIGHT).alias("columns"),
        (F.min("class_id") < F.max("class_id")).alias("is_undecided"),
    )
    candidates = small_lookup_join(
        members, grids.filter("is_undecided"), ["bucket"], at_most=at_most
    ).join(texts, "node")

    def group_by_tile(df: DataFrame, hash_axis: str, replica_axis: str) -> GroupedData:
        hash_index = F.pmod(F.xxhash64("node"), f"{hash_axis}s").alias(hash_axis)
        replica_index = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(f"{replica_axis}s") - 1)
        ).alias(replica_axis)
        df = df.select("bucket", hash_index, replica_index, "class_id", "text")
        return df.toDF(*df.columns).groupBy("bucket", "row", "column")

    def find_tile_edges(left: pa.Table, right: pa.Table) -> pa.Table:
        similarities = tf_idf.similarities(
            *(table["text"].combine_chunks() for table in (left, right))
        )
        return _spanning_edges(
            left["class_id"].to_numpy(),
            right["class_id"].to_numpy(),
            similarities >= threshold,
        )

    tiles = group_by_tile(
        candidates.filter(is_minority_class), "row", "column"
    ).cogroup(group_by_tile(candidates, "column", "row"))
    return tiles.applyInArrow(find_tile_edges, _EDGE_SCHEMA)


def _spanning_edges(
    left: np.ndarray, right: np.ndarray, is_similar: np.ndarray
) -> pa.Table:
    """Return the edges of a spanning forest of the class similarity graph."""
    class_ids = np.concatenate([left, right])
    edges = []
    for row in np.flatnonzero(is_similar.any(axis=1)):
        ids_to_merge = np.setdiff1d(
            class_ids[len(left) :][is_similar[row]], class_ids[row]
        )
        edges += [(class_ids[row], linked_id) for linked_id in ids_to_merge]
        class_ids[np.isin(class_ids, ids_to_merge)] = class_ids[row]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["class_id", "linked_id"]
    )
