"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Two documents are connected by an edge if their signatures share an LSH band and their exact weighted Jaccard
similarity meets the threshold. Each connected component is a duplicate class. Classes are computed without an
all-pairs comparison in each bucket, but with the same result:

1. Deduplicate exact copies, keeping the document with the lowest id.
2. Compare each bucket's members with its lowest-weight member (the pivot). This resolves groups of nearly
   identical documents of any size.
3. Resolve buckets that still contain multiple classes exactly, using ``find_cross_class_edges``.

Text is only shuffled for candidate documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.llm.arrays import ngram_hashes
from spellwork.llm.bucket_links import find_cross_class_edges
from spellwork.llm.components import connected_components
from spellwork.llm.frames import (
    broadcast_if_small,
    unique_column_name,
    limit_arrow_batch_size,
    sanitize_text,
)
from spellwork.llm.shingles import TfIdf
from spellwork.llm.weighted_minhash import WeightedMinHash, weighted_jaccard
from spellwork.operators.joins import lookup_join, small_lookup_join
from spellwork.operators.ordered import pick_per_key
from spellwork.runtime import materialize

_FLOAT_TOLERANCE = 1e-9
# Comparing two texts takes about as long as joining this many rows.
_COST_PER_PAIR = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The default LSH bands give 99.96% recall for pairs exactly at the threshold.

    ``max_common`` limits the size of the common-shingle table sent to every task; see ``TfIdf``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    band_samples: int = 5
    max_common: int = 1 << 18
    seed: int = 0


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per integer id, with ``class_id`` (the lowest id in its class) and ``n_rows`` (its row count).

    Word comparison ignores case and ASCII punctuation. Null text is treated as empty, and text with no words
    matches only its exact copies. Rows that share an id are treated as one document, with one of their texts
    chosen deterministically. Rows with a null id are dropped, other columns are ignored, and empty input
    produces an empty result.
    """
    texts = limit_arrow_batch_size(docs).select(
        F.col(id_column).cast("long").alias("node"),
        sanitize_text(text_column).alias("text"),
    )
    texts = texts.filter(F.isnotnull("node")).withColumn("digest", _digest("text"))
    tf_idf = TfIdf.fit(texts, similarity.shingle_words, similarity.max_common)
    sketches = materialize(
        pick_per_key(
            _sketch(texts, tf_idf, similarity), ["node"], ["digest"], count_as="n_rows"
        )
    )
    unique_docs = materialize(
        pick_per_key(sketches.drop("n_rows"), ["digest"], ["node"], count_as="copies")
    )

    bucket_entries = unique_docs.select(
        "node", "weight", F.explode("bands").alias("bucket")
    )
    pivots = bucket_entries.groupBy("bucket").agg(
        F.min_by("node", "weight").alias("pivot"), F.count("*").alias("size")
    )
    members = materialize(
        small_lookup_join(
            bucket_entries,
            materialize(pivots.filter("size > 1").drop("size")),
            ["bucket"],
        )
    )
    n_members = members.count()
    candidate_ids = broadcast_if_small(
        members.select("node").distinct(), at_most=n_members
    )
    candidates = materialize(
        pick_per_key(
            texts.join(candidate_ids, "node", "left_semi"), ["node"], ["digest"]
        ).drop("digest")
    )

    non_pivots = members.filter(F.col("node") != F.col("pivot"))
    threshold = similarity.threshold - _FLOAT_TOLERANCE
    pairs = materialize(non_pivots.select("node", "pivot").distinct())
    parents = connected_components(
        _filter_similar_pairs(pairs, candidates, tf_idf, threshold)
    )
    labeled_members = _with_class_ids(non_pivots.drop("pivot"), parents)
    parents = connected_components(
        parents.union(
            find_cross_class_edges(
                labeled_members, n_members, candidates, tf_idf, threshold
            )
        )
    )

    duplicate_classes = (
        _with_class_ids(unique_docs, parents)
        .filter("copies > 1 OR node != class_id")
        .select("digest", "class_id")
    )
    labeled_docs = small_lookup_join(
        sketches, materialize(duplicate_classes), ["digest"], how="left"
    )
    return labeled_docs.select(
        F.col("node").alias(id_column),
        F.coalesce("class_id", "node").alias("class_id"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id in each class from ``near_duplicate_classes``.

    All columns are preserved. Rows with a null id belong to no class and are kept.
    """
    key_column = unique_column_name(docs, "id")
    row_column = unique_column_name(docs, "row")
    classes = near_duplicate_classes(
        docs, similarity, id_column, text_column
    ).withColumnRenamed(id_column, key_column)
    is_canonical = F.col(key_column) == F.col("class_id")
    join_condition = F.col(id_column) == F.col(key_column)
    duplicates = materialize(classes.filter(~is_canonical | (F.col("n_rows") > 1)))
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select(key_column)), join_condition, "left_anti"
    )
    repeated_ids = duplicates.filter(is_canonical).select(key_column)
    if not repeated_ids.count():
        return unique_docs
    repeated_rows = docs.join(
        broadcast_if_small(repeated_ids), join_condition, "left_semi"
    )
    row_struct = F.struct(
        *[repeated_rows[i] for i in range(len(repeated_rows.columns))]
    )
    sort_key = F.struct(_digest(sanitize_text(text_column)), F.to_json(row_struct))
    return unique_docs.union(
        repeated_rows.groupBy(id_column)
        .agg(F.min_by(row_struct, sort_key).alias(row_column))
        .select(f"{row_column}.*")
    )


def _digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def _with_class_ids(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    joined = nodes.join(broadcast_if_small(parents), "node", "left")
    return joined.withColumn("class_id", F.coalesce("parent", "node")).drop("parent")


def _sketch(texts: DataFrame, tf_idf: TfIdf, similarity: SimilarityConfig) -> DataFrame:
    """Replace each text with its total TF-IDF weight and its LSH band hashes."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = WeightedMinHash(
            similarity.bands * similarity.band_samples, similarity.seed, tf_idf.rare_idf
        )
        for batch in batches:
            shingles = tf_idf.weigh(batch["text"])
            signatures = np.array(
                [minhash.signature(*doc_shingles) for doc_shingles in shingles.each()]
            ).view(np.uint64)
            hashes = ngram_hashes(
                signatures.reshape(-1, similarity.band_samples).T,
                similarity.band_samples,
            )
            bands = hashes.view(np.int64).reshape(-1, similarity.bands) + np.arange(
                similarity.bands
            )
            bands = pa.array(
                list(bands), pa.list_(pa.int64()), mask=shingles.counts == 0
            )
            yield batch.drop_columns("text").append_column(
                "weight", shingles.totals()
            ).append_column("bands", bands)

    return texts.mapInArrow(
        sketch_batches, "node long, digest binary, weight double, bands array<long>"
    )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, tf_idf: TfIdf, threshold: float
) -> DataFrame:
    """Return the (``node``, ``pivot``) pairs that meet the similarity threshold. ``pivot`` may be heavily skewed."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (
                tf_idf.weigh(batch[column]).each() for column in ("text", "pivot_text")
            )
            yield batch.select(["node", "pivot"]).filter(
                np.fromiter(map(weighted_jaccard, *sides), float) >= threshold
            )

    pivots = texts.withColumnsRenamed({"node": "pivot", "text": "pivot_text"})
    text_pairs = lookup_join(pairs, pivots, ["pivot"], row_cost=_COST_PER_PAIR).join(
        texts, "node"
    )
    return text_pairs.mapInArrow(verify_pairs, "node long, pivot long")
