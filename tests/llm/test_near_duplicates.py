"""Test weighted MinHash against exact weighted Jaccard similarity, and near-duplicate clusters against brute force."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spellwork.llm import bucket_links, near_duplicates, queries
from spellwork.llm.components import connected_components
from spellwork.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from spellwork.llm.shingles import TfIdf
from spellwork.llm.weighted_minhash import WeightedMinHash, weighted_jaccard
from spellwork.operators.frames import create_local_dataframe
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    documents,
    random_words,
    random_text,
)
from tests.support import collect_rows


def compute_tfidf_shingles(texts, max_common):
    counts = []
    for text in texts:
        words = re.findall(r"[^\t-\r -/:-@\[-`{-~]+", text.lower())
        counts.append(
            Counter(
                tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
            )
        )
    doc_freq = Counter(shingle for shingles in counts for shingle in shingles)
    min_doc_freq = max(doc_freq.total() / max_common, 1)
    idf = {
        shingle: 1 + math.log((1 + len(texts)) / (1 + max(count, min_doc_freq)))
        for shingle, count in doc_freq.items()
    }
    return [
        Counter({shingle: tf * idf[shingle] for shingle, tf in shingles.items()})
        for shingles in counts
    ]


def brute_force_clusters(texts, max_common=SimilarityConfig.max_common):
    weights, cluster_ids = compute_tfidf_shingles(texts, max_common), list(
        range(len(texts))
    )
    totals = [doc_weights.total() for doc_weights in weights]
    for a, b in combinations(range(len(texts)), 2):
        intersection = sum(
            min(weights[a][key], weights[b][key])
            for key in weights[a].keys() & weights[b].keys()
        )
        if (
            texts[a] == texts[b]
            or intersection
            and intersection / (totals[a] + totals[b] - intersection) >= 0.8
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return dict(enumerate(cluster_ids))


def apply_random_edits(text, num_edits, seed):
    words = text.split()
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), num_edits),
        random_words(num_edits, seed),
    ):
        words[index] = word
    return " ".join(words)


@pytest.mark.parametrize(
    "weights", [np.linspace(1, 30, 59), [1, 2, 7, 7, 7, 7, 14]], ids=["spread", "usual"]
)
@pytest.mark.parametrize("size", [3, 40, 3000, 20_000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size, weights):
    rng = np.random.default_rng(size)
    hashes = np.sort(rng.integers(-(2**63), 2**63, size))
    left = (hashes[1:], rng.choice(weights, size - 1))
    right = (hashes, rng.choice(weights, size))
    minhash = WeightedMinHash(3000, seed=0, usual_weight=weights[-2])
    collision_rate = np.mean(minhash.signature(*left) == minhash.signature(*right))
    assert collision_rate == pytest.approx(weighted_jaccard(left, right), abs=0.03)


@pytest.mark.parametrize("max_common", [200, 100_000])
def test_tfidf_weights_use_exact_document_frequencies(spark, max_common):
    texts = [
        f"{random_text(20, seed)} {random_text(9, seed % 9 + 100)}. {random_text(12, 200).upper()}!"
        for seed in range(40)
    ]
    texts += ["", "?!", "short one", "la " * 30]
    tf_idf = TfIdf.fit(documents(spark, texts), 5, max_common)
    assert len(tf_idf.common) <= max_common
    for (_, weights), expected in zip(
        tf_idf.weigh(pa.array(texts)).each(), compute_tfidf_shingles(texts, max_common)
    ):
        assert sorted(weights) == pytest.approx(sorted(expected.values()))


def test_connected_components_labels_chains_and_stars_with_min_id(skewed_spark):
    chain = random.Random(0).sample(range(1, 21), 20)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, neighbor) for neighbor in range(400, 600)],
        (7000, 7000),
        (500, 400),
    ]
    parents = dict(
        collect_rows(
            connected_components(
                create_local_dataframe(skewed_spark, edges, "a long, b long")
            )
        )
    )
    assert parents == dict.fromkeys(range(2, 21), 1) | dict.fromkeys(
        range(401, 600), 400
    )


def test_clusters_match_brute_force_with_skewed_groups_and_boilerplate(spark):
    original = random_text(200, 1)
    boilerplate = random_text(60, 2)
    long_text = random_text(30_000, 3)
    texts = [apply_random_edits(original, 1 + seed % 7, seed) for seed in range(60)] + [
        original
    ] * 80
    texts += [
        f"{boilerplate} {random_text(1 + seed % 15, seed)}" for seed in range(100, 160)
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 300, 4),
        long_text[:100_000],
        "",
        "",
        "...",
        "Hello, World",
        "hello world",
    ]
    clusters_df = near_duplicate_classes(
        documents(spark, texts), SimilarityConfig(max_common=2000)
    )
    assert dict(
        collect_rows(clusters_df.select("doc_id", "class_id"))
    ) == brute_force_clusters(texts, 2000)


def test_tiles_find_edges_missed_by_pivots_without_emitting_all_pairs(
    spark, monkeypatch
):
    original_sketch = near_duplicates._sketch
    original_within_tiles = bucket_links._links_within_tiles
    row_counts = {}

    def sketch_into_single_bucket(*args):
        return original_sketch(*args).selectExpr(
            "node", "digest", "weight", "array(0L) AS bands"
        )

    def spy_links_within_tiles(members, *args):
        edges = original_within_tiles(members, *args)
        row_counts.update(members=members.count(), links=edges.count())
        return edges

    monkeypatch.setattr(near_duplicates, "_sketch", sketch_into_single_bucket)
    monkeypatch.setattr(bucket_links, "_links_within_tiles", spy_links_within_tiles)
    monkeypatch.setattr(bucket_links, "_TILE_TEXTS", 8)
    texts = [f"{random_text(60, 0)} {random_text(120, seed)}" for seed in range(1, 101)]
    texts += [
        apply_random_edits(texts[7], 1 + seed % 4, -seed) for seed in range(200, 270)
    ] + ["the lightest"]
    clusters = dict(
        collect_rows(
            near_duplicate_classes(documents(spark, texts)).select("doc_id", "class_id")
        )
    )
    assert (
        clusters == brute_force_clusters(texts)
        and 10 < list(clusters.values()).count(7) < 70
    )
    assert (
        8 < row_counts["members"] <= 71
        and row_counts["links"] < 5 * row_counts["members"]
    )


def test_similarity_matrix_matches_pairwise_weighted_jaccard(spark):
    texts = pa.array(
        [
            random_text(3000, 1) * 2,
            apply_random_edits(random_text(3000, 1), 99, 2),
            random_text(6000, 1),
            "la " * 9,
            "la " * 7,
            "other",
        ]
    )
    tf_idf = TfIdf.fit(documents(spark, texts.to_pylist()), 5, 10_000)
    weights = list(tf_idf.weigh(texts).each())
    expected = [
        [weighted_jaccard(left, right) for right in weights] for left in weights[1:]
    ]
    assert tf_idf.similarities(texts[1:], texts) == pytest.approx(np.array(expected))
    assert tf_idf.similarities(texts[:0], texts).shape == (0, 6)


def test_deduplication_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    text = random_text(100, 1)
    rows = [
        (5, text),
        (5, text),
        (6, text + " more"),
        (None, text),
        (1, None),
        (2, ""),
        (3, "one"),
        (3, "another"),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    deduplicated_df = drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns and Counter(
        row.doc_id for row in rows
    ) == Counter([5, None, 1, 3])
    assert_conflicting_columns_unchanged(rows)


def test_query_matches_brute_force_clusters(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in brute_force_clusters(texts).items()
    ]
    assert sorted(collect_rows(queries.near_duplicates(spark, small_dir))) == expected
