"""Test the FM-index and substring deduplication against brute-force implementations."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spellwork.llm import queries, substrings
from spellwork.llm.arrays import lengths_to_offsets
from spellwork.llm.fm_index import FmIndex, WaveletTree
from spellwork.llm.substrings import remove_repeated_passages
from tests.llm.support import assert_matches_sql, documents, random_text
from tests.support import assert_same_rows


def brute_force_deduplicate_substrings(ids, texts, window):
    seen = set()
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in zip(ids, texts) if doc_id is not None
    ):
        words = re.findall(r"[^ \t-\r]+", text)
        marks = ["."] * len(words)
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                marks[start : start + window] = "x" * window
            seen.add(ngram)
        removed_spans = [match.span() for match in re.finditer("x+", "".join(marks))]
        kept_text = " ".join(word for word, mark in zip(words, marks) if mark == ".")
        yield doc_id, len(words), marks.count("x"), removed_spans, kept_text


def assert_equals_brute_force(spark, ids, texts, window, **options):
    rows = remove_repeated_passages(
        documents(spark, texts, ids), window, **options
    ).collect()
    actual = [(*row[:3], list(map(tuple, row.removed)), row.kept_text) for row in rows]
    assert_same_rows(
        actual, list(brute_force_deduplicate_substrings(ids, texts, window))
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 4), max_size=80),
    st.lists(st.integers(1, 4), min_size=1),
    st.integers(0, 90),
)
def test_matching_statistics_match_brute_force(symbols, pattern, cutoff):
    text = [*symbols, 4, 0]
    ends = np.arange(len(pattern) + 1)
    prefix = bytes(text[: max(cutoff - 1, 0)])
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if bytes(pattern[start:end]) in prefix
        )
        for end in ends
    ]
    actual = FmIndex(np.array(text)).matching_statistics(
        np.array(pattern), 0 * ends, ends, np.full(len(ends), cutoff)
    )
    assert actual.tolist() == expected


def test_wavelet_tree_size_is_close_to_entropy():
    symbols = np.unique(
        np.random.default_rng(0).zipf(1.5, 50_000), return_inverse=True
    )[1]
    counts = np.bincount(symbols)
    bits_per_symbol = sum(
        64 * len(level[0].words)
        for level in WaveletTree(symbols, lengths_to_offsets(counts)).levels
    ) / len(symbols)
    assert (
        bits_per_symbol
        < -(counts * np.log2(counts / len(symbols))).sum() / len(symbols) + 2
        < np.log2(len(counts))
    )


@pytest.mark.parametrize(("window", "crowd"), [(1, 5), (4, 2000), (9, 2000), (9, 3)])
def test_deduplication_matches_brute_force_on_small_vocabulary(
    spark, monkeypatch, window, crowd
):
    monkeypatch.setattr(substrings, "_PASSAGES_AT_ONCE", 40)
    session = spark.newSession()
    rng = random.Random(window)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    texts = [
        " ".join(rng.choices(["a", "A", "é"], [5, 2, 1], k=rng.randint(0, 70)))
        for _ in range(80)
    ]
    assert_equals_brute_force(
        session, rng.sample(range(-50, 500), 80), texts, window, crowd=crowd
    )


def test_handles_edge_cases_and_long_texts(spark):
    passage = random_text(60, 1)
    long_text = random_text(60_000, 2)
    texts = [
        None,
        "",
        " \n",
        passage,
        passage,
        passage.replace(" ", "\t\r\n"),
        passage.replace(" ", "\xa0"),
        passage,
    ]
    texts += [
        f"{long_text} {passage} {long_text[:4000]}",
        "la " * 30_000,
        " ".join(passage.split()[:19]),
    ]
    texts += [
        f"{random_text(9, seed)} {passage} {random_text(9, -seed)}"
        for seed in range(100, 160)
    ]
    assert_equals_brute_force(
        spark, [0, 1, 2, 3, 3, 4, 5, None, *range(6, 69)], texts, 20, crowd=30
    )


def test_hot_key_is_split_across_blocks_in_order(spark, monkeypatch):
    original_cut_out = substrings._cut_out
    rng = random.Random(0)

    def cut_out_with_size_limit(block, intervals):
        if len(block) > 60:
            raise MemoryError(f"A block has {len(block)} rows.")
        return original_cut_out(block, intervals)

    monkeypatch.setattr(substrings, "_cut_out", cut_out_with_size_limit)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(0, 40))) for _ in range(200)]
    ids = [*range(60), *[30] * 100, *[31] * 40, *[30] * 200]
    assert_equals_brute_force(
        spark, ids, texts + [random_text(10, 0)] * 200, 5, block_bytes=1000
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, small_dir), small_dir, "repeated_passages"
    )
