"""Test source targets against a reference allocation, and sampling against expected inclusion probabilities."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spellwork.llm import queries
from spellwork.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights
from spellwork.operators.frames import create_local_dataframe
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    with_conflicting_columns,
)
from tests.support import collect_rows


def corpus(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "doc_id long, source string, text string"
        ).coalesce(3)
    )


def create_weights_df(spark, **weights):
    return create_local_dataframe(
        spark, weights.items(), "source string, weight double"
    )


def allocate_with_caps(total, weights, caps):
    """Allocate ``total`` in proportion to the weights, capping each share and redistributing the excess."""
    shares = total * weights / weights.sum()
    exceeds_cap = shares > caps
    if not exceeds_cap.any():
        return shares
    return pd.concat(
        [
            caps[exceeds_cap],
            allocate_with_caps(
                total - caps[exceeds_cap].sum(),
                weights[~exceeds_cap],
                caps[~exceeds_cap],
            ),
        ]
    )


def assert_sources_meet_targets(plan):
    by_source = (
        plan.assign(taken=plan["size"] * plan.copies)
        .fillna({"source": "~"})
        .groupby("source")
    )
    sizes = by_source["size"].sum()
    targets = allocate_with_caps(
        sizes.sum(), pd.Series(np.arange(len(sizes)) % 3 + 1, sizes.index), 3 * sizes
    ).sort_index()
    assert list(by_source.source_size.max()) == list(sizes)
    assert list(by_source.target.max()) == pytest.approx(list(targets))
    assert (
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2 + 1e-6
    ).all()
    assert (
        plan.copies.max() <= 3
        and (by_source.copies.max() - by_source.copies.min()).max() <= 1
    )


def test_skewed_null_and_capped_sources_meet_targets_regardless_of_partitioning(
    spark, skewed_spark
):
    rng = random.Random(0)
    sources = rng.choices(
        ["A", "a", "b", "c", "d", None], [40, 25, 1, 30, 6, 12], k=900
    )
    rows = [
        (doc_id, source, "w " * int(rng.paretovariate(1.3) * 9))
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (900, "wordless", None),
        (901, "wordless", " \t"),
        (None, "a", "no id"),
        (902, "A", "w\n" * 20_000),
    ]

    def build_plan(docs):
        return (
            plan_mix(docs, assign_cyclic_weights(docs, [1.0, 2.0, 3.0]))
            .orderBy("doc_id")
            .drop("text")
            .toPandas()
        )

    baseline = build_plan(corpus(spark, rows))
    repartitioned = build_plan(corpus(skewed_spark, rows[::-1]).repartition(7))
    assert_sources_meet_targets(baseline)
    assert list(baseline.copies) == list(repartitioned.copies) and set(
        baseline.copies[baseline.source == "b"]
    ) == {3}


def test_sources_meet_targets_with_mostly_duplicate_rows(spark, skewed_spark):
    rows = [
        (doc_id, ["a", "b", None][doc_id % 3], "w " * (1 + doc_id % 7))
        for doc_id in range(90)
    ]
    rows += [(90, "a", "one two three")] * 700 + [(None, None, "one two")] * 500

    def build_plan(docs):
        return (
            plan_mix(docs, assign_cyclic_weights(docs, [1.0, 2.0, 3.0]))
            .orderBy("doc_id", "copies")
            .toPandas()
        )

    baseline = build_plan(corpus(spark, rows))
    repartitioned = build_plan(corpus(skewed_spark, rows[::-1]).repartition(7))
    assert_sources_meet_targets(baseline)
    assert len(baseline) == len(rows) and list(baseline.copies) == list(
        repartitioned.copies
    )
    assert_conflicting_columns_unchanged(baseline.to_dict("records"))


def test_sampling_rates_match_inclusion_probabilities(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'only' AS source", "'one two' AS text", "id % 5 AS kind"
    )
    preference = F.lit([1.0, 2.0, 4.0, 64.0, None])[F.col("kind")]
    plan_df = plan_mix(
        docs, create_weights_df(spark, only=1.0), share=0.48, preference=preference
    )
    sampling_rates = dict(collect_rows(plan_df.groupBy("kind").avg("copies")))
    # Kind 3 has inclusion probability 1, so the remaining 1.4 of every five documents are allocated 1 : 2 : 4.
    assert [sampling_rates[kind] for kind in range(3)] == pytest.approx(
        [0.2, 0.4, 0.8], abs=0.025
    )
    assert (sampling_rates[3], sampling_rates[4]) == (1, 0) and sum(
        sampling_rates.values()
    ) == pytest.approx(2.4)


def test_mix_upsamples_rows_unchanged_and_drops_unweighted_sources(spark):
    rows = [(1, "kept", "a"), (1, "kept", "a"), (2, "zero", "a"), (3, "unlisted", "a")]
    docs = corpus(spark, rows).selectExpr("*", "'mine' AS copies", "'mine' AS size")
    mixed = mix_sources(
        docs, create_weights_df(spark, kept=1.0, zero=0.0, absent=5.0)
    ).collect()
    assert mixed == [docs.first()] * 4
    assert_conflicting_columns_unchanged(mixed)


def test_query_plans_mix_for_all_documents(spark, medium_dir):
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    plan = docs.merge(queries.source_mix(spark, medium_dir).toPandas())
    assert list(plan["size"]) == [len(text.encode().split()) for text in docs.text]
    assert list(plan.taken) == list(plan["size"] * plan.copies)
    assert_sources_meet_targets(plan)
