"""Test character n-gram models against the Kneser-Ney formula, and language identification on held-out texts."""

import math
import re
import zlib
from collections import Counter

import pandas as pd
import pyarrow as pa
import pytest

from spellwork.llm import queries
from spellwork.llm.character_models import ALPHABET_SIZE, DISCOUNT, Grams
from spellwork.llm.language import fit_language_identifier
from spellwork.operators.frames import create_local_dataframe
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    documents,
    get_query_plan,
    random_text,
)
from tests.support import assert_same_rows, collect_rows

# Two synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "aeilnst", "bb": "aoukmrß"}
TRAINING_ROWS = [
    (name, random_text(30, f"{name}{seed}", letters=ALPHABETS[name]))
    for name in ALPHABETS
    for seed in range(700)
]
TRAINING_ROWS += [
    ("aa", None),
    ("aa", ""),
    ("aa", "12, 13"),
    ("bb", "OK?! Ok"),
    ("bb", "OK?! Ok"),
    (None, "zzz"),
]


def labelled(spark, rows):
    return create_local_dataframe(spark, rows, "lang string, text string").coalesce(3)


def extract_trigrams(text):
    padded = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())
    )
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def kneser_ney_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = kneser_ney_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - DISCOUNT, 0)
        + DISCOUNT * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_language_identifier(labelled(spark, TRAINING_ROWS), order=3)


def test_cross_entropies_match_kneser_ney_formula(identifier):
    texts = ["Salt, lint & OK-kumß", "  x", "ok"]
    for language, model in identifier.models.held.items():
        counts = Counter(
            ngram
            for name, text in TRAINING_ROWS
            if name == language
            for ngram in extract_trigrams(text)
        )
        surprisals = [
            [
                -math.log2(kneser_ney_probability(counts, ngram))
                for ngram in extract_trigrams(text)
            ]
            for text in texts
        ]
        expected = [sum(values) / len(values) for values in surprisals]
        assert model.cross_entropies(
            Grams.of(pa.array(texts), 3)
        ).tolist() == pytest.approx(expected)


def test_handles_edge_case_rows_and_unknown_languages(spark, identifier, capsys):
    mostly_bb_text = f"{random_text(2000, 1, letters=ALPHABETS['aa'])} {random_text(200_000, 2, letters=ALPHABETS['bb'])}"
    texts = [
        None,
        "",
        "12 + 3 = ?",
        random_text(20, 0, letters=ALPHABETS["aa"]).upper(),
        mostly_bb_text,
    ]
    texts.append(random_text(50, 3, letters="aeilnstxyw"))
    predictions_df = identifier.identify(
        documents(spark, texts, [None] * 6).selectExpr("*", "'old' AS score")
    )
    rows = predictions_df.collect()
    assert [row.language for row in rows] == ["und", "und", "und", "aa", "bb", "aa"]
    assert [row.rejected for row in rows[:4] + rows[5:]] == [
        True,
        True,
        True,
        False,
        True,
    ]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and 0.9 < rows[3].score <= 1
    assert_conflicting_columns_unchanged(rows)
    plan = get_query_plan(predictions_df, capsys)
    assert "Exchange" not in plan and plan.count("measure_batch(") == 1


def test_ties_break_alphabetically_and_models_respect_max_grams(spark):
    tied_identifier = fit_language_identifier(
        labelled(spark, [("y", random_text(99, 0)), ("x", random_text(99, 0))]),
        order=2,
        max_grams=2,
    )
    assert [len(model.grams) for model in tied_identifier.models.held.values()] == [
        0,
        0,
    ]
    assert collect_rows(
        tied_identifier.identify(documents(spark, ["bird"])).select("language", "score")
    ) == [("x", 0.5)]


@pytest.mark.parametrize("max_grams", [0, 30, 400])
def test_predictions_are_independent_of_max_grams(skewed_spark, identifier, max_grams):
    texts = [
        None,
        "",
        "7",
        "Salt, lint & OK-kumß",
        random_text(3000, 4),
        *[random_text(8, 5, letters=ALPHABETS["bb"])] * 100,
    ]
    texts += [random_text(1, seed, letters="aeloku") for seed in range(40)]
    docs = documents(skewed_spark, texts)
    capped_identifier = fit_language_identifier(
        labelled(skewed_spark, TRAINING_ROWS), order=3, max_grams=max_grams
    )
    actual_df = capped_identifier.identify(docs)
    expected_df = identifier.identify(docs)
    assert capped_identifier.models.rare is not None and identifier.models.rare is None
    assert actual_df.columns == expected_df.columns
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
    assert (
        sum(len(model.grams) for model in capped_identifier.models.held.values())
        <= max_grams
    )


def test_empty_training_set_predicts_undetermined(spark):
    untrained = fit_language_identifier(labelled(spark, []))
    assert collect_rows(
        untrained.identify(documents(spark, ["word"])).select("language", "score")
    ) == [("und", 0.0)]
    assert untrained.identify(documents(spark, [])).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    predictions = queries.document_languages(spark, medium_dir).toPandas()
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    holdout = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{medium_dir}/documents.parquet")
    )
    assert (holdout.lang_pred == holdout.lang).mean() >= 0.98
    assert holdout.rejected.mean() <= 0.05 and predictions.score.between(0, 1).all()
