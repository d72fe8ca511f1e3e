"""Test toxicity features against hand-computed values and the model on held-out texts. Abusive texts are synthetic."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from spellwork.llm import queries, standard
from spellwork.llm.toxicity import drop_toxic, fit_toxicity
from spellwork.llm.toxicity_features import Lexicon, Tokens, extract_toxicity_features
from spellwork.operators.frames import create_local_dataframe
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    documents,
    random_words,
    get_query_plan,
    random_text,
)
from tests.support import collect_rows

TOXIC_WORDS = ["idiot", "moron", "zaffuk", "zaffex", "zaffily", "quopp"]


def is_toxic(number):
    return number % 4 == 0


def text_of(number):
    rng = random.Random(number)
    words = random_words(rng.randint(5, 120), number) + rng.choices(
        TOXIC_WORDS, k=4 * is_toxic(number)
    )
    return " ".join(rng.sample(words, len(words)))


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [*map(text_of, range(400)), text_of(1), None, "idiot"],
        [*range(400), 1, 401, None],
    )
    labels = [(doc_id, int(is_toxic(doc_id))) for doc_id in range(402)] + [
        (0, 1),
        (5, None),
        (None, 1),
        (6, 7),
    ]
    return fit_toxicity(
        docs, create_labels_df(spark, labels), max_training_rows=350, trees=8
    )


def test_normalizes_obfuscated_tokens_and_preserves_plain_words():
    tokens = Tokens.of(pa.array(["1d10t, i.d.i.o.t IDIOOOT!!! idiot. 455 good Été"]))
    assert tokens.plain.to_pylist() == ["idiot"] * 4 + ["455", "good", "été"]
    assert tokens.is_disguised.tolist() == [True] * 3 + [False] * 4


def test_features_match_hand_computed_values():
    texts = [
        "YOU are a m0ron! and so far from it, zaffing",
        "",
        "idiots everywhere",
        "thank you",
    ]
    features = pd.DataFrame(
        extract_toxicity_features(
            pa.array(texts), Lexicon(pa.array(["zaff*"]), np.array([0.8]))
        )
    )
    assert features.insult_density.tolist() == [0.1, 0, 0.5, 0]
    assert features.learnt_stem_density.tolist() == pytest.approx([0.08, 0, 0, 0])
    assert features.abuse_burst.tolist() == [2, 0, 1, 0]
    assert features.second_person_proximity.tolist() == [0.5, 0, 0, 0]
    assert (
        features.capitals_rate.tolist()
        == features.obfuscation_rate.tolist()
        == [0.1, 0, 0, 0]
    )
    assert (
        features.punctuation_rate[0]
        == 2 * features.exclamation_rate[0]
        == 2 / len(texts[0])
    )
    assert not features.iloc[1].any()


def test_classifies_unseen_texts_with_learned_lexicon(spark, model):
    doc_ids = range(1000, 1200)
    non_toxic_rows = drop_toxic(
        documents(spark, list(map(text_of, doc_ids)), doc_ids), model
    ).collect()
    assert (
        len(
            {row.doc_id for row in non_toxic_rows}
            ^ {doc_id for doc_id in doc_ids if not is_toxic(doc_id)}
        )
        <= 2
    )
    assert_conflicting_columns_unchanged(non_toxic_rows)
    assert {"zaff*", "quopp"} <= set(model.lexicon.terms.to_pylist())


def test_scores_edge_cases_without_shuffle(spark, model, capsys):
    texts = [
        None,
        "",
        random_text(200_000, 1),
        "Z4FFUK! m0ron, qu0ppppp 1diot",
        "Z4FFUK! m0ron, qu0ppppp 1diot",
    ]
    scored_df = model.score(
        documents(spark, texts, [None] * 5).selectExpr("*", "'old' AS toxicity")
    )
    scores = [row.toxicity for row in scored_df.collect()]
    assert (
        scores[0] == scores[1]
        and 0 <= max(scores[:3]) < 0.5 <= scores[3] == scores[4] <= 1
    )
    assert "Exchange" not in get_query_plan(scored_df, capsys)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(0, 0), (1, 0)], 0.0), ([(0, 1)], 1.0)]
)
def test_fewer_than_two_classes_give_a_constant_score(spark, labels, score):
    docs = documents(spark, ["one", "two"])
    assert (
        collect_rows(
            fit_toxicity(docs, create_labels_df(spark, labels))
            .score(docs)
            .select("toxicity")
        )
        == [(score,)] * 2
    )


def test_fit_handles_null_and_empty_texts(spark):
    docs = documents(spark, [None, ""])
    model = fit_toxicity(docs, create_labels_df(spark, [(0, 0), (1, 1)]), trees=2)
    assert collect_rows(model.score(docs).select("toxicity")) == [(0.5,)] * 2


def test_training_excludes_held_out_labels(spark):
    held_out_ids = [
        doc_id for doc_id in range(60) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id in held_out_ids)) for doc_id in range(60)]
    )
    assert (
        standard.toxicity_model(documents(spark, ["text"] * 60), labels_df).base_rate
        == 0
    )


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert list(scores.predicted) == list(scores.score >= 0.5)
    holdout = scores[scores.held_out].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    assert (
        holdout.predicted[holdout.toxic == 1].mean() >= 0.9
        and holdout.predicted[holdout.toxic == 0].mean() <= 0.01
    )
    assert holdout.score.mean() == pytest.approx(holdout.toxic.mean(), abs=0.02)
