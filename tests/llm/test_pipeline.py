"""End-to-end tests that check each corpus pipeline stage. The toxic phrases and addresses are synthetic."""

import os
from collections import Counter

import pandas as pd
import pytest
import sentencepiece

import corpus_pipeline
from spellwork.llm import standard
from spellwork.operators.frames import create_local_dataframe
from tests.llm.support import CONFLICTING_COLUMNS, random_text, with_conflicting_columns

TOXIC_DOC_IDS = range(0, 200, 5)
TEXTS = {
    doc_id: random_text(150 - doc_id % 13, doc_id)
    + " you stupid idiot" * (doc_id in TOXIC_DOC_IDS)
    for doc_id in range(200)
}
TEXTS |= {
    200: TEXTS[1],
    201: TEXTS[2] + " coda",
    202: "Write to ana@example.com",
    203: None,
    204: "",
}
TEXTS[205] = random_text(20_000, 205)


def run_pipeline_stages(spark, data_dir, rows, labels):
    docs = create_local_dataframe(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    with_conflicting_columns(docs).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_dataframe(spark, labels, "doc_id long, toxic int").coalesce(
        1
    ).write.parquet(f"{data_dir}/labels.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return {
        name: pd.read_parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], len(text or ""))
        for doc_id, text in TEXTS.items()
    ]
    rows += [rows[3], (None, random_text(150, 999), "en", "a", None)]
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(150)]
    return run_pipeline_stages(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


def test_filters_toxic_documents_then_deduplicates(stages):
    non_toxic_ids = set(TEXTS) - set(TOXIC_DOC_IDS)
    assert Counter(stages["toxicity"].doc_id.fillna(-1)) == Counter(
        [*non_toxic_ids, 3, -1]
    )
    assert Counter(stages["near_duplicates"].doc_id.fillna(-1)) == Counter(
        [*non_toxic_ids - {200, 201, 204}, -1]
    )


def test_masking_only_changes_documents_with_personal_data(stages):
    joined = stages["personal_data"].merge(
        stages["near_duplicates"], how="left", indicator="side"
    )
    changed = joined[joined.side == "left_only"]
    assert changed[["doc_id", "text", "n_chars"]].values.tolist() == [
        [202, "Write to [EMAIL]", 16]
    ]


def test_mixing_respects_source_weights_and_preserves_columns(stages):
    mixed = stages["mixing"]
    assert list(mixed.columns) == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    words_by_source = (
        mixed.text.fillna("")
        .str.split()
        .str.len()
        .groupby(mixed.source.fillna("~"))
        .sum()
    )
    total_words = stages["personal_data"].text.fillna("").str.split().str.len().sum()
    assert [words_by_source["a"], words_by_source["~"]] == pytest.approx(
        [total_words / 6, total_words / 2], abs=76
    )


def test_tokenizes_every_mixed_row(stages):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], standard.PIECE_MODEL_FILE)
    )
    encoded = stages["tokenizing"]
    assert sorted(map(list, encoded.token_ids)) == sorted(
        reference_tokenizer.encode(list(stages["mixing"].text.fillna("")))
    )
    assert encoded.lossless.all() and list(encoded.n_tokens) == list(
        map(len, encoded.token_ids)
    )


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert all(
        output.empty for output in run_pipeline_stages(spark, tmp_path, [], []).values()
    )
