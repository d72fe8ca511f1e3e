"""Test encoding and decoding against the SentencePiece library."""

import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from spellwork.llm import queries, standard
from spellwork.llm.piece_model import PieceModel
from spellwork.llm.tokenizer import (
    decode_batch,
    decode_pieces,
    encode_batch,
    encode_pieces,
)
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    documents,
    random_text,
)
from tests.support import assert_same_rows, collect_rows

HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=150
)
FRAGMENTS = [
    " ",
    "   ",
    " " * 17,
    "▁",
    "a",
    "aaa",
    "the",
    "ing",
    "=",
    "---",
    ";\r",
    "\n",
    "\0",
]
FRAGMENTS += ["é", "🜲", "<s>", "<0x41>"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " lead",
    "trail ",
    "a" * 40_001,
    " " * 30_003,
    "的的是" * 5000,
    random_text(50_000, 1),
    "to",
    "to",
]


@pytest.fixture(scope="module")
def model():
    return standard.load_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], standard.PIECE_MODEL_FILE)
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_encode_matches_sentencepiece(model, library, texts):
    assert encode_batch(model, pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(
            st.integers(0, 262)
            | st.integers(0, 31_999)
            | st.sampled_from([1, 198, 172, 28_705])
        )
    )
)
def test_decode_matches_sentencepiece(model, library, sequences):
    sequences = [*sequences, [198, 172], [198, 1, 172], [1, 28_705, 272]]
    assert decode_batch(model, pa.array(sequences)).to_pylist() == [
        library.decode(ids) if ids else "" for ids in sequences
    ]


def test_edge_cases_and_long_texts_round_trip(spark, model, library):
    docs = documents(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS)).selectExpr(
        "*", "7 AS token_ids"
    )
    rows = decode_pieces(encode_pieces(docs, model), model, into="again").collect()
    assert [row.token_ids for row in rows] == [
        library.encode(text or "") for text in EDGE_CASE_TEXTS
    ]
    assert [row.again for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]
    assert_conflicting_columns_unchanged(rows)


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(model):
    assert decode_batch(model, pa.array([None, [None, 272, None], []])).to_pylist() == [
        "",
        "the",
        "",
    ]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        decode_batch(model, pa.array([[32_000]]))


def test_rejects_unsupported_model_type(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(ValueError, match="BPE with byte fallback"):
        PieceModel.read(str(tmp_path / "empty.model"))


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_query_hashes_match_sentencepiece_output(spark, small_dir, library):
    def build_expected_row(row):
        ids = library.encode(row["text"])
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    assert_same_rows(
        collect_rows(queries.piece_round_trip(spark, small_dir)),
        list(map(build_expected_row, rows)),
    )
