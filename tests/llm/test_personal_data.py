"""Test PII detection against reference regexes, and PII masking. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from spellwork.llm import queries
from spellwork.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    documents,
    get_query_plan,
)
from tests.support import assert_same_rows, collect_rows

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    "+",
    " ",
    "(",
    "0",
    "1",
    "25",
    "256",
    "007",
    "1.2.",
    "x@y.z",
    "🙂",
    "\n",
    CARD_NUMBER,
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    return (
        16 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    matches = [
        (kind, match)
        for kind, (pattern, _) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_DETECTORS[kind][1](match[0])
    ]


def test_spans_match_reference_regexes_on_fuzzed_texts(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "version 1.2.3.4",
        "999.1.2.3.4",
        "1.2.3.4.5.6.7.8",
        "0000001.2.3.0255",
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(1500)]
    rows = find_personal_data(
        documents(spark, texts).selectExpr("*", "1 AS spans")
    ).collect()
    expected = list(map(plain_spans, texts))
    assert [
        [span[:3] for span in row.spans if span.kind in REFERENCE_DETECTORS]
        for row in rows
    ] == expected
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_DETECTORS)
    assert_conflicting_columns_unchanged(rows)


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "DE89 3704 0044 0532 0130 00": [("iban", 0.8)],
        "IBAN: GB82WEST12345698765432.": [("iban", 1.0)],
        "IBAN: GB83WEST12345698765432.": [],
        f"Visa {CARD_NUMBER}": [("card", 1.0)],
        f"order {CARD_NUMBER}": [("card", 0.6)],
        "Visa 4111 1111 1111 1112": [],
        "378282246310005": [],
        "378282246310005 is my Amex": [("short_card", 0.6)],
        "SSN 123-45-6789": [("ssn", 0.7)],
        "SSN 666-45-6789": [],
        "call (212) 555-0100": [("local_phone", 0.6)],
        "call" + " far away" * 5 + " (212) 555-0100": [],
        "2001:db8::8a2e:370:7334 at 12:30:45, std::vector": [("ipv6", 0.6)],
        "00:00:5E:00:53:AF": [("mac", 0.6)],
    }
    rows = find_personal_data(documents(spark, list(cases))).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.spans] for row in rows
    } == cases


def test_masking_merges_overlapping_spans_and_handles_long_texts(spark):
    cases = {
        None: None,
        "": "",
        "nothing: 42": "nothing: 42",
        "🙂 ana@example.com\N{BYTE ORDER MARK}, é 192.0.2.1": "🙂 [EMAIL]\N{BYTE ORDER MARK}, é [IP]",
        "ana@192.0.2.1 or +1 555 010 0199@example.com!": "[EMAIL] or [PHONE]!",
        "é a@b.c " * 30_000: "é [EMAIL] " * 30_000,
    }
    cases |= {
        text: text
        for text in ("7" * 300_000, "1 " * 150_000, "a" * 300_000 + "@", "1:" * 100_000)
    }
    cases["x@" + "a." * 100_000] = "[EMAIL]."
    rows = mask_personal_data(
        documents(spark, list(cases), [None] * len(cases))
    ).collect()
    assert [
        row.text == masked for row, masked in zip(rows, cases.values(), strict=True)
    ] == [True] * len(cases)


def test_empty_input_returns_no_rows(spark):
    assert mask_personal_data(find_personal_data(documents(spark, []))).collect() == []


def test_query_matches_reference_spans_without_python_udfs_or_shuffles(
    spark, medium_dir, capsys
):
    def build_expected_row(row):
        spans = plain_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    actual_df = queries.personal_data_spans(spark, medium_dir)
    assert_same_rows(
        collect_rows(actual_df),
        list(
            map(
                build_expected_row,
                pq.read_table(f"{medium_dir}/documents.parquet").to_pylist(),
            )
        ),
    )
    assert not re.search("Python|Arrow|Exchange", get_query_plan(actual_df, capsys))
