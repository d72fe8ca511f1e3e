"""Tests for license rules, keyword prefiltering and overlap resolution."""

import re

import pytest

from spellwork.llm import queries
from spellwork.llm.licenses import Rule, LicenseScanner, read_rules, scan_licenses
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    assert_matches_sql,
    documents,
    random_text,
)
from tests.support import collect_rows

NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "SPDX-License-Identifier: MPL-2.0": ["mpl-2"],
    """# under the terms of the GNU General Public License as published by the Free Software Foundation,
       # either version 3 of the License, or (at your option) any later version.""": [
        "gpl-3-or-later"
    ],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3": ["agpl-3"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software": [
        "mit"
    ],
    "Neither the name of Example Ltd nor the names of its staff may be used to endorse or promote products": [
        "bsd-3-clause"
    ],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "Tous droits réservés. Licensed under the Apache License, Version 2.0": [
        "all-rights-reserved",
        "apache-2",
    ],
    "This is not released under the MIT License.": [],
    "Er kommt mit der Lizenz; submit licenses under the summit license": [],
    "": [],
    None: [],
}


def get_unsuppressed_labels(scanner, text):
    return [
        detection.label
        for detection in scanner.scan(text)[1]
        if not detection.suppressed
    ]


def test_rules_are_valid_and_require_their_keywords():
    rules = read_rules()
    assert len({rule.signature.lower() for rule in rules}) == len(rules) > 300
    for rule in rules:
        assert re.compile(rule.pattern).groups >= rule.label.count("\\")
        required_text = rule.signature
        while "(" in required_text:
            required_text = re.sub(r"\([^()]*\)[?*]?", " ", required_text)
        assert rule.keywords and rule.keywords <= set(
            required_text.lower().encode().split()
        ), rule


def test_labels_known_license_notices(spark):
    docs = documents(spark, [*NOTICES, *NOTICES], [None] * 2 * len(NOTICES)).selectExpr(
        "*", "1 AS licenses"
    )
    rows = scan_licenses(docs).collect()
    assert (
        len(rows) == 2 * len(NOTICES)
        and {row.text: row.licenses for row in rows} == NOTICES
    )
    assert [(row.n_words, row.license_score) for row in (rows[0], rows[-1])] == [
        (8, 1.0),
        (0, 0.0),
    ]
    assert_conflicting_columns_unchanged(rows)


def test_resolves_nested_matches_by_length_and_partial_overlaps_by_priority():
    rules = [
        ("long", "hint", "A b c"),
        ("inner", "text", "B"),
        ("crossing", "name", "C d"),
        ("twin", "name", "c D"),
    ]
    scanner = LicenseScanner([Rule(*rule) for rule in rules])
    assert get_unsuppressed_labels(scanner, b"a b c") == ["long"]
    assert get_unsuppressed_labels(scanner, b"b, then a b c d") == ["inner", "crossing"]


def test_rejects_rule_without_keyword():
    with pytest.raises(ValueError, match="no keyword"):
        LicenseScanner([Rule("any", "hint", "free for all")])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.license_scan(spark, medium_dir), medium_dir, "base_license_phrases"
    )


def test_reports_base_phrases_when_suppressed_or_at_end_of_long_text(spark, tmp_path):
    texts = [
        "cc_by_nc or CC BY-NC-SA",
        random_text(100_000, 0) + " under the MIT license" * 5000,
    ]
    texts += ["écc by nc cc by ncé", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(collect_rows(queries.license_scan(spark, str(tmp_path)))) == [
        (0, 8, 2, 0, 4, "cc-by-nc", "cc-by-nc,cc-by-nc-sa", 0.7),
        (1, 120_000, 5000, 100_000, 119_996, "mit", "mit", 0.9),
        (2, 6, 0, None, None, "", "", 0.0),
        (3, 0, 0, None, None, "", "", 0.0),
    ]
