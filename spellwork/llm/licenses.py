"""License detection using prioritized signature rules.

Texts are tokenized into words, so case, punctuation, comment markers and line breaks are ignored. A keyword prefilter
selects a few candidate rules, and only their regular expressions are evaluated. A detection contained in another is
suppressed by the longer one; for partial overlaps, the detection with the higher priority is kept.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from spellwork.llm.frames import (
    unique_column_name,
    limit_arrow_batch_size,
    sanitize_text,
)

# Confidence for each rule kind, in descending order of priority.
CONFIDENCES = {
    "denial": 0.0,
    "identifier": 1.0,
    "text": 0.95,
    "notice": 0.9,
    "link": 0.85,
    "name": 0.7,
    "hint": 0.3,
}

_SCAN = """n_words long, detections array<struct<
    label: string, rule: string, start: long, end: long, confidence: double, suppressed: boolean>>"""
_GAP_PATTERN = r"(?: [^ ]+){0,12}?"
# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map all other bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


@dataclass(frozen=True)
class Rule:
    """A license detection rule whose signature uses the syntax of ``license_rules.txt``."""

    label: str
    kind: str
    signature: str

    @property
    def keywords(self) -> frozenset[bytes]:
        return frozenset(
            word.lower().encode()
            for word in re.findall(r"[A-Z][A-Z0-9]*", self.signature)
        )

    @property
    def pattern(self) -> str:
        """The whole-word regex for this rule. Expects text in which every word is surrounded by spaces."""
        return f" (?:{self.signature.lower().replace(' ...', _GAP_PATTERN)})(?= )"


@dataclass
class Detection:
    """A rule match spanning the word offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    label: str
    rule: str
    start: int
    end: int
    confidence: float
    suppressed: bool = False


def read_rules(
    path: str | Path = Path(__file__).with_name("license_rules.txt"),
) -> list[Rule]:
    """Read rules from ``path`` in file order. Defaults to the built-in rules."""
    rules, kind = [], None
    for line in Path(path).read_text(encoding="utf-8").splitlines():
        if line.startswith("["):
            kind = line.strip("[]")
        elif line and not line.startswith("#"):
            label, signature = line.split(maxsplit=1)
            rules.append(Rule(label, kind, signature))
    return rules


class LicenseScanner:
    """A scanner that sorts rules by priority and indexes each one by its longest keyword."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = sorted(rules, key=lambda rule: list(CONFIDENCES).index(rule.kind))
        self.gates = defaultdict(list)
        for i, rule in enumerate(self.rules):
            if not rule.keywords:
                raise ValueError(f"The rule '{rule.signature}' has no keyword.")
            self.gates[max(sorted(rule.keywords), key=len)].append((i, rule.keywords))
        self.keywords = frozenset().union(*(rule.keywords for rule in self.rules))

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count of a UTF-8 text and its detections, sorted by start offset."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        keywords = self.keywords.intersection(words)
        candidate_indices = sorted(
            i
            for word in keywords
            for i, required in self.gates.get(word, ())
            if required <= keywords
        )
        if not candidate_indices:
            return len(words), []
        normalized = f" {b' '.join(words).decode()} "
        rules = [self.rules[i] for i in candidate_indices]
        matches = [
            (rule, match)
            for rule in rules
            for match in re.finditer(rule.pattern, normalized)
        ]
        space_offsets = (
            list(
                accumulate(
                    (len(word) + 1 for word in normalized[1:-1].split(" ")), initial=0
                )
            )
            if matches
            else []
        )
        detections = [
            Detection(
                match.expand(rule.label),
                rule.signature.lower(),
                *(bisect_left(space_offsets, position) for position in match.span()),
                CONFIDENCES[rule.kind],
            )
            for rule, match in matches
        ]
        return len(words), _resolve_overlaps(detections, len(words))


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] | None = None, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``detections``, the sorted accepted ``licenses`` and their highest confidence, ``license_score``.

    Each detection has a ``label``, a ``rule``, 0-based ``start`` and ``end`` word offsets (end exclusive), a
    ``confidence``, and a flag for whether another detection ``suppressed`` it. Texts are scanned in full, without a
    shuffle. A null or empty text has no words, no licenses and a score of 0. All rows are preserved, and existing
    columns with these names are overwritten.
    """
    scanner = LicenseScanner(read_rules() if rules is None else rules)
    schema = StructType.fromDDL(_SCAN)
    arrow_type = to_arrow_type(schema)

    def scan_batch(texts: pa.Array) -> pa.Array:
        scans = map(scanner.scan, texts.cast(pa.large_binary()).to_pylist())
        return pa.array(
            [(n_words, list(map(asdict, detections))) for n_words, detections in scans],
            arrow_type,
        )

    scan_column = unique_column_name(docs, "scan")
    scan = F.col(scan_column)
    accepted = F.filter(
        scan["detections"],
        lambda detection: ~detection["suppressed"] & (detection["confidence"] > 0),
    )
    output_columns = {
        "n_words": scan["n_words"],
        "detections": scan["detections"],
        "licenses": F.sort_array(F.array_distinct(accepted["label"])),
        "license_score": F.coalesce(F.array_max(accepted["confidence"]), F.lit(0.0)),
    }
    scanned = limit_arrow_batch_size(docs).withColumn(
        scan_column, F.arrow_udf(scan_batch, schema)(sanitize_text(text_column))
    )
    return scanned.withColumns(output_columns).drop(scan_column)


def _resolve_overlaps(by_priority: list[Detection], n_words: int) -> list[Detection]:
    by_start = sorted(
        by_priority, key=lambda detection: (detection.start, -detection.end)
    )
    max_end = 0
    for detection in by_start:
        detection.suppressed, max_end = detection.end <= max_end, max(
            max_end, detection.end
        )
    covered = bytearray(n_words)
    for detection in by_priority:
        detection.suppressed = detection.suppressed or any(
            covered[detection.start : detection.end]
        )
        if not detection.suppressed:
            covered[detection.start : detection.end] = b"\1" * (
                detection.end - detection.start
            )
    return by_start
