"""Detect and mask personal data (PII) using built-in Spark functions, with no shuffle and no Python on executors.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words raise or
lower the score. Every step runs in time linear in the text length, regardless of the number of matches.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.llm.frames import sanitize_text

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 40, 20
_SUPPORT_POINTS, _DOUBT_POINTS = 30, 20
_NEGATIVE_CONTEXT_PATTERN = "version|build|release|order|invoice|serial|tracking|isbn|sku|dummy|sample|placeholder"
_RUNNING_TOTAL_CHUNK_SIZE = 512


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    """Return a validator that checks whether a match's digit count is within the inclusive range."""
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def luhn_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    """Return a validator that checks a card number's digit count and Luhn checksum."""

    def to_luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.ascii(
                F.when(
                    index % 2 == 1, F.translate(digit, "0123456789", "0246813579")
                ).otherwise(digit)
            )
            - 48
        )

    def validate(match: Column) -> Column:
        terms = F.transform(
            F.split(F.reverse(_extract_digits(match)), ""), to_luhn_term
        )
        return digit_count_validator(min_digits, max_digits)(match) & (
            _total(terms) % 10 == 0
        )

    return validate


def passes_mod_97(match: Column) -> Column:
    """Validate an IBAN: with its first four characters moved to the end and letters mapped to 10-35, it must be 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_ipv6(match: Column) -> Column:
    n_groups, n_double_colons = (
        F.regexp_count(match, F.lit(pattern)) for pattern in ("[^:]+", "::")
    )
    return ~match.rlike(":::|^:[^:]|[^:]:$") & (
        (n_double_colons == 0) & (n_groups == 8)
        | (n_double_colons == 1) & n_groups.between(3, 7)
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII: regex, validator, base score in percent and context words that boost it."""

    kind: str
    pattern: str
    validate: Callable[[Column], Column]
    points: int
    supporting_words: str


# Possessive quantifiers and anchoring at the start of a character run do not change the matches. They keep the
# search linear and prevent stack overflows.
_DIGIT_RUN = r"[0-9](?:[ -]?[0-9])++"
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        90,
        "e-?mail|mailto|contact|write to|reply",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        70,
        "ip|ipv4|address|host|client|login",
    ),
    Recognizer(
        "card",
        _DIGIT_RUN,
        luhn_validator(16, 19),
        80,
        "card|visa|mastercard|credit|debit|payment|cvv",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        digit_count_validator(8, 15),
        70,
        "phone|telephone|tel|mobile|cell|call|fax",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        passes_mod_97,
        80,
        "iban|account|bank|transfer|bic",
    ),
    Recognizer(
        "short_card",
        _DIGIT_RUN,
        luhn_validator(13, 15),
        30,
        "card|amex|american express|diners|visa|credit",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|0000$"),
        40,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+]|[0-9][ .-])"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}(?![0-9])",
        digit_count_validator(9, 11),
        30,
        "phone|telephone|tel|mobile|cell|call|fax",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,8}+(?![\w:])",
        _is_ipv6,
        60,
        "ip|ipv6|address|host|client|login",
    ),
    Recognizer(
        "mac",
        r"(?<![\w:])[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}(?![\w:])",
        F.isnotnull,
        60,
        "mac|device|bssid",
    ),
)
# Every pattern above requires one of these characters, so texts without any are skipped.
_PREFILTER_PATTERN = "[0-9@:]"


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    text_column: str = "text",
    output_column: str = "spans",
) -> DataFrame:
    """Add a column of PII spans scoring at least ``min_score``, ordered by kind (as in ``RECOGNIZERS``), then start.

    Each span has a ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive), and a ``score``.
    Matches of one kind are leftmost and non-overlapping, and substrings of a match that fails validation are not
    retried; different kinds may overlap. The ``email``, ``ip``, ``card`` and ``phone`` kinds never score below 0.5.
    Null or empty text has no spans. All rows are preserved, and ``output_column`` is overwritten if it exists.
    """
    return docs.withColumn(
        output_column,
        _let(
            sanitize_text(text_column),
            lambda text: _detect_spans(text, RECOGNIZERS, min_score),
        ),
    )


def mask_personal_data(
    docs: DataFrame, min_score: float = 0.5, text_column: str = "text"
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Text with no spans, including null, is
    left unchanged. All rows and other columns are preserved.
    """

    def mask_text(text: Column) -> Column:
        return _let(
            _detect_spans(text, RECOGNIZERS, min_score),
            lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)),
        )

    return docs.withColumn(
        text_column,
        F.coalesce(_let(sanitize_text(text_column), mask_text), text_column),
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    candidates = F.concat(
        *[_validated_spans(text, recognizer) for recognizer in recognizers]
    )
    return _spans_or_empty(
        F.when(
            text.rlike(_PREFILTER_PATTERN),
            F.filter(candidates, lambda span: span["score"] >= min_score),
        )
    )


def _spans_or_empty(spans: Column) -> Column:
    return F.coalesce(spans, F.array().cast(_SPANS_TYPE))


def _validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a span per match, or null where validation fails. Offsets and context come from the gaps between matches."""

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, index: Column) -> Column:
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (ends[index] - F.length(match)).alias("start"),
                ends[index].alias("end"),
                _score_match(recognizer, gaps[index], gaps[index + 1]).alias("score"),
            )
            return F.when(recognizer.validate(match), span)

        return F.transform(matches, build_span)

    def locate_matches(matches: Column, gaps: Column) -> Column:
        offset_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return _let(
            _let(offset_deltas, _running_totals),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def locate_matches_if_any(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            _let(
                F.split(text, recognizer.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    return _spans_or_empty(
        _let(
            F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
            locate_matches_if_any,
        )
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = F.concat_ws(
        " ",
        F.right(before, F.lit(_CHARACTERS_BEFORE)),
        F.left(after, F.lit(_CHARACTERS_AFTER)),
    )
    has_positive_context, has_negative_context = (
        context.rlike(rf"(?i)\b(?:{words})\b").cast("int")
        for words in (recognizer.supporting_words, _NEGATIVE_CONTEXT_PATTERN)
    )
    return (
        F.least(
            recognizer.points
            + _SUPPORT_POINTS * has_positive_context
            - _DOUBT_POINTS * has_negative_context,
            F.lit(100),
        )
        / 100
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def _running_totals(values: Column) -> Column:
    """Return the running totals of a non-empty array, computed in chunks because each append copies the array."""

    def append_total(totals: Column, delta: Column) -> Column:
        return F.concat(totals, F.array(F.element_at(totals, -1) + delta))

    def accumulate(initial: Column, deltas: Column) -> Column:
        return F.aggregate(deltas, F.array(initial).cast("array<int>"), append_total)

    def get_chunk(index: Column) -> Column:
        return F.slice(
            values, index * _RUNNING_TOTAL_CHUNK_SIZE + 1, _RUNNING_TOTAL_CHUNK_SIZE
        )

    def accumulate_chunks(initial_totals: Column) -> Column:
        return F.transform(
            chunk_indices,
            lambda i: F.slice(
                accumulate(initial_totals[i], get_chunk(i)),
                2,
                _RUNNING_TOTAL_CHUNK_SIZE,
            ),
        )

    chunk_indices = F.sequence(
        F.lit(0), ((F.size(values) - 1) / _RUNNING_TOTAL_CHUNK_SIZE).cast("int")
    )
    return F.flatten(
        _let(
            accumulate(
                F.lit(0), F.transform(chunk_indices, lambda i: _total(get_chunk(i)))
            ),
            accumulate_chunks,
        )
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, merging overlaps.

    Starts and ends are sorted independently, so a new merged span begins wherever a start is at or after the
    previous end.
    """

    def build_masked_text(parts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 allows constant-time indexing. Prepend a BOM so decoding does not strip one from the text itself.
            encoded_slice = F.substring(parts["wide"], 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit(b"\x00\x00\xfe\xff"), encoded_slice), "UTF-32"
            )

        def build_segment(span: Column, index: Column) -> Column:
            previous_end = parts["ends"][index]
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(parts["ends"], -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(parts["openings"], build_segment), ""), suffix
        )

    def to_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest_first"),
            span["kind"].alias("kind"),
        )

    parts = F.struct(
        F.encode(text, "UTF-32").alias("wide"),
        F.sort_array(F.transform(spans, to_sort_key)).alias("openings"),
        F.sort_array(F.array_prepend(spans["end"], 0)).alias("ends"),
    )
    return _let(parts, build_masked_text)
