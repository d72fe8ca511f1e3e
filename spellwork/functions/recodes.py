"""Recoding of codes, numbers and strings into labels for features and reports."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from spellwork.functions.columns import ColumnOrName, as_column, typed_literal


def recode(
    value: ColumnOrName,
    codes_by_label: Mapping[str, Sequence[Any]],
    other: str | None = None,
    missing: str | None = None,
) -> Column:
    """Map a value to the label whose codes contain an exact match.

    Unmatched values map to ``other``. Nulls map to ``missing`` if it is set, and to ``other`` otherwise.
    """
    value = as_column(value)
    result = F.when(value.isNull(), other if missing is None else missing)
    for label, codes in codes_by_label.items():
        result = result.when(value.isin(*codes), label)
    return result.otherwise(other)


def bucketize(
    value: ColumnOrName,
    upper_bounds: Mapping[str, float],
    top: str,
    missing: str | None = None,
) -> Column:
    """Return the first label whose upper bound is greater than the value, or ``top`` if there is none."""
    value = as_column(value)
    result = F.when(value.isNull(), missing)
    for label, upper_bound in upper_bounds.items():
        result = result.when(value < upper_bound, label)
    return result.otherwise(top)


def major_group(
    codes: Sequence[ColumnOrName], groups: Sequence[str], missing: str
) -> Column:
    """Look up the group by the leading digit of the first code that has one; ``groups`` is indexed 0 to 9."""
    candidates = [F.ascii(code) - ord("0") for code in codes]
    leading_digit = F.coalesce(
        *[F.when(candidate.between(0, 9), candidate) for candidate in candidates]
    )
    return F.coalesce(
        F.get(typed_literal(list(groups), "array<string>"), leading_digit),
        F.lit(missing),
    )


def format_flag(condition: Column, yes: str = "S", no: str = "N") -> Column:
    """Format a boolean as a string, using the register's yes/no codes by default. Null maps to ``no``."""
    return F.when(condition, yes).otherwise(no)
