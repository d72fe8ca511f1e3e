"""Validation and parsing of numeric and id strings. Invalid input parses to null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spellwork.functions.columns import ColumnOrName, as_column


def is_integer(text: ColumnOrName) -> Column:
    """Check whether the string contains only ASCII digits with an optional leading minus sign."""
    return as_column(text).rlike(r"\A-?[0-9]+\z")


def is_decimal(text: ColumnOrName) -> Column:
    """Check whether the string is an integer, optionally followed by a decimal point and digits."""
    return as_column(text).rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z")


def parse_quantity(text: ColumnOrName) -> Column:
    """Parse a count or duration such as ``2`` or ``2.0``; signs, whitespace and decimal commas yield null."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]+(?:\.[0-9]+)?\z"), text.try_cast("double"))


def parse_sheet_id(text: ColumnOrName) -> Column:
    """Parse a spreadsheet-formatted id such as ``17``, ``17.0`` or ``0017``, ignoring surrounding spaces."""
    return F.regexp_extract(text, r"\A *([0-9]{1,18})(?:\.0)? *\z", 1).try_cast("long")
