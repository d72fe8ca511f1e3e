"""Strict parsing of CSV lines.

Spark's CSV reader silently repairs stray and unclosed quotes. Loads that must report malformed lines
to the data provider need the strict RFC 4180 parsing implemented here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spellwork.functions.columns import ColumnOrName, as_column

# Matches a quoted field (inner quotes doubled) or an unquoted one. Possessive to avoid backtracking on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields, with empty fields as null. Return null if a quote is stray or unclosed."""
    terminated = F.concat(as_column(line), F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1)
    return F.when(
        terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"),
        F.transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def column_names(header: ColumnOrName) -> Column:
    """Split a header into normalized names: lowercase, drop ``?``, and replace dots, spaces and hyphens with ``_``."""
    return F.split(F.translate(F.lower(header), ". -?", "___"), ",")
