"""Row filters that support predicate pushdown."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import all_of
from spellwork.functions.dates import TimeLike, in_time_range


def filter_time_range(
    df: DataFrame,
    column: str,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Keep the rows with ``start <= column < end``; both bounds are optional."""
    return df.filter(in_time_range(column, start, end))


def filter_by_values(
    df: DataFrame, allowed_values: Mapping[str, Sequence[Any]]
) -> DataFrame:
    """Keep the rows that have an allowed value in every specified column."""
    return df.filter(
        all_of(
            F.col(column).isin(list(values))
            for column, values in allowed_values.items()
        )
    )
