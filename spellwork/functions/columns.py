"""Helpers for composing column expressions."""

import json
from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import lru_cache, reduce, wraps
from operator import and_, or_
from typing import Any, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder on its hashable arguments, scoped to the active SparkContext.

    Every step of building a column is a call into the JVM, which adds up for expressions that most plans share.
    """
    cached_build = lru_cache(maxsize=1024, typed=True)(lambda sc, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


_cached_col = built_once(F.col)


def as_column(value: Any) -> Column:
    """Convert a value to a Column, treating strings as column names and other Python values as literals."""
    if isinstance(value, Column):
        return value
    return _cached_col(value) if isinstance(value, str) else F.lit(value)


def typed_literal(value: Any, spark_type: str) -> Column:
    """Build a single literal of the given type from nested lists and dictionaries of any size."""
    return F.from_json(F.lit(json.dumps(value)), spark_type)


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Alias each column with its key. Non-Column values, including strings, become literals."""
    return [
        (value if isinstance(value, Column) else F.lit(value)).alias(name)
        for name, value in columns.items()
    ]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return F.coalesce(condition, F.lit(False))


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into the given rows, whose values may reference input columns."""
    return F.inline(F.array(*[F.struct(*alias_columns(row)) for row in rows]))


def zero_if_constant(column: ColumnOrName, dispersion: Column) -> Column:
    """Zero out the ``dispersion`` aggregate when ``column`` is constant, to remove floating-point noise."""
    return dispersion * (F.min(column) < F.max(column)).cast("int")
