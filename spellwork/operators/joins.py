"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import all_of
from spellwork.operators.skew import build_hot_key_predicate

MAX_BROADCAST_ROWS = 500_000


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``rows``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_cost: int = 1,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key; ``how`` is inner, left, left_semi or left_anti.

    Rows with hot keys use a broadcast join to avoid a shuffle. The broadcast has one row per hot key, so its row
    count is at most the number of shuffle partitions. ``rows`` is read more than once. A ``row_cost``
    above 1 lowers the hot-key threshold, for rows that are expensive to process downstream.
    """
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"The keys {list(keys)} must have the same types on both sides."
        )
    is_hot = build_hot_key_predicate(rows, keys, row_cost)
    if is_hot is None:
        return rows.join(lookup, list(keys), how)
    non_skewed_df = rows.filter(~is_hot).join(lookup, list(keys), how)
    return non_skewed_df.unionByName(
        rows.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), list(keys), how)
    )


def small_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    limit: int = MAX_BROADCAST_ROWS,
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Broadcast-join a narrow, usually small lookup table, falling back to ``lookup_join`` if it is too large.

    The lookup is broadcast if it has at most ``limit`` rows, which avoids shuffling ``rows``. It is counted, and
    so should be materialized, unless ``at_most`` gives an upper bound on its row count from an earlier count.
    """
    if (lookup.count() if at_most is None else at_most) <= limit:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return lookup_join(rows, lookup, keys, how)
