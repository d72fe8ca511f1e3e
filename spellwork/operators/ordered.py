"""Skew-tolerant window functions: ranks, running sums, forward fill, lag and lead.

A standard window sends all rows of a key to one task. ``scan`` does that only for non-skewed keys. Rows
of hot keys are range-partitioned into consecutive slices, each slice gets its own window, and one summary
row per slice carries over the contribution of the preceding and following slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spellwork.functions.columns import ColumnOrName, alias_columns
from spellwork.operators.joins import join_null_safe
from spellwork.operators.skew import route_by_key_size
from spellwork.runtime import materialize

_SLICE = "_slice"
_POSITION = "_position"
_ONLY_KEY = "_only_key"
# The largest k for which Spark plans a two-stage (partial and final) top-k.
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class Scan:
    """A window computation, defined for both unsliced and sliced keys.

    ``whole`` is the standard window expression. For a sliced key, ``summary`` aggregates each slice to one value,
    ``carry`` derives each slice's carry-over value from the key's ordered summaries, and ``sliced`` computes
    the result from the slice's own window and that carry-over value.
    """

    whole: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    sliced: Callable[[WindowSpec, Column], Column]


def row_number() -> Scan:
    """Number each key's rows from 1. Sliced keys need no per-slice window, which avoids a second shuffle."""
    return Scan(
        whole=lambda window: F.row_number().over(window).cast("long"),
        summary=F.struct(
            F.count("*").alias("size"), F.max(_POSITION).alias("last_position")
        ),
        carry=lambda summary, window: F.sum(summary["size"]).over(
            _cumulative_window(window, 0)
        )
        - summary["last_position"],
        sliced=lambda window, offset: F.col(_POSITION) + offset,
    )


def running_count(condition: Column) -> Scan:
    """Count the key's rows that match ``condition``, up to and including the current row."""
    return running_sum(F.when(condition, 1).otherwise(0))


def running_sum(value: ColumnOrName) -> Scan:
    """Sum ``value`` over the key's rows, up to and including the current row."""

    def cumulative_sum(window: WindowSpec) -> Column:
        return F.sum(value).over(_cumulative_window(window, 0))

    return Scan(
        whole=cumulative_sum,
        summary=F.sum(value),
        carry=lambda subtotal, window: F.sum(subtotal).over(
            _cumulative_window(window, -1)
        ),
        sliced=lambda window, carry: F.coalesce(
            cumulative_sum(window) + F.coalesce(carry, F.lit(0)), carry
        ),
    )


def key_total(value: ColumnOrName) -> Scan:
    """Sum ``value`` over all rows of the key."""
    return Scan(
        whole=lambda window: F.sum(value).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        summary=F.sum(value),
        carry=lambda subtotal, window: F.sum(subtotal).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        sliced=lambda window, total: total,
    )


def forward_fill(value: ColumnOrName) -> Scan:
    """Take the key's last non-null value at or before the current row."""

    def last_non_null(window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(_cumulative_window(window, 0))

    return Scan(
        whole=last_non_null,
        summary=F.max_by(value, F.when(F.isnotnull(value), F.col(_POSITION))),
        carry=lambda last_value, window: F.last(last_value, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
        sliced=lambda window, carry: F.coalesce(last_non_null(window), carry),
    )


def previous_value(value: ColumnOrName) -> Scan:
    """Take the value from the key's previous row (lag), or null for its first row."""
    return _shift_scan(value, F.lag, F.max_by)


def next_value(value: ColumnOrName) -> Scan:
    """Take the value from the key's next row (lead), or null for its last row."""
    return _shift_scan(value, F.lead, F.min_by)


def _shift_scan(
    value: ColumnOrName,
    shift_fn: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> Scan:
    def shift_with_carry(window: WindowSpec, carry: Column) -> Column:
        has_neighbour_in_slice = shift_fn(_POSITION).over(window).isNotNull()
        return F.when(has_neighbour_in_slice, shift_fn(value).over(window)).otherwise(
            carry
        )

    return Scan(
        whole=lambda window: shift_fn(value).over(window),
        summary=boundary_agg(value, _POSITION),
        carry=lambda boundary_value, window: shift_fn(boundary_value).over(window),
        sliced=shift_with_carry,
    )


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def scan(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], /, **scans: Scan
) -> DataFrame:
    """Add one column per named scan, computed over each key's rows in the given order.

    ``order`` should have no ties. If ``keys`` is empty, all rows are treated as one hot key. ``df`` is read more
    than once, so an input that is expensive to compute should be materialized first.
    """
    if not keys:
        return _scan_in_slices(
            df.withColumn(_ONLY_KEY, F.lit(0)), [_ONLY_KEY], order, scans
        ).drop(_ONLY_KEY)
    window = Window.partitionBy(*keys).orderBy(*order)
    return route_by_key_size(
        df,
        keys,
        ordinary=lambda ordinary_df: ordinary_df.withColumns(
            {name: spec.whole(window) for name, spec in scans.items()}
        ),
        hot=lambda hot_df: _scan_in_slices(hot_df, keys, order, scans),
    )


def scan_large_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], /, **scans: Scan
) -> DataFrame:
    """Like ``scan``, but slice every key and skip hot key detection. Use when keys are known to be few and large."""
    return _scan_in_slices(df, keys, order, scans)


def _scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    scans: Mapping[str, Scan],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {_SLICE: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        )
    )
    carry_cols = {name: f"_carried_{name}" for name in scans}
    carry_window = Window.partitionBy(*keys).orderBy(_SLICE)
    # A new slice begins only at a new partition or a new hot key, so there are at most two per partition.
    carry_df = (
        sliced_df.groupBy(*keys, _SLICE)
        .agg(
            *alias_columns(
                {carry_cols[name]: spec.summary for name, spec in scans.items()}
            )
        )
        .withColumns(
            {
                carry_cols[name]: spec.carry(F.col(carry_cols[name]), carry_window)
                for name, spec in scans.items()
            }
        )
    )
    window = Window.partitionBy(*keys, _SLICE).orderBy(_POSITION)
    return (
        join_null_safe(sliced_df, F.broadcast(carry_df), [*keys, _SLICE], "left")
        .withColumns(
            {
                name: spec.sliced(window, F.col(carry_cols[name]))
                for name, spec in scans.items()
            }
        )
        .drop(_SLICE, _POSITION, *carry_cols.values())
    )


def add_surrogate_key(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    name: str = "table_index",
    per: Sequence[str] = (),
) -> DataFrame:
    """Add a gapless, 1-based row number in the given order, restarting for each ``per`` group."""
    return scan(df, per, order, **{name: row_number()})


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    last: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the first or last row by ascending ``order`` with nulls first.

    Uses an aggregation, so a hot key is reduced to one row per task before the shuffle. ``count_as`` names
    an optional column for the key's original row count.
    """
    agg_fn = F.max_by if last else F.min_by
    row_struct = F.struct(*[column for column in df.columns if column not in keys])
    counts = {count_as: F.count("*")} if count_as else {}
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(row_struct, F.struct(*order)).alias("_row"), *alias_columns(counts)
    )
    return deduplicated.select(*keys, "_row.*", *counts)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_as: str,
) -> DataFrame:
    """Return the top ``k`` rows per key with their rank. Each task applies a partial top-k before the shuffle."""
    conf = df.sparkSession.conf
    if int(conf.get(_GROUP_LIMIT_SETTING)) < k:
        conf.set(_GROUP_LIMIT_SETTING, str(k))
    ranked = df.withColumn(
        rank_as, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_as) <= k).withColumn(
        rank_as, F.col(rank_as).cast("long")
    )
