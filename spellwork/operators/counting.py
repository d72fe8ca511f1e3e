"""Counts, shares and rates by group. Null keys form their own group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import (
    ColumnOrName,
    as_column,
    explode_rows,
    alias_columns,
)
from spellwork.functions.dates import period_index
from spellwork.operators.joins import join_null_safe

TOTAL = "total"

# A sketch keeps 2^14 hashes: exact up to that many distinct values, about 0.8% standard error beyond.
_SKETCH_SIZE_LOG2 = 14


def with_share(
    counts: DataFrame, count: str, group_cols: Sequence[str], share: str
) -> DataFrame:
    """Add each count's share of its group total, or of the grand total if ``group_cols`` is empty."""
    totals = counts.groupBy(*group_cols).agg(F.sum(count).alias("_total"))
    if not group_cols:
        return counts.withColumn(share, F.try_divide(count, totals.scalar()))
    return (
        join_null_safe(counts, totals, group_cols)
        .withColumn(share, F.try_divide(count, "_total"))
        .drop("_total")
    )


def share_within_group(
    df: DataFrame,
    group_cols: Sequence[str],
    category_col: str,
    count: str = "n_records",
    share: str = "share",
) -> DataFrame:
    """Count the rows for each category value in each group, and add their share of the group."""
    return with_share(
        df.groupBy(*group_cols, category_col).agg(F.count("*").alias(count)),
        count,
        group_cols,
        share,
    )


def melt(
    df: DataFrame, attributes: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``attributes`` into rows of ``attribute`` (the column name) and ``attribute_value`` (cast to string)."""
    entries = (
        {"attribute": name, "attribute_value": F.col(name).cast("string")}
        for name in attributes
    )
    return df.select(*keep, explode_rows(entries))


def value_counts(
    df: DataFrame,
    attributes: Sequence[str],
    by: Sequence[str] = (),
    count: str = "n_records",
    share: str = "share",
) -> DataFrame:
    """Compute the frequency and share of each value of multiple columns in a single pass."""
    return share_within_group(
        melt(df, attributes, by), [*by, "attribute"], "attribute_value", count, share
    )


def count_of_counts(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the distribution of row counts per key as ``occurrences``, ``n_keys`` and ``share``."""
    key_counts = df.groupBy(*by, key).agg(F.count("*").alias("occurrences"))
    return share_within_group(key_counts, by, "occurrences", count="n_keys")


def distinct_counts(
    df: DataFrame, by: Sequence[str], breakdown_col: str, id_cols: Mapping[str, str]
) -> DataFrame:
    """Count rows (``n_records``) and exact distinct ids per group and ``breakdown_col`` value, with group subtotals.

    ``id_cols`` maps each output name to the id column it counts.
    """
    counts = df.groupingSets([[*by, breakdown_col], [*by]], *by, breakdown_col).agg(
        F.grouping(breakdown_col).alias("_is_total"),
        F.count("*").alias("n_records"),
        *alias_columns(
            {name: F.count_distinct(column) for name, column in id_cols.items()}
        ),
    )
    label = F.when(F.col("_is_total") == 1, TOTAL).otherwise(
        F.col(breakdown_col).cast("string")
    )
    return counts.withColumn(breakdown_col, label).drop("_is_total")


def approx_trailing_distinct_counts(
    df: DataFrame, period_col: str, key: str, months: int
) -> DataFrame:
    """Return ``n_records`` and approximate distinct key counts (``in_period``, ``in_trailing``) per yyyyMM period.

    Rows are aggregated into one sketch per period, and only sketches are merged over the trailing ``months``.
    Theta sketches keep the smallest hashes, so estimates are unaffected by duplicates or row order.
    """
    period_sketches = df.groupBy(period_col).agg(
        F.count("*").alias("n_records"),
        F.theta_sketch_agg(key, _SKETCH_SIZE_LOG2).alias("sketch"),
    )
    period_stats = F.struct(
        period_col, "n_records", F.theta_sketch_estimate("sketch").alias("in_period")
    )
    windows = (
        period_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
        )
        .groupBy(period_index(period_col) + F.col("age"))
        .agg(
            F.collect_list(F.when(F.col("age") == 0, period_stats)).alias(
                "ending_here"
            ),
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", _SKETCH_SIZE_LOG2)
            ).alias("in_trailing"),
        )
    )
    return windows.select(F.inline("ending_here"), "in_trailing")


def rate_by_group(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    condition: ColumnOrName,
    total_col: str,
    matched_col: str,
    rate_col: str,
) -> DataFrame:
    """Return each group's row count, count of rows matching ``condition`` and their ratio under the given names."""
    counts = df.groupBy(*by).agg(
        F.count("*").alias(total_col),
        F.count_if(as_column(condition)).alias(matched_col),
    )
    return counts.withColumn(rate_col, F.try_divide(matched_col, total_col))


def crosstab(
    df: DataFrame,
    row_col: str,
    row_levels: Sequence[str],
    column: Column,
    levels: Sequence[str],
) -> DataFrame:
    """Build a zero-filled contingency table over the given levels; ``level_no`` numbers ``row_levels`` from 1."""
    counts = (
        df.filter(F.col(row_col).isin(*row_levels))
        .groupBy(row_col)
        .agg(*alias_columns({level: F.count_if(column == level) for level in levels}))
    )
    level_rows = explode_rows(
        {row_col: level, "level_no": i} for i, level in enumerate(row_levels, start=1)
    )
    return (
        df.sparkSession.range(1, numPartitions=1)
        .select(level_rows)
        .join(counts, row_col, "left")
        .fillna(0)
    )


def top_n_categories(
    df: DataFrame, category_col: str, n: int, count: str = "n_records"
) -> DataFrame:
    """Return the ``n`` most frequent values with ``list_rank`` and ``top_share`` of those ``n``; ties sort by value."""
    top_df = (
        df.groupBy(category_col)
        .agg(F.count("*").alias(count))
        .orderBy(F.desc(count), category_col)
        .limit(n)
    )
    collected_df = top_df.agg(
        F.sort_array(
            F.collect_list(F.struct(-F.col(count), category_col, count))
        ).alias("top"),
        F.sum(count).alias("total"),
    )
    return collected_df.select(
        F.posexplode("top").alias("place", "entry"), "total"
    ).select(
        (F.col("place") + 1).alias("list_rank"),
        F.col("entry")[category_col].alias(category_col),
        F.col("entry")[count].alias(count),
        (F.col("entry")[count] / F.col("total")).alias("top_share"),
    )


def set_overlaps(
    df: DataFrame,
    key: str,
    conditions: Mapping[str, Column],
    pairs: Sequence[tuple[str, str]],
) -> DataFrame:
    """Return the individual, intersection and union sizes for each pair of named key sets.

    A key belongs to a set if any of its rows meets the set's condition.
    """
    membership = df.groupBy(key).agg(
        *alias_columns(
            {name: F.count_if(cond) > 0 for name, cond in conditions.items()}
        )
    )
    return build_summary_report(
        membership,
        [
            {
                "set_a": a,
                "set_b": b,
                "size_a": F.count_if(a),
                "size_b": F.count_if(b),
                "size_both": F.count_if(F.col(a) & F.col(b)),
                "size_either": F.count_if(F.col(a) | F.col(b)),
            }
            for a, b in pairs
        ],
    )


def build_summary_report(
    df: DataFrame, row_specs: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Build a report with one row of labels and global aggregates per entry in ``row_specs``.

    Runs in a single pass and returns every report row even if the input is empty.
    """
    report = F.array(*[F.struct(*alias_columns(spec)) for spec in row_specs])
    return df.agg(report.alias("_lines")).select(F.inline("_lines"))


def sum_where(count: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum pre-aggregated counts over the rows matching ``condition``, returning 0 if there are none."""
    count = as_column(count)
    return F.coalesce(
        F.sum(count if condition is None else F.when(condition, count)), F.lit(0)
    )
