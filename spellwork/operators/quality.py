"""Data quality checks for nulls and duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellwork.functions.columns import ColumnOrName, alias_columns
from spellwork.operators.counting import TOTAL


class DataIntegrityError(ValueError):
    """Raised when data violates a constraint that must hold before a result is published."""


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[ColumnOrName], **extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, ``surplus`` and any extra aggregates."""
    counts = {"occurrences": F.count("*"), "surplus": F.count("*") - 1}
    return (
        df.groupBy(*keys)
        .agg(*alias_columns({**counts, **extra_aggs}))
        .filter(F.col("surplus") > 0)
    )


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DataIntegrityError`` with an example key if any key is duplicated."""
    num_duplicate_keys, example = (
        find_duplicate_keys(df, keys).agg(F.count("*"), F.min(F.struct(*keys))).first()
    )
    if num_duplicate_keys:
        raise DataIntegrityError(
            f"{num_duplicate_keys} keys occur more than once, such as {example.asDict()}."
        )


def null_profile(df: DataFrame, **group_by: Column) -> DataFrame:
    """Return ``n_rows``, ``n_nulls`` and ``null_share`` per ``column_name`` and any named grouping expressions."""
    non_null_counts = F.map_from_arrays(
        F.lit(df.columns), F.array(*[F.count(column) for column in df.columns])
    )
    counts = df.groupBy(*alias_columns(group_by)).agg(
        F.count("*").alias("n_rows"), non_null_counts.alias("_filled")
    )
    return (
        counts.select(
            *group_by, "n_rows", F.explode("_filled").alias("column_name", "n_filled")
        )
        .select(
            "column_name",
            *group_by,
            "n_rows",
            (F.col("n_rows") - F.col("n_filled")).alias("n_nulls"),
        )
        .withColumn("null_share", F.try_divide("n_nulls", "n_rows"))
    )


def nulls_by_period(df: DataFrame, period: Column, period_name: str) -> DataFrame:
    """Count nulls per column, by period and in total. ``percent_of_all`` is relative to the table's row count."""
    counts = (
        null_profile(df, _period=period)
        .withColumn(
            period_name,
            F.explode(F.array(F.col("_period").cast("string"), F.lit(TOTAL))),
        )
        .groupBy("column_name", period_name)
        .agg(F.sum("n_nulls").alias("n_nulls"), F.sum("n_rows").alias("n_rows"))
    )
    total_rows = F.max("n_rows").over(Window.partitionBy("column_name"))
    return counts.select(
        "column_name",
        period_name,
        "n_nulls",
        (F.col("n_nulls") * 100.0 / total_rows).alias("percent_of_all"),
    )
