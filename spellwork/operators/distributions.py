"""Exact histograms and descriptive statistics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellwork.functions.columns import (
    ColumnOrName,
    as_column,
    explode_rows,
    alias_columns,
    zero_if_constant,
)
from spellwork.operators.ordered import key_total, running_sum, scan
from spellwork.runtime import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


@dataclass(frozen=True)
class Bins:
    """Equal-width bins from ``low`` to ``high``. Each includes its lower edge; the last also includes ``high``."""

    count: int
    low: float
    high: float

    @property
    def width(self) -> float:
        return (self.high - self.low) / self.count

    def number(self, value: ColumnOrName) -> Column:
        """Return the value's zero-based bin index, or null if it is out of range."""
        value = as_column(value).cast("double")
        bin_index = F.floor((value - self.low) * self.count / (self.high - self.low))
        return F.when(
            value.between(self.low, self.high),
            F.least(bin_index, F.lit(self.count - 1)).cast("int"),
        )


def histogram(
    df: DataFrame,
    measures: Mapping[str, Bins],
    cohort_col: str,
    cohorts: Sequence[Any],
    weight: Column | None = None,
) -> DataFrame:
    """Compute zero-filled histograms of several columns for each of the given cohorts in a single pass.

    Returns ``measure``, ``bin_no``, ``bin_start``, the count ``n``, the ``density`` among in-range values,
    and ``cohort_total``, which includes out-of-range values. ``weight`` is an optional frequency weight per row.
    """
    weight = F.lit(1) if weight is None else weight
    keys = [cohort_col, "measure", "bin_no"]
    binned = explode_rows(
        {"measure": name, "bin_no": bins.number(name)}
        for name, bins in measures.items()
    )
    observed = df.filter(F.col(cohort_col).isin(*cohorts)).select(
        cohort_col, weight.cast("long").alias("n"), binned
    )

    bin_specs = explode_rows(
        {
            "measure": name,
            "bins": bins.count,
            "low": float(bins.low),
            "width": bins.width,
        }
        for name, bins in measures.items()
    )
    empty_bins = (
        df.sparkSession.range(1, numPartitions=1)
        .select(bin_specs, F.lit(0).alias("n"))
        .withColumn(cohort_col, F.explode(F.lit(list(cohorts))))
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)))
    )
    counts = (
        observed.unionByName(empty_bins, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            F.max("low").alias("low"),
            F.max("width").alias("width"),
        )
    )
    histogram_window = Window.partitionBy(cohort_col, "measure")
    in_range_total = F.sum(F.when(F.col("bin_no").isNotNull(), F.col("n"))).over(
        histogram_window
    )
    return counts.select(
        *keys,
        (F.col("low") + F.col("bin_no") * F.col("width")).alias("bin_start"),
        "n",
        F.try_divide(F.col("n") / F.col("width"), in_range_total).alias("density"),
        F.sum("n").over(histogram_window).alias("cohort_total"),
    ).filter(F.col("bin_no").isNotNull())


def describe_columns(
    df: DataFrame,
    numeric: Sequence[str],
    textual: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute summary statistics per group and ``column_name``.

    All columns get counts. Numeric columns also get the mean, spread and exact quartiles, and text columns the mode.
    Rows are first aggregated to a count per distinct value. Quartiles are then derived from the cumulative
    count, so no task has to hold all of a column's values.
    """
    keys = [*by, "column_name"]
    null_double = F.lit(None).cast("double")
    null_string = F.lit(None).cast("string")
    entries = [
        {"column_name": name, "number": F.col(name).cast("double"), "text": null_string}
        for name in numeric
    ]
    entries += [
        {"column_name": name, "number": null_double, "text": F.col(name).cast("string")}
        for name in textual
    ]
    number = F.col("number")
    text = F.col("text")
    n = F.col("n")
    size = F.col("size")
    frequencies = materialize(
        df.select(*by, explode_rows(entries))
        .groupBy(*keys, "number", "text")
        .agg(F.count_if(number.isNotNull() | text.isNotNull()).alias("n"))
    )
    cumulative_counts = scan(
        frequencies,
        keys,
        ["number", "text"],
        reached=running_sum(n),
        size=key_total(n),
        total=key_total(number * n),
    )
    mean = F.try_divide("total", size)
    variance = F.try_divide(F.sum(n * (number - mean) ** 2), F.sum(n) - 1)
    mode = F.min(F.when(text.isNotNull(), F.struct(-n, text, n)))
    statistics = {
        "n_values": F.sum(n),
        "n_distinct": F.count_if(n > 0),
        "mean_value": F.max(mean),
        "std_value": zero_if_constant(number, F.sqrt(variance)),
        "min_value": F.min(number),
        **{name: _interpolated_quantile(p) for name, p in QUARTILES.items()},
        "max_value": F.max(number),
        "top_value": mode["text"],
        "top_count": mode["n"],
    }
    return cumulative_counts.groupBy(*keys).agg(*alias_columns(statistics))


def _interpolated_quantile(p: float) -> Column:
    position = (F.col("size") - 1) * p
    lower = F.min(F.when(F.col("reached") > F.floor(position), F.col("number")))
    upper = F.min(F.when(F.col("reached") > F.ceil(position), F.col("number")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def approximate_quartiles(
    df: DataFrame, value_col: str, by: Sequence[ColumnOrName], accuracy: int = 2000
) -> DataFrame:
    """Return ``n_values`` and approximate quartiles per group, with relative rank error at most ``1 / accuracy``."""
    estimates = F.percentile_approx(value_col, list(QUARTILES.values()), accuracy)
    quartiles = {name: estimates[i] for i, name in enumerate(QUARTILES)}
    return df.groupBy(*by).agg(
        F.count(value_col).alias("n_values"), *alias_columns(quartiles)
    )


def linear_trend(df: DataFrame, x: ColumnOrName, y: ColumnOrName) -> DataFrame:
    """Fit a least-squares line of y on x, skipping missing values; the coefficients are null if x is constant."""
    pairs = df.select(as_column(x).alias("x"), as_column(y).alias("y")).dropna()
    x_varies = F.min("x") < F.max("x")
    return pairs.agg(
        F.count("*").alias("n_pairs"),
        F.when(x_varies, F.regr_slope("y", "x")).alias("slope"),
        F.when(x_varies, F.regr_intercept("y", "x")).alias("intercept"),
    )
