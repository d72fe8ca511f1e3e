"""Standard scaling and one-hot encoding, fitted on training rows only.

Categorical features may have unbounded cardinality, so their levels are computed and joined as a DataFrame. They are
only collected for a model, which already needs one weight per level.
"""

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import typed_literal, zero_if_constant
from spellwork.runtime import materialize

# The last digits of a floating-point sum depend on partitioning. Rounding keeps scaling reproducible across clusters.
_SIGNIFICANT_DIGITS = 12
_LEVELS_PER_BUCKET = 16


class ScalerStats(NamedTuple):
    """Mean and population standard deviation used to standardise a feature."""

    mean: float
    deviation: float

    def apply(self, feature: str) -> Column:
        """Return the standardised feature, or 0 if it was constant in the training data."""
        return (
            (F.col(feature) - self.mean) / self.deviation
            if self.deviation > 0
            else F.lit(0.0)
        )


IDENTITY_SCALER = ScalerStats(0.0, 1.0)


def deviation(feature: Column | str) -> Column:
    """Return the population standard deviation, or exactly 0 if all values are equal."""
    return zero_if_constant(feature, F.stddev_pop(feature))


def fit_scalers(train_df: DataFrame, features: Sequence[str]) -> dict[str, ScalerStats]:
    """Compute each feature's mean and standard deviation in a single pass."""
    if not features:
        return {}
    row = train_df.agg(
        *[F.array(F.avg(name), deviation(name)) for name in features]
    ).first()
    rounded = (
        [float(f"{value or 0:.{_SIGNIFICANT_DIGITS}g}") for value in stats]
        for stats in row
    )
    return {
        name: ScalerStats(*stats) for name, stats in zip(features, rounded, strict=True)
    }


def standardize(df: DataFrame, scalers: Mapping[str, ScalerStats]) -> DataFrame:
    """Replace each feature in ``scalers`` with its standardised value."""
    return df.withColumns(
        {name: scaler.apply(name) for name, scaler in scalers.items()}
    )


def category_levels(features: Sequence[str]) -> Column:
    """Unpivot categorical features into one (``category``, ``level``) row per feature."""
    structs_sql = ", ".join(
        f"named_struct('category', '{name}', 'level', {name})" for name in features
    )
    return F.inline(
        F.expr(f"array({structs_sql})").cast(
            "array<struct<category: string, level: string>>"
        )
    )


def fit_levels(
    df: DataFrame,
    features: Sequence[str],
    is_training: Column,
    shared_only: bool = True,
) -> DataFrame:
    """Return the levels to one-hot encode for each categorical feature, as ``category`` and ``level``.

    Uses the levels seen in training, dropping the first in code-point order as the baseline. With
    ``shared_only``, a level must also occur in the non-training rows. The input is scanned once.
    """
    levels = df.select(is_training.alias("training"), category_levels(features)).dropna(
        subset=["level"]
    )
    train_flags = F.bool_or("training").alias("trained"), F.bool_and("training").alias(
        "only_trained"
    )
    train_levels = materialize(
        levels.groupBy("category", "level").agg(*train_flags).filter("trained")
    )
    # Safe to broadcast: there is only one baseline row per feature.
    baselines = F.broadcast(
        train_levels.groupBy("category").agg(F.min("level").alias("level"))
    )
    eligible_levels = train_levels.filter(
        ~(F.col("only_trained") & shared_only)
    ).select("category", "level")
    return eligible_levels.join(baselines, ["category", "level"], "left_anti")


@dataclass(frozen=True)
class Encoder:
    """Encodes raw features as a sparse vector: scaled numeric features followed by one-hot indicators."""

    scales: Mapping[str, ScalerStats]
    levels: Mapping[str, Sequence[str]]

    @cached_property
    def indicators(self) -> dict[str, Sequence[str]]:
        """The categorical features with at least one level, in vector order (ascending cardinality)."""
        return dict(
            sorted(
                ((name, levels) for name, levels in self.levels.items() if levels),
                key=lambda c: len(c[1]),
            )
        )

    @property
    def widest(self) -> int:
        """The number of indicators for the last (highest-cardinality) categorical feature."""
        return max(map(len, self.levels.values()), default=0)

    @property
    def names(self) -> list[str]:
        """The feature name at each vector index. Indicators are named ``<feature>_<value>``."""
        return [
            *self.scales,
            *[
                f"{name}_{level}"
                for name, levels in self.indicators.items()
                for level in levels
            ],
        ]

    @property
    def features(self) -> list[str]:
        """The names of the raw input features."""
        return [*self.scales, *self.levels]

    def only(self, features: Sequence[str]) -> Self:
        """Return a copy of this encoder restricted to the given raw features."""
        return type(self)(
            {name: scaler for name, scaler in self.scales.items() if name in features},
            {name: levels for name, levels in self.levels.items() if name in features},
        )

    @cached_property
    def vector(self) -> Column:
        """The sparse vector as ascending indices (``places``) and ``values``. Null and unseen levels are skipped."""
        offsets = accumulate(
            map(len, self.indicators.values()), initial=len(self.scales)
        )
        lookups = [
            one_hot_index(name, levels, offset)
            for (name, levels), offset in zip(self.indicators.items(), offsets)
        ]
        indices = F.array_compact(
            F.array(*map(F.lit, range(len(self.scales))), *lookups)
        )
        scaled_values = F.array(
            *[scaler.apply(name) for name, scaler in self.scales.items()]
        )
        values = F.concat(
            scaled_values,
            F.array_repeat(F.lit(1.0), F.size(indices) - len(self.scales)),
        )
        return F.struct(indices.alias("places"), values.alias("values"))

    def to_json(self) -> dict[str, Any]:
        return {"scales": dict(self.scales), "levels": dict(self.levels)}

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Self:
        return cls(
            {name: ScalerStats(*stats) for name, stats in data["scales"].items()},
            data["levels"],
        )


def one_hot_index(feature: str, levels: Sequence[str], offset: int = 0) -> Column:
    """Return the one-hot index of the feature's value, or null if the value is not in ``levels``.

    Spark map lookups are linear scans, so levels are bucketed into small maps by CRC32 hash.
    """
    buckets = [{} for _ in range(len(levels) // _LEVELS_PER_BUCKET + 1)]
    for index, level in enumerate(levels, start=offset):
        buckets[zlib.crc32(level.encode()) % len(buckets)][level] = index
    return F.try_element_at(
        typed_literal(buckets, "array<map<string, int>>")[
            F.crc32(feature) % len(buckets)
        ],
        feature,
    )
