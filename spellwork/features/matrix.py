"""Aligned training and test feature matrices."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellwork.features.encoding import (
    IDENTITY_SCALER,
    Encoder,
    ScalerStats,
    category_levels,
    deviation,
    fit_levels,
    fit_scalers,
)
from spellwork.features.inputs import DEFAULT_SETTINGS, FeatureInputs, FeatureSettings
from spellwork.features.sets import (
    CATEGORICAL_FEATURES,
    DYNAMIC_FEATURES,
    FULL_SETS,
    PRIOR_SPELLS,
    SPELL_NUMERIC_FEATURES,
    SYSTEM,
    resolve_feature_sets,
)
from spellwork.functions.columns import explode_rows, alias_columns
from spellwork.journeys.register import Register
from spellwork.journeys.snapshots import SNAPSHOT_COLUMNS, SNAPSHOT_KEY
from spellwork.journeys.splits import SIDES, TEST, TRAIN, LabelledSplit, on_side
from spellwork.operators.frames import union_all
from spellwork.operators.joins import small_lookup_join
from spellwork.runtime import parallel_map, materialize, run_concurrently

_FEWEST_ROWS_PER_TASK = 2_000
_MOST_ROWS_PER_TASK = 250_000
_SPELL_KEY = ("application_id",)


@dataclass(frozen=True)
class FeatureMatrix:
    """Snapshots with raw features, and the encoder that vectorizes them.

    Features are stored unencoded. The train and test sets have the same features in the same order, and share
    scaler statistics unless ``test_encoder`` is set. ``laid_out`` populates ``tasks`` (partition count),
    ``size`` (row count) and ``dealt_by`` (partition columns).

    Most features are constant within a spell. If the snapshots were exploded from ``spells``, which has one row
    per spell with arrays for time-varying features, only ``spells`` is shuffled and materialized.
    """

    snapshots: DataFrame
    encoder: Encoder
    test_encoder: Encoder | None = None
    tasks: int | None = None
    size: int | None = None
    dealt_by: tuple[str, ...] = ()
    spells: DataFrame | None = None

    @property
    def names(self) -> list[str]:
        return self.encoder.names

    @property
    def train(self) -> Self:
        return self._side(TRAIN, self.encoder)

    @property
    def test(self) -> Self:
        return self._side(TEST, self.test_encoder or self.encoder)

    def only(self, feature_sets: Sequence[str]) -> Self:
        """Return a matrix with the same rows, restricted to the given feature sets."""
        features = resolve_feature_sets(feature_sets)
        snapshots = self.snapshots.drop(
            *[name for name in self.encoder.features if name not in features]
        )
        test_encoder = self.test_encoder and self.test_encoder.only(features)
        return replace(
            self,
            snapshots=snapshots,
            encoder=self.encoder.only(features),
            test_encoder=test_encoder,
        )

    def rows(self) -> DataFrame:
        """Return the snapshots with their raw features replaced by a sparse ``features`` vector."""
        return self.snapshots.withColumn("features", self.encoder.vector).drop(
            *self.encoder.features
        )

    def folded(self) -> DataFrame:
        """Return nested snapshots: ``ref_date`` and other arrays have one element per snapshot; scalars are shared."""
        return (
            self.snapshots.withColumn("ref_date", F.array("ref_date"))
            if self.spells is None
            else self.spells
        )

    def laid_out(self, by: tuple[str, ...] = _SPELL_KEY) -> Self:
        """Repartition and sort the rows deterministically, then materialize them for training.

        This makes a seeded fit reproducible on any cluster and a lost cache block cheap to recompute. Partition
        count and size grow together, with size capped for caching. Rows are partitioned by spell by default.
        """
        if self.dealt_by == by:
            return self
        num_rows = self.size or self.folded().agg(F.sum(F.size("ref_date"))).first()[0]
        if not num_rows:
            raise ValueError("There are no training rows to fit a model on.")
        balanced_partitions = 2 ** round(
            math.log2(num_rows / _FEWEST_ROWS_PER_TASK) / 2
        )
        num_partitions = max(
            math.ceil(balanced_partitions), math.ceil(num_rows / _MOST_ROWS_PER_TASK)
        )
        if self.spells is None or by != _SPELL_KEY:
            partitioned = self.snapshots.repartition(
                num_partitions, *by
            ).sortWithinPartitions(*SNAPSHOT_KEY)
            spells, snapshots = None, materialize(partitioned)
        else:
            spells = materialize(
                self.spells.repartition(num_partitions, *by).sortWithinPartitions(
                    *SNAPSHOT_KEY
                )
            )
            snapshots = _explode_snapshots(spells).select(*self.snapshots.columns)
        return replace(
            self,
            snapshots=snapshots,
            tasks=num_partitions,
            size=num_rows,
            dealt_by=by,
            spells=spells,
        )

    def _side(self, side: str, encoder: Encoder) -> Self:
        spells = self.spells and self.spells.filter(on_side(side))
        return type(self)(self.snapshots.filter(on_side(side)), encoder, spells=spells)


def _collect_snapshots(snapshots: DataFrame) -> DataFrame:
    """Aggregate to one row per spell, collecting ``ref_date`` and the features into date-ordered arrays."""
    group_cols = [name for name in SNAPSHOT_COLUMNS if name != "ref_date"]
    varying_cols = ["ref_date", *snapshots.drop(*SNAPSHOT_COLUMNS).columns]
    spells = snapshots.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct(*varying_cols))).alias("months")
    )
    return spells.select(
        *group_cols,
        *alias_columns({name: F.col("months")[name] for name in varying_cols}),
    )


def _explode_snapshots(spells: DataFrame) -> DataFrame:
    """Explode each spell's arrays to one row per snapshot, or a single row with nulls if it has none."""
    array_cols = [name for name, dtype in spells.dtypes if dtype.startswith("array")]
    return spells.select(
        *spells.drop(*array_cols).columns, F.inline_outer(F.arrays_zip(*array_cols))
    )


class FeaturePanel:
    """Materialized snapshots and raw features for one split, used to fit scalers and category levels.

    Scalers for static numeric features are fitted on one row per spell, so long spells are not overweighted.
    Scalers for system and history features are fitted on snapshots; event counts and spell age are not scaled.
    """

    def __init__(self, inputs: FeatureInputs, split: LabelledSplit):
        self._features = inputs.features
        self._settings = inputs.settings
        # Registrations with the same id but different start dates yield several rows. The earliest represents the spell.
        part_no = F.row_number().over(
            Window.partitionBy("application_id").orderBy("ref_date")
        )
        nested = _collect_snapshots(inputs.snapshot_features(split)).withColumn(
            "part_no", part_no
        )
        # A spell that ends before its first snapshot is always in the training set. It is excluded from the matrix,
        # but retained here because it contributes to the scaler statistics.
        joined = inputs.spell_features(split).join(
            nested, "application_id", "inner" if split.at_risk_only else "left"
        )
        self._rows = materialize(joined.fillna({"side": TRAIN, "part_no": 1}))
        self._spells = self._rows.filter(F.isnotnull("ref_date"))
        self.snapshots = _explode_snapshots(self._spells).select(
            *SNAPSHOT_COLUMNS, "ute_id", *self._features
        )

    def matrix(self) -> FeatureMatrix:
        """Fit the encoders and return the model input matrix, which exposes ``train`` and ``test`` subsets."""
        fit_jobs = [lambda: self._scales(TRAIN), lambda: self._levels().collect()]
        scalers, level_rows = run_concurrently(self._rows.sparkSession, *fit_jobs)
        levels = {name: [] for name in self._chosen(CATEGORICAL_FEATURES)}
        for category, level in sorted(level_rows):
            levels[category].append(level)
        test_encoder = (
            Encoder(self._scales(TEST), levels)
            if self._settings.scales_each_side
            else None
        )
        return FeatureMatrix(
            self.snapshots, Encoder(scalers, levels), test_encoder, spells=self._spells
        )

    def entries(self) -> DataFrame:
        """Return the matrix in long format (``feature``, ``value``), omitting one-hot indicators that are 0."""
        fit_jobs = [lambda: self._scales(TRAIN), lambda: materialize(self._levels())]
        scalers, levels = run_concurrently(self._rows.sparkSession, *fit_jobs)
        scaled = {name: scaler.apply(name) for name, scaler in scalers.items()}
        if self._settings.scales_each_side:
            test_scalers = self._scales(TEST)
            scaled = {
                name: F.when(on_side(TEST), test_scalers[name].apply(name)).otherwise(
                    scaled[name]
                )
                for name in scaled
            }
        numeric_entries = explode_rows(
            {"feature": name, "value": value} for name, value in scaled.items()
        )
        categories = self.snapshots.select(
            *SNAPSHOT_COLUMNS, category_levels(self._chosen(CATEGORICAL_FEATURES))
        )
        one_hot_cols = alias_columns(
            {"feature": F.concat_ws("_", "category", "level"), "value": 1.0}
        )
        one_hot = small_lookup_join(categories, levels, ["category", "level"]).select(
            *SNAPSHOT_COLUMNS, *one_hot_cols
        )
        return union_all(
            [self.snapshots.select(*SNAPSHOT_COLUMNS, numeric_entries), one_hot]
        )

    def scaling_shifts(self) -> DataFrame:
        """Report train and test statistics per scaled feature, and the shift from scaling the test set separately."""
        train_scalers, test_scalers = parallel_map(
            self._rows.sparkSession, self._scales, SIDES
        )
        values = self._values_to_scale()

        def summarize(name: str) -> Column:
            by_side = {side: F.when(on_side(side), F.col(name)) for side in SIDES}
            shift = F.when(
                by_side[TEST].isNotNull(),
                F.abs(test_scalers[name].apply(name) - train_scalers[name].apply(name)),
            )
            stats = {"feature": name} | {
                f"n_{side}": F.count(by_side[side]) for side in SIDES
            }
            for side in SIDES:
                stats |= {
                    f"{side}_mean": F.avg(by_side[side]),
                    f"{side}_std": deviation(by_side[side]),
                }
            return F.struct(
                *alias_columns(
                    stats | {"mean_shift": F.avg(shift), "max_shift": F.max(shift)}
                )
            )

        return values.agg(
            F.array(*map(summarize, values.drop("side").columns)).alias("all")
        ).select(F.inline("all"))

    def _chosen(self, candidates: Sequence[str]) -> list[str]:
        return [name for name in candidates if name in self._features]

    def _values_to_scale(self) -> DataFrame:
        numbered = self._rows.withColumn(
            "snapshot_no", F.sequence(F.lit(1), F.array_size("ref_date"))
        )
        exploded = _explode_snapshots(numbered).fillna({"snapshot_no": 1})
        is_first_row = (F.col("part_no") == 1) & (F.col("snapshot_no") == 1)
        has_snapshot = F.isnotnull("ref_date")
        masked_cols = {
            name: F.when(is_first_row, F.col(name))
            for name in self._chosen(SPELL_NUMERIC_FEATURES)
        }
        masked_cols |= {
            name: F.when(has_snapshot, F.col(name))
            for name in self._chosen([*SYSTEM, PRIOR_SPELLS])
        }
        return exploded.select("side", *alias_columns(masked_cols))

    def _scales(self, side: str) -> dict[str, ScalerStats]:
        values = self._values_to_scale().filter(on_side(side)).drop("side")
        return fit_scalers(values, values.columns) | dict.fromkeys(
            self._chosen(DYNAMIC_FEATURES), IDENTITY_SCALER
        )

    def _levels(self) -> DataFrame:
        spells = self._spells.filter(F.col("part_no") == 1)
        return fit_levels(
            spells,
            self._chosen(CATEGORICAL_FEATURES),
            on_side(TRAIN),
            self._settings.shared_levels_only,
        )


def build_feature_panel(
    register: Register,
    split: LabelledSplit,
    feature_sets: Sequence[str] = FULL_SETS,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> FeaturePanel:
    """Build one split's panel for the given feature sets. For multiple splits, share one ``FeatureInputs`` instead."""
    return FeaturePanel(
        FeatureInputs(
            register, [split], resolve_feature_sets(feature_sets), settings
        ).stored(),
        split,
    )


def feature_matrix(
    register: Register,
    split: LabelledSplit,
    feature_sets: Sequence[str] = FULL_SETS,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> FeatureMatrix:
    """Build one split's matrix for the given feature sets."""
    return build_feature_panel(register, split, feature_sets, settings).matrix()
