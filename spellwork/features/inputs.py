"""Compute raw feature values for the snapshots of any number of splits from a single read of the register."""

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellwork.features.dynamic import (
    EVENT_COUNTS,
    add_cumulative_event_counts,
    months_so_far,
)
from spellwork.features.history import (
    HISTORY_LIMIT,
    monthly_intake,
    prior_spells_in_window,
    add_monthly_intake,
)
from spellwork.features.sets import (
    DYNAMIC_FEATURES,
    PREVIOUS_LOAD,
    PRIOR_SPELLS,
    SPELL_AGE,
    SYSTEM,
    SYSTEM_LOAD,
)
from spellwork.features.static import static_features
from spellwork.journeys.activity import first_exit_dates, filter_spell_activity
from spellwork.journeys.cleaning import SPELL_COLUMNS
from spellwork.journeys.events import DAY, is_exit
from spellwork.journeys.register import Register
from spellwork.journeys.snapshots import SNAPSHOT_COLUMNS
from spellwork.journeys.splits import SIDES, LabelledSplit
from spellwork.operators.filters import filter_time_range
from spellwork.operators.frames import select_in_batches
from spellwork.runtime import materialize, run_concurrently
from spellwork.vocabulary import EXIT_TYPES


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for feature computation and encoding.

    ``history_limit`` is the lookback window for prior spells. The system feature is the monthly intake ``lag_months``
    before the snapshot's month. ``fit_on`` is ``train``, or ``each`` to scale the train and test sets by their own
    statistics. With ``shared_levels_only``, a level is one-hot encoded only if it occurs in both sets.
    """

    history_limit: timedelta = HISTORY_LIMIT
    lag_months: int = 0
    fit_on: str = "train"
    shared_levels_only: bool = True

    def __post_init__(self) -> None:
        if self.fit_on not in ("train", "each"):
            raise ValueError(
                f"Scales are fitted on 'train' or on 'each' side, but got {self.fit_on!r}."
            )
        if self.lag_months < 0:
            raise ValueError(
                "The intake of a later month is not known, so the lag can't be negative."
            )

    @property
    def scales_each_side(self) -> bool:
        return self.fit_on == "each"


DEFAULT_SETTINGS = FeatureSettings()


class FeatureInputs:
    """Shared spells, daily event aggregates and monthly intake covering the date range of all splits."""

    def __init__(
        self,
        register: Register,
        splits: Sequence[LabelledSplit],
        features: Sequence[str],
        settings: FeatureSettings = DEFAULT_SETTINGS,
    ):
        self.features = features
        self.settings = settings
        self._rules = register.rules
        start = min(split.first_start for split in splits)
        end = max(split.action_date for split in splits)
        recent = register.since(start)

        def aggregate_activity() -> DataFrame:
            if not set(EVENT_COUNTS) & set(features):
                return recent.activity(EXIT_TYPES, where=is_exit())
            return materialize(
                filter_spell_activity(
                    recent.activity(
                        where=is_exit() | (F.col("date_text") < end.isoformat())
                    )
                )
            )

        def build_spells() -> DataFrame:
            static_cols = {
                name: static_features()[name]
                for name in features
                if name in static_features()
            }
            spells_in_range = filter_time_range(
                recent.spells(), "app_start_date", start, end
            )
            spells = select_in_batches(spells_in_range, SPELL_COLUMNS, static_cols)
            if PRIOR_SPELLS not in features:
                return spells
            lookback = settings.history_limit
            history = prior_spells_in_window(
                register.since(start - lookback).spells(), lookback
            )
            return spells.join(
                history.select("application_id", PRIOR_SPELLS), "application_id"
            )

        self._activity, spells = run_concurrently(
            register.applications().sparkSession, aggregate_activity, build_spells
        )
        self._spells = first_exit_dates(spells, self._activity).drop(
            "cancellation_date", "placement_date"
        )
        first_month = start.replace(day=1) - pd.DateOffset(
            months=max(self._lags().values(), default=0)
        )
        self._intake = (
            monthly_intake(register.since(first_month).spells())
            if self._lags()
            else None
        )

    def stored(self) -> Self:
        """Return a copy with materialized inputs so that splits do not re-read the register."""
        clone = copy(self)
        jobs = [
            lambda: materialize(self._spells),
            lambda: self._intake and materialize(self._intake),
        ]
        clone._spells, clone._intake = run_concurrently(
            self._spells.sparkSession, *jobs
        )
        return clone

    def spell_features(self, split: LabelledSplit) -> DataFrame:
        """Return the time-invariant features for each spell that starts in the split's period."""
        return split.in_period(self._spells).drop("app_start_date", "exit_date")

    def snapshot_features(
        self, split: LabelledSplit, sides: Sequence[str] = SIDES
    ) -> DataFrame:
        """Return the time-varying features for each labelled snapshot in the split.

        Only events dated before the action date are counted. Spell-level features are joined later to keep
        these rows narrow.
        """
        spells = split.labelled(self._spells, self._rules).filter(
            F.col("side").isin(*sides)
        )
        snapshots = split.snapshots(spells).select(*SNAPSHOT_COLUMNS)
        if set(EVENT_COUNTS) & set(self.features):
            observed_activity = filter_time_range(
                self._activity, DAY, split.first_start.date(), split.action_date
            )
            snapshots = add_cumulative_event_counts(snapshots, observed_activity)
        for name, lag in self._lags().items():
            snapshots = add_monthly_intake(snapshots, self._intake, lag, name)
        time_varying_cols = [
            name for name in self.features if name in (*SYSTEM, *DYNAMIC_FEATURES)
        ]
        return snapshots.withColumn(SPELL_AGE, months_so_far()).select(
            *SNAPSHOT_COLUMNS, *time_varying_cols
        )

    def _lags(self) -> dict[str, int]:
        lags = {SYSTEM_LOAD: self.settings.lag_months, PREVIOUS_LOAD: 1}
        return {name: lag for name, lag in lags.items() if name in self.features}
