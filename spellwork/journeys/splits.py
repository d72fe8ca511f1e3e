"""Time-based train/test split strategies for spells."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import built_once, explode_rows
from spellwork.functions.dates import TimeLike, start_of_day, in_time_range
from spellwork.journeys.activity import exit_measures, has_exit, join_spell_activity
from spellwork.journeys.cleaning import DEFAULT_RULES, SPELL_COLUMNS, CleaningRules
from spellwork.journeys.events import DAY
from spellwork.journeys.labels import (
    LTU_MONTHS,
    exited_before,
    label_as_of,
    is_within_months_of_start,
)
from spellwork.journeys.register import Register
from spellwork.journeys.snapshots import (
    monthly_snapshot_count,
    monthly_snapshots,
    point_snapshot,
)
from spellwork.operators.counting import sum_where
from spellwork.operators.filters import filter_time_range
from spellwork.operators.joins import lookup_join
from spellwork.runtime import materialize

TRAIN, TEST = SIDES = ("train", "test")


@built_once
def on_side(side: str) -> Column:
    return F.col("side") == side


@dataclass(frozen=True)
class Split(ABC):
    """Base class for train/test splits of spells that start in the ``lookback`` window before an action date."""

    action_date: date
    lookback: timedelta

    @property
    def first_start(self) -> datetime:
        return start_of_day(self.action_date) - self.lookback

    @abstractmethod
    def side(self, exit_observed: Column) -> Column:
        """Assign a spell to train, test or neither (null), given whether its visible events include an exit."""

    @abstractmethod
    def sees(self, day: TimeLike) -> Column:
        """Return whether a spell's event on ``day`` is visible in this split."""

    def in_period(self, spells: DataFrame) -> DataFrame:
        """Filter to spells that start in the lookback window."""
        return filter_time_range(
            spells, "app_start_date", self.first_start, self.action_date
        )

    def spells(self, register: Register, sides: Sequence[str] = SIDES) -> DataFrame:
        """Return the spells in ``sides``, with ``side``, ``exit_date`` and the visible event count ``n_events``.

        ``future_events`` counts the visible events dated on or after the action date.
        """
        recent = register.since(self.first_start)
        is_visible = self.sees(DAY)
        return (
            join_spell_activity(
                self.in_period(recent.spells()).select(*SPELL_COLUMNS),
                recent.activity(),
            )
            .groupBy(*SPELL_COLUMNS)
            .agg(
                self.side(F.bool_or(is_visible & has_exit())).alias("side"),
                exit_measures()["exit_date"].alias("exit_date"),
                sum_where("n_events", is_visible).alias("n_events"),
                sum_where(
                    "n_events", is_visible & in_time_range(DAY, start=self.action_date)
                ).alias("future_events"),
            )
            .filter(F.col("side").isin(*sides))
        )

    def events(self, register: Register, sides: Sequence[str] = SIDES) -> DataFrame:
        """Return the visible clean events for the spells in ``sides``, each tagged with its spell's ``side``."""
        events = materialize(
            register.since(self.first_start).clean_events().filter(self.sees(DAY))
        )
        return lookup_join(
            events,
            self.spells(register, sides).select("application_id", "side"),
            ["application_id"],
        )

    def _side_by_start(self, boundary: datetime) -> Column:
        train_case = F.when(
            in_time_range("app_start_date", self.first_start, boundary), TRAIN
        )
        return train_case.when(
            in_time_range("app_start_date", boundary, self.action_date), TEST
        )


@dataclass(frozen=True)
class LabelledSplit(Split):
    """A split that supports backtesting by also defining the labels and snapshots for each side."""

    test_window: timedelta = timedelta(days=365)
    ltu_months: float = LTU_MONTHS
    at_risk_only = False

    @abstractmethod
    def test_labels_as_of(self, rules: CleaningRules) -> date:
        """Return the cutoff date for exits used in test labels. Training labels are as of the action date."""

    @abstractmethod
    def snapshots(self, labelled: DataFrame) -> DataFrame:
        """Expand the output of ``labelled_spells`` into model matrix rows, each with a ``ref_date``."""

    @built_once
    def label(self, rules: CleaningRules) -> Column:
        """Return the label expression for a spell. Requires the ``side`` and ``exit_date`` columns."""
        as_of = F.when(on_side(TRAIN), self.action_date).otherwise(
            self.test_labels_as_of(rules)
        )
        return label_as_of(as_of, self.ltu_months)

    def labelled(self, spells: DataFrame, rules: CleaningRules) -> DataFrame:
        """Filter to spells that start in the lookback window and add ``side`` and ``ltu``. Requires ``exit_date``."""
        with_side = self.in_period(spells).withColumn(
            "side", self.side(exited_before(self.action_date))
        )
        return with_side.withColumn("ltu", self.label(rules))

    def labelled_spells(self, register: Register) -> DataFrame:
        """Return the split's spells with their registration details, exit dates, ``side`` and ``ltu``."""
        return self.labelled(
            register.since(self.first_start).spells_with_exits(), register.rules
        )


@dataclass(frozen=True)
class ActionDateSplit(LabelledSplit):
    """Simulate the centre's split on the action date: test on open spells within the label horizon, train on the rest.

    Training spells get monthly snapshots. Snapshots on the exit date or past the label horizon leak the
    label; set ``at_risk_only`` to exclude them.
    """

    at_risk_only: bool = False

    def test_labels_as_of(self, rules: CleaningRules = DEFAULT_RULES) -> date:
        return self.action_date + self.test_window

    def side(self, exit_observed: Column) -> Column:
        return _assign_split_side(
            self.first_start, self.action_date, self.ltu_months, exit_observed
        )

    def sees(self, day: TimeLike) -> Column:
        return in_time_range(day, end=self.action_date)

    def snapshots(self, labelled: DataFrame) -> DataFrame:
        # Test spells are open on the action date, so their latest snapshot falls on that date.
        snapshots = monthly_snapshots(
            labelled, self.action_date, latest_only=on_side(TEST)
        )
        if not self.at_risk_only:
            return snapshots
        at_risk = is_within_months_of_start("ref_date", self.ltu_months) & ~F.col(
            "ref_date"
        ).eqNullSafe(F.col("exit_date"))
        return snapshots.filter(on_side(TEST) | at_risk)


def _assign_split_side(
    first_start: TimeLike, action_date: TimeLike, months: float | Column, exited: Column
) -> Column:
    side = F.when(
        ~exited & is_within_months_of_start(action_date, months), TEST
    ).otherwise(TRAIN)
    return F.when(in_time_range("app_start_date", first_start, action_date), side)


@dataclass(frozen=True)
class StartDateSplit(LabelledSplit):
    """A split for models that predict on the registration date: spells starting in the test window are the test set.

    Test labels are computed as of ``known_on``, which defaults to the register's end of record. The current date
    is never used, so labels are reproducible across runs.
    """

    known_on: date | None = None

    def test_labels_as_of(self, rules: CleaningRules) -> date:
        return self.known_on or rules.end_of_record

    def side(self, exit_observed: Column) -> Column:
        return self._side_by_start(start_of_day(self.action_date) - self.test_window)

    def sees(self, day: TimeLike) -> Column:
        return F.lit(True)

    def snapshots(self, labelled: DataFrame) -> DataFrame:
        return point_snapshot(labelled, self.action_date)


@dataclass(frozen=True)
class ActivePeriodSplit(Split):
    """Split the lookback window into two equal periods, each holding the spells that start but do not exit in it."""

    @property
    def _boundary(self) -> datetime:
        return start_of_day(self.action_date) - self.lookback / 2

    def side(self, exit_observed: Column) -> Column:
        return F.when(~exit_observed, self._side_by_start(self._boundary))

    def sees(self, day: TimeLike) -> Column:
        train_case = F.when(
            in_time_range("app_start_date", end=self._boundary),
            in_time_range(day, self.first_start, self._boundary),
        )
        return train_case.otherwise(
            in_time_range(day, self._boundary, self.action_date)
        )


def split_summary(spells: DataFrame, splits: Sequence[ActionDateSplit]) -> DataFrame:
    """Compute the row count and label rate of each split's train and test matrices in one pass over the spells.

    Snapshots are not generated; each training spell is weighted by its monthly snapshot count instead.
    """
    if any(split.at_risk_only for split in splits):
        raise ValueError(
            "The summary counts all monthly snapshots, so it can't describe an at-risk-only split."
        )
    split_params = explode_rows(
        {
            "split_no": split_no,
            "action_date": split.action_date,
            "train_days": split.lookback.days,
            "first_start": split.first_start.isoformat(),
            "test_labels_as_of": split.test_labels_as_of(),
            "months": float(split.ltu_months),
        }
        for split_no, split in enumerate(splits)
    )
    action_date = F.col("action_date")
    months = F.col("months")
    weight = F.when(on_side(TRAIN), monthly_snapshot_count(action_date)).otherwise(1)
    ltu = label_as_of(
        F.when(on_side(TRAIN), action_date).otherwise(F.col("test_labels_as_of")),
        months,
    )
    aggregations = []
    for side in SIDES:
        total = sum_where("weight", on_side(side))
        ltu_total = sum_where("weight", on_side(side) & F.col("ltu"))
        aggregations += [
            total.alias(f"{side}_total"),
            F.try_divide(ltu_total, total).alias(f"{side}_proportion_ltu"),
        ]
    # A placeholder row keeps empty splits in the output. Its start date is null, so it is in neither train nor test.
    placeholder = spells.sparkSession.range(1, numPartitions=1)
    return (
        spells.select("app_start_date", "exit_date")
        .unionByName(placeholder, allowMissingColumns=True)
        .select("app_start_date", "exit_date", split_params)
        .withColumn(
            "side",
            _assign_split_side(
                "first_start", action_date, months, exited_before(action_date)
            ),
        )
        .withColumns({"weight": weight, "ltu": ltu})
        .groupBy("split_no", "action_date", "train_days")
        .agg(*aggregations)
        .drop("split_no")
    )
