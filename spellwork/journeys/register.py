"""Entry point for the register tables and the derived views shared by all analyses."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellwork.journeys.activity import daily_activity, first_exit_dates
from spellwork.journeys.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_events,
    clean_spells,
)
from spellwork.journeys.events import (
    DAY,
    EVENT_YEAR,
    LOG_COLUMNS,
    assign_spell_ids,
    build_event_log,
    days_since_start,
    is_exit,
    is_type,
    union_event_tables,
)
from spellwork.sources.tables import ParquetTables, Tables
from spellwork.vocabulary import APPLICATION, EVENT_TYPES, EXIT_TYPES


@dataclass(frozen=True)
class Register:
    """Views over the register tables for a given set of cleaning rules.

    Views that accept ``event_types`` read only those tables. Views that assign events to spells always read the
    registrations too, and ``where`` filters only the other events. If a stored ``log`` is provided, these views
    read events and spell IDs from it, and registrations are the only source table read.
    """

    tables: Tables
    rules: CleaningRules = DEFAULT_RULES
    log: DataFrame | None = field(default=None, repr=False, compare=False)
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES
    ) -> Self:
        """Create a register from the Parquet tables in ``folder``."""
        return cls(ParquetTables(spark, folder), rules)

    def with_log(self, log: DataFrame) -> Self:
        """Return a copy that reads events from a log previously built from this register."""
        return replace(self, log=log)

    def since(self, start_date: date) -> Self:
        """Return a copy limited to spells starting on or after ``start_date``, so older rows are never read."""
        first_day = max(
            self.rules.first_day,
            date(start_date.year, start_date.month, start_date.day),
        )
        return replace(self, rules=replace(self.rules, first_day=first_day))

    def table(self, name: str) -> DataFrame:
        """Return a table, memoized on first access so its files are listed once and all views share a snapshot."""
        if name not in self._opened:
            self._opened[name] = self.tables.scan(name)
        return self._opened[name]

    def applications(self) -> DataFrame:
        return self.table(APPLICATION)

    def events(self, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
        """Return all rows of the given tables as raw events, without cleaning or spell assignment."""
        return union_event_tables(self._tables(event_types))

    def event_log(self, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
        """Return events with their spell IDs, before any cleaning."""
        if self.log is not None:
            return self.log.filter(
                F.col("movement_type").isin(APPLICATION, *event_types)
            ).select(*LOG_COLUMNS)
        return build_event_log(self._tables([APPLICATION, *event_types]))

    def spells(self) -> DataFrame:
        """Return the valid spells with all of their registration columns."""
        return clean_spells(self.applications(), self.rules)

    def clean_events(
        self, event_types: Sequence[str] = EVENT_TYPES, where: Column | None = None
    ) -> DataFrame:
        """Return the in-range events of valid spells, with ``app_start_date`` and ``days_since_start``."""
        if self.log is not None:
            return clean_events(
                self._dated_events(event_types, where).select(*LOG_COLUMNS),
                self.spells(),
                self.rules,
            )
        is_spell_start = is_type(APPLICATION) & self.rules.is_spell(
            "date_text", "movement_subtype"
        )
        start = F.when(is_spell_start, F.col("date_text").try_cast("timestamp_ntz"))
        events = (
            self._dated_events(event_types, where)
            .withColumn("app_start_date", start)
            .drop("date_text", "anomes")
        )
        return (
            assign_spell_ids(events, app_start_date=F.col("app_start_date"))
            .filter(F.col("app_start_date").isNotNull() & self.rules.covers_event())
            .select(
                *LOG_COLUMNS,
                "app_start_date",
                days_since_start().alias("days_since_start")
            )
        )

    def exits(self) -> DataFrame:
        """Return the cleaned cancellation and placement events."""
        return self.clean_events(EXIT_TYPES, where=is_exit()).filter(is_exit())

    def activity(
        self,
        event_types: Sequence[str] = EVENT_TYPES,
        where: Column | None = None,
        **measures: Column
    ) -> DataFrame:
        """Return ``daily_activity`` within the rules' date range, including spells excluded by cleaning."""
        return daily_activity(
            self._dated_events(event_types, where), **measures
        ).filter(self.rules.covers_event())

    def spells_with_exits(self) -> DataFrame:
        """Return the valid spells with their first cancellation, placement and exit dates."""
        return first_exit_dates(
            self.spells(), self.activity(EXIT_TYPES, where=is_exit())
        )

    def _tables(self, event_types: Sequence[str]) -> dict[str, DataFrame]:
        return {event_type: self.table(event_type) for event_type in event_types}

    def _dated_events(
        self, event_types: Sequence[str], where: Column | None
    ) -> DataFrame:
        if self.log is None:
            events = self.events([APPLICATION, *event_types]).filter(
                self.rules.may_cover_event("date_text")
            )
        else:
            events = self.log.filter(
                F.col("movement_type").isin(APPLICATION, *event_types)
            )
            events = events.filter(
                F.col(DAY).between(self.rules.first_day, self.rules.last_event)
            )
            if EVENT_YEAR in events.columns:
                events = events.filter(
                    F.col(EVENT_YEAR).between(
                        self.rules.first_day.year, self.rules.last_event.year
                    )
                )
            events = events.select(
                *LOG_COLUMNS, F.col(DAY).cast("string").alias("date_text")
            )
        return events if where is None else events.filter(is_type(APPLICATION) | where)
