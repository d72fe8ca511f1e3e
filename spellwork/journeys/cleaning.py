"""Cleaning rules that select valid unemployment spells and their events."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import built_once, null_as_false
from spellwork.functions.dates import parse_timestamp
from spellwork.journeys.events import DAY, enrich_events
from spellwork.vocabulary import EMPLOYED_CATEGORIES

SPELL_COLUMNS = ("application_id", "ute_id", "app_start_date")


@dataclass(frozen=True)
class CleaningRules:
    """The register's valid date range (all bounds inclusive) and the categories treated as employed.

    Valid date strings sort chronologically, so bounds are checked on the raw strings to allow predicate pushdown.
    """

    first_day: date = date(1980, 1, 1)
    last_start: date = date(2016, 12, 30)
    last_event: date = date(2017, 6, 1)
    employed_categories: tuple[str, ...] = EMPLOYED_CATEGORIES

    def __post_init__(self) -> None:
        if self.last_event < self.last_start:
            raise ValueError(
                "Events must be kept at least as long as registrations are."
            )

    @property
    def end_of_record(self) -> date:
        """The day after ``last_event``, the earliest as-of date that includes all of the register's data."""
        return self.last_event + timedelta(days=1)

    def covers_start(self, start_col: str) -> Column:
        """Check that a start string parses and falls between ``first_day`` and 00:00:00 on ``last_start``."""
        in_range = F.col(start_col).between(
            self.first_day.isoformat(), f"{self.last_start.isoformat()} 00:00:00"
        )
        return in_range & parse_timestamp(start_col).isNotNull()

    @built_once
    def may_cover_event(self, date_col: str) -> Column:
        """Return a pre-filter on the unparsed date string that never rejects an in-range event."""
        return (F.col(date_col) >= self.first_day.isoformat()) & (
            F.col(date_col) < self.end_of_record.isoformat()
        )

    @built_once
    def covers_event(self) -> Column:
        """Check that the event date falls between ``first_day`` and ``last_event``."""
        return null_as_false(F.col(DAY).between(self.first_day, self.last_event))

    def is_employed(self, category_col: str) -> Column:
        return null_as_false(F.col(category_col).isin(*self.employed_categories))

    @built_once
    def is_spell(self, start_col: str, category_col: str) -> Column:
        """Check that a registration has an in-range start date and is not in an employed category."""
        return ~self.is_employed(category_col) & self.covers_start(start_col)


DEFAULT_RULES = CleaningRules()


def clean_spells(
    applications: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Filter registrations to valid spells and add ``application_id`` and the ``app_start_date`` timestamp."""
    return applications.filter(
        rules.is_spell("candidatura_data", "dcategoria")
    ).withColumns(
        {
            "application_id": F.col("table_index"),
            "app_start_date": F.col("candidatura_data").try_cast("timestamp_ntz"),
        }
    )


def clean_events(
    log: DataFrame, spells: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Filter a stored log to in-range events of ``spells`` and add ``app_start_date`` and ``days_since_start``.

    Events of an excluded registration are dropped, never reassigned to an earlier spell.
    """
    return enrich_events(
        log.filter(rules.covers_event()), spells.select(*SPELL_COLUMNS)
    )
