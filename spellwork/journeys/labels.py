"""Spell durations and long-term unemployment (``ltu``) labels.

All functions expect spells with ``app_start_date`` and exit date columns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import all_of, as_column, null_as_false
from spellwork.functions.dates import (
    SECONDS_PER_MONTH,
    TimeLike,
    as_timestamp_ntz,
    average_months,
    seconds_between,
)

LTU_MONTHS = 12


def is_within_months_of_start(
    timestamp: TimeLike, months: float | Column = LTU_MONTHS
) -> Column:
    """Check whether ``timestamp`` is less than ``months`` average months after the spell's start; false if null."""
    return null_as_false(
        seconds_between("app_start_date", timestamp) < months * SECONDS_PER_MONTH
    )


def exited_before(as_of: TimeLike) -> Column:
    """Check whether the spell has an exit strictly before ``as_of``."""
    return null_as_false(as_timestamp_ntz("exit_date") < as_timestamp_ntz(as_of))


def label_as_of(as_of: TimeLike, months: float | Column = LTU_MONTHS) -> Column:
    """Label a spell long-term, even a recent open one, unless it exited before ``as_of`` and within ``months``."""
    return ~(exited_before(as_of) & is_within_months_of_start("exit_date", months))


def label_matured(as_of: TimeLike, months: float = LTU_MONTHS) -> Column:
    """Like ``label_as_of``, but a spell that started less than ``months`` before ``as_of`` is not long-term."""
    return ~is_within_months_of_start(as_of, months) & ~is_within_months_of_start(
        "exit_date", months
    )


def add_ltu_labels(
    spells: DataFrame, criteria: Mapping[str, str], months: float = LTU_MONTHS
) -> DataFrame:
    """Add an early-exit flag per ``criteria`` entry (flag name to date column), and ``ltu``, true if none is set."""
    flags = {
        name: is_within_months_of_start(date_col, months)
        for name, date_col in criteria.items()
    }
    return spells.withColumns(
        {**flags, "ltu": all_of(~flag for flag in flags.values())}
    )


def last_active_date(as_of: TimeLike) -> Column:
    """Return the spell's exit date, or ``as_of`` if the spell was still open on that date."""
    return F.least("exit_date", as_column(as_of))


def spell_length(spells: DataFrame, as_of: TimeLike) -> DataFrame:
    """Add ``last_active_date`` and the ``length_months`` up to it, which is slightly negative for a same-day exit."""
    end_date = last_active_date(as_of)
    return spells.withColumns(
        {
            "last_active_date": end_date,
            "length_months": average_months("app_start_date", end_date),
        }
    )
