"""Settings and inputs shared across queries."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.functions.dates import as_timestamp_ntz
from spellwork.journeys.labels import add_ltu_labels, spell_length
from spellwork.journeys.register import Register
from spellwork.journeys.splits import ActionDateSplit, ActivePeriodSplit, StartDateSplit
from spellwork.vocabulary import UNEMPLOYED_PREFIX

ACTION_SPLIT = ActionDateSplit(date(2016, 1, 30), lookback=timedelta(days=730))
REGISTRATION_SPLIT = StartDateSplit(date(2015, 1, 30), lookback=timedelta(days=730))
HALF_YEAR_SPLIT = ActivePeriodSplit(date(2015, 5, 1), lookback=timedelta(days=365))

# The latest spell start date with more than a year of follow-up data.
LAST_FOLLOWED_START = date(2016, 4, 30)

# Registration columns used to segment registrants in reports.
REGISTRANT_ATTRIBUTES = (
    "sexo",
    "ute_estado_civil",
    "dhabilitacao_escolar",
    "dcategoria",
    "sub_rsi",
    "ute_idade",
)

# Sizes of the short and long case review lists, and the attributes used to audit their errors.
CASE_LIST_LENGTHS = (100, 2000)
AUDITED_ATTRIBUTES = ("months_in_system", "sexo")

LTU_RATE_COLUMNS = ("spells", "ltu_spells", "ltu_rate")


def started_by(cutoff_date: date) -> Column:
    """Check whether the spell started at or before 00:00 on ``cutoff_date``."""
    return F.col("app_start_date") <= as_timestamp_ntz(cutoff_date)


def spells_with_duration(register: Register) -> DataFrame:
    """Return all cleaned spells with their exits and durations, censored at the last recorded date."""
    return spell_length(register.spells_with_exits(), register.rules.last_event)


def spells_with_full_follow_up(spells_with_exits: DataFrame) -> DataFrame:
    """Return spells with more than a year of follow-up, adding ``ltu`` and a 12-month flag for each exit type."""
    criteria = {
        "cancelled_before_12mo": "cancellation_date",
        "placed_before_12mo": "placement_date",
    }
    return add_ltu_labels(
        spells_with_exits.filter(started_by(LAST_FOLLOWED_START)), criteria
    )


def unemployed_applications(register: Register) -> DataFrame:
    """Return the registrations in an unemployed category, regardless of date."""
    return register.applications().filter(
        F.col("dcategoria").startswith(UNEMPLOYED_PREFIX)
    )
