"""Queries for event timelines and for how people enter, move through and leave the register."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellwork.journeys import people, timelines
from spellwork.journeys.events import DAY, EVENT_ORDER, is_type, spells_with_event
from spellwork.journeys.register import Register
from spellwork.runtime import materialize
from spellwork.vocabulary import (
    APPLICATION,
    CANCELLATION,
    EVENT_TYPES,
    INTERVENTION,
    MODULAR_TRAINING_KEYWORD,
)


def person_timelines(
    spark: SparkSession,
    data_dir: str,
    persons: Sequence[int] | None = None,
    spells: Sequence[int] | None = None,
) -> DataFrame:
    """Number and sessionize each person's events, optionally filtered to the given persons or spells."""
    events = Register.in_folder(spark, data_dir).events().select("ute_id", *EVENT_ORDER)
    timeline = timelines.entity_timeline(events, persons, spells)
    return timeline.select(
        "movement_type",
        "movement_index",
        "ute_id",
        DAY,
        "event_no",
        "session_no",
        "headless",
    )


def modular_training_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean events of spells that include modular training, to analyse what precedes and follows it."""
    events = materialize(Register.in_folder(spark, data_dir).clean_events())
    return spells_with_event(
        events,
        is_type(INTERVENTION)
        & F.col("movement_subtype").contains(MODULAR_TRAINING_KEYWORD),
    )


def next_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each clean event, return the type of the person's next later event and the days until their next event."""
    events = materialize(
        Register.in_folder(spark, data_dir)
        .clean_events()
        .select("ute_id", *EVENT_ORDER)
    )
    gaps = timelines.next_event_gaps(events)
    return gaps.select(
        "movement_type", "movement_index", "next_movement_type", "days_until_next_event"
    )


def journey_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's first and last contact with the centre and the span in months."""
    return timelines.journey_endpoints(Register.in_folder(spark, data_dir).activity())


def applicant_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per applicant with their first record and flags for the register tables they appear in."""
    register = Register.in_folder(spark, data_dir)
    other_event_types = [
        event_type for event_type in EVENT_TYPES if event_type != APPLICATION
    ]
    applicants = people.first_registrations(
        register.applications(), ["sexo", "ute_idade"]
    )
    applicants = applicants.select(
        "ute_id", "applications", "first_application_id", "sexo", "ute_idade"
    )
    return people.add_event_type_flags(
        applicants, register.events(other_event_types), other_event_types
    )


def new_entrant_cohort(
    spark: SparkSession, data_dir: str, cutoff_period: int = 201012
) -> DataFrame:
    """Report how people first seen after a reporting month (December 2010 by default) enter the register."""
    return people.new_entrant_cohort(
        Register.in_folder(spark, data_dir).events(), cutoff_period
    )


def cancellation_reasons_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile cancellation reasons by age, including people with no cancellation or no application."""
    register = Register.in_folder(spark, data_dir)
    ages = people.first_registrations(
        register.applications(), ["ute_idade"]
    ).withColumnRenamed("ute_idade", "age")
    return people.exit_reason_profile(register.events([CANCELLATION]), ages, "age")
