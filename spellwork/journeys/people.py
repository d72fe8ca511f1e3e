"""Person-level analyses across all of a person's spells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import alias_columns
from spellwork.journeys.events import DAY, is_type
from spellwork.operators.counting import share_within_group, sum_where
from spellwork.operators.ordered import pick_per_key


def first_registrations(
    applications: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return each applicant's ``first_application_id`` (lowest ID), its attributes and their ``applications`` count."""
    records = applications.select(
        "ute_id", F.col("table_index").alias("first_application_id"), *attributes
    )
    return pick_per_key(
        records, ["ute_id"], ["first_application_id"], count_as="applications"
    )


def add_event_type_flags(
    people: DataFrame, events: DataFrame, event_types: Sequence[str]
) -> DataFrame:
    """Add a ``has_<type>`` flag to ``people`` for each event type."""
    flags = {
        f"has_{event_type}": F.bool_or(is_type(event_type))
        for event_type in event_types
    }
    return people.join(
        events.groupBy("ute_id").agg(*alias_columns(flags)), "ute_id", "left"
    ).fillna(False, list(flags))


def new_entrant_cohort(events: DataFrame, cutoff_period: int) -> DataFrame:
    """Count people first reported after ``cutoff_period`` (yyyyMM) by ``first_type``, their first event's type."""
    entrants = (
        events.groupBy("ute_id")
        .agg(
            F.min("anomes").alias("first_period"),
            F.min(F.struct(DAY, "movement_type")).alias("first_event"),
        )
        .filter(F.col("first_period") > cutoff_period)
        .select(F.col("first_event.movement_type").alias("first_type"))
    )
    return share_within_group(
        entrants, [], "first_type", count="people", share="cohort_share"
    )


def exit_reason_profile(
    cancellations: DataFrame, people: DataFrame, attribute: str
) -> DataFrame:
    """Count cancellations and people by ``reason`` and the given person attribute.

    People with no cancellations have a null reason, and those missing from ``people`` have a null attribute.
    """
    # Pre-aggregate to one row per person and reason to avoid a skewed join.
    reason_counts = cancellations.groupBy(
        "ute_id", F.col("movement_subtype").alias("reason")
    ).count()
    return (
        reason_counts.join(people.select("ute_id", attribute), "ute_id", "full")
        .groupBy("reason", attribute)
        .agg(sum_where("count").alias("cancellations"), F.count("*").alias("people"))
    )
