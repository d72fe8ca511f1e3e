"""Events aggregated to one row per person and day.

Most spell queries need only daily counts by event type. The aggregation bounds each person's
row count by the number of calendar days, regardless of how many events they have.
Windows partitioned by person or spell therefore need no skew handling.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellwork.functions.columns import built_once, alias_columns
from spellwork.journeys.events import DAY, is_placement, is_type
from spellwork.operators.skew import route_by_key_size, estimate_num_tasks
from spellwork.vocabulary import APPLICATION, EVENT_TYPES, NO_SPELL

TYPE_COUNTS = tuple(f"n_{event_type}" for event_type in EVENT_TYPES)

# Default counts for a spell superseded on its first day, whose only event is its registration.
_REGISTRATION_ONLY_COUNTS = {
    **dict.fromkeys(TYPE_COUNTS, 0),
    "n_placement": 0,
    "n_application": 1,
    "n_events": 1,
}
_ESTIMATED_DAYS_PER_SPELL = 10


def daily_activity(events: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate per person and day: open spell, ``n_<type>``, ``n_placement``, ``n_events`` and any ``aggregates``.

    With multiple registrations on one day, the last is assigned the day's events and is the one counted here.
    The others are counted in ``n_superseded``; ``join_spell_activity`` and ``event_type_counts`` restore their rows.
    Events from a stored log already have an ``application_id``, so the window is skipped.
    """
    has_spell_id = "application_id" in events.columns
    spell_id = (
        F.col("application_id")
        if has_spell_id
        else F.when(is_type(APPLICATION), F.col("movement_index"))
    )

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return df.groupBy("ute_id", DAY).agg(
            F.max(spell_id).alias("application_id"),
            *_daily_counts(),
            *alias_columns(aggregates),
        )

    if (num_partitions := estimate_num_tasks(events)) > 1:
        # Most days have one event, so map-side aggregation would keep a task's whole input in memory.
        # It is only worthwhile for hot keys (people with very many events).
        activity = route_by_key_size(
            events,
            ["ute_id"],
            ordinary=lambda df: aggregate_daily(
                df.repartition(num_partitions, "ute_id")
            ),
            hot=lambda df: aggregate_daily(df).repartition(num_partitions, "ute_id"),
        )
    else:
        activity = aggregate_daily(events)
    return (
        activity
        if has_spell_id
        else activity.withColumn("application_id", _open_spell())
    )


@built_once
def _daily_counts() -> tuple[Column, ...]:
    is_registration = is_type(APPLICATION)
    num_superseded = F.greatest(F.count_if(is_registration) - 1, F.lit(0))
    counts = {
        f"n_{event_type}": F.count_if(is_type(event_type)) for event_type in EVENT_TYPES
    }
    counts["n_application"] -= num_superseded
    return (
        *alias_columns(counts),
        F.count_if(is_placement()).alias("n_placement"),
        (F.count("*") - num_superseded).alias("n_events"),
        num_superseded.alias("n_superseded"),
    )


@built_once
def _open_spell() -> Column:
    running_window = (
        Window.partitionBy("ute_id")
        .orderBy(DAY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.coalesce(
        F.last("application_id", ignorenulls=True).over(running_window), F.lit(NO_SPELL)
    )


@built_once
def has_exit() -> Column:
    """Check whether a daily activity row includes a cancellation or a placement."""
    return F.col("n_cancellation") + F.col("n_placement") > 0


def filter_spell_activity(activity: DataFrame) -> DataFrame:
    """Keep rows that belong to a spell. The rest share the ``NO_SPELL`` sentinel, which must not be used as a key."""
    return activity.filter(F.col("application_id") != NO_SPELL)


def aggregate_by_spell(
    activity: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate daily activity to one row per spell. Grouping by person as well avoids another shuffle."""
    return (
        filter_spell_activity(activity)
        .groupBy("ute_id", "application_id")
        .agg(*alias_columns(aggregates))
        .drop("ute_id")
    )


def join_spell_activity(spells: DataFrame, activity: DataFrame) -> DataFrame:
    """Join spells to their daily activity. Every spell gets at least a row for its registration day."""
    spell_activity = filter_spell_activity(activity).drop("ute_id")
    if (num_partitions := estimate_num_tasks(spells, _ESTIMATED_DAYS_PER_SPELL)) > 1:
        spells, spell_activity = (
            df.repartition(num_partitions, "application_id")
            for df in (spells, spell_activity)
        )
    joined = spells.join(spell_activity, "application_id", "left").fillna(
        _REGISTRATION_ONLY_COUNTS
    )
    return joined.withColumn(DAY, F.coalesce(DAY, F.col("app_start_date").cast("date")))


def event_type_counts(
    spells: DataFrame, activity: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add per-type and total event counts to each spell, plus any ``aggregates`` over its daily activity."""
    totals = aggregate_by_spell(
        activity,
        {**{name: F.sum(name) for name in _REGISTRATION_ONLY_COUNTS}, **aggregates},
    )
    return spells.join(totals, "application_id", "left").fillna(
        _REGISTRATION_ONLY_COUNTS
    )


@built_once
def exit_measures() -> Mapping[str, Column]:
    """Return aggregates for a spell's first cancellation date, first placement date and the earlier of the two."""
    cancelled_on = F.min(F.when(F.col("n_cancellation") > 0, F.col(DAY)))
    placed_on = F.min(F.when(F.col("n_placement") > 0, F.col(DAY)))
    return {
        "cancellation_date": cancelled_on,
        "placement_date": placed_on,
        "exit_date": F.least(cancelled_on, placed_on),
    }


def first_exit_dates(spells: DataFrame, activity: DataFrame) -> DataFrame:
    """Add ``cancellation_date``, ``placement_date`` and ``exit_date`` to each spell; null where there is none."""
    return spells.join(
        aggregate_by_spell(activity.filter(has_exit()), exit_measures()),
        "application_id",
        "left",
    )
