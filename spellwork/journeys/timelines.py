"""Per-person event timelines: sequence numbering, sessionization and next-event analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellwork.functions.columns import ColumnOrName
from spellwork.functions.dates import calendar_months
from spellwork.journeys.events import DAY, EVENT_ORDER, day_number, is_type, join_by_day
from spellwork.operators.ordered import (
    forward_fill,
    next_value,
    row_number,
    running_count,
    scan,
)
from spellwork.operators.skew import route_by_key_size
from spellwork.vocabulary import APPLICATION, EVENT_TYPES, NO_SPELL

END_EVENT_TYPE = "end"


def sessionize_events(events: DataFrame) -> DataFrame:
    """Add a per-person ``event_no`` and assign events to sessions, starting a new one at each registration.

    ``session_no`` is the running count of the person's registrations and ``application_id`` identifies the latest.
    Events before the first registration are flagged as ``headless``.
    """
    is_session_start = is_type(APPLICATION)
    numbered = scan(
        events.drop("application_id"),
        ["ute_id"],
        EVENT_ORDER,
        event_no=row_number(),
        session_no=running_count(is_session_start),
        application_id=forward_fill(F.when(is_session_start, F.col("movement_index"))),
    )
    return numbered.fillna({"application_id": NO_SPELL}).withColumn(
        "headless", F.col("session_no") == 0
    )


def entity_timeline(
    events: DataFrame,
    person_ids: Sequence[int] | None = None,
    spell_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return sessionized event histories, optionally filtered by person and spell IDs.

    Events are numbered over the person's full history, even when filtering by spell.
    """
    if person_ids is not None:
        events = events.filter(F.col("ute_id").isin(list(person_ids)))
    if spell_ids is None:
        return sessionize_events(events)
    applicants = events.filter(
        is_type(APPLICATION) & F.col("movement_index").isin(list(spell_ids))
    ).select("ute_id")
    # Each spell has one applicant, so the broadcast size is bounded by the length of spell_ids.
    histories = events.join(F.broadcast(applicants), "ute_id", "left_semi")
    return sessionize_events(histories).filter(
        F.col("application_id").isin(list(spell_ids))
    )


def next_event_gaps(events: DataFrame) -> DataFrame:
    """Add the type of the person's first event on a later day, and the days until the immediately following event.

    ``next_movement_type`` is ``end`` on the person's last day. ``days_until_next_event`` is null if the next
    event is on the same day or there is none. ``events`` is read more than once.
    """
    sort_key = F.struct(*EVENT_ORDER)

    def add_next_event(
        df: DataFrame, first_key: ColumnOrName, last_key: ColumnOrName
    ) -> DataFrame:
        # Descending date order gives an expanding window frame, which Spark computes in a single pass.
        desc_window = Window.partitionBy("ute_id").orderBy(-day_number())
        later_days = desc_window.rangeBetween(Window.unboundedPreceding, -1)
        same_day = desc_window.rangeBetween(0, 0)
        return df.withColumns(
            {
                "_next": F.min(first_key).over(later_days),
                "_closes_day": F.max(last_key).over(same_day),
            }
        )

    def add_next_event_by_day(df: DataFrame) -> DataFrame:
        daily_bounds = df.groupBy("ute_id", DAY).agg(
            F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
        )
        return join_by_day(
            df, add_next_event(daily_bounds, "first", "last").drop("first", "last")
        )

    with_next = route_by_key_size(
        events,
        ["ute_id"],
        lambda df: add_next_event(df, sort_key, sort_key),
        add_next_event_by_day,
    )
    gap_columns = {
        "next_movement_type": F.coalesce("_next.movement_type", F.lit(END_EVENT_TYPE)),
        "days_until_next_event": F.when(
            sort_key == F.col("_closes_day"), F.datediff(F.col("_next")[DAY], DAY)
        ),
    }
    return with_next.withColumns(gap_columns).drop("_next", "_closes_day")


def step_conversion(events: DataFrame, from_step: Column, to_step: Column) -> DataFrame:
    """Count the ``from_step`` events within a spell that are immediately followed by the same person's ``to_step``.

    Returns a single row with ``steps``, ``followed`` and the ``conversion`` rate (``followed / steps``).
    """
    flagged = events.select(
        "ute_id", *EVENT_ORDER, from_step.alias("is_first"), to_step.alias("is_then")
    )
    ordered = scan(
        flagged,
        ["ute_id"],
        EVENT_ORDER,
        session_no=running_count(is_type(APPLICATION)),
        follows=next_value("is_then"),
    )
    steps = F.count("*")
    conversions = F.count_if("follows")
    return ordered.filter(F.col("is_first") & (F.col("session_no") > 0)).agg(
        steps.alias("steps"),
        conversions.alias("followed"),
        F.try_divide(conversions, steps).alias("conversion"),
    )


def journey_endpoints(activity: DataFrame) -> DataFrame:
    """Return each person's first, second and last event types, and the calendar months from first to last event.

    Events within a day are sorted by type, so their order can be derived from the ``daily_activity`` counts.
    """
    daily_event_count = F.col("n_events") + F.col("n_superseded")

    def event_type_at(position: Column | int) -> Column:
        cumulative_count = F.col("n_superseded")
        candidates = []
        for event_type in sorted(EVENT_TYPES):
            cumulative_count += F.col(f"n_{event_type}")
            candidates.append(F.when(cumulative_count >= position, event_type))
        return F.coalesce(*candidates)

    person_window = Window.partitionBy("ute_id").orderBy(DAY)
    unbounded_window = person_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    person_days = activity.withColumn("first_type", event_type_at(1)).select(
        "ute_id",
        "first_type",
        F.coalesce(event_type_at(2), F.lead("first_type").over(person_window)).alias(
            "second_type"
        ),
        F.last(event_type_at(daily_event_count))
        .over(unbounded_window)
        .alias("last_type"),
        calendar_months(DAY, F.last(DAY).over(unbounded_window)).alias(
            "months_in_system"
        ),
        F.lag(DAY).over(person_window).isNull().alias("is_first_day"),
    )
    return person_days.filter("is_first_day").drop("is_first_day")
