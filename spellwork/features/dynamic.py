"""Time-varying spell features: cumulative event counts and spell age."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spellwork.functions.columns import alias_columns
from spellwork.functions.dates import blocks_of_30
from spellwork.journeys.activity import filter_spell_activity
from spellwork.journeys.events import DAY

# Maps each cumulative count to the daily count column it sums.
EVENT_COUNTS = {
    "movements": "n_events",
    "cat_changes_so_far": "n_category_change",
    "convocations_so_far": "n_convocation",
    "interventions_so_far": "n_intervention",
    "interviews_so_far": "n_interview",
}


def months_so_far() -> Column:
    """Return the spell's age at ``ref_date`` in 30-day periods."""
    return blocks_of_30("app_start_date", "ref_date")


def _running_counts(window: WindowSpec) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return {
        name: F.coalesce(F.sum(col).over(running_window), F.lit(0))
        for name, col in EVENT_COUNTS.items()
    }


def running_event_counts(daily_counts: DataFrame) -> DataFrame:
    """Compute cumulative event counts per spell and active day, including that day's events."""
    window = Window.partitionBy("application_id").orderBy(DAY)
    return daily_counts.select(
        "application_id", DAY, *alias_columns(_running_counts(window))
    )


def add_cumulative_event_counts(snapshots: DataFrame, activity: DataFrame) -> DataFrame:
    """Add each snapshot's spell event counts up to and including ``ref_date``, computed from ``daily_activity``.

    This as-of join uses a union and a window, which avoids pairing every snapshot with every active day.
    A spell has at most one snapshot row and one activity row per day.
    """
    counts = filter_spell_activity(activity).select(
        "application_id", F.col(DAY).alias("ref_date"), *EVENT_COUNTS.values()
    )
    is_snapshot = F.col("n_events").isNull()
    cumulative_counts = _running_counts(
        Window.partitionBy("application_id").orderBy("ref_date", is_snapshot)
    )
    # A spell superseded on its first day has no activity rows, but its registration still counts as one event.
    cumulative_counts["movements"] = F.greatest(
        cumulative_counts["movements"], F.lit(1)
    )
    timeline = snapshots.unionByName(counts, allowMissingColumns=True)
    return (
        timeline.withColumns(cumulative_counts)
        .filter(is_snapshot)
        .drop(*EVENT_COUNTS.values())
    )
