"""Spell outcomes: exit classification, job retention and re-registration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import null_as_false
from spellwork.functions.dates import period_index
from spellwork.functions.recodes import format_flag
from spellwork.journeys.activity import daily_activity, aggregate_by_spell
from spellwork.journeys.events import DAY, EVENT_ORDER, is_placement, is_type
from spellwork.operators.joins import lookup_join
from spellwork.operators.ordered import (
    next_value,
    pick_per_key,
    previous_value,
    row_number,
    scan,
)
from spellwork.runtime import materialize
from spellwork.vocabulary import APPLICATION, CANCELLATION, JOB_FOUND_REASONS

FOUND_JOB = "found_job"
NON_JOB_CANCEL = "non_job_cancel"
THROUGH_CENTRE = "through_centre"
OUTSIDE = "outside"
DAYS_PER_YEAR = 365


def classify_exits(events: DataFrame) -> DataFrame:
    """Add ``exit_reason`` (null for non-exit events) and ``job_path`` (how the job was found, if any)."""
    cancelled = is_type(CANCELLATION)
    found_outside = cancelled & F.col("movement_subtype").isin(*JOB_FOUND_REASONS)
    job_path = F.when(is_placement(), THROUGH_CENTRE).when(found_outside, OUTSIDE)
    reason = F.when(job_path.isNotNull(), FOUND_JOB).when(cancelled, NON_JOB_CANCEL)
    return events.withColumns({"exit_reason": reason, "job_path": job_path})


def next_spell_starts(spells: DataFrame) -> DataFrame:
    """Return each spell's ``next_start_date``: the start of the person's next spell, or null if there is none."""
    starts = spells.select(
        "ute_id",
        "application_id",
        F.col("app_start_date").cast("date").alias("start_day"),
    )
    with_next_start = scan(
        starts,
        ["ute_id"],
        ["start_day", "application_id"],
        next_start_date=next_value("start_day"),
    )
    return with_next_start.select("application_id", "next_start_date")


def _days_until_next() -> Column:
    return F.datediff("next_start_date", DAY)


def exit_history(exits: DataFrame, spells: DataFrame) -> DataFrame:
    """Classify each exit, number it within its spell as ``exit_no``, and add the days until the next spell."""
    classified = materialize(
        classify_exits(exits).drop("movement_subtype", "movement_result")
    )
    with_next_start = lookup_join(
        classified, materialize(next_spell_starts(spells)), ["application_id"], "left"
    )
    numbered = scan(
        with_next_start, ["application_id"], EVENT_ORDER, exit_no=row_number()
    )
    return numbered.withColumn("days_until_next", _days_until_next())


def _last_exits(exits: DataFrame, spells: DataFrame) -> DataFrame:
    latest_exits = pick_per_key(exits, ["application_id"], EVENT_ORDER, last=True)
    return latest_exits.join(next_spell_starts(spells), "application_id").withColumn(
        "days_until_next", _days_until_next()
    )


def placement_retention(
    exits: DataFrame,
    spells: DataFrame,
    cohort_filter: Column,
    days: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Summarize job retention by ``job_path``, using each spell's last job exit within ``days`` of its start.

    A person counts as returned if their next spell starts less than ``days`` after that exit.
    ``cohort_filter`` selects spells by ``app_start_date``; the next spell may fall outside the cohort.
    """
    is_early_job_exit = (F.col("exit_reason") == FOUND_JOB) & (
        F.col("days_since_start") <= days
    )
    job_exits = (
        classify_exits(exits)
        .filter(cohort_filter & is_early_job_exit)
        .select("application_id", "ute_id", "job_path", *EVENT_ORDER)
    )
    retention_status = format_flag(
        F.col("days_until_next") < days, yes="returned", no="held_on"
    )
    cohort_size = spells.filter(cohort_filter).agg(F.count("*")).scalar()
    return (
        _last_exits(job_exits, spells)
        .groupBy("job_path", retention_status.alias("placement_length"))
        .agg(F.count("*").alias("spells"), F.count_distinct("ute_id").alias("people"))
        .withColumn("cohort_share", F.try_divide("spells", cohort_size))
    )


def cancellation_return(
    exits: DataFrame,
    spells: DataFrame,
    cohort_filter: Column,
    days: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Return each cohort spell's last non-job cancellation; ``reappears`` flags a new spell within ``days``."""
    non_job_exits = classify_exits(exits).filter(
        cohort_filter & (F.col("exit_reason") == NON_JOB_CANCEL)
    )
    return _last_exits(
        non_job_exits.select("application_id", "movement_subtype", *EVENT_ORDER), spells
    ).select(
        "application_id",
        F.col(DAY).alias("cancellation_date"),
        F.col("movement_subtype").alias("reason"),
        "days_until_next",
        null_as_false(F.col("days_until_next") <= days).alias("reappears"),
    )


def reentry_gaps(events: DataFrame) -> DataFrame:
    """Compute reporting months from a spell's first cancellation to the start of the person's next cancelled spell.

    ``events`` are the raw registrations and cancellations. Late reporting can make a gap negative.
    """
    activity = daily_activity(
        events, cancelled=F.min(F.when(is_type(CANCELLATION), F.col("anomes")))
    )
    first_cancellations = aggregate_by_spell(
        activity.filter(F.col("n_cancellation") > 0), {"cancelled": F.min("cancelled")}
    )
    registrations = events.filter(is_type(APPLICATION)).select(
        "ute_id",
        DAY,
        F.col("movement_index").alias("application_id"),
        F.col("anomes").alias("start_period"),
    )
    with_previous = scan(
        materialize(registrations.join(first_cancellations, "application_id")),
        ["ute_id"],
        ["start_period", DAY, "application_id"],
        previous_id=previous_value("application_id"),
        cancelled_period=previous_value("cancelled"),
    )
    gap = period_index("start_period") - period_index("cancelled_period")
    return with_previous.filter(F.col("previous_id").isNotNull()).select(
        "application_id",
        "previous_id",
        "start_period",
        "cancelled_period",
        gap.alias("gap_months"),
    )
