"""Within-spell metrics: funnel stages, support received and durations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellwork.functions.columns import any_of
from spellwork.functions.dates import average_months, calendar_months
from spellwork.journeys.activity import (
    daily_activity,
    event_type_counts,
    exit_measures,
    filter_spell_activity,
    aggregate_by_spell,
)
from spellwork.journeys.events import DAY, days_since_start, is_type
from spellwork.journeys.register import Register
from spellwork.operators.counting import (
    melt,
    rate_by_group,
    share_within_group,
    build_summary_report,
    sum_where,
)
from spellwork.operators.distributions import Bins, histogram
from spellwork.vocabulary import (
    CANCELLATION,
    CONVOCATION,
    INTERVENTION,
    JOB_OFFER,
    EXTERNAL_EMPLOYER_KEYWORD,
)

ALL_GROUP = "all"


def is_offer_call() -> Column:
    """Check whether the event is a convocation (a call to attend the centre) about a job offer."""
    return is_type(CONVOCATION) & (F.col("movement_subtype") == JOB_OFFER)


def offer_funnel(events: DataFrame) -> DataFrame:
    """Count events and spells at each funnel stage from registration to placement. A spell can skip a stage."""
    stages = {
        "called": "n_offer_call",
        "interviewed": "n_interview",
        "placed": "n_placement",
    }
    spells = aggregate_by_spell(
        daily_activity(events, n_offer_call=F.count_if(is_offer_call())),
        {"registered": F.sum(F.col("n_application") + F.col("n_superseded"))}
        | {stage: F.sum(count_col) for stage, count_col in stages.items()},
    )
    spell_counts = {"registered": sum_where("registered")} | {
        stage: F.count_if(F.col(stage) > 0) for stage in stages
    }
    return build_summary_report(
        spells,
        [
            {
                "stage_no": stage_no,
                "stage": stage,
                "n_events": sum_where(stage),
                "spells": count,
            }
            for stage_no, (stage, count) in enumerate(spell_counts.items(), start=1)
        ],
    )


def time_to_milestones(spells: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each spell's interview dates and the calendar months to its first interview and first placement."""
    # Aggregate same-day interviews as a daily count and expand them into repeated dates only in the output.
    interview_days = F.sort_array(
        F.collect_list(F.struct(DAY, F.col("n_interview").cast("int").alias("times")))
    )
    milestones = aggregate_by_spell(
        activity.filter(F.col("n_interview") > 0),
        {
            "days": interview_days,
            "interview_date": F.min(DAY),
            "placement_date": exit_measures()["placement_date"],
        },
    )
    dates = F.flatten(
        F.transform("days", lambda day: F.array_repeat(day[DAY], day["times"]))
    )
    months_to_interview = calendar_months("app_start_date", "interview_date")
    months_to_placement = calendar_months("app_start_date", "placement_date")
    return spells.join(milestones, "application_id", "left").select(
        "application_id",
        F.coalesce(dates, F.array()).alias("interview_dates"),
        months_to_interview.alias("months_to_interview"),
        months_to_placement.alias("months_to_placement"),
        (months_to_interview == months_to_placement).alias("same_month"),
    )


def time_to_job(
    register: Register, training_keywords: Mapping[str, str], bins: Bins
) -> DataFrame:
    """Build a histogram of days until hire by an external employer, for all spells and for each training cohort.

    ``training_keywords`` maps each cohort name to a keyword that one of the spell's intervention names must contain.
    """
    subtype = F.col("movement_subtype")
    is_hired = is_type(CANCELLATION) & subtype.contains(EXTERNAL_EMPLOYER_KEYWORD)
    training_filters = {
        name: is_type(INTERVENTION) & subtype.contains(keyword)
        for name, keyword in training_keywords.items()
    }
    activity = register.activity(
        [CANCELLATION, INTERVENTION],
        where=any_of([is_hired, *training_filters.values()]),
        hires=F.count_if(is_hired),
        **{name: F.bool_or(condition) for name, condition in training_filters.items()},
    )
    spell_window = Window.partitionBy("ute_id", "application_id")
    cohorts = F.array(
        F.lit(ALL_GROUP),
        *[
            F.when(F.bool_or(name).over(spell_window), name)
            for name in training_keywords
        ],
    )
    hires = (
        filter_spell_activity(activity)
        .withColumn("cohorts", cohorts)
        .filter(F.col("hires") > 0)
        .join(
            register.spells().select("application_id", "app_start_date"),
            "application_id",
        )
        .select(
            F.explode("cohorts").alias("cohort"),
            days_since_start().alias("days"),
            "hires",
        )
    )
    return histogram(
        hires,
        {"days": bins},
        "cohort",
        [ALL_GROUP, *training_keywords],
        weight=F.col("hires"),
    )


def exposure_rate(
    applications: DataFrame,
    activity: DataFrame,
    count_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Compute, per attribute value, the share of registrations whose spell has an event counted in ``count_col``."""
    exposed = aggregate_by_spell(
        activity.filter(F.col(count_col) > 0), {"is_exposed": F.lit(True)}
    )
    flagged = applications.join(
        exposed, F.col("table_index") == F.col("application_id"), "left"
    )
    melted = melt(flagged, attributes, keep=["is_exposed"])
    return rate_by_group(
        melted,
        ["attribute", "attribute_value"],
        "is_exposed",
        "spells",
        "exposed",
        "exposure_rate",
    )


def duration_distribution(spells: DataFrame, longest: int) -> DataFrame:
    """Count spells by start year and truncated ``length_months``, with one overflow bucket above ``longest``."""
    length = F.col("length_months")
    bucket = F.when(length <= longest, length.cast("int")).otherwise(longest + 1)
    buckets = spells.select(
        F.year("app_start_date").alias("start_year"), bucket.alias("length_bucket")
    )
    return share_within_group(
        buckets, ["start_year"], "length_bucket", count="spells", share="year_share"
    )


def activity_span_tail(
    spells: DataFrame, activity: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Compute, per threshold, the share of spells spanning at least that many months from first to last event."""
    spans = event_type_counts(
        spells, activity, span=average_months(F.min(DAY), F.max(DAY))
    ).fillna({"span": 0.0})
    report_rows = []
    for months in thresholds:
        total = F.count("*")
        long_running = F.count_if(F.col("span") >= months)
        share = F.try_divide(long_running, total)
        report_rows.append(
            {
                "min_months": months,
                "spells": total,
                "long_spells": long_running,
                "long_share": share,
            }
        )
    return build_summary_report(spans, report_rows)
