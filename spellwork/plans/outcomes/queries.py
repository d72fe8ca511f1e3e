"""Queries for exits, re-registrations, the job-offer funnel, time to employment and intervention exposure."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellwork.functions.dates import in_time_range
from spellwork.journeys import outcomes, progress
from spellwork.journeys.activity import daily_activity
from spellwork.journeys.events import DAY, is_type
from spellwork.journeys.register import Register
from spellwork.journeys.timelines import step_conversion
from spellwork.operators.counting import set_overlaps
from spellwork.operators.distributions import Bins
from spellwork.plans.standard import REGISTRANT_ATTRIBUTES
from spellwork.vocabulary import (
    APPLICATION,
    ATTENDED,
    CANCELLATION,
    CONVOCATION,
    INTERVENTION,
    INTERVIEW,
    MODULAR_TRAINING_KEYWORD,
)

# Spells that start before this date have two years of follow-up: one to exit and one to re-register.
_RETURN_COHORT_END = date(2015, 4, 1)
# The register is complete from this date onwards.
_REGISTER_START = date(2007, 1, 1)


def exit_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each exit as a centre placement, external job or other cancellation, and add the next spell's start."""
    register = Register.in_folder(spark, data_dir)
    event_columns = ("movement_type", "movement_index", "application_id", DAY)
    return outcomes.exit_history(register.exits(), register.spells()).select(
        *event_columns,
        "exit_reason",
        "job_path",
        "exit_no",
        "days_since_start",
        "next_start_date",
        "days_until_next"
    )


def placement_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-year retention rates for centre placements and jobs found externally."""
    register = Register.in_folder(spark, data_dir)
    in_cohort = in_time_range("app_start_date", end=_RETURN_COHORT_END)
    return outcomes.placement_retention(register.exits(), register.spells(), in_cohort)


def cancellation_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report re-registration within a year among people whose registration was cancelled without a job."""
    register = Register.in_folder(spark, data_dir)
    in_cohort = in_time_range("app_start_date", end=_RETURN_COHORT_END)
    return outcomes.cancellation_return(
        register.clean_events([CANCELLATION]), register.spells(), in_cohort
    )


def exit_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between placements and cancellations within a spell's first year."""
    exits = (
        Register.in_folder(spark, data_dir)
        .exits()
        .filter(F.col("days_since_start") <= outcomes.DAYS_PER_YEAR)
    )
    set_conditions = {
        "placed": F.col("job_path") == outcomes.THROUGH_CENTRE,
        "job_cancelled": F.col("job_path") == outcomes.OUTSIDE,
        "cancelled": is_type(CANCELLATION),
    }
    pairs = [("placed", "job_cancelled"), ("placed", "cancelled")]
    return set_overlaps(
        outcomes.classify_exits(exits), "application_id", set_conditions, pairs
    )


def reentry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gaps, in reporting months, between a person's cancellation and their next registration."""
    return outcomes.reentry_gaps(
        Register.in_folder(spark, data_dir).events([APPLICATION, CANCELLATION])
    )


def _offer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = Register.in_folder(spark, data_dir).events(
        [APPLICATION, CONVOCATION, INTERVIEW]
    )
    return events.filter(~is_type(CONVOCATION) | progress.is_offer_call())


def offer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel from registration through job-offer convocations and interviews to placement."""
    return progress.offer_funnel(_offer_events(spark, data_dir))


def offer_to_interview_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attended job-offer convocations that are directly followed by a recorded interview."""
    is_attended_offer = progress.is_offer_call() & (
        F.col("movement_result") == ATTENDED
    )
    conversion = step_conversion(
        _offer_events(spark, data_dir), is_attended_offer, is_type(INTERVIEW)
    )
    return conversion.withColumnRenamed("steps", "offers")


def time_to_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each spell's time to first interview and first placement."""
    register = Register.in_folder(spark, data_dir)
    return progress.time_to_milestones(
        register.spells(), register.activity([INTERVIEW])
    )


def time_to_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of days to a job with an external employer, for all spells and those with modular training."""
    register = Register.in_folder(spark, data_dir).since(_REGISTER_START)
    bins = progress.time_to_job(
        register, {"modular": MODULAR_TRAINING_KEYWORD}, Bins(20, -0.5, 1500.5)
    )
    return bins.select(
        "cohort", "bin_no", F.col("n").alias("cancellations"), "cohort_total"
    )


def intervention_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intervention exposure rates by registrant attribute."""
    register = Register.in_folder(spark, data_dir)
    activity = daily_activity(register.events([APPLICATION, INTERVENTION]))
    return progress.exposure_rate(
        register.applications(), activity, "n_intervention", REGISTRANT_ATTRIBUTES
    )
