"""Audits for missing, late, duplicate or inconsistent register data, label drift and train/test leakage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellwork.functions.dates import period_year
from spellwork.journeys import audits
from spellwork.journeys.labels import label_as_of, label_matured
from spellwork.journeys.register import Register
from spellwork.operators import quality
from spellwork.operators.filters import filter_time_range
from spellwork.plans.standard import ACTION_SPLIT, HALF_YEAR_SPLIT, REGISTRATION_SPLIT
from spellwork.vocabulary import CATEGORY_CHANGE, EVENT_TYPES


def null_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each registration field, per reporting year and overall."""
    applications = Register.in_folder(spark, data_dir).applications()
    return quality.nulls_by_period(applications, period_year("anomes"), "report_year")


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the reporting lag in months for each table whose event date is independent of its reporting month."""
    dated_event_types = [
        event_type for event_type in EVENT_TYPES if event_type != CATEGORY_CHANGE
    ]
    return audits.reporting_lag(
        Register.in_folder(spark, data_dir).events(dated_event_types)
    )


def event_dates_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each event's reporting month into date parts and impute missing dates as the middle of that month."""
    date_cols = (
        "report_year",
        "report_month",
        "month_index",
        "date_missing",
        "event_date",
    )
    events = audits.expand_year_month(Register.in_folder(spark, data_dir).events())
    return events.select("movement_type", "movement_index", *date_cols)


def same_day_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who were registered more than once on the same day."""
    spells = Register.in_folder(spark, data_dir).spells()
    keys = ["ute_id", F.col("app_start_date").cast("date").alias("start_day")]
    id_aggs = {"first_id": F.min("application_id"), "last_id": F.max("application_id")}
    return quality.find_duplicate_keys(spells, keys, **id_aggs).withColumnRenamed(
        "occurrences", "registrations"
    )


def cleaning_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications, people and events affected by each cleaning rule, and those remaining."""
    return audits.cleaning_attrition(Register.in_folder(spark, data_dir))


def spell_event_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the event log and the clean spells in both directions."""
    register = Register.in_folder(spark, data_dir)
    return audits.referential_integrity(
        register.event_log(), register.spells(), register.rules
    )


def post_exit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activity recorded after an exit, which indicates spurious events or unrecorded re-registrations."""
    return audits.post_exit_activity(Register.in_folder(spark, data_dir).clean_events())


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the as-of and matured labels for five years of spells change when recomputed a year later."""
    start_date = date(2010, 5, 1)
    earlier_cutoff = date(2015, 5, 1)
    later_cutoff = date(2016, 5, 1)
    spells = Register.in_folder(spark, data_dir).since(start_date).spells_with_exits()
    label_fns = {"as_of": label_as_of, "matured": label_matured}
    return audits.label_drift(
        filter_time_range(spells, "app_start_date", end=earlier_cutoff),
        label_fns,
        earlier_cutoff,
        later_cutoff,
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the three split strategies for train/test overlap and temporal leakage."""
    splits = {
        "action_date_split": ACTION_SPLIT,
        "start_date_split": REGISTRATION_SPLIT,
        "active_period_split": HALF_YEAR_SPLIT,
    }
    return audits.split_leakage_audit(Register.in_folder(spark, data_dir), splits)
