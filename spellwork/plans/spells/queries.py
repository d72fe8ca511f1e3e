"""Queries for cleaned spells and events, exits, labels, train/test splits and snapshots."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellwork.features.history import start_month
from spellwork.functions import dates
from spellwork.journeys import snapshots, splits
from spellwork.journeys.activity import TYPE_COUNTS, event_type_counts, exit_measures
from spellwork.journeys.cleaning import DEFAULT_RULES, SPELL_COLUMNS
from spellwork.journeys.events import LOG_COLUMNS
from spellwork.journeys.labels import (
    exited_before,
    label_as_of,
    label_matured,
    is_within_months_of_start,
)
from spellwork.journeys.register import Register
from spellwork.operators.counting import rate_by_group
from spellwork.operators.filters import filter_time_range
from spellwork.plans.standard import (
    ACTION_SPLIT,
    HALF_YEAR_SPLIT,
    LTU_RATE_COLUMNS,
    REGISTRATION_SPLIT,
    spells_with_full_follow_up,
    spells_with_duration,
)
from spellwork.runtime import new_work_dir
from spellwork.sources.csv_files import export_csv

_TUNING_DATES = (
    date(2014, 8, 30),
    date(2014, 12, 30),
    date(2015, 4, 30),
    date(2015, 8, 30),
    date(2015, 12, 30),
    date(2016, 4, 30),
)
_TUNING_LOOKBACKS = (timedelta(days=730), timedelta(days=1460))


def clean_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registrations that qualify as unemployment spells, with parsed start dates."""
    return (
        Register.in_folder(spark, data_dir)
        .spells()
        .select(*SPELL_COLUMNS, "dcategoria")
    )


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated events of cleaned spells, with the number of days since the spell started."""
    return Register.in_folder(spark, data_dir).clean_events()


def spell_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spell's first cancellation, placement and exit dates, and its duration."""
    return spells_with_duration(Register.in_folder(spark, data_dir)).select(
        *SPELL_COLUMNS,
        "cancellation_date",
        "placement_date",
        "exit_date",
        "last_active_date",
        "length_months"
    )


def model_dataset_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one labelled row per spell, with event counts and all registration columns, as CSV for analysts."""
    register = Register.in_folder(spark, data_dir)
    spells = spells_with_full_follow_up(
        event_type_counts(register.spells(), register.activity(), **exit_measures())
    )
    summary_columns = [
        "application_id",
        "ute_id",
        "cancelled_before_12mo",
        "placed_before_12mo",
        "ltu",
        *TYPE_COUNTS,
    ]
    other_columns = [
        column
        for column in register.applications().columns
        if column not in summary_columns
    ]
    exported = export_csv(
        spells.select(*summary_columns, *other_columns),
        output_dir or new_work_dir(spark, "dataset"),
    )
    return exported.select(*summary_columns)


def elapsed_month_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each spell's duration under the four definitions of a month used by labels, features and reports."""
    date_columns = ("app_start_date", "last_active_date")
    return spells_with_duration(Register.in_folder(spark, data_dir)).select(
        "application_id",
        dates.average_months(*date_columns).alias("average_months"),
        dates.blocks_of_30(*date_columns).cast("int").alias("blocks_of_30"),
        dates.stepped_months(*date_columns).alias("stepped_months"),
        dates.calendar_span(*date_columns).alias("calendar_span"),
    )


def ltu_label_as_of(
    spark: SparkSession, data_dir: str, as_of: date = ACTION_SPLIT.action_date
) -> DataFrame:
    """Label spells that started before ``as_of``, using only exits before that date."""
    spells = filter_time_range(
        Register.in_folder(spark, data_dir).spells_with_exits(),
        "app_start_date",
        end=as_of,
    )
    return spells.select(
        "application_id",
        exited_before(as_of).alias("exited"),
        label_as_of(as_of).alias("ltu"),
    )


def ltu_label_matured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all spells for reporting; those starting less than a year before the latest start are never long-term."""
    register = Register.in_folder(spark, data_dir)
    latest_start = register.spells().agg(F.max("app_start_date")).scalar()
    spells = register.spells_with_exits().withColumn("latest_start", latest_start)
    is_mature = ~is_within_months_of_start("latest_start")
    return spells.select(
        "application_id",
        is_mature.alias("matured"),
        label_matured("latest_start").alias("ltu"),
    )


def ltu_rate_by_start_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spell count and long-term unemployment rate by registration month."""
    register = Register.in_folder(spark, data_dir)
    ltu = label_as_of(register.rules.end_of_record)
    return rate_by_group(
        register.spells_with_exits(), start_month(), ltu, *LTU_RATE_COLUMNS
    )


def action_date_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split spells as of the action date: recently started open spells for scoring, the rest for training."""
    return ACTION_SPLIT.spells(Register.in_folder(spark, data_dir)).select(
        "application_id", "side", "n_events"
    )


def action_date_split_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events before the action date with their train/test assignment."""
    return ACTION_SPLIT.events(Register.in_folder(spark, data_dir)).select(
        *LOG_COLUMNS, "side"
    )


def start_date_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and label spells by registration date, for models that predict on the day of registration."""
    spells = REGISTRATION_SPLIT.spells(Register.in_folder(spark, data_dir))
    return spells.select(
        "application_id",
        "side",
        REGISTRATION_SPLIT.label(DEFAULT_RULES).alias("ltu"),
        "n_events",
    )


def active_period_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split spells into two consecutive half-year periods, keeping those still open at the end of each period."""
    return HALF_YEAR_SPLIT.spells(Register.in_folder(spark, data_dir)).select(
        "application_id", "side", "n_events"
    )


def snapshot_panel(
    spark: SparkSession, data_dir: str, split: splits.LabelledSplit = ACTION_SPLIT
) -> DataFrame:
    """Build labelled monthly snapshots of training spells, and one action-date snapshot per test spell."""
    spells = split.labelled_spells(Register.in_folder(spark, data_dir))
    return split.snapshots(spells).select(*snapshots.SNAPSHOT_COLUMNS)


def at_risk_snapshot_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot panel, excluding training snapshots that would cause label leakage."""
    return snapshot_panel(spark, data_dir, replace(ACTION_SPLIT, at_risk_only=True))


def forward_snapshots(
    spark: SparkSession, data_dir: str, as_of: date = date(2015, 5, 1)
) -> DataFrame:
    """Generate snapshots at monthly intervals from each spell's registration until it ends."""
    spells = Register.in_folder(spark, data_dir).spells_with_exits()
    return snapshots.forward_snapshots(spells, as_of).select(
        "application_id", "month_no", "ref_time"
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and label rate of the train and test matrices for each split in the tuning grid."""
    grid = [
        splits.ActionDateSplit(day, lookback)
        for day in _TUNING_DATES
        for lookback in _TUNING_LOOKBACKS
    ]
    register = Register.in_folder(spark, data_dir).since(
        min(split.first_start for split in grid)
    )
    return splits.split_summary(register.spells_with_exits(), grid)
