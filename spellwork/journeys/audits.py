"""Data quality audits for the register, event log, labels and splits."""

from collections.abc import Callable, Mapping
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellwork.functions import dates
from spellwork.functions.columns import alias_columns
from spellwork.journeys.activity import daily_activity
from spellwork.journeys.cleaning import CleaningRules
from spellwork.journeys.events import DAY
from spellwork.journeys.labels import exited_before
from spellwork.journeys.outcomes import FOUND_JOB, NON_JOB_CANCEL, classify_exits
from spellwork.journeys.register import Register
from spellwork.journeys.splits import SIDES, Split, on_side
from spellwork.journeys.timelines import END_EVENT_TYPE
from spellwork.operators.counting import build_summary_report, sum_where
from spellwork.operators.frames import union_all
from spellwork.vocabulary import NO_SPELL

MID_MONTH = 15


def reporting_lag(events: DataFrame) -> DataFrame:
    """Compute the distribution of reporting lag in months per event type. Lag is null if either period is invalid."""
    report_period = dates.valid_period_or_null("anomes")
    event_period = dates.valid_period_or_null("event_period")
    lag = dates.period_index(report_period) - dates.period_index(event_period)
    counts = (
        events.withColumn("event_period", dates.period_of_text("date_text"))
        .groupBy(F.col("movement_type").alias("source"), lag.alias("lag_months"))
        .agg(F.count("*").alias("n_records"))
    )
    # Window partitions stay small: the valid period range bounds the number of distinct lags per source.
    source_window = Window.partitionBy("source")
    total = F.sum("n_records").over(source_window)
    mismatched = F.sum(
        F.when(F.col("lag_months") == 0, 0).otherwise(F.col("n_records"))
    ).over(source_window)
    return counts.withColumns(
        {"lag_share": F.col("n_records") / total, "mismatch_rate": mismatched / total}
    )


def expand_year_month(events: DataFrame) -> DataFrame:
    """Split the reporting period into columns, and impute missing event dates as the middle of that month.

    If a date is present but unparseable, ``event_date`` stays null.
    """
    is_missing = F.coalesce(F.col("date_text") == "", F.lit(True))
    year = dates.period_year("_period")
    month = dates.period_month("_period")
    parsed_date = dates.parse_timestamp("date_text").cast("date")
    event_date = F.when(
        is_missing, F.make_date(year, month, F.lit(MID_MONTH))
    ).otherwise(parsed_date)
    period_cols = {
        "report_year": year,
        "report_month": month,
        "month_index": dates.period_index("_period"),
    }
    return (
        events.withColumn("_period", dates.valid_period_or_null("anomes"))
        .withColumns(
            {**period_cols, "date_missing": is_missing, "event_date": event_date}
        )
        .drop("_period")
    )


def cleaning_attrition(register: Register) -> DataFrame:
    """Count the applications, people and events matched by each cleaning rule independently, and those retained."""
    return _application_attrition(register).unionByName(_event_attrition(register))


def _application_attrition(register: Register) -> DataFrame:
    bad_start = ~register.rules.covers_start("candidatura_data")
    employed = register.rules.is_employed("dcategoria")
    conditions = {
        "raw": F.lit(True),
        "bad_start": bad_start,
        "employed": employed,
        "kept": ~bad_start & ~employed,
    }
    counts = {rule: F.count_if(condition) for rule, condition in conditions.items()}
    per_person = register.applications().groupBy("ute_id").agg(*alias_columns(counts))
    report_rows = _attrition_lines(
        "applications", {rule: sum_where(rule) for rule in conditions}
    )
    report_rows += _attrition_lines(
        "people", {rule: F.count_if(F.col(rule) > 0) for rule in ("raw", "kept")}
    )
    return build_summary_report(per_person, report_rows)


def _event_attrition(register: Register) -> DataFrame:
    daily_total = F.col("n_events") + F.col("n_superseded")
    has_valid_date = register.rules.covers_event()
    per_spell = (
        daily_activity(register.events())
        .groupBy("application_id")
        .agg(
            F.sum(daily_total).alias("raw"),
            sum_where(daily_total, ~has_valid_date).alias("bad_date"),
            sum_where(F.col("n_events") - F.col("n_application"), has_valid_date).alias(
                "follow_ups"
            ),
        )
        .join(
            register.spells().select("application_id", F.lit(True).alias("is_clean")),
            "application_id",
            "full",
        )
    )
    counts = {
        "raw": sum_where("raw"),
        "orphan": sum_where("raw", F.col("application_id") == NO_SPELL),
        "bad_date": sum_where("bad_date"),
        # Each cleaned spell retains its own registration, plus events of other types that have a valid date.
        "kept": F.count("is_clean") + sum_where("follow_ups", F.col("is_clean")),
    }
    return build_summary_report(per_spell, _attrition_lines("events", counts))


def _attrition_lines(
    unit: str, counts: Mapping[str, Column]
) -> list[dict[str, object]]:
    return [
        {
            "unit": unit,
            "rule_name": rule,
            "n": count,
            "raw_share": F.try_divide(count, counts["raw"]),
        }
        for rule, count in counts.items()
    ]


def referential_integrity(
    event_log: DataFrame, spells: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Check referential integrity between an event log and the cleaned spells, in both directions."""
    is_orphan = F.col("application_id") == NO_SPELL
    is_clean = F.col("ute_id").isNotNull()
    # All orphan events share one spell id, so they are counted as one group rather than by person.
    per_spell = (
        event_log.groupBy(
            "application_id", F.when(~is_orphan, F.col("ute_id")).alias("person")
        )
        .agg(
            F.count("*").alias("n_logged"),
            F.count_if(rules.covers_event()).alias("n_dated"),
        )
        .join(spells.select("application_id", "ute_id"), "application_id", "full")
        .groupBy("application_id", "ute_id")
        .agg(
            sum_where("n_logged").alias("n_logged"),
            sum_where("n_dated").alias("n_dated"),
            sum_where("n_dated", F.col("person") != F.col("ute_id")).alias("n_foreign"),
        )
    )
    checks = {
        "event_without_spell": (
            sum_where("n_logged"),
            sum_where("n_logged", is_orphan),
        ),
        "event_of_removed_spell": (
            sum_where("n_logged", ~is_orphan),
            sum_where("n_logged", ~is_orphan & ~is_clean),
        ),
        "spell_with_only_application": (
            F.count_if(is_clean),
            F.count_if(is_clean & (F.col("n_dated") == 1)),
        ),
        "spell_without_event": (
            F.count_if(is_clean),
            F.count_if(is_clean & (F.col("n_dated") == 0)),
        ),
        "person_differs": (sum_where("n_dated", is_clean), sum_where("n_foreign")),
    }
    report_rows = [
        {"check_name": name, "n_checked": checked, "n_found": found}
        for name, (checked, found) in checks.items()
    ]
    return build_summary_report(per_spell, report_rows)


def post_exit_activity(events: DataFrame) -> DataFrame:
    """Count exits by ``exit_reason`` and the next active day's event type, and count spells with post-exit events.

    ``events`` must already be cleaned. All of a person's exits on one day belong to the most recently opened
    spell, so they can be pre-aggregated to one row per person and day.
    """
    sort_key = F.struct("movement_type", "movement_index")
    reasons = (FOUND_JOB, NON_JOB_CANCEL)
    exit_sort_keys = {
        reason: F.when(F.col("exit_reason") == reason, sort_key) for reason in reasons
    }
    per_reason = [
        F.struct(
            *alias_columns(
                {
                    "exit_reason": reason,
                    "exits": F.count(exit_key),
                    "first_exit": F.min(exit_key),
                }
            )
        )
        for reason, exit_key in exit_sort_keys.items()
    ]
    person_window = Window.partitionBy("ute_id").orderBy(DAY)
    per_day = (
        classify_exits(events)
        .groupBy("ute_id", DAY)
        .agg(
            F.max("application_id").alias("application_id"),
            F.min("movement_type").alias("first_type"),
            F.max(sort_key).alias("last_event"),
            F.array(*per_reason).alias("per_reason"),
        )
        .withColumn(
            "next_movement_type",
            F.lead("first_type", default=END_EVENT_TYPE).over(person_window),
        )
        .withColumn(
            "spell_goes_on",
            F.lead("application_id").over(person_window) == F.col("application_id"),
        )
    )
    return (
        per_day.select("*", F.inline("per_reason"))
        .filter(F.col("exits") > 0)
        .withColumn(
            "continues",
            F.col("spell_goes_on") | (F.col("first_exit") < F.col("last_event")),
        )
        .groupBy("exit_reason", "next_movement_type", "application_id")
        .agg(F.sum("exits").alias("exits"), F.bool_or("continues").alias("continues"))
        .groupBy("exit_reason", "next_movement_type")
        .agg(
            F.sum("exits").alias("exits"),
            F.count("*").alias("spells"),
            F.count_if("continues").alias("spells_continuing"),
        )
    )


def label_drift(
    spells: DataFrame,
    label_rules: Mapping[str, Callable[[date], Column]],
    earlier: date,
    later: date,
) -> DataFrame:
    """Cross-tabulate spells by each label's value as of two dates, including combinations with a count of 0."""
    pairs = spells.select(
        *alias_columns(
            {
                name: F.array(rule(earlier), rule(later))
                for name, rule in label_rules.items()
            }
        )
    )
    report_rows = [
        {
            "label_rule": name,
            "ltu_earlier": before,
            "ltu_later": after,
            "spells": F.count_if(
                (F.col(name)[0] == before) & (F.col(name)[1] == after)
            ),
        }
        for name, before, after in product(label_rules, (False, True), (False, True))
    ]
    return build_summary_report(pairs, report_rows)


def split_leakage_audit(register: Register, splits: Mapping[str, Split]) -> DataFrame:
    """Report data leakage per split and side: train/test overlap, already exited spells and future events."""
    spells = union_all(
        split.spells(register).withColumns(
            {
                "split_name": F.lit(name),
                "already_exited": exited_before(split.action_date).cast("int"),
            }
        )
        for name, split in splits.items()
    )
    metrics = ("spells", "already_exited", "n_events", "future_events")
    by_side = {
        f"{side}_{name}": sum_where(name, on_side(side))
        for side, name in product(SIDES, metrics)
    }
    in_train_and_test = (F.col("train_spells") > 0) & (F.col("test_spells") > 0)
    per_person = (
        spells.withColumn("spells", F.lit(1))
        .groupBy("split_name", "ute_id", "application_id")
        .agg(*alias_columns(by_side))
        .groupBy("split_name", "ute_id")
        .agg(
            *alias_columns({name: F.sum(name) for name in by_side}),
            F.count_if(in_train_and_test).alias("shared_spells"),
        )
    )
    report_rows = []
    for name, side in product(splits, SIDES):
        in_split = F.col("split_name") == name
        totals = {metric: sum_where(f"{side}_{metric}", in_split) for metric in metrics}
        overlap_counts = {
            "shared_spells": sum_where("shared_spells", in_split),
            "shared_people": F.count_if(in_split & in_train_and_test),
        }
        report_rows.append(
            {
                "split_name": name,
                "side": side,
                "spells": totals.pop("spells"),
                **overlap_counts,
                **totals,
            }
        )
    return build_summary_report(per_person, report_rows)
