"""Streaming aggregations whose results are independent of arrival order.

All use partial aggregation before the shuffle, so a hot key sends only one row per task to the state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellwork.features.history import monthly_intake
from spellwork.journeys.cleaning import DEFAULT_RULES, CleaningRules, clean_spells
from spellwork.journeys.events import DAY, is_exit, is_placement, is_type
from spellwork.vocabulary import APPLICATION, CANCELLATION

# A re-sent row gets a new surrogate key and may have a later reporting month.
_DEDUP_IGNORED_COLUMNS = ("table_index", "anomes")


def intake_by_month(
    applications_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count spells by start month, with ``late_spells`` counting those reported in a later month."""
    start_period = F.year("app_start_date") * 100 + F.month("app_start_date")
    return monthly_intake(
        clean_spells(applications_df, rules),
        late_spells=F.count_if(F.col("anomes") > start_period),
    )


def spell_status(
    events_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each registered person's latest spell with its first exit date and ``status``.

    A registration may arrive after its exit events, so all exit dates are kept in state.
    They are stored as sets, so state size is bounded by the number of distinct days rather than rows.
    """
    person_state_df = (
        events_df.filter(rules.covers_event() & (is_type(APPLICATION) | is_exit()))
        .groupBy("ute_id")
        .agg(
            F.max(F.when(is_type(APPLICATION), F.struct(DAY, "movement_index"))).alias(
                "latest"
            ),
            F.collect_set(F.when(is_type(CANCELLATION), F.col(DAY))).alias(
                "cancellations"
            ),
            F.collect_set(F.when(is_placement(), F.col(DAY))).alias("placements"),
        )
    )
    start_day = F.col("latest")[DAY]
    cancellation_date = F.array_min(
        F.filter("cancellations", lambda day: day >= start_day)
    )
    exit_date = F.least(
        cancellation_date,
        F.array_min(F.filter("placements", lambda day: day >= start_day)),
    )
    status = (
        F.when(exit_date.isNull(), "open")
        .when(exit_date == cancellation_date, "cancelled")
        .otherwise("placed")
    )
    return person_state_df.filter(F.col("latest").isNotNull()).select(
        "ute_id",
        F.col("latest.movement_index").alias("application_id"),
        start_day.alias("start_day"),
        exit_date.alias("exit_date"),
        status.alias("status"),
    )


def get_dedup_columns(df: DataFrame) -> list[str]:
    """Return the columns used to identify re-sent register rows as duplicates."""
    return [column for column in df.columns if column not in _DEDUP_IGNORED_COLUMNS]


def deduplicate_resent_rows(df: DataFrame) -> DataFrame:
    """Deduplicate register rows, keeping each group's lowest key, earliest month and row count (``copies``)."""
    return df.groupBy(*get_dedup_columns(df)).agg(
        F.min("table_index").alias("first_index"),
        F.min("anomes").alias("first_anomes"),
        F.count("*").alias("copies"),
    )
