"""Features derived from other registrations: each person's prior spells and the total monthly intake."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import explode_rows, alias_columns
from spellwork.operators.ordered import running_count, running_sum, scan

HISTORY_LIMIT = timedelta(days=730)


def prior_spells_in_window(
    spells: DataFrame, lookback: timedelta = HISTORY_LIMIT
) -> DataFrame:
    """Return each spell's ``spell_ordinal`` and the person's prior spell counts, overall and within ``lookback``.

    Each spell emits +1 at its start and -1 ``lookback`` later, so a spell exactly ``lookback`` old is excluded.
    A running sum of these deltas takes linear time, whereas a sliding frame would recount the window for every row.
    """
    if lookback <= timedelta(0):
        raise ValueError("The history limit must be positive.")
    start = F.col("app_start_date")
    expiry = start + F.make_dt_interval(
        days=F.lit(lookback.days), secs=F.lit(lookback.seconds)
    )
    deltas = explode_rows(
        [{"time": start, "change": 1}, {"time": expiry, "change": -1}]
    )
    is_start = F.col("change") > 0
    running_totals = scan(
        spells.select("ute_id", "application_id", deltas),
        ["ute_id"],
        ["time", "change", "application_id"],
        spell_ordinal=running_count(is_start),
        in_window=running_sum("change"),
    )
    return running_totals.filter(is_start).select(
        "application_id",
        "ute_id",
        "spell_ordinal",
        (F.col("spell_ordinal") - 1).alias("prev_apps"),
        (F.col("in_window") - 1).alias("prev_apps_within_limit"),
    )


def start_month() -> list[Column]:
    """Return the ``start_year`` and ``start_month`` columns for a spell."""
    return [
        F.year("app_start_date").alias("start_year"),
        F.month("app_start_date").alias("start_month"),
    ]


def monthly_intake(spells: DataFrame, **aggregations: Column) -> DataFrame:
    """Count ``spells`` by start month, with any extra named aggregations. Also supports streaming DataFrames."""
    return spells.groupBy(*start_month()).agg(
        F.count("*").alias("spells"), *alias_columns(aggregations)
    )


def add_monthly_intake(
    snapshots: DataFrame,
    intake: DataFrame,
    lag_months: int = 0,
    output_col: str = "total_apps_in_month",
) -> DataFrame:
    """Add the intake count for the calendar month of ``ref_date``, defaulting to 0.

    That month extends past ``ref_date``. Set ``lag_months=1`` to use the last complete month instead.
    """
    month = F.add_months(F.make_date("start_year", "start_month", F.lit(1)), lag_months)
    # Safe to broadcast: one row per calendar month, regardless of register size.
    intake_lookup = F.broadcast(
        intake.select(month.alias("_month"), F.col("spells").alias(output_col))
    )
    joined = snapshots.join(
        intake_lookup, F.trunc("ref_date", "month") == F.col("_month"), "left"
    )
    return joined.drop("_month").fillna({output_col: 0})
