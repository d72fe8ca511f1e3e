"""Expand spells into snapshots, one row per observation date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.functions.dates import as_timestamp_ntz, calendar_months
from spellwork.journeys.labels import last_active_date

SNAPSHOT_KEY = ("application_id", "ref_date")
SNAPSHOT_COLUMNS = (*SNAPSHOT_KEY, "side", "app_start_date", "ltu")


def monthly_snapshot_count(as_of: date | Column) -> Column:
    """Return the number of rows ``monthly_snapshots`` would produce for a spell, without generating them."""
    last_active = last_active_date(as_of)
    month_diff = calendar_months("app_start_date", last_active)
    includes_start_month = as_timestamp_ntz(
        F.add_months(last_active, -month_diff)
    ) >= F.col("app_start_date")
    return F.greatest(month_diff + includes_start_month.cast("int"), F.lit(0))


def monthly_snapshots(
    spells: DataFrame, as_of: date, latest_only: Column | None = None
) -> DataFrame:
    """Return one row per spell and ``ref_date``, stepping back by calendar month from last active date to start.

    Each date is offset from the last active date itself: 31 March gives 28 February, then 31 January.
    Spells matching ``latest_only`` get only the snapshot for their last active date.
    """
    snapshot_count = monthly_snapshot_count(as_of)
    if latest_only is not None:
        snapshot_count = F.least(snapshot_count, F.when(latest_only, 1))
    ref_date = F.add_months(last_active_date(as_of), -F.col("_months_back"))
    exploded = spells.withColumn("_months_back", _explode_range(snapshot_count))
    return exploded.withColumn("ref_date", ref_date).drop("_months_back")


def point_snapshot(spells: DataFrame, as_of: date) -> DataFrame:
    """Return one row per spell, with ``ref_date`` set to ``as_of``."""
    return spells.withColumn("ref_date", F.lit(as_of))


def forward_snapshots(spells: DataFrame, as_of: date) -> DataFrame:
    """Return monthly rows from each spell's start to its end (exclusive), with ``month_no`` and ``ref_time``."""
    end_date = last_active_date(as_of)
    return (
        spells.withColumn(
            "month_no", _explode_range(calendar_months("app_start_date", end_date) + 1)
        )
        .withColumn(
            "ref_time",
            F.col("app_start_date") + F.make_ym_interval(months=F.col("month_no")),
        )
        .filter(F.col("ref_time") < as_timestamp_ntz(end_date))
    )


def _explode_range(count: Column) -> Column:
    # Guard against a zero count: sequence(0, -1) is descending rather than empty.
    return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))
