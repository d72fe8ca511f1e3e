"""Build the event log: the union of the register tables, with each event assigned to a spell.

A spell starts at a registration and includes all of the person's events until their next registration,
even those after an exit. Registrations sort before all other events on the same day.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spellwork.functions.columns import built_once, alias_columns
from spellwork.functions.dates import normalize_date
from spellwork.operators.frames import union_all
from spellwork.operators.joins import lookup_join, small_lookup_join
from spellwork.operators.quality import require_unique
from spellwork.operators.skew import route_by_key_size
from spellwork.runtime import materialize
from spellwork.sources.publishing import VersionedFolder, overwrite_table
from spellwork.vocabulary import (
    APPLICATION,
    CANCELLATION,
    EVENT_SOURCES,
    INTERVIEW,
    NO_SPELL,
    PLACED,
)

DAY = "movement_event_date"
# Sort order for a person's events. Null dates sort first, and "application" sorts before the other types.
EVENT_ORDER = (DAY, "movement_type", "movement_index")
EVENT_KEY = ("ute_id", "movement_type", "movement_index")
LOG_TYPES = {
    "ute_id": "bigint",
    DAY: "date",
    "application_id": "bigint",
    "movement_type": "string",
    "movement_subtype": "string",
    "movement_result": "string",
    "movement_index": "bigint",
}
LOG_COLUMNS = tuple(LOG_TYPES)
LOG_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LOG_TYPES.items())
# Partition column of the published log.
EVENT_YEAR = "event_year"


@built_once
def is_type(event_type: str) -> Column:
    return F.col("movement_type") == event_type


@built_once
def is_placement() -> Column:
    """Check whether the event is an interview that resulted in a hire."""
    return is_type(INTERVIEW) & F.col("movement_result").eqNullSafe(PLACED)


@built_once
def is_exit() -> Column:
    """Check whether the event is a cancellation or a placement."""
    return is_type(CANCELLATION) | is_placement()


@built_once
def day_number() -> Column:
    """Return the event date as days since the epoch, mapping null dates to the lowest value."""
    return F.coalesce(F.unix_date(DAY), F.unix_date(F.lit("0001-01-01").cast("date")))


def join_by_day(events: DataFrame, daily_values: DataFrame) -> DataFrame:
    """Join events for a small set of people to ``daily_values``, which has one row per person and day."""
    lookup = materialize(daily_values.withColumn("_day", day_number()).drop(DAY))
    return small_lookup_join(
        events.withColumn("_day", day_number()), lookup, ["ute_id", "_day"]
    ).drop("_day")


def union_event_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union register tables, keyed by event type, into a single DataFrame of events without spell IDs.

    In addition to the log columns, each event keeps its reporting month ``anomes`` and its raw ``date_text``.
    """
    events = union_all(
        _as_events(event_type, table) for event_type, table in tables.items()
    )
    return events.withColumn(DAY, _parse_event_day())


@built_once
def _parse_event_day() -> Column:
    return normalize_date("date_text")


def _as_events(event_type: str, table: DataFrame) -> DataFrame:
    source = EVENT_SOURCES[event_type]
    return table.selectExpr(
        "ute_id",
        f"{source.date} AS date_text",
        f"'{event_type}' AS movement_type",
        f"CAST({source.subtype} AS STRING) AS movement_subtype",
        f"CAST({source.result or 'NULL'} AS STRING) AS movement_result",
        "table_index AS movement_index",
        "anomes",
    )


def assign_spell_ids(
    events: DataFrame, num_partitions: int = 1, **registration_cols: Column
) -> DataFrame:
    """Add ``application_id``: the person's latest registration at or before each event, or ``NO_SPELL``.

    ``registration_cols`` are evaluated on that registration and forward-filled to its events in the same pass,
    which avoids a later join to the spells. Spark chooses the partition count unless ``num_partitions`` exceeds 1.
    """
    fill_cols = {"application_id": F.col("movement_index"), **registration_cols}
    marked = events.withColumn(
        "_opener", F.when(is_type(APPLICATION), F.struct(*alias_columns(fill_cols)))
    )
    assigned = route_by_key_size(
        marked,
        ["ute_id"],
        ordinary=lambda df: _forward_fill_registrations(
            df.repartition(num_partitions, "ute_id") if num_partitions > 1 else df,
            EVENT_ORDER,
        ),
        hot=lambda df: _join_registrations_by_day(df, list(fill_cols)),
    )
    flattened = assigned.withColumns(
        {name: F.col("_opener")[name] for name in fill_cols}
    )
    return flattened.fillna({"application_id": NO_SPELL}).drop("_opener")


def _forward_fill_registrations(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    window = (
        Window.partitionBy("ute_id")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn("_opener", F.last("_opener", ignorenulls=True).over(window))


def _join_registrations_by_day(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Assign spells for hot keys by resolving the latest registration per person and day, then joining on the day.

    The lookup has at most one row per person and day, so the events are never sorted and usually not shuffled.
    """
    registration = F.col("_opener")
    latest_registration = F.struct(
        *alias_columns(
            {
                name: F.max_by(registration[name], registration["application_id"])
                for name in fields
            }
        )
    )
    daily_registrations = events.groupBy("ute_id", DAY).agg(
        F.when(F.count(registration) > 0, latest_registration).alias("_opener")
    )
    joined = join_by_day(
        events,
        _forward_fill_registrations(daily_registrations, [DAY]).withColumnRenamed(
            "_opener", "_open_spell"
        ),
    )
    return joined.withColumn("_opener", F.coalesce(registration, "_open_spell")).drop(
        "_open_spell"
    )


def build_event_log(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the event log from register tables keyed by event type, with one event per source row."""
    return assign_spell_ids(
        union_event_tables(tables).drop("date_text", "anomes")
    ).select(*LOG_COLUMNS)


def publish_event_log(log: DataFrame, path: str) -> DataFrame:
    """Validate that the log has no duplicate events, overwrite ``path`` with it and return the published rows."""
    log_with_year = log.withColumn(EVENT_YEAR, F.year(DAY))
    return overwrite_table(
        log_with_year, path, lambda df: require_unique(df, EVENT_KEY), [EVENT_YEAR]
    ).drop(EVENT_YEAR)


def read_published_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest log published at ``path``, including the ``event_year`` partition column."""
    return spark.read.schema(f"{LOG_SCHEMA}, {EVENT_YEAR} int").parquet(
        VersionedFolder(spark, path).current()
    )


@built_once
def days_since_start() -> Column:
    """Return the number of calendar days from the spell's start date to the event."""
    return F.datediff(DAY, F.col("app_start_date").cast("date"))


def enrich_events(log: DataFrame, spells: DataFrame) -> DataFrame:
    """Return the events of the given spells, enriched with the spell columns and ``days_since_start``."""
    attributes = [column for column in spells.columns if column not in log.columns]
    enriched = lookup_join(
        log, spells.select("application_id", *attributes), ["application_id"]
    )
    return enriched.select(
        *log.columns, *attributes, days_since_start().alias("days_since_start")
    )


def spells_with_event(
    log: DataFrame, condition: Column, key: str = "application_id"
) -> DataFrame:
    """Return all events of the spells (or people, with ``key="ute_id"``) that have a matching event."""
    matching_keys = log.filter(condition).select(key).distinct()
    if key == "application_id":
        matching_keys = matching_keys.filter(F.col(key) != NO_SPELL)
    return lookup_join(log, matching_keys, [key], "left_semi").select(*log.columns)
