"""Load data deliveries into a stored event log, either as a full load from raw files or incrementally."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spellwork.functions.columns import any_of
from spellwork.journeys.events import (
    LOG_SCHEMA,
    assign_spell_ids,
    build_event_log,
    day_number,
    is_type,
    read_published_log,
    union_event_tables,
)
from spellwork.operators.joins import small_lookup_join
from spellwork.operators.quality import DataIntegrityError, require_unique
from spellwork.operators.skew import estimate_num_tasks
from spellwork.runtime import run_concurrently, stage
from spellwork.sources.publishing import UpsertTable, VersionedFolder
from spellwork.sources.tables import ParquetTables
from spellwork.sources.upload import load_register
from spellwork.vocabulary import APPLICATION, EVENT_TYPES

EVENT_LOG = "event_log"

_SOURCE_ROW_KEY = ("movement_type", "movement_index")
_STORED_LOG_SCHEMA = f"{LOG_SCHEMA}, delivery int, first_application_id bigint"


def ingest_with_event_log(
    raw_lines: DataFrame, path: str, last_keys: Mapping[str, int] | None = None
) -> ParquetTables:
    """Load raw export lines into the register tables, build the ``event_log`` and publish them atomically.

    A failed run publishes nothing, and a retry starts from scratch and generates the same keys.
    If the delivery will be merged into a stored log, pass that log's ``last_keys`` to continue its key sequences.
    """
    spark = raw_lines.sparkSession
    with VersionedFolder(spark, path).publish() as version:
        tables = ParquetTables(spark, version)
        load_register(raw_lines, tables, last_keys)
        tables.append(
            EVENT_LOG,
            build_event_log({name: tables.scan(name) for name in EVENT_TYPES}),
        )
    return tables


class IncrementalEventLog:
    """A stored event log built incrementally from numbered deliveries, always equivalent to a full rebuild.

    Each event also records its ``delivery`` and the ``first_application_id`` assigned when it was ingested.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(_STORED_LOG_SCHEMA)
        self._table = UpsertTable(
            spark, path, schema, _SOURCE_ROW_KEY, partition_by=["movement_type"]
        )

    def merged(self) -> list[int]:
        """Return the numbers of the deliveries merged so far, in order."""
        return [int(batch) for batch in self._table.batches()]

    def read(self) -> DataFrame:
        return self._table.read()

    def last_keys(self) -> dict[str, int]:
        """Return the highest stored key for each register table."""
        return dict(
            self._table.history()
            .groupBy("movement_type")
            .max("movement_index")
            .collect()
        )

    def merge(self, delivery: int, tables: Mapping[str, DataFrame]) -> bool:
        """Upsert new rows from register tables keyed by event type. Skip an already merged delivery and return False.

        A delivery that reuses a table's key is rejected. Only new events and existing events reassigned
        to a late-arriving registration are written.
        """
        merged_deliveries = self.merged()
        if delivery in merged_deliveries:
            return False
        null_id = F.lit(None).cast("long")
        events = (
            union_event_tables(tables)
            .withColumns(
                {
                    "delivery": F.lit(delivery),
                    "application_id": null_id,
                    "first_application_id": null_id,
                }
            )
            .drop("date_text", "anomes")
        )
        events = new_events = stage(events)
        num_partitions = max(estimate_num_tasks(new_events), 1)
        jobs = [
            lambda: require_unique(
                new_events.select(*_SOURCE_ROW_KEY).repartition(
                    num_partitions, *_SOURCE_ROW_KEY
                ),
                _SOURCE_ROW_KEY,
            )
        ]
        if merged_deliveries:
            jobs += [
                lambda: self._require_new_keys(new_events),
                lambda: stage(self._events_that_matter(new_events)),
            ]
        *_, stored_events = run_concurrently(new_events.sparkSession, *jobs)
        if merged_deliveries:
            events = new_events.unionByName(stored_events)
        changes = (
            assign_spell_ids(
                events.withColumnRenamed("application_id", "stored_id"), num_partitions
            )
            .filter(~F.col("application_id").eqNullSafe(F.col("stored_id")))
            .withColumn(
                "first_application_id",
                F.coalesce("first_application_id", "application_id"),
            )
        )
        return self._table.upsert(
            changes, str(delivery), is_update=F.isnotnull("stored_id")
        )

    def _require_new_keys(self, new_events: DataFrame) -> None:
        # Keys mostly increase across deliveries, so these lower bounds let the scan skip nearly all stored rows.
        min_keys = new_events.groupBy("movement_type").min("movement_index").collect()
        in_key_range = any_of(
            is_type(event_type) & (F.col("movement_index") >= key)
            for event_type, key in min_keys
        )
        stored_keys = (
            self._table.history().filter(in_key_range).select(*_SOURCE_ROW_KEY)
        )
        if duplicate := stored_keys.join(
            new_events, list(_SOURCE_ROW_KEY), "left_semi"
        ).first():
            raise DataIntegrityError(
                f"The delivery uses the key {duplicate.asDict()} again; upload it after the stored log."
            )

    def _events_that_matter(self, new_events: DataFrame) -> DataFrame:
        # Assigning new events requires each person's stored registrations, which have their own partition. Other
        # stored events can only be reassigned if dated on or after a new registration for the same person.
        registrations = (
            self._table.history()
            .filter(is_type(APPLICATION))
            .select(*new_events.columns)
        )
        matched_registrations = small_lookup_join(
            registrations, stage(new_events.select("ute_id").distinct()), ["ute_id"]
        )
        earliest_new_starts = (
            new_events.filter(is_type(APPLICATION))
            .groupBy("ute_id")
            .agg(F.min(day_number()).alias("registers_on"))
        )
        # Most registrations are later than all of the person's stored events. Excluding them keeps the lookup
        # small enough to avoid shuffling the stored log.
        other_events = self._table.history().filter(~is_type(APPLICATION))
        last_event_days = other_events.groupBy("ute_id").agg(
            F.max(day_number()).alias("last_day")
        )
        late_starts = (
            earliest_new_starts.join(last_event_days, "ute_id")
            .filter(F.col("registers_on") <= F.col("last_day"))
            .drop("last_day")
        )
        reassignable_events = small_lookup_join(
            other_events, stage(late_starts), ["ute_id"]
        ).filter(day_number() >= F.col("registers_on"))
        return matched_registrations.unionByName(
            self._table.current(stage(reassignable_events))
        )


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the event log at ``path``, whether it was published in full or merged incrementally."""
    incremental = IncrementalEventLog(spark, path)
    return (
        incremental.read() if incremental.merged() else read_published_log(spark, path)
    )
