"""Streaming jobs that read the register tables in micro-batches of up to ``batch_bytes`` per table.

Pass the ``output_dir`` of a previous run to resume it and process the files that have arrived since.
"""

from pyspark.sql import DataFrame, SparkSession

from spellwork.features.inputs import FeatureSettings
from spellwork.journeys.cleaning import clean_spells
from spellwork.journeys.events import union_event_tables
from spellwork.journeys.register import Register
from spellwork.models.scorer import Scorer
from spellwork.operators.filters import filter_time_range
from spellwork.plans.standard import REGISTRATION_SPLIT
from spellwork.runtime import new_work_dir
from spellwork.sources.publishing import VersionedFolder
from spellwork.sources.tables import ParquetTables
from spellwork.streaming import aggregates
from spellwork.streaming.sinks import append_stream, upsert_stream
from spellwork.streaming.sources import MAX_BATCH_BYTES, stream_table
from spellwork.vocabulary import APPLICATION, CONVOCATION, EXIT_TYPES


def _read_stream(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int
) -> DataFrame:
    return stream_table(
        spark, table_name, ParquetTables(spark, data_dir).path(table_name), batch_bytes
    )


def stream_monthly_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Upsert monthly counts of new spells from the registration stream."""
    intake = aggregates.intake_by_month(
        _read_stream(spark, data_dir, APPLICATION, batch_bytes)
    )
    return upsert_stream(
        intake,
        ["start_year", "start_month"],
        output_dir or new_work_dir(spark, "monthly-intake"),
    )


def stream_spell_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Upsert each person's current spell and status from the registration, cancellation and interview streams."""
    streams = {
        name: _read_stream(spark, data_dir, name, batch_bytes)
        for name in (APPLICATION, *EXIT_TYPES)
    }
    status = aggregates.spell_status(union_event_tables(streams))
    return upsert_stream(
        status, ["ute_id"], output_dir or new_work_dir(spark, "spell-status")
    )


def stream_distinct_convocations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Deduplicate re-sent records in the convocation stream."""
    path = output_dir or new_work_dir(spark, "distinct-convocations")
    convocations = _read_stream(spark, data_dir, CONVOCATION, batch_bytes)
    deduplicated = upsert_stream(
        aggregates.deduplicate_resent_rows(convocations),
        aggregates.get_dedup_columns(convocations),
        path,
    )
    return deduplicated.select(
        "first_index", "first_anomes", "ute_id", "convocatoria_em", "copies"
    )
