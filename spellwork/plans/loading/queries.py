"""Ingest raw export lines into keyed register tables and publish the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellwork.functions.columns import all_of
from spellwork.journeys.deliveries import (
    EVENT_LOG,
    IncrementalEventLog,
    ingest_with_event_log,
)
from spellwork.journeys.events import publish_event_log
from spellwork.journeys.register import Register
from spellwork.runtime import new_work_dir
from spellwork.sources.constraints import constraint_report
from spellwork.sources.exports import Delivery, publish_repaired_files
from spellwork.sources.inference import infer_table_schema
from spellwork.sources.layouts import EXPORT_LAYOUTS
from spellwork.sources.tables import read_table
from spellwork.sources.upload import RECEIPTS, upload_register
from spellwork.vocabulary import EVENT_TYPES

# Last reporting month (inclusive) of each register delivery. The final delivery is open-ended and not listed.
_DELIVERY_END_PERIODS = (201412, 201512, 201612)


def export_files_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert Latin-1 export files to repaired UTF-8 CSV files, one directory per source, and return their lines."""
    raw_lines = read_table(spark, data_dir, "export_line")
    return publish_repaired_files(
        raw_lines, output_dir or new_work_dir(spark, "repaired-exports")
    )


def export_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a table schema for each delivered source from its header and values."""
    return infer_table_schema(read_table(spark, data_dir, "export_line"))


def export_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a delivery's violation counts per column and declared constraint, for the data provider."""
    lines = Delivery(
        read_table(spark, data_dir, "export_line"), list(EXPORT_LAYOUTS)
    ).data_lines()
    return constraint_report(lines, EXPORT_LAYOUTS)


def register_upload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a delivery into six typed, keyed tables and return each line's load status or rejection reason."""
    raw_lines = read_table(spark, data_dir, "export_line")
    return upload_register(
        raw_lines, output_dir or new_work_dir(spark, "register")
    ).scan(RECEIPTS)


def files_to_event_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run end-to-end ingestion from raw export lines to keyed register tables, and return their event log."""
    raw_lines = read_table(spark, data_dir, "export_line")
    return ingest_with_event_log(
        raw_lines, output_dir or new_work_dir(spark, "register")
    ).scan(EVENT_LOG)


def event_log_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the six register tables into one log, link each event to its spell and overwrite the published log."""
    event_log = Register.in_folder(spark, data_dir).event_log()
    return publish_event_log(event_log, output_dir or new_work_dir(spark, "event-log"))


def event_log_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge register deliveries into a stored event log, resuming after the last merged delivery."""
    event_log = IncrementalEventLog(
        spark, output_dir or new_work_dir(spark, "event-log")
    )
    tables = {name: read_table(spark, data_dir, name) for name in EVENT_TYPES}
    for delivery_idx in range(len(_DELIVERY_END_PERIODS) + 1):
        lower_bounds = [
            F.col("anomes") > end for end in _DELIVERY_END_PERIODS[:delivery_idx]
        ]
        in_delivery = all_of(
            [
                *lower_bounds,
                *[
                    F.col("anomes") <= end
                    for end in _DELIVERY_END_PERIODS[delivery_idx:]
                ],
            ]
        )
        event_log.merge(
            delivery_idx + 1,
            {name: table.filter(in_delivery) for name, table in tables.items()},
        )
    return event_log.read()
