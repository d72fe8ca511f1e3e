"""Load a delivery of export files into the six typed register tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellwork.functions.columns import typed_literal
from spellwork.operators.frames import union_all
from spellwork.operators.joins import small_lookup_join
from spellwork.operators.ordered import running_sum, scan
from spellwork.operators.quality import DataIntegrityError
from spellwork.runtime import parallel_map, materialize, materialize_partitioned
from spellwork.sources.constraints import LOADED, check_constraints
from spellwork.sources.exports import Delivery
from spellwork.sources.layouts import EXPORT_LAYOUTS
from spellwork.sources.publishing import VersionedFolder
from spellwork.sources.tables import ParquetTables

QUARANTINE = "quarantine"
RECEIPTS = "receipts"

_LINE_COLUMNS = ("file_name", "line_no", "source", "status")
_LINES_PER_BLOCK = 10_000


def upload_register(raw_lines_df: DataFrame, path: str) -> ParquetTables:
    """Atomically replace the register published at ``path`` with the tables written by ``load_register``."""
    spark = raw_lines_df.sparkSession
    with VersionedFolder(spark, path).publish() as version_path:
        tables = ParquetTables(spark, version_path)
        load_register(raw_lines_df, tables)
    return tables


def load_register(
    raw_lines_df: DataFrame,
    tables: ParquetTables,
    last_keys: Mapping[str, int] | None = None,
) -> None:
    """Write the six register tables, ``quarantine`` (rejected lines) and ``receipts`` (audit log) to a new folder.

    Loaded rows get sequential surrogate keys per table, ordered by file name and line number, so reruns are
    deterministic. Keys start at 1, or after the table's entry in ``last_keys``. ``receipts`` has one row per
    data line, with its status and, if loaded, its key.
    """
    lines_df = Delivery(raw_lines_df, list(EXPORT_LAYOUTS)).data_lines()
    keyed_df = _stage_with_surrogate_keys(
        check_constraints(lines_df, EXPORT_LAYOUTS), last_keys or {}
    )
    outputs = {
        source: _cast_to_layout(keyed_df.filter(_is_loaded()), source)
        for source in EXPORT_LAYOUTS
    }
    outputs[QUARANTINE] = keyed_df.filter(~_is_loaded()).select(
        *_LINE_COLUMNS, "line_text"
    )
    outputs[RECEIPTS] = keyed_df.select(
        *_LINE_COLUMNS,
        "table_index",
        _get_field("anomes").cast("int").alias("anomes"),
        _get_field("ute_id").cast("bigint").alias("ute_id"),
    )
    parallel_map(tables.spark, lambda name: tables.append(name, outputs[name]), outputs)

    written_df = union_all(
        tables.scan(name).select() for name in [*EXPORT_LAYOUTS, QUARANTINE]
    )
    input_count, output_count = parallel_map(
        tables.spark, lambda df: df.count(), [lines_df, written_df]
    )
    if output_count != input_count:
        raise DataIntegrityError(
            f"{input_count} lines were read, but {output_count} were loaded or rejected."
        )


def _is_loaded() -> Column:
    return F.col("status") == LOADED


def _stage_with_surrogate_keys(
    validated_df: DataFrame, last_keys: Mapping[str, int]
) -> DataFrame:
    """Stage the validated lines partitioned by source, and assign a ``table_index`` to each loaded line.

    Lines are numbered within fixed-size blocks, so window partitions stay bounded regardless of file size.
    Offsets come from a running sum of block counts per source, which avoids sorting all of a source's lines.
    """
    block_keys = ["source", "file_name", "block"]
    window = (
        Window.partitionBy(*block_keys)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    projected_df = validated_df.select(
        *_LINE_COLUMNS,
        F.floor(F.col("line_no") / _LINES_PER_BLOCK).alias("block"),
        F.when(_is_loaded(), F.col("fields")).alias("fields"),
        F.when(~_is_loaded(), F.col("line_text")).alias("line_text"),
    )
    staged_df = materialize_partitioned(
        projected_df.withColumn("place", F.count_if(_is_loaded()).over(window)),
        "source",
    )
    block_sizes_df = staged_df.groupBy(*block_keys).agg(F.max("place").alias("size"))
    running_totals_df = scan(
        block_sizes_df, ["source"], ["file_name", "block"], reached=running_sum("size")
    )
    offsets_df = materialize(
        running_totals_df.select(
            *block_keys, (F.col("reached") - F.col("size")).alias("offset")
        )
    )
    last_key = F.coalesce(
        F.try_element_at(
            typed_literal(dict(last_keys), "map<string, bigint>"), "source"
        ),
        F.lit(0),
    )
    surrogate_key = F.when(_is_loaded(), last_key + F.col("offset") + F.col("place"))
    return small_lookup_join(staged_df, offsets_df, block_keys).withColumn(
        "table_index", surrogate_key
    )


def _cast_to_layout(loaded_df: DataFrame, source: str) -> DataFrame:
    layout = EXPORT_LAYOUTS[source]
    cast_exprs = [
        f"CAST(fields[{index}] AS {field.type}) AS {field.name}"
        for index, field in enumerate(layout)
    ]
    return loaded_df.filter(F.col("source") == source).selectExpr(
        "table_index", *cast_exprs
    )


def _get_field(name: str) -> Column:
    index_by_source = {
        source: [field.name for field in layout].index(name)
        for source, layout in EXPORT_LAYOUTS.items()
    }
    return F.get(
        "fields", typed_literal(index_by_source, "map<string, int>")[F.col("source")]
    )
