"""Load manually maintained municipal CSV sheets into typed tables, tracking the outcome of every line.

Notes in these sheets are free text and may span lines, even when they are unquoted or lack a closing quote.
A standard CSV reader could consume subsequent rows as part of such a note, so records are assembled here:

- A line starts a record (its ``head``) if it begins with an id and either has all its fields or ends inside quotes.
- An open quoted field extends to the first line that closes it, but never into the next record start.
- Any other line is a separate record. A text fragment directly after an unquoted note marks that note as truncated.
"""

from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import typed_literal, null_as_false
from spellwork.functions.delimited import split_fields
from spellwork.functions.numbers import parse_sheet_id
from spellwork.operators.joins import lookup_join
from spellwork.operators.ordered import forward_fill, scan
from spellwork.operators.quality import DataIntegrityError
from spellwork.runtime import parallel_map, materialize, materialize_partitioned
from spellwork.sources.constraints import LOADED, TOO_WIDE, declared_fields
from spellwork.sources.layouts import Field, Layout
from spellwork.sources.publishing import VersionedFolder
from spellwork.sources.tables import ParquetTables
from spellwork.sources.upload import RECEIPTS

SCHOOLING_SHEET = "escolaridade"
WORK_SITUATION_SHEET = "situacao_face_trabalho"

QUARANTINE = "set_aside"
HEADER, BLANK = "header", "blank"
UNKNOWN_SHEET = "unknown_sheet"
MALFORMED_QUOTES = "broken_quotes"
WRONG_FIELD_COUNT = "wrong_field_count"
TRUNCATED_BY_LINE_BREAK = "cut_by_line_break"
INVALID_REQUIRED_FIELD = "unusable_required_field"

_SPARK_TYPES = {"integer": "bigint", "text": "string"}
_RECEIPT_COLUMNS = ("file_name", "line_no", "sheet", "n_lines", "status")


def build_sheet_layouts(columns_df: DataFrame) -> dict[str, Layout]:
    """Build each sheet's layout from a DataFrame with the ``sheet_layout`` schema and one row per declared column."""
    column_specs = sorted(
        columns_df.distinct().collect(), key=lambda spec: (spec.sheet, spec.column_no)
    )
    if unknown_types := {spec.data_type for spec in column_specs} - set(_SPARK_TYPES):
        raise ValueError(
            f"Sheet columns must be of the types {sorted(_SPARK_TYPES)}, but some are {sorted(unknown_types)}."
        )
    return {
        sheet: [
            Field(
                spec.column_name,
                _SPARK_TYPES[spec.data_type],
                spec.max_width,
                spec.required,
            )
            for spec in sheet_specs
        ]
        for sheet, sheet_specs in groupby(column_specs, lambda spec: spec.sheet)
    }


def read_records(lines_df: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Merge lines (``file_name``, ``line_no``, ``line_text``) into records and assign each a validation ``status``.

    Each record has its starting ``line_no``, ``n_lines``, ``record_text`` and, if valid, its parsed ``fields``.
    A file's sheet is its name up to the first hyphen, and its first line is its header.
    """
    field_specs = declared_fields(layouts, "sheet")
    fields = F.col("fields")

    def is_invalid_required_field(value: Column, field: Column) -> Column:
        is_missing = F.when(field["type"] == "string", value.isNull()).otherwise(
            _parse_integer(value).isNull()
        )
        return field["required"] & is_missing

    status = (
        F.when(field_specs.isNull(), UNKNOWN_SHEET)
        .when(F.col("is_header"), HEADER)
        .when(F.col("record_text").rlike(r"\A[ ,]*\z"), BLANK)
        .when(fields.isNull(), MALFORMED_QUOTES)
        .when(F.array_size(fields) != F.array_size(field_specs), WRONG_FIELD_COUNT)
        .when(
            F.col("precedes_loose_text") & F.col("record_text").rlike(r'[^",]\z'),
            TRUNCATED_BY_LINE_BREAK,
        )
        .when(
            F.array_max(F.zip_with(fields, field_specs, is_invalid_required_field)),
            INVALID_REQUIRED_FIELD,
        )
        .when(
            F.array_max(
                F.zip_with(
                    fields,
                    field_specs,
                    lambda value, field: F.length(value) > field.width,
                )
            ),
            TOO_WIDE,
        )
        .otherwise(LOADED)
    )
    records_df = _merge_multiline_records(
        lines_df, F.array_size(field_specs)
    ).withColumn("fields", split_fields("record_text"))
    loaded_fields = F.when(F.col("status") == LOADED, fields).alias("fields")
    return records_df.withColumn("status", status).select(
        *_RECEIPT_COLUMNS, "record_text", loaded_fields
    )


def load_sheets(
    lines_df: DataFrame, layouts: Mapping[str, Layout], path: str
) -> ParquetTables:
    """Load the sheet lines and atomically replace the tables published at ``path``.

    Each sheet produces a table with its own layout. Optional numbers that can't be parsed become null, and their
    raw text is kept in the ``unreadable`` map. The ``set_aside`` quarantine table holds the rejected records of all
    sheets with their text, and the ``receipts`` audit table holds the load status of every record.
    """
    spark = lines_df.sparkSession
    status = F.col("status")
    records_df = read_records(lines_df, layouts).withColumn(
        "table", F.when(status == LOADED, F.col("sheet"))
    )
    staged_df = materialize_partitioned(
        records_df.withColumn(
            "record_text", F.when(status != LOADED, F.col("record_text"))
        ),
        "table",
    )
    outputs = {
        sheet: _cast_to_layout(staged_df.filter(F.col("table") == sheet), layout)
        for sheet, layout in layouts.items()
    }
    outputs[QUARANTINE] = staged_df.filter(~status.isin(LOADED, HEADER, BLANK)).select(
        *_RECEIPT_COLUMNS, "record_text"
    )
    outputs[RECEIPTS] = staged_df.select(
        *_RECEIPT_COLUMNS, _parse_integer(F.get("fields", 0)).alias("id")
    )
    with VersionedFolder(spark, path).publish() as version_path:
        tables = ParquetTables(spark, version_path, layouts={})
        parallel_map(spark, lambda name: tables.append(name, outputs[name]), outputs)
        input_count = lines_df.count()
        output_count = tables.scan(RECEIPTS).agg(F.sum("n_lines")).first()[0] or 0
        if output_count != input_count:
            raise DataIntegrityError(
                f"{input_count} lines were read, but the records have {output_count}."
            )
    return tables


def _merge_multiline_records(lines_df: DataFrame, n_columns: Column) -> DataFrame:
    """Merge lines into records. Files are scanned in slices to handle skew, and lines are only collected per record."""
    text = F.col("line_text")
    line_no = F.col("line_no")
    has_id = text.rlike(r'\A"? *[0-9]+(?:\.0)? *"?,')
    n_fields = F.array_size(split_fields(text))
    can_start_record = has_id | text.startswith(",")
    classified_df = lines_df.select(
        "file_name",
        "line_no",
        F.substring_index("file_name", "-", 1).alias("sheet"),
        F.regexp_replace(text, r"\r\z", "").alias("line_text"),
    ).withColumns(
        {
            "opens": can_start_record
            & split_fields(F.concat(text, F.lit('"'))).isNotNull(),
            "closes": split_fields(F.concat(F.lit('"'), text)).isNotNull(),
            "is_whole": null_as_false(
                can_start_record
                & (
                    F.coalesce(n_fields, F.regexp_count(text, F.lit(",")) + 1)
                    >= n_columns
                )
            ),
            "is_loose": ~can_start_record
            & (text != "")
            & ~n_fields.eqNullSafe(n_columns),
        }
    )
    record_start = forward_fill(F.when(F.col("opens") | F.col("is_whole"), line_no))
    header_hash = forward_fill(F.when(line_no == 1, F.xxhash64(text)))
    annotated_df = scan(
        classified_df, ["file_name"], ["line_no"], head=record_start, header=header_hash
    )
    matches_header = F.col("header") == F.xxhash64(text)
    annotated_df = materialize(
        annotated_df.withColumns(
            {"head": F.coalesce("head", line_no), "header": matches_header}
        )
    )

    first_closing_line = F.min(
        F.when(F.col("closes") & (line_no > F.col("head")), line_no)
    )
    record_bounds_df = annotated_df.groupBy("file_name", "head").agg(
        F.coalesce(F.when(F.bool_or("opens"), first_closing_line), "head").alias(
            "last_line"
        ),
        F.bool_or(F.col("is_loose") & (line_no == F.col("head") + 1)).alias(
            "precedes_loose_text"
        ),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct(line_no, text)))["line_text"]
    return (
        lookup_join(annotated_df, record_bounds_df, ["file_name", "head"])
        .groupBy(
            "file_name", "sheet", "head", F.when(line_no > F.col("last_line"), line_no)
        )
        .agg(
            F.min(line_no).alias("line_no"),
            F.count("*").alias("n_lines"),
            F.array_join(sorted_lines, "\n").alias("record_text"),
            F.bool_and("header").alias("is_header"),
            F.bool_and(F.col("precedes_loose_text") & (line_no == F.col("head"))).alias(
                "precedes_loose_text"
            ),
        )
    )


def _parse_integer(text: Column) -> Column:
    return F.coalesce(parse_sheet_id(text), text.try_cast("bigint"))


def _cast_to_layout(records_df: DataFrame, layout: Layout) -> DataFrame:
    numeric_indices = {
        field.name: index
        for index, field in enumerate(layout)
        if field.type != "string"
    }
    raw_values = F.transform_values(
        typed_literal(numeric_indices, "map<string, int>"),
        lambda _, index: F.col("fields")[index],
    )
    invalid_values = F.map_filter(
        raw_values, lambda _, text: text.isNotNull() & _parse_integer(text).isNull()
    )
    select_exprs = [
        f"{'numbers' if field.name in numeric_indices else 'fields'}[{index}]"
        for index, field in enumerate(layout)
    ]
    return (
        records_df.withColumns(
            {
                "numbers": F.transform("fields", _parse_integer),
                "unreadable": invalid_values,
            }
        )
        .selectExpr(*select_exprs, "unreadable")
        .toDF(*[field.name for field in layout], "unreadable")
    )
