"""Validation of repaired lines against their table's declared schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellwork.functions.columns import typed_literal, alias_columns
from spellwork.functions.delimited import split_fields
from spellwork.functions.numbers import is_integer
from spellwork.sources.layouts import Layout

LOADED = "loaded"
MALFORMED = "malformed"
DUPLICATE = "repeated"
# Field-level violations in priority order. If a line has several, the first listed is its rejection reason.
MISSING, NOT_INTEGER, TOO_WIDE = FIELD_FAULTS = ("missing", "not_integer", "too_wide")

_ALL_COLUMNS = "*"
_LAYOUTS_TYPE = "map<string, array<struct<name: string, type: string, width: int, required: boolean>>>"


def declared_fields(
    layouts: Mapping[str, Layout], key_column: str = "source"
) -> Column:
    """Look up the field definitions of the layout named in ``key_column``; return null if there is no match."""
    fields_by_source = {
        source: [field._asdict() for field in layout]
        for source, layout in layouts.items()
    }
    return F.try_element_at(typed_literal(fields_by_source, _LAYOUTS_TYPE), key_column)


def _constraint_violation(value: Column, field: Column) -> Column:
    in_range = (
        F.when(field["type"] == "int", value.try_cast("int"))
        .otherwise(value.try_cast("bigint"))
        .isNotNull()
    )
    violated_rule = (
        F.when(value.isNull(), F.when(field["required"], MISSING))
        .when(
            field["type"].isin("int", "bigint"),
            F.when(~(is_integer(value) & in_range), NOT_INTEGER),
        )
        .when(F.length(value) > field["width"], TOO_WIDE)
    )
    return F.struct(
        field["name"].alias("column_name"), violated_rule.alias("rule_name")
    )


def check_constraints(lines: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Parse and validate each line, adding ``fields``, ``faults`` and ``status`` columns.

    A line with a stray quote or the wrong number of fields is malformed, and its ``fields`` and ``faults`` are null.
    Otherwise ``faults`` lists each column that violates a constraint, and a line with no violations is ``loaded``.
    """
    expected = declared_fields(layouts)
    status = F.when(F.col("faults").isNull(), MALFORMED)
    for rule in FIELD_FAULTS:
        status = status.when(F.array_contains("faults.rule_name", rule), rule)
    return (
        lines.withColumn("fields", split_fields("line_text"))
        .withColumn(
            "fields",
            F.when(F.array_size("fields") == F.array_size(expected), F.col("fields")),
        )
        .withColumn(
            "faults",
            F.filter(
                F.zip_with("fields", expected, _constraint_violation),
                lambda f: f["rule_name"].isNotNull(),
            ),
        )
        .withColumn("status", status.otherwise(LOADED))
    )


def constraint_report(lines: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Count violations by source, column and rule, along with the number of lines read.

    Malformed lines and duplicates (excluding the first occurrence) are counted under the column ``*``.
    """

    def build_entry(
        column: Column | str, rule: Column | str, violations: Column
    ) -> Column:
        return F.struct(
            *alias_columns(
                {"column_name": column, "rule_name": rule, "violations": violations}
            )
        )

    # Lines with identical fields have identical violations. Group by a hash of the fields to reduce shuffle size.
    fields_hash = F.unhex(F.sha2(F.to_json("fields"), 256))
    distinct_lines = (
        check_constraints(lines, layouts)
        .groupBy("source", fields_hash, "faults")
        .count()
    )
    count = F.col("count")
    malformed_entry = F.when(
        F.col("faults").isNull(), build_entry(_ALL_COLUMNS, MALFORMED, count)
    )
    entries = F.concat(
        F.array(
            build_entry(_ALL_COLUMNS, "read", count),
            malformed_entry.otherwise(build_entry(_ALL_COLUMNS, DUPLICATE, count - 1)),
        ),
        F.transform(
            F.coalesce("faults", F.array()),
            lambda f: build_entry(f["column_name"], f["rule_name"], count),
        ),
    )
    totals = (
        distinct_lines.select("source", F.inline(entries))
        .groupBy("source", "column_name", "rule_name")
        .agg(F.sum("violations").alias("violations"))
    )
    is_line_count = F.col("rule_name") == "read"
    lines_read = F.max(F.when(is_line_count, F.col("violations"))).over(
        Window.partitionBy("source")
    )
    return totals.withColumn("lines_read", lines_read).filter(
        ~is_line_count & (F.col("violations") > 0)
    )
