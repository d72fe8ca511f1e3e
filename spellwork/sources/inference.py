"""Infer table schemas from the values in export files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import typed_literal, alias_columns
from spellwork.functions.dates import parse_timestamp
from spellwork.functions.delimited import column_names, split_fields
from spellwork.functions.numbers import is_decimal, is_integer
from spellwork.operators.frames import create_local_dataframe
from spellwork.sources.exports import EXPORT_SOURCES, Delivery


def infer_table_schema(
    raw_lines_df: DataFrame, sources: Sequence[str] = EXPORT_SOURCES
) -> DataFrame:
    """Return each source column's cleaned name and its type, width and nullability, inferred from all its values.

    Column names come from the source's first header. Lines that are malformed, or whose field count differs
    from the header's, are ignored.
    """
    delivery = Delivery(raw_lines_df, sources)
    headers = dict(
        delivery.headers().select("source", column_names("line_text")).collect()
    )
    columns_df = create_local_dataframe(
        raw_lines_df.sparkSession,
        [
            (source, column_no, name)
            for source in headers
            for column_no, name in enumerate(headers[source], start=1)
        ],
        "source string, column_no int, column_name string",
    )
    field_count = typed_literal(
        {source: len(header) for source, header in headers.items()}, "map<string, int>"
    )[F.col("source")]
    value = F.col("value")
    # Ordered by precedence, with the narrowest type first.
    type_checks = {
        "integer": is_integer(value),
        "number": is_decimal(value),
        "time": parse_timestamp(value).isNotNull(),
    }
    profile_df = (
        delivery.data_lines()
        .withColumn("fields", split_fields("line_text"))
        .select(
            "source",
            F.posexplode(
                F.when(F.array_size("fields") == field_count, F.col("fields"))
            ).alias("pos", "value"),
        )
        .groupBy("source", (F.col("pos") + 1).alias("column_no"))
        .agg(
            F.count(value).alias("n_values"),
            *alias_columns(
                {
                    f"n_{type_name}": F.count_if(condition)
                    for type_name, condition in type_checks.items()
                }
            ),
            F.max(F.length(value)).alias("max_width"),
            F.bool_or(value.isNull()).alias("has_nulls"),
        )
    )
    inferred_type = F.when(F.col("n_values") == 0, "text")
    for type_name in type_checks:
        inferred_type = inferred_type.when(
            F.col(f"n_{type_name}") == F.col("n_values"), type_name
        )
    return (
        columns_df.join(profile_df, ["source", "column_no"], "left")
        .fillna(0)
        .fillna(False)
        .select(
            *columns_df.columns,
            "n_values",
            *[f"n_{type_name}" for type_name in type_checks],
            inferred_type.otherwise("text").alias("inferred_type"),
            "max_width",
            "has_nulls",
        )
    )
