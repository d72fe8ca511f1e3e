"""Resident profiles built from the municipal employment office's spreadsheets."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import any_of, alias_columns
from spellwork.functions.dates import as_timestamp_ntz, parse_timestamp
from spellwork.functions.numbers import parse_sheet_id
from spellwork.functions.recodes import format_flag
from spellwork.operators.joins import lookup_join
from spellwork.sources.sheets import SCHOOLING_SHEET, WORK_SITUATION_SHEET

PROFILE_SHEETS = {"education": SCHOOLING_SHEET, "situation": WORK_SITUATION_SHEET}


def active_residents(
    residents: DataFrame,
    records: DataFrame,
    since: date,
    lookups: Mapping[str, str] = PROFILE_SHEETS,
) -> DataFrame:
    """Return residents with any row dated after ``since``, with their ``interactions``, age, sex and lookup values.

    ``lookups`` maps each output column to the sheet that supplies its latest value; ties resolve to the greatest
    value. ``ambiguous`` flags residents with multiple rows in any of those sheets. Both tables are unioned and
    aggregated once, so duplicate IDs cannot cause row fan-out.
    """
    resident_rows = residents.select(
        "id",
        parse_timestamp("data_insercao").alias("dated"),
        F.struct("idade", F.lower("sexo").alias("sexo")).alias("person"),
    )
    contacts = records.select(
        parse_sheet_id("id").alias("id"),
        parse_timestamp("ultima_data").alias("dated"),
        "sheet",
        "valor",
    )
    sheet_filters = {
        column: F.col("sheet") == sheet for column, sheet in lookups.items()
    }
    latest_values = {
        column: F.max(F.when(condition, F.struct("dated", "valor")))["valor"]
        for column, condition in sheet_filters.items()
    }
    return (
        resident_rows.unionByName(contacts, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.count_if(F.col("dated") > as_timestamp_ntz(since)).alias("interactions"),
            F.max(F.when(F.col("person").isNotNull(), F.struct("dated", "person")))[
                "person"
            ].alias("person"),
            *alias_columns(latest_values),
            any_of(
                F.count_if(condition) > 1 for condition in sheet_filters.values()
            ).alias("ambiguous"),
        )
        .filter(F.col("person").isNotNull() & (F.col("interactions") > 0))
        .select(
            "id", "interactions", "person.idade", "person.sexo", *lookups, "ambiguous"
        )
    )


def unmatched_records(residents: DataFrame, records: DataFrame) -> DataFrame:
    """Return records with no matching resident; ``problem`` indicates whether the ID is invalid or unknown."""
    keyed_records = records.withColumn("resident", parse_sheet_id("id"))
    resident_ids = residents.select(F.col("id").alias("resident")).distinct()
    problem = format_flag(
        F.col("resident").isNull(), yes="unusable_id", no="unknown_resident"
    )
    return lookup_join(keyed_records, resident_ids, ["resident"], "left_anti").select(
        *records.columns, problem.alias("problem")
    )
