"""Queries for active residents, municipal data quality and comparisons with the centre's registrants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellwork.functions.recodes import recode
from spellwork.journeys.register import Register
from spellwork.journeys.residents import active_residents, unmatched_records
from spellwork.operators.counting import share_within_group
from spellwork.operators.distributions import Bins, histogram
from spellwork.operators.quality import null_profile
from spellwork.plans.standard import unemployed_applications
from spellwork.runtime import new_work_dir
from spellwork.sources.publishing import overwrite_table
from spellwork.sources.sheets import load_sheets, build_sheet_layouts
from spellwork.sources.tables import read_table
from spellwork.sources.upload import RECEIPTS

ACTIVE_SINCE = date(2016, 1, 1)

# Standardized education levels that both sources can distinguish, mapped to each source's raw values.
_TOWN_EDUCATION_LEVELS = {
    "<12": [
        "02.º ano",
        "04.º ano",
        "06.º ano",
        "07.º ano",
        "08.º ano",
        "09.º ano",
        "10.º ano",
        "9º ano",
        "9ºano",
    ],
    "12": ["11.º ano", "12.º ano geral", "12º ano"],
    "Bachelors": [
        "12.º ano tecnico-profissional",
        "Curso de especializacao tecnologica",
        "Bacharelato",
        "Licenciatura",
        "Licenciatura Servico Social",
    ],
    "Masters+": ["Mestrado", "Pos-graduacao", "Doutoramento"],
}
_CENTRE_EDUCATION_LEVELS = {
    "<12": ["NS", "SL", "04", "06", "09"],
    "12": ["11", "12"],
    "Bachelors": ["BM", "LC"],
    "Masters+": ["PS", "MT"],
    "doctoral": ["DT"],
}


def _read_municipal_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "municipe"), read_table(
        spark, data_dir, "municipal_record"
    )


def municipal_sheets_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw sheets into typed tables using their schemas; return each record's load status or rejection reason."""
    lines, columns = (
        read_table(spark, data_dir, name) for name in ("sheet_line", "sheet_layout")
    )
    return load_sheets(
        lines, build_sheet_layouts(columns), output_dir or new_work_dir(spark, "sheets")
    ).scan(RECEIPTS)


def unmatched_town_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return municipal records whose ID is invalid or matches no resident, for the office to correct."""
    return unmatched_records(*_read_municipal_tables(spark, data_dir))


def active_resident_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return residents active since 2016, with their contacts, education and employment status.

    Records that match no resident are published to ``output_dir``.
    """
    overwrite_table(
        unmatched_town_records(spark, data_dir),
        output_dir or new_work_dir(spark, "unmatched-records"),
    )
    return active_residents(*_read_municipal_tables(spark, data_dir), ACTIVE_SINCE)


def active_resident_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an age histogram of active residents by sex, in five-year bins from 15 to 70."""
    residents = active_residents(*_read_municipal_tables(spark, data_dir), ACTIVE_SINCE)
    bins = histogram(
        residents, {"idade": Bins(11, 15, 70)}, "sexo", ["feminino", "masculino"]
    )
    return bins.select(
        "sexo", F.col("bin_start").cast("int"), F.col("n").alias("residents"), "density"
    )


def resident_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each column of the residents table."""
    return null_profile(read_table(spark, data_dir, "municipe"))


def education_mix_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare education levels by sex between the town's active residents and the centre's unemployed registrants."""
    town_df = active_residents(
        *_read_municipal_tables(spark, data_dir), ACTIVE_SINCE
    ).select(
        F.lit("town").alias("source"),
        recode("sexo", {"F": ["feminino"], "M": ["masculino"]}).alias("sex"),
        recode("education", _TOWN_EDUCATION_LEVELS).alias("education_level"),
    )
    centre_df = unemployed_applications(Register.in_folder(spark, data_dir)).select(
        F.lit("centre").alias("source"),
        recode("sexo", {"F": ["F"], "M": ["M"]}).alias("sex"),
        recode("chabilitacao_escolar", _CENTRE_EDUCATION_LEVELS).alias(
            "education_level"
        ),
    )
    records = town_df.unionByName(centre_df).dropna()
    return share_within_group(
        records, ["source", "sex"], "education_level", share="level_share"
    )
