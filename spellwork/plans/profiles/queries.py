"""Queries that profile registrant demographics, spell durations, interventions and exits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellwork.features import static
from spellwork.features.history import prior_spells_in_window
from spellwork.functions.columns import alias_columns
from spellwork.functions.dates import period_year
from spellwork.functions.numbers import parse_quantity
from spellwork.functions.recodes import bucketize
from spellwork.journeys import progress
from spellwork.journeys.caseload import CONTACT_TYPES, monthly_caseload
from spellwork.journeys.cleaning import SPELL_COLUMNS
from spellwork.journeys.deliveries import read_event_log
from spellwork.journeys.events import DAY, is_placement, is_type, publish_event_log
from spellwork.journeys.register import Register
from spellwork.operators import counting, distributions
from spellwork.operators.distributions import Bins
from spellwork.plans.standard import (
    LAST_FOLLOWED_START,
    LTU_RATE_COLUMNS,
    REGISTRANT_ATTRIBUTES,
    spells_with_full_follow_up,
    spells_with_duration,
    started_by,
    unemployed_applications,
)
from spellwork.runtime import materialize, new_work_dir
from spellwork.sources.publishing import VersionedFolder
from spellwork.vocabulary import (
    APPLICATION,
    CANCELLATION,
    CONVOCATION,
    FIRST_REGISTRATION,
    INTERVENTION,
    INTERVIEW,
)

# Education codes in report order, and age bands with their exclusive upper bounds.
_EDUCATION_CODES = (
    "NS",
    "SL",
    "04",
    "06",
    "09",
    "11",
    "12",
    "PS",
    "LC",
    "BM",
    "MT",
    "DT",
)
_AGE_BANDS = {"age_under_30": 30, "age_30_49": 50, "age_50_64": 65}
_OLDEST_BAND = "age_65_plus"


def spell_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of spell lengths, in whole months, by registration year."""
    spells = spells_with_duration(Register.in_folder(spark, data_dir)).filter(
        started_by(LAST_FOLLOWED_START)
    )
    return progress.duration_distribution(spells, longest=14)


def approx_spell_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of spell length by registration year."""
    spells = spells_with_duration(Register.in_folder(spark, data_dir))
    start_year = F.year("app_start_date").alias("start_year")
    quartiles = distributions.approximate_quartiles(
        spells, "length_months", [start_year]
    )
    return quartiles.withColumnRenamed("n_values", "spells")


def activity_span_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of spells whose recorded activity spans at least one, two, three and five years."""
    register = Register.in_folder(spark, data_dir)
    spells = register.spells().filter(started_by(date(2015, 4, 30)))
    return progress.activity_span_tail(spells, register.activity(), (12, 24, 36, 60))


def top_interventions(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequent intervention types and each one's share of their combined count."""
    events = Register.in_folder(spark, data_dir).events([INTERVENTION])
    interventions = events.select(F.col("movement_subtype").alias("measure"))
    return counting.top_n_categories(
        interventions, "measure", top_n, count="interventions"
    )


def ltu_cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare value counts of registration attributes between long-term unemployed (LTU) and other spells."""
    spells = spells_with_full_follow_up(
        Register.in_folder(spark, data_dir).spells_with_exits()
    )
    attributes = [*REGISTRANT_ATTRIBUTES, "candidatura_estado_anterior"]
    return counting.value_counts(
        spells, attributes, by=["ltu"], count="spells", share="cohort_share"
    )


def ltu_rate_by_prior_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the LTU rate by the number of spells the person started in the previous two years."""
    register = Register.in_folder(spark, data_dir)
    history = prior_spells_in_window(register.spells()).select(
        "application_id", "prev_apps_within_limit"
    )
    spells = spells_with_full_follow_up(register.spells_with_exits()).join(
        history, "application_id"
    )
    return counting.rate_by_group(
        spells, ["prev_apps_within_limit"], "ltu", *LTU_RATE_COLUMNS
    )


def ltu_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of age and time since the last exit for LTU and non-LTU spells."""
    spells = spells_with_full_follow_up(
        Register.in_folder(spark, data_dir).spells_with_exits()
    )
    bin_specs = {"age": Bins(65, 15, 80), "time_since_exit": Bins(10, 0, 400)}
    bins = distributions.histogram(
        spells.select("ltu", *alias_columns(static.numbers())),
        bin_specs,
        "ltu",
        [False, True],
    )
    bin_columns = (
        F.col("bin_start").cast("int"),
        F.col("n").alias("spells"),
        "density",
    )
    return bins.select("ltu", "measure", "bin_no", *bin_columns)


def people_served_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct people per register table and reporting year, with totals."""
    is_unemployed = is_type(APPLICATION) & F.col("movement_subtype").startswith("D")
    sources = F.when(
        is_unemployed, F.lit([APPLICATION, "unemployed_application"])
    ).otherwise(F.array("movement_type"))
    events = Register.in_folder(spark, data_dir).events()
    records = events.select(
        F.explode(sources).alias("source"),
        period_year("anomes").alias("report_year"),
        "ute_id",
    )
    return counting.distinct_counts(
        records, ["source"], "report_year", {"people": "ute_id"}
    )


def approx_people_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people in contact with the centre per month and trailing 12-month window."""
    events = Register.in_folder(spark, data_dir).events()
    estimates = counting.approx_trailing_distinct_counts(
        events, "anomes", "ute_id", months=12
    )
    return estimates.withColumnsRenamed(
        {"in_period": "people_month", "in_trailing": "people_12_months"}
    )


def registrations_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of registrations per person, for all registrations and those flagged as first-time."""
    is_first_registration = F.col("candidatura_rinsc") == FIRST_REGISTRATION
    kinds = F.when(is_first_registration, F.lit(["all", "first"])).otherwise(
        F.lit(["all"])
    )
    registrations = (
        Register.in_folder(spark, data_dir)
        .applications()
        .select("ute_id", F.explode(kinds).alias("kind"))
    )
    counts = counting.count_of_counts(registrations, "ute_id", by=["kind"])
    return counts.withColumnsRenamed(
        {"occurrences": "registrations", "n_keys": "people", "share": "people_share"}
    )


def education_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate education level and age band for unemployed registrants."""
    unemployed = unemployed_applications(Register.in_folder(spark, data_dir))
    return counting.crosstab(
        unemployed.withColumnRenamed("chabilitacao_escolar", "education"),
        "education",
        _EDUCATION_CODES,
        bucketize("ute_idade", _AGE_BANDS, top=_OLDEST_BAND),
        [*_AGE_BANDS, _OLDEST_BAND],
    )


def cancellation_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each cancellation reason by year."""
    cancellations = (
        Register.in_folder(spark, data_dir)
        .clean_events([CANCELLATION])
        .filter(is_type(CANCELLATION))
    )
    reasons = cancellations.select(
        F.year(DAY).alias("event_year"), F.col("movement_subtype").alias("reason")
    )
    return counting.share_within_group(
        reasons, ["event_year"], "reason", count="cancellations", share="year_share"
    )


def convocation_outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count convocations by type and result, concatenated into one label such as ``OFERTA_APRESENTADO``."""
    convocations = Register.in_folder(spark, data_dir).events([CONVOCATION])
    labelled = convocations.select(
        F.concat_ws("_", "movement_subtype", "movement_result").alias("kind_and_result")
    )
    return counting.share_within_group(
        labelled, [], "kind_and_result", count="convocations"
    )


def wanted_occupations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of desired occupations, by major group, for each registration year."""
    spells = Register.in_folder(spark, data_dir).spells()
    occupations = spells.select(
        F.year("app_start_date").alias("start_year"),
        *alias_columns(static.major_group_features())
    )
    return counting.share_within_group(
        occupations, ["start_year"], "intended_prof", count="spells", share="year_share"
    )


def placement_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of interviews that end in a placement, by reporting year."""
    interviews = Register.in_folder(spark, data_dir).events([INTERVIEW])
    year = period_year("anomes").alias("report_year")
    rates = counting.rate_by_group(
        interviews, [year], is_placement(), "interviews", "placements", "rate"
    )
    return rates.withColumn("percent_placed", F.col("rate") * 100).drop("rate")


def application_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize key registration columns by sex: count, distinct values, mode, mean, spread and exact quartiles."""
    numeric_string_columns = ("ute_nr_pessoas_cargo", "sit_anterior_prof_tempo_pratica")
    applications = Register.in_folder(spark, data_dir).applications()
    return distributions.describe_columns(
        applications.withColumns(
            {name: parse_quantity(name) for name in numeric_string_columns}
        ),
        numeric=["ute_idade", *numeric_string_columns],
        textual=["dfreguesia", "dcpp_pretendida"],
        by=["sexo"],
    )


def dependants_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of dependent children on total dependants for unemployed registrants."""
    unemployed = unemployed_applications(Register.in_folder(spark, data_dir))
    dependants = parse_quantity("ute_nr_pessoas_cargo")
    children = parse_quantity("ute_nr_descendentes_cargo")
    return distributions.linear_trend(unemployed, x=dependants, y=children)


def stored_log_caseload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly intake, exits, open and long-term caseload, and contacts from the stored event log.

    The log is built and published to ``output_dir`` only if it does not already exist there.
    """
    register = Register.in_folder(spark, data_dir)
    path = output_dir or new_work_dir(spark, "event-log")
    if not VersionedFolder(spark, path).versions():
        publish_event_log(register.event_log(), path)
    register = register.with_log(read_event_log(spark, path))
    spells = materialize(
        register.spells_with_exits().select(
            *SPELL_COLUMNS, "placement_date", "exit_date"
        )
    )
    contacts = register.log.filter(
        F.col("movement_type").isin(*CONTACT_TYPES) & register.rules.covers_event()
    )
    return monthly_caseload(spells, contacts)
