"""Static features derived only from a spell's registration record."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from spellwork.functions.columns import built_once
from spellwork.functions.dates import parse_timestamp, season, whole_days
from spellwork.functions.numbers import parse_quantity
from spellwork.functions.recodes import bucketize, format_flag, major_group, recode

UNKNOWN = "Unknown"
UNLISTED = "Error"

# Imputed when no previous exit is recorded.
DEFAULT_DAYS_SINCE_EXIT = 500

# Mappings from feature label to source codes in the register.
EDUCATION = {"HS": ["12"], "NR": ["NS"], "U6": ["SL", "04", "06"], "U11": ["09", "11"]}
CIVIL_STATUS = {"S": ["S"], "M": ["C"]}
PREFERRED_LOCATION = {
    "NearJobCenter": ["C"],
    "GreaterLisbonArea": ["R"],
    "Available": ["N"],
}
EMPLOYMENT_PLAN = {"exists": ["S"], "no plan": ["N"]}
ORIGIN = {"SIGAE": ["SIGAE"], "LSE": ["LSE"]}
INTENDED_REGIME = {"Full-time": ["COMPLETO"], "Part-time": ["PARCIAL"]}

# Major groups for occupation and training-area codes, indexed by leading digit (0 to 9).
OCCUPATION_GROUPS = (
    "Military",
    "Management",
    "Higher level professionals",
    "Lower level professionals",
    "Office jobs",
    "Sales",
    "Fishing and farming",
    "Craft and trade",
    "Factory work",
    "Elementary",
)
TRAINING_AREAS = (
    "general",
    "Education",
    "ArtsAndHumanities",
    "SocialScienceTradeAndLaw",
    "STEM",
    "EngineeringAndConstruction",
    "Agriculture",
    "HealthAndSocialProtection",
    "Service",
    UNKNOWN,
)

# Bucket labels and their exclusive upper bounds: years for age, months for experience.
AGE_BANDS = {"age<30": 30, "30<age<50": 50}
EXPERIENCE_BANDS = {"<2yr": 24, "<5yr": 60, "<10yr": 120, "<20yr": 240}

_DEPENDANTS = "ute_nr_pessoas_cargo"
_INTENDED_EXPERIENCE = "candidatura_prof_pret_tempo_pratica"
_PREVIOUS_EXPERIENCE = "sit_anterior_prof_tempo_pratica"


def numbers() -> dict[str, Column]:
    """Return the numeric features, unscaled and non-null."""
    days_since_exit = whole_days(
        parse_timestamp("reinscricao_ult_saida_data"), "app_start_date"
    )
    zero = F.lit(0.0)
    return {
        "age": F.col("ute_idade").cast("double"),
        "time_since_exit": F.coalesce(
            days_since_exit, F.lit(DEFAULT_DAYS_SINCE_EXIT)
        ).cast("double"),
        "number_dependents": F.coalesce(parse_quantity(_DEPENDANTS), zero),
        "experience_intended_prof": F.coalesce(
            parse_quantity(_INTENDED_EXPERIENCE), zero
        ),
        "experience_prev_prof": F.coalesce(parse_quantity(_PREVIOUS_EXPERIENCE), zero),
    }


def bands() -> dict[str, Column]:
    """Return the bucketized age, dependant count and experience features."""

    def bucketize_experience(column: str) -> Column:
        months = parse_quantity(column)
        return F.when(months == 0, "0").otherwise(
            bucketize(months, EXPERIENCE_BANDS, top="20+yr", missing=UNKNOWN)
        )

    dependant_buckets = {str(count): [count] for count in range(4)}
    return {
        "age_category": bucketize("ute_idade", AGE_BANDS, top="age>50"),
        "dependents_bucket": recode(
            parse_quantity(_DEPENDANTS), dependant_buckets, other="4+", missing=UNKNOWN
        ),
        "exp_intended_prof_buckets": bucketize_experience(_INTENDED_EXPERIENCE),
        "exp_previous_prof_buckets": bucketize_experience(_PREVIOUS_EXPERIENCE),
    }


def recoded_features() -> dict[str, Column]:
    """Return the categorical features copied or recoded from a single registration column."""
    return {
        "gender": F.col("sexo"),
        "is_re_registration": F.col("candidatura_rinsc"),
        "soc_ben": F.col("sub_rsi"),
        "region": F.col("dfreguesia"),
        "season": season("app_start_date"),
        "nationality": recode("cnacionalidade", {"PT": ["PT"]}, other="OT"),
        "education": recode("chabilitacao_escolar", EDUCATION, other="MHS"),
        "civil_status": recode("ute_estado_civil", CIVIL_STATUS, other="O"),
        "first_job": format_flag(
            F.col("dcategoria").contains("NOVO"), yes="not_first_job", no="first_job"
        ),
        "is_disabled": format_flag(F.col("cdeficiencia") != 0),
        "has_course_area": format_flag(F.isnotnull("darea_curso_tabela_em_activo")),
        "has_prof_area": format_flag(F.isnotnull("darea_formacao_tabela_em_activo")),
        "preferred_location": recode(
            "candidatura_local_trabalho", PREFERRED_LOCATION, UNLISTED, missing=UNKNOWN
        ),
        "employment_plan": recode("ute_plano_emprego", EMPLOYMENT_PLAN, UNLISTED),
        "prev_employment_plan": recode(
            "ute_plano_emprego_anterior", EMPLOYMENT_PLAN, UNLISTED
        ),
        "app_origin": recode("candidatura_origem", ORIGIN, UNLISTED, missing="unknown"),
        "intended_regime": recode(
            "dregime_contrato_pretendido", INTENDED_REGIME, UNLISTED
        ),
    }


def major_group_features() -> dict[str, Column]:
    """Return major groups for intended and previous occupation (old code, falling back to new) and training area."""
    return {
        "intended_prof": major_group(
            ["cnp_pretendida", "cpp_pretendida"], OCCUPATION_GROUPS, UNKNOWN
        ),
        "previous_prof": major_group(
            ["cnp_anterior", "cpp_anterior"], OCCUPATION_GROUPS, UNKNOWN
        ),
        "training_area": major_group(
            ["carea_formacao_tabela_em_activo"], TRAINING_AREAS, UNKNOWN
        ),
    }


@built_once
def static_features() -> Mapping[str, Column]:
    """Map each static feature name to its expression over the cleaned spell columns."""
    return (
        numbers()
        | {"age2": numbers()["age"] ** 2}
        | recoded_features()
        | bands()
        | major_group_features()
    )
