"""Named feature sets."""

from collections.abc import Sequence

from spellwork.features.dynamic import EVENT_COUNTS

STATIC_NUMERIC_FEATURES = (
    "age",
    "time_since_exit",
    "number_dependents",
    "experience_intended_prof",
    "experience_prev_prof",
)
CATEGORICAL_FEATURES = (
    "gender",
    "is_re_registration",
    "soc_ben",
    "region",
    "season",
    "nationality",
    "education",
    "civil_status",
    "first_job",
    "is_disabled",
    "has_course_area",
    "has_prof_area",
    "preferred_location",
    "employment_plan",
    "prev_employment_plan",
    "app_origin",
    "intended_regime",
    "age_category",
    "dependents_bucket",
    "exp_intended_prof_buckets",
    "exp_previous_prof_buckets",
    "intended_prof",
    "previous_prof",
    "training_area",
)
STATIC_FEATURES = (*STATIC_NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
SQUARED_AGE = "age2"
SPELL_NUMERIC_FEATURES = (*STATIC_NUMERIC_FEATURES, SQUARED_AGE)
SYSTEM_LOAD, PREVIOUS_LOAD = SYSTEM = ("total_apps_in_month", "total_apps_prev_month")
PRIOR_SPELLS = "prev_apps_within_limit"
SPELL_AGE = "months_so_far"
DYNAMIC_FEATURES = (*EVENT_COUNTS, SPELL_AGE)

# Canonical feature order, used by every matrix.
ALL_FEATURES = (
    *SPELL_NUMERIC_FEATURES,
    *SYSTEM,
    PRIOR_SPELLS,
    *DYNAMIC_FEATURES,
    *CATEGORICAL_FEATURES,
)

FEATURE_SETS = {
    "basic": (
        "age",
        "time_since_exit",
        "number_dependents",
        "is_re_registration",
        "soc_ben",
        "nationality",
        "education",
        "is_disabled",
    ),
    "demographics": STATIC_FEATURES,
    "demographic-numbers": STATIC_NUMERIC_FEATURES,
    "squared-age": (SQUARED_AGE,),
    "system": (SYSTEM_LOAD,),
    "previous-month": (PREVIOUS_LOAD,),
    "historical": (PRIOR_SPELLS,),
    "dynamic": DYNAMIC_FEATURES,
    "dynamic-with-app-length": DYNAMIC_FEATURES,
    "dynamic-without-app-length": tuple(EVENT_COUNTS),
    "app-length": (SPELL_AGE,),
}
FULL_SETS = ("demographics", "dynamic", "system", "historical")


def resolve_feature_sets(set_names: Sequence[str]) -> list[str]:
    """Return the deduplicated features of the given sets in canonical order."""
    if not set_names or any(name not in FEATURE_SETS for name in set_names):
        raise ValueError(
            f"Feature sets must be chosen from {sorted(FEATURE_SETS)}, but got {list(set_names)}."
        )
    selected = {feature for name in set_names for feature in FEATURE_SETS[name]}
    return [feature for feature in ALL_FEATURES if feature in selected]
