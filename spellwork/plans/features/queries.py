"""Queries for individual feature groups and the combined feature matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spellwork.features import dynamic, matrix, static
from spellwork.features.encoding import fit_scalers, standardize
from spellwork.features.history import prior_spells_in_window
from spellwork.features.inputs import FeatureInputs
from spellwork.features.sets import (
    DYNAMIC_FEATURES,
    FEATURE_SETS,
    FULL_SETS,
    STATIC_NUMERIC_FEATURES,
    SYSTEM_LOAD,
)
from spellwork.functions.columns import alias_columns
from spellwork.journeys.activity import join_spell_activity
from spellwork.journeys.register import Register
from spellwork.journeys.snapshots import SNAPSHOT_KEY
from spellwork.journeys.splits import TRAIN, on_side
from spellwork.plans.standard import ACTION_SPLIT
from spellwork.runtime import materialize


def demographic_recodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spell's raw codes to categorical demographic features."""
    return (
        Register.in_folder(spark, data_dir)
        .spells()
        .select("application_id", *alias_columns(static.recoded_features()))
    )


def demographic_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spell's unscaled numeric demographic features and their bins."""
    spells = Register.in_folder(spark, data_dir).spells()
    return spells.select(
        "application_id", *alias_columns(static.numbers() | static.bands())
    )


def occupation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each spell's occupation and training codes to their major groups."""
    return (
        Register.in_folder(spark, data_dir)
        .spells()
        .select("application_id", *alias_columns(static.major_group_features()))
    )


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight basic features per spell in the action-date split, standardised with training set statistics."""
    features = {name: static.static_features()[name] for name in FEATURE_SETS["basic"]}
    labelled = ACTION_SPLIT.labelled_spells(Register.in_folder(spark, data_dir))
    spells = materialize(
        labelled.select("application_id", "side", *alias_columns(features))
    )
    scalers = fit_scalers(
        spells.filter(on_side(TRAIN)),
        [name for name in features if name in STATIC_NUMERIC_FEATURES],
    )
    return standardize(spells, scalers)


def prior_spell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the person's prior spells for each spell, in total and within the preceding two years."""
    return prior_spells_in_window(Register.in_folder(spark, data_dir).spells())


def running_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spell's cumulative event counts by type, as of each event date."""
    register = Register.in_folder(spark, data_dir)
    return dynamic.running_event_counts(
        join_spell_activity(register.spells(), register.activity())
    )


def _snapshots(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    return FeatureInputs(
        Register.in_folder(spark, data_dir), [ACTION_SPLIT], features
    ).snapshot_features(ACTION_SPLIT)


def snapshot_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's dynamic features: the spell's event counts and age as of the snapshot date."""
    return _snapshots(spark, data_dir, DYNAMIC_FEATURES).select(
        *SNAPSHOT_KEY, *DYNAMIC_FEATURES
    )


def system_load_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre's intake in each observation's calendar month, raw and standardised on the training set."""
    panel = _snapshots(spark, data_dir, [SYSTEM_LOAD])
    system_load = materialize(panel.select(*SNAPSHOT_KEY, "side", SYSTEM_LOAD))
    scaler = fit_scalers(system_load.filter(on_side(TRAIN)), [SYSTEM_LOAD])[SYSTEM_LOAD]
    return system_load.withColumn("load_scaled", scaler.apply(SYSTEM_LOAD))


def feature_matrix(
    spark: SparkSession, data_dir: str, feature_sets: Sequence[str] = FULL_SETS
) -> DataFrame:
    """Return the aligned training and test matrices in long format, omitting zero-valued indicators."""
    entries = matrix.build_feature_panel(
        Register.in_folder(spark, data_dir), ACTION_SPLIT, feature_sets
    ).entries()
    return entries.select(*SNAPSHOT_KEY, "feature", "side", "ltu", "value")


def scaling_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report train-to-test drift in the scaled features and the effect of scaling each set independently."""
    feature_sets = [
        "demographic-numbers",
        "squared-age",
        "historical",
        "system",
        "previous-month",
    ]
    return matrix.build_feature_panel(
        Register.in_folder(spark, data_dir), ACTION_SPLIT, feature_sets
    ).scaling_shifts()
