"""Test how the feature matrix is computed and materialized for model training."""

import re
from dataclasses import replace

import pytest

from spellwork.features import matrix as matrices
from spellwork.features.inputs import FeatureInputs
from spellwork.features.sets import STATIC_FEATURES
from spellwork.features.static import static_features
from spellwork.functions.columns import alias_columns
from spellwork.journeys.register import Register
from spellwork.models.forest import train_random_forest
from spellwork.models.svm import train_svm
from spellwork.plans.standard import ACTION_SPLIT
from spellwork.runtime import materialize
from tests.support import assert_same_rows, collect_rows


def test_categories_are_materialized_once_per_spell_without_changing_model_fit(
    spark, small_dir, monkeypatch
):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialized_df := materialize(df))
        return materialized_df

    monkeypatch.setattr(matrices, "materialize", spy_materialize)
    matrix = matrices.feature_matrix(
        Register.in_folder(spark, small_dir), ACTION_SPLIT
    ).train
    spell_matrix = matrix.laid_out()
    categorical_dfs = [df for df in materialized_dfs if "region" in df.columns]
    assert categorical_dfs and all(
        df.count() == df.select("application_id").distinct().count()
        for df in categorical_dfs
    )

    monthly_matrix = replace(matrix, spells=None).laid_out()
    assert spell_matrix.size == monthly_matrix.size > categorical_dfs[0].count()
    assert spell_matrix.snapshots.collect() == monthly_matrix.snapshots.collect()
    assert train_random_forest(spell_matrix, n_estimators=3) == train_random_forest(
        monthly_matrix, n_estimators=3
    )
    assert train_svm(spell_matrix, tol=0.1).weights == pytest.approx(
        train_svm(monthly_matrix, tol=0.1).weights, abs=1e-8
    )


def test_static_feature_codegen_stays_below_jit_method_size_limit(
    spark, awkward_dir, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    register = Register.in_folder(session, awkward_dir)
    features_df = FeatureInputs(
        register, [ACTION_SPLIT], STATIC_FEATURES
    ).spell_features(ACTION_SPLIT)
    features_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )

    expected_df = ACTION_SPLIT.in_period(register.spells()).select(
        "application_id", "ute_id", *alias_columns(static_features())
    )
    assert_same_rows(
        collect_rows(features_df), collect_rows(expected_df.select(features_df.columns))
    )
