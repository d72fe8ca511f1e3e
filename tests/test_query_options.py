"""Test query parameters and the accuracy of approximate queries against exact results."""

import pytest
from pyspark.sql import functions as F

from spellwork.plans.evaluation.queries import risk_list
from spellwork.plans.journeys.queries import person_timelines
from spellwork.plans.profiles.queries import (
    approx_people_served,
    approx_spell_length_quantiles,
)
from spellwork.plans.spells.queries import snapshot_panel
from tests.awkward_tables import SKEWED_PERSON_ID
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_reference_sql_as_pandas,
    run_reference_sql,
)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_people_served_is_within_five_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    register_pdf = run_reference_sql_as_pandas(data_dir, "register_rows")
    month_index = register_pdf.anomes // 100 * 12 + register_pdf.anomes % 100
    estimates = approx_people_served(spark, data_dir).collect()
    assert sorted(row.anomes for row in estimates) == sorted(set(register_pdf.anomes))
    for row in estimates:
        in_month = register_pdf.anomes == row.anomes
        in_trailing_year = (month_index[in_month].iloc[0] - month_index).between(0, 11)
        assert row.n_records == in_month.sum()
        assert row.people_month == pytest.approx(
            register_pdf.ute_id[in_month].nunique(), rel=0.05, abs=2
        )
        assert row.people_12_months == pytest.approx(
            register_pdf.ute_id[in_trailing_year].nunique(), rel=0.05, abs=2
        )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_quartile_rank_error_is_within_one_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    spells_pdf = run_reference_sql_as_pandas(data_dir, "spell_exits")
    yearly_quantiles = approx_spell_length_quantiles(spark, data_dir).collect()
    assert sum(row.spells for row in yearly_quantiles) == len(spells_pdf)
    for row in yearly_quantiles:
        lengths = spells_pdf.length_months[
            spells_pdf.app_start_date.dt.year == row.start_year
        ]
        for quantile, estimate in {0.25: row.q25, 0.5: row.q50, 0.75: row.q75}.items():
            assert (lengths < estimate).sum() <= (quantile + 0.01) * len(lengths) + 1
            assert (lengths <= estimate).sum() >= (quantile - 0.01) * len(lengths) - 1


def test_risk_list_filters_then_sorts_then_paginates(spark, awkward_dir):
    page_df = risk_list(
        spark,
        awkward_dir,
        ["ute_idade"],
        {"sexo": ["F"]},
        [F.desc("ute_idade")],
        page=2,
    )
    women_pdf = run_reference_sql_as_pandas(awkward_dir, "risk_list").query(
        "sexo == 'F'"
    )
    sorted_pdf = women_pdf.sort_values(
        ["ute_idade", "application_id"], ascending=[False, True]
    )
    sorted_pdf["list_rank"] = (
        sorted_pdf.groupby(["model_id", "train_test_id"]).cumcount() + 1
    )
    expected_pdf = sorted_pdf[sorted_pdf.list_rank.between(11, 20)].assign(page_no=2)[
        page_df.columns
    ]
    assert (
        page_df.columns[-2:] == ["ltu_risk_score", "ute_idade"]
        and len(expected_pdf) >= 10
    )
    assert_same_rows(
        collect_rows(page_df), list(expected_pdf.itertuples(index=False, name=None))
    )


def test_filtering_timelines_by_person_or_spell_preserves_sequence_numbers(
    skewed_spark, awkward_dir
):
    _, all_events = run_reference_sql(awkward_dir, "person_timelines")
    filtered_df = person_timelines(
        skewed_spark, awkward_dir, persons=[SKEWED_PERSON_ID, 9]
    )
    assert_same_rows(
        collect_rows(filtered_df),
        [event for event in all_events if event[2] in (SKEWED_PERSON_ID, 9)],
    )

    log_pdf = run_reference_sql_as_pandas(awkward_dir, "event_log_build").query(
        "application_id in (1, 2, 3)"
    )
    event_keys = set(zip(log_pdf.movement_type, log_pdf.movement_index, strict=True))
    filtered_df = person_timelines(skewed_spark, awkward_dir, spells=[1, 2, 3])
    assert_same_rows(
        collect_rows(filtered_df),
        [event for event in all_events if event[:2] in event_keys],
    )


def test_snapshot_panel_pushes_down_filters_and_prunes_columns(
    spark, small_dir, capsys
):
    snapshot_panel(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(anulacao_data,2014-01-30)" in plan
    assert "(dresultado_apresentacao,ADMITIDO / COLOCADO)" in plan
    assert "dfreguesia" not in plan and "convocation" not in plan
