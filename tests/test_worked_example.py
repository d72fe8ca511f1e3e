"""Tests of spells, labels and features against hand-computed values for five people."""

import re
from dataclasses import replace
from datetime import date, timedelta

import pytest

from spellwork.features.history import (
    monthly_intake,
    prior_spells_in_window,
    add_monthly_intake,
)
from spellwork.features.inputs import FeatureSettings
from spellwork.features.matrix import feature_matrix, build_feature_panel
from spellwork.features.sets import resolve_feature_sets
from spellwork.journeys.cleaning import CleaningRules, clean_events
from spellwork.journeys.events import (
    build_event_log,
    is_placement,
    publish_event_log,
    read_published_log,
    spells_with_event,
)
from spellwork.journeys.register import Register
from spellwork.journeys.snapshots import point_snapshot
from spellwork.journeys.splits import TEST, ActionDateSplit, StartDateSplit
from spellwork.vocabulary import PLACED, REFERRAL
from tests.support import (
    assert_same_rows,
    create_event_row,
    create_table_df,
    collect_rows,
    write_tables,
)

SPLIT = ActionDateSplit(date(2015, 4, 30), timedelta(days=730))

# (person ID, event date, event type, event index, expected application_id)
EVENTS = [
    (1, "2013-12-01", "interview", 1, -1),
    (1, "2014-01-31", "application", 101, 101),
    (1, "2014-02-28", "convocation", 1, 101),
    (1, "2014-03-31", "interview", 2, 101),
    (1, "2014-09-01", "application", 102, 102),
    (1, "2014-10-15", "intervention", 1, 102),
    (2, "2014-01-01", "application", 201, 201),
    (2, "2015-01-01", "cancellation", 1, 201),
    (3, "2014-01-01", "application", 301, 301),
    (3, "2015-01-02", "cancellation", 2, 301),
    (4, "2013-06-01", "application", 401, 401),
    (4, "2015-02-01", "application", 402, 402),
    (4, "2015-02-01", "cancellation", 3, 402),
    (5, "2013-01-10", "application", 501, 501),
    (5, "2015-01-10", "application", 502, 502),
    (5, "2015-04-30", "cancellation", 4, 502),
]
PLACEMENT_EVENT = ("interview", 2)


def create_register(spark, data_dir, events):
    tables = {}
    for person_id, event_date, event_type, index, _ in events:
        result = PLACED if (event_type, index) == PLACEMENT_EVENT else None
        row = create_event_row(
            event_type,
            index,
            person_id,
            event_date,
            result=result,
            ute_idade=20 + person_id,
            dfreguesia=f"P{person_id}",
        )
        tables.setdefault(event_type, []).append(row)
    return Register.in_folder(spark, write_tables(data_dir, tables))


@pytest.fixture(scope="module")
def register(spark, tmp_path_factory):
    return create_register(spark, tmp_path_factory.mktemp("example"), EVENTS)


@pytest.fixture(scope="module")
def panel(register):
    return build_feature_panel(register, SPLIT)


@pytest.fixture(scope="module")
def matrix(panel):
    return panel.matrix()


def test_events_are_assigned_to_latest_registration(register):
    event_log = register.event_log().select(
        "movement_type", "movement_index", "application_id"
    )
    assert_same_rows(collect_rows(event_log), [event[2:] for event in EVENTS])


def test_event_log_supports_referrals(spark, register):
    referrals = create_table_df(
        spark, "intervention", [create_event_row(REFERRAL, 1, 2, "2014-06-01")]
    )
    event_log = build_event_log(
        {"application": register.applications(), REFERRAL: referrals}
    )
    assert (REFERRAL, 201) in collect_rows(
        event_log.select("movement_type", "application_id")
    )


def test_cleaning_prebuilt_log_matches_inline_cleaning(skewed_spark, awkward_dir):
    register = Register.in_folder(skewed_spark, awkward_dir)
    assert_same_rows(
        collect_rows(clean_events(register.event_log(), register.spells())),
        collect_rows(register.clean_events()),
    )


@pytest.mark.parametrize(
    ("key", "spells"), [("application_id", {101}), ("ute_id", {-1, 101, 102})]
)
def test_spells_with_event_keeps_full_history_for_matching_keys(register, key, spells):
    matched_events = spells_with_event(register.event_log(), is_placement(), key)
    assert {event.application_id for event in matched_events.collect()} == spells


def test_split_assignments_labels_and_snapshot_counts(matrix):
    assert_same_rows(
        collect_rows(matrix.snapshots.groupBy("application_id", "side", "ltu").count()),
        [
            (101, "train", False, 3),
            (102, "test", True, 1),
            (201, "train", False, 13),
            (301, "train", True, 13),
            (401, "train", True, 23),
            (402, "train", False, 1),
            (502, "test", False, 1),
        ],
    )


def test_split_returns_only_test_set_events_before_action_date(register):
    events = SPLIT.events(register, [TEST]).select("application_id", "movement_type")
    assert_same_rows(
        collect_rows(events),
        [(102, "application"), (102, "intervention"), (502, "application")],
    )


def test_event_counts_include_snapshot_date(matrix):
    snapshots = matrix.snapshots.filter("application_id = 101").select(
        "ref_date", "movements", "months_so_far"
    )
    expected = [
        (date(2014, 1, 31), 1, 0),
        (date(2014, 2, 28), 2, 0),
        (date(2014, 3, 31), 3, 1),
    ]
    assert sorted(collect_rows(snapshots)) == expected


def test_prior_spell_count_excludes_lookback_boundary(register):
    counts = prior_spells_in_window(register.spells()).filter("prev_apps > 0")
    assert dict(
        collect_rows(counts.select("application_id", "prev_apps_within_limit"))
    ) == {102: 1, 402: 1, 502: 0}


@pytest.mark.parametrize(("lag_months", "load"), [(0, 0), (1, 3)])
def test_monthly_intake_can_lag_to_last_complete_month(register, lag_months, load):
    snapshots = point_snapshot(register.spells(), date(2014, 2, 10))
    assert (
        add_monthly_intake(snapshots, monthly_intake(register.spells()), lag_months)
        .first()
        .total_apps_in_month
        == load
    )


def test_events_on_or_after_action_date_do_not_leak_into_features(
    spark, tmp_path, panel
):
    future_events = [
        (1, "2015-04-30", "convocation", 9, 102),
        (1, "2015-05-01", "cancellation", 9, 102),
    ]
    future_events += [(4, "2015-06-01", "application", 403, 403)]
    rebuilt_panel = build_feature_panel(
        create_register(spark, tmp_path, EVENTS + future_events), SPLIT
    )
    assert_same_rows(
        collect_rows(rebuilt_panel.entries().drop("ltu")),
        collect_rows(panel.entries().drop("ltu")),
    )


def test_constant_feature_scales_to_zero_and_unshared_levels_are_not_encoded(
    panel, matrix
):
    assert set(
        collect_rows(
            panel.entries().filter("feature = 'time_since_exit'").select("value")
        )
    ) == {(0.0,)}
    assert matrix.encoder.levels["region"] == []


def test_overlapping_feature_sets_are_deduplicated(matrix):
    assert resolve_feature_sets(
        ["dynamic", "app-length", "basic", "demographics"]
    ) == resolve_feature_sets(["demographics", "dynamic"])
    subset = matrix.only(["app-length", "system"])
    assert subset.names == ["total_apps_in_month", "months_so_far"]
    vectors = [
        row.features
        for dataset in (subset.train, subset.test)
        for row in dataset.rows().collect()
    ]
    assert {tuple(vector.places) for vector in vectors} == {(0, 1)}
    with pytest.raises(ValueError, match="Feature sets"):
        resolve_feature_sets(["astrology"])


def test_squared_age_lagged_intake_and_independent_train_test_scaling(register):
    split = ActionDateSplit(date(2014, 2, 10), timedelta(days=730))
    matrix = feature_matrix(
        register,
        split,
        ["squared-age", "system"],
        FeatureSettings(lag_months=1, fit_on="each"),
    )
    raw_features = matrix.test.snapshots.select(
        "application_id", "age2", "total_apps_in_month"
    )
    assert sorted(collect_rows(raw_features)) == [
        (101, 441, 3),
        (201, 484, 3),
        (301, 529, 3),
        (401, 576, 3),
    ]
    scaled_values = [row.features["values"][0] for row in matrix.test.rows().collect()]
    assert (
        sum(scaled_values),
        sum(value**2 for value in scaled_values),
    ) == pytest.approx((0, 4))
    assert matrix.encoder.scales["age2"] == (625, 0)


def test_start_date_split_labels_use_full_event_history(spark, tmp_path):
    events = [
        (1, "2019-03-01", "application", 1, 1),
        (1, "2019-04-01", "cancellation", 1, 1),
    ]
    rules = CleaningRules(last_start=date(2020, 12, 31), last_event=date(2021, 6, 1))
    register = replace(create_register(spark, tmp_path, events), rules=rules)
    labelled_spells = StartDateSplit(
        date(2020, 1, 30), timedelta(days=730)
    ).labelled_spells(register)
    assert collect_rows(labelled_spells.select("side", "ltu")) == [("test", False)]


def test_published_log_matches_raw_views_and_prunes_year_partitions(
    spark, awkward_dir, tmp_path, capsys
):
    raw_register = Register.in_folder(spark, awkward_dir)
    publish_event_log(raw_register.event_log(), str(tmp_path))
    published_register = raw_register.with_log(read_published_log(spark, str(tmp_path)))
    for view in (
        Register.event_log,
        Register.clean_events,
        Register.activity,
        Register.spells_with_exits,
    ):
        actual, expected = (
            view(register) for register in (published_register, raw_register)
        )
        if view is Register.activity:
            actual, expected = (
                df.join(raw_register.spells(), "application_id", "left_semi")
                for df in (actual, expected)
            )
        assert_same_rows(collect_rows(actual), collect_rows(expected))

    published_register.since(date(2015, 3, 1)).spells_with_exits().explain("formatted")
    plan = capsys.readouterr().out
    assert "cancellation.parquet" not in plan and re.search(
        r"PartitionFilters: .*event_year#\d+ >= 2015", plan
    )
