"""Tests of outcome and audit queries against hand-computed values for six people with boundary-date exits and returns."""

from collections import defaultdict

import pytest

from spellwork.plans.catalog import all_queries
from spellwork.runtime import parallel_map
from spellwork.vocabulary import JOB_FOUND_REASONS, JOB_OFFER, PLACED
from tests.support import assert_same_rows, create_event_row, collect_rows, write_tables

OUTSIDE_JOB = JOB_FOUND_REASONS[0]
MISSED_CALL = "FALTA"

# Each person's events as (type, date, subtype, result). Registrations are assigned application IDs 1 to 10.
HISTORIES = [
    # Placed on day 365 and re-registers exactly 365 days later.
    [
        ("application", "2013-01-01"),
        ("interview", "2014-01-01", None, PLACED),
        ("application", "2015-01-01"),
    ],
    # Finds a job on day 75 and re-registers 364 days later.
    [
        ("application", "2013-01-31"),
        ("convocation", "2013-01-31", JOB_OFFER),
        ("interview", "2013-02-01"),
        ("cancellation", "2013-04-16", OUTSIDE_JOB),
        ("intervention", "2013-05-01", "FORMAÇÃO MODULAR"),
        ("application", "2014-04-15"),
    ],
    # Placed and cancelled on day 366, and re-registers exactly 365 days later.
    [
        ("application", "2013-01-01"),
        ("interview", "2014-01-02", None, PLACED),
        ("cancellation", "2014-01-02", MISSED_CALL),
        ("application", "2015-01-02"),
    ],
    # Finds a job on day 74, re-registers 366 days after a later cancellation, and exits on the earlier label date.
    [
        ("application", "2013-01-01"),
        ("cancellation", "2013-03-16", OUTSIDE_JOB),
        ("cancellation", "2013-06-01", MISSED_CALL),
        ("application", "2014-06-02"),
        ("cancellation", "2015-05-01", MISSED_CALL),
    ],
    # Has a convocation before registering, and registers as employed.
    [
        ("convocation", "2012-01-01", JOB_OFFER),
        ("application", "2013-01-01", "EMPREGADO"),
        ("intervention", "2013-02-01"),
    ],
    [("application", "SEM DATA")],
]

# Query name -> (filter condition, selected columns, expected rows).
EXPECTED = {
    "exit_classification": (
        "true",
        "application_id exit_no job_path days_since_start days_until_next",
        [
            (1, 1, "through_centre", 365, 365),
            (3, 1, "outside", 75, 364),
            (5, 1, None, 366, 365),
            (5, 2, "through_centre", 366, 365),
            (7, 1, "outside", 74, 443),
            (7, 2, None, 151, 366),
            (8, 1, None, 333, None),
        ],
    ),
    "placement_retention": (
        "true",
        "job_path placement_length cohort_share",
        [
            ("through_centre", "held_on", 1 / 8),
            ("outside", "returned", 1 / 8),
            ("outside", "held_on", 1 / 8),
        ],
    ),
    "cancellation_return": (
        "true",
        "application_id reappears",
        [(5, True), (7, False), (8, False)],
    ),
    "offer_funnel": (
        "true",
        "stage spells",
        [("registered", 10), ("called", 1), ("interviewed", 3), ("placed", 2)],
    ),
    "time_to_milestones": (
        "size(interview_dates) > 0",
        "application_id months_to_interview months_to_placement same_month",
        [(1, 12, 12, True), (3, 1, None, None), (5, 12, 12, True)],
    ),
    "time_to_job": (
        "cancellations > 0",
        "*",
        [("all", 0, 1, 2), ("all", 1, 1, 2), ("modular", 1, 1, 1)],
    ),
    "cleaning_attrition": (
        "true",
        "unit rule_name n",
        [
            *[
                ("applications", *rule)
                for rule in {
                    "raw": 10,
                    "bad_start": 1,
                    "employed": 1,
                    "kept": 8,
                }.items()
            ],
            *[("people", *rule) for rule in {"raw": 6, "kept": 4}.items()],
            *[
                ("events", *rule)
                for rule in {"raw": 22, "orphan": 1, "bad_date": 1, "kept": 18}.items()
            ],
        ],
    ),
    "spell_event_integrity": (
        "n_found > 0",
        "*",
        [
            ("event_without_spell", 22, 1),
            ("event_of_removed_spell", 21, 3),
            ("spell_with_only_application", 8, 3),
        ],
    ),
    "post_exit_activity": (
        "true",
        "exit_reason next_movement_type exits spells_continuing",
        [
            ("found_job", "application", 2, 0),
            ("found_job", "intervention", 1, 1),
            ("found_job", "cancellation", 1, 1),
            ("non_job_cancel", "application", 2, 1),
            ("non_job_cancel", "end", 1, 0),
        ],
    ),
    "label_drift": (
        "spells > 0",
        "*",
        [
            *[
                ("as_of", False, False, 3),
                ("as_of", True, True, 4),
                ("as_of", True, False, 1),
            ],
            *[
                ("matured", False, False, 4),
                ("matured", True, True, 2),
                ("matured", False, True, 2),
            ],
        ],
    ),
    "split_leakage_audit": (
        "spells > 0",
        "split_name side spells shared_people already_exited n_events future_events",
        [
            ("action_date_split", "train", 4, 0, 1, 5, 0),
            ("start_date_split", "train", 1, 1, 1, 5, 0),
            ("start_date_split", "test", 4, 1, 0, 5, 1),
            ("active_period_split", "train", 1, 0, 0, 1, 0),
            ("active_period_split", "test", 2, 0, 0, 2, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tables = defaultdict(list)
    for person_id, events in enumerate(HISTORIES):
        for event_type, *details in events:
            tables[event_type].append(
                create_event_row(
                    event_type, len(tables[event_type]) + 1, person_id, *details
                )
            )
    data_dir = write_tables(tmp_path_factory.mktemp("outcomes"), tables)

    def run_query(name):
        condition, columns, _ = EXPECTED[name]
        return collect_rows(
            all_queries()[name](spark, data_dir)
            .filter(condition)
            .select(columns.split())
        )

    return dict(zip(EXPECTED, parallel_map(spark, run_query, EXPECTED), strict=True))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name], EXPECTED[name][2])
