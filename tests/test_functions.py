"""Boundary value tests for column expressions."""

import calendar
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spellwork.functions import dates
from spellwork.functions.delimited import column_names, split_fields
from spellwork.functions.numbers import parse_quantity, parse_sheet_id
from spellwork.functions.recodes import bucketize, major_group, recode
from spellwork.operators.frames import create_local_dataframe

UNREADABLE = dates.INVALID_DATE_SENTINEL

# The malformed strings below are synthetic test data.
TEXT_CASES = {
    dates.normalize_date: {
        "2014-02-28": date(2014, 2, 28),
        "2014-02-28 23:59:59": date(2014, 2, 28),
        "1678-01-01": date(1678, 1, 1),
        "2261-12-31": date(2261, 12, 31),
        "": None,
        None: UNREADABLE,
        **dict.fromkeys(
            [
                "1677-12-31",
                "2262-01-01",
                "2014-02-30",
                "2014-2-3",
                "2014-02-28\n",
                "SEM DATA",
            ],
            UNREADABLE,
        ),
        **dict.fromkeys(
            ["2014-02-28 24:00:00", "2014-02-28 10:60:00", "2014-02-28T10:00:00"],
            UNREADABLE,
        ),
    },
    dates.period_of_text: {
        "2014-02-30": 201402,
        "2014-13": 201413,
        "14-02-01": None,
        None: None,
    },
    parse_quantity: {
        "2": 2.0,
        "2.50": 2.5,
        "2.": None,
        "1,5": None,
        " 2": None,
        "-1": None,
        "1e3": None,
        "": None,
    },
    parse_sheet_id: {
        "17": 17,
        " 17 ": 17,
        "0017": 17,
        "17.0": 17,
        "17.00": None,
        "ficha 17": None,
        "9" * 19: None,
    },
    split_fields: {
        "a,b": ["a", "b"],
        ' a ,"",': [" a ", None, None],
        '"a,b","say ""hi"""': ["a,b", 'say "hi"'],
        "": [None],
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
        "," * 50_000: [None] * 50_001,
        **dict.fromkeys(['"open,b', 'a"b,c', '"a"b,c', ' "a",b']),
    },
    column_names: {
        "Ute-Id,Ano Mês,É novo?,a.b": ["ute_id", "ano_mês", "é_novo", "a_b"]
    },
}


def evaluate(spark, expression, values, spark_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {spark_type}"
    )
    return dict(df.select("value", expression).collect())


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_parses_text_strictly(spark, function):
    assert (
        evaluate(spark, function("value"), TEXT_CASES[function]) == TEXT_CASES[function]
    )


def test_recode_distinguishes_null_from_unmapped_values(spark):
    recoded = recode("value", {"low": ["a", "b"]}, other="other", missing="none")
    assert evaluate(spark, recoded, ["a", "b", "A", None]) == {
        "a": "low",
        "b": "low",
        "A": "other",
        None: "none",
    }


def test_bucket_upper_bound_is_exclusive(spark):
    bucket = bucketize("value", {"young": 30, "middle": 50}, top="old")
    assert evaluate(spark, bucket, [29, 30, 50, None], "int") == {
        29: "young",
        30: "middle",
        50: "old",
        None: None,
    }


def test_major_group_falls_back_to_the_next_code(spark):
    group = major_group(["value", F.lit("9x")], list("abcdefghij"), "?")
    assert evaluate(spark, group, ["012", " 1", "", None]) == {
        "012": "a",
        " 1": "j",
        "": "j",
        None: "j",
    }


def test_365_days_is_less_than_twelve_average_months(spark):
    is_under_twelve_months = dates.average_months(date(2014, 1, 1), "value") < 12
    cases = {date(2015, 1, 1): True, date(2015, 1, 2): False}
    assert evaluate(spark, is_under_twelve_months, cases, "date") == cases


def test_elapsed_time_ignores_session_timezone_dst(skewed_spark):
    elapsed = dates.seconds_between(date(2014, 3, 30), dates.parse_timestamp("value"))
    cases = {"2014-03-30 01:30:00": 5400, "2014-03-31": 86_400}
    assert evaluate(skewed_spark, elapsed, cases) == cases


def test_stepped_months_matches_iterative_reference(spark):
    def count_month_steps(start, end):
        steps = 0
        while (
            start := start + timedelta(calendar.monthrange(start.year, start.month)[1])
        ) <= end:
            steps += 1
        return steps

    days = [datetime(2011, 1, 1) + timedelta(offset) for offset in range(800)]
    starts = [
        day + timedelta(hours=hours)
        for day in days
        if day.day > 27 or day.day == 1
        for hours in (0, 9)
    ]
    durations = [
        -1,
        0,
        *range(28, 33),
        *range(58, 64),
        *range(90, 94),
        365,
        366,
        396,
        730,
        731,
        1500,
    ]
    intervals = [
        (start, start.replace(hour=0) + timedelta(duration))
        for start in starts
        for duration in durations
    ]
    df = create_local_dataframe(
        spark, intervals, "start timestamp_ntz, end timestamp_ntz"
    )
    for start, end, steps in df.withColumn(
        "steps", dates.stepped_months("start", "end")
    ).collect():
        assert steps == count_month_steps(start, end), (start, end)
