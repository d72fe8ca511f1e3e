"""Test the daily rollup and its downstream queries when events exceed the per-task row limit."""

import pytest

from spellwork.operators.skew import HOT_KEY_ROWS_SETTING, TASK_ROWS_SETTING
from spellwork.plans.catalog import all_queries
from tests.support import assert_same_rows, collect_rows, run_reference_sql


def assert_correct_with_extra_partitions(spark, data_dir, query_name, hot_key_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set(TASK_ROWS_SETTING, "100")
    session.conf.set(HOT_KEY_ROWS_SETTING, str(hot_key_rows))
    result_df, (columns, expected) = all_queries()[query_name](
        session, data_dir
    ), run_reference_sql(data_dir, query_name)
    assert_same_rows(collect_rows(result_df.select(columns)), expected)
    assert result_df.rdd.getNumPartitions() > 8


@pytest.mark.parametrize("hot_key_rows", [40, 10_000])
def test_running_counts_scale_partitions_with_row_count(
    spark, awkward_dir, hot_key_rows
):
    assert_correct_with_extra_partitions(
        spark, awkward_dir, "running_event_counts", hot_key_rows
    )


def test_journey_endpoints_scale_partitions_with_row_count(spark, awkward_dir):
    assert_correct_with_extra_partitions(spark, awkward_dir, "journey_endpoints", 40)
