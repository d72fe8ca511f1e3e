"""Test atomic publishing, upserts, table storage backends and the shared directory."""

from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest

from spellwork.journeys.events import publish_event_log
from spellwork.journeys.register import Register
from spellwork.operators.frames import create_local_dataframe
from spellwork.operators.quality import DataIntegrityError
from spellwork.plans.evaluation.queries import evaluation_grid
from spellwork.plans.town.queries import active_resident_profile
from spellwork.runtime import CHECKPOINT_SETTING, new_work_dir, get_shared_dir
from spellwork.sources.publishing import UpsertTable, read_published, overwrite_table
from spellwork.sources.tables import CatalogTables, JdbcTables, read_table
from tests.support import assert_same_rows, collect_rows, run_reference_sql


def test_overwrite_replaces_table_and_preserves_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("kept")
    overwrite_table(spark.range(5), str(tmp_path))
    overwrite_table(
        spark.range(2).selectExpr("id", "2016 AS year"),
        str(tmp_path),
        partition_by=["year"],
    )
    assert sorted(collect_rows(read_published(spark, str(tmp_path)))) == [
        (0, 2016),
        (1, 2016),
    ]
    assert unrelated_file.exists()


def test_read_published_raises_when_no_version_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        read_published(spark, str(tmp_path / "absent"))


def test_publish_rejects_duplicate_events_and_preserves_previous_log(
    spark, small_dir, tmp_path
):
    log_df = publish_event_log(
        Register.in_folder(spark, small_dir).event_log(), str(tmp_path)
    )
    with pytest.raises(DataIntegrityError):
        publish_event_log(log_df.union(log_df.limit(1)), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == log_df.count()


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(
        spark,
        str(tmp_path),
        create_local_dataframe(spark, [], schema).schema,
        ["key"],
        compact_after=2,
    )
    assert table.read().count() == 0

    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, None: 2}, {"a": None}, {}, {None: 3, "b": 4}, {"a": 5}]
    ):
        assert table.upsert(
            create_local_dataframe(spark, changes.items(), schema), f"batch {batch_id}"
        )
        expected |= changes
        assert_same_rows(collect_rows(table.read()), list(expected.items()))

    assert not table.upsert(
        create_local_dataframe(spark, [("a", 9)], schema), "batch 0"
    )
    assert_same_rows(collect_rows(table.read()), list(expected.items()))


def test_active_resident_profile_publishes_unmatched_records(
    spark, awkward_dir, tmp_path
):
    active_resident_profile(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        collect_rows(read_published(spark, str(tmp_path))),
        run_reference_sql(awkward_dir, "unmatched_town_records")[1],
    )


def test_register_reads_from_catalog_tables(spark, small_dir, tmp_path):
    spark.sql(f"CREATE DATABASE job_centre LOCATION '{tmp_path}'")
    tables = CatalogTables(spark, "job_centre")
    tables.append("application", read_table(spark, small_dir, "application"))
    assert Register(tables).spells().count() == len(
        run_reference_sql(small_dir, "clean_spells")[1]
    )


def test_jdbc_read_is_partitioned_by_key_range():
    # The session is mocked and the URL is a placeholder; no database connection is made.
    session = MagicMock()
    url = "jdbc:postgresql://database.invalid/centre"
    session.read.jdbc.return_value.dtypes = [
        ("table_index", "bigint"),
        ("ute_id", "bigint"),
    ]
    session.read.jdbc.return_value.first.return_value = (1, 900)
    JdbcTables(session, url, "register", connections=4).scan("application")
    session.read.jdbc.assert_called_with(
        url, "register.application", "table_index", 1, 900, 4, properties={}
    )


def create_fake_cluster_session(conf):
    """Create a stub cluster session with only the attributes needed to resolve the shared directory."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_work_dir_is_under_configured_shared_dir():
    session = create_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_work_dir(session, "trial").startswith("hdfs:///shared/trial-")


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(create_fake_cluster_session({}))
