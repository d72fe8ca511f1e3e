"""Tests for streaming queries with late data, failures and restarts."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spellwork.journeys.events import union_event_tables
from spellwork.plans.catalog import all_queries, has_sql
from spellwork.plans.streams.queries import stream_monthly_intake
from spellwork.runtime import parallel_map
from spellwork.sources.publishing import UpsertTable, VersionedFolder
from spellwork.streaming.aggregates import spell_status
from spellwork.streaming.sinks import upsert_stream
from spellwork.streaming.sources import stream_table
from spellwork.vocabulary import EVENT_TYPES, PLACED
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_event_row,
    collect_rows,
    run_reference_sql_as_pandas,
    run_reference_sql,
)

STREAMING_QUERIES = [name for name in all_queries() if name.startswith("stream_")]


def write_register_batches(source_dir, target_dir, batch_indices, of):
    """Split each register table into `of` batches and write the selected batches as Parquet files."""
    for name in EVENT_TYPES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        (target_dir / f"{name}.parquet").mkdir(exist_ok=True)
        for batch_index in batch_indices:
            path = target_dir / f"{name}.parquet" / f"{batch_index}.parquet"
            pq.write_table(table[batch_index::of], path)
            # Backdate the file: a late file moved into the directory keeps its original modification time.
            os.utime(path, (0, 1_500_000_000 - batch_index * 10_000_000))


def test_spell_status_handles_out_of_order_events(spark, tmp_path):
    event_types = ["application", "cancellation", "interview"]
    for name in event_types:
        (tmp_path / name).mkdir()

    def ingest_and_get_status(*new_events):
        for name, index, event_date in new_events:
            table = create_arrow_table(
                name, [create_event_row(name, index, 1, event_date, result=PLACED)]
            )
            pq.write_table(table, tmp_path / name / f"{index}.parquet")
        events = union_event_tables(
            {
                name: stream_table(spark, name, str(tmp_path / name))
                for name in event_types
            }
        )
        return collect_rows(
            upsert_stream(spell_status(events), ["ute_id"], str(tmp_path / "status"))
        )

    assert (
        ingest_and_get_status(
            ("interview", 1, "2015-03-01"), ("cancellation", 1, "2015-09-01")
        )
        == []
    )
    assert ingest_and_get_status(("application", 1, "2015-01-01")) == [
        (1, 1, date(2015, 1, 1), date(2015, 3, 1), "placed")
    ]
    assert ingest_and_get_status(
        ("application", 2, "2015-09-01"), ("application", 3, "2014-01-01")
    ) == [(1, 2, date(2015, 9, 1), date(2015, 9, 1), "cancelled")]


@pytest.mark.parametrize("after_the_write", [False, True])
def test_restart_after_failure_processes_rows_exactly_once(
    spark, small_dir, tmp_path, monkeypatch, after_the_write
):
    write_register_batches(small_dir, tmp_path, range(3), of=3)
    original_upsert = UpsertTable.upsert

    def fail_on_second_batch(table, rows, batch):
        if batch == "0" or after_the_write:
            original_upsert(table, rows, batch)
        if batch != "0":
            raise InterruptedError
        return True

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", fail_on_second_batch)
        stream_monthly_intake(spark, str(tmp_path), str(tmp_path), batch_bytes=1)

    intake = stream_monthly_intake(spark, str(tmp_path), str(tmp_path), batch_bytes=1)
    assert_same_rows(
        collect_rows(intake), run_reference_sql(small_dir, "stream_monthly_intake")[1]
    )
    assert len(VersionedFolder(spark, str(tmp_path / "table")).versions()) == 3


@pytest.mark.parametrize("files", [1, 2, 3])
def test_resumed_stream_ingests_new_file(spark, small_dir, tmp_path, files):
    def run_query(name):
        return all_queries()[name](spark, str(tmp_path), str(tmp_path / name))

    write_register_batches(small_dir, tmp_path, range(files), of=files + 1)
    parallel_map(spark, run_query, STREAMING_QUERIES)
    write_register_batches(small_dir, tmp_path, [files], of=files + 1)
    for name, result in zip(
        STREAMING_QUERIES,
        parallel_map(spark, run_query, STREAMING_QUERIES),
        strict=True,
    ):
        if has_sql(name):
            assert_same_rows(
                collect_rows(result), run_reference_sql(small_dir, name)[1]
            )
            assert any((tmp_path / name).rglob("*.changelog"))
        else:
            spells = run_reference_sql_as_pandas(small_dir, "clean_spells").query(
                "app_start_date >= '2015-01-30'"
            )
            assert sorted(row.application_id for row in result.collect()) == sorted(
                spells.application_id
            )
