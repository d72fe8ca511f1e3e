"""End-to-end CLI tests, from raw file ingestion to scoring."""

import json

import pyarrow.parquet as pq
import pytest

from spellwork.cli import main
from spellwork.journeys.deliveries import IncrementalEventLog
from spellwork.sources.publishing import read_published
from spellwork.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_current_version_dir,
    collect_rows,
    run_reference_sql_as_pandas,
)


def run_cli(*args):
    main([str(arg) for arg in args])


def test_uploaded_files_can_be_queried_and_merged(spark, small_dir, tmp_path, capsys):
    input_dir = tmp_path / "files"
    register_dir = tmp_path / "register"
    input_dir.mkdir()
    lines = (
        pq.read_table(f"{small_dir}/export_line.parquet")
        .to_pandas()
        .sort_values("line_no")
    )
    for name, content in lines.groupby("file_name").line_bytes:
        (input_dir / name).write_bytes(b"\n".join(content) + b"\n")

    run_cli("upload", input_dir, register_dir)
    assert "loaded" in capsys.readouterr().out
    log_df = read_table(
        spark, str(get_current_version_dir(spark, register_dir)), "event_log"
    )

    run_cli(
        "query", register_dir, "event_log_build", "--output-dir", tmp_path / "rebuilt"
    )
    expected_df = log_df.selectExpr("*", "year(movement_event_date)")
    assert_same_rows(
        collect_rows(read_published(spark, str(tmp_path / "rebuilt"))),
        collect_rows(expected_df),
    )

    run_cli("merge", register_dir, tmp_path / "log", "--delivery", 1)
    merged_df = IncrementalEventLog(spark, str(tmp_path / "log")).read()
    assert_same_rows(
        collect_rows(merged_df.select(log_df.columns)), collect_rows(log_df)
    )

    with pytest.raises(SystemExit, match="uses the key"):
        run_cli("merge", register_dir, tmp_path / "log", "--delivery", 2)
    run_cli("upload", input_dir, register_dir, "--log", tmp_path / "log")
    run_cli("merge", register_dir, tmp_path / "log", "--delivery", 2)
    merged_df = IncrementalEventLog(spark, str(tmp_path / "log")).read()
    assert (
        merged_df.count()
        == merged_df.select("movement_type", "movement_index").distinct().count()
        == 2 * log_df.count()
    )


def test_loads_sheets_using_schema_file(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "oficinas-1.csv").write_text(
        "ID,Notas\r\n17,já 20€\r\n", encoding="utf-8"
    )
    (tmp_path / "layouts.csv").write_text(
        "a,b,c,d,e,f\noficinas,1,id,integer,,true\noficinas,2,notas,text,6,false\n"
    )
    run_cli("sheets", tmp_path / "files", tmp_path / "layouts.csv", tmp_path / "town")
    loaded_df = read_table(
        spark, str(get_current_version_dir(spark, tmp_path / "town")), "oficinas"
    )
    assert collect_rows(loaded_df) == [(17, "já 20€", {})]


def test_trained_model_scores_open_spells(spark, small_dir, tmp_path):
    run_cli(
        "train",
        small_dir,
        tmp_path / "model",
        "--on",
        "2015-10-30",
        "--type",
        "tree",
        "--features",
        "basic",
    )
    run_cli(
        "score",
        small_dir,
        tmp_path / "model",
        "--on",
        "2016-01-30",
        "--save",
        tmp_path / "scores",
    )
    scored_ids = [
        row.application_id
        for row in read_published(spark, str(tmp_path / "scores")).collect()
    ]
    assert sorted(scored_ids) == sorted(
        run_reference_sql_as_pandas(small_dir, "action_date_split")
        .query("side == 'test'")
        .application_id
    )

    later_date_args = ["--on", "2017-05-01", "--last-start", "2017-05-01"]
    run_cli(
        "score",
        small_dir,
        tmp_path / "model",
        *later_date_args,
        "--results",
        tmp_path / "results",
    )
    run_cli("rank", small_dir, tmp_path / "results", "--save", tmp_path / "list")
    ranking = (
        read_published(spark, str(tmp_path / "list"))
        .toPandas()
        .sort_values("list_rank")
    )
    recent_applications = (
        read_table(spark, small_dir, "application")
        .filter("candidatura_data LIKE '2017%'")
        .toPandas()
    )
    assert (
        ranking.ltu_risk_score.is_monotonic_decreasing
        and ranking.application_id.isin(recent_applications.table_index).any()
    )


def test_invalid_request_exits_with_clear_error(spark, small_dir, tmp_path):
    with pytest.raises(SystemExit, match="use --save"):
        run_cli("query", small_dir, "offer_funnel", "--output-dir", tmp_path)
    with pytest.raises(SystemExit, match="Nothing has been published"):
        run_cli("score", small_dir, tmp_path, "--on", "2016-01-30")


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        run_cli("query", "--help")
    assert "offer_funnel: The funnel" in capsys.readouterr().out
