"""Test delivery repair and loading against a line-by-line Python reference implementation."""

import csv
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from spellwork.journeys import deliveries
from spellwork.journeys.deliveries import IncrementalEventLog
from spellwork.operators.quality import DataIntegrityError
from spellwork.plans.loading import queries
from spellwork.plans.spells.queries import model_dataset_export
from spellwork.runtime import get_shared_dir
from spellwork.sources import publishing
from spellwork.sources.csv_files import read_csv, write_csv_lines
from spellwork.sources.exports import read_export_lines
from spellwork.sources.layouts import EXPORT_LAYOUTS
from spellwork.sources.publishing import VersionedFolder
from spellwork.sources.tables import ParquetTables, read_table
from spellwork.sources.upload import QUARANTINE
from tests.support import (
    assert_same_rows,
    get_current_version_dir,
    create_event_row,
    create_table_df,
    collect_rows,
    run_reference_sql,
    write_tables,
)

VALIDATION_RULES = ("malformed", "missing", "not_integer", "too_wide")
INTEGER_BITS = {"int": 31, "bigint": 63}


def parse_strict_csv_line(line):
    """Parse a line into fields according to RFC 4180. Return None if the quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "bare"
    return None if state == "quoted" else tuple(field or None for field in fields)


def find_validation_errors(fields, layout):
    if fields is None or len(fields) != len(layout):
        yield "*", "malformed"
        return
    for value, field in zip(fields, layout, strict=True):
        bits = INTEGER_BITS.get(field.type)
        if value is None:
            yield from [(field.name, "missing")] * field.required
        elif bits and not (
            re.fullmatch("-?[0-9]+", value) and -(2**bits) <= int(value) < 2**bits
        ):
            yield field.name, "not_integer"
        elif not bits and len(value) > field.width:
            yield field.name, "too_wide"


class ExpectedLoadResult:
    """Reference result of sequentially loading the repaired lines in a directory."""

    def __init__(self, data_dir):
        self.tables = defaultdict(list)
        self.receipts = []
        self.quarantine = []
        self.faults = Counter()
        self.lines_read = Counter()
        seen = set()
        _, repaired_lines = run_reference_sql(data_dir, "export_files_repair")
        for *line_key, source, text in sorted(
            line for line in repaired_lines if line[2] in EXPORT_LAYOUTS
        ):
            layout = EXPORT_LAYOUTS[source]
            fields = parse_strict_csv_line(text)
            errors = list(find_validation_errors(fields, layout))
            failed_rules = [
                rule for rule in VALIDATION_RULES if rule in dict(errors).values()
            ]
            if "malformed" not in failed_rules and (source, fields) in seen:
                errors.append(("*", "repeated"))
            seen.add((source, fields))
            self.lines_read[source] += 1
            self.faults.update((source, *error) for error in errors)
            if failed_rules:
                self.receipts.append(
                    (*line_key, source, failed_rules[0], None, None, None)
                )
                self.quarantine.append((*line_key, source, failed_rules[0], text))
                continue
            row = {"table_index": len(self.tables[source]) + 1}
            for value, field in zip(fields, layout, strict=True):
                row[field.name] = int(value) if field.type in INTEGER_BITS else value
            self.tables[source].append(row)
            self.receipts.append(
                (
                    *line_key,
                    source,
                    "loaded",
                    row["table_index"],
                    row["anomes"],
                    row["ute_id"],
                )
            )


@pytest.fixture(
    scope="module",
    params=[("spark", "small_dir"), ("skewed_spark", "awkward_dir")],
    ids="-".join,
)
def delivery(request):
    session, data_dir = map(request.getfixturevalue, request.param)
    return session, data_dir, ExpectedLoadResult(data_dir)


def test_every_line_is_loaded_or_quarantined(delivery, tmp_path):
    session, data_dir, expected = delivery
    assert_same_rows(
        collect_rows(queries.register_upload(session, data_dir, str(tmp_path))),
        expected.receipts,
    )
    tables = ParquetTables(session, str(get_current_version_dir(session, tmp_path)))
    assert_same_rows(collect_rows(tables.scan(QUARANTINE)), expected.quarantine)
    for source in EXPORT_LAYOUTS:
        assert_same_rows(
            collect_rows(tables.scan(source)),
            [tuple(row.values()) for row in expected.tables[source]],
        )


def test_every_constraint_violation_is_reported(delivery):
    session, data_dir, expected = delivery
    expected_report = [
        (*error, count, expected.lines_read[error[0]])
        for error, count in expected.faults.items()
    ]
    assert_same_rows(
        collect_rows(queries.export_constraint_report(session, data_dir)),
        expected_report,
    )


def test_event_log_from_files_matches_log_from_loaded_tables(delivery, tmp_path):
    session, data_dir, expected = delivery
    _, expected_events = run_reference_sql(
        write_tables(tmp_path, expected.tables), "event_log_build"
    )
    assert_same_rows(
        collect_rows(queries.files_to_event_log(session, data_dir)), expected_events
    )


def test_interrupted_upload_publishes_nothing_and_can_be_retried(
    spark, small_dir, tmp_path, monkeypatch
):
    def raise_interrupted(tables):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(deliveries, "build_event_log", raise_interrupted)
        queries.files_to_event_log(spark, small_dir, str(tmp_path))
    assert VersionedFolder(spark, str(tmp_path)).versions() == []

    log_df = queries.files_to_event_log(spark, small_dir, str(tmp_path))
    keys = [
        (source, row["table_index"])
        for source, rows in ExpectedLoadResult(small_dir).tables.items()
        for row in rows
    ]
    assert_same_rows(
        collect_rows(log_df.select("movement_type", "movement_index")), keys
    )


def test_repaired_files_contain_header_and_unchanged_lines(
    skewed_spark, awkward_dir, tmp_path
):
    lines_df = queries.export_files_repair(skewed_spark, awkward_dir, str(tmp_path))
    headers, written_lines = defaultdict(set), []
    for file in get_current_version_dir(skewed_spark, tmp_path).glob("*/*.csv"):
        header, *data_lines = (
            file.read_bytes().decode("utf-8").removesuffix("\n").split("\n")
        )
        headers[file.parent.name].add(header)
        written_lines += [(file.parent.name, line) for line in data_lines]
    assert_same_rows(
        written_lines, collect_rows(lines_df.select("source", "line_text"))
    )
    assert headers["cancellation"] == {
        ",".join(field.name for field in EXPORT_LAYOUTS["cancellation"])
    }
    assert headers["intervention_referrals"] == {"Ano Mês,É-Novo?,A.B"}


def test_line_numbers_are_consecutive_across_input_splits(skewed_spark, tmp_path):
    session = skewed_spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    files = {
        "a-1.csv": [f"{i},ação\r".encode("latin-1") for i in range(900)],
        "b-1.csv": [b"", b"x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes(b"\n".join(lines) + b"\n")
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_same_rows(collect_rows(read_export_lines(session, str(tmp_path))), expected)


def test_read_csv_uses_column_positions_and_declared_encoding(spark, tmp_path):
    (tmp_path / "people.csv").write_bytes(
        'Código,Nome\n1,"Conceição, M."\n2,\n'.encode("latin-1")
    )
    people_df = read_csv(
        spark, str(tmp_path), "id int, name string", encoding="ISO-8859-1"
    )
    assert collect_rows(people_df) == [(1, "Conceição, M."), (2, None)]


def test_dataset_export_preserves_all_registration_fields(spark, awkward_dir, tmp_path):
    application_ids = {
        row.application_id
        for row in model_dataset_export(spark, awkward_dir, str(tmp_path)).collect()
    }
    applications_df = read_table(spark, awkward_dir, "application")
    exported_rows = []
    for file in get_current_version_dir(spark, tmp_path).glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as f:
            exported_rows += [
                tuple(record[column] for column in applications_df.columns)
                for record in csv.DictReader(f)
            ]
    registrations = [
        row for row in applications_df.collect() if row.table_index in application_ids
    ]
    assert_same_rows(
        exported_rows,
        [
            tuple("" if value is None else str(value) for value in row)
            for row in registrations
        ],
    )


def test_late_arriving_registration_reassigns_stored_events(spark, tmp_path):
    def create_delivery(**table_rows):
        return {
            name: create_table_df(
                spark, name, [create_event_row(name, *row) for row in table_rows[name]]
            )
            for name in table_rows
        }

    def get_convocation_application_ids():
        convocations_df = (
            IncrementalEventLog(spark, str(tmp_path))
            .read()
            .filter("movement_type = 'convocation'")
        )
        return [
            (row.first_application_id, row.application_id)
            for row in convocations_df.orderBy("movement_index").collect()
        ]

    log = IncrementalEventLog(spark, str(tmp_path))
    convocations = [(1, 1, "2014-01-05"), (2, 1, "2014-03-05"), (3, 1, "2014-06-05")]
    assert log.merge(
        1,
        create_delivery(application=[(10, 1, "2014-02-01")], convocation=convocations),
    )
    assert get_convocation_application_ids() == [(-1, -1), (10, 10), (10, 10)]

    late_delivery = create_delivery(
        application=[(11, 1, "2014-01-05"), (12, 1, "2014-06-01")],
        convocation=[(4, 1, "2014-04-01")],
    )
    assert log.merge(2, late_delivery)
    reopened_log = IncrementalEventLog(spark, str(tmp_path))
    assert not reopened_log.merge(2, late_delivery)
    assert reopened_log.merged() == [1, 2]
    assert get_convocation_application_ids() == [(-1, 11), (10, 10), (10, 12), (10, 10)]


def test_duplicate_key_rejects_entire_delivery(spark, tmp_path):
    def create_delivery(*keys):
        return {
            "application": create_table_df(
                spark,
                "application",
                [create_event_row("application", key, key, "") for key in keys],
            )
        }

    log = IncrementalEventLog(spark, str(tmp_path))
    log.merge(1, create_delivery(1, 2))
    for keys in [(2, 3), (3, 3)]:
        with pytest.raises(DataIntegrityError, match=f"'movement_index': {keys[0]}"):
            log.merge(2, create_delivery(*keys))
    assert (log.merged(), log.last_keys()) == ([1], {"application": 2})


def test_empty_partitions_do_not_produce_headerless_files(spark, tmp_path):
    lines_df = (
        spark.range(40, numPartitions=4)
        .filter("id >= 25")
        .selectExpr("string(id) AS line_text")
    )
    write_csv_lines(lines_df, "number", str(tmp_path / "files"))
    files = sorted(tmp_path.rglob("part-*"))
    assert [(file.suffix, *file.read_text().split()[:2]) for file in files] == [
        (".csv", "number", "25"),
        (".csv", "number", "30"),
    ]


def test_merge_retains_bounded_intermediate_data_per_event(spark, tmp_path):
    def list_work_files():
        dir_entries = os.walk(get_shared_dir(spark).removeprefix("file:"))
        return {
            Path(dirpath, name) for dirpath, _, names in dir_entries for name in names
        }

    num_events = 50_000
    existing_files = list_work_files()
    log = IncrementalEventLog(spark, str(tmp_path))
    template_df = create_table_df(
        spark, "convocation", [create_event_row("convocation", 0, 0, "2014-01-05")]
    ).drop("table_index", "ute_id")
    log.merge(
        1,
        {
            "convocation": spark.range(num_events)
            .selectExpr("id AS table_index", "id div 9 AS ute_id")
            .join(template_df)
        },
    )
    assert (
        0
        < sum(file.stat().st_size for file in list_work_files() - existing_files)
        < 30 * num_events
    )
    assert log.read().count() == num_events


def test_merge_looks_up_stored_events_only_for_late_arriving_registrations(
    spark, tmp_path, monkeypatch
):
    def create_delivery(name, dates):
        return {
            name: create_table_df(
                spark,
                name,
                [
                    create_event_row(name, key, key, event_date)
                    for key, event_date in enumerate(dates)
                ],
            )
        }

    def spy_join(df, lookup_df, keys, original_join=deliveries.small_lookup_join):
        if "registers_on" in lookup_df.columns:
            lookup_ids.extend(collect_rows(lookup_df.select("ute_id")))
        return original_join(df, lookup_df, keys)

    lookup_ids = []
    log = IncrementalEventLog(spark, str(tmp_path))
    monkeypatch.setattr(deliveries, "small_lookup_join", spy_join)
    log.merge(1, create_delivery("convocation", ["2014-03-05"] * 9))
    log.merge(2, create_delivery("application", ["2014-03-05"] + ["2014-03-06"] * 8))
    assert lookup_ids == [(0,)]

    monkeypatch.setattr(publishing, "_MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(publishing, "_KEY_BUCKETS", 2)
    expected = [(0, 0), *[(person_id, -1) for person_id in range(1, 9)]]
    convocations_df = log.read().filter("movement_type = 'convocation'")
    assert_same_rows(
        collect_rows(convocations_df.select("ute_id", "application_id")), expected
    )
