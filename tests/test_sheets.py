"""Test municipal spreadsheet loading. The notes and their overflow across fields and lines are synthetic."""

import csv

import pandas as pd
import pytest

from spellwork.operators.frames import create_local_dataframe
from spellwork.plans.town.queries import municipal_sheets_load
from spellwork.sources.layouts import Field
from spellwork.sources.sheets import QUARANTINE, load_sheets, read_records
from spellwork.sources.upload import RECEIPTS
from tests.support import get_current_version_dir, collect_rows

ID = Field("id", "bigint", required=True)
DAY = Field("day", width=10)
NOTES = Field("notes")
LAYOUTS = {
    "last": (ID, DAY, NOTES),
    "middle": (ID, NOTES, Field("hours", "bigint"), DAY),
}

# (record text, expected status) pairs for each file.
RECORDS = {
    "last-1.csv": [
        ("ID,Dia,Notas", "header"),
        ('17.0,2016-02-01,"diz ""volto""\r\n\n3, talvez\nem maio €,"\r', "loaded"),
        ("18,2016-02-03,ligar, mas só de manhã", "wrong_field_count"),
        ("19,2016-02-04,primeira linha", "cut_by_line_break"),
        ("segunda linha", "wrong_field_count"),
        ('20,2016-02-05,"nunca fecha', "broken_quotes"),
        (" 21 ,,NA", "loaded"),
        ('22,2016-02-06,ecrã de 24"', "broken_quotes"),
        ("ver ficha 23,2016-02-07,", "unusable_required_field"),
        (',2016-02-08,"sem\nnúmero"', "unusable_required_field"),
        ("24,2016-02-09 10:00:00,", "too_wide"),
        ("25,2016-0", "wrong_field_count"),
        ("", "blank"),
        (",,", "blank"),
        ("ID,Dia,Notas", "header"),
    ],
    "middle-1.csv": [
        ("ID,Notas,Horas,Dia", "header"),
        ('0031,"a\nb",N/D,', "loaded"),
        ("32,,8.0,null", "loaded"),
    ],
    "middle-2.csv": [("ID,Notas,Horas,Dia", "header")],
    "draft-1.csv": [("a,b", "unknown_sheet"), ("1,2", "unknown_sheet")],
}


def create_lines_df(spark, files):
    rows = [
        (name, *line)
        for name, text in files.items()
        for line in enumerate(text.split("\n"), start=1)
    ]
    return create_local_dataframe(
        spark, rows[::-1], "file_name string, line_no long, line_text string"
    )


def test_records_are_parsed_or_quarantined_with_reason(spark, tmp_path):
    files = {
        name: "\n".join(text for text, _ in records)
        for name, records in RECORDS.items()
    }
    tables = load_sheets(create_lines_df(spark, files), LAYOUTS, str(tmp_path))

    receipts_df = (
        tables.scan(RECEIPTS)
        .orderBy("file_name", "line_no")
        .select("file_name", "n_lines", "status")
    )
    expected = [
        (name, text.count("\n") + 1, status)
        for name in sorted(RECORDS)
        for text, status in RECORDS[name]
    ]
    assert collect_rows(receipts_df) == expected
    assert sorted(collect_rows(tables.scan("last"))) == [
        (17, "2016-02-01", 'diz "volto"\n\n3, talvez\nem maio €,', {}),
        (21, None, "NA", {}),
    ]
    expected_middle_rows = [
        (31, "a\nb", None, None, {"hours": "N/D"}),
        (32, None, 8, "null", {}),
    ]
    assert sorted(collect_rows(tables.scan("middle"))) == expected_middle_rows
    invalid_records = [
        record
        for records in RECORDS.values()
        for record in records
        if record[1] not in ("loaded", "header", "blank")
    ]
    assert sorted(
        collect_rows(tables.scan(QUARANTINE).select("record_text", "status"))
    ) == sorted(invalid_records)


def test_unclosed_quote_does_not_consume_later_records_in_chunked_file(skewed_spark):
    rows = [
        "header",
        '1,,"never closed',
        *[f'{record_id},,"two\nlines"' for record_id in range(2, 101)],
    ]
    records_df = read_records(
        create_lines_df(skewed_spark, {"last-1.csv": "\n".join(rows)}), LAYOUTS
    )
    assert dict(collect_rows(records_df.groupBy("status").count())) == {
        "header": 1,
        "broken_quotes": 1,
        "loaded": 99,
    }


def test_empty_input_produces_empty_tables(spark, tmp_path):
    tables = load_sheets(create_lines_df(spark, {}), LAYOUTS, str(tmp_path))
    assert tables.scan("middle").count() == tables.scan(RECEIPTS).count() == 0


def test_sample_load_covers_every_line_and_matches_csv_reader(
    spark, medium_dir, tmp_path
):
    receipts_pdf = municipal_sheets_load(spark, medium_dir, str(tmp_path)).toPandas()
    lines_by_key = (
        pd.read_parquet(f"{medium_dir}/sheet_line.parquet")
        .set_index(["file_name", "line_no"])
        .line_text.to_dict()
    )
    record_line_keys = [
        [(row.file_name, row.line_no + offset) for offset in range(row.n_lines)]
        for row in receipts_pdf.itertuples()
    ]
    assert sorted(key for line_keys in record_line_keys for key in line_keys) == sorted(
        lines_by_key
    )
    assert (receipts_pdf.status == "loaded").mean() == pytest.approx(0.92, abs=0.03)

    for sheet, loaded_pdf in receipts_pdf[receipts_pdf.status == "loaded"].groupby(
        "sheet"
    ):
        sheet_pdf = pd.read_parquet(
            get_current_version_dir(spark, tmp_path) / f"{sheet}.parquet"
        )
        record_texts = [
            "\n".join(
                lines_by_key[key].removesuffix("\r") for key in record_line_keys[i]
            )
            for i in loaded_pdf.index
        ]
        notes = [
            fields[sheet_pdf.columns.get_loc("observacoes")]
            for fields in csv.reader(record_texts, strict=True)
        ]
        expected = sorted(zip(loaded_pdf.id, notes, strict=True))
        assert (
            sorted(zip(sheet_pdf.id, sheet_pdf.observacoes.fillna(""), strict=True))
            == expected
        )
