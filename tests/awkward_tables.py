"""Generate a small synthetic register with many edge cases.

Dates cluster around the boundaries used by the queries, one skewed person ID accounts for a third of all rows,
one convocation is duplicated many times, and string values and export lines are deliberately malformed.
"""

import csv
import io
import random
from datetime import date, timedelta

from spellwork import vocabulary
from spellwork.sources.layouts import EXPORT_LAYOUTS
from tests.support import create_arrow_table, create_event_row

SKEWED_PERSON_ID = 7
ROW_COUNTS = {
    "application": 700,
    "cancellation": 400,
    "category_change": 90,
    "convocation": 600,
    "intervention": 250,
    "interview": 400,
}

BOUNDARY_DATES = [
    "1980-01-01",
    "2007-01-01",
    "2010-05-01",
    "2011-01-29",
    "2012-01-30",
    "2012-02-29",
    "2013-01-30",
    "2013-12-31",
    "2014-01-30",
    "2014-03-30",
    "2014-05-01",
    "2014-10-30",
    "2015-01-30",
    "2015-03-29",
    "2015-04-01",
    "2015-04-30",
    "2015-07-31",
    "2015-10-30",
    "2016-01-30",
    "2016-04-30",
    "2016-12-30",
    "2017-01-29",
    "2017-06-01",
]
TIME_SUFFIXES = [
    "",
    "",
    " 00:00:00",
    " 00:00:01",
    " 01:30:00",
    " 12:00:00",
    " 18:10:48",
    " 23:59:59",
]
BAD_DATES = [
    "",
    "SEM DATA",
    "2014-02-30 00:00:00",
    "0000-00-00 00:00:00",
    "31/02/2012",
    "0214-05-05",
    "1677-12-31",
    "1678-01-01",
    "1899-12-30",
    "2261-12-31",
    "2262-01-01",
    "9999-12-31",
    "2015-03-04\n",
    " 2015-03-04",
    "2015-3-4",
    "2015-03-04 24:00:00",
    "2015-03-04 10:00:60",
    "2015-03-04T10:00:00",
    "2015-03-04 10:00",
    "2015-13-01",
    "２０１５-03-04",
]
NUMBERS = [
    None,
    "",
    "0.0",
    "1",
    "2.0",
    "2.5",
    "3",
    "4",
    "24",
    "59.9",
    "120",
    "240",
    "N/D",
    "1,5",
    " 2",
    "-1",
    "2.",
]
CODES = [None, "", "0110", "1.2", "5", "9629", " 512", "X1", "٣4"]
CATEGORIES = [
    *["DESEMPREGADO-NOVO EMPREGO", "DESEMPREGADO-1º EMPREGO"] * 4,
    *vocabulary.EMPLOYED_CATEGORIES,
    "empregado",
    "EMPREGADO ",
    "Desempregado",
]
SUBTYPES = {
    "application": CATEGORIES,
    "cancellation": [
        *vocabulary.JOB_FOUND_REASONS,
        "FALTA",
        "falta ",
        "POR CONTA DE outrem",
        "COLOCAÃ‡ÃƒO OUTREM",
    ],
    "category_change": [None, "OCUPADO"],
    "convocation": [vocabulary.JOB_OFFER, vocabulary.JOB_OFFER, "oferta", "SESSÃO"],
    "intervention": [
        "FORMAÇÃO MODULAR",
        "modular",
        "😀",
        "～",
        *[f"CURSO {number}" for number in range(12)],
    ],
    "interview": [11, 5_000_000_000],
}
RESULTS = [
    vocabulary.PLACED,
    vocabulary.ATTENDED,
    vocabulary.PLACED + " ",
    "NÃO APRESENTADO",
]
EDGE_CASE_FIELDS = [
    "",
    "x" * 3000,
    "-0",
    "007",
    "+1",
    " 1",
    "1.0",
    "2147483648",
    "-2147483648",
    "9" * 19,
    "a\rb",
    '"' * 900,
]
FREE_TEXTS = [
    None,
    "",
    " ",
    'a, "b"',
    "linha\nseguinte",
    "fim\r\n",
    "barra\\",
    "#1",
    "São João",
]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    tables = {
        event_type: _generate_events(rng, event_type)
        for event_type in vocabulary.EVENT_TYPES
    }
    return (
        tables
        | {"export_line": _generate_export_lines(rng, tables)}
        | _generate_model_run_tables(rng)
        | _generate_municipal_tables(rng)
    )


def _random_date_string(rng):
    if rng.random() < 0.08:
        return rng.choice(BAD_DATES)
    offset_days = rng.choice(
        [0, 0, 0, 1, -1, 365, 366, -365, 730, rng.randint(-200, 200)]
    )
    return f"{date.fromisoformat(rng.choice(BOUNDARY_DATES)) + timedelta(offset_days)}{rng.choice(TIME_SUFFIXES)}"


def _generate_events(rng, event_type):
    rows = []
    for index in rng.sample(
        range(1, ROW_COUNTS[event_type] + 1), ROW_COUNTS[event_type]
    ):
        person_id = SKEWED_PERSON_ID if rng.random() < 1 / 3 else rng.randint(1, 220)
        has_null_date = (
            event_type in ("cancellation", "intervention") and rng.random() < 0.03
        )
        period = rng.choice(
            [
                201012,
                201101,
                201213,
                201301,
                7,
                *[201412, 201501, 201512, 201612, 201701] * 4,
            ]
        )
        row = create_event_row(
            event_type,
            index,
            person_id,
            None if has_null_date else _random_date_string(rng),
            rng.choice(SUBTYPES[event_type]),
            rng.choice(RESULTS),
            **(_generate_registration(rng) if event_type == "application" else {}),
        )
        if rows and rng.random() < 0.06:
            row = rng.choice(rows)
        if index % 6 == 0 and event_type in ("convocation", "cancellation"):
            row = create_event_row(
                event_type,
                index,
                SKEWED_PERSON_ID,
                "2015-06-15",
                SUBTYPES[event_type][0],
                vocabulary.ATTENDED,
            )
        if index == 1 and event_type == "application":
            row = row | create_event_row(
                event_type, index, SKEWED_PERSON_ID, "2015-06-15", CATEGORIES[0]
            )
        rows.append(row | {"table_index": index, "anomes": period})
    return rows


def _generate_registration(rng):
    choices = {
        "sexo": "MMFFf",
        "dfreguesia": [
            "ALTO",
            "alto",
            "ÁGUA",
            "VALE, NOVO",
            "A.B `C`",
            f"RARA {rng.randint(1, 40)}",
        ],
        "ute_idade": [0, 14, 15, 29, 30, 49, 50, 64, 65, 80, 81, 114],
        "cnacionalidade": ["PT", "NA", "pt"],
        "chabilitacao_escolar": [
            "NS",
            "SL",
            "04",
            "06",
            "09",
            "11",
            "12",
            "PS",
            "LC",
            "DT",
            "4",
        ],
        "dhabilitacao_escolar": ["9 ANOS", "9 anos", ""],
        "cdeficiencia": [0, 0, 3, -1],
        "candidatura_rinsc": "SNn",
        "ute_estado_civil": "SCD",
        "sub_rsi": "SN",
        "ute_plano_emprego": "SN?",
        "ute_plano_emprego_anterior": "SN?",
        "candidatura_local_trabalho": [None, "", "C", "R", "N"],
        "candidatura_origem": [None, "SIGAE", "LSE", "lse"],
        "candidatura_estado_anterior": [None, "", "ACT"],
        "dregime_contrato_pretendido": ["COMPLETO", "PARCIAL", "parcial"],
        "reinscricao_ult_saida_data": [None, _random_date_string(rng)],
        "dcpp_pretendida": FREE_TEXTS,
        **dict.fromkeys(
            ["darea_curso_tabela_em_activo", "darea_formacao_tabela_em_activo"],
            FREE_TEXTS,
        ),
        **dict.fromkeys(
            ["cnp_pretendida", "cpp_pretendida", "cnp_anterior", "cpp_anterior"], CODES
        ),
        "carea_formacao_tabela_em_activo": CODES,
        **dict.fromkeys(["ute_nr_pessoas_cargo", "ute_nr_descendentes_cargo"], NUMBERS),
        **dict.fromkeys(
            ["candidatura_prof_pret_tempo_pratica", "sit_anterior_prof_tempo_pratica"],
            NUMBERS,
        ),
    }
    return {column: rng.choice(values) for column, values in choices.items()}


def _generate_csv_line(rng, values):
    if rng.random() < 0.3:
        for index in rng.sample(range(len(values)), rng.randint(1, 2)):
            values[index] = rng.choice(EDGE_CASE_FIELDS)
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=rng.choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL])
    ).writerow(values)
    line = buffer.getvalue().removesuffix("\r\n").replace("\n", " ")
    malformed_lines = [
        "",
        " ",
        "sem vírgula",
        line[: len(line) // 2],
        '"' + line,
        *[line + suffix for suffix in ',"\r\x85'],
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.15 else line


def _generate_export_lines(rng, tables):
    files = {
        "legenda-000001.csv": ["codigo,nome", "1,um"],
        "Application-000001.csv": ["a,b", "1,2"],
        "interview-000000.csv": ["sem cabeçalho", "nem vírgulas"],
        "interview-000009.csv": ["só,cabeçalho"],
        "intervention_referrals-000001.csv": ["Unnamed: 0,Ano Mês,É-Novo?,A.B"],
    }
    for source, layout in EXPORT_LAYOUTS.items():
        records = [
            list(row.values())[1:]
            for row in create_arrow_table(source, tables[source][:150]).to_pylist()
        ]
        header = ",".join(field.name.title().replace("_", " ") for field in layout)
        lines = [_generate_csv_line(rng, values) for values in records]
        files[f"{source}-10.csv"] = [header, *lines[:90], header]
        files[f"{source}-9.csv"] = [
            "Extração n.º 9",
            "",
            header + "\r",
            *[line + "\r" for line in lines[90:120]],
        ]
        indexed_lines = [f"{index},{line}" for index, line in enumerate(lines[120:])]
        files[f"{source}-á-b.csv"] = [
            "Unnamed: 0," + header,
            *indexed_lines,
            "sem índice",
            "",
        ]
    files["convocation-10.csv"] += files["convocation-10.csv"][1:] * 4
    rows = [
        {
            "file_name": name,
            "line_no": 197 * index + 1,
            "line_bytes": line.encode("latin-1", "replace"),
        }
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_model_run_tables(rng):
    score_generators = [rng.random, lambda: rng.choice([0.0, 0.5, 1.0]), lambda: 0.25]
    scores, splits = [], []
    for run_index, size in enumerate([720, 300, 150, 120, 60, 30, 30, 2, 1]):
        run_key = {
            "model_id": ["m", "M", "m "][run_index % 3],
            "train_test_id": f"t{run_index // 2}",
        }
        ref_date = date.fromisoformat(
            ["2016-04-30", "2016-01-30", "2015-10-30", "2015-01-30"][run_index % 4]
        )
        for application_id in rng.sample(range(1, 721), size):
            prob = (
                rng.choice([None, float("nan")])
                if rng.random() < 0.04
                else score_generators[(run_index + 1) % 3]()
            )
            scores.append(
                run_key
                | {"application_id": application_id, "ref_date": ref_date, "prob": prob}
            )
        splits.append(
            run_key
            | {
                "action_date": ref_date,
                "train_timedelta": None if run_index == 5 else "730D",
            }
        )
    configs = [
        {
            "model_id": "m",
            "params": None,
            "feature_set": "basic",
            "experiment": "quick_look.json",
        },
        {
            "model_id": "m",
            "params": "",
            "feature_set": "basic",
            "experiment": "quick_look.json",
        },
        {
            "model_id": "M",
            "params": "",
            "feature_set": "dynamic",
            "experiment": "forest_sweep.json",
        },
        {
            "model_id": "M",
            "params": "",
            "feature_set": "system",
            "experiment": "other.json",
        },
        {"model_id": "unscored", "experiment": "quick_look.json"},
    ]
    return {
        "model_scores": scores + scores[:50] + scores[:1] * 60,
        "model_configs": configs + configs[:1],
        "train_test_configs": splits[:-2] + splits[:1],
    }


def _generate_municipal_tables(rng):
    timestamps = [
        None,
        "2015-12-31",
        "2016-01-01",
        "2016-01-01 00:00:00",
        "2016-01-01 00:00:01",
        "2016-05-05",
        "2016-02-30",
    ]
    residents = [
        {
            "id": rng.randint(0, 60),
            "data_insercao": rng.choice(timestamps),
            "idade": rng.choice([0, 30, 41]),
            "sexo": rng.choice([None, "Feminino", "MASCULINO", "feminino "]),
            "observacoes": rng.choice(FREE_TEXTS),
        }
        for _ in range(90)
    ]
    id_formats = [
        "{}",
        "{}",
        "{}.0",
        " {} ",
        "00{}",
        "ficha {}",
        "{}.00",
        "{}\n",
        "\t{}",
        "-{}",
        "",
        "0" * 18 + "{}",
    ]
    education_levels = [
        None,
        "9º ano",
        "12º ano",
        "Licenciatura",
        "licenciatura",
        "Mestrado",
    ]
    records = [
        {
            "id": rng.choice(
                [None, *[id_format.format(resident_id) for id_format in id_formats]]
            ),
            "sheet": rng.choice(
                ["escolaridade", "escolaridade", "situacao_face_trabalho", "oficinas"]
            ),
            "ultima_data": rng.choice(timestamps),
            "valor": rng.choice(education_levels),
            "observacoes": rng.choice(FREE_TEXTS),
        }
        for resident_id in [SKEWED_PERSON_ID] * 150
        + [rng.randint(0, 70) for _ in range(300)]
    ]
    return {"municipe": residents, "municipal_record": records}
