"""Small input tables covering the edge cases their schemas allow.

All data is synthetic, including the deliberately malformed strings and corrupt archives.
"""

import random
import zipfile
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from labstrata.clinical.observations import BLOOD_COUNT_ANALYTES
from tests.builders import (
    EXAM_HEADER,
    EXAM_SCHEMA,
    PATIENT_HEADER,
    PATIENT_SCHEMA,
    exam,
    patient,
    make_zip,
)

FIRST_DAY = date(2024, 6, 3)
IDS = [f"{number:032x}" for number in range(0xA0, 0xF0)]
CATCH_ALL_ID = IDS[0]

EDGE_CASE_IDS = [
    " ",
    "  ",
    IDS[1].upper(),
    f" {IDS[2]} ",
    f"{IDS[3]}\n",
    f"\t{IDS[4]}",
    "unknown",
    "😀",
    "\ufffd",
]

EDGE_CASE_PATIENT_VALUES = {
    "id_paciente": EDGE_CASE_IDS[:4],
    "ic_sexo": ["f", "F\n", "X"],
    "aa_nascimento": [
        "AAAA",
        " 1971 ",
        "1971.0",
        "1971.5",
        "71",
        "2042",
        "1904",
        "1905",
        "2024",
        "n/d",
        "-5",
    ],
    "cd_pais": ["br", " ", "01", "a=b"],
    "cd_uf": [
        "sp",
        "SP ",
        "07",
        "SP/RJ",
        "100%",
        "%41",
        "null",
        ".",
        "_x",
        "a:b*",
        "2024-01-01",
    ],
    "cd_municipio": [
        "MMMM",
        "MMMMMM",
        "xMMMMyMMMM",
        "mmmm",
        "HIDEN",
        " ",
        "😀",
        "\ufffd",
    ],
    "cd_cepreduzido": ["CCCC", "CCCCCCCC", "cccc", "1234", "12345\n"],
}

EDGE_CASE_EXAM_VALUES = {
    "id_paciente": EDGE_CASE_IDS,
    "dt_coleta": [
        "31/02/2024",
        "29/02/2024",
        "2023-02-29",
        "1/7/2024",
        "01/07/2024\n",
        " 2024-07-01",
        "2024-07-01 08:15",
        "01/07/2042",
        "1969-12-31",
        "10/10/1582",
        "00/00/0000",
        "0000-01-01",
        "٠١/٠٧/٢٠٢٤",
        " ",
    ],
    "de_origem": [" ", "ward", "😀"],
    "de_exame": [" ", "Rare"],
    "de_analito": [
        " ",
        "hemoglobina",
        " Hemoglobina ",
        "Hemoglobna",
        "Hemoglbna",
        "Hemglbna",
        "Hematocrito",
        "Hemogolbina",
        "Sódio",
        "Sodio",
        "Sódios",
        "Glicos😀",
        "COVID-19 PCR ",
    ],
    "de_resultado": [
        " ",
        "\t\n",
        "\xa0 \x1c\x85",
        "\u200b",
        " 12,5 ",
        "12\n",
        "-0",
        "0",
        "-1,2",
        "1.234,5",
        "2e3",
        "NaN",
        "1234567890",
        "1,1234567",
        "٤٢",
        "<0,3",
        ">  6000",
        "< -1",
        "<",
        "NÃO\xa0DETECTADO\x1f",
        "Não detectado",
        "Ausência",
        "++",
        "2+",
        "negativo.",
        "~",
        "Palavra " * 2500,
    ],
    "de_unidade": ["mmol/L", " "],
    "de_valor_referencia": [
        "< 47",
        "> 38",
        "5 a 1",
        "-2,5 a 2.5",
        "1 a 2\n",
        "<47",
        "1 a",
        "> 1 a 2",
        "Negativo",
    ],
}

RECORDS = [
    "p1|01/03/2024|WARD|Panel|Cor|Amarelo  CLARO||",
    'p1|01/03/2024|WARD|Panel|Cor|"com | barra e \\"aspas\\""|""|" "',
    'p2|01/03/2024|WARD|Panel|Cor|"C:\\\\pasta\\x"|a\\b|',
    "p2|01/03/2024|WARD|Panel|Aspecto|Turvo||||surplus",
    "p1|short",
    "#p3| padded |||||| ",
    "|||||||",
    'p1|01/03/2024|WARD|Panel|Laudo|"' + 'a | \\"b\\" ' * 3000 + '"||',
    "",
    "   ",
    EXAM_HEADER,
    EXAM_HEADER,
]

FILES = {
    "A_Exames_1.csv": [EXAM_HEADER, *RECORDS],
    "A_EXAMES.csv": ["\ufeff" + EXAM_HEADER, *RECORDS],
    "A_exames_lote final.v2.csv": [
        "",
        "  ",
        EXAM_HEADER.replace("DE_UNIDADE", '"CD_UNIDADE"'),
        *RECORDS,
    ],
    "A_Exames_late mark.csv": [" ", "\ufeff" + EXAM_HEADER, RECORDS[0]],
    "B_Exames_2.csv": [
        "DE_RESULTADO|NU_LOTE|a.b `c`||ID_PACIENTE|id_paciente|DT_CARGA",
        "r|1|2|3|first|second|x",
    ],
    "_Exames_hidden.csv": [EXAM_HEADER, RECORDS[0]],
    ".A_Exames_dot.csv": [EXAM_HEADER, RECORDS[0]],
    "A_Exames_[1] {a,b} *?:\\.csv": [EXAM_HEADER, RECORDS[0]],
    "A_Exames_100%20 #+.csv": [EXAM_HEADER, RECORDS[0]],
    "A_Exames_blank.csv": ["", " "],
    "A_Pacientes_1.csv": [
        PATIENT_HEADER,
        "p1|F|1980|BR|SP|MMMM|CCCC",
        "p1|F|AAAA|BR|SP|X|",
        "p3|M||BR|SP|X|1",
    ],
    "B_Pacientes_1.csv": [
        "cd_uf|nu.lote|cd_municipio|cd_pais|aa_nascimento|id_paciente",
        "07|9|X|BR| 1971 |p2",
    ],
    "C_Pacientes_1.csv": [PATIENT_HEADER],
    "A_Outros_1.csv": ["a|b", "1|2"],
    "A_.._1.csv": ["a", "1"],
    "A__1.csv": [EXAM_HEADER, *RECORDS],
    "Exames.csv": [EXAM_HEADER, *RECORDS],
    "A_Exames_1.CSV": [EXAM_HEADER, RECORDS[0]],
    "A_Exames_1.csv.tmp": [EXAM_HEADER, RECORDS[0]],
    "old/A_Exames_1.csv": [EXAM_HEADER, RECORDS[0]],
    "2024-01-01/A_Exames_1.csv": [EXAM_HEADER, RECORDS[0]],
}


def write(folder, empty=False):
    """Write all tables to the folder and return its path. If `empty` is set, write only their schemas."""
    rng = random.Random(7)
    tables = {
        "pacientes": pa.Table.from_pylist(_make_patients(rng), PATIENT_SCHEMA),
        "exames": pa.Table.from_pylist(_make_exams(rng), EXAM_SCHEMA),
        "stage_lines": _make_stage_lines(rng),
        "source_zips": _make_source_zips(),
        "erasure_requests": pa.table(
            {
                "id_paciente": [
                    None,
                    "",
                    *EDGE_CASE_IDS,
                    CATCH_ALL_ID,
                    CATCH_ALL_ID,
                    "P1",
                ]
            }
        ),
        **_make_typed_tables(),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )
    return str(folder)


def _shift_load_date(row, offset_days):
    return row | {"dt_carga": row["dt_carga"] + timedelta(offset_days)}


def _inject_anomalies(rng, rows, edge_case_values):
    """Inject edge-case values, add duplicate and redelivered rows, and return the rows in random order."""
    for row in rows:
        for column, values in edge_case_values.items():
            if rng.random() < 0.06:
                row[column] = rng.choice([None, "", *values])
    duplicates = [_shift_load_date(row, rng.choice([0, 14, 15])) for row in rows[::7]]
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _make_patients(rng):
    rows = [
        patient(
            patient_id,
            ic_sexo="FM"[index % 2],
            aa_nascimento=str(1930 + index),
            cd_uf=rng.choice(["SP", "SP", "RJ"]),
            dt_carga=FIRST_DAY + timedelta(7 * rng.randrange(22)),
        )
        for index, patient_id in enumerate([*IDS[:-3], "without exams"])
        for _ in range(rng.choice([1, 1, 2, 12]))
    ]
    return [
        *_inject_anomalies(rng, rows, EDGE_CASE_PATIENT_VALUES),
        patient(IDS[-1], cd_pais=None),
    ]


def _make_exams(rng):
    rows, copied_panels = [], []
    for visit in range(500):
        collection_date = FIRST_DAY + timedelta(rng.randrange(140))
        visit_fields = {
            "id_paciente": CATCH_ALL_ID if visit % 3 == 0 else rng.choice(IDS),
            "dt_coleta": rng.choice(
                [f"{collection_date:%d/%m/%Y}", collection_date.isoformat()]
            ),
            "de_origem": rng.choice(["WARD", "WARD", "POST"]),
            "dt_carga": collection_date
            + timedelta(rng.choice([-1, 0, 3, 7, 8, 28, 29])),
        }
        pcr_result = rng.choice(
            ["Detectado", "Não detectado", "não  DETECTADO", "Inconclusivo"]
        )
        rows.append(
            exam(
                **visit_fields,
                de_exame="Virus",
                de_analito="COVID-19 PCR",
                de_resultado=pcr_result,
            )
        )
        rows.append(
            exam(**visit_fields, de_exame=rng.choice("XYZ"), de_resultado="0,1")
        )
        panel = [
            exam(
                **visit_fields,
                de_analito=analyte,
                de_resultado=f"{rng.lognormvariate(3, 0.8):.1f}",
            )
            for analyte in BLOOD_COUNT_ANALYTES.values()
        ]
        rows += panel
        if visit < 12:
            copied_panels += [
                row | {"id_paciente": f"chain {visit + offset}"}
                for row in panel
                for offset in (0, 1)
            ]
    corrections = [
        _shift_load_date(row, 7) | {"de_resultado": "5"} for row in rows[::97]
    ]
    outliers = [
        exam(f"extreme {index}", de_analito=analyte, de_resultado=result)
        for index, value in enumerate(["999999999,999999", "-999999999"] * 4)
        for analyte, result in [("Plaquetas", value), ("COVID-19 PCR", "Detectado")]
    ]
    return (
        _inject_anomalies(rng, rows, EDGE_CASE_EXAM_VALUES)
        + copied_panels
        + corrections
        + outliers
    )


def _make_stage_lines(rng):
    revised_lines = [EXAM_HEADER, *RECORDS[2:], RECORDS[3]]
    deliveries = {
        date(2024, 1, 1): {"readme.txt": ["nothing to load"]},
        date(2024, 2, 5): FILES,
        date(2024, 3, 4): {"A_Exames_1.csv": revised_lines, "readme.txt": ["other"]},
        date(2024, 4, 1): {
            "A_Exames_1.csv": FILES["A_Exames_1.csv"],
            "C_Pacientes_1.csv": [PATIENT_HEADER],
        },
        date(2024, 5, 6): {"A_Exames_blank.csv": [" "]},
    }
    rows = [
        {
            "file_name": name,
            "delivered_on": delivery_date,
            "line_no": 3 * index + 5,
            "line_text": line,
        }
        for delivery_date, files in deliveries.items()
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    return pa.Table.from_pylist(rng.sample(rows, len(rows)))


def _make_source_zips():
    valid_zip = make_zip(
        [("old/", ""), *((name, "\n".join(lines)) for name, lines in FILES.items())]
    )
    crlf_text = "".join(f"{line}\r\n" for line in FILES["A_Exames_1.csv"])
    crlf_zip = make_zip([("A_Exames_1.csv", crlf_text), ("A_Exames_2.csv", "")])
    members = [("A_Exames_1.csv", f"{EXAM_HEADER}\n{RECORDS[0]}"), ("b.txt", "intact")]
    corrupt_zip = make_zip(members, zipfile.ZIP_STORED).replace(b"intact", b"broken")
    contents = [
        valid_zip,
        b"",
        crlf_zip,
        valid_zip[:-30],
        valid_zip,
        corrupt_zip,
        b"",
        make_zip([]),
    ]
    return pa.table(
        {
            "archive_id": list(range(len(contents), 0, -1)),
            "archive_name": ["export.zip"] * len(contents),
            "delivered_on": [FIRST_DAY] * len(contents),
            "zip_bytes": contents,
        }
    )


def _make_typed_tables():
    order_date = datetime(2024, 1, 1)
    return {
        "orders": pa.table(
            {
                "o_orderkey": [1, 2, 3, 4, 5, 6, 7, 8],
                "o_custkey": [0, 1, 1, None, 2, 3, 9, 0],
                "o_orderstatus": ["", None, *"OOOOOO"],
                "o_totalprice": [0.0, None, *[1.5] * 6],
                "o_orderdate": [*[order_date] * 7, None],
                "o_orderpriority": [" 1-URGENT\t NOW", "Low", " ", *["x"] * 5],
            }
        ),
        "customer": pa.table(
            {
                "c_custkey": [0, 1, 2, 3],
                "c_name": [" ", "b", "", "d"],
                "c_nationkey": pa.array([0, -1, 1, None], pa.int32()),
                "c_acctbal": [None, 0.0, 0.0, 0.0],
                "c_mktsegment": ["", "007", "x", "x"],
            }
        ),
    }
