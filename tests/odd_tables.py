"""Generate edge-case test tables. All data is synthetic and intentionally corrupted."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlens.schema import FIELDS
from cohortlens.sources.tables import SCHEMAS, table_path
from tests.rows import CSV_HEADER, VALID_CSV_LINE, DEFAULT_TEXT_RECORD

BOM = "\N{BYTE ORDER MARK}"

NUMERIC_STRINGS = [
    "0",
    "1",
    "-0",
    "+1.",
    "01.000",
    ".0",
    " 1 ",
    "2",
    "39.5",
    "-39.5",
    ".5",
    "-.25",
    "1.15",
    "058",
]
NUMERIC_STRINGS += [
    "99.94",
    "99.95",
    "-99.95",
    "2147483647.49",
    "2147483647.5",
    "-2147483000.5",
    "7" * 45,
]
NUMERIC_STRINGS += [
    "0." + "4" + "9" * 45,
    "1." + "0" * 45 + "1",
    "0." + "0" * 400 + "1",
    "0" * 60 + "1",
]
MISSING_VALUES = [None, "", "  ", "NA", " N/A ", "NaN", "null"]
MALFORMED_STRINGS = [
    "?",
    "na",
    "NULL",
    ".",
    "-",
    "+-1",
    "1-",
    "1.2.3",
    "1 0",
    "1e2",
    "0x1",
    "7d",
    "1f",
    "\t1",
    "1\t",
]
MALFORMED_STRINGS += [
    "Infinity",
    "１２",
    "٣",
    "élevé",
    '"1"',
    'a"b',
    "\\",
    "#1",
    BOM + "1",
    "1\N{NO-BREAK SPACE}",
]
EDGE_CASE_STRINGS = NUMERIC_STRINGS + MISSING_VALUES + MALFORMED_STRINGS


def _generate_text_record(draw: random.Random) -> dict:
    record = {
        **DEFAULT_TEXT_RECORD,
        "age": str(draw.randint(25, 80)),
        "gender": draw.choice("01"),
    }
    record["target"] = draw.choice("0013")
    return record | {
        field: draw.choice(EDGE_CASE_STRINGS)
        for field in draw.sample(FIELDS, draw.choice([0, 1, 1, 2]))
    }


def _generate_csv_line(draw: random.Random, column_names=FIELDS) -> str:
    record = _generate_text_record(draw)
    return ",".join(record.get(name.strip()) or "" for name in column_names)


def _generate_patients(draw: random.Random) -> list[dict]:
    def choose_or_null(*values):
        return None if draw.random() < 0.1 else draw.choice(values)

    def generate_record() -> dict:
        day = choose_or_null(
            *(
                date(2019, 12, 31) + timedelta(days)
                for days in (0, 1, 60, 365, 729, 730, 731, 2000)
            )
        )
        load_ts = datetime.combine(
            day or date(2020, 1, 1), datetime.min.time(), timezone.utc
        )
        return {
            "age": draw.choice(
                [-5, 0, 19, 20, 39, 40, 50, 51, 60, 61, 64, 80, 81, 250]
            ),
            "gender": draw.choice(
                ["Male"] * 8
                + ["Female"] * 8
                + ["male", "Male ", "", 'ü,"x"\n', "x" * 40]
            ),
            "chest_pain_type": choose_or_null(-1, 0, 1, 2, 3, 4),
            "resting_bp": choose_or_null(
                -7, 0, 79, 80, 119, 120, 121, 139, 140, 141, 200, 201
            ),
            "cholesterol": choose_or_null(
                -21, 0, 99, 100, 199, 200, 201, 239, 240, 241, 300, 400, 2**31 - 1
            ),
            "fasting_blood_sugar": choose_or_null(0, 1, 2),
            "resting_ecg": choose_or_null(0, 2, 9),
            "max_heart_rate": choose_or_null(-1, 0, 99, 150, 151),
            "exercise_induced_angina": choose_or_null(0, 1, -1),
            "oldpeak": choose_or_null(*map(Decimal, ["-99.9", "0.0", "0.1", "99.9"])),
            "slope": choose_or_null(1, 7),
            "num_major_vessels": choose_or_null(0, 3, 4),
            "thal": choose_or_null(0, 3, 6, 7),
            "target": draw.choice([0] * 6 + [1] * 3 + [2]),
            "created_at": choose_or_null(
                load_ts,
                load_ts + timedelta(31),
                load_ts + timedelta(31, microseconds=-1),
            ),
            "bmi": choose_or_null(
                *map(Decimal, ["0.0", "18.4", "18.5", "24.9", "25.0", "29.9", "30.0"])
            ),
            "smoker": choose_or_null(0, 0, 1, 1, 2),
            "area_type": choose_or_null(
                "Rural", " rURAL ", "Urban", "\tUrban", "Suburban", ""
            ),
            "subject_id": choose_or_null(-1, 2**40, *range(150)),
            "observed_on": day,
        }

    rows = [generate_record() for _ in range(700)]
    rows += [dict(row, created_at=None) for row in draw.choices(rows, k=60)]
    # Simulate data skew: duplicates of a single visit make up a third of the table.
    skewed_visit = {
        "subject_id": 7,
        "observed_on": date(2020, 2, 29),
        "age": 61,
        "cholesterol": 300,
        "resting_bp": 141,
    }
    rows += [generate_record() | skewed_visit] * 380 + [
        generate_record() | {"gender": "Once"}
    ]
    patient_ids = draw.sample(
        [*range(-50, 900), *range(2**33, 2**33 + 400), *range(2**50, 2**60, 2**53)],
        len(rows),
    )
    draw.shuffle(rows)
    return [
        row | {"patient_id": patient_id} for row, patient_id in zip(rows, patient_ids)
    ]


def _generate_geography(draw: random.Random) -> list[dict]:
    dates = [
        date(1999, 1, 1),
        date(2020, 1, 1),
        date(2020, 2, 29),
        date(2021, 12, 31),
        date(2030, 1, 1),
    ]
    regions = [
        "North",
        "north",
        "Île, d'Est",
        "",
        None,
        "\N{FULLWIDTH TILDE}",
        "\N{GRINNING FACE}",
    ]
    subject_ids = [7] * 40 + [2**40, 5000, *range(100)]
    return [
        {
            "subject_id": draw.choice(subject_ids),
            "region": draw.choice(regions),
            "valid_from": draw.choice(dates),
        }
        for _ in range(400)
    ]


def _generate_treatments(draw: random.Random) -> list[dict]:
    dates = [
        None,
        date(1999, 1, 1),
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2030, 1, 1),
    ]
    treatments = ["Madeupol", " MADEUPOL ", "Fictine, à part", "", None]
    subject_ids = [7] * 40 + [5000, *range(150)]
    return [
        {
            "subject_id": draw.choice(subject_ids),
            "treatment": draw.choice(treatments),
            "started_on": draw.choice(dates),
        }
        for _ in range(300)
    ]


def _generate_raw_lines(draw: random.Random) -> list[dict]:
    malformed_lines = [
        None,
        "",
        "   ",
        "\t",
        "," * 13,
        CSV_HEADER,
        VALID_CSV_LINE + ",",
        VALID_CSV_LINE[:9],
        VALID_CSV_LINE + "\r",
        f"{VALID_CSV_LINE}\n{VALID_CSV_LINE}",
    ]
    lines = [
        BOM + VALID_CSV_LINE,
        *malformed_lines,
        VALID_CSV_LINE,
        VALID_CSV_LINE,
        *(_generate_csv_line(draw) for _ in range(600)),
    ]
    landed_at = datetime(2020, 1, 1, tzinfo=timezone.utc)
    rows = [
        {
            "file_id": draw.choice([-3, 1, 2**45]),
            "line_no": index**3,
            "line": line,
            "landed_at": landed_at,
        }
        for index, line in enumerate(lines, start=1)
    ]
    return rows + draw.choices(rows, k=50) + [rows[-1]] * 300


def _generate_staged_records(draw: random.Random) -> list[dict]:
    records = [_generate_text_record(draw) for _ in range(300)] + [
        dict.fromkeys(FIELDS)
    ]
    for field in ("age", "gender", "oldpeak", "target"):
        records += [
            DEFAULT_TEXT_RECORD | {field: text} for text in [*EDGE_CASE_STRINGS, "1,2"]
        ]
    record_numbers = draw.sample(
        [*range(-100, 800), *range(2**40, 2**62, 2**55)], len(records)
    )
    return [
        record
        | {"record_no": record_no, "file_name": draw.choice(["a.csv", "A.csv", ""])}
        for record, record_no in zip(records, record_numbers)
    ]


def _generate_upload_files(draw: random.Random) -> list[dict]:
    def generate_body() -> str | None:
        shuffled = draw.sample(FIELDS, len(FIELDS))
        padded = [f" {name}  " for name in shuffled]
        valid_headers = [
            FIELDS,
            shuffled,
            padded,
            ["note", *shuffled, ""],
            [*FIELDS, "age"],
        ]
        header = draw.choice([*valid_headers, FIELDS[1:], ["Age", *FIELDS[1:]]])
        lines = [
            _generate_csv_line(draw, header) for _ in range(draw.randint(0, 12))
        ] + draw.sample(["", " ", "1,2", "\t"], 2)
        draw.shuffle(lines)
        line_sep = draw.choice(["\n", "\r\n"])
        text = (
            draw.choice(["", BOM])
            + line_sep.join([",".join(header), *lines])
            + draw.choice(["", line_sep, "\r"])
        )
        return draw.choice(
            [text] * 12 + [None, "", CSV_HEADER, CSV_HEADER + "\r", "\n" + text]
        )

    file_names = [
        "revised.csv",
        "staged.csv",
        "backup.csv",
        "Revised.CSV",
        "staged.csv ",
    ]
    return [
        {"folder_id": folder_id, "file_name": file_name, "body": generate_body()}
        for folder_id in [2**50, *range(-5, 80)]
        for file_name in draw.sample(file_names, draw.randint(1, 3))
    ]


def _generate_filter_states(draw: random.Random) -> list[dict]:
    risk_levels = [
        [],
        [None],
        ["High Risk"] * 2,
        ["Low Risk", None, "low risk"],
        ["Medium Risk", "High Risk"],
    ]
    filter_values = {
        **dict.fromkeys(
            ["age_min", "age_max"], [-(2**31), -5, 39, 40, 61, 250, 2**31 - 1]
        ),
        **dict.fromkeys(
            ["cholesterol_min", "cholesterol_max"], [0, 200, 241, 2**31 - 1]
        ),
        **dict.fromkeys(["bp_min", "bp_max"], [-7, 120, 141]),
        "gender": ["Male", "male", ""],
        "disease_status": [0, 1, 2],
        "risk_levels": risk_levels,
    }
    return [
        {
            name: draw.choice(values)
            for name, values in filter_values.items()
            if draw.random() < 0.25
        }
        | {"state_id": state_id}
        for state_id in range(60)
    ]


def _generate_chart_selections(draw: random.Random) -> list[dict]:
    age_groups = [None, "Under 40", "40-50", "Over 60", "over 60", ""]
    categories = [None, "High", "Normal", "High "]
    return [
        {
            "selection_id": draw.randint(0, 20),
            "age_group": draw.choice(age_groups),
            "cholesterol_category": category,
        }
        for category in draw.choices(categories, k=60)
    ]


def _write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])),
            table_path(data_dir, name),
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    builders = {
        "patients": _generate_patients,
        "geography": _generate_geography,
        "treatments": _generate_treatments,
        "raw_lines": _generate_raw_lines,
        "staged_records": _generate_staged_records,
        "upload_files": _generate_upload_files,
        "filter_states": _generate_filter_states,
        "chart_picks": _generate_chart_selections,
    }
    return _write_tables(
        data_dir, {name: build(random.Random(seed)) for name, build in builders.items()}
    )


def write_empty_tables(data_dir: Path) -> str:
    """Write every table with no rows, except for the saved filter states and chart selections."""
    draw = random.Random(0)
    state_tables = {
        "filter_states": _generate_filter_states(draw),
        "chart_picks": _generate_chart_selections(draw),
    }
    return _write_tables(data_dir, dict.fromkeys(SCHEMAS, []) | state_tables)
