"""Small input tables covering edge cases. All patients, names and malformed records are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
_TIMESTAMP_TYPE = pa.timestamp("us")

_OBSERVATION_FIELDS = {
    "patient_num": pa.int64(),
    "age": pa.int32(),
    "gender_name": pa.string(),
    "observation_code": pa.string(),
    "obsv_value_numeric": pa.float64(),
    "readmission_flg": pa.int32(),
    "patient_name": pa.string(),
    "residence": pa.string(),
    "condition_name": pa.string(),
    "onset_date": pa.date32(),
    "observed_at": _TIMESTAMP_TYPE,
    "days_since_discharge": pa.int32(),
}
TABLE_FIELDS = {
    "train_observations": _OBSERVATION_FIELDS,
    "infer_observations": _OBSERVATION_FIELDS,
    "observation_feed": {
        "feed_id": pa.int64(),
        "loaded_at": _TIMESTAMP_TYPE,
        "dataset_name": pa.string(),
        **_OBSERVATION_FIELDS,
    },
    "outcome_reports": {
        "report_id": pa.int64(),
        "patient_num": pa.int64(),
        "readmission_flg": pa.int32(),
        "reported_at": _TIMESTAMP_TYPE,
    },
    "upload_events": {
        "upload_id": pa.int64(),
        "bucket_name": pa.string(),
        "object_name": pa.string(),
        "event_type": pa.string(),
        "event_time": _TIMESTAMP_TYPE,
    },
    "upload_lines": {
        "upload_id": pa.int64(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "model_catalog": {
        "model_id": pa.string(),
        "model_name": pa.string(),
        "display_name": pa.string(),
        "description": pa.string(),
        "created_at": _TIMESTAMP_TYPE,
        "intercept": pa.float64(),
    },
    "model_terms": {
        "model_id": pa.string(),
        "feature_name": pa.string(),
        "weight": pa.float64(),
    },
    "models_info": {"model_name": pa.string(), "latest_model_id": pa.string()},
}

CODES = [
    "HR",
    "hr",
    "HR ",
    "",
    "a.b",
    "`x`",
    'say "ah", twice',
    "back\\slash",
    "null",
    "🫀",
    "ﬂow",
]
_LABEL_LEAKAGE_CODES = ["READMIT_DAYS", "BP_READING"]
_GENDERS = ["Female", "female", "Male", "0", "", " ", "N/A", "it's", None]
_TEXTS = [
    "Ash",
    "ash",
    " Ash ",
    "",
    "None",
    "#1",
    '"',
    '""',
    'a "b", c',
    "ends in \\",
    '\\"',
    "two\nlines",
    "dos\r\nlines",
    "old mac\rlines",
    "\n",
    "\r",
    "\t",
    "nul\x00byte",
    "\ufeffmark\u2028\x85",
    "霧 🏠",
    'long "note", \\ \n' * 400,
    None,
]
_VALUES = [0.0, -0.0, -1.0, 999.0, 1e-7, 0.1 + 0.2, None, NAN, INF, -INF]

HEADER = (
    "PATIENT_NUM,AGE,GENDER_NAME,OBSERVATION_CODE,OBSV_VALUE_NUMERIC,READMISSION_FLG"
)
_HEADERS = [
    HEADER,
    HEADER,
    HEADER + ",AGE,",
    ",".join(f'"{name}"' for name in HEADER.split(",")),
    HEADER.replace("READMISSION_FLG", "WARD"),
    HEADER.replace("PATIENT_NUM,AGE", "AGE,PATIENT_NUM"),
    HEADER.lower(),
    HEADER + ',"open',
    "",
]
_INTEGER_STRINGS = [
    "+7",
    " 8 ",
    "9.0",
    "9.00",
    "9.",
    "1e1",
    "99+",
    "٣",
    " ",
    "NA",
    '"5"',
    "3000000000",
]
_DECIMAL_STRINGS = [
    "7.",
    ".5",
    "1.2E+02",
    "-0",
    "1e999",
    "inf",
    "0x1p3",
    "5d",
    "<0.5",
    ".",
    '"5\n"',
]
_CSV_FIELD_STRINGS = [
    '"a ""b"", c"',
    '""',
    '"NA"',
    " NA",
    'x"y',
    '"x"y',
    '"cut',
    "a\\",
    '"l1\nl2"',
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables as Parquet. Omitted tables are empty, and short rows are padded with nulls."""
    for name, fields in TABLE_FIELDS.items():
        records = [dict(zip(fields, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_model_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    versions = [
        ("m.old", "Readmission", "Old", None, datetime(2024, 1, 1), 0.3),
        ("m.live", "Readmission", "Live", "in use", datetime(2024, 3, 10, 2, 30), -0.4),
        ("m.tie.a", "Readmission", "Tie", None, datetime(2024, 9, 1), 0.1),
        ("m.tie.b", "Readmission", "Tie", None, datetime(2024, 9, 1), -0.2),
        ("m.twin", "readmission", "Twin", None, datetime(2024, 12, 1), 0.0),
        ("m.bare", "Constant", "No terms", None, datetime(2024, 5, 1), 0.0),
    ]
    feature_names = ["AGE", "age", "", "OBS_MEDIAN_HR", "INTERCEPT"]
    feature_names += [
        f"GENDER_NAME={gender}" for gender in ("Female", "female", "0", "", "it's")
    ]
    feature_names += [
        f"{statistic}_{code}"
        for statistic in ("OBS_MAX", "OBS_MEAN", "OBS_MIN", "OBS_std")
        for code in (*CODES, *_LABEL_LEAKAGE_CODES, "RETIRED")
    ]
    terms = [
        (model_id, name, rng.gauss(0, 0.5 if name.startswith("GENDER") else 0.01))
        for model_id, *_ in versions[:-1]
        for name in feature_names
        if rng.random() < 0.9
    ]
    pointers = [
        ("readmission", "m.twin"),
        ("Readmission", "m.live"),
        ("Gone", "m.missing"),
    ]
    return {"model_catalog": versions, "model_terms": terms, "models_info": pointers}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    training_patients = [-1, 0, 2**62, *range(1, 40)]
    inference_patients = [0, *range(30, 90)]
    all_patients = [*training_patients, *inference_patients, 500, 501]
    feed = [
        (
            feed_id,
            _random_timestamp(rng),
            rng.choice(["training", "inference", "Training"]),
            *row,
        )
        for feed_id, row in enumerate(
            _generate_observations(rng, all_patients, [*CODES, "NEW"], 300)
        )
    ]
    feed += rng.choices(feed, k=60)
    rng.shuffle(feed)
    reports = [
        (
            report_id,
            rng.choice([*all_patients, None]),
            rng.choice([0, 0, 1, 1, 2, None]),
            _random_timestamp(rng),
        )
        for report_id in rng.sample(range(1000), 250)
    ]
    return {
        "train_observations": _generate_observations(
            rng, training_patients, [*CODES, "GONE"], 450
        ),
        "infer_observations": _generate_observations(
            rng, inference_patients, [*CODES, "FRESH"], 600
        ),
        "observation_feed": feed,
        "outcome_reports": reports,
        **_generate_uploads(rng),
        **generate_model_tables(),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample from a small set of timestamps so ties are common. The set covers a DST gap."""
    days = rng.choice([-400, -200, -45, -20, -10, -1, 0, 1, 2])
    return datetime(2025, 3, 9, 2, 30) + timedelta(
        days=days, microseconds=rng.choice([0, 0, 1])
    )


def _generate_observations(
    rng: random.Random, patients: list[int], codes: list[str], num_rows: int
) -> list:
    def maybe_replace(value, edge_cases):
        return value if rng.random() < 0.85 else rng.choice(edge_cases)

    rows = []
    for _ in range(num_rows):
        patient = patients[0] if rng.random() < 1 / 3 else rng.choice(patients)
        rows.append(
            (
                maybe_replace(patient, [patient, None]),
                maybe_replace(patient % 90, [0, -3, 50, None]),
                maybe_replace(_GENDERS[patient % 3], _GENDERS),
                maybe_replace(rng.choice(codes), [*_LABEL_LEAKAGE_CODES, None]),
                maybe_replace(round(rng.gauss(20, 8), 1), _VALUES),
                maybe_replace([0, 1, None][patient % 3], [0, 1, 2, None, None, None]),
                *(maybe_replace(_TEXTS[patient % 3], _TEXTS) for _ in range(3)),
                maybe_replace(date(2024, 2, 29), [date(1900, 1, 1), None]),
                maybe_replace(_random_timestamp(rng), [None]),
                maybe_replace(rng.randint(-3, 35), [None]),
            )
        )
    return [
        *rows,
        *rng.choices(rows, k=num_rows // 10),
        (None,) * 12,
        (901, 40, "Female", "READMIT_DAYS", 3.0, 1, *(None,) * 6),
        (902, 41, "Unmeasured", "HR", NAN, 0, *(None,) * 6),
        (903, 42, "Male", None, 5.0, 0, *(None,) * 6),
        (904, None, None, "ONCE", 5.0, None, *(None,) * 6),
        (904, 0, "0", "NOTE", None, None, *(None,) * 6),
    ]


def _generate_uploads(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_field(value, edge_cases):
        return str(value) if rng.random() < 0.9 else rng.choice(edge_cases)

    def generate_record() -> str:
        fields = [
            generate_field(
                rng.randint(1, 30), [*_INTEGER_STRINGS, str(2**63), str(-(2**63))]
            ),
            generate_field(rng.choice([40, 41]), _INTEGER_STRINGS),
            generate_field("Female", _CSV_FIELD_STRINGS),
            generate_field(rng.choice(["HR", "hr", "HR ", "🫀"]), _CSV_FIELD_STRINGS),
            generate_field(rng.randint(0, 99), _DECIMAL_STRINGS),
            generate_field(rng.randint(0, 1), _INTEGER_STRINGS),
            *["extra"] * 3,
        ]
        return ",".join(fields[: rng.choice([6] * 12 + [0, 1, 4, 7, 8, 9])])

    events, lines = [], []
    for upload_id in range(60):
        if upload_id % 10 != 3:
            location = (
                rng.choice(["training", "inference", "scripts"]),
                rng.choice("abcdefgAB"),
            )
            events.append(
                (upload_id, *location, "OBJECT_CREATE", _random_timestamp(rng))
            )
        if upload_id % 10 not in (4, 5):
            lines.append((upload_id, 0, rng.choice(_HEADERS)))
        if upload_id % 10 != 4 and upload_id % 20 != 3:
            lines += [
                (upload_id, line_no, generate_record())
                for line_no in range(1, rng.randint(2, 40))
            ]
    events += rng.choices(events, k=10)
    rng.shuffle(events)
    rng.shuffle(lines)
    return {"upload_events": events, "upload_lines": lines}
