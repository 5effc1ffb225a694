"""Builders for small test inputs. All subjects, readings and corrupt files are synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from strainline import schemas
from strainline.sources.exports import RECORD_ATTRIBUTES
from strainline.sources.warehouse import TABLE_SCHEMAS

FIRST_DAY = date(2023, 12, 20)
FIRST_DAY_NOON = datetime(2023, 12, 20, 12, tzinfo=UTC)
SLEEP_STAGE_PREFIX = "HKCategoryValueSleepAnalysis"
CHECKIN_CSV_HEADER = "date,fatigue,soreness,readiness,bjj,lifting,intensity"

# A single-rule rule set in which fatigue >= 7 is enough to score as high risk.
FATIGUE_RULE = dict(
    zip(schemas.RISK_RULES_SCHEMA, ["wary", "tired", "fatigue", ">=", 7.0, 6])
)

# Maximum rows of one group per task, set low enough for the test inputs to exceed it.
SMALL_TASK_ROWS = "60"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_EDGE_CASE_NUMBERS = [
    " 64 ",
    "+57",
    "49.",
    ".5",
    "052",
    "6.2e1",
    "-3",
    "",
    "n/a",
    "NaN",
    "inf",
    "1e999",
]
_EDGE_CASE_NUMBERS += ["57,5", "1d", "0x1p3", "６３", "60\n", "\t60", ".", "1e", None]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2024-01-05 08:00:00",
    "2024-02-30 08:00:00 +0100",
    "2024-01-05 24:00:00 +0000",
    "2024-01-05 08:00:60 +0000",
    "0000-00-00 00:00:00 +0000",
    "2024-01-05 08:00:00 +0160",
    "2024-01-05 08:00:00 +0100 ",
    "2024-01-05 08:00:00 +01:00",
    "2024-1-5 8:00:00 +0100",
    "1500-01-05 08:00:00 +0100",
    "1969-12-31 23:59:59 -0030",
]
_EDGE_CASE_DATES = ["", "2024-02-30", " 2024-01-05", "soon"]
_EDGE_CASE_ANSWERS = ["", "1.0", "0.5", " 8", "33", '"6,5"', "NaN", "1e12", '"7"']
_SAMPLE_NOTES = ["", " sore ", '"a, b"', '"said ""go"""', '"two\r\nlines"', "a\\", "💪"]
_FILE_PREFIXES = ["", "\ufeff", "\n"]
_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def day(number: int) -> date:
    return FIRST_DAY + timedelta(days=number)


def at(hours: float) -> datetime:
    return FIRST_DAY_NOON + timedelta(hours=hours)


def format_timestamp(timestamp: datetime, offset_minutes: int = 0) -> str:
    return f"{timestamp.astimezone(timezone(timedelta(minutes=offset_minutes))):%Y-%m-%d %H:%M:%S %z}"


def make_record(
    kind, value, start, end=None, subject=1, unit=None, received=FIRST_DAY_NOON
) -> dict:
    fields = [subject, kind, value, unit, start, end or start, received]
    return dict(zip(schemas.RECORDS_SCHEMA, fields))


def make_sleep_segment(
    start_hour: float, end_hour: float, stage: str = "Asleep", **kwargs
) -> dict:
    start = format_timestamp(at(start_hour))
    end = format_timestamp(at(end_hour))
    return make_record(
        schemas.SLEEP_TYPE, SLEEP_STAGE_PREFIX + stage, start, end, **kwargs
    )


def daily(number: int, subject: int = 1, **metrics) -> dict:
    return {"subject_id": subject, "local_date": day(number), **metrics}


def make_checkin(
    checkin_id: int, number: int | None, subject=1, entered=FIRST_DAY_NOON, **answers
) -> dict:
    local_date = None if number is None else day(number)
    key_fields = {
        "checkin_id": checkin_id,
        "subject_id": subject,
        "local_date": local_date,
    }
    return {**key_fields, "entered_at": entered, **answers}


def make_export_xml(records: list[dict]) -> str:
    def to_xml_element(row: dict) -> str:
        attributes = zip(
            RECORD_ATTRIBUTES, (row[field] for field in schemas.RECORD_FIELDS)
        )
        return f"<Record {' '.join(f'{n}={quoteattr(v)}' for n, v in attributes if v is not None)}/>"

    return f"<WearableExport>{''.join(map(to_xml_element, records))}</WearableExport>"


def to_arrow_table(rows: list[dict], schema: schemas.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema: schemas.Schema
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema))


def write_rows(path: Path, rows: list[dict], schema: schemas.Schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)


def write_warehouse(directory: Path, **tables: list[dict]) -> str:
    """Write every warehouse table as Parquet, leaving those not provided empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(directory / f"{name}.parquet", tables.get(name, []), schema)
    return str(directory)


def read_rows(warehouse: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(warehouse, f"{table_name}.parquet")).to_pylist()


def generate_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate every table, with each data quality issue far more frequent than in real data."""
    rng = random.Random(seed)
    subjects = [-7, 0, 1, 2, 3, 4, 2**40, *[5] * 5]
    records = [_generate_dirty_record(rng, rng.choice(subjects)) for _ in range(2500)]
    records += [{**row, "received_at": at(1500)} for row in rng.sample(records, 200)]
    records += [make_record(None, None, None, subject=99)] * 150
    return {
        "wearable_records": records,
        "daily_history": [
            *_generate_dirty_daily_rows(rng, set(subjects)),
            daily(3, subject=98),
        ],
        "checkins": [
            *_generate_dirty_checkins(rng, subjects),
            make_checkin(-1, 3, 98),
            make_checkin(-2, None, 97),
        ],
        "export_files": _generate_dirty_exports(rng, subjects, records),
        "checkin_files": _generate_dirty_checkin_files(rng, subjects),
        "risk_rules": _generate_dirty_rules(),
        "saved_models": _generate_dirty_models(rng),
    }


def _maybe_corrupt(rng: random.Random, clean_value, edge_cases: list):
    return clean_value if rng.random() < 0.88 else rng.choice(edge_cases)


def _generate_dirty_record(rng: random.Random, subject: int) -> dict:
    record_type = rng.choice(
        [*schemas.DAILY_TYPES, schemas.SLEEP_TYPE, f"Other{rng.randrange(30)}"]
    )
    start = at(rng.randrange(55 * 24 * 2) / 2)
    end = start + timedelta(
        minutes=rng.choice([-30, 0, 30, 60, 90, 240, 420, 421, 1800])
    )
    if record_type == schemas.SLEEP_TYPE:
        edge_case_stages = [
            SLEEP_STAGE_PREFIX + "InBed",
            SLEEP_STAGE_PREFIX + "AsleepUnspecified",
            SLEEP_STAGE_PREFIX + "Asleep ",
            "7",
            None,
        ]
        value = _maybe_corrupt(rng, rng.choice(schemas.ASLEEP_STAGES), edge_case_stages)
    else:
        value = _maybe_corrupt(rng, str(rng.randrange(20, 130)), _EDGE_CASE_NUMBERS)
    start_text, end_text = (
        _maybe_corrupt(
            rng,
            format_timestamp(timestamp, rng.choice([0, 60, -210, 345, 780])),
            _EDGE_CASE_TIMESTAMPS,
        )
        for timestamp in (start, end)
    )
    received_at = at(
        (start - FIRST_DAY_NOON).days // 3 * 72
        + rng.choice([72, 72, 72, 72, 240.000001])
    )
    unit = _maybe_corrupt(
        rng, schemas.EXPECTED_UNITS.get(record_type), ["", "MS", None]
    )
    record_type = _maybe_corrupt(
        rng,
        record_type,
        [record_type.lower(), record_type + " ", "", "Über", "💪", "ｚ", None],
    )
    return dict(
        zip(
            schemas.RECORDS_SCHEMA,
            [subject, record_type, value, unit, start_text, end_text, received_at],
        )
    )


def _generate_dirty_daily_rows(rng: random.Random, subjects: set[int]) -> list[dict]:
    def generate_metrics(subject: int) -> dict:
        clean_metrics = {
            "resting_hr": 60.1 if subject == 1 else rng.randrange(50, 70),
            "hrv": None if subject == 2 else rng.randrange(300, 700) / 10,
            "sleep_hours": rng.randrange(8, 18) / 2,
            "workout_minutes": rng.choice([0, 0, 20, 40, 60, 80]),
        }
        edge_cases = (
            _NON_FINITE_VALUES
            if subject in (1, 2)
            else [*_NON_FINITE_VALUES, -1.0, 0.5, 250.0, 90000.0]
        )
        return {
            name: _maybe_corrupt(rng, value, edge_cases)
            for name, value in clean_metrics.items()
        }

    return [
        daily(day_offset, subject, **generate_metrics(subject))
        for subject in sorted(subjects)
        for day_offset in range(70)
        if day_offset // 8 != subject and rng.random() < 0.85
    ]


def _generate_dirty_checkins(rng: random.Random, subjects: list[int]) -> list[dict]:
    def generate_checkin(checkin_id: int) -> dict:
        subject = rng.choice(subjects)
        day_offset = 30 if subject == 5 and rng.random() < 0.4 else rng.randrange(75)
        ratings = {
            name: _maybe_corrupt(
                rng, rng.randrange(2, 21) / 2, [*_NON_FINITE_VALUES, -1.0, 33.0]
            )
            for name in ("fatigue", "soreness", "readiness", "intensity")
        }
        flags = {
            name: _maybe_corrupt(rng, rng.randrange(2), [2, None])
            for name in ("bjj", "lifting")
        }
        entered_at = at(24 * day_offset + rng.choice([-12, 0, 0, 11.99, 12, 500]))
        day_offset = _maybe_corrupt(rng, day_offset, [None])
        return make_checkin(
            checkin_id, day_offset, subject, entered_at, **ratings, **flags
        )

    return [
        generate_checkin(checkin_id) for checkin_id in rng.sample(range(10**6), 800)
    ]


def _generate_dirty_exports(
    rng: random.Random, subjects: list[int], records: list[dict]
) -> list[dict]:
    def generate_export(export_id: int) -> dict:
        text = make_export_xml(
            rng.choices(records[:700], k=rng.choice([0, 300, 400, 500, 600]))
        )
        corrupt_variants = [
            None,
            "",
            "not xml",
            text[:-3],
            text + "x",
            text.replace("/>", " a=1/>", 1),
        ]
        text = text if rng.random() < 0.75 else rng.choice(corrupt_variants)
        metadata = [export_id, rng.choice(subjects), at(rng.randrange(3))]
        return dict(zip(schemas.EXPORT_FILES_SCHEMA, [*metadata, text]))

    return [generate_export(export_id) for export_id in rng.sample(range(-50, 50), 40)]


def _generate_dirty_checkin_files(
    rng: random.Random, subjects: list[int]
) -> list[dict]:
    def generate_field(column: str) -> str:
        if column == "date":
            return _maybe_corrupt(rng, str(day(rng.randrange(55))), _EDGE_CASE_DATES)
        if column == "notes":
            return rng.choice(_SAMPLE_NOTES)
        clean_value = (
            rng.randrange(2) if column in ("bjj", "lifting") else rng.randrange(1, 11)
        )
        return _maybe_corrupt(rng, str(clean_value), _EDGE_CASE_ANSWERS)

    def generate_file(file_id: int) -> dict:
        columns = [
            *CHECKIN_CSV_HEADER.split(","),
            *rng.sample(["notes", "weight_kg", "fatigue", ""], 2),
        ]
        rng.shuffle(columns)
        lines = [
            ",".join(map(generate_field, columns[: _maybe_corrupt(rng, None, [0, 3])]))
            for _ in range(12)
        ]
        text = rng.choice(["\n", "\r\n"]).join(
            [",".join(columns), *lines, lines[0] + ",surplus"]
        )
        corrupt_variants = [
            None,
            "",
            "\ufeff\n",
            text.replace(",", ";"),
            text.replace("bjj", "BJJ"),
        ]
        text = (
            rng.choice(_FILE_PREFIXES) + text
            if rng.random() < 0.8
            else rng.choice(corrupt_variants)
        )
        return dict(
            zip(
                schemas.CHECKIN_FILES_SCHEMA,
                [file_id, rng.choice(subjects), FIRST_DAY_NOON, text],
            )
        )

    return [generate_file(file_id) for file_id in range(50)]


def _generate_dirty_rules() -> list[dict]:
    rules = [
        ("mixed", "short", "sleep_hours", "<", 6.0, 2),
        ("mixed", "Zealous", "bjj", ">=", 1.0, 2**31 - 1),
        ("mixed", "Überlast", "workout_load_3d_sum", ">", 120.0, 2**31 - 1),
        ("mixed", "rested", "fatigue", "<=", 3.0, -1),
        ("unusable", "absent", "skin_temperature", ">", 0.0, 3),
        ("unusable", "wrong case", "Fatigue", ">", 0.0, 3),
        ("unusable", "an id", "checkin_id", ">", 0.0, 3),
        ("unusable", "equality", "fatigue", "=", 5.0, 3),
        ("unusable", "no bound", "fatigue", "<", math.inf, 3),
    ]
    return [dict(zip(schemas.RISK_RULES_SCHEMA, rule)) for rule in rules]


def _generate_dirty_models(rng: random.Random) -> list[dict]:
    def generate_model_row(model_name: str, level: str, scale: float) -> dict:
        weights = [scale * rng.uniform(-1, 1) for _ in range(7)]
        fill_values = [rng.random() for _ in range(6)]
        return dict(
            zip(
                schemas.SAVED_MODELS_SCHEMA, [model_name, level, *weights, *fill_values]
            )
        )

    return [
        *(generate_model_row("gentle", level, 0.01) for level in schemas.RISK_LEVELS),
        *(generate_model_row("steep", level, 1e6) for level in schemas.RISK_LEVELS),
        *(generate_model_row("tied", level, 0.0) for level in ("medium", "low")),
        *(
            generate_model_row("foreign", level, 0.01)
            for level in ("low", "medium", "high", "High")
        ),
        generate_model_row("half broken", "low", 0.01),
        generate_model_row("half broken", "high", math.nan),
        generate_model_row("broken", "high", math.inf),
    ]
