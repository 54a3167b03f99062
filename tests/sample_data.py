"""Builders for small test input tables. All employee records and malformed lines are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from crewlens.domain import SCORE_COLUMNS
from crewlens.sources.schemas import EMPLOYEE, EMPLOYEE_FILE, INPUT_TABLES, SURVEY

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
KIOSK = 7

TEXT_VALUES = {
    "attrition": ["No"] * 8
    + ["Yes"] * 4
    + ["yes", "YES  ", " Yes", "Yes\t", "No ", ""],
    "business_travel": ["No trips", "Some trips", "NA"],
    "department": ["Sales"] * 5
    + ["Lab"] * 3
    + ["sales", "", "Café", "Café", "x" * 300],
    "education_field": ["Law", '"quoted"', "\U0001f393" * 100, "\U0001f393" * 101],
    "gender": ["Female"] * 4 + ["Male"] * 4 + ["female", "Non-binary"],
    "job_role": ["Clerk"] * 4
    + ["Area MANAGER", "subdirectorate", "～", "\U0001f600", ""],
    "marital_status": ["Single", "Married", "all"],
    "over18": ["Y"],
    "over_time": ["No", "No", "Yes", "yes"],
}
NUMERIC_VALUES = {
    "age": [
        0,
        1,
        2,
        15,
        17,
        18,
        19,
        20,
        29,
        30,
        45,
        46,
        54,
        55,
        59,
        60,
        61,
        62,
        80,
        81,
    ],
    "monthly_income": [-501, 0, 2999, 3000, 4100, 4100, 5250, 8000, 8001, 96000],
    "distance_from_home": [-1, 0, 5, 6, 15, 16],
    "years_at_company": [-1, 0, 1, 2, 5, 6, 10, 11],
    "years_since_last_promotion": [-7974, -7973, -1, 0, 1, 3, 500, 2025, 2026],
    "job_level": [0, 1, 1, 2, 2, 5, 10],
    "employee_count": [1],
    "standard_hours": [80],
}
DEFAULT_CODE_VALUES = [1, 2, 3, 4] * 12 + [-29, -28, 0, 5, 30, 31]
WAVES = ["PULSE_1"] * 4 + ["PULSE_2"] * 3 + ["007", "", "a/b=c%", "é" * 200, None]
TIMESTAMPS = [
    datetime(1500, 3, 1, 12),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2018, 11, 4),
    datetime(2018, 11, 4, 0, 30),
    datetime(2025, 12, 31),
    datetime(2026, 1, 22),
    datetime(2026, 1, 22, 0, 0, 0, 1),
    datetime(2026, 3, 2, 9),
    datetime(2026, 3, 2, 23, 59, 59),
    datetime(2026, 6, 1),
]


def employee(number: int | None, **fields) -> dict:
    """Build an active employee record with default values, overridden by `fields`."""
    defaults = {
        f.name: TEXT_VALUES[f.name][0] if f.name in TEXT_VALUES else 2 for f in EMPLOYEE
    }
    return (
        defaults
        | {"employee_number": number, "age": 40, "monthly_income": 4000}
        | fields
    )


def answer(number: int | None, score: int | None = 3, **fields) -> dict:
    scores = dict.fromkeys(SCORE_COLUMNS, score)
    return {
        "employee_number": number,
        **scores,
        "datasurvey": date(2026, 2, 4),
    } | fields


def make_change_event(
    change_id: int, number: int | None, day: int, erased: bool = False, **fields
) -> dict:
    header = {
        "change_id": change_id,
        "changed_at": datetime(2026, 2, day),
        "is_deleted": erased,
    }
    return header | (
        {"employee_number": number} if erased else employee(number, **fields)
    )


def make_response(
    response_id: int, number: int | None, wave: str | None, score: int = 3
) -> dict:
    submitted_at = datetime(2026, 3, 2, 9)
    times = {"submitted_at": submitted_at, "received_at": submitted_at}
    return (
        {"response_id": response_id, "survey_type": wave}
        | answer(number, score)
        | times
    )


def create_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_table(path: Path, name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(INPUT_TABLES[name], rows), path)


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write each input table as unevenly sized Parquet files. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        rows = tables.get(name, [])
        bounds = [0, *sorted({len(rows) * tenths // 10 for tenths in (1, 4, 10)})]
        for start, end in pairwise(bounds):
            write_table(
                data_dir / f"{name}.parquet" / f"{end}.parquet", name, rows[start:end]
            )
    return str(data_dir)


def format_csv_header(schema: StructType) -> str:
    return ",".join(name.title().replace("_", "") for name in schema.names)


def format_csv_line(schema: StructType, record: dict) -> str:
    def format_field(value: object) -> str:
        if value is None:
            return ""
        return f"{value:%d/%m/%Y}" if isinstance(value, date) else str(value)

    return ",".join(format_field(record[name]) for name in schema.names)


def write_csv(path: Path, schema: StructType, records: Iterable[dict | str]) -> str:
    """Write records or preformatted lines to a CSV file and return its parent directory."""
    lines = [
        line if isinstance(line, str) else format_csv_line(schema, line)
        for line in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(f"{line}\n" for line in [format_csv_header(schema), *lines]).encode()
    )
    return str(path.parent)


def unpack_archive(archive: str, out_dir: Path) -> str:
    """Restore the original files from a line archive, byte for byte."""
    out_dir.mkdir()
    lines = pq.read_table(archive).sort_by(
        [("file_name", "ascending"), ("line_no", "ascending")]
    )
    for name, group in groupby(lines.to_pylist(), key=lambda line: line["file_name"]):
        (out_dir / name).write_bytes(
            "".join(f"{line['line_text']}\n" for line in group).encode()
        )
    return str(out_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables with boundary/extreme values, nulls, duplicates, conflicts and dirty text."""
    rng = random.Random(seed)
    keys = [*range(-2, 200), 2**40]
    invalid_keys = [None, 999] * 20

    def sample_value(name: str):
        if rng.random() < 0.02:
            return None
        if name in TEXT_VALUES:
            return rng.choice(TEXT_VALUES[name])
        if rng.random() < 0.01 and name != "standard_hours":
            return rng.choice([INT_MIN, INT_MAX])
        return rng.choice(NUMERIC_VALUES.get(name, DEFAULT_CODE_VALUES))

    def make_row(table: str, **overrides) -> dict:
        employee_number = rng.choice(
            [KIOSK, rng.choice(keys), rng.choice(keys + invalid_keys)]
        )
        overrides = {"employee_number": employee_number} | overrides
        names = INPUT_TABLES[table].names
        return {
            name: overrides[name] if name in overrides else sample_value(name)
            for name in names
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def make_employee_rows() -> list[dict]:
        rows = [
            make_row("stg_employee_raw", employee_number=n) for n in keys if n != KIOSK
        ]
        swapped_nulls = [
            employee(300, daily_rate=None, distance_from_home=5, department=None),
            employee(300, daily_rate=5, distance_from_home=None, department=None),
        ]
        conflicts = [
            rows[20] | {"hourly_rate": 77},
            rows[21] | {"age": None},
            *swapped_nulls,
        ]
        return add_duplicates([*rows, *conflicts, employee(KIOSK), employee(None)])

    def make_survey_rows() -> list[dict]:
        days = [date(2026, 2, 4)] * 5 + [date(2024, 2, 29), None]
        return add_duplicates(
            [make_row("stg_survey_raw", datasurvey=rng.choice(days)) for _ in keys]
        )

    def make_pulse_response(row_id: int) -> dict:
        sent_at = rng.choice(TIMESTAMPS)
        delay = timedelta(
            hours=rng.choice([-1, 0, 24, 24, 900]), microseconds=rng.choice([0, 1])
        )
        times = {
            "submitted_at": rng.choice([sent_at] * 15 + [None]),
            "received_at": sent_at + delay,
        }
        return make_row(
            "pulse_responses",
            response_id=row_id,
            survey_type=rng.choice(WAVES),
            **times,
        )

    def make_update(row_id: int) -> dict:
        changed_at = rng.choice(TIMESTAMPS) + timedelta(
            days=rng.choice([0, 0, *range(12)])
        )
        header = {
            "change_id": row_id,
            "changed_at": changed_at,
            "is_deleted": rng.random() < 0.15,
        }
        fixed_job = {"department": "Sales", "job_role": "Clerk", "job_level": 2}
        null_job = dict.fromkeys(fixed_job)
        return make_row(
            "employee_updates", **header, **rng.choice([{}, fixed_job, null_job])
        )

    def make_movement(row_id: int) -> dict:
        ids = {
            name: rng.choice([1, 3, 99, None])
            for name in ("job_role_id", "department_id")
        }
        moved_at = rng.choice([*TIMESTAMPS, None])
        return make_row(
            "legacy_movement",
            employee_movement_id=row_id,
            date_movement=moved_at,
            **ids,
        )

    return {
        "stg_employee_raw": make_employee_rows(),
        "stg_survey_raw": make_survey_rows(),
        "employee_csv_lines": _make_malformed_csv_archive(
            EMPLOYEE_FILE, make_employee_rows()
        ),
        "survey_csv_lines": _make_malformed_csv_archive(SURVEY, make_survey_rows()),
        "employee_updates": add_duplicates(
            [make_update(row_id) for row_id in range(-5, 300)]
        ),
        "pulse_responses": add_duplicates(
            [make_pulse_response(row_id) for row_id in range(400)]
        ),
        "legacy_department": [(1, "Sales"), (3, "Closed"), (8, "")],
        "legacy_job_role": [
            (1, "Clerk", 2),
            (3, "Clerk", 2),
            (4, "Clerk", None),
            (9, "Gone", 1),
        ],
        "legacy_movement": [make_movement(row_id) for row_id in range(120)],
        "legacy_satisfaction": [
            make_row("legacy_satisfaction", satisfaction_id=row_id)
            for row_id in range(200)
        ],
    }


def _make_malformed_csv_archive(schema: StructType, records: list[dict]) -> list[dict]:
    """Build a line archive of two CSV files with malformed lines. The first has a BOM and CRLFs."""
    lines = [format_csv_line(schema, record) for record in records]
    fields = format_csv_line(schema, employee(150) | answer(150)).split(",")
    numbers = [
        "+7",
        "007",
        "-0",
        " 7",
        "7 ",
        "7.0",
        "1e3",
        "NA",
        "x",
        "-",
        "٧",
        str(2**31),
    ]
    dates = [
        "4/2/2026",
        "30/02/2026",
        "2026-02-04",
        "46057",
        "04/02/2026 ",
        "01/01/0001",
    ]
    lines += [",".join([value, *fields[1:]]) for value in [*numbers, str(2**63)]]
    lines += [
        ",".join([*fields[:3], value, *fields[4:]])
        for value in ["7.", ".5", str(2**31)]
    ]
    lines += [",".join([*fields[:-1], value]) for value in dates]
    lines += [
        "",
        " ",
        "\t ",
        ";".join(fields),
        ",".join(fields[:3]),
        ",".join(fields) + ",",
    ]
    lines += ["," * (len(fields) - 1)]
    if isinstance(schema[1].dataType, StringType):
        texts = ['"a', '"a,b"', "a\rb", "a\x1fb", " padded ", "\\"]
        lines += [",".join([fields[0], value, *fields[2:]]) for value in texts]

    crlf_lines = [
        f"{line}\r"
        for line in [f"\N{BYTE ORDER MARK}{format_csv_header(schema)}", *lines[::2]]
    ]
    files = {"a.csv": crlf_lines, "b.csv": [format_csv_header(schema), *lines[1::2]]}
    numbered = [
        (name, *line)
        for name, rows in files.items()
        for line in enumerate(rows, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(numbered)]


def _to_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
