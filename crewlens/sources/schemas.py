"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from crewlens.domain import SCORE_COLUMNS

INT = IntegerType()
BIGINT = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def _build_schema(fields: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Employee record fields, in CSV column order.
_RECORD_FIELDS = {
    "age": INT,
    "attrition": TEXT,
    "business_travel": TEXT,
    "daily_rate": INT,
    "department": TEXT,
    "distance_from_home": INT,
    "education": INT,
    "education_field": TEXT,
    "employee_count": INT,
    "employee_number": BIGINT,
    "environment_satisfaction": INT,
    "gender": TEXT,
    "hourly_rate": INT,
    "job_involvement": INT,
    "job_level": INT,
    "job_role": TEXT,
    "job_satisfaction": INT,
    "marital_status": TEXT,
    "monthly_income": INT,
    "monthly_rate": INT,
    "num_companies_worked": INT,
    "over18": TEXT,
    "over_time": TEXT,
    "percent_salary_hike": INT,
    "performance_rating": INT,
    "relationship_satisfaction": INT,
    "standard_hours": INT,
    "stock_option_level": INT,
    "total_working_years": INT,
    "training_times_last_year": INT,
    "work_life_balance": INT,
    "years_at_company": INT,
    "years_in_current_role": INT,
    "years_since_last_promotion": INT,
    "years_with_curr_manager": INT,
}
NUMERIC_FIELDS = tuple(
    name for name, data_type in _RECORD_FIELDS.items() if data_type != TEXT
)
_NUMBER_FIELD = {"employee_number": BIGINT}
_SCORE_FIELDS = dict.fromkeys(SCORE_COLUMNS, INT)

# Employee record fields copied into the movement and satisfaction fact tables.
MOVEMENT_FIELDS = (
    "business_travel",
    "over_time",
    "years_at_company",
    "years_in_current_role",
    "years_with_curr_manager",
    "years_since_last_promotion",
    "job_involvement",
    "monthly_income",
    "monthly_rate",
    "hourly_rate",
    "daily_rate",
    "percent_salary_hike",
    "stock_option_level",
    "performance_rating",
    "training_times_last_year",
)
SATISFACTION_FIELDS = (
    "job_satisfaction",
    "environment_satisfaction",
    "relationship_satisfaction",
    "work_life_balance",
)

EMPLOYEE_FILE = _build_schema(_RECORD_FIELDS)
EMPLOYEE = _build_schema(_NUMBER_FIELD | _RECORD_FIELDS)
SURVEY = _build_schema(_NUMBER_FIELD | _SCORE_FIELDS | {"datasurvey": DateType()})
CSV_LINES = _build_schema(
    {"line_id": BIGINT, "file_name": TEXT, "line_no": BIGINT, "line_text": TEXT}
)
EMPLOYEE_CHANGE = _build_schema(
    {"change_id": BIGINT, "changed_at": TIMESTAMP, "is_deleted": BooleanType()}
    | _NUMBER_FIELD
    | _RECORD_FIELDS
)
PULSE_RESPONSE = _build_schema(
    {"response_id": BIGINT, "employee_number": BIGINT, "survey_type": TEXT}
    | _SCORE_FIELDS
    | {"submitted_at": TIMESTAMP, "received_at": TIMESTAMP}
)

INPUT_TABLES = {
    "stg_employee_raw": EMPLOYEE,
    "stg_survey_raw": SURVEY,
    "employee_csv_lines": CSV_LINES,
    "survey_csv_lines": CSV_LINES,
    "employee_updates": EMPLOYEE_CHANGE,
    "pulse_responses": PULSE_RESPONSE,
    "legacy_department": _build_schema(
        {"department_id": BIGINT, "department_name": TEXT}
    ),
    "legacy_job_role": _build_schema(
        {"job_role_id": BIGINT, "job_role_name": TEXT, "job_level": INT}
    ),
    "legacy_movement": _build_schema(
        {"employee_movement_id": BIGINT, "employee_number": BIGINT}
        | {"job_role_id": BIGINT, "department_id": BIGINT}
        | {name: _RECORD_FIELDS[name] for name in MOVEMENT_FIELDS}
        | {"date_movement": TIMESTAMP}
    ),
    "legacy_satisfaction": _build_schema(
        {"satisfaction_id": BIGINT}
        | _NUMBER_FIELD
        | dict.fromkeys(SATISFACTION_FIELDS, INT)
    ),
}
