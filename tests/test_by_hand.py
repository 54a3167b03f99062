"""Tests for board metrics, views and audits against hand-computed results on a small dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from crewlens.catalog import all_queries
from tests.helpers import assert_same_rows
from tests.sample_data import answer, employee, write_tables

EMPLOYEE_FIELDS = (
    "attrition",
    "gender",
    "age",
    "department",
    "job_role",
    "job_level",
    "monthly_income",
    "years_at_company",
    "distance_from_home",
    "performance_rating",
    "percent_salary_hike",
    "job_satisfaction",
)
# Synthetic employees. All other scores default to 2.
EMPLOYEES = {
    1: ("No", "Female", 29, "Sales", "Clerk", 1, 2400, 1, 5, 1, 10, 1),
    2: ("No", "Male", 55, "Sales", "Clerk", 1, 3000, 2, 6, 2, 20, 3),
    3: ("No", "Female", 60, "Lab", "Area MANAGER", 3, 8001, 10, 15, 3, 30, 2),
    4: (" Yes", "female", 61, None, "Director", None, None, 11, None, None, 40, 9),
    5: ("Yes", "Male", 30, "Sales", "Clerk", 1, 5000, 0, 1, 2, 10, 2),
    6: ("yes ", "Male", 30, "Lab", "Clerk", 1, 5000, 6, 1, 2, 10, 2),
}
SURVEY_RESPONSES = [
    answer(1, 3),
    answer(1, 1),
    answer(2, None),
    answer(3, datasurvey=None),
    answer(99),
]
MOVEMENTS = [
    {
        "employee_movement_id": movement_id,
        "employee_number": employee_number,
        "department_id": 7,
    }
    | {"years_since_last_promotion": 1, "date_movement": moved_at}
    for movement_id, employee_number, moved_at in [
        (1, 1, datetime(2025, 12, 31)),
        (2, 2, datetime(2024, 1, 1, 0, 0, 1)),
        (3, 5, None),
        (4, None, None),
    ]
]

# Query name -> (filter condition, selected columns, expected rows).
EXPECTED = {
    "gender_parity": (
        "dimension <> 'department'",
        "segment, headcount, female_count, male_count, other_count, gap_points",
        [("all", 4, 2, 1, 1, 0.0), ("1", 2, 1, 1, 0, 0.0), ("3", 1, 1, 0, 0, 50.0)]
        + [(None, 1, 0, 0, 1, -50.0)],
    ),
    "gender_pay_gap": (
        "true",
        "*",
        [
            ("Clerk", 1, 1, 2400.0, 3000.0, 20.0),
            ("Area MANAGER", 1, 0, 8001.0, None, None),
        ],
    ),
    "gender_progression": (
        "true",
        "gender, headcount, avg_job_level, manager_pct",
        [("Female", 2, 2.0, 50.0), ("Male", 1, 1.0, 0.0), ("female", 1, None, 0.0)],
    ),
    "workforce_composition": (
        "dimension = 'generation'",
        "segment, headcount, share_pct, avg_age",
        [("Generation Z", 1, 25.0, 29.0), ("Generation X", 3, 75.0, 176 / 3)],
    ),
    "retirement_exposure": (
        "dimension = 'overall'",
        "*",
        [("overall", "all", 4, 2, 50.0, 2)],
    ),
    "satisfaction_split": (
        "metric = 'job_satisfaction'",
        "satisfied, dissatisfied, unrated, satisfied_pct",
        [(1, 2, 1, 100 / 3)],
    ),
    "satisfaction_by_segment": (
        "dimension = 'job_role'",
        "segment, headcount, avg_job_sat",
        [("Clerk", 2, 2.0), ("Area MANAGER", 1, 2.0), (None, 1, 9.0)],
    ),
    "satisfaction_vs_performance": (
        "metric = 'job_satisfaction'",
        "performance_rating, avg_score, overall_r",
        [(1, 1.0, 0.5), (2, 3.0, 0.5), (3, 2.0, 0.5)],
    ),
    "initiative_impact": (
        "metric = 'Job Satisfaction'",
        "pair_count, avg_before, avg_after, change_pct, improved, unchanged, deteriorated",
        [(3, 5 / 3, 2.0, 20.0, 1, 1, 0)],
    ),
    "commute_effect": (
        "true",
        "distance_from_home_band, headcount, avg_job_sat, avg_performance_rating",
        [
            ("Near (0-5)", 1, 1.0, 1.0),
            ("Medium (6-15)", 2, 2.5, 2.5),
            ("Unknown", 1, 9.0, None),
        ],
    ),
    "turnover_by_segment": (
        "dimension = 'department'",
        "segment, total, leavers, turnover_pct",
        [("Sales", 3, 1, 100 / 3), ("Lab", 2, 1, 50.0), (None, 1, 0, 0.0)],
    ),
    "early_exit_share": (
        "true",
        "*",
        [("New Hire (0-1)", 1, 1, 50.0, 50.0), ("Mid (6-10)", 3, 1, 50.0, 100.0)],
    ),
    "pay_vs_performance": (
        "performance_rating IS DISTINCT FROM 2",
        "*",
        [
            (1, 1, 10.0, 2400.0, 1.0),
            (3, 1, 30.0, 8001.0, 1.0),
            (None, 1, 40.0, None, 1.0),
        ],
    ),
    "salary_distribution": (
        "true",
        "compensation_level_label, share_pct, max_income",
        [
            ("Low", 25.0, 2400),
            ("Medium", 25.0, 3000),
            ("High", 25.0, 8001),
            ("Unknown", 25.0, None),
        ],
    ),
    "employee_analytics": (
        "employee_number IN (3, 4)",
        "department_name, job_role_name, is_manager, years_to_retirement, annual_income",
        [("Lab", "Area MANAGER", 1, 0, 96012), (None, None, None, -1, None)],
    ),
    "attrition_analysis": (
        "true",
        "employee_number, attrition_flag",
        [(1, 0), (2, 0), (3, 0), (5, 1), (6, 1)],
    ),
    "compensation_analysis": (
        "employee_number BETWEEN 2 AND 4",
        "job_level_label, education_level_label, annual_income, performance_rating_label",
        [
            ("Associate", "College", 36000, "Good"),
            ("Expert", "College", 96012, "Excellent"),
        ],
    ),
    "wave_comparison": (
        "true",
        "employee_number, job_sat_delta, job_sat_label_after, job_sat_pct_delta",
        [
            (1, 2, "High", Decimal("66.67")),
            (1, 0, "Low", Decimal("0.00")),
            (2, None, "Unknown", None),
        ],
    ),
    "wave_improvements": (
        "true",
        "employee_number, total_delta, improvement_status",
        [(1, 6, "Improved"), (1, -4, "Deteriorated"), (2, None, "No Change")],
    ),
    "missing_respondents": ("true", "*", [(3, 60, "Female", "Lab")]),
    "audit_keys": (
        "true",
        "*",
        [
            ("stg_survey_raw", 1, "repeated_key", 2),
            ("legacy_movement", None, "null_key", 1),
        ],
    ),
    "audit_foreign_keys": (
        "true",
        "*",
        [
            ("stg_survey_raw", "employee_number", 99, 1),
            ("legacy_movement", "department_id", 7, 4),
        ],
    ),
    "audit_time_component": (
        "true",
        "date_only, lost_microseconds",
        [(date(2024, 1, 1), 10**6)],
    ),
    "audit_movement_years": (
        "true",
        "employee_number, computed_years, is_consistent",
        [(1, "1", True), (2, "2", False), (5, "NULL (Attrition)", None)],
    ),
}


@pytest.fixture(scope="module")
def firm(tmp_path_factory) -> str:
    employees = [
        employee(n, **dict(zip(EMPLOYEE_FIELDS, row, strict=True)))
        for n, row in EMPLOYEES.items()
    ]
    tables = {
        "stg_employee_raw": employees,
        "stg_survey_raw": SURVEY_RESPONSES,
        "legacy_movement": MOVEMENTS,
    }
    return write_tables(tmp_path_factory.mktemp("firm"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, firm, name):
    condition, columns, expected = EXPECTED[name]
    result = all_queries()[name](spark, firm)
    assert_same_rows(result.filter(condition).select(*columns.split(", ")), expected)
