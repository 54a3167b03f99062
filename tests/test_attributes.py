"""Tests for band boundaries, labels and date arithmetic against hand-computed values."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from crewlens.functions import attributes
from crewlens.functions.builders import scale_percent
from crewlens.functions.student_t import t_critical
from tests.helpers import collect_rows
from tests.sample_data import INT_MAX, INT_MIN, create_dataframe

UNKNOWN = "Unknown"

NUMBER_CASES = [
    (
        attributes.age_band,
        {
            17: UNKNOWN,
            18: "18-19",
            19: "18-19",
            20: "20-29",
            59: "50-59",
            60: "60+",
            None: UNKNOWN,
        },
    ),
    (
        attributes.generation,
        {
            81: UNKNOWN,
            80: "Baby Boomers",
            61: "Generation X",
            45: "Millennials",
            29: "Generation Z",
            15: "Generation Alpha",
            1: "Generation Beta",
            INT_MIN: "Generation Beta",
        },
    ),
    (partial(attributes.generation, as_of=date(2030, 6, 1)), {33: "Generation Z"}),
    (attributes.birth_year, {26: 2000, INT_MIN: None}),
    (attributes.retirement_risk, {59: 0, 60: 1, 61: 1, None: 0}),
    (attributes.years_to_retirement, {54: 6, 60: 0, 61: -1}),
    (attributes.retire_within, {54: 0, 55: 1, 60: 1, 61: 0}),
    (attributes.retire_within_label, {55: "Within 5 years", 61: "No"}),
    (
        attributes.distance_band,
        {
            -1: UNKNOWN,
            5: "Near (0-5)",
            6: "Medium (6-15)",
            15: "Medium (6-15)",
            16: "Far (>15)",
        },
    ),
    (
        attributes.tenure_category,
        {
            -1: UNKNOWN,
            1: "New Hire (0-1)",
            2: "Early (2-5)",
            10: "Mid (6-10)",
            11: "Senior (11+)",
        },
    ),
    (
        attributes.compensation_level,
        {
            INT_MIN: "Low",
            2999: "Low",
            3000: "Medium",
            8000: "Medium",
            8001: "High",
            None: UNKNOWN,
        },
    ),
    (attributes.annual_income, {1000: 12000, INT_MAX: 12 * INT_MAX, None: None}),
    (
        attributes.job_level_label,
        {0: UNKNOWN, 1: "Associate", 5: "Principal", None: UNKNOWN},
    ),
    (attributes.education_label, {1: "Below College", 5: "Doctor", 6: UNKNOWN}),
    (attributes.performance_label, {2: "Good", 4: "Outstanding"}),
    (attributes.likert_label, {1: "Low", 4: "Very High", 5: UNKNOWN}),
    (attributes.work_life_label, {1: "Bad", 4: "Best"}),
    (
        scale_percent,
        {
            0: Decimal("-33.33"),
            1: Decimal("0.00"),
            2: Decimal("33.33"),
            3: Decimal("66.67"),
            4: Decimal("100.00"),
            30: Decimal("966.67"),
            31: None,
            INT_MIN: None,
            None: None,
        },
    ),
    (partial(scale_percent, low=0, high=10), {7: Decimal("70.00")}),
]
TEXT_CASES = [
    (
        attributes.attrition_flag,
        {"Yes": 1, "yES  ": 1, " Yes": 0, "Yes\n": 0, "No": 0, None: 0},
    ),
    (
        attributes.is_manager,
        {"Area MANAGER": 1, "Subdirectorate": 1, "Manage": 0, None: 0},
    ),
]


def evaluate(spark, column_fn, data_type: str, inputs) -> dict:
    df = create_dataframe(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(
        collect_rows(df.select("value", column_fn(F.col("value")).alias("result")))
    )


@pytest.mark.parametrize(("function", "expected"), NUMBER_CASES)
def test_attributes_from_numeric_columns(spark, function, expected):
    assert evaluate(spark, function, "int", expected) == expected


@pytest.mark.parametrize(("function", "expected"), TEXT_CASES)
def test_attributes_from_string_columns(spark, function, expected):
    assert evaluate(spark, function, "string", expected) == expected


def test_movement_date_subtracts_years_and_is_null_out_of_range(spark):
    date_fn = partial(
        attributes.movement_date, attrition=F.lit("No"), as_of=date(2024, 2, 29)
    )
    expected = {
        1: date(2023, 2, 28),
        2023: date(1, 2, 28),
        2024: None,
        INT_MIN: None,
        None: None,
    }
    assert evaluate(spark, date_fn, "int", expected) == expected


def test_movement_date_is_null_for_leavers(spark):
    date_fn = partial(attributes.movement_date, attrition=F.lit("yes "))
    assert evaluate(spark, date_fn, "int", [1]) == {1: None}


def test_years_since_counts_year_boundaries(spark):
    expected = {date(2025, 12, 31): 1, date(2026, 1, 1): 0, None: None}
    assert evaluate(spark, attributes.years_since, "date", expected) == expected


@pytest.mark.parametrize(
    ("level", "published"),
    [
        (0.95, {1: 12.7062047362, 2: 4.3026527297, 5: 2.5705818356, 30: 2.0422724563}),
        (
            0.95,
            {
                100: 1.9839715185,
                120: 1.9799304051,
                1000: 1.9623390808,
                10**12: 1.9599639845,
            },
        ),
        (0.99, {1: 63.6567411629, 10: 3.1692726726}),
    ],
)
def test_t_critical_matches_published_tables(spark, level, published):
    actual = evaluate(spark, partial(t_critical, level=level), "long", published)
    assert actual == pytest.approx(published, rel=1e-9)


def test_t_critical_is_null_for_non_positive_degrees_of_freedom(spark):
    assert evaluate(spark, t_critical, "long", [0, -1]) == {0: None, -1: None}
