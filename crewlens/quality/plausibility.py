"""Report data quality issues that the warehouse accepts, so they can be fixed in the HR system.

The warehouse neither rejects implausible values nor normalises the spelling of categories.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.domain import SCALE_MAX, SCALE_MIN, SCORE_COLUMNS
from crewlens.functions.arithmetic import percent
from crewlens.operators.profiling import TEXT, columns_with_role
from crewlens.operators.reshaping import explode_records

# Inclusive minimum and maximum plausible values for each column.
PLAUSIBLE_RANGES = {
    **dict.fromkeys(SCORE_COLUMNS, (SCALE_MIN, SCALE_MAX)),
    "age": (15, 80),
    "distance_from_home": (0, 200),
    "education": (1, 5),
    "job_level": (1, 5),
    "monthly_income": (1, 1_000_000),
    "num_companies_worked": (0, 30),
    "performance_rating": (1, 4),
    "stock_option_level": (0, 3),
    "total_working_years": (0, 60),
    "years_at_company": (0, 60),
    "years_since_last_promotion": (0, 60),
}
# Maps each duration column to the column it must not exceed.
UPPER_BOUND_COLUMNS = {
    "total_working_years": "age",
    "years_at_company": "total_working_years",
    "years_in_current_role": "years_at_company",
    "years_since_last_promotion": "years_at_company",
    "years_with_curr_manager": "years_at_company",
}


def is_plausible(column: str) -> Column:
    return F.col(column).between(*PLAUSIBLE_RANGES[column])


def implausible_values(extract: DataFrame) -> DataFrame:
    """Count the rows checked and the violations per rule, skipping rows with null inputs."""
    rules = [(name, "in_range", is_plausible(name)) for name in PLAUSIBLE_RANGES]
    rules += [
        (name, f"within_{bound}", F.col(name) <= F.col(bound))
        for name, bound in UPPER_BOUND_COLUMNS.items()
    ]
    counts = extract.agg(
        explode_records(
            {
                "column_name": column,
                "rule_name": rule,
                "checked": F.count(is_valid),
                "violations": F.count_if(~is_valid),
            }
            for column, rule, is_valid in rules
        )
    )
    return counts.withColumn("violation_pct", percent("violations", "checked"))


def spelling_variants(extract: DataFrame) -> DataFrame:
    """Return string values that differ from a more frequent one only in case or surrounding spaces."""
    spelling_counts = (
        extract.unpivot([], columns_with_role(extract, TEXT), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
    )
    variant_window = Window.partitionBy("column_name", F.lower(F.trim("spelling")))
    most_frequent = F.first("spelling").over(
        variant_window.orderBy(F.desc("row_count"), "spelling")
    )
    return spelling_counts.withColumn("usual_spelling", most_frequent).filter(
        "spelling <> usual_spelling"
    )
