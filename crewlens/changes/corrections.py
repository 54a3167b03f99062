"""Validate and merge survey corrections resubmitted by sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.domain import EMPLOYEE_NUMBER
from crewlens.functions.builders import first_match
from crewlens.operators.joins import salted_join


def validate_corrections(corrections: DataFrame) -> DataFrame:
    """Add a rejection `reason` column, which is null for valid corrections."""
    rejection_rules = {
        "missing_number": F.col(EMPLOYEE_NUMBER).isNull(),
        "missing_date": F.col("datasurvey").isNull(),
    }
    return corrections.withColumn("reason", first_match(rejection_rules))


def apply_corrections(survey: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace all responses of each corrected employee with their deduplicated corrections.

    The `origin` column marks rows as 'stored' or 'correction' and is preserved in later merges.
    """
    if "origin" not in survey.columns:
        survey = survey.withColumn("origin", F.lit("stored"))
    valid = validate_corrections(corrections).filter("reason IS NULL").drop("reason")
    unchanged = salted_join(
        survey, valid.select(EMPLOYEE_NUMBER).distinct(), [EMPLOYEE_NUMBER], "left_anti"
    )
    return unchanged.unionByName(
        valid.distinct().withColumn("origin", F.lit("correction"))
    )
