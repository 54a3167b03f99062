"""Longitudinal analysis of respondents across pulse survey waves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewlens.domain import EMPLOYEE_NUMBER
from crewlens.functions.scores import improvement_status, score_total
from crewlens.operators.keys import latest_per_key

SUBMISSION_ORDER = ("submitted_at", "response_id")


def wave_over_wave_change(responses: DataFrame) -> DataFrame:
    """Return each employee's latest response per wave and its change since their last answered wave.

    Waves are ordered by name. Responses are deduplicated first, so the window processes one row
    per employee and wave regardless of how many were submitted.
    """
    key_cols = (EMPLOYEE_NUMBER, "survey_type")
    totals = responses.dropna(subset=[*key_cols, "submitted_at"]).select(
        *key_cols, *SUBMISSION_ORDER, score_total().alias("total")
    )
    employee_window = Window.partitionBy(EMPLOYEE_NUMBER).orderBy("survey_type")
    previous_wave = F.lag("survey_type").over(employee_window)
    delta = F.col("total") - F.lag("total").over(employee_window)
    return latest_per_key(totals, key_cols, SUBMISSION_ORDER).select(
        *key_cols,
        "response_id",
        F.col("total").try_cast("int").alias("total_score"),
        previous_wave.alias("previous_survey_type"),
        delta.try_cast("int").alias("total_delta"),
        F.when(previous_wave.isNotNull(), improvement_status(delta)).alias(
            "improvement_status"
        ),
    )
