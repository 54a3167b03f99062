"""Retention by tenure, treating active employees as right-censored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewlens.warehouse.workforce import Workforce


def compute_retention_curve(workforce: Workforce) -> DataFrame:
    """Return the Kaplan-Meier retention estimate by department and year of tenure.

    Active employees count as at risk up to their current tenure and are censored after that.
    The window functions run on data aggregated to one row per department and year.
    """
    tenure_counts_df = (
        workforce.employees("department_name", "years_at_company", "attrition_flag")
        .filter("years_at_company >= 0")
        .groupBy(F.col("department_name").alias("department"), "years_at_company")
        .agg(F.count("*").alias("employees"), F.sum("attrition_flag").alias("leavers"))
    )
    window = Window.partitionBy("department")
    at_risk = F.sum("employees").over(window.orderBy(F.desc("years_at_company")))
    survival_rate = 1 - F.col("leavers") / F.col("at_risk")
    return tenure_counts_df.withColumn("at_risk", at_risk).select(
        "department",
        "years_at_company",
        "at_risk",
        "leavers",
        F.product(survival_rate)
        .over(window.orderBy("years_at_company"))
        .alias("retention"),
    )
