"""Headline KPIs shown at the top of the dashboard pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.domain import FEMALE
from crewlens.functions.arithmetic import percent
from crewlens.surveys.comparison import total_delta
from crewlens.warehouse.workforce import Workforce

EARLY_EXIT_YEARS = 5


def headline_figures(workforce: Workforce, pairs: DataFrame | None = None) -> DataFrame:
    """Return one row of KPIs: headcount, attrition, gender, age, pay, retirement and initiative impact."""
    employees = workforce.employees(
        "attrition_flag",
        "gender",
        "age",
        "monthly_income",
        "retire_in_5yrs_flag_bit",
        "years_at_company",
    )
    is_active = F.col("attrition_flag") == 0
    headcount = F.count_if(is_active)
    leavers = F.count_if(~is_active)
    female_count = F.count_if(is_active & (F.col("gender") == FEMALE))
    early_exits = F.count_if(
        ~is_active & F.col("years_at_company").between(0, EARLY_EXIT_YEARS)
    )
    pairs = workforce.pairs() if pairs is None else pairs
    deteriorated_pct = pairs.agg(percent(F.count_if(total_delta() < 0), F.count("*")))
    kpis = employees.agg(
        headcount.alias("headcount"),
        leavers.alias("leavers"),
        percent(leavers, F.count("*")).alias("attrition_pct"),
        percent(female_count, headcount).alias("female_pct"),
        F.avg(F.when(is_active, F.col("age"))).alias("avg_age"),
        F.avg(F.when(is_active, F.col("monthly_income"))).alias("avg_monthly_income"),
        F.count_if(is_active & (F.col("retire_in_5yrs_flag_bit") == 1)).alias(
            "retiring_soon"
        ),
        percent(early_exits, leavers).alias("early_exit_pct"),
    )
    return kpis.withColumn("deteriorated_pct", deteriorated_pct.scalar())
