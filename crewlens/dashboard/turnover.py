"""Metrics for the dashboard's decision page: commute, turnover, early exits and salaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewlens.dashboard.segments import group_by_dimensions
from crewlens.domain import SCORE_COLUMNS
from crewlens.functions.arithmetic import percent, percent_of_total
from crewlens.functions.attributes import TENURE_STAGES
from crewlens.functions.builders import UNKNOWN
from crewlens.functions.scores import score_means
from crewlens.warehouse.workforce import Workforce


def commute_effect(workforce: Workforce) -> DataFrame:
    """Return active employees' mean scores and performance rating by distance band."""
    return (
        workforce.active(
            "distance_from_home_band", "performance_rating", *SCORE_COLUMNS
        )
        .groupBy("distance_from_home_band")
        .agg(
            F.count("*").alias("headcount"),
            *score_means(),
            F.avg("performance_rating").alias("avg_performance_rating"),
        )
    )


def turnover_by_segment(workforce: Workforce) -> DataFrame:
    """Return the turnover rate by department, generation and tenure stage.

    The denominator includes both current and former employees.
    """
    dimensions = ("department_name", "generation", "tenure_category")
    total = F.count("*")
    leavers = F.sum("attrition_flag")
    return group_by_dimensions(
        workforce.employees("attrition_flag", *dimensions), *dimensions
    ).agg(
        total.alias("total"),
        leavers.alias("leavers"),
        percent(leavers, total).alias("turnover_pct"),
    )


def early_exit_share(workforce: Workforce) -> DataFrame:
    """Return the share and cumulative share of all exits by tenure stage."""
    stage_no = F.array_position(
        F.lit([*TENURE_STAGES, UNKNOWN]), F.col("tenure_category")
    )
    exits_by_stage = (
        workforce.employees("attrition_flag", "tenure_category")
        .filter("attrition_flag = 1")
        .groupBy("tenure_category")
        .agg(stage_no.cast("int").alias("stage_no"), F.count("*").alias("leavers"))
    )
    running_total = F.sum("leavers").over(Window.orderBy("stage_no"))
    total = F.sum("leavers").over(Window.partitionBy())
    return exits_by_stage.withColumns(
        {
            "exit_pct": percent("leavers", total),
            "cumulative_pct": percent(running_total, total),
        }
    )


def salary_distribution(workforce: Workforce) -> DataFrame:
    """Return the active headcount, headcount share and income range of each pay level."""
    levels = (
        workforce.active("compensation_level_label", "monthly_income")
        .groupBy("compensation_level_label")
        .agg(
            F.count("*").alias("headcount"),
            F.min("monthly_income").alias("min_income"),
            F.max("monthly_income").alias("max_income"),
        )
    )
    share = percent_of_total("headcount").alias("share_pct")
    return levels.select(
        "compensation_level_label", "headcount", share, "min_income", "max_income"
    )
