"""Survey coverage and response rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.domain import JOB_SATISFACTION, EMPLOYEE_NUMBER
from crewlens.functions.arithmetic import percent
from crewlens.functions.scores import score_means
from crewlens.operators.reshaping import OVERALL, group_by_segment
from crewlens.warehouse.workforce import Workforce

# 2^14 HyperLogLog registers give a standard error of 0.8%, and near-exact counts for small groups.
SKETCH_BITS = 14


def missing_respondents(workforce: Workforce) -> DataFrame:
    """Return active employees with a known department and no follow-up response."""
    active_df = workforce.active("age", "gender", "department_name")
    respondents = workforce.answers_after().select(EMPLOYEE_NUMBER).distinct()
    return active_df.filter("department_name IS NOT NULL").join(
        respondents, EMPLOYEE_NUMBER, "left_anti"
    )


def response_rates(workforce: Workforce) -> DataFrame:
    """Return the follow-up response rate of active employees, overall and per department.

    Baseline job satisfaction is reported for respondents and non-respondents to expose non-response
    bias: if non-respondents were less satisfied, the follow-up overstates satisfaction.
    """
    respondents = (
        workforce.answers_after()
        .select(EMPLOYEE_NUMBER, F.lit(True).alias("answered"))
        .distinct()
    )
    active_df = workforce.active("department_name", JOB_SATISFACTION.column).join(
        respondents, EMPLOYEE_NUMBER, "left"
    )
    has_responded = F.col("answered").isNotNull()
    score = F.col(JOB_SATISFACTION.column)
    employees = active_df.withColumnRenamed("department_name", "department")
    return group_by_segment(employees, OVERALL, "department").agg(
        F.count("*").alias("headcount"),
        F.count_if(has_responded).alias("respondents"),
        percent(F.count_if(has_responded), F.count("*")).alias("response_pct"),
        F.avg(F.when(has_responded, score)).alias("respondent_job_sat"),
        F.avg(F.when(~has_responded, score)).alias("silent_job_sat"),
    )


def wave_summary(history: DataFrame) -> DataFrame:
    """Return the row count, distinct employee count, date range and five mean scores per wave."""
    return history.groupBy("survey_type").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(EMPLOYEE_NUMBER).alias("employee_count"),
        F.min("survey_date").alias("first_date"),
        F.max("survey_date").alias("last_date"),
        *score_means(),
    )


def wave_coverage(history: DataFrame, workforce: Workforce) -> DataFrame:
    """Return each wave's date range and its row, distinct employee and active non-respondent counts."""
    active_df = workforce.active().withColumn("is_active", F.lit(True))
    respondents = history.groupBy("survey_type", EMPLOYEE_NUMBER).agg(
        F.count("*").alias("row_count"),
        F.min("survey_date").alias("first_date"),
        F.max("survey_date").alias("last_date"),
    )
    wave_stats = (
        respondents.join(active_df, EMPLOYEE_NUMBER, "left")
        .groupBy("survey_type")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("employee_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.count("is_active").alias("reached"),
        )
    )
    headcount = active_df.agg(F.count("*")).scalar()
    return wave_stats.withColumn("missing_active", headcount - F.col("reached")).drop(
        "reached"
    )


def approximate_respondent_counts(
    responses: DataFrame, workforce: Workforce
) -> DataFrame:
    """Estimate distinct respondents per department and wave; a null grouping key marks a total.

    One HyperLogLog sketch is built per department and wave, and the totals merge those sketches.
    """
    by_employee = (
        responses.select("survey_type", EMPLOYEE_NUMBER)
        .dropna()
        .groupBy(EMPLOYEE_NUMBER)
    )
    group_cols = ("department_name", "survey_type")
    sketches = (
        by_employee.agg(F.collect_set("survey_type").alias("waves"))
        .join(workforce.employees("department_name").dropna(), EMPLOYEE_NUMBER)
        .withColumn("survey_type", F.explode("waves"))
        .groupBy(*group_cols)
        .agg(F.hll_sketch_agg(EMPLOYEE_NUMBER, SKETCH_BITS).alias("sketch"))
    )
    for name in group_cols:
        sketches = sketches.withColumn(name, F.explode(F.array(name, F.lit(None))))
    # An all-null row does not affect the counts, but ensures a grand total row for empty input.
    placeholder_df = workforce.spark.range(0, 1, 1, 1).select()
    estimate = F.zeroifnull(F.hll_sketch_estimate(F.hll_union_agg("sketch")))
    grouped_sketches = sketches.unionByName(
        placeholder_df, allowMissingColumns=True
    ).groupBy(*group_cols)
    return grouped_sketches.agg(estimate.alias("respondents"))
