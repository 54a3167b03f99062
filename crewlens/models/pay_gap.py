"""Gender pay gap, both raw and adjusted for job role and level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.domain import FEMALE, MALE
from crewlens.warehouse.workforce import Workforce

JOB_COLUMNS = ("job_role_name", "job_level")


def compute_adjusted_pay_gap(workforce: Workforce) -> DataFrame:
    """Return the female-to-male pay ratio per department, raw and adjusted for role and level.

    The adjusted ratio comes from regressing log income on gender with job fixed effects. The
    coefficient equals the mean of the within-job differences, weighted by women * men / (women +
    men), so two aggregations compute it exactly without fitting a model.
    """
    is_female = F.col("gender") == FEMALE
    log_income = F.log("monthly_income")
    job_stats_df = (
        workforce.active("department_name", *JOB_COLUMNS, "gender", "monthly_income")
        .filter(F.col("gender").isin(FEMALE, MALE))
        .filter("monthly_income > 0 AND job_role_name IS NOT NULL")
        .groupBy(F.col("department_name").alias("department"), *JOB_COLUMNS)
        .agg(
            F.count_if(is_female).alias("women"),
            F.count_if(~is_female).alias("men"),
            F.avg(F.when(is_female, log_income)).alias("women_mean"),
            F.avg(F.when(~is_female, log_income)).alias("men_mean"),
        )
    )
    n_women, n_men = F.col("women"), F.col("men")
    women_mean = F.col("women_mean")
    men_mean = F.col("men_mean")
    raw_log_gap = _weighted_mean(women_mean, n_women) - _weighted_mean(men_mean, n_men)
    adjusted_log_gap = _weighted_mean(
        women_mean - men_mean, n_women / (n_women + n_men) * n_men
    )
    return job_stats_df.groupBy("department").agg(
        F.sum(n_women).alias("female_count"),
        F.sum(n_men).alias("male_count"),
        F.exp(raw_log_gap).alias("raw_ratio"),
        F.exp(adjusted_log_gap).alias("adjusted_ratio"),
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.try_divide(F.sum(value * weight), F.sum(weight))
