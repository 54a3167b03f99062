"""Dashboard metric queries that run against the staged tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.dashboard import diversity, turnover, wellbeing
from crewlens.warehouse.workforce import staged_workforce


def gender_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the gender balance of the active workforce with the target."""
    return diversity.gender_parity(staged_workforce(spark, data_dir))


def gender_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean pay of women and men within each role."""
    return diversity.gender_pay_gap(staged_workforce(spark, data_dir))


def gender_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career progression metrics by gender."""
    return diversity.gender_progression(staged_workforce(spark, data_dir))


def workforce_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age composition of the workforce."""
    return diversity.workforce_composition(staged_workforce(spark, data_dir))


def retirement_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active employees who are close to retirement."""
    return diversity.retirement_exposure(staged_workforce(spark, data_dir))


def satisfaction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count satisfied, dissatisfied and unrated active employees for each score."""
    return wellbeing.satisfaction_split(staged_workforce(spark, data_dir))


def satisfaction_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean survey scores by segment."""
    return wellbeing.satisfaction_by_segment(staged_workforce(spark, data_dir))


def satisfaction_vs_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score's mean by performance rating and its correlation with the rating."""
    return wellbeing.satisfaction_vs_performance(staged_workforce(spark, data_dir))


def pay_vs_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean raise and income by performance rating, and the raise-rating correlation."""
    return wellbeing.pay_vs_performance(staged_workforce(spark, data_dir))


def commute_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean survey scores and performance rating by commute distance band."""
    return turnover.commute_effect(staged_workforce(spark, data_dir))


def turnover_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover by department, generation and tenure stage."""
    return turnover.turnover_by_segment(staged_workforce(spark, data_dir))


def early_exit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share and cumulative share of exits by tenure stage."""
    return turnover.early_exit_share(staged_workforce(spark, data_dir))


def salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headcount and income range of each pay level."""
    return turnover.salary_distribution(staged_workforce(spark, data_dir))
