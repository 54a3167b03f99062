"""Query entry points that fit each model on the staged extract of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.models import jobs, odds, pay_gap, retention, risk, segments
from crewlens.sources.scratch import scratch_folder
from crewlens.warehouse.workforce import staged_workforce


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention probability by department and year of tenure."""
    return retention.compute_retention_curve(staged_workforce(spark, data_dir))


def adjusted_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's gender pay gap, raw and adjusted for role and level."""
    return pay_gap.compute_adjusted_pay_gap(staged_workforce(spark, data_dir))


def attrition_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attrition odds ratios for overtime, age, commute, tenure, pay and satisfaction."""
    return odds.compute_attrition_odds_ratios(staged_workforce(spark, data_dir))


def attrition_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's predicted attrition probability."""
    return jobs.score_attrition_risk(
        staged_workforce(spark, data_dir), scratch_folder(spark)
    )


def attrition_risk_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top attrition risk factors for each active employee."""
    inputs_df = risk.risk_inputs(staged_workforce(spark, data_dir))
    return risk.explain_risk(risk.RiskModel.fit(inputs_df).score(inputs_df))


def expected_income_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's expected income and actual-to-expected pay ratio."""
    return jobs.score_expected_income(
        staged_workforce(spark, data_dir), scratch_folder(spark)
    )


def employee_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active employees into four well-being segments."""
    return segments.segment_employees(staged_workforce(spark, data_dir))
