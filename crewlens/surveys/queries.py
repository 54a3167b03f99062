"""Survey comparison and coverage queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.sources.tables import read_table
from crewlens.surveys import comparison, coverage, impact, pulses
from crewlens.warehouse.workforce import staged_workforce, surveyed_workforce


def wave_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's scores before and after the initiative."""
    return comparison.wave_comparison(surveyed_workforce(spark, data_dir))


def wave_improvements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each respondent's scores improved overall."""
    return comparison.wave_improvements(surveyed_workforce(spark, data_dir))


def wave_department_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answer counts and mean scores per department and wave, rounded and sorted for display."""
    stats = comparison.wave_department_stats(surveyed_workforce(spark, data_dir))
    return comparison.wave_department_report(stats)


def wave_generation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answer counts and mean scores per generation and wave."""
    return comparison.wave_generation_stats(surveyed_workforce(spark, data_dir))


def missing_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active employees who did not answer the follow-up survey."""
    return coverage.missing_respondents(surveyed_workforce(spark, data_dir))


def survey_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active employees' follow-up response rates and non-respondents' baseline satisfaction."""
    return coverage.response_rates(surveyed_workforce(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten respondents by score increase and the top ten by score decrease."""
    return impact.top_movers(surveyed_workforce(spark, data_dir).pairs())


def initiative_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initiative's effect on each score."""
    return impact.initiative_impact(surveyed_workforce(spark, data_dir).pairs())


def initiative_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confidence intervals for the initiative's effect, overall and per department."""
    return impact.change_significance(surveyed_workforce(spark, data_dir).pairs())


def wave_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the change in environment satisfaction in a single row."""
    return impact.change_summary(surveyed_workforce(spark, data_dir).pairs())


def improvement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents whose scores improved, deteriorated or stayed the same."""
    return impact.improvement_distribution(surveyed_workforce(spark, data_dir).pairs())


def score_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return respondent transitions between the levels of each score."""
    return impact.score_transitions(surveyed_workforce(spark, data_dir).pairs())


def wave_over_wave_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's score change between consecutive pulse waves."""
    return pulses.wave_over_wave_change(read_table(spark, data_dir, "pulse_responses"))


def approx_respondent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct respondent counts per department and wave, with totals."""
    responses = read_table(spark, data_dir, "pulse_responses")
    return coverage.approximate_respondent_counts(
        responses, staged_workforce(spark, data_dir)
    )
