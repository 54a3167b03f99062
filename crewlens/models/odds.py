"""Attrition odds ratios for each factor, controlling for the others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.functions.builders import flag
from crewlens.functions.scores import all_scores_valid
from crewlens.models.fitting import fit_logistic
from crewlens.operators.reshaping import explode_records
from crewlens.sources.scratch import materialize
from crewlens.warehouse.workforce import Workforce

SCORE_TERMS = ("job_satisfaction", "environment_satisfaction", "work_life_balance")
TERMS = (
    "over_time",
    "age",
    "distance_from_home",
    "years_at_company",
    "monthly_income",
    *SCORE_TERMS,
)
INCOME_UNIT = 1000


def compute_attrition_odds_ratios(workforce: Workforce) -> DataFrame:
    """Return the per-unit odds ratio of each term in an unregularised logistic regression.

    Income is in thousands. The ratios are null if they cannot be estimated from the data, e.g.
    when there is no attrition or a term is constant.
    """
    feature_exprs = {
        "over_time": flag(F.col("over_time") == "Yes"),
        "monthly_income": F.col("monthly_income") / INCOME_UNIT,
    }
    employees_df = workforce.employees("attrition_flag", *TERMS).withColumns(
        feature_exprs
    )
    train_df = materialize(employees_df.filter(all_scores_valid(SCORE_TERMS)).dropna())
    fit = fit_logistic(train_df, "attrition_flag", TERMS)
    ratios = {
        term: F.exp(F.lit(coefficient if fit.is_determined else None))
        for term, coefficient in {
            "intercept": fit.intercept,
            **fit.coefficients,
        }.items()
    }
    return train_df.agg(
        explode_records(
            {"term": term, "n": F.count("*"), "odds_ratio": ratios[term]}
            for term in ratios
        )
    )
