"""Jobs that train a model, score every employee and write the scores and evaluation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.domain import EMPLOYEE_NUMBER
from crewlens.models import income, risk
from crewlens.sources.store import TableStore
from crewlens.warehouse.workforce import Workforce

RISK = "attrition_risk"
RISK_QUALITY = "attrition_risk_quality"
EXPECTED_INCOME = "expected_income"
INCOME_QUALITY = "expected_income_quality"


def score_attrition_risk(workforce: Workforce, output_dir: str) -> DataFrame:
    """Write and return each employee's attrition probability."""
    inputs_df = risk.risk_inputs(workforce)
    model = risk.RiskModel.fit(inputs_df)
    scored_df = model.score(inputs_df)

    def build_quality_report() -> DataFrame:
        converged = F.lit(model.weights.is_settled)
        return risk.holdout_quality(scored_df).withColumn("fit_settled", converged)

    output_df = scored_df.select(
        EMPLOYEE_NUMBER, "attrition_flag", "is_holdout", "risk"
    )
    with TableStore(workforce.spark, output_dir).release() as release:
        release.write_all({RISK: output_df, RISK_QUALITY: build_quality_report})
    return release.read(RISK)


def score_expected_income(workforce: Workforce, output_dir: str) -> DataFrame:
    """Write and return each employee's expected income and actual-to-expected pay ratio."""
    inputs_df = income.income_inputs(workforce)
    scored_df = income.IncomeModel.fit(inputs_df).score(inputs_df)
    output_df = scored_df.select(
        EMPLOYEE_NUMBER, "is_holdout", income.INCOME, "expected_income", "pay_ratio"
    )
    with TableStore(workforce.spark, output_dir).release() as release:
        release.write_all(
            {
                EXPECTED_INCOME: output_df,
                INCOME_QUALITY: lambda: income.evaluate_holdout(scored_df),
            }
        )
    return release.read(EXPECTED_INCOME)
