"""Expected income by job level, role and experience, used to identify pay outliers.

Income is modelled as a baseline times one multiplier per factor. The multipliers are fitted
sequentially, each on the residuals of the previous ones, with one aggregation per factor.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.models.fitting import CategoryEffect, with_holdout
from crewlens.operators.joins import Lookup
from crewlens.sources.scratch import materialize
from crewlens.warehouse.workforce import Workforce

INCOME = "monthly_income"
FACTORS = (("job_level",), ("job_role_name",), ("job_level", "experience_band"))
YEARS_PER_BAND = 5

# Smoothing strength per factor: the category size at which an effect is shrunk by half.
PRIOR_ROWS = (0.5, 3, 50)

# After the first factor, clip incomes to within this ratio of the current prediction, so that
# an outlier such as an annual salary entered as monthly cannot skew its category's effect.
MAX_RESIDUAL = 2


def income_inputs(workforce: Workforce) -> DataFrame:
    """Materialize each employee's income, factors and holdout flag for reuse during training."""
    employees_df = workforce.employees(
        INCOME, "job_level", "job_role_name", "total_working_years"
    )
    experience_band = F.floor(F.col("total_working_years") / YEARS_PER_BAND)
    return materialize(
        with_holdout(employees_df).withColumn("experience_band", experience_band)
    )


@dataclass(frozen=True)
class IncomeModel:
    typical_log_income: float
    effects: tuple[CategoryEffect, ...] = ()

    @classmethod
    def fit(
        cls, inputs_df: DataFrame, max_residual: float = MAX_RESIDUAL
    ) -> "IncomeModel":
        """Fit the model on the training split. An infinite `max_residual` disables clipping."""
        train_df = _filter_positive_income(inputs_df).filter("NOT is_holdout")
        model = cls(*train_df.agg(F.zeroifnull(F.avg(F.log(INCOME)))).first())
        for columns, prior_rows in zip(FACTORS, PRIOR_ROWS, strict=True):
            clip_limit = F.lit(math.log(max_residual) if model.effects else math.inf)
            residual = F.greatest(-clip_limit, F.least(clip_limit, F.log("pay_ratio")))
            effect = CategoryEffect.fit(
                model.score(train_df), columns, residual, prior_rows
            )
            model = cls(model.typical_log_income, (*model.effects, effect))
        return model

    def score(self, inputs_df: DataFrame) -> DataFrame:
        """Add `expected_income` and `pay_ratio` (actual income divided by expected income)."""
        df = inputs_df
        log_income = F.lit(self.typical_log_income)
        for index, effect in enumerate(self.effects):
            df = effect.add_to(df, f"effect_{index}")
            log_income += F.col(f"effect_{index}")
        scored_df = df.select(
            *inputs_df.columns, F.exp(log_income).alias("expected_income")
        )
        return scored_df.withColumn(
            "pay_ratio", F.col(INCOME) / F.col("expected_income")
        )


def evaluate_holdout(scored_df: DataFrame) -> DataFrame:
    """Compute the holdout median relative error of the model and a per-level median baseline."""
    valid_df = _filter_positive_income(scored_df).withColumn(
        "level", F.struct("job_level")
    )
    train_df = valid_df.filter("NOT is_holdout")
    median_income = F.percentile_approx(INCOME, 0.5)
    level_medians_df = materialize(
        train_df.groupBy("level").agg(median_income.alias("level_median"))
    )
    baseline = F.coalesce("level_median", train_df.agg(median_income).scalar())
    holdout_df = Lookup(level_medians_df).attach(
        valid_df.filter("is_holdout"), ["level"]
    )

    def median_relative_error(prediction_column: str) -> Column:
        return F.percentile_approx(
            F.abs(F.col(prediction_column) / F.col(INCOME) - 1), 0.5
        )

    return holdout_df.withColumn("baseline", baseline).agg(
        F.count("*").alias("employees"),
        median_relative_error("expected_income").alias("median_error"),
        median_relative_error("baseline").alias("baseline_median_error"),
    )


def _filter_positive_income(employees_df: DataFrame) -> DataFrame:
    return employees_df.filter(F.col(INCOME) > 0)
