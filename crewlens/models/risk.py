"""Attrition risk scores and per-factor explanations.

The model is a logistic regression, so an employee's log-odds decompose into one additive
contribution per factor. Age, gender and marital status are deliberately excluded: a score that
may influence decisions about a person should not depend on protected attributes.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.domain import EMPLOYEE_NUMBER, SCORE_COLUMNS
from crewlens.functions.builders import flag
from crewlens.models.fitting import (
    CategoryEffect,
    LogisticFit,
    fit_logistic,
    with_holdout,
)
from crewlens.operators.ordered import OrderedGroups, preceding_sum
from crewlens.operators.reshaping import explode_records
from crewlens.quality.plausibility import PLAUSIBLE_RANGES
from crewlens.session import run_concurrently
from crewlens.sources.scratch import materialize
from crewlens.warehouse.workforce import Workforce

Ranges = Mapping[str, tuple[float, float]]

NUMERIC_FACTORS = (
    *SCORE_COLUMNS,
    "job_level",
    "stock_option_level",
    "num_companies_worked",
    "distance_from_home",
    "total_working_years",
    "years_since_last_promotion",
    "years_at_company",
    "monthly_income",
)
# These factors are log-transformed because a unit change matters more at low values.
LOG_SCALED_FACTORS = ("years_at_company", "monthly_income")
CATEGORICAL_FACTORS = ("department_name", "job_role_name", "business_travel")
FACTORS = ("over_time", *NUMERIC_FACTORS, *CATEGORICAL_FACTORS)

# Smoothing strength: the category size at which its effect on attrition is shrunk by half.
PRIOR_ROWS = 200
RIDGE_PENALTY = 1.0

# Factors with an odds multiplier below this are negligible and omitted from explanations.
MIN_ODDS_MULTIPLIER = 1.01


def risk_inputs(workforce: Workforce) -> DataFrame:
    """Materialize each employee's factors, label and holdout flag for reuse during training."""
    return materialize(with_holdout(workforce.employees("attrition_flag", *FACTORS)))


@dataclass(frozen=True)
class RiskModel:
    """Attrition model with features centred on training means, so missing values contribute 0."""

    ranges: Ranges
    centres: dict[str, float]
    categories: dict[str, CategoryEffect]
    weights: LogisticFit

    @classmethod
    def fit(
        cls, inputs_df: DataFrame, ranges: Ranges = PLAUSIBLE_RANGES
    ) -> "RiskModel":
        """Fit the model, treating out-of-range values as missing. Empty `ranges` disables this."""
        train_df = inputs_df.filter("NOT is_holdout")
        feature_exprs = _numeric_features(ranges)
        row_count, leaver_count, *means = train_df.agg(
            F.count("*"),
            F.count_if(F.col("attrition_flag") == 1),
            *[F.zeroifnull(F.avg(expr)) for expr in feature_exprs.values()],
        ).first()
        feature_means = dict(zip(feature_exprs, means, strict=True))

        # Divide by the variance to put a category's excess attrition rate on the log-odds scale.
        base_rate = (leaver_count + 0.5) / (row_count + 1)
        residual = (F.col("attrition_flag") - base_rate) / (base_rate * (1 - base_rate))
        fit_effect = partial(
            CategoryEffect.fit, train_df, residual=residual, prior_rows=PRIOR_ROWS
        )
        effects = run_concurrently(
            inputs_df.sparkSession,
            [partial(fit_effect, [name]) for name in CATEGORICAL_FACTORS],
        )
        category_effects = dict(zip(CATEGORICAL_FACTORS, effects, strict=True))

        features_df = _with_features(train_df, ranges, feature_means, category_effects)
        feature_columns = [_feature(factor) for factor in FACTORS]
        weights = fit_logistic(
            features_df, "attrition_flag", feature_columns, RIDGE_PENALTY
        )
        return cls(ranges, feature_means, category_effects, weights)

    def score(self, inputs_df: DataFrame) -> DataFrame:
        """Add `risk` and `terms`, an array of each factor's log-odds contribution and value."""
        terms = {
            factor: F.col(_feature(factor))
            * self.weights.coefficients[_feature(factor)]
            for factor in FACTORS
        }
        log_odds = sum(terms.values(), F.lit(self.weights.intercept))
        term_structs = [
            F.struct(
                term.alias("log_odds"),
                F.lit(factor).alias("factor"),
                F.col(factor).cast("string").alias("factor_value"),
            )
            for factor, term in terms.items()
        ]
        return _with_features(
            inputs_df, self.ranges, self.centres, self.categories
        ).select(
            *inputs_df.columns,
            (1 / (1 + F.exp(-log_odds))).alias("risk"),
            F.array(*term_structs).alias("terms"),
        )


def explain_risk(scored_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` factors that raise each active employee's risk most above the average.

    `odds_multiplier` is the factor's multiplicative effect on the odds of attrition. Employees
    with no risk-increasing factors get a single row with a null factor.
    """
    positive_terms = F.filter(
        "terms", lambda term: term["log_odds"] >= math.log(MIN_ODDS_MULTIPLIER)
    )
    top_terms = F.slice(F.sort_array(positive_terms, asc=False), 1, top_n)
    return (
        scored_df.filter("attrition_flag = 0")
        .select(
            EMPLOYEE_NUMBER,
            "risk",
            F.posexplode_outer(top_terms).alias("position", "term"),
        )
        .select(
            EMPLOYEE_NUMBER,
            "risk",
            (F.col("position") + 1).alias("rank_no"),
            "term.factor",
            "term.factor_value",
            F.exp("term.log_odds").alias("odds_multiplier"),
        )
    )


def holdout_quality(scored_df: DataFrame) -> DataFrame:
    """Evaluate the model's ranking on the holdout set against an overtime-only baseline.

    `auc` is the exact area under the ROC curve, with ties counted as 0.5.
    """
    overtime = flag(F.col("over_time") == "Yes")
    rankings = explode_records(
        [
            {"ranking": "model", "score": F.col("risk")},
            {"ranking": "overtime", "score": overtime},
        ]
    )
    score_counts_df = (
        scored_df.filter("is_holdout")
        .select("attrition_flag", rankings)
        .groupBy("ranking", F.col("score").alias("level"))
        .agg(
            F.sum("attrition_flag").alias("left"),
            F.sum(1 - F.col("attrition_flag")).alias("stayed"),
            F.sum("score").alias("score_sum"),
        )
    )
    positives = F.col("left")
    negatives = F.col("stayed").cast("double")
    ranked = OrderedGroups.of(score_counts_df, ["ranking"], "level").with_columns(
        below=preceding_sum(negatives)
    )
    employee_count = F.sum(positives + F.col("stayed"))
    pair_count = F.sum(positives) * F.sum(negatives)
    return (
        ranked.rows.withColumn("outranked", F.col("below") + negatives / 2)
        .groupBy("ranking")
        .agg(
            employee_count.alias("employees"),
            (F.sum(positives) / employee_count).alias("leaver_share"),
            (F.sum("score_sum") / employee_count).alias("mean_score"),
            F.try_divide(F.sum(positives * F.col("outranked")), pair_count).alias(
                "auc"
            ),
        )
    )


def _feature(factor: str) -> str:
    return f"{factor}_feature"


def _numeric_features(ranges: Ranges) -> dict[str, Column]:
    """Build uncentred numeric feature expressions. Missing or out-of-range values are null."""
    feature_exprs = {
        "over_time": F.col("over_time").rlike(r"(?i)\A *yes *\z").cast("int")
    }
    for name in NUMERIC_FACTORS:
        value = F.when(
            F.col(name).between(*ranges.get(name, (-math.inf, math.inf))), F.col(name)
        )
        feature_exprs[name] = F.log1p(value) if name in LOG_SCALED_FACTORS else value
    return feature_exprs


def _with_features(
    df: DataFrame,
    ranges: Ranges,
    feature_means: dict[str, float],
    category_effects: dict[str, CategoryEffect],
) -> DataFrame:
    for name, effect in category_effects.items():
        df = effect.add_to(df, _feature(name))
    feature_exprs = _numeric_features(ranges).items()
    return df.withColumns(
        {
            _feature(name): F.zeroifnull(value - feature_means[name])
            for name, value in feature_exprs
        }
    )
