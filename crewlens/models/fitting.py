"""Shared training utilities: holdout split, category effects and logistic regression."""

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.domain import EMPLOYEE_NUMBER
from crewlens.operators.joins import Lookup
from crewlens.operators.profiling import constant_columns
from crewlens.sources.scratch import materialize

HOLDOUT_MODULUS = 5
MAX_ITERATIONS = 40
TOLERANCE = 1e-8


class NotConverged(RuntimeWarning):
    """An algorithm reached its iteration limit without converging."""


def with_holdout(employees_df: DataFrame) -> DataFrame:
    """Add `is_holdout`, flagging the 20% of employees scored but excluded from training."""
    return employees_df.withColumn(
        "is_holdout", F.col(EMPLOYEE_NUMBER) % HOLDOUT_MODULUS == 0
    )


@dataclass(frozen=True)
class CategoryEffect:
    """Smoothed target encoding: mean residual per category, shrunk towards 0 for rare ones."""

    columns: Sequence[str]
    effects: Lookup

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        residual: Column,
        prior_rows: float,
    ) -> "CategoryEffect":
        """Compute each category's mean residual, smoothed with `prior_rows` zero-valued rows."""
        effect = F.sum(residual) / (F.count(residual) + prior_rows)
        effects_df = train_df.groupBy(*columns).agg(effect.alias("_effect"))
        lookup_df = effects_df.select(F.struct(*columns).alias("_category"), "_effect")
        return cls(columns, Lookup(materialize(lookup_df)))

    def add_to(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add each row's category effect. Null is its own category; unseen categories get 0."""
        keyed_df = df.withColumn("_category", F.struct(*self.columns))
        joined_df = self.effects.attach(keyed_df, ["_category"])
        return joined_df.withColumn(output_column, F.zeroifnull("_effect")).drop(
            "_category", "_effect"
        )


@dataclass(frozen=True)
class LogisticFit:
    intercept: float
    coefficients: dict[str, float]
    is_determined: bool
    is_settled: bool = True


def fit_logistic(
    train_df: DataFrame,
    label: str,
    features: Sequence[str],
    ridge_penalty: float = 0.0,
    max_iterations: int = MAX_ITERATIONS,
) -> LogisticFit:
    """Fit a logistic regression on null-free rows using IRLS, which needs few passes.

    `ridge_penalty` is the L2 penalty, relative to the total log-likelihood. Constant features get
    a coefficient of 0, as do all features if the label is constant. In both cases the fit is
    usable, but `is_determined` is false.

    If the solver reaches `max_iterations` (e.g. under perfect separation), it emits a
    `NotConverged` warning and both `is_settled` and `is_determined` are false.
    """
    labelled_df = train_df.select(
        *features, F.col(label).cast("double").alias("label")
    ).persist()
    try:
        row_count, positive_count = labelled_df.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        # With a constant feature, MLlib's solver can silently return all-zero coefficients.
        constant_cols = constant_columns(labelled_df)
        varying_cols = [name for name in features if name not in constant_cols]
        zero_coefficients = dict.fromkeys(features, 0.0)
        if not (varying_cols and 0 < positive_count < row_count):
            log_odds = math.log(
                (positive_count + 0.5) / (row_count - positive_count + 0.5)
            )
            return LogisticFit(log_odds, zero_coefficients, is_determined=False)
        model = GeneralizedLinearRegression(
            family="binomial",
            regParam=ridge_penalty / row_count,
            maxIter=max_iterations,
            tol=TOLERANCE,
        ).fit(
            VectorAssembler(inputCols=varying_cols, outputCol="features").transform(
                labelled_df
            )
        )
    finally:
        labelled_df.unpersist()
    coefficients = dict(
        zip(varying_cols, model.coefficients.toArray().tolist(), strict=True)
    )
    converged = model.summary.numIterations < max_iterations
    if not converged:
        message = f"The logistic fit did not settle in {max_iterations} iterations"
        warnings.warn(message, NotConverged, stacklevel=2)
    return LogisticFit(
        model.intercept,
        zero_coefficients | coefficients,
        converged and not constant_cols,
        converged,
    )
