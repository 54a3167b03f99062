"""Column expressions for the five survey scores."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewlens.domain import PERCENT_SCORES, SCALE_MAX, SCALE_MIN, SCORE_COLUMNS, SCORES
from crewlens.functions.builders import first_match, label, scale_percent

IMPROVED = "Improved"
DETERIORATED = "Deteriorated"
NO_CHANGE = "No Change"


def score_total(columns: Iterable[str] = SCORE_COLUMNS) -> Column:
    """Return the sum of the scores as a long, or null if any score is null."""
    return reduce(operator.add, (F.col(column).cast("long") for column in columns))


def all_scores_valid(columns: Iterable[str] = SCORE_COLUMNS) -> Column:
    """Return whether every score is within the valid range."""
    return reduce(
        operator.and_, (F.col(name).between(SCALE_MIN, SCALE_MAX) for name in columns)
    )


def improvement_status(delta: Column) -> Column:
    """Classify a change by its sign. A null delta counts as no change."""
    return first_match({IMPROVED: delta > 0, DETERIORATED: delta < 0}).otherwise(
        NO_CHANGE
    )


def score_means() -> list[Column]:
    """Return the mean aggregate for each score, `avg_env_sat` through `avg_wlb`.

    Nulls are ignored, but out-of-range values are included.
    """
    return [F.avg(score.column).alias(f"avg_{score.short}") for score in SCORES]


def score_descriptions() -> list[Column]:
    """Return the five label columns and two percentage columns stored with a survey response."""
    labels = [
        label(F.col(s.column), s.labels).alias(f"{s.column}_label") for s in SCORES
    ]
    percents = [
        scale_percent(F.col(s.column)).alias(f"{s.column}_pct") for s in PERCENT_SCORES
    ]
    return labels + percents
