"""Critical values of Student's t as a column expression; Spark SQL has no built-in for them.

The formulas are from Abramowitz and Stegun, Handbook of Mathematical Functions, section 26.7.
"""

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many degrees of freedom, the series approximation is accurate to about ten digits.
MAX_EXACT_DEGREES = 100


def t_critical(degrees: Column, level: float = 0.95) -> Column:
    """Return the critical value t such that P(|T| <= t) = `level`, or null if `degrees` < 1."""
    if not 0 < level < 1:
        raise ValueError(f"level must lie between 0 and 1, not {level}")
    exact_values = F.expr(
        "array(" + ", ".join(f"{t!r}D" for t in _solve_critical_values(level)) + ")"
    )
    *lower_order_coefficients, last_coefficient = _series_coefficients(level)
    series = F.lit(last_coefficient)
    for coefficient in reversed(lower_order_coefficients):
        series = F.try_divide(series, degrees) + coefficient
    return F.when(degrees > MAX_EXACT_DEGREES, series).otherwise(
        F.get(exact_values, (degrees - 1).try_cast("int"))
    )


def _series_coefficients(level: float) -> list[float]:
    """Return the coefficients of t expanded in powers of 1/degrees around the normal quantile."""
    z = NormalDist().inv_cdf((1 + level) / 2)
    return [
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]


@cache
def _solve_critical_values(level: float) -> list[float]:
    """Compute critical values for 1 to `MAX_EXACT_DEGREES` degrees of freedom by bisection."""
    values = []
    for degrees in range(1, MAX_EXACT_DEGREES + 1):
        low, high = 0.0, math.pi / 2
        while low < (angle := (low + high) / 2) < high:
            low, high = (
                (angle, high)
                if _coverage_probability(angle, degrees) < level
                else (low, angle)
            )
        values.append(math.sqrt(degrees) * math.tan(angle))
    return values


def _coverage_probability(angle: float, degrees: int) -> float:
    """Compute P(|T| <= t) as a finite sum, where t = sqrt(degrees) * tan(angle)."""
    odd = degrees % 2
    term, total = math.cos(angle) ** odd, 0.0
    for power in range(odd, degrees - 1, 2):
        total += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    total *= math.sin(angle)
    return (angle + total) * 2 / math.pi if odd else total
