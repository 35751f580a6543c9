"""Standard normal tail probabilities as a plain column expression.

Spark has no ``erf``.  The complementary error function below is formula
7.1.26 of Abramowitz and Stegun's Handbook of Mathematical Functions, whose
absolute error is at most 1.5e-7, so survival values are accurate to well
under 1e-6 and stay inside code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants p and a1 to a5 of the formula.
_P = 0.3275911
_A = [0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429]


def erfc(x: Column) -> Column:
    """Complementary error function."""
    t = 1.0 / (1.0 + _P * F.abs(x))
    upper = sum((a * F.pow(t, F.lit(float(i))) for i, a in enumerate(_A[1:], start=2)), _A[0] * t) * F.exp(-x * x)
    return F.when(x >= 0, upper).otherwise(2.0 - upper)


def normal_survival(z: Column) -> Column:
    """1 - Phi(z) for the standard normal distribution."""
    return 0.5 * erfc(z / math.sqrt(2.0))
