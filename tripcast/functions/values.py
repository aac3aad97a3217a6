"""Value predicates and exact aggregates.

``NaN > 0`` is true in Spark, so a plain ``> 0`` test lets NaN measures
through; :func:`is_positive` excludes null and NaN explicitly.

:func:`rounded_mean` gives the exact mean of the stored values rounded half
away from zero.  Averaging doubles and calling ``round`` can land on the wrong
side of a ``.xx5`` boundary.  Instead every value is turned into an integer
count of micro-units (millionths), which is exact for values with up to six
decimal places and magnitudes below a billion, the sums are 64-bit integer
sums that whole-stage code generation keeps in registers, and the rounded
quotient is one exact integral division.  A sum with an infinite value is
itself infinite, which one reserved number stands for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values are summed as integer millionths.
MICRO = 10**6
# Stands for an infinite sum; no sum of real amounts comes near it.
INFINITE = 2**63 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_positive(c) -> Column:
    """True when the value is not null, not NaN and greater than zero; never null."""
    col = _col(c)
    return F.coalesce(col.isNotNull() & ~F.isnan(col) & (col > 0), F.lit(False))


def positive_filter(c) -> Column:
    """Filter form of :func:`is_positive`; ``col > 0`` reaches the Parquet scan."""
    col = _col(c)
    return (col > 0) & ~F.isnan(col)


def micro_units(c) -> Column:
    """The value in integer millionths, exact for up to six decimal places."""
    return F.round(_col(c) * F.lit(float(MICRO))).cast("bigint")


def exact_sum(c) -> Column:
    """Exact sum of a double column in integer millionths (an aggregate expression).

    Infinite if a value is; only values above zero may be.
    """
    finite = F.when(_col(c) < float("inf"), _col(c))
    return F.when(F.max(_col(c)) == float("inf"), F.lit(INFINITE)).otherwise(F.sum(micro_units(finite)))


def add_sums(total) -> Column:
    """Sum of a column of exact sums (an aggregate expression)."""
    total = _col(total)
    return F.when(F.max(total) == INFINITE, F.lit(INFINITE)).otherwise(F.sum(F.when(total != INFINITE, total)))


def amount(total: Column) -> Column:
    """An exact sum as a double in its own unit."""
    return F.when(total == INFINITE, F.lit(float("inf"))).otherwise(total / F.lit(float(MICRO)))


def rounded_ratio(total_micro: Column, n: Column, places: int = 2) -> Column:
    """``total / n`` rounded half away from zero to ``places`` decimals, as double.

    ``total_micro`` is an exact sum in millionths and ``n`` a count.  With
    ``u = 10^(6 - places)`` the rounded value in units of ``10^-places`` is
    ``(2 * |total| + n * u) div (2 * n * u)``, Spark's exact integral division.
    Infinite for an infinite sum and null when ``n`` is 0.
    """
    unit = 10 ** (6 - places)
    total = F.when(total_micro != INFINITE, total_micro)
    numerator = F.abs(total) * F.lit(2) + n * F.lit(unit)
    quotient = F.call_function("div", numerator, n * F.lit(2 * unit))
    rounded = F.signum(total) * quotient.cast("double") / F.lit(float(10**places))
    return F.when(total_micro == INFINITE, F.lit(float("inf"))).when(n > 0, rounded)


def rounded_mean(c, places: int = 2) -> Column:
    """Exact mean of the non-null values, rounded half away from zero."""
    col = _col(c)
    return rounded_ratio(exact_sum(col), F.count(col), places)


def nan_to_null(c) -> Column:
    """Null where the value is NaN, otherwise the value."""
    col = _col(c)
    return F.when(~F.isnan(col), col)
