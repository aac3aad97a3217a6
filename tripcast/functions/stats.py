"""Student's t for a whole number of degrees of freedom; Spark SQL has none.

With ``x = df / (df + t * t)``, the chance of a value nearer to zero than ``t``
is a sum of ``df // 2`` terms in powers of ``x``, plus an angle if ``df`` is odd.
Carried on without end, that sum is 1, so the terms left over are the chance
of a value farther away. They are added up directly where it is small, since
a difference from 1 would lose its digits.
"""

from __future__ import annotations

import math


def t_two_sided_p(t: float, df: int) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if math.isnan(t) or math.isinf(t):
        return math.nan if math.isnan(t) else 0.0
    odd = df % 2
    x, sine = df / (df + t * t), abs(t) / math.sqrt(df + t * t)
    term = sine * (2 / math.pi * math.sqrt(x) if odd else 1.0)
    nearer = 2 / math.pi * math.atan(abs(t) / math.sqrt(df)) if odd else 0.0
    k = 1
    while k <= df // 2:
        nearer += term
        term *= x * (2 * k - 1 + odd) / (2 * k + odd)
        k += 1
    if nearer < 0.999:
        return 1.0 - nearer
    farther = 0.0
    while term > farther * 1e-17:
        farther += term
        term *= x * (2 * k - 1 + odd) / (2 * k + odd)
        k += 1
    return farther


def t_quantile(q: float, df: int) -> float:
    """Quantile of Student's t for ``0.5 < q < 1``, by halving the range that holds it."""
    low, high = 0.0, 1.0
    while t_two_sided_p(high, df) > 2 * (1 - q):
        low, high = high, 2 * high
    while low < (middle := (low + high) / 2) < high:
        if t_two_sided_p(middle, df) > 2 * (1 - q):
            low = middle
        else:
            high = middle
    return high
