"""Logit expressions, unrolled over the few outputs so they stay inside whole-stage codegen.

Higher-order array functions (``transform``, ``aggregate``) are interpreted; with
four or five logits an unrolled expression is both simpler to plan and faster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _at(col: Column, i: int) -> Column:
    """0-based element, null when out of range (never raises under ANSI mode)."""
    return F.try_element_at(col, F.lit(i + 1))


def all_finite(col: Column | str, n: int | Column) -> Column:
    """True when the array is non-null, has exactly ``n`` entries and none is null or NaN."""
    c = _c(col)
    size_ok = F.size(c) == (n if isinstance(n, Column) else F.lit(n))
    return c.isNotNull() & size_ok & F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x))


def ordinal_count(col: Column | str, n: int, cutoff: float = 0.5) -> Column:
    """Number of thresholds whose sigmoid exceeds ``cutoff``; every threshold counts.

    ``sigmoid(z) > c`` is ``z > ln(c / (1 - c))``, so the default cutoff is ``z > 0``.
    """
    if not 0.0 < cutoff < 1.0:
        raise ValueError("cutoff must lie strictly between 0 and 1")
    c = _c(col)
    bound = F.lit(math.log(cutoff / (1.0 - cutoff)))
    return sum((F.coalesce(_at(c, i) > bound, F.lit(False))).cast("int") for i in range(n))


def non_monotone(col: Column | str, n: int, cutoff: float = 0.5) -> Column:
    """True when some threshold passes while an earlier one fails."""
    c = _c(col)
    bound = F.lit(math.log(cutoff / (1.0 - cutoff)))
    terms = [(_at(c, i) <= bound) & (_at(c, j) > bound) for i in range(n) for j in range(i + 1, n)]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def argmax_first(col: Column | str) -> Column:
    """0-based position of the largest entry, the first one on ties."""
    c = _c(col)
    return (F.array_position(c, F.array_max(c)) - F.lit(1)).cast("int")


def _shifted_exp_sum(c: Column, n: int) -> Column:
    m = F.array_max(c)
    return sum(F.exp(_at(c, i) - m) for i in range(n))


def softmax_probs(col: Column | str, n: int) -> Column:
    """Softmax probabilities, shifted by the maximum so logits of +-1000 do not overflow."""
    c = _c(col)
    m = F.array_max(c)
    denom = _shifted_exp_sum(c, n)
    return F.array(*[F.exp(_at(c, i) - m) / denom for i in range(n)])


def softmax_confidence(col: Column | str, n: int) -> Column:
    """Largest softmax probability, ``1 / sum(exp(z - max z))``."""
    c = _c(col)
    return F.lit(1.0) / _shifted_exp_sum(c, n)


def logsumexp(col: Column | str, n: int) -> Column:
    """``ln(sum(exp(z)))`` computed without overflow."""
    c = _c(col)
    return F.array_max(c) + F.log(_shifted_exp_sum(c, n))


def softplus(x: Column) -> Column:
    """``ln(1 + e^x)`` in a form that stays finite for large ``|x|``."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))
