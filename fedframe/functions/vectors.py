"""Vector arithmetic on ``array<double>`` columns.

Feature vectors have a small fixed width, so the expressions are unrolled
over the indexes: unrolled arithmetic stays inside whole-stage code
generation, while array lambdas do not.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = 8
INF = float("inf")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(x: Column) -> Column:
    """True when ``x`` is non-null, not NaN and not infinite."""
    return F.coalesce(F.abs(x) < F.lit(INF), F.lit(False))


def element(v, i: int) -> Column:
    """Element ``i`` of an array, null when out of range."""
    return F.get(col(v), i)


def vector_reason(v, width: int = WIDTH) -> Column:
    """First failing check of a feature vector, or null when it is clean."""
    v = col(v)
    all_finite = finite(element(v, 0))
    for i in range(1, width):
        all_finite = all_finite & finite(element(v, i))
    return (F.when(v.isNull(), F.lit("null_features"))
            .when(F.size(v) != width, F.lit("bad_width"))
            .when(~all_finite, F.lit("bad_value")))


def is_clean_vector(v, width: int = WIDTH) -> Column:
    """A vector of exactly ``width`` non-null finite values."""
    v = col(v)
    ok = v.isNotNull() & (F.size(v) == width)
    for i in range(width):
        ok = ok & finite(element(v, i))
    return F.coalesce(ok, F.lit(False))


def all_finite_array(v) -> Column:
    """Every element of an array of any length is non-null and finite."""
    return F.forall(col(v), lambda x: finite(x))


def dot(a, b, width: int = WIDTH) -> Column:
    """a·b over the first ``width`` elements."""
    a, b = col(a), col(b)
    s = a[0] * b[0]
    for i in range(1, width):
        s = s + a[i] * b[i]
    return s


def sqdist(a, b, width: int = WIDTH) -> Column:
    """Squared Euclidean distance over the first ``width`` elements."""
    a, b = col(a), col(b)
    s = (a[0] - b[0]) * (a[0] - b[0])
    for i in range(1, width):
        s = s + (a[i] - b[i]) * (a[i] - b[i])
    return s


def sqdist_any(a, b) -> Column:
    """Squared distance of two arrays of any equal length (array lambda)."""
    return F.aggregate(F.zip_with(col(a), col(b), lambda x, y: (x - y) * (x - y)),
                       F.lit(0.0), lambda s, v: s + v)


def sigmoid(z) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(z)))


def rbf(sq: Column, gamma: float = 0.1) -> Column:
    return F.exp(F.lit(-gamma) * sq)


def sign_ge0(s) -> Column:
    """+1 when s >= 0, else −1 (a zero gives +1, unlike ``signum``)."""
    return F.when(col(s) >= 0, F.lit(1.0)).otherwise(F.lit(-1.0))


def vector_of(prefix: str, width: int = WIDTH) -> Column:
    """Pack columns ``prefix0 … prefix{width-1}`` into an array."""
    return F.array(*[F.col(f"{prefix}{i}") for i in range(width)])


TWO_PI = 2.0 * math.pi
