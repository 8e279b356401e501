"""Factor-vector expressions: dot products and validity checks.

Dot products are summed in DOUBLE and rounded once to FLOAT; with factors that
are multiples of 1/256 the double sum is exact, so the FLOAT score is the
correctly rounded exact value whatever the summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_null(vec: Column) -> Column:
    return F.exists(vec, lambda x: x.isNull())


def usable(vec: Column) -> Column:
    """A vector that is present and holds no null element."""
    return vec.isNotNull() & ~has_null(vec)


def dot(u: Column, v: Column) -> Column:
    """DOUBLE dot product; null when either side is missing, holds a null or the lengths differ."""
    products = F.zip_with(u, v, lambda a, b: a.cast("double") * b.cast("double"))
    total = F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.when(usable(u) & usable(v) & (F.size(u) == F.size(v)), total)


def score(u: Column, v: Column) -> Column:
    """FLOAT prediction: the dot product, or NaN when it cannot be formed."""
    return F.coalesce(dot(u, v).cast("float"), F.lit(float("nan")).cast("float"))
