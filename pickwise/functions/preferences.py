"""The implicit model's view of an observation r(u, i)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_preference(r: Column) -> Column:
    """p(u, i) = 1 when r > 0, else 0."""
    return F.when(r > 0, F.lit(1)).otherwise(F.lit(0))


def confidence(r: Column, alpha: float = 1.0) -> Column:
    """c(u, i) = 1 + alpha * r, as DOUBLE."""
    return F.lit(1.0) + F.lit(float(alpha)) * r.cast("double")
