"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side that is broadcast to every task.
DEFAULT_BROADCAST_BYTES = 256 << 20
ROW_BYTES = 32  # a row without its arrays


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when the rows of ``df``, with the elements of its arrays, take at most ``max_bytes``.

    One aggregate that reads nothing but counts and array lengths.
    """
    elements = sum((F.coalesce(F.size(c), F.lit(0)) for c, kind in df.dtypes if kind.startswith("array")), F.lit(0))
    size = df.agg(F.sum(F.lit(ROW_BYTES) + 8 * F.greatest(elements, F.lit(0)))).first()[0]
    return (size or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is proven to be at most ``max_bytes``.

    Beyond the bound the plain DataFrame is returned, so the planner falls back
    to a shuffle join (and AQE may still convert it at run time).
    """
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df
