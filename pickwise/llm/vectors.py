"""Embedding tables as whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 2.0**20  # entries from here on count as not finite, so that sums and products fit 64 bits


def whole_vectors(embeddings: DataFrame, scale: int, *others: str) -> DataFrame:
    """``vec_id``, ``x`` (each entry times ``scale``, rounded down, as BIGINT) and the columns named.

    Rows without an id or a vector, and those with an entry that is null or not finite, are left
    out. So are vectors of another length than most rows have.
    """
    entry = F.col("embedding")
    sound = F.forall(entry, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    rows = embeddings.where(F.col("vec_id").isNotNull() & entry.isNotNull() & (F.size(entry) > 0) & sound)
    lengths = rows.groupBy(F.size(entry).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    if usual is not None:
        rows = rows.where(F.size(entry) == usual["length"])
    numbers = F.transform(entry, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("x"), *others)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of arrays of one length as a matrix with a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
