"""Keyed rating logs: newest row per key, merges and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key, order, values=None, keep: str = "newest") -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple (smallest with ``keep='first'``).

    ``max_by`` over a struct of the ordering columns is a declarative aggregate,
    so Spark combines map-side before the shuffle and a hot key costs one
    partial row per task rather than all of its rows in one place.
    """
    key = list(key)
    order = list(order)
    values = list(values) if values is not None else [c for c in df.columns if c not in key]
    pick = F.max_by if keep == "newest" else F.min_by
    winner = pick(F.struct(*values), F.struct(*order)).alias("_w")
    return df.groupBy(*key).agg(winner).select(*key, *[F.col(f"_w.{c}").alias(c) for c in values])


def current_ratings(log: DataFrame, streamed: DataFrame) -> DataFrame:
    """Current preference per (user, item) from the stored log and streamed records.

    Streamed records are newer than every log row. Within the log, newer is
    larger (run_id, batch_id, seq); within the stream, larger (batch_id, seq,
    preference). Null and NaN preferences are kept as the current value.
    """
    log_rows = log.select(
        "user", "item", "preference",
        F.lit(0).alias("tier"),
        F.col("run_id").cast("bigint").alias("o1"),
        F.col("batch_id").cast("bigint").alias("o2"),
        F.col("seq").cast("bigint").alias("o3"),
        F.lit(None).cast("float").alias("o4"),
    )
    stream_rows = streamed.select(
        "user", "item", "preference",
        F.lit(1).alias("tier"),
        F.col("batch_id").cast("bigint").alias("o1"),
        F.col("seq").cast("bigint").alias("o2"),
        F.lit(0).cast("bigint").alias("o3"),
        F.col("preference").cast("float").alias("o4"),
    )
    both = log_rows.unionByName(stream_rows)
    return latest_by_key(both, ["user", "item"], ["tier", "o1", "o2", "o3", "o4"], ["preference"])


def compact_log(log: DataFrame) -> DataFrame:
    """Keep only the newest row per (user, item), ordered by (run_id, batch_id, seq)."""
    return latest_by_key(
        log, ["user", "item"], ["run_id", "batch_id", "seq"], ["preference", "seq", "run_id", "batch_id"]
    )


def latest_stream_rating(records: DataFrame) -> DataFrame:
    """Winner per (user, item) among stream records: larger batch_id, then seq, then preference."""
    return latest_by_key(
        records.select("user", "item", "preference", "batch_id", "seq"),
        ["user", "item"], ["batch_id", "seq", "preference"], ["preference", "batch_id", "seq"],
    )
