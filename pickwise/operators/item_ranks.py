"""How many products a model ranks before given ones, without ranking any list."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.functions import vectors
from pickwise.operators.topk import block_counts

# Pairs and items whose scores are held at once: few enough for a processor's cache.
PAIRS_AT_ONCE = 256
ITEMS_AT_ONCE = 2048


def _counts(marks: np.ndarray) -> np.ndarray:
    """Marks per row. Numpy counts whole contiguous rows much faster than along an axis."""
    return np.fromiter(map(np.count_nonzero, marks), np.int64, len(marks))


def _count_before(x: np.ndarray, own: np.ndarray, score: np.ndarray, ids: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many items (``ids``, ``y``) come before each asked one: item ``own`` with ``score`` for vector ``x``.

    A dot product is at most the product of both lengths. So the items too short to reach the size
    of a score are all after it, or all before it if it is negative, and aren't multiplied.
    """
    lengths = np.sqrt((y * y).sum(axis=1))
    order = np.argsort(-lengths)
    ids, y, lengths = ids[order], y[order], lengths[order]
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.nan_to_num(np.abs(score) / np.sqrt((x * x).sum(axis=1)) * (1 - 1e-6), nan=0.0)
    reaching = np.searchsorted(-lengths, -needed, side="right")
    before = np.where(score < 0, len(ids) - reaching, 0)
    asked = np.argsort(reaching)
    begin = 0
    while begin < len(asked):
        rows = asked[begin : begin + PAIRS_AT_ONCE]
        begin += len(rows)
        mine, most = score[rows, None], reaching[rows[-1]]
        for i in range(0, most, ITEMS_AT_ONCE):
            part = slice(i, min(i + ITEMS_AT_ONCE, most))
            found = x[rows] @ y[part].T
            higher = _counts(found > mine)
            before[rows] += higher
            tied = np.flatnonzero(_counts(found >= mine) > higher)
            a, b = np.nonzero(found[tied] == mine[tied])
            np.add.at(before, rows[tied[a]], ids[part][b] < own[rows[tied[a]]])
        # Those that only others of these rows needed were counted for negative scores already.
        before[rows] -= np.where(score[rows] < 0, most - reaching[rows], 0)
    return before


def items_before(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``user, item, before`` of each different pair whose two ids the model knows.

    ``before`` counts the items with a higher dot product for the user, or an equal one and a
    smaller id. Pairs and items meet in blocks, and a block returns one number per pair.
    """
    users = user_factors.where(vectors.usable(F.col("features"))).select(F.col("id").cast("bigint").alias("user"), F.col("features").alias("x"))
    items = item_factors.where(vectors.usable(F.col("features"))).select(F.col("id").cast("bigint").alias("item"), F.col("features").alias("y"))
    wanted = pairs.select(F.col("user").cast("bigint").alias("user"), F.col("item").cast("bigint").alias("item")).distinct()
    known = wanted.join(users, "user").join(items, "item").where(F.size("x") == F.size("y"))
    known = known.withColumn("score", vectors.dot(F.col("x"), F.col("y"))).select("user", "item", "x", "score").persist()
    try:
        parallelism = max(1, pairs.sparkSession.sparkContext.defaultParallelism)
        ublocks, iblocks = block_counts(known.count(), items.count(), parallelism)
    finally:
        known.unpersist()
    left = known.withColumn("ublock", F.pmod(F.xxhash64("user", "item"), F.lit(ublocks)).cast("int"))
    left = left.withColumn("iblock", F.explode(F.sequence(F.lit(0), F.lit(max(0, iblocks - 1)))))
    right = items.withColumn("iblock", F.pmod(F.xxhash64("item"), F.lit(max(1, iblocks))).cast("int"))
    right = right.withColumn("ublock", F.explode(F.sequence(F.lit(0), F.lit(ublocks - 1))))

    def count(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        before = np.zeros(len(asked), np.int64)
        if len(asked) and len(block):
            x, ids = np.stack(asked["x"]).astype(float), block["item"].to_numpy()
            same = block["y"].map(len).to_numpy() == x.shape[1]
            ids, y = ids[same], np.array(block["y"][same].tolist(), float).reshape(-1, x.shape[1])
            before = _count_before(x, asked["item"].to_numpy(), asked["score"].to_numpy(), ids, y)
        return pd.DataFrame({"user": asked["user"], "item": asked["item"], "before": before})

    keys = ["ublock", "iblock", "size"]
    left, right = left.withColumn("size", F.size("x")), right.withColumn("size", F.size("y"))
    counts = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(count, "user bigint, item bigint, before bigint")
    return counts.groupBy("user", "item").agg(F.sum("before").alias("before"))
