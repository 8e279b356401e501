"""Scoring (user, item) pairs with a factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.functions import vectors
from pickwise.operators.joins import bounded_broadcast


def score_pairs(
    pairs: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    cold_start: str = "nan",
    broadcast_items: bool | None = None,
) -> DataFrame:
    """Add ``prediction`` = x(user) · y(item) as FLOAT to every pair.

    ``cold_start='nan'`` keeps pairs that cannot be scored (unknown id, vectors
    of different length or holding a null) with NaN; ``'drop'`` removes them.
    The row's own preference has no effect. Item factors (the catalog) are
    broadcast only below a checked row count; user factors are joined by
    shuffle and AQE converts or splits skewed partitions at run time.
    ``broadcast_items`` skips the row count when the caller already knows
    whether the catalog is small (a stream decides once, not every batch).
    """
    if cold_start not in ("nan", "drop"):
        raise ValueError("cold_start must be 'nan' or 'drop'")
    how = "inner" if cold_start == "drop" else "left"
    uf = user_factors.select(F.col("id").alias("_uid"), F.col("features").alias("_uf"))
    itf = item_factors.select(F.col("id").alias("_iid"), F.col("features").alias("_if"))
    if broadcast_items is None:
        itf = bounded_broadcast(itf)
    elif broadcast_items:
        itf = F.broadcast(itf)
    joined = pairs.join(uf, pairs["user"] == F.col("_uid"), how).join(itf, F.col("item") == F.col("_iid"), how)
    if cold_start == "drop":
        joined = joined.where(vectors.dot(F.col("_uf"), F.col("_if")).isNotNull())
    return joined.withColumn("prediction", vectors.score(F.col("_uf"), F.col("_if"))).drop(
        "_uid", "_uf", "_iid", "_if"
    )


def unknown_sides(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Flag, per pair, whether the user or the item lacks factors."""
    uf = user_factors.select(F.col("id").alias("_uid"), F.lit(True).alias("_hu"))
    itf = item_factors.select(F.col("id").alias("_iid"), F.lit(True).alias("_hi"))
    joined = pairs.join(uf, pairs["user"] == F.col("_uid"), "left").join(
        bounded_broadcast(itf), F.col("item") == F.col("_iid"), "left"
    )
    return joined.select(
        *pairs.columns,
        F.col("_hu").isNull().alias("missing_user"),
        F.col("_hi").isNull().alias("missing_item"),
    )


def for_user(df: DataFrame, user: int) -> DataFrame:
    """One user's rows; Catalyst pushes the filter below joins towards the scans."""
    return df.where(F.col("user") == F.lit(user))


def ranked_for_user(scored: DataFrame, user: int, limit: int = 20) -> DataFrame:
    """One user's non-NaN scores, best first (ties by smaller item), with rank 1..n.

    The user filter sits below the scoring joins, so it reaches the scans.
    """
    from pyspark.sql import Window

    rows = for_user(scored, user).where(~F.isnan("prediction"))
    w = Window.partitionBy("user").orderBy(F.col("prediction").desc(), F.col("item").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select("rank", "user", "item", "preference", "prediction")


def rmse(scored: DataFrame, label: str = "preference", prediction: str = "prediction") -> DataFrame:
    """Root-mean-square error over rows with a usable prediction; null when none."""
    rows = scored.where(F.col(prediction).isNotNull() & ~F.isnan(prediction))
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    return rows.agg(F.count(F.lit(1)).alias("pairs"), F.sqrt(F.avg(err * err)).alias("rmse"))
