"""Observations r(user, item): from order lines, from observation files, splits and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.functions import hashing, preferences
from pickwise.functions.parsing import INT32_MAX, INT32_MIN, in_range

def dedupe_purchase_lines(purchase_lines: DataFrame) -> DataFrame:
    """One row per ``line_id`` (re-sent loads repeat a line exactly), channel tidied.

    The channel is trimmed and lower-cased; null stays null. Nothing else is
    filtered. The dedupe is a hash aggregate on ``line_id`` with map-side
    combining, so hot customers or products do not skew it.
    """
    cols = [c for c in purchase_lines.columns if c != "line_id"]
    deduped = purchase_lines.groupBy("line_id").agg(*[F.first(c).alias(c) for c in cols])
    return deduped.select(
        "line_id", "order_id", "customer_id", "product_id", "quantity", "unit_price",
        F.lower(F.regexp_replace(F.col("channel"), r"\A\s+|\s+\z", "")).alias("channel"),
        "ordered_at", "loaded_at",
    )


def observations_from_purchases(purchase_lines: DataFrame, deduplicated: bool = False, value_type: str = "float") -> DataFrame:
    """r(user, item) = units picked: FLOAT sum of quantity over a pair's distinct lines.

    Lines with a null customer, product or quantity, or ids outside 32 bits,
    are ignored. Returns, zero lines and unknown products are kept.
    """
    lines = purchase_lines.select("line_id", "customer_id", "product_id", "quantity")
    if not deduplicated:
        # Copies share every column, so deduplicating on the full key keeps one per line_id.
        lines = lines.dropDuplicates(["line_id", "customer_id", "product_id", "quantity"])
    usable = (
        F.col("quantity").isNotNull()
        & in_range(F.col("customer_id"), INT32_MIN, INT32_MAX)
        & in_range(F.col("product_id"), INT32_MIN, INT32_MAX)
    )
    return (
        lines.where(usable)
        .groupBy(F.col("customer_id").cast("int").alias("user"), F.col("product_id").cast("int").alias("item"))
        .agg(F.sum("quantity").cast(value_type).alias("preference"))
    )


def observations_from_baskets(df: DataFrame, user: str, item: str, quantity: str | None = None) -> DataFrame:
    """r(user, item) from basket lines: the number of lines, or the sum of ``quantity``.

    Rows with a null id (or null quantity when summing) are ignored. A hash
    aggregate with map-side combining, so hot users or items do not skew it.
    """
    rows = df.where(F.col(user).isNotNull() & F.col(item).isNotNull())
    if quantity is None:
        value = F.count(F.lit(1)).cast("float")
    else:
        rows = rows.where(F.col(quantity).isNotNull())
        value = F.sum(F.col(quantity).cast("double")).cast("float")
    return rows.groupBy(F.col(user).cast("int").alias("user"), F.col(item).cast("int").alias("item")).agg(
        value.alias("preference")
    )


def to_observations(df: DataFrame) -> DataFrame:
    """The first three columns, by position, as ``user INT, item INT, preference FLOAT``."""
    first, second, third = df.columns[:3]
    return df.select(
        F.col(first).cast("int").alias("user"),
        F.col(second).cast("int").alias("item"),
        F.col(third).cast("float").alias("preference"),
    )


def sum_observations(observations: DataFrame) -> DataFrame:
    """Sum repeated (user, item) lines into one FLOAT preference per pair."""
    return observations.groupBy("user", "item").agg(F.sum("preference").cast("float").alias("preference"))


def with_confidence(observations: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Add the implicit model's binary preference and confidence weight."""
    r = F.col("preference")
    return observations.select(
        "user", "item", "preference",
        preferences.binary_preference(r).alias("binary"),
        preferences.confidence(r, alpha).alias("confidence"),
    )


def hash_split(observations: DataFrame, seed: int = 42, train_percent: int = 80) -> DataFrame:
    """Label each pair 'train' or 'test' from a hash of its ids (see ``functions.hashing``)."""
    return observations.withColumn(
        "subset", hashing.subset(F.col("user"), F.col("item"), seed, train_percent)
    )


def random_split(observations: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """Label pairs with Spark's seeded Bernoulli split, as ``randomSplit`` draws it.

    Each row draws one uniform number; the first ``weights[0]`` share is
    'train'. The draw depends on partitioning, so only the proportions are
    reproducible; use :func:`hash_split` for a split that is.
    """
    total = float(sum(weights))
    return observations.withColumn(
        "subset", F.when(F.rand(seed) < weights[0] / total, F.lit("train")).otherwise(F.lit("test"))
    )


def training_set(history: DataFrame, recent: DataFrame, combine: str = "replace") -> DataFrame:
    """Merge file history with current stored ratings into training input.

    ``history`` is summed per pair first. With ``replace`` a recent value
    replaces the history sum for its key; with ``sum`` the two are added, a
    missing side counting as 0. Recent keys whose value is null or NaN are
    left out. One outer join on (user, item); no other shuffle.
    """
    hist = sum_observations(history).withColumnRenamed("preference", "h")
    rec = recent.where(F.col("preference").isNotNull() & ~F.isnan("preference")).select(
        "user", "item", F.col("preference").alias("r")
    )
    joined = hist.join(rec, ["user", "item"], "full_outer")
    if combine == "replace":
        pref = F.when(F.col("r").isNotNull(), F.col("r")).otherwise(F.col("h"))
    elif combine == "sum":
        pref = F.coalesce(F.col("h").cast("double"), F.lit(0.0)) + F.coalesce(F.col("r").cast("double"), F.lit(0.0))
    else:
        raise ValueError(f"combine must be 'replace' or 'sum', not {combine!r}")
    return joined.select("user", "item", pref.cast("float").alias("preference"))
