"""Per-user running totals of streamed ratings.

Spark's state store keeps one small entry per source offset (its first
delivery), so a user with a third of all ratings is spread over all tasks like
any other. Totals are sums over those entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTED_SCHEMA = "seq bigint, batch_id bigint, user int, item int, arrived_at timestamp, epoch bigint"


def first_deliveries(ratings: DataFrame) -> DataFrame:
    """Each ``seq`` at its earliest delivery (smallest batch_id), kept in streaming state (update mode).

    Deliveries may come in any order: an earlier one that arrives later replaces the entry.
    """
    first = F.min(F.struct("batch_id", "user", "item", "arrived_at")).alias("first")
    return ratings.groupBy("seq").agg(first).select("seq", "first.*")


def user_totals(counted: DataFrame) -> DataFrame:
    """Per user: ratings, distinct items, and the first and last arrival of the counted deliveries."""
    return counted.groupBy("user").agg(
        F.count("seq").alias("ratings"),
        F.countDistinct("item").alias("items"),
        F.min("arrived_at").alias("first_arrived"),
        F.max("arrived_at").alias("last_arrived"),
    )
