"""Watches how highly a model ranks the products that customers rate, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.operators.item_ranks import items_before
from pickwise.sources.keyed import latest_version, write_version
from pickwise.streaming.deliveries import FirstDeliveries

SUMS = ("ratings", "scored", "weighted", "weight", "hits")
_SUMS_SCHEMA = "hour timestamp, ratings bigint, scored bigint, weighted double, weight double, hits bigint"


def _report(sums: DataFrame) -> DataFrame:
    return sums.select(
        "hour", "ratings", "scored", F.try_divide("weighted", "weight").alias("mean_percentile"), F.col("hits").alias("hits_at_10")
    )


class RankingQuality:
    """Reports each UTC hour of arrival once a rating of a later hour has arrived.

    A rated product's percentile is the share of all products that the model ranks before it for
    that customer: 0 is best, and 0.5 is what a random order gives. Percentiles are weighted by the
    rating. Only the sums of hours that go on are carried from one micro-batch to the next.
    """

    def __init__(self, spark: SparkSession, root: str, user_factors: DataFrame, item_factors: DataFrame, top: int = 10):
        self.spark, self.root, self.top = spark, root, top
        self.users, self.items = user_factors.persist(), item_factors.persist()
        self.n_items = self.items.count()
        self.deliveries = FirstDeliveries(spark, f"{root}/deliveries")

    def close(self) -> None:
        """Release the factors."""
        self.users.unpersist()
        self.items.unpersist()

    def handle(self, batch: DataFrame, epoch: int) -> None:
        rows = self.deliveries.take(batch, epoch).persist()
        try:
            before = items_before(rows.where("preference > 0"), self.users, self.items)
            placed = rows.join(before, (rows["user"] == before["user"]) & (rows["item"] == before["item"]) & (rows["preference"] > 0), "left")
            r = F.when(F.col("before").isNotNull(), F.col("preference").cast("double"))
            sums = placed.groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("arrived_at") / 3600) * 3600).alias("hour")).agg(
                F.count(F.lit(1)).alias("ratings"),
                F.count("before").alias("scored"),
                F.sum(r * F.col("before") / self.n_items).alias("weighted"),
                F.sum(r).alias("weight"),
                F.count_if(F.col("before") < self.top).alias("hits"),
            )
            if epoch:
                sums = sums.unionByName(self.spark.read.schema(_SUMS_SCHEMA).parquet(f"{self.root}/open/v={epoch - 1}"))
            sums = sums.groupBy("hour").agg(*(F.sum(name).alias(name) for name in SUMS)).persist()
            latest = sums.agg(F.max(F.unix_seconds("hour"))).first()[0]
            over = F.unix_seconds("hour") < F.lit(latest).cast("bigint")
            write_version(_report(sums.where(over)), f"{self.root}/reported", epoch)
            write_version(sums.where(~over), f"{self.root}/open", epoch)
            sums.unpersist()
            self.deliveries.store(rows, epoch)
        finally:
            rows.unpersist()

    def reported(self) -> DataFrame:
        """The hours that have passed."""
        return self.spark.read.parquet(f"{self.root}/reported").drop("v")

    def results(self) -> DataFrame:
        """:meth:`reported` and, for a stream that has ended, its last hour."""
        last = latest_version(self.spark, f"{self.root}/open")
        return self.reported().unionByName(_report(self.spark.read.schema(_SUMS_SCHEMA).parquet(f"{self.root}/open/v={last}")))
