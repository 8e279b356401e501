"""Keeps each customer's product list current between retrainings.

A micro-batch only touches the customers it rated. Their vectors are solved anew
from all they have bought and rated, with the item factors as they are, and their
whole lists are replaced. So no customer's list depends on what others rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.operators import factor_models, topk
from pickwise.sources.keyed import KeyedStore
from pickwise.streaming import jobs

TABLE = "live_lists"
SCHEMA = "user bigint, list array<struct<rank:int,item:bigint,prediction:double>>, run_id int, epoch bigint"


class LiveLists:
    """The ``k`` best products per customer, in ``store``'s table ``live_lists``.

    ``purchases`` (user, item, preference) are the past; a streamed rating of a pair takes the place
    of its purchases. Customers without a positive preference for a known item keep their stored
    vector. Products bought or rated are never listed.
    """

    def __init__(self, store: KeyedStore, user_factors: DataFrame, item_factors: DataFrame, purchases: DataFrame, k: int = 10):
        self.store, self.items, self.k = store, item_factors.persist(), k
        self.users = user_factors.select(F.col("id").cast("bigint").alias("id"), "features").persist()
        self.purchases = purchases.select("user", "item", F.col("preference").cast("double").alias("r")).persist()
        jobs.ensure_rating_tables(store, replace_catalog=True)
        store.ensure_table(TABLE, SCHEMA, ["user"], ["run_id", "epoch"], replace_catalog=True)

    def close(self) -> None:
        """Release what is kept in memory."""
        for table in (self.items, self.users, self.purchases):
            table.unpersist()

    def publish(self) -> None:
        """Store a list for every customer with a stored vector, unless there are lists already."""
        if self.store.is_empty(TABLE):
            self._replace(self.users.select(F.col("id").alias("user")), self.users, self.purchases, run=0, epoch=0)

    def _replace(self, users: DataFrame, vectors: DataFrame, known: DataFrame, run: int, epoch: int) -> None:
        best = topk.top_k(vectors, self.items, k=self.k, exclude=known.select("user", "item"), metric="dot_double")
        entry = F.struct("rank", "item", F.col("score").alias("prediction"))
        lists = best.groupBy("user").agg(F.sort_array(F.collect_list(entry)).alias("list"))  # k entries at most
        # A customer who has nothing left to be offered gets an empty list, so that the old one goes.
        rows = users.select(F.col("user").cast("bigint").alias("user")).join(lists, "user", "left")
        self.store.upsert(rows.withColumns({"run_id": F.lit(run), "epoch": F.lit(epoch).cast("bigint")}), TABLE, epoch, run)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        """Store a micro-batch's ratings and renew the lists of the customers they are from."""
        run = jobs.run_number(self.store, None)
        self.store.upsert(jobs.ratings_of(batch, epoch).withColumn("run_id", F.lit(run)), "user_ratings", epoch, run)
        mine = (F.col("part_run") == run) & (F.col("part_epoch") == epoch)
        rated = self.store.log("user_ratings").where(mine).select("user").distinct().persist()
        try:
            if rated.isEmpty():
                return
            current = self.store.current("user_ratings").join(rated, "user", "left_semi")
            now = current.select("user", "item", F.col("preference").cast("double").alias("now"))
            both = self.purchases.join(rated, "user", "left_semi").join(now, ["user", "item"], "full_outer")
            known = both.select("user", "item", F.coalesce("now", "r").alias("r")).persist()
            solved = factor_models.fold_in(known, self.items, value_type="double").persist()
            stored = self.users.join(rated.select(F.col("user").cast("bigint").alias("id")), "id", "left_semi")
            stored = stored.join(solved.select(F.col("id").cast("bigint").alias("id")), "id", "left_anti")
            doubles = stored.select("id", F.col("features").cast("array<double>").alias("features"))
            self._replace(rated, solved.select(F.col("id").cast("bigint").alias("id"), "features").unionByName(doubles), known, run, epoch)
            known.unpersist()
            solved.unpersist()
        finally:
            rated.unpersist()

    def lists(self) -> DataFrame:
        """The lists as readers see them: user, rank, item, prediction."""
        return self.store.current(TABLE).select("user", F.inline("list")).select("user", "rank", "item", "prediction")
