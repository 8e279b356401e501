"""Tables in buckets of customers: no shuffle on the customers' side, and lookups read one bucket."""

import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from pickwise.operators import scoring
from pickwise.sources.bucketed import open_bucketed, save_bucketed


@pytest.fixture()
def shuffled_joins(spark):
    """Joins of large tables: none is small enough to be broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    yield
    spark.conf.set(name, before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def factors(spark, n):
    return spark.range(n).select(F.col("id").cast("int").alias("id"), F.array(F.col("id").cast("float"), F.lit(1.0).cast("float")).alias("features"))


def test_scoring_does_not_shuffle_customers(spark, scratch, shuffled_joins):
    run = uuid.uuid4().hex
    users, items = factors(spark, 500), factors(spark, 20)
    pairs = users.select(F.col("id").alias("user"), (F.col("id") % 20).alias("item"), F.lit(1.0).alias("preference"))
    stored = save_bucketed(users, f"users_{run}", f"{scratch}/users", "id", 8)
    batch = scoring.score_pairs(pairs, stored, items, broadcast_items=True)
    assert len(re.findall("Exchange hashpartitioning", plan(batch))) == 1  # the batch itself
    assert sorted(batch.collect()) == sorted(scoring.score_pairs(pairs, users, items, broadcast_items=True).collect())
    history = save_bucketed(pairs, f"pairs_{run}", f"{scratch}/pairs", "user", 8)
    assert "Exchange hashpartitioning" not in plan(scoring.score_pairs(history, stored, items, broadcast_items=True))


def test_lookup_reads_one_bucket_in_any_session(spark, scratch):
    run = uuid.uuid4().hex
    save_bucketed(factors(spark, 500), f"users_{run}", f"{scratch}/users", "id", 8)
    again = open_bucketed(spark, f"again_{run}", f"{scratch}/users", "id", 8)
    assert again.count() == 500
    one = again.where("id = 77")
    (own,) = (os.path.basename(r[0]) for r in one.select(F.input_file_name()).collect())
    for name in os.listdir(f"{scratch}/users"):
        if name.endswith(".parquet") and name != own:
            with open(f"{scratch}/users/{name}", "r+b") as file:
                file.write(b"made unreadable for this test" * 9)
    assert [tuple(r["features"]) for r in one.collect()] == [(77.0, 1.0)]
    with pytest.raises(Exception):
        again.agg(F.sum("id")).collect()


def test_stored_tables_are_not_overwritten(spark, scratch):
    run = uuid.uuid4().hex
    save_bucketed(factors(spark, 5), f"users_{run}", f"{scratch}/users", "id", 2)
    with pytest.raises(Exception, match="already exists"):
        save_bucketed(factors(spark, 6), f"users_{run}", f"{scratch}/other", "id", 2)
    assert spark.table(f"users_{run}").count() == 5
