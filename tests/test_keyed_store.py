"""Keyed tables: idempotent per-batch upserts, latest row per key, write-once saves."""

import pytest

from pickwise.sources.keyed import KeyedStore, replace_table
from pickwise.streaming import jobs

ROWS = [
    # batch_id, user, item, preference, seq
    (0, 10277, 221, 4.0, 1),
    (1, 10277, 221, 1.0, 2),
    (0, 5, 7, 2.0, 3),
    (1, 5, 8, 3.0, 4),
    (1, 5, 8, 6.0, 4),
]


def batch(spark, batch_id):
    rows = [(u, i, p, 0, b, s) for b, u, i, p, s in ROWS if b == batch_id]
    return spark.createDataFrame(rows, jobs.RATINGS_SCHEMA)


def test_upsert_keeps_latest_and_replays_change_nothing(spark, scratch):
    store = KeyedStore(spark, scratch, database="store_test")
    store.ensure_table("user_ratings", jobs.RATINGS_SCHEMA, ["user", "item"], jobs.ORDER, replace_catalog=True)
    store.upsert(batch(spark, 0), "user_ratings", epoch=0)
    store.upsert(batch(spark, 1), "user_ratings", epoch=1)
    want = {(10277, 221): 1.0, (5, 7): 2.0, (5, 8): 6.0}
    got = {(r["user"], r["item"]): r["preference"] for r in store.current("user_ratings").collect()}
    assert got == want
    store.upsert(batch(spark, 1), "user_ratings", epoch=1)
    got = {(r["user"], r["item"]): r["preference"] for r in spark.table("store_test.user_ratings").collect()}
    assert got == want


def test_write_once_refuses_non_empty_table(spark, scratch):
    store = KeyedStore(spark, scratch, database="store_once")
    schema = "user int, item int, preference float, prediction float"
    store.ensure_table("predictions", schema, ["user", "item"], ["prediction"], replace_catalog=True)
    df = spark.createDataFrame([(1, 2, 3.0, 0.5)], schema)
    store.write_once(df, "predictions")
    with pytest.raises(RuntimeError):
        store.write_once(df, "predictions")


def test_replace_table_switches_in_one_step(spark, scratch):
    a = spark.createDataFrame([(1, 1)], "user int, rank int")
    b = spark.createDataFrame([(2, 1), (2, 2)], "user int, rank int")
    replace_table(spark, a, scratch, "lists", database="replace_test")
    replace_table(spark, b, scratch, "lists", database="replace_test")
    assert sorted(tuple(r) for r in spark.table("replace_test.lists").collect()) == [(2, 1), (2, 2)]
