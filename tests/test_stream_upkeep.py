"""Compacting a served table's log, accounting for topic messages, and logging when scores were stored."""

import pytest

from pickwise.plans import streams
from pickwise.sources.keyed import KeyedStore
from pickwise.streaming import jobs

LINES = "seq bigint, batch_id bigint, value string"


def _store(spark, root):
    store = KeyedStore(spark, root)
    jobs.ensure_rating_tables(store, replace_catalog=True)
    return store


def test_compaction_changes_nothing_for_readers(spark, scratch):
    store = _store(spark, scratch)
    handle = jobs.compacting_ratings_handler(store, every=2)
    # Made-up lines: products 1 and 2, rated in every batch.
    batches = [spark.createDataFrame([(2 * b + i, b, f"7:{i + 1}:{b + i}.0") for b in part for i in (0, 1)], LINES) for part in ((1, 2, 3), (4, 5))]
    for epoch, batch in enumerate(batches):
        handle(batch, epoch)
        handle(batch, epoch)  # handed over again after a stop
    want = {(7, 1, 5.0), (7, 2, 6.0)}
    assert {r[:3] for r in store.current("user_ratings").select("user", "item", "preference").collect()} == want
    assert {r[:3] for r in spark.table("recommendations.user_ratings").select("user", "item", "preference").collect()} == want
    done = [tuple(r) for r in store.compactions("user_ratings").orderBy("generation").select("through_batch", "kept").collect()]
    assert done == [(2, 2), (4, 2)]


def test_interrupted_compaction_loses_no_rating(spark, scratch, monkeypatch):
    store = _store(spark, scratch)
    store.upsert(spark.createDataFrame([(1, 1, 3.0, 0, 1, 1), (1, 2, 4.0, 0, 1, 2)], jobs.RATINGS_SCHEMA), "user_ratings", 0)
    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", lambda *_: 1 / 0)  # stops after the rows, before the report
        with pytest.raises(ZeroDivisionError):
            store.compact("user_ratings")
    assert store.compactions("user_ratings") is None and store.current("user_ratings").count() == 2
    store.compact("user_ratings")
    assert _store(spark, scratch).current("user_ratings").count() == 2
    assert spark.table("recommendations.user_ratings").count() == 2


def test_messages_land_once_across_restarts(spark, scratch):
    schema = "topic string, partition int, offset bigint, value binary"
    first = [("ratings", 0, 5, b"1:2:3.0"), ("ratings", 1, 5, b"no rating")]  # made-up messages
    second = [("ratings", 0, 5, b"1:2:3.0"), ("ratings", 0, 6, b"1:3:1.0")]
    got = None
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/messages")
        messages = spark.readStream.schema(schema).parquet(f"{scratch}/messages")
        got = streams.take_messages(spark, messages, f"{scratch}/job")
    assert sorted(map(tuple, got.collect())) == [("ratings", 0, 5, 7, 2, 1, 2), ("ratings", 1, 5, 6, 1, 0, 0)]


def test_scoring_logs_its_own_writes(spark, scratch):
    store = _store(spark, scratch)
    factors = spark.createDataFrame([(1, [1.0, 2.0])], "id bigint, features array<float>")
    batch = spark.createDataFrame([(1, 4, "1:1:3.0"), (2, 4, "no rating")], LINES)  # made up
    jobs.scoring_handler(store, factors, factors)(batch, 0)
    log = spark.read.parquet(f"{scratch}/recommendations/scoring_log")
    assert log.where("stored_at >= started_at").select("log_id").distinct().count() == 2
    ratings = jobs.ratings_of(batch, 0).selectExpr("seq", "batch_id", "current_timestamp() as arrived_at")
    row = streams.scoring_latency(ratings, log, target=600).first()
    assert (row["ratings"], row["unstored"], row["on_target"]) == (1, 0, True)
