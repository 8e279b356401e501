"""Stream jobs over several micro-batches: upserts, restarts, keyed state, word counts."""

import os
import time


from pickwise.functions import parsing
from pickwise.operators.ratings import latest_stream_rating
from pickwise.sources.keyed import KeyedStore
from pickwise.streaming import jobs, runner, state
from pickwise.streaming.restart import BatchWatch, run_until

SCHEMA = "seq bigint, batch_id bigint, sent_at timestamp, arrived_at timestamp, value string"

# Made-up stream lines for the test: valid, replayed, malformed, wide ids.
LINES = [
    (1, 0, "1:10:4.0"), (2, 0, "1:10:5"), (3, 0, "2:10:1"), (4, 0, "junk"),
    (5, 1, "1:10:2"), (6, 1, "3000000000:1:1"), (7, 1, "2:11:7"), (1, 1, "1:10:4.0"),
    (8, 2, "2:11:3"), (9, 2, ""), (3, 2, "2:10:1"), (10, 2, "4:12:1e1"),
]


def write_batches(spark, folder):
    """One Parquet file per source batch, written in batch order."""
    for b in sorted({b for _, b, _ in LINES}):
        rows = [(s, bb, None, None, v) for s, bb, v in LINES if bb == b]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/b{b}")
        time.sleep(0.05)


def source(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def expected(spark):
    df = spark.createDataFrame([(s, b, None, None, v) for s, b, v in LINES], SCHEMA)
    return {(r["user"], r["item"]): r["preference"] for r in latest_stream_rating(parsing.stream_ratings(df)).collect()}


def test_upserts_match_batch_result_across_a_restart(spark, scratch):
    folder = os.path.join(scratch, "in")
    write_batches(spark, folder)
    store = KeyedStore(spark, os.path.join(scratch, "store"), database="stream_restart")
    jobs.ensure_rating_tables(store, replace_catalog=True)
    checkpoint = os.path.join(scratch, "checkpoint")
    watch = BatchWatch(jobs.upsert_ratings_handler(store))
    run_until(source(spark, folder), watch, checkpoint, stop_when=watch.reached(1))
    run_until(source(spark, folder), jobs.upsert_ratings_handler(store), checkpoint)
    got = {(r["user"], r["item"]): r["preference"] for r in spark.table("stream_restart.user_ratings").collect()}
    assert got == expected(spark)


def test_scoring_stream_writes_both_tables(spark, scratch):
    folder = os.path.join(scratch, "in")
    write_batches(spark, folder)
    store = KeyedStore(spark, os.path.join(scratch, "store"), database="stream_scoring")
    jobs.ensure_rating_tables(store, replace_catalog=True)
    uf = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id int, features array<float>")
    itf = spark.createDataFrame([(10, [0.5, 0.5]), (11, [1.0, 1.0])], "id int, features array<float>")
    handler = jobs.scoring_handler(store, uf, itf, store_ratings=True)
    runner.run_to_end(source(spark, folder), handler, os.path.join(scratch, "checkpoint"))
    want = expected(spark)
    ratings = {(r["user"], r["item"]): r["preference"] for r in spark.table("stream_scoring.user_ratings").collect()}
    preds = {(r["user"], r["item"]): (r["preference"], r["prediction"]) for r in spark.table("stream_scoring.predictions").collect()}
    assert ratings == want
    assert {k: v[0] for k, v in preds.items()} == want
    assert preds[(1, 10)][1] == 0.5 and preds[(2, 11)][1] == 1.0
    assert preds[(4, 12)][1] != preds[(4, 12)][1]  # unknown user scores NaN


def test_running_counts_keep_state_across_batches(spark, scratch):
    folder = os.path.join(scratch, "in")
    rows = [(s, b, None, None, v) for s, b, v in LINES]
    arrivals = {}
    for b in sorted({b for _, b, _ in LINES}):
        batch = [(s, bb, None, F_ts(bb), v) for s, bb, _, _, v in rows if bb == b]
        for s, bb, _, at, v in batch:
            arrivals.setdefault(s, (bb, at))
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(f"{folder}/b{b}")
        time.sleep(0.05)
    counted = {}

    def handle(df, epoch):
        counted.update({r["seq"]: tuple(r) for r in df.collect()})

    q = state.first_deliveries(parsing.stream_ratings(source(spark, folder))).writeStream.outputMode("update").foreachBatch(handle).option(
        "checkpointLocation", os.path.join(scratch, "checkpoint")
    ).trigger(availableNow=True).start()
    q.awaitTermination()
    rows = spark.createDataFrame(list(counted.values()), "seq bigint, batch_id bigint, user int, item int, arrived_at timestamp")
    out = {r["user"]: (r["ratings"], r["items"]) for r in state.user_totals(rows).collect()}
    # user 1: seqs 1, 2, 5 (seq 1 replayed); user 2: seqs 3, 7, 8 on items 10, 11; user 4: seq 10
    assert out == {1: (3, 1), 2: (3, 2), 4: (1, 1)}


def F_ts(batch):
    import datetime

    return datetime.datetime(2026, 7, 1, 0, 0, batch, tzinfo=datetime.timezone.utc)


def test_word_counts_per_batch(spark, scratch):
    folder = os.path.join(scratch, "in")
    write_batches(spark, folder)
    out = os.path.join(scratch, "counts")
    runner.run_to_end(source(spark, folder), jobs.word_count_handler(out), os.path.join(scratch, "checkpoint"))
    got = {(r["batch_id"], r["word"]): r["count"] for r in spark.read.parquet(out).collect()}
    assert got[(0, "1:10:4.0")] == 1 and got[(1, "1:10:4.0")] == 1
    assert got[(2, "")] == 1
    assert sum(v for (b, _), v in got.items() if b == 0) == 4


def test_described_lines_are_logged_for_every_scored_record(spark, scratch):
    folder = os.path.join(scratch, "in")
    write_batches(spark, folder)
    store = KeyedStore(spark, os.path.join(scratch, "store"), database="stream_log_lines")
    jobs.ensure_rating_tables(store, replace_catalog=True)
    uf = spark.createDataFrame([(1, [1.0])], "id int, features array<float>")
    itf = spark.createDataFrame([(10, [1.0])], "id int, features array<float>")
    handler = jobs.scoring_handler(store, uf, itf, store_ratings=True, log_lines=True)
    runner.run_to_end(source(spark, folder), handler, os.path.join(scratch, "checkpoint"))
    logged = spark.read.parquet(os.path.join(scratch, "store", "stream_log_lines", "rating_log_lines"))
    records = parsing.stream_ratings(spark.createDataFrame([(s, b, None, None, v) for s, b, v in LINES], SCHEMA))
    assert logged.count() == records.count()
    assert "item: 10 user: 1 rating: 4.0" in {r["line"] for r in logged.collect()}
