"""Jobs on tables of many part files, on a lasting folder, and after an interruption."""

import datetime
import os
import random
from functools import partial

import duckdb
import pytest
from pyspark.sql import functions as F
from pickwise.operators.joins import fits_broadcast
from pickwise.plans import models, purchases, scoring, streams
from pickwise.sources import tables
from pickwise.sources.keyed import KeyedStore
from pickwise.sources.lines import topic_lines
from pickwise.streaming import jobs, runner

LINES = "seq bigint, batch_id bigint, sent_at timestamp, arrived_at timestamp, value string"


@pytest.fixture(scope="module")
def in_parts(spark, data_root, tmp_path_factory):
    """The rating table as a folder of part files that are not in the order of their batches."""
    folder = tmp_path_factory.mktemp("parts")
    path = f"{data_root}/sf0.001/rating_events.parquet"
    spark.read.parquet(path).repartition(5, "value").write.parquet(f"{folder}/rating_events.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        streams.upsert_user_ratings,
        streams.stream_batch_progress,
        streams.stream_word_counts,
        streams.ingest_ratings_replayable,
        partial(streams.compact_served_ratings, every=300),
    ],
)
def test_part_files_give_the_rows_of_one_file(spark, data_root, in_parts, monkeypatch, job):
    want = sorted(map(str, job(spark, f"{data_root}/sf0.001").collect()))
    monkeypatch.setattr(tables, "FILES_PER_BATCH", 2)
    assert want and sorted(map(str, job(spark, in_parts).collect())) == want


def test_predictions_are_written_once(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    stored = scoring.batch_scoring_saved_model(spark, folder, scratch).count()
    with pytest.raises(RuntimeError, match="not empty"):
        scoring.batch_scoring_saved_model(spark, folder, scratch)
    assert spark.table("recommendations.predictions").count() == stored > 0


def test_training_reads_delimited_files(spark, data_root, scratch):
    lines = ["user:item:preference"] + [f"{u}:{i}:{1 + (u * i) % 4}" for u in range(1, 40) for i in range(1, 9)]
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/part-0.txt", "w") as file:
        file.write("\n".join(lines))
    scored = models.batch_recommendations(spark, "unused", show=0, root=f"{scratch}/out", observation_files=f"{scratch}/in")
    assert 30 < scored.count() < 100


def test_an_interrupted_run_loses_nothing(spark, data_root, scratch, monkeypatch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/purchase_lines.parquet")
    early, late = lines.where("loaded_at < '2026-04-01'"), lines.where("loaded_at >= '2026-04-01'")
    purchases.incremental_run(spark, scratch, early)

    write = purchases.write_version

    def stops_before_the_sums(df, path, version):
        if path.endswith("purchase_observations"):
            raise RuntimeError("stopped")
        return write(df, path, version)

    monkeypatch.setattr(purchases, "write_version", stops_before_the_sums)
    with pytest.raises(RuntimeError, match="stopped"):
        purchases.incremental_run(spark, scratch, late)
    monkeypatch.undo()
    got = purchases.incremental_run(spark, scratch, late).selectExpr("user", "item", "float(preference)").collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW purchase_lines AS SELECT * FROM '{data_root}/sf0.001/purchase_lines.parquet'")
    assert sorted(map(tuple, got)) == sorted(con.execute(purchases.PURCHASE_OBSERVATIONS_SQL).fetchall())
    versions = os.listdir(f"{scratch}/purchase_observations")
    purchases.incremental_run(spark, scratch, late)
    assert os.listdir(f"{scratch}/purchase_observations") == versions


def test_a_later_run_wins_and_overwrites_nothing(spark, scratch):
    store = KeyedStore(spark, f"{scratch}/store", database="later_run")
    jobs.ensure_rating_tables(store, replace_catalog=True)
    # Made-up ratings; the second stream numbers its batches from 0 again.
    for run, rows in enumerate([[(900, 70, "1:10:2"), (901, 70, "2:10:3")], [(1, 0, "1:10:9")]]):
        spark.createDataFrame([(s, b, None, None, v) for s, b, v in rows], LINES).write.parquet(f"{scratch}/in{run}")
        source = spark.readStream.schema(LINES).parquet(f"{scratch}/in{run}")
        runner.run_to_end(source, jobs.upsert_ratings_handler(store), f"{scratch}/checkpoint{run}")
    assert {(r["user"], r["preference"]) for r in spark.table("later_run.user_ratings").collect()} == {(1, 9.0), (2, 3.0)}


def test_topic_partitions_keep_their_offsets_apart(spark, scratch):
    now = datetime.datetime(2026, 7, 1)
    # Made-up messages: two partitions with the same offset, and one delivered twice.
    messages = [("ratings", 0, 5, now, b"1:2:3"), ("ratings", 1, 5, now, b"4:5:6"), ("ratings", 1, 5, now, b"4:5:6")]
    rows = spark.createDataFrame(messages, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    store = KeyedStore(spark, scratch, database="topic_landing")
    jobs.landing_handler(store)(topic_lines(rows), 0)
    landed = store.current("rating_lines").collect()
    assert {(r["source"], r["seq"], r["value"]) for r in landed} == {("ratings/0", 5, "1:2:3"), ("ratings/1", 5, "4:5:6")}
    assert len(landed) == 2


def test_broadcast_bound_counts_vector_elements(spark):
    rows = spark.range(100).select("id", F.array_repeat(F.lit(1.0), 1000).alias("features"))
    assert fits_broadcast(rows, 1_000_000) and not fits_broadcast(rows, 500_000)
    assert fits_broadcast(rows.limit(0), 0)


def test_a_model_is_compared_with_popularity(spark, data_root):
    rows = {r["method"]: r for r in models.recommendation_quality_holdout(spark, f"{data_root}/sf0.001").collect()}
    assert set(rows) == {"als", "popularity"}
    assert all(0 <= r["precision_at_10"] <= 1 for r in rows.values())
