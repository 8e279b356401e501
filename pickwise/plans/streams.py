"""Streaming jobs over the rating stream, run here until the available input is consumed.

Each job reads ``rating_events`` as a file stream (offsets in a checkpoint),
runs an idempotent micro-batch handler and returns the table it maintains.
A job that is called again with the same ``root`` goes on from its checkpoint
and keeps its tables; without one each call starts afresh in a new folder.
In production the same handlers run on a socket or Kafka source with a
processing-time trigger (see :func:`pickwise.streaming.runner.run_batches`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.functions import parsing
from pickwise.operators import training
from pickwise.plans import inputs
from pickwise.session import new_run_folder
from pickwise.sources.keyed import MODEL_MARKER, KeyedStore, complete_versions, next_version
from pickwise.sources.tables import read_table, stream_table
from pickwise.streaming import jobs, runner
from pickwise.plans.ingest import STREAM_RECORDS_SQL
from pickwise.plans.scoring import _DOT

# Reference SQL (DuckDB).
_WINNERS_SQL = f"""
SELECT "user", item, arg_max(preference, (batch_id, seq, preference)) AS preference
FROM ({STREAM_RECORDS_SQL}) GROUP BY 1, 2
"""

UPSERT_USER_RATINGS_SQL = _WINNERS_SQL

STREAM_PREDICTIONS_SAVED_MODEL_SQL = f"""
SELECT w."user", w.item, w.preference, coalesce(({_DOT})::FLOAT, 'NaN'::FLOAT) AS prediction
FROM ({_WINNERS_SQL}) w LEFT JOIN user_factors u ON u.id = w."user" LEFT JOIN item_factors i ON i.id = w.item
"""

SERVE_USER_PREDICTIONS_SQL = f"""
SELECT (row_number() OVER (ORDER BY CASE WHEN isnan(prediction) THEN 1 ELSE 0 END DESC, prediction DESC, item))::INT AS rank,
       "user", item, preference, prediction
FROM ({STREAM_PREDICTIONS_SAVED_MODEL_SQL}) WHERE "user" = 1000042
"""

STREAM_WORD_COUNTS_SQL = r"""
WITH kept AS (SELECT batch_id, regexp_replace(value, ' +$', '') AS line FROM rating_events WHERE NOT regexp_full_match(value, ' +'))
SELECT batch_id, word, count(*) AS count FROM (SELECT batch_id, unnest(string_split(line, ' ')) AS word FROM kept)
GROUP BY 1, 2
"""

INGEST_RATINGS_REPLAYABLE_SQL = """
SELECT seq, arg_min(batch_id, batch_id) AS batch_id, arg_min(sent_at, batch_id) AS sent_at,
       arg_min(arrived_at, batch_id) AS arrived_at, arg_min(value, batch_id) AS value
FROM rating_events GROUP BY seq
"""


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "rating_events")


def _run(spark: SparkSession, data_dir: str, lines: DataFrame | None, handler, checkpoint: str, interval: str = runner.RATING_INTERVAL) -> None:
    """Run a handler over ``lines``, or else over the rating table, until the source ends."""
    if lines is None:
        runner.run_to_end(_stream(spark, data_dir), handler, checkpoint)
    elif runner.can_end(lines):
        runner.run_to_end(lines, handler, checkpoint)
    else:
        runner.run_batches(lines, handler, checkpoint, interval).awaitTermination()


def upsert_user_ratings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Latest streamed preference per (user, item), upserted every micro-batch."""
    root = root or new_run_folder(spark, "user-ratings")
    store = KeyedStore(spark, root)
    jobs.ensure_rating_tables(store, replace_catalog=True)
    runner.run_to_end(_stream(spark, data_dir), jobs.upsert_ratings_handler(store), f"{root}/checkpoint")
    return spark.table("recommendations.user_ratings").select("user", "item", "preference")


def _saved_model_stream(spark: SparkSession, data_dir: str, root: str | None = None, cache: bool = False) -> KeyedStore:
    root = root or new_run_folder(spark, "saved-model-stream")
    store = KeyedStore(spark, root)
    jobs.ensure_rating_tables(store, replace_catalog=True)
    uf, itf = inputs.factors(spark, data_dir)
    handler = jobs.scoring_handler(store, uf, itf)
    if cache:
        handler = jobs.cache_refresh_handler(store, handler)
    runner.run_to_end(_stream(spark, data_dir), handler, f"{root}/checkpoint")
    return store


def stream_predictions_saved_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streamed ratings scored with the stored factor model and upserted into predictions."""
    _saved_model_stream(spark, data_dir, root)
    return spark.table("recommendations.predictions").select("user", "item", "preference", "prediction")


SERVE_QUERY = """
SELECT CAST(row_number() OVER (ORDER BY prediction DESC, item) AS INT) AS rank, user, item, preference, prediction
FROM recommendations.predictions WHERE user = :user
"""


def serve_user_predictions(spark: SparkSession, data_dir: str, user: int = 1000042) -> DataFrame:
    """The SQL lookup clients run on the served table: one user's predictions, best first.

    NaN sorts above every number, so unscored pairs come first, as stored.
    """
    _saved_model_stream(spark, data_dir)
    return spark.sql(SERVE_QUERY, args={"user": user})


def cache_served_predictions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The served predictions table, re-cached for SQL readers after every micro-batch."""
    _saved_model_stream(spark, data_dir, root, cache=True)
    return spark.table("recommendations.predictions").select("user", "item", "preference", "prediction")


def _fitted_stream(spark: SparkSession, data_dir: str, root: str | None, store_ratings: bool, lines: DataFrame | None) -> None:
    root = root or new_run_folder(spark, "fitted-stream")
    versions = complete_versions(spark, f"{root}/models", MODEL_MARKER)
    if not versions:  # a job that goes on keeps the model it began with
        versions = [next_version(spark, f"{root}/models")]
        history = inputs.file_observations(spark, data_dir)
        training.fit(history, **training.DEFAULT_PARAMS).save(f"{root}/models/v={versions[0]}")
    model = training.FactorModel.load(spark, f"{root}/models/v={versions[-1]}")
    store = KeyedStore(spark, root)
    jobs.ensure_rating_tables(store, replace_catalog=True)
    handler = jobs.scoring_handler(
        store, model.user_factors, model.item_factors, store_ratings=store_ratings, show=20, log_lines=store_ratings
    )
    _run(spark, data_dir, lines, handler, f"{root}/checkpoint")


def stream_predictions(spark: SparkSession, data_dir: str, root: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Fit once on the observation file, then score and upsert every streamed rating.

    ``lines`` is the line source: any stream with a ``value`` column, such as
    ``read_lines(spark, "socket", host=..., port=...)``. Without it the ``rating_events`` table is
    read as a stream. The job ends when a source that can end has; a socket's goes on until stopped.
    """
    _fitted_stream(spark, data_dir, root, False, lines)
    return spark.table("recommendations.predictions").select("user", "item", "preference", "prediction")


def stream_ratings_and_predictions(spark: SparkSession, data_dir: str, root: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """As :func:`stream_predictions`, storing each batch in user_ratings first."""
    _fitted_stream(spark, data_dir, root, True, lines)
    return spark.table("recommendations.predictions").select("user", "item", "preference", "prediction")


def stream_word_counts(spark: SparkSession, data_dir: str, root: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Word counts of each micro-batch of streamed lines, each batch counted on its own.

    Counts are stored per micro-batch folder (a replay overwrites its own
    folder) and summed per source batch on read, so a source batch that
    spans two micro-batches still gets one row per word. ``lines``: see :func:`stream_predictions`;
    the lines of a source without batches of its own are counted per micro-batch.
    """
    root = root or new_run_folder(spark, "word-counts")
    handler = jobs.word_count_handler(f"{root}/counts", show=20)
    _run(spark, data_dir, lines, handler, f"{root}/checkpoint", runner.WORD_INTERVAL)
    counts = spark.read.parquet(f"{root}/counts")
    return counts.groupBy("batch_id", "word").agg(F.sum("count").cast("bigint").alias("count"))


def stream_batch_progress(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per micro-batch: lines in, lines that became ratings, lines rejected, distinct users."""
    root = root or new_run_folder(spark, "batch-progress")
    handler = jobs.progress_handler(f"{root}/progress", f"{root}/rejects")
    runner.run_to_end(_stream(spark, data_dir), handler, f"{root}/checkpoint")
    return jobs.batch_progress(spark.read.parquet(f"{root}/progress")).select(
        "batch_id", "input_rows", "valid_rows", "rejected_rows", "distinct_users"
    )


def ingest_ratings_replayable(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Raw rating lines landed with each source offset exactly once (first delivery kept)."""
    root = root or new_run_folder(spark, "landing")
    store = KeyedStore(spark, root)
    handler = jobs.landing_handler(store)
    runner.run_to_end(_stream(spark, data_dir), handler, f"{root}/checkpoint")
    return store.current("rating_lines").select("seq", "batch_id", "sent_at", "arrived_at", "value")


def _progress_sql() -> str:
    from pickwise.plans.ingest import _CLASSIFIED_RATING_LINES_SQL

    return f"""
SELECT batch_id, count(*) AS input_rows, count(*) FILTER (WHERE reason IS NULL) AS valid_rows,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows,
       count(DISTINCT CASE WHEN reason IS NULL THEN uv END) AS distinct_users
FROM ({_CLASSIFIED_RATING_LINES_SQL}) GROUP BY 1
"""


STREAM_BATCH_PROGRESS_SQL = _progress_sql()


COMPACT_SERVED_RATINGS_SQL = f"""
WITH b AS (
  SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS n, count(*) OVER () AS total FROM (SELECT DISTINCT batch_id FROM rating_events)
), c AS (
  SELECT row_number() OVER (ORDER BY batch_id) AS compaction, batch_id AS through_batch FROM b WHERE n % 1000 = 0 OR n = total
), k AS (
  SELECT compaction, through_batch, count(*) AS rows, count(DISTINCT ("user", item)) AS kept
  FROM c LEFT JOIN ({STREAM_RECORDS_SQL}) r ON r.batch_id <= through_batch GROUP BY 1, 2
), d AS (
  SELECT *, lag(rows, 1, 0) OVER (ORDER BY compaction) AS rows_before, lag(kept, 1, 0) OVER (ORDER BY compaction) AS kept_before FROM k
)
SELECT compaction::INT AS compaction, through_batch, rows - rows_before AS added, kept, kept_before + rows - rows_before - kept AS removed FROM d
"""


def compact_served_ratings(spark: SparkSession, data_dir: str, every: int = 1000, root: str | None = None) -> DataFrame:
    """What each compaction of the ``user_ratings`` log removed while the upsert stream ran.

    The log is compacted after ``every`` source batches and when the stream has ended.
    """
    root = root or new_run_folder(spark, "compacted-ratings")
    store = KeyedStore(spark, root)
    jobs.ensure_rating_tables(store, replace_catalog=True)
    sizes = jobs.batch_sizes(read_table(spark, data_dir, "rating_events")).checkpoint()
    runner.run_to_end(_stream(spark, data_dir), jobs.compacting_ratings_handler(store, every, sizes), f"{root}/checkpoint")
    done = store.compactions("user_ratings")
    last = sizes.agg(F.max("batch_id")).first()[0]
    if last is not None and (done is None or done.where(F.col("through_batch") >= last).isEmpty()):
        store.compact("user_ratings", run=-1, epoch=-1, part=0, through_batch=last)
        done = store.compactions("user_ratings")
    if done is None:
        return spark.createDataFrame([], "compaction int, through_batch bigint, added bigint, kept bigint, removed bigint")
    number = F.row_number().over(Window.orderBy("generation"))  # a row per compaction
    return done.select(number.alias("compaction"), "through_batch", "added", "kept", "removed")


STREAM_SCORING_LATENCY_SQL = f"""
WITH r AS (SELECT seq, batch_id, arrived_at FROM ({STREAM_RECORDS_SQL})),
l AS (SELECT seq, batch_id, min(stored_at) AS stored_at, min(started_at) AS started_at FROM scoring_log GROUP BY 1, 2),
j AS (SELECT r.*, stored_at, started_at, (epoch_us(stored_at) - epoch_us(arrived_at)) / 1e6 AS latency FROM r LEFT JOIN l USING (seq, batch_id)),
b AS (
  SELECT batch_id, count(*) AS ratings, count(*) - count(stored_at) AS unstored, avg(latency) AS mean_latency, max(latency) AS max_latency,
         (epoch_us(max(stored_at)) - epoch_us(min(started_at))) / 1e6 AS processing_seconds
  FROM j GROUP BY 1
)
SELECT *, unstored = 0 AND coalesce(processing_seconds <= 5, false) AS on_target FROM b
"""

SCORING_LOG_SCHEMA = "seq bigint, batch_id bigint, started_at timestamp, stored_at timestamp"


def scoring_latency(ratings: DataFrame, log: DataFrame, target: float = 5.0) -> DataFrame:
    """Per source batch: how long its ratings waited for their stored prediction, and whether it kept to ``target`` seconds.

    ``log`` has a row per attempt at a record; the earliest stored result counts.
    """
    attempts = log.groupBy("seq", "batch_id").agg(F.min("stored_at").alias("stored_at"), F.min("started_at").alias("started_at"))
    micros = {c: F.unix_micros(c) for c in ("stored_at", "started_at", "arrived_at")}
    latency = (micros["stored_at"] - micros["arrived_at"]) / 1e6
    batches = ratings.join(attempts, ["seq", "batch_id"], "left").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_if(F.col("stored_at").isNull()).alias("unstored"),
        F.avg(latency).alias("mean_latency"),
        F.max(latency).alias("max_latency"),
        ((F.max(micros["stored_at"]) - F.min(micros["started_at"])) / 1e6).alias("processing_seconds"),
    )
    in_time = F.coalesce(F.col("processing_seconds") <= target, F.lit(False))
    return batches.withColumn("on_target", (F.col("unstored") == 0) & in_time)


def stream_scoring_latency(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Time from a rating's arrival to its stored prediction, per source batch, against the 5-second interval.

    Ratings and scoring log are landed by two streams, each row once, and joined when both have ended.
    """
    root = root or new_run_folder(spark, "scoring-latency")
    ratings = parsing.stream_ratings(_stream(spark, data_dir)).select("seq", "batch_id", "arrived_at")
    log = stream_table(spark, data_dir, "scoring_log").select("seq", "batch_id", "started_at", "stored_at")
    queries = [
        rows.writeStream.format("parquet").option("checkpointLocation", f"{root}/{name}-checkpoint").trigger(availableNow=True).start(f"{root}/{name}")
        for name, rows in (("ratings", ratings), ("log", log))
    ]
    for query in queries:
        query.awaitTermination()
    landed = spark.read.schema("seq bigint, batch_id bigint, arrived_at timestamp").parquet(f"{root}/ratings")
    return scoring_latency(landed, spark.read.schema(SCORING_LOG_SCHEMA).parquet(f"{root}/log"))


def take_messages(spark: SparkSession, messages: DataFrame, root: str | None = None) -> DataFrame:
    """Land every message of a topic once, and account for each partition's offsets.

    ``messages`` is any stream with topic, partition, offset and value, such as a Kafka source. A call
    with the same ``root`` goes on where the last one stopped.
    """
    root = root or new_run_folder(spark, "rating-topic")
    store = KeyedStore(spark, root)
    runner.run_to_end(messages, jobs.message_handler(store), f"{root}/checkpoint")
    return jobs.partition_accounts(store)
