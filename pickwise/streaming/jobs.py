"""Stream jobs over rating lines.

Every job is a micro-batch handler built from the same column expressions as
the batch jobs. The source's ``batch_id`` column (when present) is the batch
the record arrived in; otherwise Spark's epoch id stands in for it. Writes go
through :class:`~pickwise.sources.keyed.KeyedStore`, overwriting the epoch's own
folder, so a replayed batch changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.functions import parsing, text
from pickwise.operators import scoring
from pickwise.operators.joins import fits_broadcast
from pickwise.sources.keyed import KeyedStore, write_version

RATINGS_SCHEMA = "user int, item int, preference float, run_id int, batch_id bigint, seq bigint"
PREDICTIONS_SCHEMA = "user int, item int, preference float, prediction float, run_id int, batch_id bigint, seq bigint"
# A later run of a stream wins over an earlier one, whose batch ids may be higher.
ORDER = ("run_id", "batch_id", "seq", "preference")


def _with_batch(df: DataFrame, epoch: int) -> DataFrame:
    if "batch_id" not in df.columns:
        df = df.withColumn("batch_id", F.lit(epoch).cast("bigint"))
    if "seq" not in df.columns:
        df = df.withColumn("seq", F.monotonically_increasing_id())
    return df


def ensure_rating_tables(store: KeyedStore, replace_catalog: bool = False) -> None:
    store.ensure_table("user_ratings", RATINGS_SCHEMA, ["user", "item"], ORDER, replace_catalog)
    store.ensure_table("predictions", PREDICTIONS_SCHEMA, ["user", "item"], ORDER, replace_catalog)


def ratings_of(batch: DataFrame, epoch: int) -> DataFrame:
    """Usable ratings of a batch: parsed, validated and narrowed to INT ids."""
    return parsing.stream_ratings(_with_batch(batch, epoch))


def run_number(store: KeyedStore, run_id: int | None) -> int:
    """``run_id``, or else the number of the stream that is calling its handler (0 outside a stream)."""
    if run_id is not None:
        return run_id
    query = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return store.run_of(query) if query else 0


MOST_PARTS = 1_000_000  # parts of one micro-batch, so that each has a number of its own


def batch_sizes(events: DataFrame) -> DataFrame:
    """Rows per source batch of a table that is read as a stream: what tells when a batch has arrived whole."""
    return events.groupBy("batch_id").agg(F.count(F.lit(1)).alias("expected"))


def due_batches(batch: DataFrame, epoch: int, folder: str, every: int, sizes: DataFrame | None = None) -> list[int]:
    """The source batches that complete another ``every`` source batches, in ascending order of the whole stream.

    Each micro-batch leaves in ``folder`` what the next one needs: the last batch that was due and the
    batches seen since. So the count goes on across restarts, a batch spread over several micro-batches
    counts once, and the cost doesn't grow with the stream's age. With ``sizes`` (see
    :func:`batch_sizes`) a batch is due once it and all lower ones have arrived whole, in whatever
    order their rows come; without, batches are taken to arrive in order.
    """
    if "batch_id" not in batch.columns:
        return [epoch] if (epoch + 1) % every == 0 else []
    spark, after = batch.sparkSession, None
    seen = batch.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    if epoch:
        after = spark.read.schema("through bigint").parquet(f"{folder}/due/v={epoch - 1}").first()["through"]
        waiting = spark.read.schema("batch_id bigint, rows bigint").parquet(f"{folder}/seen/v={epoch - 1}")
        seen = seen.unionByName(waiting).groupBy("batch_id").agg(F.sum("rows").alias("rows"))
    if after is not None:
        seen = seen.where(F.col("batch_id") > after)
    seen = seen.persist()
    try:
        # One row per source batch since the last one due.
        numbered = seen.withColumn("n", F.row_number().over(Window.orderBy("batch_id"))).where(F.col("n") % every == 0)
        if sizes is not None:
            awaited = sizes if after is None else sizes.where(F.col("batch_id") > after)
            awaited = awaited.join(seen, "batch_id", "left").where(F.col("expected") > F.coalesce("rows", F.lit(0)))
            lowest = awaited.agg(F.min("batch_id")).first()[0]
            if lowest is not None:
                numbered = numbered.where(F.col("batch_id") < lowest)
        due = [row["batch_id"] for row in numbered.orderBy("n").collect()]
        last = due[-1] if due else after
        write_version(seen if last is None else seen.where(F.col("batch_id") > last), f"{folder}/seen", epoch)
        write_version(spark.createDataFrame([(last,)], "through bigint"), f"{folder}/due", epoch)
    finally:
        seen.unpersist()
    return due


def up_to(run: int, last: int) -> Column:
    """Whether a stored rating is of source batch ``last`` or a lower one, or of a run before ``run``."""
    return (F.col("run_id") < run) | (F.col("batch_id") <= last)


def compacting_ratings_handler(store: KeyedStore, every: int = 1000, sizes: DataFrame | None = None):
    """Handler logging each rating in ``user_ratings`` and compacting that log after ``every`` source batches.

    A compaction covers the ratings up to its source batch; those of later batches that came early stay
    in the log as they are. It is stored with the micro-batch and part it belongs to, so one that is
    handed over again after a stop isn't repeated. ``sizes``: see :func:`due_batches`.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        run = run_number(store, None)
        batch = _with_batch(batch, epoch).persist()
        try:
            records = ratings_of(batch, epoch).withColumn("run_id", F.lit(run))
            due = due_batches(batch, epoch, f"{store.root}/source_batches/{run}", every, sizes)
            done = store.compactions("user_ratings")
            finished = -1
            if done is not None:
                finished = done.where((F.col("run") == run) & (F.col("epoch") == epoch)).agg(F.max("part")).first()[0]
                finished = -1 if finished is None else finished
            after = None
            for part, last in enumerate([*due, None]):
                own = records if after is None else records.where(F.col("batch_id") > after)
                own = own if last is None else own.where(F.col("batch_id") <= last)
                if part > finished:
                    store.upsert(own, "user_ratings", epoch * MOST_PARTS + part, run, every_row=True)
                    if last is not None:
                        store.compact("user_ratings", up_to(run, last), run=run, epoch=epoch, part=part, through_batch=last)
                after = last
        finally:
            batch.unpersist()

    return handle


def upsert_ratings_handler(store: KeyedStore, run_id: int | None = None):
    """Handler upserting each batch's ratings into ``user_ratings``."""

    def handle(batch: DataFrame, epoch: int) -> None:
        run = run_number(store, run_id)
        store.upsert(ratings_of(batch, epoch).withColumn("run_id", F.lit(run)), "user_ratings", epoch, run)

    return handle


def log_scoring(store: KeyedStore, batch: DataFrame, started: datetime, run: int, epoch: int) -> None:
    """Log when an attempt at a micro-batch began and when it had stored the results, per delivered record.

    Each attempt adds its rows, with a ``log_id`` of their own.
    """
    times = [F.lit(started).alias("started_at"), F.lit(datetime.now(timezone.utc)).alias("stored_at")]
    rows = batch.select(F.xxhash64("seq", "batch_id", F.lit(str(started))).alias("log_id"), "seq", "batch_id", *times)
    rows.write.mode("append").parquet(f"{store.root}/{store.database}/scoring_log/part_run={run}/part_epoch={epoch}")


def scoring_handler(
    store: KeyedStore,
    user_factors: DataFrame,
    item_factors: DataFrame,
    run_id: int | None = None,
    store_ratings: bool = False,
    show: int = 0,
    log_lines: bool = False,
):
    """Handler scoring each batch and upserting ``predictions``.

    The model is loaded once: both factor tables are persisted when the
    handler is built and the catalog's broadcast check runs once. With
    ``store_ratings`` the batch first goes to ``user_ratings``. The batch is
    persisted for the two writes and released in ``finally``. Both writes
    are idempotent per epoch, so a replay after a failure between them
    leaves both tables as if the batch ran once.
    """
    user_factors = user_factors.persist(StorageLevel.MEMORY_AND_DISK)
    item_factors = item_factors.persist(StorageLevel.MEMORY_AND_DISK)
    small_catalog = fits_broadcast(item_factors)

    def handle(batch: DataFrame, epoch: int) -> None:
        run = run_number(store, run_id)
        batch, started = _with_batch(batch, epoch), datetime.now(timezone.utc)
        ratings = ratings_of(batch, epoch).withColumn("run_id", F.lit(run)).persist()
        try:
            if store_ratings:
                store.upsert(ratings, "user_ratings", epoch, run)
            scored = scoring.score_pairs(ratings, user_factors, item_factors, broadcast_items=small_catalog)
            store.upsert(scored, "predictions", epoch, run)
            log_scoring(store, batch, started, run, epoch)
            if show:
                scored.select("user", "item", "preference", "prediction").show(show, truncate=False)
            if log_lines:
                # One described line per scored record, kept as a log table
                # (per micro-batch, overwritten on replay); a preview is printed.
                described = scored.select(
                    "seq", "batch_id",
                    text.describe_rating(F.col("item"), F.col("user"), F.col("preference")).alias("line"),
                )
                described.write.mode("overwrite").parquet(
                    f"{store.root}/{store.database}/rating_log_lines/part_run={run}/part_epoch={epoch}"
                )
                described.select("line").show(show or 20, truncate=False)
        finally:
            ratings.unpersist()

    return handle


def word_count_handler(store_path: str, show: int = 0):
    """Handler counting the words of each batch on its own (no running total).

    A streaming ``groupBy`` would accumulate across batches; counting inside
    the handler restarts every batch. Counts land in ``store_path/epoch=<e>``.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        words = text.tokenize(_with_batch(batch, epoch).select("batch_id", "value"))
        counts = text.count_words(words)
        counts.write.mode("overwrite").parquet(f"{store_path}/epoch={epoch}")
        if show:
            counts.orderBy("batch_id", F.col("count").desc(), "word").show(show, truncate=False)

    return handle


def progress_parts(batch: DataFrame) -> DataFrame:
    """Rows per batch_id and user, ``user`` null for rejected lines: sums that add up across micro-batches."""
    classified = parsing.classify_rating_lines(batch)
    ok = F.col("reason").isNull()
    return classified.groupBy("batch_id", F.when(ok, F.col("user").cast("int")).alias("user")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def batch_progress(parts: DataFrame) -> DataFrame:
    """Per batch_id: rows in, rows that became ratings, rows rejected, distinct users."""
    valid = F.when(F.col("user").isNotNull(), F.col("rows")).otherwise(0)
    return parts.groupBy("batch_id").agg(
        F.sum("rows").alias("input_rows"),
        F.sum(valid).alias("valid_rows"),
        F.sum(F.col("rows") - valid).alias("rejected_rows"),
        F.countDistinct("user").alias("distinct_users"),
    )


def progress_handler(store_path: str, rejects_path: str | None = None, sink=print):
    """Handler storing each micro-batch's :func:`progress_parts` (and its rejects) and reporting its totals.

    A source batch may be spread over several micro-batches; :func:`batch_progress`
    over all stored parts gives its one row.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = _with_batch(batch, epoch).persist()
        try:
            progress_parts(batch).write.mode("overwrite").parquet(f"{store_path}/epoch={epoch}")
            progress = batch_progress(batch.sparkSession.read.parquet(f"{store_path}/epoch={epoch}"))
            if rejects_path:
                parsing.rating_rejects(batch).select("seq", "batch_id", "value", "reason").write.mode(
                    "overwrite"
                ).parquet(f"{rejects_path}/epoch={epoch}")
            totals = progress.agg(F.sum("input_rows"), F.sum("valid_rows"), F.sum("rejected_rows")).first()
            sink(f"epoch {epoch}: {totals[0]} lines, {totals[1]} ratings, {totals[2]} rejected")
        finally:
            batch.unpersist()

    return handle


LINES_SCHEMA = "source string, seq bigint, batch_id bigint, sent_at timestamp, arrived_at timestamp, value string"


def landing_handler(store: KeyedStore, run_id: int | None = None):
    """Handler landing raw lines, each offset (``seq``) of a ``source`` once, at its first delivery.

    ``source`` tells apart streams that number their records separately, such as the partitions of
    a topic; it and the columns a source doesn't give may be missing.
    """
    store.ensure_table("rating_lines", LINES_SCHEMA, ["source", "seq"], ["batch_id"], replace_catalog=True, keep="first")

    def handle(batch: DataFrame, epoch: int) -> None:
        absent = {"source": F.lit(""), "sent_at": F.lit(None).cast("timestamp"), "arrived_at": F.lit(None).cast("timestamp")}
        rows = _with_batch(batch, epoch).withColumns({c: v for c, v in absent.items() if c not in batch.columns})
        store.upsert(rows, "rating_lines", epoch, run_number(store, run_id))

    return handle


MESSAGES_SCHEMA = "topic string, partition int, offset bigint, batch_id bigint, value string"


def message_handler(store: KeyedStore):
    """Handler landing messages (topic, partition, offset, value), each once, as first delivered.

    The deliveries of each partition are counted beside them, per micro-batch.
    """
    store.ensure_table("rating_messages", MESSAGES_SCHEMA, ["topic", "partition", "offset"], ["batch_id", "value"], replace_catalog=True, keep="first")

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = _with_batch(batch.withColumn("value", F.col("value").cast("string")), epoch)
        run = run_number(store, None)
        store.upsert(rows, "rating_messages", epoch, run)
        counts = rows.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("deliveries"))
        counts.write.mode("overwrite").parquet(f"{store.root}/{store.database}/deliveries/part_run={run}/part_epoch={epoch}")

    return handle


def partition_accounts(store: KeyedStore) -> DataFrame:
    """Per partition of a topic: its offsets, and how many messages landed, came again, and hold a rating."""
    counts = store.spark.read.schema("topic string, partition int, deliveries bigint").parquet(f"{store.root}/{store.database}/deliveries")
    delivered = counts.groupBy("topic", "partition").agg(F.sum("deliveries").alias("deliveries"))
    landed = parsing.classify_rating_lines(store.current("rating_messages")).groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.count(F.lit(1)).alias("landed"),
        F.count_if(F.col("reason").isNull()).alias("ratings"),
    )
    return landed.join(delivered, ["topic", "partition"]).select(
        "topic", "partition", "first_offset", "next_offset", "landed", (F.col("deliveries") - F.col("landed")).alias("redelivered"), "ratings"
    )


def cache_refresh_handler(store: KeyedStore, inner):
    """Wrap a handler so the served predictions table is re-cached after every batch."""
    name = f"{store.database}.predictions"

    def handle(batch: DataFrame, epoch: int) -> None:
        inner(batch, epoch)
        spark = batch.sparkSession
        if spark.catalog.isCached(name):
            spark.catalog.uncacheTable(name)
        spark.catalog.cacheTable(name)
        spark.table(name).count()

    return handle
