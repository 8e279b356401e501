"""Running micro-batch handlers with checkpoints, triggers and progress reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

# Micro-batch interval of the rating jobs; the word count used one second.
RATING_INTERVAL = "5 seconds"
WORD_INTERVAL = "1 second"


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = RATING_INTERVAL,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``handler(batch_df, epoch_id)`` on every micro-batch of ``stream``.

    Offsets and progress live in ``checkpoint``; a restarted query resumes after
    the last committed batch and may hand the in-flight batch over again, so
    handlers must be idempotent per epoch (the keyed store's upserts are).
    ``available_now`` processes what is there and stops (for batch-style runs).
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_to_end(stream: DataFrame, handler, checkpoint: str, name: str | None = None) -> None:
    """Process everything currently available, then stop; raises on failure."""
    query = run_batches(stream, handler, checkpoint, available_now=True, name=name)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def can_end(stream: DataFrame) -> bool:
    """Whether a stream can be read up to what is there now. A socket's can't: it keeps no record of its end."""
    return "TextSocket" not in stream._jdf.queryExecution().analyzed().toString()


class ProgressReporter(StreamingQueryListener):
    """Reports every micro-batch's real progress (rows in, rate, duration)."""

    def __init__(self, sink: Callable[[str], None] = print):
        self.sink = sink

    def onQueryStarted(self, event):
        self.sink(f"query {event.name or event.id} started")

    def onQueryProgress(self, event):
        p = event.progress
        self.sink(
            f"query {p.name or p.id} batch {p.batchId}: {p.numInputRows} rows, "
            f"{p.processedRowsPerSecond:.1f} rows/s"
        )

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self.sink(f"query {event.id} stopped" + (f": {event.exception}" if event.exception else ""))


def report_progress(spark: SparkSession, sink: Callable[[str], None] = print) -> ProgressReporter:
    """Attach a :class:`ProgressReporter` to the session's stream manager."""
    reporter = ProgressReporter(sink)
    spark.streams.addListener(reporter)
    return reporter


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first rows of a result or of a micro-batch."""
    df.show(n, truncate=False)
