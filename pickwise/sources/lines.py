"""Text line sources: observation files on storage and unbounded line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_observation_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan colon-delimited observation text files into raw lines.

    Returns ``line_id, file_name, line_no, value`` like the ``observation_lines``
    table, so the same validation runs on files and on the table. The text
    source splits large files across tasks; the byte offset of each split plus
    the row's position inside its partition gives a stable line id, and line 1
    of every file (its header) is recognised by its zero offset.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        "value",
    )
    ordered = raw.withColumn("pos", F.monotonically_increasing_id())
    first_pos = ordered.groupBy("file_name", "block_start").agg(F.min("pos").alias("first_pos"))
    lines = ordered.join(first_pos, ["file_name", "block_start"])
    in_block = F.col("pos") - F.col("first_pos")
    # Line numbers are exact for files read as one split; for split files only
    # the header (offset 0, first row) matters to validation.
    return lines.select(
        F.xxhash64("file_name", "block_start", in_block).alias("line_id"),
        "file_name",
        F.when((F.col("block_start") == 0), in_block + 1).alias("line_no"),
        "value",
    )


OBSERVATION_SCHEMA = "user INT, item INT, preference DOUBLE"


def read_observations(spark: SparkSession, path: str, sep: str = ":", schema: str | None = OBSERVATION_SCHEMA,
                      mode: str = "DROPMALFORMED") -> DataFrame:
    """Fast path for trusted observation files: Spark's CSV reader with a header.

    Each file's first line is skipped as its header. With the default
    schema, lines that do not parse are dropped (``mode``); use
    :func:`read_observation_files` with the parsing functions to keep and
    explain them instead. ``schema=None`` infers types (an extra pass).
    """
    reader = spark.read.option("header", True).option("sep", sep).option("mode", mode)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def read_lines(spark: SparkSession, fmt: str = "socket", **options) -> DataFrame:
    """Open an unbounded stream of text lines with a ``value`` column.

    ``fmt`` is ``socket`` (host/port, as the original jobs used), ``kafka``
    (replayable, offsets kept in the checkpoint; ``value`` cast to string) or
    ``text`` (files landing in a folder, ``path`` option).
    """
    reader = spark.readStream.format(fmt)
    path = options.pop("path", None)
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.load(path) if path else reader.load()
    return topic_lines(df) if fmt == "kafka" else df


def topic_lines(messages: DataFrame) -> DataFrame:
    """Kafka messages as lines: ``source`` (topic and partition), ``seq`` (offset in it), ``value``, ``arrived_at``."""
    return messages.select(
        F.concat_ws("/", "topic", "partition").alias("source"),
        F.col("offset").alias("seq"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrived_at"),
    )
