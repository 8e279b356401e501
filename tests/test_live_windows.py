"""Windows emitted by a running stream, and stream jobs on a plain source of lines, over made-up ratings."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from pickwise.plans import streams
from pickwise.sources.lines import read_lines
from pickwise.streaming import runner


def in_pieces(spark, table, folder, cuts):
    """A stream of one file per range of batch ids, in order; cuts may fall inside a source batch."""
    rows = spark.read.parquet(table).orderBy("batch_id", "seq")
    numbered = rows.rdd.zipWithIndex().map(lambda x: (*x[0], x[1])).toDF(rows.schema.add("n", "long"))
    for i, (low, high) in enumerate(zip([0, *cuts], [*cuts, 10**9])):
        numbered.where((F.col("n") >= low) & (F.col("n") < high)).drop("n").coalesce(1).write.mode("append").parquet(folder)
        for name in os.listdir(folder):
            path = os.path.join(folder, name)
            if name.endswith(".parquet") and os.stat(path).st_mtime > 1e9:
                os.utime(path, (1000 + i * 10, 1000 + i * 10))
    return spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def plain(rows):
    """Rows in order, with times as Spark returns them to a session in UTC."""
    return sorted(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in row) for row in rows)


def test_stream_jobs_read_lines_from_any_source(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    os.makedirs(f"{scratch}/lines")

    def add(name, *lines):
        with open(f"{scratch}/lines/{name}", "w") as file:
            file.write("\n".join(lines))

    def lines():
        return read_lines(spark, "text", path=f"{scratch}/lines")

    add("a", "1:2:3.0", "user:item:preference", "1:5:1")
    streams.stream_ratings_and_predictions(spark, folder, f"{scratch}/job", lines=lines())
    add("b", "1:2:4.0", "7:2:1.0")
    got = streams.stream_ratings_and_predictions(spark, folder, f"{scratch}/job", lines=lines())  # goes on after the stop
    assert {tuple(r)[:3] for r in got.collect()} == {(1, 2, 4.0), (1, 5, 1.0), (7, 2, 1.0)}
    assert streams.stream_predictions(spark, folder, f"{scratch}/other", lines=lines()).count() == 3
    add("c", "a b a")
    words = streams.stream_word_counts(spark, folder, f"{scratch}/words", lines=lines())
    assert words.where("word = 'a'").first()["count"] == 2
    assert runner.can_end(lines())
