"""Observation files and line streams read from storage."""

import os
import time

from pyspark.sql import functions as F

from pickwise.functions import parsing
from pickwise.sources.lines import read_lines, read_observation_files
from pickwise.streaming import runner


def test_observation_files_skip_each_header(spark, scratch):
    folder = os.path.join(scratch, "observations")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w", newline="") as f:
        f.write("user:item:preference\n1:10:4.0000\r\n2:20:1\n\nbad line\n")
    with open(os.path.join(folder, "part-1.txt"), "w", newline="") as f:
        f.write("whatever the header says\n3:30:2.5\n")
    lines = read_observation_files(spark, folder)
    assert lines.count() == 7
    classified = parsing.classify_observation_lines(lines)
    valid = sorted(tuple(r) for r in parsing.valid_observations(classified).select("user", "item", "preference").collect())
    assert valid == [(1, 10, 4.0), (2, 20, 1.0), (3, 30, 2.5)]
    rejects = [r["value"] for r in parsing.observation_rejects(classified).collect()]
    assert rejects == ["bad line"]
    assert lines.select("line_id").distinct().count() == 7


def test_text_line_stream_with_progress_reports(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    for i, body in enumerate(["1:10:4\n2:20:5\n", "junk\n3:30:1\n"]):
        with open(os.path.join(folder, f"f{i}.txt"), "w") as f:
            f.write(body)
        time.sleep(0.05)
    messages = []
    reporter = runner.report_progress(spark, messages.append)
    seen = []
    try:
        stream = read_lines(spark, "text", path=folder, maxFilesPerTrigger=1)
        runner.run_to_end(
            stream, lambda df, epoch: seen.extend(r["user"] for r in parsing.stream_ratings(df.withColumn("seq", F.lit(0)).withColumn("batch_id", F.lit(epoch))).collect()),
            os.path.join(scratch, "checkpoint"),
        )
        time.sleep(1)
    finally:
        spark.streams.removeListener(reporter)
    assert sorted(seen) == [1, 2, 3]
    assert any("batch" in m for m in messages)


def test_trusted_observation_files_with_the_csv_reader(spark, scratch):
    from pickwise.operators.observations import to_observations
    from pickwise.sources.lines import read_observations

    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("user:item:preference\n1:10:4.0000\n2:20:1\nbroken:line:x\n")
    df = read_observations(spark, folder)
    assert sorted(tuple(r) for r in df.collect()) == [(1, 10, 4.0), (2, 20, 1.0)]
    assert dict(to_observations(df).dtypes) == {"user": "int", "item": "int", "preference": "float"}


def test_baskets_count_or_sum(spark):
    from pickwise.operators.observations import observations_from_baskets

    df = spark.createDataFrame(
        [(1, 10, 2.0), (1, 10, 3.0), (1, 11, None), (None, 10, 1.0)], "c bigint, p bigint, q double"
    )
    counted = {(r["user"], r["item"]): r["preference"] for r in observations_from_baskets(df, "c", "p").collect()}
    summed = {(r["user"], r["item"]): r["preference"] for r in observations_from_baskets(df, "c", "p", "q").collect()}
    assert counted == {(1, 10): 2.0, (1, 11): 1.0}
    assert summed == {(1, 10): 5.0}
