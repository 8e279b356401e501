"""Line validation of observation files and of the rating stream."""

import math

from pyspark.sql import functions as F

from pickwise.functions import parsing

# (line, expected (user, item, preference) or the reject reason)
STREAM_CASES = [
    ("1:10:4.0", (1, 10, 4.0)),
    ("1:10:4.0:x:y", (1, 10, 4.0)),
    ("007:10:1e2", (7, 10, 100.0)),
    ("1:-10:-2", (1, -10, -2.0)),
    ("1:10:4:", (1, 10, 4.0)),
    ("3000000000:10:1", "range"),
    ("1:3000000000:1", "range"),
    ("user:item:preference", "user"),
    ("-1:10:4", "user"),
    ("1:10", "fields"),
    ("1:10:", "fields"),
    ("", "fields"),
    ("102779564.0000", "fields"),
    ("10277   221     4", "fields"),
    (":10:4", "user"),
    ("1:abc:4", "item"),
    ("1: 10:4", "item"),
    ("1:10:abc", "preference"),
    ("1:10:NaN", "preference"),
    ("1:10:Infinity", "preference"),
    ("1:10:1e39", "preference"),
    ("1:10:4\r", "preference"),
    ("1\t:10:4", "user"),
    ("١:10:4", "user"),
    ("1:10:+2.5", (1, 10, 2.5)),
    ("1::4", "item"),
    (":::", "fields"),
]


def test_stream_lines(spark):
    rows = [(i, 0, v) for i, (v, _) in enumerate(STREAM_CASES)]
    df = spark.createDataFrame(rows, "seq bigint, batch_id bigint, value string")
    got = {r["seq"]: r for r in parsing.classify_rating_lines(df).collect()}
    for i, (line, want) in enumerate(STREAM_CASES):
        row = got[i]
        if isinstance(want, str):
            assert row["reason"] == want, line
        else:
            assert row["reason"] is None, line
            assert (row["user"], row["item"]) == want[:2], line
            assert math.isclose(row["preference"], want[2]), line


def test_parsed_keeps_wide_ids_and_narrow_drops_them(spark):
    df = spark.createDataFrame([(1, 0, "3000000000:10:1"), (2, 0, "5:6:7")], "seq bigint, batch_id bigint, value string")
    parsed = parsing.parsed_ratings(parsing.classify_rating_lines(df))
    assert sorted(r["user"] for r in parsed.collect()) == [5, 3000000000]
    narrowed = parsing.narrow_ids(parsed)
    assert [(r["user"], r["item"]) for r in narrowed.collect()] == [(5, 6)]
    assert dict(narrowed.dtypes)["user"] == "int"


OBSERVATION_LINES = [
    # (line_no, value, expected)
    (1, "user:item:preference", "skipped"),
    (2, "1:10:4.0000", (1, 10, 4.0)),
    (3, "1:30:1", (1, 30, 1.0)),
    (4, "2:10:2.0000\r", (2, 10, 2.0)),
    (5, "", "skipped"),
    (6, "\r", "skipped"),
    (7, "2:20:", "preference"),
    (8, "2::5", "item"),
    (9, "3000000000:1:1", "range"),
    (10, "user:item:preference", "user"),
    (11, "1:10:4.0000\r\r", "preference"),
    (12, "1:10:4 ", "preference"),
    (13, "007:10:1e1", (7, 10, 10.0)),
    (14, "1:10", "fields"),
    (15, "1:-2147483648:1", (1, -2147483648, 1.0)),
    (16, "1:-2147483649:1", "range"),
    (17, "1:10:1e400", "preference"),
]


def test_observation_lines(spark):
    rows = [(n, "f", n, v) for n, v, _ in OBSERVATION_LINES]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, value string")
    got = {r["line_id"]: r for r in parsing.classify_observation_lines(df).collect()}
    for n, line, want in OBSERVATION_LINES:
        if want == "skipped":
            assert n not in got, line
        elif isinstance(want, str):
            assert got[n]["reason"] == want, line
        else:
            assert got[n]["reason"] is None, line
            assert (got[n]["user"], got[n]["item"], got[n]["preference"]) == want, line
    # every kept line is either valid or rejected, exactly once
    classified = parsing.classify_observation_lines(df)
    valid = parsing.valid_observations(classified).count()
    rejected = parsing.observation_rejects(classified).count()
    assert valid + rejected == classified.count()


def test_header_of_every_file_is_skipped(spark):
    rows = [(1, "a", 1, "9:9:9"), (2, "b", 1, "junk"), (3, "b", 2, "1:2:3")]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, value string")
    kept = parsing.classify_observation_lines(df)
    assert [r["line_id"] for r in kept.collect()] == [3]
    assert kept.where(F.col("reason").isNull()).count() == 1
