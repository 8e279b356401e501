"""Word splitting per micro-batch and readable rating lines."""

import numpy as np
from pyspark.sql import functions as F

from pickwise.functions import text


def counts(spark, rows):
    df = spark.createDataFrame(rows, "batch_id bigint, value string")
    words = text.tokenize(df)
    return {(r["batch_id"], r["word"]): r["count"] for r in words.groupBy("batch_id", "word").count().collect()}


def test_word_counts_restart_every_batch(spark):
    got = counts(spark, [(0, "a b a"), (0, "A"), (1, "a  b "), (2, ""), (3, "  ")])
    assert got == {
        (0, "a"): 2, (0, "b"): 1, (0, "A"): 1,
        (1, "a"): 1, (1, "b"): 1, (1, ""): 1,
        (2, ""): 1,
    }


def test_words_keep_case_accents_and_control_characters(spark):
    got = counts(spark, [(0, "cafe café Café"), (0, "x\ty x\r")])
    assert got[(0, "cafe")] == 1 and got[(0, "café")] == 1 and got[(0, "Café")] == 1
    assert got[(0, "x\ty")] == 1 and got[(0, "x\r")] == 1


def test_describe_rating_labels_and_float_format(spark):
    rows = [(10, 1, 4.0), (10, 1, 2.5), (-3, 2, -2.0), (7, 3, 100.0), (7, 3, 1e7), (7, 3, 0.0001), (7, 3, 0.001), (7, 3, -0.0)]
    df = spark.createDataFrame(rows, "item int, user int, preference float")
    lines = [r[0] for r in df.select(text.describe_rating(F.col("item"), F.col("user"), F.col("preference"))).collect()]
    assert lines == [
        "item: 10 user: 1 rating: 4.0",
        "item: 10 user: 1 rating: 2.5",
        "item: -3 user: 2 rating: -2.0",
        "item: 7 user: 3 rating: 100.0",
        "item: 7 user: 3 rating: 1.0E7",
        "item: 7 user: 3 rating: 1.0E-4",
        "item: 7 user: 3 rating: 0.001",
        "item: 7 user: 3 rating: -0.0",
    ]


def test_floats_are_written_in_their_shortest_form(spark):
    draw = np.random.default_rng(5)
    bits = draw.integers(0, 1 << 32, 6000, dtype=np.uint32)
    values = np.concatenate([bits.view(np.float32), draw.uniform(-50, 50, 2000).astype(np.float32), np.float32([2e10, 1.1e10, 1e7, 9999999, 1e-3, 0.5, 3, -4.5, 33554432])])
    values = values[np.isfinite(values) & (np.abs(values) > 1e-37)]
    rows = spark.createDataFrame([(float(v),) for v in values], "v float").select("v", text.shortest_decimal(F.col("v"))).collect()
    for v, got in rows:
        digits, power = np.format_float_scientific(np.float32(v), trim="0").split("e")
        large = not 1e-3 <= abs(v) < 1e7
        assert got == (f"{digits}E{int(power)}" if large else np.format_float_positional(np.float32(v), trim="0"))


def test_zero_and_special_floats(spark):
    rows = spark.createDataFrame([(0.0,), (float("inf"),), (float("nan"),), (None,)], "v float").select(text.shortest_decimal(F.col("v"))).collect()
    assert [r[0] for r in rows] == ["0.0", "Infinity", "NaN", None]
