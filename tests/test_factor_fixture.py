"""Hand-checkable two-factor model: scoring, cold starts, lists, error, cosine, explanation."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickwise.operators import scoring, topk

USERS = [(1, [1.0, 0.0]), (2, [0.5, 0.5])]
ITEMS = [(10, [1.0, 0.0]), (20, [0.0, 1.0]), (30, [0.5, 0.5])]
SCHEMA = "id int, features array<float>"


@pytest.fixture()
def model(spark):
    return spark.createDataFrame(USERS, SCHEMA), spark.createDataFrame(ITEMS, SCHEMA)


def pairs(spark, rows):
    return spark.createDataFrame(rows, "user int, item int, preference float")


def test_scores(spark, model):
    uf, itf = model
    p = pairs(spark, [(u, i, 1.0) for u in (1, 2) for i in (10, 20, 30)])
    got = {(r["user"], r["item"]): r["prediction"] for r in scoring.score_pairs(p, uf, itf).collect()}
    assert got == {(1, 10): 1.0, (1, 20): 0.0, (1, 30): 0.5, (2, 10): 0.5, (2, 20): 0.5, (2, 30): 0.5}


def test_unknown_ids_nan_or_dropped(spark, model):
    uf, itf = model
    p = pairs(spark, [(3, 10, 1.0), (1, 99, 1.0), (1, 10, 1.0)])
    nan = {(r["user"], r["item"]): r["prediction"] for r in scoring.score_pairs(p, uf, itf, "nan").collect()}
    assert math.isnan(nan[(3, 10)]) and math.isnan(nan[(1, 99)]) and nan[(1, 10)] == 1.0
    drop = [(r["user"], r["item"]) for r in scoring.score_pairs(p, uf, itf, "drop").collect()]
    assert drop == [(1, 10)]


def test_preference_does_not_change_score(spark, model):
    uf, itf = model
    p = pairs(spark, [(1, 30, 1.0), (1, 30, 99.0)])
    assert {r["prediction"] for r in scoring.score_pairs(p, uf, itf).collect()} == {0.5}


def lists(df):
    out = {}
    for r in df.orderBy("user", "rank").collect():
        out.setdefault(r["user"], []).append(r["item"])
    return out


def test_top_two_ties_by_smaller_item(spark, model):
    uf, itf = model
    assert lists(topk.recommend(uf, itf, k=2)) == {1: [10, 30], 2: [10, 20]}


def test_top_two_among_available_items(spark, model):
    uf, itf = model
    available = spark.createDataFrame([(20,), (30,)], "product_id int")
    assert lists(topk.recommend(uf, itf, k=2, items=available)) == {1: [30, 20], 2: [20, 30]}


def test_rmse(spark, model):
    uf, itf = model
    p = pairs(spark, [(1, 10, 1.0), (1, 20, 1.0), (1, 30, 1.0), (2, 10, 1.0)])
    row = scoring.rmse(scoring.score_pairs(p, uf, itf)).first()
    assert row["pairs"] == 4 and round(row["rmse"], 6) == 0.612372


def test_cosine_neighbours(spark, model):
    _, itf = model
    got = {(r["item"], r["neighbor"]): r["cosine"] for r in topk.similar_items(itf, k=2).collect()}
    assert round(got[(10, 30)], 6) == 0.707107
    assert round(got[(10, 20)], 6) == 0.0
    assert (10, 10) not in got


def test_unusable_vectors_never_pair(spark):
    uf = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, None]), (3, [1.0, 0.0, 0.0])], SCHEMA)
    itf = spark.createDataFrame([(10, [1.0, 0.0]), (11, [0.0, None]), (12, [1.0, 1.0, 1.0])], SCHEMA)
    got = lists(topk.recommend(uf, itf, k=5))
    assert got == {1: [10], 3: [12]}
    p = pairs(spark, [(1, 12, 1.0), (2, 10, 1.0), (1, 10, 1.0)])
    scored = {(r["user"], r["item"]): r["prediction"] for r in scoring.score_pairs(p, uf, itf).collect()}
    assert math.isnan(scored[(1, 12)]) and math.isnan(scored[(2, 10)]) and scored[(1, 10)] == 1.0
    assert scoring.score_pairs(p, uf, itf, "drop").where(F.isnan("prediction")).count() == 0


@pytest.fixture()
def small_model(spark):
    draw = np.random.default_rng(3)
    factors = [spark.createDataFrame([(i, draw.normal(size=4).tolist()) for i in range(n)], "id int, features array<float>") for n in (60, 40)]
    ratings = [(u, i, 1.0) for u in range(60) for i in range(40) if draw.random() < 0.3]
    return spark.createDataFrame(ratings, "user int, item int, r float"), *factors


@pytest.fixture()
def only_shuffles(spark):
    """Joins as for tables that are too large to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)
