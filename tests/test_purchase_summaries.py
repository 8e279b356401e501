"""Summaries of purchases: pairs bought together, decaying observations, buyers per period, and gain intervals."""

import itertools
import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from pickwise.operators import baskets
from pickwise.plans import models, purchases


def test_evidence_of_a_known_pair(spark):
    # 100 orders: product 1 in 20 of them, product 2 in 10, both in 8.
    rows = [(i, 1, 1.0) for i in range(20)] + [(i, 2, 2.0) for i in range(12, 22)] + [(i, 3, 1.0) for i in range(22, 100)]
    rows += [(5, 1, 3.0), (50, 2, 0.0), (51, 2, -1.0), (52, None, 1.0), (53, 2, None)]
    got = baskets.bought_together(spark.createDataFrame(rows, "order_id long, product_id long, quantity double")).collect()
    assert list(map(tuple, got)) == [(1, 2, 20, 10, 8, pytest.approx(19.391, abs=1e-3))]


def test_a_large_order_is_split(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PART", 4)
    orders = {0: range(30), 1: range(0, 30, 2), 2: [40], 3: [41, 42], **{i: [50 + i] for i in range(4, 40)}}
    rows = [(order, item, 1.0) for order, items in orders.items() for item in items]
    got = baskets.bought_together(spark.createDataFrame(rows, "order_id long, product_id long, quantity double")).collect()
    shared = {}
    for items in orders.values():
        for pair in itertools.combinations(sorted(items), 2):
            shared[pair] = shared.get(pair, 0) + 1
    assert {(r["item"], r["other_item"]): r["shared_orders"] for r in got} == shared


def test_observations_lose_half_their_weight_in_90_days(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/purchase_lines.parquet")
    purchases.add_recent_lines(spark, scratch, lines)
    purchases.add_recent_lines(spark, scratch, lines)  # a repeated run adds nothing
    assert purchases.recent_observations(spark, scratch).exceptAll(
        purchases.recency_weighted_observations(spark, f"{data_root}/sf0.001")
    ).count() <= 5  # sums in another order may round differently
    now = 1_780_000_000.0
    sums = [purchases.recent_observations(spark, scratch, t).agg(F.sum("preference")).first()[0] for t in (now, now + 90 * 86400)]
    assert sums[1] == pytest.approx(sums[0] / 2, rel=1e-5)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_reach_is_close_to_the_exact_number(spark, data_root, scale):
    duckdb.sql("SET TimeZone='UTC'")
    duckdb.sql(f"CREATE OR REPLACE VIEW purchase_lines AS SELECT * FROM '{os.path.join(data_root, scale)}/purchase_lines.parquet'")
    want = {row[:2]: row[2] for row in duckdb.sql(purchases.PRODUCT_REACH_BY_PERIOD_SQL).fetchall()}
    got = {(r["item"], r["days"]): r["buyers"] for r in purchases.product_reach_by_period(spark, os.path.join(data_root, scale)).collect()}
    assert set(got) == set(want)
    assert all(abs(got[key] - n) <= (2 if n < 20 else 0.15 * n) for key, n in want.items())


def test_gains_add_up(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = {(r["method"], r["baseline"]): r for r in models.model_gain_intervals(spark, folder).collect()}
    parts = rows["trained", "stored"]["gain"] + rows["stored", "popularity"]["gain"]
    assert rows["trained", "popularity"]["gain"] == pytest.approx(parts)
    assert all(r["low"] <= r["gain"] <= r["high"] and r["users"] > 0 for r in rows.values())
