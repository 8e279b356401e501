"""Jobs whose output is open, checked against brute force, stated bounds and list laws."""

import math
import os

import numpy as np
import pytest

from pickwise.plans import inputs, lists, models


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_cold_start_lists_match_bruteforce(spark, small):
    got = models.cold_start_user_lists(spark, small).toPandas()
    uf, itf = inputs.factors(spark, small)
    known = {r["id"] for r in uf.collect()}
    items = {r["id"]: np.array(r["features"], dtype=np.float64) for r in itf.collect()}
    y = np.stack(list(items.values()))
    from pickwise.operators.ratings import latest_stream_rating

    current = latest_stream_rating(inputs.stream_records(spark, small)).toPandas()
    current = current[~current["user"].isin(known)]
    expected_users = set()
    for user, g in current.groupby("user"):
        hist = [(i, r) for i, r in zip(g["item"], g["preference"]) if i in items and r != 0]
        if not any(r > 0 for _, r in hist):
            continue
        expected_users.add(user)
        a = y.T @ y
        b = np.zeros(y.shape[1])
        n = 0
        for i, r in hist:
            a += abs(r) * np.outer(items[i], items[i])
            if r > 0:
                b += (1 + r) * items[i]
                n += 1
        x = np.linalg.solve(a + 0.01 * n * np.eye(len(b)), b)
        rated = set(g["item"])
        scored = sorted(((-(x @ v), i) for i, v in items.items() if i not in rated))[:10]
        mine = got[got["user"] == user].sort_values("rank")
        assert list(mine["item"]) == [i for _, i in scored]
        assert np.allclose(mine["prediction"], [-s for s, _ in scored], rtol=1e-6, atol=1e-9)
    assert set(got["user"]) == expected_users


def check_list_laws(df, k=10):
    pdf = df.toPandas()
    for _, g in pdf.groupby("user"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert len(g) <= k
        assert g["item"].is_unique
        assert (np.diff(g["prediction"].to_numpy()) <= 1e-6).all()
    return pdf


def test_daily_refresh_lists(spark, small):
    pdf = check_list_laws(models.daily_recommendation_refresh(spark, small))
    products = inputs.table(spark, small, "products").toPandas()
    available = set(products.loc[products["available"].eq(True), "product_id"])
    lines = inputs.table(spark, small, "purchase_lines").toPandas()
    bought = set(zip(lines["customer_id"], lines["product_id"]))
    assert set(pdf["item"]) <= available
    assert not any((u, i) in bought for u, i in zip(pdf["user"], pdf["item"]))


def test_approx_similar_items_recall(spark, small):
    exact = lists.similar_items(spark, small).toPandas()
    approx = lists.approx_similar_items(spark, small).toPandas()
    tenth = exact.groupby("item")["cosine"].min()
    hits = 0
    for item, g in approx.groupby("item"):
        e = set(exact.loc[exact["item"] == item, "neighbor"])
        hits += sum(1 for n, c in zip(g["neighbor"], g["cosine"]) if n in e or abs(c - tenth[item]) < 1e-9)
    assert hits >= 0.9 * len(exact)


def factor_maps(df):
    rows = df.collect()
    users = {r["id"]: np.array(r["features"], dtype=np.float64) for r in rows if r["side"] == "user"}
    items = {r["id"]: np.array(r["features"], dtype=np.float64) for r in rows if r["side"] == "item"}
    return users, items


def training_pairs(spark, small):
    return inputs.file_observations(spark, small).toPandas()


def test_fitted_implicit_factors_solve_their_normal_equations(spark, small):
    users, items = factor_maps(models.fit_implicit_factors(spark, small))
    pairs = training_pairs(spark, small)
    assert set(users) == set(pairs["user"]) and set(items) == set(pairs["item"])
    y = np.stack(list(items.values()))
    worst = 0.0
    for user, g in list(pairs.groupby("user"))[:60]:
        a = y.T @ y
        b = np.zeros(y.shape[1])
        n = 0
        for i, r in zip(g["item"], g["preference"]):
            a += abs(r) * np.outer(items[i], items[i])
            if r > 0:
                b += (1 + r) * items[i]
                n += 1
        a += 0.01 * n * np.eye(len(b))
        worst = max(worst, np.linalg.norm(a @ users[user] - b) / max(np.linalg.norm(b), 1e-12))
    assert worst < 1e-3


def test_fitted_explicit_factors_solve_their_normal_equations(spark, small):
    users, items = factor_maps(models.fit_explicit_factors(spark, small))
    pairs = training_pairs(spark, small)
    worst = 0.0
    for user, g in list(pairs.groupby("user"))[:60]:
        ys = np.stack([items[i] for i in g["item"]])
        a = ys.T @ ys + 0.01 * len(g) * np.eye(ys.shape[1])
        b = ys.T @ g["preference"].to_numpy(dtype=np.float64)
        worst = max(worst, np.linalg.norm(a @ users[user] - b) / max(np.linalg.norm(b), 1e-12))
    assert worst < 1e-3


def test_batch_scores_are_finite_exactly_for_trained_ids(spark, small):
    from pickwise.operators import observations as obs

    got = models.batch_recommendations(spark, small, show=0).toPandas()
    split = obs.hash_split(inputs.file_observations(spark, small)).toPandas()
    train, test = split[split["subset"] == "train"], split[split["subset"] == "test"]
    assert sorted(zip(got["user"], got["item"])) == sorted(zip(test["user"], test["item"]))
    trained = got["user"].isin(set(train["user"])) & got["item"].isin(set(train["item"]))
    assert (np.isfinite(got["prediction"]) == trained).all()


def test_stream_scores_are_finite_exactly_for_trained_ids(spark, small):
    from pickwise.plans import streams

    got = streams.stream_predictions(spark, small).toPandas()
    expected = streams.upsert_user_ratings(spark, small).toPandas()
    merged = got.merge(expected, on=["user", "item"], suffixes=("", "_want"))
    assert len(merged) == len(got) == len(expected)
    assert np.allclose(merged["preference"], merged["preference_want"])
    pairs = training_pairs(spark, small)
    trained = got["user"].isin(set(pairs["user"])) & got["item"].isin(set(pairs["item"]))
    assert (np.isfinite(got["prediction"]) == trained).all()


def test_served_predictions_stay_cached(spark, small):
    from pickwise.plans import streams

    streams.cache_served_predictions(spark, small)
    assert spark.catalog.isCached("recommendations.predictions")
