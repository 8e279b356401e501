"""Model versions, published lists and audiences of new products, against brute force and reference SQL."""

import os

import duckdb
import numpy as np
import pytest

from pickwise.plans import lifecycle, lists, purchases
from pickwise.sources.keyed import KeyedStore


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        con.execute(f"CREATE VIEW {name.removesuffix('.parquet')} AS SELECT * FROM '{folder}/{name}'")
    return con


def _factors(duck, side):
    return {i: np.array(v, float) for i, v in duck.execute(f"SELECT id, features FROM {side}_factors").fetchall()}


def test_published_lists_follow_purchases_and_then_stay(spark, duck, folder, scratch):
    changes = lists.publish_list_changes(spark, folder, scratch).collect()
    assert changes and not lists.publish_list_changes(spark, folder, scratch).collect()
    store = KeyedStore(spark, scratch)
    store.ensure_table("published_lists", lists.PUBLISHED_SCHEMA, ["user", "item"], ["version"], replace_catalog=True)
    now = {(r["user"], r["rank"], r["item"]) for r in lists.published_lists(store).collect()}
    want = duck.execute(f'SELECT "user", rank, item FROM ({lists.TOP_K_UNPURCHASED_SQL})').fetchall()
    assert now == set(want)


def test_audience_of_new_products(spark, duck, folder):
    users, items = _factors(duck, "user"), _factors(duck, "item")
    observed, had = {}, {}
    for user, item, r in duck.execute(purchases.PURCHASE_OBSERVATIONS_SQL).fetchall():
        observed.setdefault(item, {})[user] = r
    for user, item in duck.execute("SELECT customer_id, product_id FROM purchase_lines").fetchall():
        had.setdefault(item, set()).add(user)
    x = np.stack(list(users.values()))
    want = {}
    for (item,) in duck.execute("SELECT product_id FROM products WHERE available").fetchall():
        rated = {u: r for u, r in observed.get(item, {}).items() if u in users and r != 0}
        bought = [u for u, r in rated.items() if r > 0]
        if item in items or not bought:
            continue
        a = x.T @ x + 0.01 * len(bought) * np.eye(x.shape[1]) + sum(abs(r) * np.outer(users[u], users[u]) for u, r in rated.items())
        y = np.linalg.solve(a, sum((1 + rated[u]) * users[u] for u in bought))
        scores = sorted((-float(v @ y), u) for u, v in users.items() if u not in had[item])[:10]
        want |= {(item, rank): (u, -s) for rank, (s, u) in enumerate(scores, 1)}
    got = {(r["item"], r["rank"]): (r["user"], r["prediction"]) for r in lists.new_product_audience(spark, folder).collect()}
    assert want and got.keys() == want.keys()
    for key, (user, score) in want.items():
        assert got[key][0] == user and got[key][1] == pytest.approx(score)


def test_promotion_keeps_the_better_version_and_the_way_back(spark, duck, folder, scratch):
    rows = {r["version"]: r for r in lifecycle.retrain_and_promote_model(spark, folder, scratch).collect()}
    split = duck.execute(purchases.HASH_SPLIT_SQL).fetchall()
    users, items = _factors(duck, "user"), _factors(duck, "item")
    own, wanted = {}, {}
    for user, item, preference, subset in split:
        if subset == "train":
            own.setdefault(user, set()).add(item)
        elif preference > 0:
            wanted.setdefault(user, set()).add(item)
    measured = [u for u in wanted if u in own and u in users]
    hits = 0
    for u in measured:
        best = sorted((-np.float32(users[u] @ v), i) for i, v in items.items() if i not in own[u])[:10]
        hits += len(wanted[u] & {i for _, i in best})
    assert rows[1]["evaluated_users"] == rows[2]["evaluated_users"] == len(measured)
    assert rows[1]["precision_at_10"] == pytest.approx(hits / 10 / len(measured))
    assert (rows[2]["users"], rows[2]["items"]) == (len(own), len(set().union(*own.values())))
    assert rows[2]["active"] == (rows[2]["precision_at_10"] > rows[1]["precision_at_10"]) != rows[1]["active"]

    registry = lifecycle.ModelRegistry(spark, scratch)
    for version in (2, 1):
        registry.activate(version)
        assert [r["version"] for r in registry.rows() if r["active"]] == [version]
        assert registry.active().user_factors.count() == rows[version]["users"]
    with pytest.raises(ValueError, match="not registered"):
        registry.activate(9)


def test_backtest_measures_first_purchases_of_each_month(spark, duck, folder):
    rows = {(str(r["month"]), r["method"]): r for r in lifecycle.retraining_backtest(spark, folder).collect()}
    assert len(rows) == 18
    for month in range(1, 7):
        start, end = f"2026-0{month}-01", f"2026-0{month + 1}-01"
        users, precision = duck.execute(lifecycle.popularity_month_sql(start, end)).fetchone()
        assert rows[start, "popularity"]["precision_at_10"] == pytest.approx(precision)
        assert {rows[start, method]["users"] for method in lifecycle.METHODS} == {users}
    assert rows["2026-01-01", "fresh"]["precision_at_10"] == rows["2026-01-01", "stale"]["precision_at_10"]


def test_backtest_without_order_lines(spark, folder):
    lines = spark.read.parquet(f"{folder}/purchase_lines.parquet").limit(0)
    assert {r["users"] for r in lifecycle.backtest(lines).collect()} == {0}
