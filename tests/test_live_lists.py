"""Lists renewed per micro-batch, against plain numpy over the same tables."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from pickwise.plans import inputs, lists, purchases, streams
from pickwise.sources.keyed import KeyedStore
from pickwise.streaming.live_lists import LiveLists


def plain_lists(folder):
    con = duckdb.connect()
    for name in ("rating_events", "purchase_lines", "user_factors", "item_factors"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    rated = {(u, i): r for u, i, r in con.execute(streams.UPSERT_USER_RATINGS_SQL).fetchall()}
    known = {(u, i): r for u, i, r in con.execute(purchases.PURCHASE_OBSERVATIONS_SQL).fetchall()} | rated
    items = dict(con.execute("SELECT id, features FROM item_factors ORDER BY id").fetchall())
    users = dict(con.execute("SELECT id, features FROM user_factors").fetchall())
    ids, y = np.array(list(items)), np.array(list(items.values()), float)
    place, own = {i: n for n, i in enumerate(ids.tolist())}, {}
    for (user, item), r in known.items():
        own.setdefault(user, []).append((item, r))
    found = {}
    for user in {u for u, _ in rated} | set(users):
        pairs = [(place[i], r) for i, r in own.get(user, []) if i in place]
        if user in {u for u, _ in rated} and any(r > 0 for _, r in pairs):
            at, r = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs], float)
            a = y.T @ y + (y[at].T * abs(r)) @ y[at] + 0.01 * (r > 0).sum() * np.eye(y.shape[1])
            x = np.linalg.solve(a, y[at[r > 0]].T @ (1 + r[r > 0]))
        elif user in users:
            x = np.array(users[user], float)
        else:
            continue
        score = y @ x
        free = ~np.isin(ids, [i for i, _ in own.get(user, [])])
        order = np.lexsort([ids, -np.round(score, 9)])
        found[user] = [(int(ids[n]), score[n]) for n in order if free[n]][:10]
    return found


def test_live_lists_match_full_solves(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {}
    for row in lists.live_customer_lists(spark, folder).orderBy("user", "rank").collect():
        got.setdefault(row["user"], []).append((row["rank"], row["item"], row["prediction"]))
    want = plain_lists(folder)
    assert set(got) == set(want)
    for user, own in got.items():
        assert [r[0] for r in own] == list(range(1, len(want[user]) + 1))
        assert [r[2] for r in own] == pytest.approx([r[1] for r in want[user]], abs=1e-9)
        assert sum(a[1] != b[0] for a, b in zip(own, want[user])) <= 2  # scores that differ by rounding alone


def test_a_micro_batch_renews_only_its_own_customers(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    users, items = inputs.factors(spark, folder)
    live = LiveLists(KeyedStore(spark, scratch), users, items, inputs.purchase_observations(spark, folder))
    live.publish()

    def lists_now():
        found = {}
        for row in live.lists().orderBy("user", "rank").collect():
            found.setdefault(row["user"], []).append(tuple(row)[1:])
        return found

    before = lists_now()
    user, other = sorted(before)[:2]
    liked = before[user][0][1]
    batch = spark.createDataFrame([(f"{user}:{liked}:5.0",), ("no rating",), (f"77:{liked}:2",)], "value string")
    live.handle(batch, 0)
    after = lists_now()
    assert {u for u in after if after[u] != before.get(u)} == {user, 77}
    assert liked not in [entry[1] for entry in after[user] + after[77]] and len(after[user]) == 10
    live.handle(batch, 0)
    assert lists_now() == after
    everything = items.select(F.concat_ws(":", F.lit(str(other)), "id", F.lit("1")).alias("value"))
    live.handle(everything, 1)
    assert other not in lists_now()  # nothing is left to offer
    live.close()
