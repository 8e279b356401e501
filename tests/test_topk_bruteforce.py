"""Blocked top-K against a brute-force ranking, across several user and item blocks."""

import numpy as np
import pytest

from pickwise.operators import item_ranks, topk


def random_factors(rng, n, rank, start):
    vals = rng.integers(-64, 64, size=(n, rank)) / 256.0
    return [(start + i, [float(x) for x in v]) for i, v in enumerate(vals)]


def brute(users, items, k, exclude=frozenset(), cosine=False, skip_self=False):
    out = {}
    for u, x in users:
        cands = []
        for i, y in items:
            if (u, i) in exclude or (skip_self and u == i):
                continue
            x_, y_ = np.array(x), np.array(y)
            if cosine:
                nx, ny = np.linalg.norm(x_), np.linalg.norm(y_)
                s = float(x_ @ y_) / (nx * ny)
            else:
                s = float(np.float32(x_ @ y_))
            cands.append((-s, i))
        out[u] = [i for _, i in sorted(cands)[:k]]
    return out


def as_lists(df, key="user", value="item"):
    out = {}
    for r in df.orderBy(key, "rank").collect():
        out.setdefault(r[key], []).append(r[value])
    return out


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(topk, "ITEM_BLOCK_ROWS", 7)
    monkeypatch.setattr(topk, "USER_BLOCK_ROWS", 5)


def test_block_counts_balance_copies():
    assert topk.block_counts(9_000, 4_000, 8) == (8, 1)
    n_u, n_i = topk.block_counts(100_000_000, 1_000_000, 4000)
    assert n_u * n_i >= 4000 and 1 < n_i < 100
    copies = 100_000_000 * n_i + 1_000_000 * n_u
    assert copies < 100_000_000 * 123  # far below splitting items by a fixed small block size


def test_exact_lists_match_bruteforce(spark, small_blocks):
    rng = np.random.default_rng(7)
    users = random_factors(rng, 23, 4, 1000)
    items = random_factors(rng, 31, 4, 1)
    items += [(100, items[0][1]), (101, items[0][1])]  # duplicate vectors make ties
    uf = spark.createDataFrame(users, "id int, features array<float>")
    itf = spark.createDataFrame(items, "id bigint, features array<float>")
    assert as_lists(topk.recommend(uf, itf, k=10)) == brute(users, items, 10)


def test_exclusions_apply_before_ranking(spark, small_blocks):
    rng = np.random.default_rng(3)
    users = random_factors(rng, 9, 3, 1)
    items = random_factors(rng, 12, 3, 50)
    excluded = {(u, i) for u, _ in users for i, _ in items if (u + i) % 3 == 0}
    uf = spark.createDataFrame(users, "id int, features array<float>")
    itf = spark.createDataFrame(items, "id int, features array<float>")
    ex = spark.createDataFrame(sorted(excluded), "user int, item int")
    got = as_lists(topk.recommend(uf, itf, k=10, exclude=ex))
    assert got == brute(users, items, 10, excluded)
    assert all(len(v) == min(10, sum(1 for i, _ in items if (u, i) not in excluded)) for u, v in got.items())


def test_similar_items_match_bruteforce(spark, small_blocks):
    rng = np.random.default_rng(11)
    items = random_factors(rng, 20, 5, 1)
    items.append((99, [0.0] * 5))  # all-zero vectors take no part
    itf = spark.createDataFrame(items, "id bigint, features array<float>")
    got = as_lists(topk.similar_items(itf, k=4), key="item", value="neighbor")
    want = brute(items[:-1], items[:-1], 4, cosine=True, skip_self=True)
    assert got == want


def test_approximate_lists_have_recall(spark, small_blocks):
    rng = np.random.default_rng(5)
    users = random_factors(rng, 30, 6, 1)
    items = random_factors(rng, 40, 6, 100)
    uf = spark.createDataFrame(users, "id int, features array<float>")
    itf = spark.createDataFrame(items, "id int, features array<float>")
    exact = brute(users, items, 10)
    approx = as_lists(topk.recommend(uf, itf, k=10, exact=False))
    hits = sum(len(set(approx[u]) & set(exact[u])) for u in exact)
    assert hits >= 0.9 * sum(len(v) for v in exact.values())
    assert all(len(set(v)) == len(v) == 10 for v in approx.values())


def test_shortlists_spare_most_pairs_and_fill_lists_beside_exclusions(spark):
    rng = np.random.default_rng(8)
    users, items = rng.normal(size=(4000, 6)), rng.normal(size=(1000, 6))
    pairs = list(topk._shortlists(users, items, 10))
    assert sorted(np.concatenate([rows for rows, _ in pairs])) == list(range(4000))
    assert sum(len(rows) * len(listed) for rows, listed in pairs) < 0.4 * 4000 * 1000

    uf = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(users[:20])], "id int, features array<float>")
    itf = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items[:60])], "id int, features array<float>")
    best = topk.recommend(uf, itf, k=45)
    lists = as_lists(topk.recommend(uf, itf, k=10, exact=False, exclude=best.select("user", "item")))
    assert all(len(set(own)) == 10 for own in lists.values()) and len(lists) == 20


def test_short_items_are_not_scored_once_lists_are_full(monkeypatch):
    monkeypatch.setattr(topk, "ITEMS_AT_ONCE", 50)
    rng = np.random.default_rng(9)
    x, y = rng.normal(size=(200, 5)), rng.normal(size=(2000, 5)) * np.exp(rng.normal(size=(2000, 1)))
    y[7] = y[8] = y[1900]  # ties
    scored, barred = [], (np.repeat(np.arange(200), 30), rng.integers(0, 2000, 6000))

    def score_of(raw, rows, listed):
        scored.append(raw.size)
        return raw.copy()

    rows, items, _, _ = topk._longest_first(x, y, np.arange(2000), 10, score_of, True, barred)
    plain = x @ y.T
    plain[barred] = -np.inf
    assert items.reshape(200, 10).tolist() == np.argsort(-plain, axis=1, kind="stable")[:, :10].tolist()
    assert sum(scored) < 0.5 * plain.size


def test_items_before_match_a_full_comparison(monkeypatch):
    monkeypatch.setattr(item_ranks, "ITEMS_AT_ONCE", 70)
    rng = np.random.default_rng(10)
    x, y = (rng.integers(-9, 10, (n, 3)) * rng.integers(1, 9, (n, 1)).astype(float) for n in (900, 400))
    x[3] = y[5] = 0
    ids, asked = rng.permutation(400), rng.integers(0, 400, 900)
    score, own = (x * y[asked]).sum(axis=1), ids[asked]
    found = x @ y.T
    want = ((found > score[:, None]) | ((found == score[:, None]) & (ids < own[:, None]))).sum(axis=1)
    assert item_ranks._count_before(x, own, score, ids, y).tolist() == want.tolist()


def test_lists_are_whole_when_blocks_lie_in_different_partitions(spark):
    rng = np.random.default_rng(12)
    users, items = random_factors(rng, 90, 4, 1), random_factors(rng, 70, 4, 500)
    uf = spark.createDataFrame(users, "id int, features array<float>")
    itf = spark.createDataFrame(items, "id int, features array<float>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert as_lists(topk.recommend(uf, itf, k=10)) == brute(users, items, 10)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_later_parts_of_a_catalog_only_meet_users_they_can_matter_to(spark, monkeypatch):
    monkeypatch.setattr(topk, "ITEM_BLOCK_ROWS", 40)
    met, meet = [], topk._meet
    monkeypatch.setattr(topk, "_meet", lambda u, it, n_users, n_items, *rest: met.append((n_users, n_items)) or meet(u, it, n_users, n_items, *rest))
    rng = np.random.default_rng(13)
    users, items = random_factors(rng, 30, 4, 1), random_factors(rng, 120, 4, 500)
    items = [(i, [x / (1 if i % 3 == 0 else 64) for x in v]) for i, v in items]
    users[4] = (users[4][0], [0.0] * 4)  # all items score the same
    uf = spark.createDataFrame(users, "id int, features array<float>")
    itf = spark.createDataFrame(items, "id int, features array<float>")
    assert as_lists(topk.recommend(uf, itf, k=5)) == brute(users, items, 5)
    assert met[0][0] == 30 and sum(n for _, n in met) == 120 and max(n for n, _ in met[1:]) < 10
