"""Top-K items per user over all (user, item) pairs, computed block by block.

Users and items are hashed into blocks. Every (user block, item block) pair
is one group of a ``cogroup``; the group's scores are matrix products in numpy,
from the longest item vectors on until no shorter one can reach a list. Only the
best K per user leave the task, so scores are never materialised as rows. A catalog
too large for one task comes in parts, the longest vectors first, and later parts only
meet the users whose lists they can still change. When items span several blocks the
per-block winners (K per block, a bounded number) are merged with a ranking window. Block counts come from the row counts (:func:`block_counts`), so a
group's memory is bounded whatever the data size, the copies of either side
stay balanced, and no key can skew a group (each user and item is one row).

Scores are FLOAT dot products computed exactly in DOUBLE; ranks order by score
descending, ties by smaller item id. Vectors holding a null never pair, and
vectors only pair with vectors of the same length.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.functions import vectors
from pickwise.session import cut_lineage

# Most items one task holds (memory bound).
ITEM_BLOCK_ROWS = 1_000_000
# Users whose lists are worked out together in exact mode, and users and items whose scores are held
# at once: few enough for a processor's cache.
USERS_AT_ONCE = 32768
ROWS_AT_ONCE = 1024
ITEMS_AT_ONCE = 1024
# Users who share a shortlist of items in approximate mode.
GROUP_ROWS = 16
# Most users in one block (bounds the Arrow batch handed to one task).
USER_BLOCK_ROWS = 200_000
# Scored pairs one group should hold, and the item rows that may be copied to
# user blocks in total before items are split into several blocks.
CELLS_PER_GROUP = 2_000_000_000
ITEM_COPY_BUDGET = 50_000_000
# The same where most pairs are passed over unscored.
PRUNED_CELLS_PER_GROUP = 100_000_000_000


def block_counts(n_users: int, n_items: int, parallelism: int, pairs: int = CELLS_PER_GROUP) -> tuple[int, int]:
    """User and item block counts for scoring every (user, item) pair.

    Enough groups to use every core and keep each one below ``pairs``; items are
    split only when copying the whole catalog to every user block would
    cost more than the budget, and then so that the copies of users and of
    items roughly balance (n_iblocks / n_ublocks ~ n_items / n_users).
    """
    groups = max(parallelism, math.ceil(n_users * n_items / pairs))
    n_iblocks = max(1, math.ceil(n_items / ITEM_BLOCK_ROWS))
    if n_items * groups > ITEM_COPY_BUDGET:
        n_iblocks = max(n_iblocks, round(math.sqrt(groups * n_items / max(1, n_users))))
    n_iblocks = min(n_iblocks, n_items)
    n_ublocks = max(math.ceil(groups / n_iblocks), math.ceil(n_users / USER_BLOCK_ROWS), 1)
    return n_ublocks, n_iblocks

_OUT_SCHEMA = T.StructType([
    T.StructField("user", T.LongType()),
    T.StructField("item", T.LongType()),
    T.StructField("prediction", T.FloatType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])


def _stack(series: pd.Series) -> np.ndarray:
    return np.asarray(np.stack(series.to_numpy()), dtype=np.float64)


def _select_top(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and column indices of each row's ``k`` best entries, best first.

    Every entry tied with the k-th value is a candidate; candidates are ordered by
    (score descending, column ascending), so ties go to the lower column (the
    smaller id). It costs one linear-time partition plus a sort of the few
    candidates, not a sort of whole rows.
    """
    n_rows, n = scores.shape
    k = min(k, n)
    if k == 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    part = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    kth = np.take_along_axis(scores, part, axis=1).min(axis=1)
    rows, cols = np.nonzero(scores >= kth[:, None])
    order = np.lexsort((cols, -scores[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    starts = np.searchsorted(rows, np.arange(n_rows))
    position = np.arange(len(rows)) - starts[rows]
    keep = position < k
    return rows[keep], cols[keep]


def _alike(x: np.ndarray) -> list[np.ndarray]:
    """Rows in groups of at most ``GROUP_ROWS`` that point the same way, by halving along the widest axis."""
    groups, todo = [], [np.arange(len(x))]
    while todo:
        rows = todo.pop()
        if len(rows) <= GROUP_ROWS:
            groups.append(rows)
            continue
        half = len(rows) // 2
        order = np.argpartition(x[rows, x[rows].var(axis=0).argmax()], half)
        todo += [rows[order[:half]], rows[order[half:]]]
    return groups


def _shortlists(x: np.ndarray, y: np.ndarray, k: int):
    """Users in groups of alike ones, each with the items worth scoring for it.

    The member farthest from the group's mean direction is scored against every item. What its
    ``k`` best score with the mean is the least that an item must reach to be listed for the group.
    """
    unit = x / np.maximum(np.sqrt((x * x).sum(axis=1)), 1e-30)[:, None]
    for rows in _alike(unit):
        mean = unit[rows].mean(axis=0)
        farthest = unit[rows[(unit[rows] @ mean).argmin()]]
        with_mean, own = np.stack([mean, farthest]) @ y.T
        best = np.argpartition(-own, min(k, len(own)) - 1)[:k]
        yield rows, np.flatnonzero(with_mean >= with_mean[best].min())


def _marked(marks: np.ndarray) -> np.ndarray:
    """Places of the few true entries, row by row. Eight entries are passed over at a time."""
    flat = marks.reshape(-1)
    whole = len(flat) // 8 * 8
    eights = np.flatnonzero(flat[:whole].view(np.uint64))
    places = np.concatenate([(eights[:, None] * 8 + np.arange(8)).reshape(-1), np.arange(whole, len(flat))])
    return places[flat[places]]


def _longest_first(x: np.ndarray, y: np.ndarray, ids: np.ndarray, k: int, score_of, bounded: bool, barred: tuple[np.ndarray, np.ndarray]):
    """Row of ``x``, row of ``y``, dot product and score of each row's ``k`` best, best first; ties to the smaller id.

    ``ids`` ascend. Scores are dot products (``bounded``) or cosines. A dot product is at most the product
    of both lengths, so items come by falling length, and a user is done once its ``k``-th best score
    is out of their reach. Pairs are compared in single precision first; only those that may enter a
    list get their exact score from ``score_of``, which takes dot products, rows of x and rows of y.
    ``barred`` has the pairs (row of x, row of y) that may not be listed.
    """
    reach, lengths = np.sqrt((x * x).sum(axis=1)), np.nan_to_num(np.sqrt((y * y).sum(axis=1)), nan=np.inf)
    by_length = np.argsort(-lengths, kind="stable") if bounded else np.arange(len(y))
    scale = reach * lengths.max() if bounded else np.ones(len(x))
    with np.errstate(divide="ignore", invalid="ignore"):
        users = (x / reach[:, None]).astype(np.float32)
        items = (y / (lengths.max() if bounded else lengths[:, None])).astype(np.float32)[by_length]
    longest = lengths[by_length] / lengths.max() if bounded else np.ones(len(y))
    rounding = 2e-7 * (x.shape[1] + 4)  # more than single precision loses, for vectors of length 1
    barred_code = np.sort(barred[0] * len(y) + barred[1])
    place = np.empty(len(y), np.int64)
    place[by_length] = np.arange(len(y))
    least = np.full(len(x), -np.inf)  # the k-th best score so far, as a part of the highest possible one
    best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0)]
    waiting = []

    def merge() -> None:
        nonlocal best
        rows, listed = (np.concatenate(part) for part in zip(*waiting))
        waiting.clear()
        code = rows * len(y) + listed
        if len(barred_code):
            free = barred_code[np.minimum(np.searchsorted(barred_code, code), len(barred_code) - 1)] != code
            rows, listed = rows[free], listed[free]
        raw = np.einsum("ij,ij->i", x[rows], y[listed])
        best = [np.concatenate(pair) for pair in zip(best, [rows, listed, raw, score_of(raw, rows, listed)])]
        order = np.lexsort((ids[best[1]], -best[3], best[0]))
        nth = np.arange(len(order)) - np.searchsorted(best[0][order], best[0][order])
        best = [column[order[nth < k]] for column in best]
        last = best[0][nth[nth < k] == k - 1]
        least[last] = best[3][nth[nth < k] == k - 1] / scale[last]

    # Every item scores the same for a vector of zeros: the smallest ids are listed.
    same = np.flatnonzero(reach == 0) if bounded else np.zeros(0, np.int64)
    if len(same):
        wanted = np.minimum(k + np.bincount(barred[0], minlength=len(x))[same], len(y))
        scale[same], least[same] = 1.0, np.inf
        waiting.append((np.repeat(same, wanted), np.arange(wanted.sum()) - np.repeat(wanted.cumsum() - wanted, wanted)))
        merge()
        least[same] = np.inf
    for begin in range(0, len(y), ITEMS_AT_ONCE):
        rows = np.flatnonzero(~(longest[begin] + rounding * longest[begin] < least))
        if not len(rows):
            break
        block = items[begin : begin + ITEMS_AT_ONCE]
        for part in np.split(rows, range(ROWS_AT_ONCE, len(rows), ROWS_AT_ONCE)):
            found = users[part] @ block.T
            if not begin:
                row, item = np.divmod(barred_code[slice(*np.searchsorted(barred_code, [part[0] * len(y), (part[-1] + 1) * len(y)]))], len(y))
                own = (place[item] < len(block)) & np.isin(row, part)
                found[np.searchsorted(part, row[own]), place[item[own]]] = -np.inf
                # The k-th best of some groups' best scores is no more than the k-th best score.
                groups = max(4 * k, 64)
                if len(block) >= groups:
                    tops = found[:, : len(block) // groups * groups].reshape(len(part), -1, groups).max(axis=1)
                    least[part] = np.partition(tops, groups - k, axis=1)[:, groups - k] - rounding
            at = _marked(found >= (least[part] - rounding * longest[begin]).astype(np.float32)[:, None])
            waiting.append((part[at // len(block)], by_length[begin + at % len(block)]))
        if not begin or sum(len(part[0]) for part in waiting) > k * len(x) // 2:
            merge()
    if waiting:
        merge()
    return best


def _block_top_k(k: int, exact: bool, normalise: bool, skip_self: bool, double_scores: bool = False):
    def exact_lists(user_ids, x_all, ids, y, norms, excluded) -> pd.DataFrame:
        parts = []
        for begin in range(0, len(user_ids), USERS_AT_ONCE):
            x, own = x_all[begin : begin + USERS_AT_ONCE], user_ids[begin : begin + USERS_AT_ONCE]
            x_norms = np.sqrt((x * x).sum(axis=1))

            def score_of(raw: np.ndarray, rows: np.ndarray, listed: np.ndarray) -> np.ndarray:
                if normalise:
                    return raw / (x_norms[rows] * norms[listed])
                return raw if double_scores else raw.astype(np.float32).astype(np.float64)

            who, what = [np.arange(len(own))] if skip_self else [], [own] if skip_self else []
            if excluded is not None:
                for row, items in enumerate(excluded.iloc[begin : begin + USERS_AT_ONCE]):
                    if items is not None and len(items):
                        who.append(np.full(len(items), row))
                        what.append(np.asarray(items, dtype=np.int64))
            who, what = (np.concatenate([np.zeros(0, np.int64), *each]) for each in (who, what))
            at = np.minimum(np.searchsorted(ids, what), len(ids) - 1)
            known = ids[at] == what
            rows, items, raw, score = _longest_first(x, y, ids, k, score_of, not normalise, (who[known], at[known]))
            rank = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
            parts.append(pd.DataFrame({
                "user": own[rows], "item": ids[items], "prediction": raw.astype(np.float32),
                "score": score if normalise else raw, "rank": rank.astype(np.int32),
            }))
        return pd.concat(parts)

    def run(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({c: [] for c in ("user", "item", "prediction", "score", "rank")})
        items = items.sort_values("item", kind="stable")
        all_ids = items["item"].to_numpy(dtype=np.int64)
        y_all = _stack(items["features"])
        all_norms = np.sqrt((y_all * y_all).sum(axis=1)) if normalise else np.ones(len(y_all))
        user_ids = users["user"].to_numpy(dtype=np.int64)
        x_all = _stack(users["features"])
        excl = users["exclude"] if "exclude" in users.columns else None
        if exact:
            return exact_lists(user_ids, x_all, all_ids, y_all, all_norms, excl)
        every = np.arange(len(all_ids))
        todo = _shortlists(x_all, y_all / all_norms[:, None], k + skip_self)
        out_u, out_i, out_p, out_s, out_r = [], [], [], [], []

        def add(members: np.ndarray, listed: np.ndarray) -> bool:
            """Append the members' best among the listed items; False if a list would be short for want of listed ones."""
            x, y, item_ids, y_norm = x_all[members], y_all[listed], all_ids[listed], all_norms[listed]
            raw = x @ y.T
            if normalise:
                x_norm = np.sqrt((x * x).sum(axis=1))
                score = raw / (x_norm[:, None] * y_norm[None, :])
                rank_on = score
            elif double_scores:
                score = raw
                rank_on = raw
            else:
                score = raw
                rank_on = raw.astype(np.float32).astype(np.float64)
            valid = np.ones(raw.shape, dtype=bool)
            uid = user_ids[members]
            if skip_self:
                pos = np.searchsorted(item_ids, uid)
                pos_ok = pos < len(item_ids)
                hit = np.zeros(len(uid), dtype=bool)
                hit[pos_ok] = item_ids[pos[pos_ok]] == uid[pos_ok]
                valid[np.nonzero(hit)[0], pos[hit]] = False
            if excl is not None:
                for r, ex in enumerate(excl.iloc[members]):
                    if ex is None or len(ex) == 0:
                        continue
                    ex = np.asarray(ex, dtype=np.int64)
                    pos = np.searchsorted(item_ids, ex)
                    ok = pos < len(item_ids)
                    pos = pos[ok]
                    pos = pos[item_ids[pos] == ex[ok]]
                    valid[r, pos] = False
            if len(listed) < len(every) and valid.sum(axis=1).min() < k:
                return False
            rank_on = np.where(valid, rank_on, -np.inf)
            rows, picked = _select_top(rank_on, k)
            usable = valid[rows, picked]
            rows, picked = rows[usable], picked[usable]
            out_u.append(uid[rows])
            out_i.append(item_ids[picked])
            out_s.append(score[rows, picked])
            out_p.append(raw[rows, picked].astype(np.float32))
            starts = np.searchsorted(rows, np.arange(len(uid)))
            out_r.append((np.arange(len(rows)) - starts[rows] + 1).astype(np.int32))
            return True

        for members, listed in todo:
            if not add(members, listed):
                add(members, every)
        return pd.DataFrame({
            "user": np.concatenate(out_u),
            "item": np.concatenate(out_i),
            "prediction": np.concatenate(out_p),
            "score": np.concatenate(out_s),
            "rank": np.concatenate(out_r),
        })

    return run


def top_k(
    users: DataFrame,
    items: DataFrame,
    k: int = 10,
    exclude: DataFrame | None = None,
    exact: bool = True,
    metric: str = "dot",
    skip_self: bool = False,
) -> DataFrame:
    """Each user's ``k`` best items.

    ``users``: ``id, features``; ``items``: ``id, features``; ``exclude``:
    optional ``user, item`` pairs never recommended (filtered before ranking,
    so lists are short only when candidates run out). ``metric='cosine'``
    ranks by cosine similarity and returns it as ``score``; ``'dot_double'``
    ranks by the DOUBLE dot product (``score``). ``exact=False`` scores only a
    shortlist of items that users alike share: a small part of a large
    catalog, which holds nearly all of the best items.

    Returns ``user, rank, item, prediction (FLOAT dot), score (DOUBLE)``.
    """
    spark = users.sparkSession
    # Fresh aliases on both sides, so a table ranked against itself stays two relations.
    u = users.where(vectors.usable(F.col("features"))).select(
        F.col("id").cast("bigint").alias("user"), F.col("features").alias("features"), F.size("features").alias("dim")
    )
    it = items.where(vectors.usable(F.col("features"))).select(
        F.col("id").cast("bigint").alias("item"), F.col("features").alias("features"), F.size("features").alias("dim")
    )
    n_users = u.count()
    n_items = it.count()
    if n_users == 0 or n_items == 0:
        return spark.createDataFrame([], "user bigint, rank int, item bigint, prediction float, score double")
    if not exact or metric == "cosine" or n_items <= ITEM_BLOCK_ROWS:
        return _meet(u, it, n_users, n_items, k, exclude, exact, metric, skip_self).select("user", "rank", "item", "prediction", "score")
    # A large catalog comes in parts by falling length. Users whose lists no shorter item can enter are done.
    length = F.sqrt(vectors.dot(F.col("features"), F.col("features")))
    it = it.withColumn("length", F.when(F.isnan(length), F.lit(math.inf)).otherwise(length))
    parts = math.ceil(n_items / ITEM_BLOCK_ROWS)
    cuts = it.agg(F.percentile_approx("length", [1 - n / parts for n in range(1, parts)])).first()[0]
    above, found = None, None
    for cut in [*sorted(set(cuts), reverse=True), -1.0]:
        own = it.where((F.col("length") >= cut) & (F.lit(True) if above is None else F.col("length") < above))
        above, size = cut, own.count()
        if not size:
            continue
        best = cut_lineage(_meet(u, own.drop("length"), n_users, size, k, exclude, exact, metric, skip_self))
        found = best if found is None else found.unionByName(best)
        reach = F.sqrt(vectors.dot(F.col("features"), F.col("features"))) * (above * (1 + 1e-6))
        full = best.where(F.col("rank") == k).groupBy("user").agg(F.min(F.least("score", F.col("prediction").cast("double"))).alias("last"))
        u = cut_lineage(u.join(full, "user", "left").where(F.col("last").isNull() | ~(F.col("last") > reach)).drop("last"))
        n_users = u.count()
        if not n_users:
            break
    return _ranked(found, k, metric)


def _ranked(winners: DataFrame, k: int, metric: str) -> DataFrame:
    """The ``k`` best of each user's winners from several blocks."""
    order_col = F.col("score") if metric in ("cosine", "dot_double") else F.col("prediction")
    w = Window.partitionBy("user").orderBy(order_col.desc(), F.col("item").asc())
    ranked = winners.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("user", "rank", "item", "prediction", "score")


def _meet(
    u: DataFrame, it: DataFrame, n_users: int, n_items: int, k: int, exclude: DataFrame | None, exact: bool, metric: str, skip_self: bool
) -> DataFrame:
    """Each user's ``k`` best of ``it``, from blocks of users and items that meet in one task each."""
    parallelism = max(1, u.sparkSession.sparkContext.defaultParallelism)
    # Few of the pairs are scored where lengths tell that an item can't be listed.
    pairs = PRUNED_CELLS_PER_GROUP if exact and metric != "cosine" else CELLS_PER_GROUP
    n_ublocks, n_iblocks = block_counts(n_users, n_items, parallelism, pairs)
    u_blocks = u.withColumn("ublock", F.pmod(F.xxhash64("user"), F.lit(n_ublocks)).cast("int")).withColumn(
        "iblock", F.explode(F.sequence(F.lit(0), F.lit(n_iblocks - 1)))
    )
    if exclude is not None:
        # An array holds a user's excluded items of one block, which the block's size bounds.
        ex = exclude.select(F.col("user").cast("bigint").alias("user"), F.col("item").cast("bigint").alias("item"))
        ex = ex.withColumn("iblock", F.pmod(F.xxhash64("item"), F.lit(n_iblocks)).cast("int"))
        u_blocks = u_blocks.join(ex.groupBy("user", "iblock").agg(F.collect_set("item").alias("exclude")), ["user", "iblock"], "left")
    i_blocks = it.withColumn("iblock", F.pmod(F.xxhash64("item"), F.lit(n_iblocks)).cast("int")).withColumn(
        "ublock", F.explode(F.sequence(F.lit(0), F.lit(n_ublocks - 1)))
    )
    keys = ["ublock", "iblock", "dim"]
    fn = _block_top_k(k, exact, metric == "cosine", skip_self, metric == "dot_double")
    winners = (
        u_blocks.groupBy(*keys)
        .cogroup(i_blocks.groupBy(*keys))
        .applyInPandas(lambda a, b: fn(a, b), schema=_OUT_SCHEMA)
    )
    # With one block of items, each user met every item in one group: its ranks are final.
    return winners if n_iblocks == 1 else _ranked(winners, k, metric)


def recommend(
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int = 10,
    users: DataFrame | None = None,
    items: DataFrame | None = None,
    exclude: DataFrame | None = None,
    exact: bool = True,
) -> DataFrame:
    """``user, rank, item, prediction`` lists from factor tables.

    ``users`` / ``items`` (one ``id`` column) restrict who gets lists and
    which items are candidates, before ranking.
    """
    uf, itf = user_factors, item_factors
    if users is not None:
        uf = uf.join(users.select(F.col(users.columns[0]).alias("id")).distinct(), "id", "left_semi")
    if items is not None:
        itf = itf.join(items.select(F.col(items.columns[0]).alias("id")).distinct(), "id", "left_semi")
    return top_k(uf, itf, k, exclude=exclude, exact=exact).drop("score")


def similar_items(item_factors: DataFrame, k: int = 10, exact: bool = True) -> DataFrame:
    """Each item's ``k`` nearest other items by cosine of their factors.

    Items whose vector is all zeros, holds a null, or differs in length from
    the most common length take no part. Returns ``item, rank, neighbor, cosine``.
    """
    usable = item_factors.where(vectors.usable(F.col("features")))
    common_dim = (
        usable.groupBy(F.size("features").alias("dim")).count()
        .orderBy(F.col("count").desc(), F.col("dim").asc()).limit(1).collect()
    )
    if not common_dim:
        return item_factors.sparkSession.createDataFrame([], "item bigint, rank int, neighbor bigint, cosine double")
    dim = common_dim[0]["dim"]
    nonzero = F.exists("features", lambda x: x != 0)
    candidates = usable.where((F.size("features") == dim) & nonzero).select("id", "features")
    lists = top_k(candidates, candidates, k, exact=exact, metric="cosine", skip_self=True)
    return lists.select(
        F.col("user").alias("item"), "rank", F.col("item").alias("neighbor"), F.col("score").alias("cosine")
    )
