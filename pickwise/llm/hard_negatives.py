"""Mines hard negatives: vectors of another label that are nearly as close to an anchor as its own kind.

Each vector's angles to a few reference directions are stored. By the triangle
inequality they bound its angle to any anchor, and with the lengths its score.
Rows are kept in windows of similar angles; an anchor is only multiplied with the
windows whose bounds reach into the range of scores that it looks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.llm.vectors import matrix, whole_vectors

SCALE = 256
REFERENCES = 16
ROWS, ANCHORS = 8192, 2048  # in a block, about
WINDOW = 256
CANDIDATES = 1 << 21  # kept at once before only the best go on
_PACKED = "block int, ids binary, labels binary, x binary"


def _unit(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt(np.square(x, dtype=np.float64).sum(axis=1))
    return x / np.maximum(lengths, 1)[:, None], lengths


def angles(x: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's angles to the references (unit vectors), and its length. A row of zeros may lie anywhere."""
    unit, lengths = _unit(x)
    return np.arccos(np.clip(unit @ references.T, -1, 1)), lengths


def score_bounds(anchors: tuple[np.ndarray, np.ndarray], windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor may have with a row of each window.

    ``anchors`` has angles and lengths; ``windows`` (windows, 2, references) the least and greatest
    angles, and ``lengths`` (windows, 2) those of the lengths. Rounding is allowed for.
    """
    own, size = anchors
    near, far = np.zeros((len(own), len(windows))), np.full((len(own), len(windows)), np.pi)
    for angle, low, high in zip(own.T[:, :, None], windows[:, 0].T, windows[:, 1].T):
        near = np.maximum(near, np.maximum(angle - high, low - angle))
        far = np.minimum(far, np.minimum(angle + high, 2 * np.pi - angle - low))
    most, least = np.cos(near), np.cos(np.maximum(near, far))
    top = size[:, None] * np.where(most > 0, lengths[:, 1], lengths[:, 0]) * most
    bottom = size[:, None] * np.where(least > 0, lengths[:, 0], lengths[:, 1]) * least
    slack = 1 + 1e-6 * size[:, None] * lengths[:, 1]
    return bottom - slack, top + slack


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, by floating-point multiplication where it is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if largest < 2**53 else a @ b.T


def _best(columns: list[np.ndarray], group: int, k: int) -> list[np.ndarray]:
    """Of rows (group columns, score, id, ...) the ``k`` of each group with the highest score, then smallest id."""
    order = np.lexsort([columns[group + 1], -columns[group], *columns[:group]])
    columns = [column[order] for column in columns]
    if not len(order):
        return columns
    new = np.r_[True, np.any([column[1:] != column[:-1] for column in columns[:group]], axis=0)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return [column[np.arange(len(order)) - first < k] for column in columns]


class _Rows:
    """A block of rows in windows of similar angles to the references."""

    def __init__(self, ids: bytes, labels: bytes, x: bytes, references: np.ndarray):
        self.ids, self.labels = np.frombuffer(ids, "<i8"), np.frombuffer(labels, "<i8")
        self.x = np.frombuffer(x, "<i8").reshape(len(self.ids), -1)
        angle, length = angles(self.x, references)
        nearest = angle.argmin(axis=1)
        order = np.lexsort([angle[np.arange(len(angle)), nearest], nearest])
        self.ids, self.labels, self.x, angle, length = (v[order] for v in (self.ids, self.labels, self.x, angle, length))
        self.begins = np.arange(0, len(order), WINDOW)
        # Zeros have no direction; their window may reach any angle.
        low, high = np.where(length[:, None] > 0, angle, 0), np.where(length[:, None] > 0, angle, np.pi)
        self.angles = np.stack([np.minimum.reduceat(low, self.begins), np.maximum.reduceat(high, self.begins)], axis=1)
        self.lengths = np.stack([np.minimum.reduceat(length, self.begins), np.maximum.reduceat(length, self.begins)], axis=1)

    def window(self, i: int) -> slice:
        return slice(self.begins[i], self.begins[i] + WINDOW)


def _closest(rows: _Rows, anchors: _Rows, bounds: tuple[np.ndarray, np.ndarray], k: int) -> list[np.ndarray]:
    """(anchor, score, id) of the ``k`` best rows of each anchor's own label in the block."""
    top = bounds[1]
    enough = np.full(len(anchors.ids), -np.inf)  # the k-th best score so far
    found = [np.zeros(0, np.int64)] * 3
    for i in np.argsort(-top.mean(axis=0)):
        part = rows.window(i)
        own = np.flatnonzero((top[:, i] >= enough) & np.isin(anchors.labels, rows.labels[part]))
        score = scores(anchors.x[own], rows.x[part])
        same = (anchors.labels[own, None] == rows.labels[part]) & (anchors.ids[own, None] != rows.ids[part])
        a, b = np.nonzero(same & (score >= enough[own, None]))
        new = [own[a], score[a, b], rows.ids[part][b]]
        found = _best([np.concatenate(pair) for pair in zip(found, new)], 1, k)
        count = np.bincount(found[0], minlength=len(enough))
        last = np.cumsum(count) - 1
        full = count == k
        enough[full] = found[1][last[full]]
    return found


def _between(rows: _Rows, anchors: _Rows, bounds: tuple, wanted: list[np.ndarray], least: int, k: int) -> list[np.ndarray]:
    """(anchor, positive, score, id, positive's score): the ``k`` best rows of other labels below each positive.

    ``wanted`` has anchor, positive and its score; rows count from ``least`` percent of it up to it.
    """
    n = len(anchors.ids)
    anchor, positive, reach = wanted
    high, low = np.full(n, -np.inf), np.full(n, np.inf)
    np.maximum.at(high, anchor, reach)
    np.minimum.at(low, anchor, reach * (least / 100))
    begin = np.searchsorted(anchor, np.arange(n + 1))
    found = [np.zeros(0, np.int64)] * 5
    held = [found]

    def settle() -> list[np.ndarray]:
        return _best([np.concatenate(column) for column in zip(*held)], 2, k)

    for i in range(len(rows.begins)):
        part = rows.window(i)
        own = np.flatnonzero((bounds[0][:, i] <= high) & (bounds[1][:, i] >= low))
        score = scores(anchors.x[own], rows.x[part])
        inside = (score <= high[own, None]) & (score >= low[own, None] - 1) & (anchors.labels[own, None] != rows.labels[part])
        a, b = np.nonzero(inside)
        value, ids, at = score[a, b], rows.ids[part][b], own[a]
        times = begin[at + 1] - begin[at]
        each = np.repeat(np.arange(len(at)), times)
        which = begin[at][each] + np.arange(len(each)) - np.repeat(np.cumsum(times) - times, times)
        fits = (least * reach[which] <= 100 * value[each]) & (value[each] <= reach[which])
        each, which = each[fits], which[fits]
        held.append([at[each], positive[which], value[each], ids[each], reach[which]])
        if sum(len(x[0]) for x in held) > CANDIDATES:
            held = [settle()]
    return settle()


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows (vec_id, label, x) in blocks of about ``size``, a block a row. Of rows with one vec_id the least stays."""
    blocks = 1 + rows.count() // size

    def pack(group: pa.Table) -> pa.Table:
        ids, labels = (group[name].to_numpy() for name in ("vec_id", "label"))
        x = matrix(group["x"].combine_chunks())
        order = np.lexsort([*x.T[::-1], labels, ids])
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        columns = [pa.array([v[order].astype("<i8").tobytes()], pa.binary()) for v in (ids, labels, x)]
        return pa.table([group["block"].slice(0, 1), *columns], ["block", "ids", "labels", "x"])

    split = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return split.groupBy("block").applyInArrow(pack, _PACKED)


def hard_negatives(embeddings: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """For each anchor and each of its closest vectors of the same label, the best ones of other labels that are not closer.

    Anchors are the rows whose vec_id is divisible by ``every``. Scores are inner products of the
    vectors times 256, rounded down; ties go to the smaller vec_id. A negative's score is from
    ``least`` percent of the positive's up to the positive's. Columns: anchor_id, positive_id, rank
    (from 1), negative_id, positive_score, negative_score. Rows without a label take no part,
    nor do those that ``whole_vectors`` leaves out; rows that share a vec_id count once. Other
    columns don't matter, and an empty table gives no rows.

    Anchors meet all rows in blocks, so the work grows with the square of the table.
    """
    rows = whole_vectors(embeddings.where("label is not null"), SCALE, F.col("label").cast("long").alias("label"))
    spark = embeddings.sparkSession
    table = _packed(rows, ROWS).checkpoint()
    pivots = rows.orderBy(F.xxhash64("vec_id"), "x").limit(REFERENCES).select("x").collect()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not pivots:
        return spark.createDataFrame([], schema)
    references = _unit(np.array([row["x"] for row in pivots], np.int64))[0]
    anchors = _packed(rows.where(F.col("vec_id") % every == 0), ANCHORS).toDF("part", "own_ids", "own_labels", "own_x")
    blocks = table.agg(F.max("block")).first()[0] + 1

    def meet(packed: DataFrame) -> DataFrame:
        # Each block of anchors goes to every block of rows. Packed rows are far larger than Spark takes
        # them to be, so it would send all these copies through the driver as a broadcast.
        sent = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return table.join(sent.hint("merge"), "block")

    def both(row: dict) -> tuple[_Rows, _Rows, tuple[np.ndarray, np.ndarray]]:
        block = _Rows(row["ids"], row["labels"], row["x"], references)
        own = _Rows(row["own_ids"], row["own_labels"], row["own_x"], references)
        angle, length = angles(own.x, references)
        return block, own, score_bounds((angle, length), block.angles, block.lengths)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for i in range(len(batch)):
                yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            block, own, bounds = both(row)
            at, score, ids = _closest(block, own, bounds, positives)
            columns = [pa.array(np.full(len(at), row["part"], np.int32)), *map(pa.array, (own.ids[at], score, ids))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "anchor_id", "score", "positive_id"])

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            block, own, bounds = both(row)
            order = np.argsort(own.ids)
            wanted = np.array([[p["anchor_id"], p["positive_id"], p["score"]] for p in row["positives"]], np.int64).T
            wanted[0] = order[np.searchsorted(own.ids, wanted[0], sorter=order)]
            wanted = wanted[:, np.lexsort(wanted[1::-1])]
            at, positive, score, ids, reach = _between(block, own, bounds, list(wanted), least, negatives)
            columns = list(map(pa.array, (own.ids[at], positive, reach, ids, score)))
            yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    near = meet(anchors).mapInArrow(closest, "part int, anchor_id long, score long, positive_id long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id"))
    chosen = near.withColumn("place", place).where(F.col("place") <= positives)
    # A part has about ANCHORS anchors, so its list is bounded.
    listed = chosen.groupBy("part").agg(F.collect_list(F.struct("anchor_id", "positive_id", "score")).alias("positives")).checkpoint()
    far = meet(anchors.join(listed.hint("merge"), "part")).mapInArrow(
        between, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    ranked = far.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
