"""Whitens embeddings: turns them into uncorrelated components of equal spread.

The components are the singular vectors of the centred rows X. Golub-Kahan-Lanczos
bidiagonalisation finds them without a covariance matrix: it alternates products
X v and X'u, each taken by the tasks that hold the rows, and leaves a small
bidiagonal matrix whose singular value decomposition the driver works out.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.vectors import matrix, whole_vectors
from pickwise.sources.tables import read_table

COMPONENTS = 16
SCALE, SHIFT = 64, 1_000_000
TASK_ENTRIES = 1 << 24  # of vectors, that one task goes through in each step
NOTHING = 1e-7  # of the largest singular value: what rounding may leave when a direction is used up


def lanczos(product: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int, steps: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of a matrix X with ``size`` columns, largest first, and its right singular vectors as rows.

    ``product(g)`` returns X'(X g) and the squared length of X g. Left vectors are as long as the
    table, so they stay with the rows: each is X g for a short vector g, and what is needed of
    them here follows from g. Both sides are orthogonalised against all earlier vectors. When a
    direction is used up (repeated singular values, or a rank below ``size``), a random one
    orthogonal to all before takes its place. ``steps`` below ``size`` give approximate values.
    """
    draw = np.random.default_rng(seed)
    right = np.zeros((0, size))  # v
    left = np.zeros((0, size))  # g, where u = X g
    back = np.zeros((0, size))  # X'u
    upper = np.zeros((0, 0))
    scale = 0.0

    def orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - basis.T @ (basis @ vector)
        return vector

    now = draw.normal(size=size)
    for step in range(min(steps, size)):
        now = orthogonal(now, right)
        right = np.vstack([right, now / np.linalg.norm(now)])
        whole, length = product(right[-1])
        along = left @ whole  # the parts of X v that lie along earlier left vectors
        own, seen = right[-1] - left.T @ along, whole - back.T @ along
        alpha = np.sqrt(max(0.0, length - along @ along))
        scale = max(scale, alpha)
        upper = np.pad(upper, ((0, 1), (0, 1)))
        upper[:step, step] = along
        if alpha > NOTHING * scale:
            upper[step, step] = alpha
            left, back = np.vstack([left, own / alpha]), np.vstack([back, seen / alpha])
        else:
            left, back = np.vstack([left, np.zeros(size)]), np.vstack([back, np.zeros(size)])
        now = orthogonal(back[-1], right)
        if np.linalg.norm(now) <= NOTHING * scale:
            now = draw.normal(size=size)
    _, values, vectors = np.linalg.svd(upper)
    return values, vectors @ right


@dataclasses.dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``n`` rows with the sums ``total``; components as rows, and their variances."""

    n: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n * x - total, exact."""
        return x * self.n - self.total

    def transform(self, x: np.ndarray) -> np.ndarray:
        """Rows of whole numbers as whitened components."""
        return self.centred(x) / self.n @ (self.components / np.sqrt(self.variances)[:, None]).T


def _summed(parts: DataFrame) -> np.ndarray:
    """The sum of arrays of one length, added up by position in Spark."""
    rows = parts.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([row["value"] for row in sorted(rows)])  # as many rows as an array has entries


def _over_rows(blocks: DataFrame, work: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "double") -> np.ndarray:
    """The sum over all blocks of rows of what ``work`` makes of each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                own = work(np.frombuffer(block.as_py(), "<i8").reshape(-1, size))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["part"])

    return _summed(blocks.mapInArrow(add, f"part array<{kind}>"))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, steps: int | None = None) -> Whitening | None:
    """Fit to each distinct vector of ``x`` (arrays of BIGINT of one length) once; None without any.

    There are fewer components than asked for if the vectors span fewer directions. Every step
    reads the vectors once, and there are as many steps as a vector has entries unless ``steps``
    says otherwise.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array([matrix(batch.column(0)).astype("<i8").tobytes()], pa.binary())], ["block"])

    first = vectors.select(F.size("x").alias("size")).first()
    if first is None:
        return None
    size = first["size"]
    blocks = vectors.select("x").distinct().mapInArrow(pack, "block binary").checkpoint()
    entries = blocks.agg(F.sum(F.length("block"))).first()[0] // 8
    blocks = blocks.coalesce(1 + entries // TASK_ENTRIES)  # as many partial sums as the vectors need, not as the shuffle had parts
    sums = _over_rows(blocks, lambda x: np.append(x.sum(axis=0), len(x)), size, "long")
    total, n = sums[:-1], int(sums[-1])

    def product(vector: np.ndarray) -> tuple[np.ndarray, float]:
        def both(x: np.ndarray) -> np.ndarray:
            rows = (x * n - total) / n
            own = rows @ vector
            return np.append(rows.T @ own, own @ own)

        found = _over_rows(blocks, both, size)
        return found[:-1], found[-1]

    values, directions = lanczos(product, size, steps or size)
    kept = min(components, int((values > NOTHING * values[0]).sum())) if values[0] > 0 else 0
    variances = values[:kept] ** 2 / n
    fitted = Whitening(n, total, directions[:kept], variances, np.zeros(kept), 0.0)

    def moments(x: np.ndarray) -> np.ndarray:
        rows, own = fitted.centred(x) / n, fitted.transform(x)
        return np.concatenate([(own.T @ own).ravel(), own.sum(axis=0), [(rows * rows).sum()]])

    found = _over_rows(blocks, moments, size)
    mean = found[-1 - kept : -1] / n
    covariance = found[: kept * kept].reshape(kept, kept) / n - np.outer(mean, mean)
    error = float(np.abs(covariance - np.eye(kept)).max()) if kept else 0.0
    trace = found[-1] / n
    return dataclasses.replace(fitted, explained=variances / trace if kept else variances, identity_error=error)


def whitened_components(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component: its whitened value, and how good the fit is.

    Columns: vec_id, component (from 1, by falling variance), n (distinct vectors), deviation (the
    sum of squares of n * x - sum(x); null if it doesn't fit a BIGINT), whitened, explained (the
    component's share of all variance), identity_error (how far the whitened vectors' covariance is
    from the identity). ``whole_vectors`` says which rows take part; a repeated row is returned each
    time. Vectors without any spread have no components, and an empty table gives no rows.
    """
    rows = whole_vectors(embeddings, SCALE).select("vec_id", F.transform("x", lambda c: c + SHIFT).alias("x"))
    model = fit_whitening(rows, components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = len(model.variances)
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch.column(1))
            apart = model.centred(x)
            fits = np.square(apart, dtype=np.float64).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = (apart * apart).sum(axis=1)
            columns = [
                pa.array(np.repeat(batch.column(0).to_numpy(), kept)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * kept, model.n)),
                pa.array(np.repeat(deviation, kept), mask=np.repeat(~fits, kept)),
                pa.array(model.transform(x).ravel()),
                pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(x) * kept, model.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in schema.split(", ")])

    return rows.mapInArrow(transform, schema)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of the ``embeddings`` table."""
    return whitened_components(read_table(spark, data_dir, "embeddings"))
