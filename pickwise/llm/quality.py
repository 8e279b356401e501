"""Scores documents for quality with embeddings of words and of what words are made of.

Words, pairs of neighbouring words and character n-grams are hashed to learned
vectors. A document's vector is the average over its words and pairs; a softmax
layer turns it into the chance that a reader marks the document as good. All is
trained together by stochastic gradient descent.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.inputs import texts
from pickwise.llm.tokens import slices
from pickwise.llm.workers import per_process
from pickwise.sources.tables import read_table

BUCKETS = 1 << 17
GRAMS = (2, 3)
SAME = 0  # the bucket of a word that repeats the one before it
ACCEPTED = 0.7
TRAINING_DOCUMENTS = 4000
KEPT_WORDS = 300_000


def _codes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(crc32, map(str.encode, words)), np.uint64, len(words))


def _buckets(codes: np.ndarray) -> np.ndarray:
    mixed = (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
    return 1 + (mixed % np.uint64(BUCKETS - 1)).astype(np.int64)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The features of a list of words: each one's place in the list, and its bucket.

    A word has a bucket of its own and one for each of its character n-grams, edges marked.
    """
    edged = np.frombuffer(("<" + ">\n<".join(words) + ">").encode(), np.uint8) if words else np.zeros(0, np.uint8)
    owner = np.cumsum(edged == 10)
    owners, buckets = [np.arange(len(words))], [_buckets(_codes(words))]
    for n in GRAMS:
        code = np.full(max(0, len(edged) - n + 1), n, np.uint64)
        for i in range(n):
            code = code * np.uint64(256) + edged[i : i + len(code)]
        inside = owner[: len(code)] == owner[n - 1 :]
        inside &= edged[: len(code)] != 10
        owners.append(owner[: len(code)][inside])
        buckets.append(_buckets(code[inside]))
    return np.concatenate(owners), np.concatenate(buckets)


def _split(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of a batch, the index of each text's words in them, and where each text's words end."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.cast(pa.large_string())))
    coded = words.flatten().dictionary_encode()
    ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), ends


def _pairs(index: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The bucket of each word with the word after it."""
    first, second = codes[index[:-1]], codes[index[1:]]
    return np.where(index[:-1] == index[1:], SAME, _buckets(first * np.uint64(31) + second))


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """A trained model in the form that scoring needs: each bucket's share of the logit, and the bias.

    The score of an average is the average of its parts' scores, so the vectors themselves are
    only needed in training.
    """

    shares: np.ndarray
    bias: float

    @property
    def learned(self) -> bool:
        """Whether training had any text; without, every score is 0.5."""
        return bool(self.bias or self.shares.any())

    def scores(self, texts: pa.Array, seen: dict[str, float] | None = None) -> np.ndarray:
        """The chance of label 1 for each text of a batch; texts without words get the bias alone."""
        seen = {} if seen is None else seen
        words, index, ends = _split(texts)
        if len(seen) > KEPT_WORDS:
            seen.clear()
        new = [word for word in words if word not in seen]
        owner, buckets = word_features(new)
        means = np.bincount(owner, self.shares[buckets], len(new)) / np.bincount(owner, minlength=len(new))
        seen.update(zip(new, means.tolist()))
        own = np.array([seen[word] for word in words], np.float64)
        starts = np.r_[0, ends[:-1]]
        sizes = ends - starts
        total = np.r_[0, np.cumsum(own[index])]
        score = total[ends] - total[starts]
        if len(index) > 1:
            pairs = self.shares[_pairs(index, _codes(words))].astype(np.float64)
            total = np.r_[0, np.cumsum(pairs)]
            inner = sizes > 1
            score[inner] += total[ends[inner] - 1] - total[starts[inner]]
        logit = self.bias + score / np.maximum(1, 2 * sizes - 1)
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def _document_features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's buckets and their weights in its average."""
    for text in texts:
        words, index, _ = _split(pa.array([text]))
        if not words:
            yield np.zeros(0, np.int64), np.zeros(0, np.float32)
            continue
        counts = np.bincount(index, minlength=len(words))
        owner, buckets = word_features(words)
        each = counts / np.bincount(owner)
        distinct, place = np.unique(np.r_[buckets, _pairs(index, _codes(words))], return_inverse=True)
        weight = np.bincount(place, np.r_[each[owner], np.ones(len(index) - 1)])
        yield distinct, (weight / (2 * len(index) - 1)).astype(np.float32)


def fit(texts: list[str], labels: list[int], size: int = 8, epochs: int = 5, rate: float = 0.5, seed: int = 1) -> QualityModel:
    """Train on texts labelled 1 or 0. Without texts every score is 0.5."""
    draw = np.random.default_rng(seed)
    vectors = draw.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    layer = np.zeros((2, size), np.float32)
    bias = np.zeros(2, np.float32)
    rows = list(_document_features(texts))
    steps = epochs * len(rows)
    for step, row in enumerate(i for _ in range(epochs) for i in draw.permutation(len(rows))):
        buckets, weights = rows[row]
        now = rate * (1 - step / steps)
        hidden = weights @ vectors[buckets]
        logits = layer @ hidden + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[row]] -= 1
        back = error @ layer
        layer -= now * np.outer(error, hidden)
        bias -= now * 0.1 * error
        if len(buckets):  # a step of the same size whether a text has few features or many
            vectors[buckets] -= np.outer(weights * (now / (weights @ weights)), back)
    return QualityModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def is_held_out(doc_id: Column | str) -> Column:
    """A fixed quarter of all documents, whose labels training never sees."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 4 == 2


def train_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit a model on at most ``documents`` labelled rows outside the held-out quarter.

    The rows are those of the lowest hash of doc_id, and one task trains on them. Rows without a
    label are left out.
    """
    known = labels.where("quality in (0, 1)").select(labels["doc_id"].cast("long").alias("doc_id"), F.col("quality").cast("int"))
    chosen = known.where(~is_held_out("doc_id")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    sample = texts(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        model = fit([row[1] for row in rows], [row[2] for row in rows])
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.shares.astype("<f4").tobytes()]), pa.array([model.bias])], ["shares", "bias"]
        )

    row = sample.repartition(1).mapInArrow(train, "shares binary, bias double").first()
    return QualityModel(np.frombuffer(row["shares"], "<f4"), row["bias"]) if row else fit([], [])


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """The chance that a text is of label 1, read from the whole text; null counts as empty."""
    version = crc32(model.shares.tobytes()), model.bias

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = per_process("word scores", version, dict)
        for batch in batches:
            for part in slices(batch):
                yield pa.array(model.scores(pc.fill_null(part, ""), seen))

    return score(text)


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document, by a model trained on the others' labels."""
    model = train_quality(docs, labels)
    scored = texts(docs).select("doc_id", is_held_out("doc_id").alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model accepts, with all their columns.

    All stay if there was nothing to learn from: no labelled document outside the held-out quarter.
    """
    model = train_quality(docs, labels)
    return docs.where(quality_score(docs["text"], model) >= ACCEPTED) if model.learned else docs


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learned from ``labels``."""
    return scored_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
