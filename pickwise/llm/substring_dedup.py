"""Removes passages that an earlier document already holds.

Documents are taken in blocks of neighbouring doc_ids. A block rolls a
Rabin-Karp hash over every window of words and sends each distinct hash once to
the task that owns its range. That task tells every block which of its hashes a
lower block has too. The block, which knows the order of its own documents,
merges the windows seen before into intervals and removes them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.inputs import shuffle_parts, texts
from pickwise.sources.tables import read_table

WINDOW = 13
BLOCK_BITS = 9  # 512 neighbouring doc_ids in a block
BASE = np.uint64(0x9E3779B97F4A7C15)  # an odd multiplier, so that no word of a window is lost


def _word_hashes(text: bytes) -> np.ndarray:
    from xxhash import xxh64_digest

    return np.frombuffer(b"".join(map(xxh64_digest, text.split())), "<u8")


def window_hashes(words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """The hash of every ``window`` consecutive values: their sum weighted by powers of a base, mod 2**64."""
    n = len(words) - window + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(window):
        total *= BASE
        total += words[i : i + n]
    total ^= total >> np.uint64(32)  # the owner's range is read from the first bits
    return total * BASE


def _pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes as gaps, byte by byte of all, so that the empty leading bytes compress away."""
    gaps = np.diff(hashes, prepend=np.uint64(0)).astype("<u8")
    return zstandard.compress(gaps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(code: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(code), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


class _Block:
    """The windows of a block's documents: their hashes, and the first document that has each."""

    def __init__(self, rows: pa.Table, window: int):
        rows = rows.sort_by("doc_id")
        self.ids = rows["doc_id"].to_numpy()
        self.texts = [x.as_py() for x in rows["text"]]
        hashes = [window_hashes(_word_hashes(x.encode()), window) for x in self.texts]
        self.windows = np.array([len(x) for x in hashes], np.int64)
        self.hashes = np.concatenate(hashes)
        self.distinct, self.place = np.unique(self.hashes, return_inverse=True)

    def seen_before(self, elsewhere: np.ndarray) -> np.ndarray:
        """Which windows a document with a smaller id has: ``elsewhere`` marks distinct hashes of lower blocks."""
        owner = np.repeat(self.ids, self.windows)
        first = np.full(len(self.distinct), np.iinfo(np.int64).max)
        np.minimum.at(first, self.place, owner)
        return elsewhere[self.place] | (first[self.place] < owner)


def removal_intervals(seen: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Maximal intervals [begin, end) of the words that the marked windows cover, one per row."""
    at = np.flatnonzero(seen)
    if not len(at):
        return np.zeros((0, 2), np.int64)
    gap = np.flatnonzero(np.diff(at) > window)
    return np.column_stack([at[np.r_[0, gap + 1]], at[np.r_[gap, len(at) - 1]] + window])


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document's ``n_words``, the ``removed`` word intervals and the ``kept_text``.

    An interval is a maximal run of words covered by windows that also start in a document with a
    smaller doc_id; windows are those of the input, not of what is left. Words end at ASCII white
    space and are compared unchanged; ``kept_text`` joins what stays by one space. Null and empty
    texts have no words; rows that share a doc_id don't count against each other. An empty table
    gives no rows.
    """
    owners = shuffle_parts(docs)
    blocks = texts(docs).withColumn("block", F.shiftright("doc_id", BLOCK_BITS))
    width = np.uint64(2**64 // owners + 1)

    def send(key: tuple, rows: pa.Table) -> pa.Table:
        hashes = _Block(rows, window).distinct
        owner = (hashes // width).astype(np.int64)
        cuts = np.flatnonzero(np.diff(owner, prepend=-1, append=owners))
        return pa.table(
            {
                "owner": pa.array(owner[cuts[:-1]], pa.int32()),
                "block": pa.array([key[0].as_py()] * (len(cuts) - 1), pa.int64()),
                "code": pa.array([_pack(hashes[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
            }
        )

    def answer(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("block")
        parts = [_unpack(x.as_py()) for x in messages["code"]]
        sizes = np.array([len(x) for x in parts], np.int64)
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")  # of equal hashes, the lowest block's comes first
        ranked = hashes[order]
        later = np.zeros(len(hashes), bool)
        later[order[1:]] = ranked[1:] == ranked[:-1]
        ends = np.cumsum(sizes)
        marks = [np.packbits(later[e - n : e]).tobytes() for n, e in zip(sizes, ends)]
        return pa.table(
            {
                "block": messages["block"],
                "owner": messages["owner"],
                "n": pa.array(sizes),
                "marks": pa.array(marks, pa.binary()),
            }
        )

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(rows, window)
        answers = answers.sort_by("owner")
        parts = [
            np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=n.as_py()).astype(bool)
            for x, n in zip(answers["marks"], answers["n"])
        ]
        seen = block.seen_before(np.concatenate([*parts, np.zeros(0, bool)]))
        counts, removed, kept = [], [], []
        for text, end, n in zip(block.texts, np.cumsum(block.windows), block.windows):
            intervals = removal_intervals(seen[end - n : end], window).tolist()
            own = text.encode().split()
            left = own if not intervals else []
            last = 0
            for begin, stop in intervals:
                left += own[last:begin]
                last = stop
            left += own[last:] if intervals else []
            counts.append(len(own))
            removed.append([{"begin": a, "end": b} for a, b in intervals])
            kept.append(b" ".join(left).decode())
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        return pa.table(
            {
                "doc_id": pa.array(block.ids, pa.int64()),
                "n_words": pa.array(counts, pa.int64()),
                "removed": pa.array(removed, kind),
                "kept_text": pa.array(kept, pa.string()),
            }
        )

    sent = blocks.groupBy("block").applyInArrow(send, "owner int, block long, code binary")
    answers = sent.groupBy("owner").applyInArrow(answer, "block long, owner int, n long, marks binary")
    schema = "doc_id long, n_words long, removed array<struct<begin:long,end:long>>, kept_text string"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, schema)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, and the digest of the rest."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["begin"])
    return repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256")
    )
