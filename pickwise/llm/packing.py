"""Packs documents into training sequences of a fixed length, best-two-fit.

Only lengths decide where a document goes, so the packing is worked out on the
number of documents per length, which the sequence length bounds. Documents are
then dealt to the planned places by their rank within their length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm.inputs import bucket, shuffle_parts, texts
from pickwise.llm.tokens import token_pieces
from pickwise.sources.tables import read_table

SEQUENCE_LENGTH = 2048


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Bins for ``counts[length]`` items of each length: (items per length in a bin, number of such bins).

    A bin is filled with the longest items that fit. Then its shortest item makes way for two
    unpacked ones if those fit the larger gap more tightly. The same choice repeats while the
    items for it last, so a plan has few entries however many items there are.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    sizes = np.arange(capacity + 1)
    plan = []
    while left.any():
        spare, gap, packed = left.copy(), capacity, Counter()
        while len(fits := np.flatnonzero(spare[: gap + 1])):
            longest = int(fits[-1])
            n = min(gap // longest, int(spare[longest]))
            packed[longest] += n
            spare[longest] -= n
            gap -= n * longest
        shortest = min(packed)
        if gap and packed.total() > 1:
            room = gap + shortest
            highest = np.maximum.accumulate(np.where(spare > 0, sizes, 0))
            first = np.flatnonzero(spare[:room])
            second = highest[room - first]
            second = np.where((second == first) & (spare[first] < 2), highest[first - 1], second)
            pairs = np.where(second > 0, first + second, 0)
            if len(pairs) and pairs.max() > shortest:
                best = int(pairs.argmax())
                packed[shortest] -= 1
                packed.update([int(first[best]), int(second[best])])
        packed = {length: n for length, n in packed.items() if n}
        repeats = min(int(left[length]) // n for length, n in packed.items())
        for length, n in packed.items():
            left[length] -= n * repeats
        plan.append((packed, repeats))
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (length, first rank, items per sequence, first sequence, offset), sorted: who goes where."""
    rows, taken, sequence = [], Counter(), 0
    for packed, repeats in plan:
        offset = 0
        for length, n in packed.items():
            rows.append((length, taken[length], n, sequence, offset))
            taken[length] += n * repeats
            offset += n * length
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(items: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Within a sequence the offsets are gapless from 0. ``items`` is read twice and its ``length``
    must be the same both times, so checkpoint it if it is costly or not repeatable. Columns of
    these two names are replaced; an empty table stays empty.
    """
    items = items.drop("sequence_id", "offset")
    parts = shuffle_parts(items)
    # Kept whole in one column, the items' own columns can't clash with those added here.
    dealt = items.select("length", F.struct(*items.columns).alias("item")).withColumn("part", bucket("item", parts))
    counts = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    totals = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # a row per length: at most ``capacity``
    places = _places(best_two_fit({row["length"]: row["n"] for row in totals}, capacity))

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        size, rank = (np.asarray(x, np.int64) for x in (length, rank))
        span = np.int64(1) << 44  # more than the ranks of a length
        row = places[np.searchsorted(places[:, 0] * span + places[:, 1], size * span + rank, "right") - 1]
        sequence, turn = np.divmod(rank - row[:, 1], row[:, 2])
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 3] + sequence), pa.array(row[:, 4] + turn * size)], ["sequence_id", "offset"]
        )

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("item")
    ranked = dealt.withColumn("nth", F.row_number().over(within) - 1).join(firsts, ["length", "part"])
    return ranked.select("item", place("length", F.col("first") + F.col("nth")).alias("place")).select("item.*", "place.*")


def document_pieces(
    docs: DataFrame, capacity: int = SEQUENCE_LENGTH, tokenizer: str | None = None, without_id: bool = False
) -> DataFrame:
    """Each document's token ids and a closing 0, in pieces of at most ``capacity``.

    Columns: doc_id, piece, start, length, ids (little-endian unsigned 32-bit integers). Only
    longer documents are cut. A null or empty text is one piece that holds the closing 0. Rows
    without a doc_id are left out, unless ``without_id`` is set.
    """
    return texts(docs, without_id=without_id).select("doc_id", F.inline(token_pieces("text", capacity, tokenizer)))


def packed_documents(
    docs: DataFrame, capacity: int = SEQUENCE_LENGTH, tokenizer: str | None = None, without_id: bool = False
) -> DataFrame:
    """Every piece of every document with its place in a sequence, and the CRC-32 of its ids."""
    pieces = document_pieces(docs, capacity, tokenizer, without_id)
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(narrow.checkpoint(), capacity)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into as few 2048-token training sequences as it can be."""
    return packed_documents(read_table(spark, data_dir, "documents"))
