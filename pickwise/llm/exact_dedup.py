"""Exact duplicates, found by exchanging compressed fingerprints instead of texts.

Each partition sends the sorted fingerprints of its texts, Golomb-coded, to the
tasks that own their ranges. The owners answer with bitmaps of the fingerprints
that occur more than once. Texts whose bit is clear are unique; only the others
are shuffled and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pickwise.llm import golomb
from pickwise.llm.inputs import free_names, one_row_each, shuffle_parts, texts
from pickwise.sources.tables import read_table

FINGERPRINT_BITS = 40
PAGE_BITS = 15  # a bitmap page: 32,768 bits
SENT_AT_ONCE = 1 << 20
NO_ID = -(1 << 63)  # stands for a missing doc_id, before all others


@F.arrow_udf(StringType())
def _lower_ascii(text: pa.Array) -> pa.Array:
    return pc.ascii_lower(text)


def _fingerprint(digest: str) -> Column:
    return F.conv(F.substring(digest, 1, FINGERPRINT_BITS // 4), 16, 10).cast("long")


def repeated_pages(fingerprints: DataFrame, slot_bits: int = 26) -> DataFrame:
    """Bitmap pages (page, bits) of the values in a one-column table of fingerprints that occur twice or more.

    A value's slot is its first ``slot_bits`` bits, so all pages together hold 2**slot_bits bits
    at most (8 MB by default) however long the table. Values that share a slot with a repeated
    one are marked too. Pages without a mark are left out.
    """
    pages = 1 << (slot_bits - PAGE_BITS)
    owners = min(pages, shuffle_parts(fingerprints))
    universe = 1 << FINGERPRINT_BITS

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def message(parts: list[np.ndarray]) -> pa.RecordBatch:
            values, times = np.unique(np.concatenate(parts), return_counts=True)
            owner = (values >> (FINGERPRINT_BITS - slot_bits + PAGE_BITS)) * owners // pages
            cuts = np.flatnonzero(np.diff(owner, prepend=-1, append=owners))
            rows = [
                (int(owner[a]), golomb.encode(values[a:b], universe), np.packbits(times[a:b] > 1).tobytes())
                for a, b in zip(cuts, cuts[1:])
            ]
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                ["owner", "code", "repeated"],
            )

        held, n = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy())
            n += len(held[-1])
            if n >= SENT_AT_ONCE:
                yield message(held)
                held, n = [], 0
        if n:
            yield message(held)

    def answer(messages: pa.Table) -> pa.Table:
        values = [golomb.decode(x) for x in messages["code"].to_pylist()]
        again = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(v)) for x, v in zip(messages["repeated"].to_pylist(), values)]
        found, place = np.unique(np.concatenate(values), return_inverse=True)
        times = np.bincount(place, weights=1 + np.concatenate(again))
        slots = np.unique(found[times > 1] >> (FINGERPRINT_BITS - slot_bits))
        page, first = np.unique(slots >> PAGE_BITS, return_index=True)
        bits = []
        for own in np.split(slots & ((1 << PAGE_BITS) - 1), first[1:]) if len(page) else []:
            marks = np.zeros(1 << PAGE_BITS, np.uint8)
            marks[own] = 1
            bits.append(np.packbits(marks).tobytes())
        return pa.table({"page": pa.array(page, pa.int32()), "bits": pa.array(bits, pa.binary())})

    sent = fingerprints.mapInArrow(send, "owner int, code binary, repeated binary")
    return sent.groupBy("owner").applyInArrow(answer, "page int, bits binary")


def _suspects(rows: DataFrame, pages: DataFrame, slot_bits: int) -> DataFrame:
    """``rows`` with a boolean ``suspect``: whether the bitmap bit of their digest is set."""
    slot = F.shiftright(_fingerprint("digest"), FINGERPRINT_BITS - slot_bits)
    place = slot.bitwiseAND((1 << PAGE_BITS) - 1)
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.pow(F.lit(2), 7 - place.bitwiseAND(7)).cast("int").bitwiseAND(byte) > 0
    found = rows.withColumn("page", F.shiftright(slot, PAGE_BITS).cast("int")).join(F.broadcast(pages), "page", "left")
    return found.withColumn("suspect", F.coalesce(marked, F.lit(False))).drop("page", "bits")


def exact_duplicates(docs: DataFrame, slot_bits: int = 26) -> DataFrame:
    """For each document the one that stays of all with the same text, A-Z lower-cased.

    Columns: doc_id, keep_id (the largest doc_id of the group), group_size, kept, text_sha256.
    Null counts as empty, and empty texts are copies of each other. An empty table gives no rows;
    of repeated rows with one doc_id, each is returned and counted. Raise ``slot_bits`` (up to 30:
    128 MB of bitmaps in each executor) as the corpus grows, so that fewer unique texts are
    compared; the result does not depend on it.
    """
    plain = texts(docs).select("doc_id", _lower_ascii("text").alias("text")).withColumn("digest", F.sha2("text", 256))
    digests = plain.select("doc_id", "digest").checkpoint()
    pages = repeated_pages(digests.select(_fingerprint("digest").alias("fingerprint")), slot_bits).checkpoint()
    marked = _suspects(digests, pages, slot_bits)
    groups = (
        _suspects(plain, pages, slot_bits)
        .where("suspect")
        .groupBy("digest", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("digest", "keep_id", "group_size")
    )
    alone = marked.where("not suspect").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    grouped = marked.where("suspect").join(groups, "digest").select("doc_id", "keep_id", "group_size", "digest")
    return alone.unionAll(grouped).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns: that of the largest doc_id.

    A row is known by its doc_id and text together, so of a repeated row one stays. Rows without a
    doc_id take part; one stays if no row with a doc_id has the same text.
    """
    row, digest = free_names(docs, "row", "digest")
    lower = _lower_ascii(F.coalesce(docs["text"], F.lit("")))
    rows = docs.withColumns({row: F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)), digest: F.xxhash64(F.sha2(lower, 256))})
    found = exact_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).where("kept")
    chosen = found.groupBy(F.col("doc_id").alias(row), F.xxhash64("text_sha256").alias(digest)).agg(F.count("*"))
    return one_row_each(rows, chosen, [row, digest]).select(*docs.columns)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table, and the document that stays of each."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
