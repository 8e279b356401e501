"""Near-duplicates by SimHash, with pigeonring candidates.

A fingerprint's eight bytes form a ring. If two fingerprints differ in d bits,
some chain of bytes, started at the right place, never holds more than its share
of the d at any length. For 3 bits that chain begins with two equal bytes and has
at most one differing bit in the next three, so two of those are equal as well:
fingerprints meet only if four bytes agree, and most that meet fail the chain's
later budgets before their whole distance is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.components import components
from pickwise.llm.inputs import free_names, one_row_each, texts
from pickwise.sources.tables import read_table

BYTES = 8
SEED = 42
NO_ID = (1 << 63) - 1  # stands for a missing doc_id, after all others


def _simhash(words: list[bytes], shingle: int) -> bytes:
    from xxhash import xxh64_digest

    if not words:
        return bytes(BYTES)
    runs = [words[i:] for i in range(min(shingle, len(words)))]
    hashes = b"".join([xxh64_digest(x, SEED) for x in map(b" ".join, zip(*runs))])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, BYTES)
    votes = np.zeros(64, np.int64)
    for begin in range(0, len(rows), 1 << 16):
        votes += np.unpackbits(rows[begin : begin + (1 << 16)], axis=1).sum(axis=0, dtype=np.uint32)
    return np.packbits(votes * 2 > len(rows)).tobytes()


def fingerprints(docs: DataFrame, shingle: int = 3, *others: str) -> DataFrame:
    """(doc_id, fingerprint) and the columns named: the 64-bit SimHash of each text's word shingles, repeats included.

    A-Z is lower-cased and words end at ASCII white space. A text of fewer words than ``shingle``
    is one shingle; one without words has the fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(text: pa.Array) -> pa.Array:
        lower = pc.ascii_lower(text).cast(pa.large_binary())
        codes = b"".join([_simhash(x.as_py().split(), shingle) for x in lower])
        return pa.array(np.frombuffer(codes, ">i8").astype(np.int64))

    return texts(docs, *others).select("doc_id", simhash("text").alias("fingerprint"), *others)


def chain_budgets(distance: int) -> np.ndarray:
    """Most differing bits that a chain of 1, 2, ... 8 bytes may hold."""
    return np.arange(1, BYTES + 1) * distance // BYTES


def _keys(distance: int) -> list[tuple[int, ...]]:
    """Bytes that agree in every pair within ``distance``: for each start the chain's equal bytes and,
    where the budget is one bit, all but one of the next ones."""
    budget = chain_budgets(distance)
    equal, single = int((budget == 0).sum()), int((budget == 1).sum())
    if not equal or distance < 1:
        raise ValueError("the distance must be from 1 to 7 bits")
    chains = [tuple(range(equal)) + tuple(i for i in range(equal, equal + single) if i != left) for left in range(equal, equal + single)]
    return [tuple((start + i) % BYTES for i in chain) for start in range(BYTES) for chain in chains]


def _links(prints: np.ndarray, ids: np.ndarray, start: int, left: int, distance: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one key whose chain from byte ``start`` keeps every budget, and
    no more links than it takes to join them.

    The chain's byte number ``left`` is not in the key, but differs in one bit at most. So a
    fingerprint is only compared with those that have one of nine values there, and these keep the
    budgets of no bit and of one.
    """
    budget = chain_budgets(distance)
    longest = [n for n in range(1, BYTES + 1) if budget[n - 1] > 1 and (n == BYTES or budget[n] > budget[n - 1])]
    ring = prints << np.uint64(8 * start) | prints >> np.uint64(-8 * start % 64)
    byte = (ring >> np.uint64(56 - 8 * left)).astype(np.uint8)
    order = np.argsort(byte, kind="stable")
    ring, ids, byte = ring[order], ids[order], byte[order]
    values, begins = np.unique(byte, return_index=True)
    rows = {int(value): np.arange(a, b) for value, a, b in zip(values, begins, [*begins[1:], len(byte)])}
    parent, found = np.arange(len(ring)), []
    for value, own in rows.items():
        nearby = [rows[value ^ 1 << bit] for bit in range(8) if value >> bit & 1 and value ^ 1 << bit in rows]
        pool = np.concatenate([*nearby, own])
        codes = ring[pool]
        for j, end in zip(own, range(len(pool) - len(own), len(pool))):
            near, apart = pool[:end], codes[:end] ^ ring[j]
            for length in longest:
                kept = np.bitwise_count(apart >> np.uint64(64 - 8 * length)) <= budget[length - 1]
                near, apart = near[kept], apart[kept]
            if len(near):
                roots = parent[near]
                while (roots != parent[roots]).any():
                    roots = parent[roots]
                parent[near] = roots
                groups, first = np.unique(roots, return_index=True)
                found += [(int(ids[j]), int(ids[i])) for i in near[first]]
                parent[groups] = j
    return found


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints, from which each component can be put together.

    ``prints`` has ``fingerprint`` and ``id``, both BIGINT. A key's fingerprints are compared in one
    task and give at most one link each.
    """
    keys = _keys(distance)
    per_start, equal = len(keys) // BYTES, int((chain_budgets(distance) == 0).sum())
    byte = [F.shiftrightunsigned("fingerprint", 56 - 8 * i).bitwiseAND(255) for i in range(BYTES)]
    codes = []
    for n, chain in enumerate(keys):
        code = F.lit(n).cast("long")
        for i in chain:
            code = F.shiftleft(code, 8).bitwiseOR(byte[i])
        codes.append(code)
    met = prints.select(F.explode(F.array(*codes)).alias("key"), "fingerprint", "id")
    length = len(keys[0])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, code, ids = (np.zeros(0, np.int64) for _ in range(3))

        def groups(end: int) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(key[:end], prepend=-1, append=-1))
            found = []
            for i in np.flatnonzero(np.diff(cuts) > 1):
                a, b = cuts[i], cuts[i + 1]
                start, chain = divmod(int(key[a] >> (8 * length)), per_start)
                found += _links(code[a:b].view(np.uint64), ids[a:b], start, equal + chain, distance)
            links = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

        for batch in batches:
            key, code, ids = (np.concatenate([x, batch.column(i).to_numpy()]) for i, x in enumerate((key, code, ids)))
            if len(key):
                end = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
                yield groups(end)
                key, code, ids = key[end:], code[end:], ids[end:]
        if len(key):
            yield groups(len(key))

    return met.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Fingerprints link at ``distance`` or fewer differing bits; component_id is the smallest doc_id
    that links reach, the document itself included. Documents without words have the fingerprint
    zero and are linked like any other. An empty table gives no rows.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    roots = components(near_links(distinct, distance))
    classes = distinct.join(roots, distinct["id"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "id").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of each component, that of the smallest doc_id, with all its columns.

    A row is known by its doc_id and text together, so of a repeated row one stays. Rows without a
    doc_id take part and come last.
    """
    row, digest = free_names(docs, "row", "digest")
    key = {row: F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)), digest: F.xxhash64(F.coalesce(docs["text"], F.lit("")))}
    keyed = docs.withColumns(key)
    rows = keyed.select(F.col(row).alias("doc_id"), "text", F.col(digest).alias("digest"))
    counted = fingerprints(rows, shingle, "digest").groupBy("fingerprint", "doc_id", "digest").agg(F.count("*").alias("n"))
    prints = counted.groupBy("fingerprint").agg(F.min(F.struct("doc_id", "digest", "n")).alias("first")).checkpoint()
    roots = components(near_links(prints.select("fingerprint", F.col("fingerprint").alias("id")), distance))
    joined = prints.join(roots, prints["fingerprint"] == roots["node"], "left")
    firsts = joined.groupBy(F.coalesce("root", "fingerprint")).agg(F.min("first").alias("first"))
    chosen = firsts.select(F.col("first.doc_id").alias(row), F.col("first.digest").alias(digest), "first.n")
    return one_row_each(keyed, chosen, [row, digest]).select(*docs.columns)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash components of the ``documents`` table: 3-word shingles, 3 bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
