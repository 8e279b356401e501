"""Token files: a corpus as compressed token ids, in order of doc_id.

A token file is a Parquet folder with a row per segment. A segment holds the ids
of whole documents, compressed by ``range_coder``, and which documents they are,
so each can be read alone, by any task. Spark commits the folder as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm import range_coder
from pickwise.llm.inputs import shuffle_parts, texts
from pickwise.llm.tokens import SLICE_BYTES, slices, tokenizer_path, word_encoder
from pickwise.session import new_run_folder
from pickwise.sources.tables import read_table

END_ID = 2

#: ``part`` and ``start``: the files' parts follow each other by doc_id, and ``start`` ids of the part come before the
#: segment. The binary columns are little-endian numbers of 32 bits, but for ``shares`` (8) and ``code`` (24).
SCHEMA = (
    "part int, start long, doc_ids array<long>, lengths array<long>, "
    "ids binary, frequencies binary, shares binary, sizes binary, checksums binary, code binary"
)


def _row(part: int, start: int, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    made = range_coder.encode(ids)
    words = made.code.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
    numbers = [x.astype("<u4").tobytes() for x in (made.ids, made.frequencies)]
    rest = [made.shares.tobytes(), *(x.astype("<u4").tobytes() for x in (made.sizes, made.checksums)), words.tobytes()]
    columns = [pa.array([part], pa.int32()), pa.array([start], pa.int64())]
    columns += [pa.array([x], pa.list_(pa.int64())) for x in (doc_ids, lengths)]
    columns += [pa.array([x], pa.binary()) for x in (*numbers, *rest)]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in SCHEMA.split(", ")])


def _segment(row: dict) -> range_coder.Segment:
    words = np.zeros((len(row["code"]) // 3, 4), np.uint8)
    words[:, :3] = np.frombuffer(row["code"], np.uint8).reshape(-1, 3)
    ids, frequencies, sizes, checksums = (np.frombuffer(row[x], "<u4") for x in ("ids", "frequencies", "sizes", "checksums"))
    shares = np.frombuffer(row["shares"], np.uint8).reshape(-1, 2)
    return range_coder.Segment(int(sum(row["lengths"])), ids, frequencies, shares, sizes, checksums, words.view("<u4").ravel())


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Write the token ids of every document, each closed by ``end_id``, to a new folder ``path``.

    Documents come in ascending order of doc_id, repeated ones by text; those without a doc_id are
    left out. A null or empty text is the closing id alone.
    """
    tokenizer = tokenizer_path(tokenizer)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        part, start = 0, 0
        doc_ids, lengths, ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        for batch in batches:
            part = batch.column(0)[0].as_py() if len(batch) else part
            seen = 0
            for texts in slices(batch.column(2), SLICE_BYTES):
                found, ends = encoder.encode(texts)
                ids = np.concatenate([ids, np.insert(found, ends, end_id).astype(np.uint32)])
                lengths = np.concatenate([lengths, np.diff(ends, prepend=0) + 1])
                doc_ids = np.concatenate([doc_ids, batch.column(1).to_numpy()[seen : seen + len(texts)]])
                seen += len(texts)
                while len(ids) >= range_coder.SEGMENT:
                    ends = np.cumsum(lengths)
                    n = max(1, int(np.searchsorted(ends, range_coder.SEGMENT, "right")))
                    yield _row(part, start, doc_ids[:n], lengths[:n], ids[: ends[n - 1]])
                    start += int(ends[n - 1])
                    doc_ids, lengths, ids = doc_ids[n:], lengths[n:], ids[ends[n - 1] :]
        if len(ids):
            yield _row(part, start, doc_ids, lengths, ids)

    ordered = texts(docs).repartitionByRange(shuffle_parts(docs), "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(compress, SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document in a folder of token files.

    ``start`` is the number of ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers. A damaged block stops the job with an error.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = range_coder.decode(_segment(row)).astype("<u4", copy=False)
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                for begin in range(0, len(ends), 1000):
                    stop = min(begin + 1000, len(ends))
                    first = ends[begin] - lengths[begin]
                    cuts = np.append(first, ends[begin:stop]) - first
                    own = ids[first : ends[stop - 1]]
                    data = pa.Array.from_buffers(
                        pa.large_binary(), stop - begin, [None, pa.py_buffer(cuts * 4), pa.py_buffer(np.ascontiguousarray(own))]
                    ).cast(pa.binary())
                    columns = [pa.array(row["doc_ids"][begin:stop], pa.int64()), pa.array(row["start"] + first + cuts[:-1])]
                    columns += [pa.array(lengths[begin:stop]), data]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.schema(SCHEMA).parquet(path)
    # A row per part, of which there are as many as the job that wrote them had tasks.
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    placed = files.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before"))
    return placed.drop("part", "before").mapInArrow(expand, "doc_id long, start long, n_tokens long, ids binary")


def write_and_read_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``documents`` table as token files, read them back, and return each document's place and CRC-32."""
    path = new_run_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
