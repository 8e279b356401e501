"""Shuffles rows uniformly into shards whose sizes differ by one row at most.

How many rows each source part gives to each shard is drawn first, from the
distribution that a uniform shuffle of all rows has (multivariate hypergeometric).
Each part then permutes its own rows and deals them out by those counts, and each
shard permutes what it gets. No task sees more than one part of the rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm.inputs import bucket, shuffle_parts, texts
from pickwise.sources.tables import read_table


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each part sends to each shard: sums are ``rows`` by part and at most one apart by shard."""
    draw = np.random.default_rng(seed)
    total = sum(rows)
    room = np.full(shards, total // shards, np.int64)
    room[draw.permutation(shards)[: total % shards]] += 1
    matrix = np.zeros((len(rows), shards), np.int64)
    for part, n in enumerate(rows):
        matrix[part] = draw.multivariate_hypergeometric(room, n, method="marginals")
        room -= matrix[part]
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Shard sizes differ by one at most, so with fewer rows than shards some stay empty. ``rows`` is
    read more than once, so checkpoint it if it is costly. The same rows, seed and number of
    shuffle partitions give the same result. Columns of these two names are replaced.
    """
    rows = rows.drop("shard", "slot")
    parts = shuffle_parts(rows)
    # Kept whole in one column, the rows' own columns can't clash with those added here.
    own = rows.select(F.struct(*rows.columns).alias("row"))
    split = own.withColumn("part", bucket("row", parts)).withColumn("lot", F.xxhash64(F.lit(seed), "row"))
    counts = {row["part"]: row["count"] for row in split.groupBy("part").count().collect()}  # a row per part
    matrix = communication_matrix([counts.get(part, 0) for part in range(parts)], shards, seed)
    ends = rows.sparkSession.createDataFrame(
        [(part, row) for part, row in enumerate(matrix.cumsum(axis=1).tolist())], "part int, ends array<long>"
    )
    turn = F.row_number().over(Window.partitionBy("part").orderBy("lot")) - 1
    shard = sum(((F.col("turn") >= F.col("ends")[i]).cast("int") for i in range(shards - 1)), F.lit(0))
    dealt = split.withColumn("turn", turn).join(ends, "part").select("row", shard.alias("shard")).checkpoint()

    # A shard's random order is ranked in pieces: by the piece first, then within it.
    again = dealt.withColumn("lot", F.xxhash64(F.lit(seed + 1), "row"))
    again = again.withColumn("piece", F.pmod(F.shiftright("lot", 20), F.lit(parts)).cast("int"))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    firsts = again.groupBy("shard", "piece").agg(F.count("*").alias("n"))
    firsts = firsts.select("shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    nth = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("lot")) - 1
    ranked = again.withColumn("nth", nth).join(firsts, ["shard", "piece"])
    return ranked.select("row.*", "shard", (F.col("first") + F.col("nth")).alias("slot"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, size, text_crc32): UTF-8 bytes of the text and one for its end, and its CRC-32. Null is empty."""
    return texts(docs).select("doc_id", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32("text").alias("text_crc32"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table shuffled into 16 shards of equal row counts.

    ``law`` names what holds for the shards; ``grown_shard`` is null because the shuffle is drawn
    anew for another number of shards.
    """
    sizes = document_sizes(read_table(spark, data_dir, "documents")).checkpoint()
    return shuffle_into_shards(sizes).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
