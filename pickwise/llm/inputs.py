"""What every operator of this subpackage reads: an id and a whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Rows that Spark reads, and hands to Python, at once. Its defaults suit short rows; whole texts are long.
BATCHES = {"spark.sql.parquet.columnarReaderBatchSize": 512, "spark.sql.execution.arrow.maxRecordsPerBatch": 1000}


def expect_long_rows(spark: SparkSession) -> None:
    """Have the session handle fewer rows at once, so that whole texts need less memory in each task."""
    for name, rows in BATCHES.items():
        if not 0 < int(spark.conf.get(name)) <= rows:
            spark.conf.set(name, rows)


def texts(docs: DataFrame, *others: str, without_id: bool = False) -> DataFrame:
    """``doc_id`` and ``text`` of each document, and the columns named; a null text becomes "".

    Rows without a doc_id can't be reported and are left out, unless ``without_id`` is set. Every
    other column is dropped, so none can clash with the names an operator adds.
    """
    columns = [docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text")]
    named = docs if without_id else docs.where(docs["doc_id"].isNotNull())
    return named.select(*columns, *(docs[name] for name in others))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The ``names``, each with as many underscores before it as it takes to differ from all columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        free.append(name)
    return free


def one_row_each(rows: DataFrame, chosen: DataFrame, key: list[str]) -> DataFrame:
    """One of the ``rows`` for each ``key`` in ``chosen``, which has the columns of ``key`` and last how many rows have it.

    Only rows with a repeated key are gathered to pick one.
    """
    chosen = chosen.checkpoint()
    times = F.col(chosen.columns[-1])
    once = rows.join(chosen.where(times == 1), key, "left_semi")
    return once.unionAll(rows.join(chosen.where(times > 1), key, "left_semi").dropDuplicates(key))


def shuffle_parts(df: DataFrame) -> int:
    """How many ways the session splits a shuffle: its measure of how large the data are."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucket(column: str | Column, parts: int) -> Column:
    """A column's hash bucket from 0 to ``parts`` - 1."""
    return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
