"""Exact token counts of a corpus, from a histogram of encoded lengths.

Documents are summed up by encoded length, so the table that answers every
later question has one row per distinct length, whatever the corpus holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm.tokens import token_count
from pickwise.sources.tables import read_table


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Documents per encoded length: (n_tokens, documents). Null and empty texts have length 0.

    An empty table gives an empty histogram; repeated rows count each time, and rows without a
    doc_id count too.
    """
    lengths = docs.select(token_count(F.coalesce(docs["text"], F.lit("")), tokenizer).alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What a context limit of each length in the histogram keeps, from running sums over it.

    For a limit of ``n_tokens``: ``documents`` of exactly that length, ``documents_within`` and
    ``share_within`` (documents no longer than it; the shortest length whose share reaches q is the
    exact q-quantile), ``documents_cut`` (longer ones), ``total_tokens`` of documents within it,
    and ``kept_tokens``, the corpus total when every longer document is cut there. The window
    runs over one row per distinct length, which the longest text bounds.
    """
    within = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = histogram.select(
        "n_tokens",
        "documents",
        F.sum("documents").over(within).alias("documents_within"),
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("documents_cut"),
        F.sum(F.col("n_tokens") * F.col("documents")).over(within).alias("total_tokens"),
    )
    everything = F.col("documents_within") + F.col("documents_cut")
    return sums.withColumn("share_within", F.col("documents_within") / everything).withColumn(
        "kept_tokens", F.col("total_tokens") + F.col("n_tokens") * F.col("documents_cut")
    )


def kept_at(totals: DataFrame, limit: int) -> int:
    """The corpus total when documents are cut at ``limit`` tokens, for any limit from 0 on."""
    below = F.col("n_tokens") <= limit
    row = totals.agg(
        F.max(F.when(below, F.struct("n_tokens", "total_tokens", "documents_cut"))).alias("last"),
        F.sum("documents").alias("documents"),
    ).first()
    if row["last"] is None:
        return limit * (row["documents"] or 0)
    return row["last"]["total_tokens"] + limit * row["last"]["documents_cut"]


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the ``documents`` table for every context limit at which they change."""
    return context_totals(length_histogram(read_table(spark, data_dir, "documents")))
