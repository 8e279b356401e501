"""Prepares a text corpus for training: each stage works on all that the one before it kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pickwise.llm.decontamination import drop_contaminated
from pickwise.llm.exact_dedup import drop_exact_duplicates
from pickwise.llm.inputs import expect_long_rows
from pickwise.llm.packing import packed_documents
from pickwise.llm.quality import drop_low_quality
from pickwise.llm.simhash_dedup import drop_near_duplicates
from pickwise.session import checkpoint_root
from pickwise.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` accepts."""
    expect_long_rows(spark)
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    expect_long_rows(spark)
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash component: 3-word shingles, 3 bits."""
    expect_long_rows(spark)
    return drop_near_duplicates(docs, shingle=3, distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a substantial share of ``benchmark`` passages."""
    expect_long_rows(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in 2048-token training sequences, those without a doc_id included."""
    expect_long_rows(spark)
    return packed_documents(docs, without_id=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_of_equals),
    ("near dedup", keep_one_of_similar),
    ("benchmark decontamination", keep_uncontaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written below the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/pickwise/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
