"""The whole pipeline on made-up documents with odd rows, and the columns that its stages pass on."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pickwise.llm.packing import pack
from pickwise.llm.sharding import shuffle_into_shards
from tests.llm.samples import invented, odd_texts

#: Columns of a user's own, with names that stages might use themselves.
OWN = ["_id", "_text", "_found", "row", "digest", "found", "page", "suspect", "n", "part", "item", "Row"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [*odd_texts(), odd_texts()[0], (None, "no id"), (None, "no id"), *((i, invented(80, i)) for i in range(6000, 6060))]
    passage = invented(40, 77)
    texts += [(7000, passage), (7001, invented(30, 78) + " " + passage)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    docs = docs.withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in OWN[:-1]})
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(6000, 6060)] + [(14, 0, 0), (None, 0, 0), (9, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None), (None, "x")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_pass_rows_on_unchanged(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = set(map(tuple, docs.collect()))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        found = list(map(tuple, kept.collect()))
        assert found and set(found) <= rows
        assert sum(r[0] == 6001 for r in found) == 1


def test_the_pipeline_packs_what_it_keeps(spark, folder):
    placed = corpus_pipeline.run(spark, folder).collect()
    ids = [r["doc_id"] for r in placed if r["piece"] == 0]
    assert len(ids) == len(set(ids)) and {7000, 7001}.isdisjoint(ids) and len({6000 + i for i in range(60)} & set(ids)) > 50
    used = {}
    for row in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == used.get(row["sequence_id"], 0)
        used[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(used.values()) <= 2048


def test_placing_rows_keeps_their_columns(spark):
    rows = spark.range(50).selectExpr("id % 7 + 1 as length", *(f"id as `{name}`" for name in OWN[:-1] + ["nth", "place", "lot", "turn", "ends"]))
    for placed, added in ((pack(rows, 20), ["sequence_id", "offset"]), (shuffle_into_shards(rows, 3), ["shard", "slot"])):
        assert placed.columns == rows.columns + added
        assert sorted(map(tuple, placed.select(rows.columns).collect())) == sorted(map(tuple, rows.collect()))
