"""Finds benchmark passages in documents by a prefix-filtered join.

A benchmark item is a set of windows of consecutive words. A document can only
hold a window if it holds the window's rarest word, so documents are joined with
windows on that word alone, with words ranked by how often the whole corpus uses
them. A match's position then tells where the window would lie; it must fit in
the document and agree word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.inputs import free_names, texts
from pickwise.sources.tables import read_table

WINDOW = 13
INDEX_BYTES = 64 << 20  # benchmark text whose windows are sent to every task at once

# ASCII characters that are no letters or digits end a word; A-Z is lower-cased.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str) -> list[bytes]:
    """A text's words: runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.encode().translate(_FOLD).split()


def word_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often all documents use each word of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(filter(vocabulary.__contains__, words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"])

    counts = texts(docs).select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row["word"]): row["n"] for row in counts.collect()}  # as many rows as the vocabulary at most


def window_index(items: list[tuple[int, list[bytes]]], frequency: dict[bytes, int], window: int = WINDOW) -> dict:
    """Windows by their rarest word: word -> [(its place in the window, the window, the items with it)]."""
    owners = defaultdict(set)
    for item_id, own in items:
        for begin in range(max(1, len(own) - window + 1) if own else 0):
            owners[tuple(own[begin : begin + window])].add(item_id)
    index = defaultdict(list)
    for each, ids in owners.items():
        rarest = min(each, key=lambda word: (frequency.get(word, 0), word))
        if frequency.get(rarest, 0):
            index[rarest].append((each.index(rarest), list(each), sorted(ids)))
    return dict(index)


def find_windows(text: Column | str, index: dict) -> Column:
    """``n_words`` of a text and its ``spans``: item_id, first word and end of each run of words that an
    item's windows cover, in order."""

    @F.arrow_udf("struct<n_words:long,spans:array<struct<item_id:long,begin:long,end:long>>>")
    def find(batch: pa.Array) -> pa.Array:
        counts, spans = [], []
        for text in batch:
            own = words(text.as_py())
            n = len(own)
            hits = []
            for at in [i for i, word in enumerate(own) if word in index]:
                for place, window, items in index[own[at]]:
                    begin = at - place
                    end = begin + len(window)
                    if begin >= 0 and end <= n and own[begin:end] == window:
                        hits += [(item, begin, end) for item in items]
            runs: list[dict] = []
            for item, begin, end in sorted(set(hits)):
                if runs and runs[-1]["item_id"] == item and begin <= runs[-1]["end"]:
                    runs[-1]["end"] = end
                else:
                    runs.append({"item_id": item, "begin": begin, "end": end})
            counts.append(n)
            spans.append(runs)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("begin", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(spans, kind)], ["n_words", "spans"])

    return find(text)


def passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> Column:
    """``n_words`` and ``spans`` of each row of ``docs``: where its text holds windows of ``benchmark`` items.

    ``benchmark`` has item_id and text; an item of fewer words than ``window``, but not none, is one
    window. Null texts have no words; items without an id are left out. The benchmark is read in
    blocks of up to 64 MB of text, and the documents' words are counted once for each block.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // INDEX_BYTES
    parts = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        listed = [(row["item_id"], words(row["text"])) for row in own.toLocalIterator()]
        index = window_index(listed, word_frequencies(docs, {w for _, ws in listed for w in ws}), window)
        parts.append(find_windows(F.coalesce(docs["text"], F.lit("")), index))
    if blocks == 1:
        return parts[0]
    return F.struct(parts[0]["n_words"].alias("n_words"), F.concat(*(part["spans"] for part in parts)).alias("spans"))


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, spans) of every document: where it holds windows of ``benchmark`` items."""
    plain = texts(docs)
    return plain.select("doc_id", passages(plain, benchmark, window).alias("found")).select("doc_id", "found.*")


def _words_hit(spans: str) -> Column:
    """How many words of a text its spans cover."""
    hit = F.size(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["begin"], s["end"] - 1)))))
    return F.when(F.size(spans) > 0, hit).otherwise(0).cast("long")


def _substantial(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: n_words, n_hit (words inside benchmark windows), n_items, items_sha256, contaminated.

    A document is contaminated if windows cover at least one in 20 of its words. ``items_sha256``
    is of the items' ids, sorted as strings and joined by commas; without items, of the empty text.
    """
    items = F.array_sort(F.transform(F.array_distinct(F.col("spans.item_id")), lambda i: i.cast("string")))
    counted = benchmark_spans(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        _words_hit("spans").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
    )
    return counted.withColumn("contaminated", _substantial(F.col("n_hit"), F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows whose text isn't contaminated, with all their columns; a doc_id isn't needed."""
    (found,) = free_names(docs, "found")
    marked = docs.withColumn(found, passages(docs, benchmark))
    return marked.where(~_substantial(_words_hit(f"{found}.spans"), F.col(f"{found}.n_words"))).select(*docs.columns)


def decontaminate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document in ``documents`` lies in passages of the ``benchmark`` table."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
