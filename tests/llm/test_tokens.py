import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pickwise.llm.packing import best_two_fit, document_pieces, pack, packed_documents
from pickwise.llm.sharding import communication_matrix, document_sizes, shuffle_into_shards
from pickwise.llm.token_lengths import context_totals, kept_at, length_histogram
from pickwise.llm.tokens import WordEncoder, slices
from tests.llm.samples import invented, odd_texts


def plain_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_file(vocabulary)
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_encoder_gives_the_tokenizers_ids(vocabulary):
    texts = [text for _, text in odd_texts()] + ["a,b c!! d.\n", "x <|startoftext|>, y", "ªº á. É!!", "don't. 'tis, we'll"]
    texts += [invented(50, i) for i in range(20)]
    ids, ends = WordEncoder(vocabulary).encode(pa.array(texts))
    got = [x.tolist() for x in np.split(ids, ends[:-1])]
    assert got == plain_ids(vocabulary, texts)


def test_slices_of_a_batch_give_the_same_ids(vocabulary):
    texts = [text for _, text in odd_texts()] * 3
    encoder = WordEncoder(vocabulary)
    parts = list(slices(pa.array(texts), 1000))
    assert len(parts) > 5
    got = [x.tolist() for part in parts for ids, ends in [encoder.encode(part)] for x in np.split(ids, ends[:-1])]
    assert got == plain_ids(vocabulary, texts)


def test_histogram_answers_every_limit(odd, none, vocabulary):
    lengths = [len(x) for x in plain_ids(vocabulary, [*(text for _, text in [*odd_texts(), odd_texts()[0]]), "no id"])]
    histogram = length_histogram(odd, vocabulary)
    assert dict(map(tuple, histogram.collect())) == Counter(lengths)
    totals = context_totals(histogram)
    for row in totals.collect():
        limit = row["n_tokens"]
        assert row["kept_tokens"] == sum(min(n, limit) for n in lengths)
        assert row["total_tokens"] == sum(n for n in lengths if n <= limit)
        assert row["documents_within"] == sum(n <= limit for n in lengths)
        assert row["documents_cut"] == sum(n > limit for n in lengths)
        assert row["share_within"] == pytest.approx(row["documents_within"] / len(lengths))
    assert [kept_at(totals, n) for n in (0, 5, 10**6)] == [sum(min(x, n) for x in lengths) for n in (0, 5, 10**6)]
    assert context_totals(length_histogram(none, vocabulary)).count() == 0


def test_best_two_fit_packs_everything_tightly():
    draw = random.Random(3)
    counts = Counter(min(100, int(draw.expovariate(0.04)) + 1) for _ in range(5000))
    left, bins = Counter(counts), 0
    for packed, repeats in best_two_fit(counts, 100):
        assert sum(length * n for length, n in packed.items()) <= 100
        for length, n in packed.items():
            left[length] -= n * repeats
        bins += repeats
    assert not any(left.values())
    assert bins <= 1 + sum(length * n for length, n in counts.items()) // 100 * 1.002 + 1


def test_the_shortest_makes_way_for_two():
    # Greedily 60 + 30 leaves 10; 25 and 15 fill the gap of 40 exactly.
    assert best_two_fit({60: 1, 30: 1, 25: 1, 15: 1}, 100)[0] == ({60: 1, 25: 1, 15: 1}, 1)
    assert best_two_fit({60: 1, 30: 1, 20: 1}, 100)[0][0] == {60: 1, 30: 1}  # 20 can't be taken twice


def check_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_packed_documents_hold_every_id(odd, none, vocabulary):
    texts = [*odd_texts(), odd_texts()[0]]
    want = Counter()
    for (doc_id, _), ids in zip(texts, plain_ids(vocabulary, [text for _, text in texts])):
        ids = [*ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            own = ids[start : start + 2048]
            want[doc_id, piece, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes())] += 1
    rows = packed_documents(odd, tokenizer=vocabulary).collect()
    assert Counter(tuple(r)[:5] for r in rows) == want
    tokens = sum(r["length"] for r in rows)
    assert check_sequences(rows, 2048) <= tokens // 2048 + 2
    assert packed_documents(none, tokenizer=vocabulary).count() == 0
    assert document_pieces(none, tokenizer=vocabulary).columns == ["doc_id", "piece", "start", "length", "ids"]


def test_documents_without_an_id_can_be_packed(odd, vocabulary):
    rows = packed_documents(odd, tokenizer=vocabulary, without_id=True).collect()
    assert [r["start"] for r in rows if r["doc_id"] is None] == [0]


def test_pack_with_ties_and_other_columns(spark):
    items = spark.range(3000).selectExpr("id % 7 as key", "1 + id % 50 as length", "'x' as sequence_id")
    rows = pack(items, 64).collect()
    assert len(rows) == 3000 and rows[0].__fields__ == ["key", "length", "sequence_id", "offset"]
    assert check_sequences(rows, 64) <= sum(r["length"] for r in rows) / 64 * 1.02


def test_communication_matrix_has_exact_sums():
    matrix = communication_matrix([5, 0, 1000, 37], 16, 1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 1000, 37]
    assert set(matrix.sum(axis=0).tolist()) == {1042 // 16, 1042 // 16 + 1}


def test_shards_are_even_gapless_and_shuffled(spark, odd, none):
    rows = shuffle_into_shards(spark.range(5003).selectExpr("id", "'x' as shard"), 16).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append((row["slot"], row["id"]))
    assert sorted(slots) == list(range(16)) and {len(x) for x in slots.values()} == {312, 313}
    for own in slots.values():
        own.sort()
        assert [slot for slot, _ in own] == list(range(len(own)))
        assert abs(np.corrcoef(*np.array(own).T)[0, 1]) < 0.25
    # Each shard takes its share of every part of the input.
    low = [sum(i < 2500 for _, i in own) for own in slots.values()]
    assert 110 < min(low) and max(low) < 205
    sizes = document_sizes(odd)
    assert shuffle_into_shards(sizes).count() == sizes.count() == len(odd_texts()) + 1
    assert sizes.where("doc_id = 3").first()[1:] == (1, 0)
    assert shuffle_into_shards(document_sizes(none)).count() == 0
