import hashlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from pickwise.llm import golomb
from pickwise.llm.components import components
from pickwise.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, repeated_pages
from pickwise.llm.simhash_dedup import chain_budgets, drop_near_duplicates, near_duplicates, near_links
from pickwise.llm.substring_dedup import repeated_passages
from tests.llm.samples import DOCUMENTS, document_rows, invented, lower_ascii, odd_texts


def test_golomb_round_trip():
    draw = np.random.default_rng(1)
    for n in (0, 1, 2, 1000):
        values = np.unique(draw.integers(0, 1 << 40, n))
        assert (golomb.decode(golomb.encode(values, 1 << 40)) == values).all()
    values = np.unique(draw.integers(0, 1 << 40, 100_000))
    assert len(golomb.encode(values, 1 << 40)) * 8 < 27 * len(values)  # 40 bits each without the code


def test_exact_duplicates_match_plain_grouping(odd):
    texts = [*odd_texts(), odd_texts()[0]]
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[lower_ascii(text)].append(doc_id)
    want = sorted(
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )
    for slot_bits in (15, 26):  # with few slots nearly all texts are compared
        assert sorted(map(tuple, exact_duplicates(odd, slot_bits).collect())) == want


def test_every_repeated_fingerprint_is_marked(spark):
    values = [5, 5, 1 << 39, (1 << 39) + 1, (1 << 40) - 1, (1 << 40) - 1, 7]
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(3)
    marked = set()
    for page, bits in repeated_pages(rows, 20).collect():
        marked |= {page * 32768 + int(i) for i in np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8)))}
    assert marked == {5 >> 20, ((1 << 40) - 1) >> 20}


def test_dropping_keeps_columns(odd, none):
    kept = drop_exact_duplicates(odd.dropDuplicates())
    assert kept.columns == odd.columns
    assert kept.where("doc_id in (0, 2, 3, 4, 1000)").count() == 2
    assert drop_exact_duplicates(none).count() == drop_near_duplicates(none).count() == 0
    assert drop_near_duplicates(odd).columns == odd.columns


def test_dropping_takes_rows_as_they_are(odd):
    texts = [*odd_texts(), odd_texts()[0], (None, "no id")]
    largest = {}
    for doc_id, text in texts:
        largest[lower_ascii(text)] = max(-1 if doc_id is None else doc_id, largest.get(lower_ascii(text), -1))
    rows = drop_exact_duplicates(odd.unionAll(odd.where("doc_id is null"))).collect()
    assert sorted((lower_ascii(r["text"]), -1 if r["doc_id"] is None else r["doc_id"]) for r in rows) == sorted(largest.items())
    root = plain_components({10**6 if i is None else i: plain_simhash(text) for i, text in texts}, 3)
    rows = drop_near_duplicates(odd.unionAll(odd.where("doc_id is null"))).collect()
    assert sorted(10**6 if r["doc_id"] is None else r["doc_id"] for r in rows) == sorted(set(root.values()))


def plain_simhash(text):
    words = lower_ascii(text).encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    votes = [sum(xxhash.xxh64_intdigest(r, 42) >> b & 1 for r in runs) for b in range(64)]
    return sum(1 << b for b in range(64) if 2 * votes[b] > len(runs))


def plain_components(prints, distance):
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_match_all_pairs(odd):
    prints = {i: plain_simhash(text) for i, text in odd_texts()}
    root = plain_components(prints, 3)
    want = {(i, f"{p:016x}", root[i]) for i, p in prints.items()}
    assert set(map(tuple, near_duplicates(odd).collect())) == want
    assert root[3] == root[5] == 3  # texts without words are linked


def test_text_fingerprint_hash_is_sparks(spark):
    text = "made up text"
    row = spark.createDataFrame([(text,)], "t string").selectExpr("xxhash64(t)").first()
    assert row[0] % 2**64 == xxhash.xxh64_intdigest(text.encode(), 42)


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_links_join_all_that_is_near(spark, distance):
    draw = np.random.default_rng(distance)
    values = {int(v) for v in draw.integers(-(1 << 62), 1 << 62, 60)}
    for v in list(values):
        for _ in range(4):
            for bit in draw.choice(63, draw.integers(1, distance + 3), replace=False):
                v ^= 1 << int(bit)
            values.add(v)
    prints = dict(enumerate(sorted(values)))
    rows = spark.createDataFrame([(v, i) for i, v in prints.items()], "fingerprint long, id long")
    got = {i: i for i in prints} | dict(map(tuple, components(near_links(rows, distance)).collect()))
    assert got == plain_components({i: v % 2**64 for i, v in prints.items()}, distance)
    assert (np.diff(chain_budgets(distance)) >= 0).all()


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (200, 150), (150, 100)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 61)} | {101: 100, 150: 100, 200: 100}


def plain_passages(texts, window=13):
    words = {i: (text or "").encode().split() for i, text in texts}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at : at + window]), i)
    result = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - window + 1) if first[tuple(own[at : at + window])] < i for k in range(window)}
        result[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    return result


def test_repeated_passages_match_plain_windows(spark, none):
    texts = odd_texts()
    shared = invented(40, 9)
    texts += [(i * 700 + 20, f"{invented(15, i)} {shared} {invented(20, i + 50)}") for i in range(30)]
    docs = spark.createDataFrame(document_rows(texts), DOCUMENTS).repartition(5)
    rows = repeated_passages(docs).collect()
    got = {r["doc_id"]: (r["n_words"], sum(x["end"] - x["begin"] for x in r["removed"]), r["kept_text"]) for r in rows}
    assert got == plain_passages(texts)
    assert all(a["end"] < b["begin"] for r in rows for a, b in zip(r["removed"], r["removed"][1:]))
    assert repeated_passages(none).count() == 0


def test_repeated_rows_do_not_remove_each_other(odd):
    rows = [r for r in repeated_passages(odd).collect() if r["doc_id"] == 0]
    assert len(rows) == 2 and not rows[0]["removed"] and not rows[1]["removed"]
