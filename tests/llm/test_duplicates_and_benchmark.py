from __future__ import annotations

import random
from collections import Counter

import numpy as np
import xxhash
from made_up_prose import prose
from pyspark.sql import functions as F

from sparkwright.llm import simhash_dedup
from sparkwright.llm.decontaminate import RADIUS, SIMILARITY, BenchmarkIndex, benchmark_matches, without_benchmark
from sparkwright.llm.fingerprints import close_fingerprints, fingerprint
from sparkwright.llm.shingles import shingled
from sparkwright.llm.simhash_dedup import components, fingerprint_links, linked, near_duplicates, simhash, without_near_duplicates


def _groups(prints, radius):
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
    label = np.arange(len(prints))
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return label
        label = new


def _clumps(n, seed=1):
    draw = np.random.default_rng(seed)
    prints = draw.integers(0, 1 << 63, max(1, n // 20), dtype="u8")[draw.integers(0, max(1, n // 20), n)]
    for i in range(n):
        for b in draw.integers(0, 64, draw.integers(0, 5)):
            prints[i] ^= np.uint64(1 << int(b))
    return np.unique(prints)


def test_simhash_equals_plain_votes():
    text = "A b\tC d É x  a B c"
    words = "a b c d É x a b c".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash(text.encode(), 3) == expected
    assert simhash(b"One", 3) == xxhash.xxh64_intdigest("one", 42)
    assert simhash(None, 3) == simhash(b" \n", 3) == 0


def test_bit_sliced_links_equal_all_pairs():
    for n, radius in ((1, 2), (2, 2), (400, 2), (300, 3), (200, 0)):
        prints = _clumps(n, n)
        assert (linked(prints, radius) == _groups(prints, radius)).all()


def test_links_and_components_also_with_crowded_keys(spark, monkeypatch):
    prints = np.sort(_clumps(300).view("i8"))
    expected = _groups(prints.view("u8"), 2)
    table = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    for together in (2048, 3):
        monkeypatch.setattr(simhash_dedup, "TOGETHER", together)
        roots = {r["node"]: r["root"] for r in components(fingerprint_links(table, 2)).collect()}
        assert [roots.get(int(p), int(p)) for p in prints] == [int(prints[g]) for g in expected]


def test_near_duplicates_of_odd_documents(odd_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert group[9] == 1 and group[3] == group[6] == 2 and group[7] == 7
    kept = [r["doc_id"] for r in without_near_duplicates(odd_docs.withColumn("_p", F.lit(1))).collect()]
    assert sorted(kept, key=lambda d: d or 0) == [None, 1, 2, 5, 7, 8, 10]
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_benchmark_items_are_found_exact_and_near(spark, odd_docs):
    item, other = prose(50, 30), prose(51, 25)
    near = item.split()
    near[0] = "changed"
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "")], "item_id long, text string")
    docs = odd_docs.unionByName(spark.createDataFrame([
        (20, f"{prose(60, 50)} {item.upper()}. {prose(61, 50)}"), (21, f"{prose(62, 50)} {' '.join(near)} {prose(63, 9)}"),
        (22, " ".join(item.split()[:15])), (23, other)], "doc_id long, text string"))
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in benchmark_matches(docs, benchmark).collect()}
    assert set(found) == {(20, 1), (21, 1), (23, 2)} and found[20, 1] == 1
    left = without_benchmark(docs.withColumn("item_id", F.lit("x")), benchmark)
    assert left.count() == docs.count() - 3 and left.columns == ["doc_id", "text", "item_id"]
    assert without_benchmark(docs, benchmark.limit(0)).count() == docs.count()


def _votes(hashes):
    return sum(1 << b for b in range(64) if sum(int(h) >> b & 1 for h in hashes) * 2 > len(hashes))


def _all_windows(texts, items):
    """Every item's best window in every text, without an index."""
    def parts(all_texts):
        found = shingled([t.encode() for t in all_texts], 5)
        return [found.hashes[a:b].tolist() for a, b in zip(found.bounds, found.bounds[1:])]

    out = {}
    for row, text in enumerate(parts(texts)):
        for i, item in enumerate(parts(items)):
            n = min(len(item), len(text))
            for at in range(len(text) - n + 1) if n else ():
                window = text[at:at + n]
                shared = (Counter(window) & Counter(item)).total()
                similarity = shared / (n + len(item) - shared)
                if similarity >= SIMILARITY and (_votes(window) ^ _votes(item)).bit_count() <= RADIUS:
                    out[row, i] = max(similarity, out.get((row, i), 0))
    return out


def test_benchmark_index_equals_all_windows():
    draw = random.Random(3)
    start = "answer the following question in one word"  # many items begin alike
    items = [f"{start} {prose(i, draw.randrange(1, 40))}" for i in range(30)] + ["", "one", "a b c d e", "la " * 20, prose(5, 12), prose(5, 12)]
    texts = ["", "one", "la " * 50, f"{start} " * 9]
    for i in range(40):
        words = f"{prose(100 + i, draw.randrange(30))} {draw.choice(items)} {draw.choice(items)} {prose(200 + i, 9)}".split()
        for _ in range(draw.randrange(3)):
            words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    found = {(row, i): s for row, i, s in BenchmarkIndex([t.encode() for t in items]).find([t.encode() for t in texts])}
    expected = _all_windows(texts, items)
    assert found.keys() == expected.keys() and len(found) > 50
    assert all(abs(found[k] - expected[k]) < 1e-9 for k in found)


def test_fingerprints_keep_nearly_all_similar_windows():
    draw = np.random.default_rng(4)
    lost = total = 0
    for n in range(9, 101):
        for _ in range(20):
            item = draw.integers(0, 1 << 63, n, dtype="u8") * np.uint64(2) + draw.integers(0, 2, n, dtype="u8")
            window = item.copy()
            changed = int(n - SIMILARITY / (1 + SIMILARITY) * 2 * n + 1e-9)  # just similar enough
            window[:changed] = draw.integers(0, 1 << 63, changed, dtype="u8")
            bits = [(np.unpackbits(x.view("u1")).reshape(n, 64).sum(0) * 2 > n) for x in (item, window)]
            lost += (bits[0] != bits[1]).sum() > RADIUS
            total += 1
    assert lost <= 0.005 * total


def test_close_fingerprints_equal_all_pairs(spark, odd_docs):
    prints = _clumps(200, 7).view("i8")
    table = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    near = {r["fingerprint"]: r["near"] for r in close_fingerprints(table, table, 3).collect()}
    distance = np.bitwise_count(prints.view("u8")[:, None] ^ prints.view("u8")[None, :])
    assert near == {int(p): int(n) for p, n in zip(prints, (distance <= 3).sum(1) - 1) if n}
    rows = fingerprint(odd_docs.withColumn("k", F.monotonically_increasing_id()), "k")
    assert rows.count() == odd_docs.count() and rows.where("fingerprint = 0").count() == 3
