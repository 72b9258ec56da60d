from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sparkwright.llm import hard_negatives as mining


def all_pairs(rows, positives, negatives, low, high):
    """Every anchor scored against every row."""
    usable = {i: (label, np.floor(256 * np.array(v, "f4").astype("f8")).astype(int), anchor) for i, label, v, anchor in rows
              if label is not None and v is not None and None not in v and np.isfinite(v).all()}
    found = []
    for own, (label, vector, anchor) in usable.items():
        if not anchor:
            continue
        scores = sorted((-int(other[1][:len(vector)] @ vector[:len(other[1])]), i) for i, other in usable.items() if i != own)
        for score, positive in [s for s in scores if usable[s[1]][0] == label][:positives]:
            inside = [(own, positive, -s, i) for s, i in scores if usable[i][0] != label and low * -score <= 100 * -s <= high * -score]
            found += [(a, p, rank, i, -score, s) for rank, (a, p, s, i) in enumerate(inside[:negatives], 1)]
    return sorted(found)


def test_negatives_equal_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(9, 6)) / 3
    rows = [(i * 3, int(draw.integers(4)), [float(np.float32(x)) for x in centres[draw.integers(9)] + draw.normal(size=6) / 20], i % 9 == 0) for i in range(500)]
    rows += [(2000 + i, i % 2, [0.5] * 6, i % 5 == 0) for i in range(30)]  # ties
    rows += [(3000, 1, None, True), (3001, None, [0.1] * 6, True), (3002, 1, [0.1, None], True), (3003, 2, [float("nan")] * 6, True), (3004, 2, [float("inf")], False),
             (3005, 2, [], True), (3006, 2, [0.7], True), (3007, 9, [0.1] * 6, True), (3008, 3, [0.0] * 6, True)]
    table = spark.createDataFrame(rows, "id long, label int, vector array<float>, anchor boolean").withColumns({"block": F.lit(1), "score": F.lit("x")})
    expected = all_pairs(rows, 5, 3, 50, 95)
    assert len(expected) > 300
    for size in (16_384, 150):
        monkeypatch.setattr(mining, "ROWS", size)
        monkeypatch.setattr(mining, "ANCHORS", size // 6)
        assert sorted(tuple(r) for r in mining.hard_negatives(table.repartition(3)).collect()) == expected
    assert mining.hard_negatives(table.limit(0)).count() == 0


def test_search_stops_before_the_end_of_the_lists():
    """Few rows stand out, so the lists needn't be read to their ends."""
    draw = np.random.default_rng(1)
    vectors = draw.integers(-3, 4, (20_000, 4)).astype("f8")
    vectors[:40] *= 30
    block = mining.Block(np.arange(20_000), np.zeros(20_000), vectors)

    class Counted(np.ndarray):
        reached = 0

        def __getitem__(self, key):
            out = np.asarray(super().__getitem__(key))
            Counted.reached = max(Counted.reached, out.shape[-1] if out.ndim > 1 else 0)
            return out

    block.lists = block.lists.view(Counted)
    found = block.best(vectors[0], np.ones(20_000, bool), [(-np.inf, np.inf)], 5)[0]
    scores = vectors @ vectors[0]
    assert found == [(int(-s), i) for s, i in sorted((-s, i) for i, s in enumerate(scores))[:5]]
    assert Counted.reached < 20_000
