"""Keyed samplers: exact sizes, disjointness, and independence from partitioning."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkwright.operators import sampling


def _labelled(spark, sizes):
    rows = []
    k = 0
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((k, label))
            k += 1
    return spark.createDataFrame(rows, "id long, label int")


def test_train_valid_split_exact_and_stable(spark):
    df = spark.range(0, 1003).withColumnRenamed("id", "key")
    a = sampling.train_valid_split(df, "key", 0.2, seed=5)
    b = sampling.train_valid_split(df.repartition(7), "key", 0.2, seed=5)
    va = {r["key"] for r in a.filter("part = 'valid'").collect()}
    vb = {r["key"] for r in b.filter("part = 'valid'").collect()}
    assert len(va) == round(0.2 * 1003) and va == vb
    assert a.count() == 1003


def test_undersample_to_smallest(spark):
    df = _labelled(spark, {0: 50, 1: 7, 2: 120})
    out = sampling.undersample(df, "label", "id", seed=3).collect()
    counts = Counter(r["label"] for r in out)
    assert counts == {0: 7, 1: 7, 2: 7}
    assert len({r["id"] for r in out}) == 21


def test_oversample_to_largest_keeps_all(spark):
    df = _labelled(spark, {0: 50, 1: 7, 2: 12})
    out = sampling.oversample(df, "label", "id", seed=3).collect()
    counts = Counter(r["label"] for r in out)
    assert counts == {0: 50, 1: 50, 2: 50}
    originals = {r["id"] for r in out if r["copy"] == 0}
    assert originals == set(range(69))


def test_equalsample_rounds_mean(spark):
    df = _labelled(spark, {0: 10, 1: 3, 2: 6})
    out = sampling.equalsample(df, "label", "id", seed=3).collect()
    assert Counter(r["label"] for r in out) == {0: 6, 1: 6, 2: 6}


def test_epoch_batches_cover_every_row(spark):
    df = spark.range(0, 70).withColumnRenamed("id", "key")
    out = sampling.epoch_batches(df, "key", epochs=3, batch_size=32, seed=1).collect()
    for e in (1, 2, 3):
        rows = [r for r in out if r["epoch"] == e]
        assert sorted(r["key"] for r in rows) == list(range(70))
        assert sorted(r["position"] for r in rows) == list(range(70))
        assert max(r["batch"] for r in rows) == 2


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=30), min_size=2, max_size=4), st.integers(0, 1000))
def test_kfold_stratified_balanced(spark, sizes, seed):
    df = _labelled(spark, dict(enumerate(sizes)))
    out = sampling.kfold_assign(df, "id", 3, seed, label="label").collect()
    for label, n in enumerate(sizes):
        per_fold = Counter(r["fold"] for r in out if r["label"] == label)
        assert sum(per_fold.values()) == n
        assert max(per_fold.values()) - min(per_fold.get(f, 0) for f in range(3)) <= 1


@pytest.mark.parametrize("positive", [None, 5.0])
def test_class_weights(spark, positive):
    df = _labelled(spark, {0: 30, 1: 10})
    w = {r["label"]: r["weight"] for r in sampling.class_weights(df, "label", positive).collect()}
    if positive is None:
        assert w[0] == pytest.approx(40 / (2 * 30)) and w[1] == pytest.approx(40 / (2 * 10))
    else:
        assert w[0] == 1.0 and w[1] == 5.0
