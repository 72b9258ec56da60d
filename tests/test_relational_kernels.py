"""Key plumbing, score rules, quadratic discriminant and kernel-feature classifiers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.operators import  relational


def test_union_and_alignment(spark):
    train = spark.createDataFrame([(1, 5.0), (2, 6.0)], "id long, y double")
    test = spark.createDataFrame([(3,), (4,)], "id long")
    u = relational.union_splits(train, test)
    assert sorted((r["id"], r["y"], r["split"]) for r in u.collect()) == \
        [(1, 5.0, "train"), (2, 6.0, "train"), (3, None, "test"), (4, None, "test")]
    a = spark.createDataFrame([(1, 0), (2, 1), (2, 2), (3, 3)], "id long, pos int")
    b = spark.createDataFrame([(1, 0), (2, 2), (4, 3)], "id long, pos int")
    r = relational.check_key_alignment(a, b, "id", "pos").first()
    assert (r["only_left"], r["only_right"], r["count_mismatch"], r["order_mismatch"], r["aligned"]) == \
        (1, 1, 1, 1, False)
    same = relational.check_key_alignment(a, a, "id", "pos").first()
    assert same["aligned"]


def test_take_first_per_group_with_a_hot_group(spark):
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = relational.take_first(df, 4, ["v"], by=["g"], salts=8).collect()
    assert sorted((r["g"], r["v"]) for r in got) == [("cold", 0), ("cold", 1), ("cold", 2)] + \
        [("hot", i) for i in range(4)]
    assert [r["v"] for r in relational.take_first(df, 2, ["v"]).collect()] == [0, 0]


def test_score_rules_and_levels(spark):
    df = spark.createDataFrame([(0.95,), (0.5,), (0.05,), (None,), (2.6,)], "x double")
    got = df.select(relational.score_to_class(F.col("x"), "half").alias("h"),
                    relational.score_to_class(F.col("x"), "three", 0.9).alias("t"),
                    relational.score_to_class(F.col("x"), "floor").alias("f")).collect()
    assert [tuple(r) for r in got] == [(1, 1, 0), (0, 0, 0), (0, -1, 0), (None, None, None), (1, 1, 2)]
    arr = spark.createDataFrame([([0.1, 0.7, 0.7],)], "s array<double>")
    assert arr.select(relational.first_argmax(F.col("s"))).first()[0] == 1
    lv = relational.distinct_levels([df, df.select((F.col("x") * 2).alias("x"))], "x")
    assert lv.count() == 8


def _gaussian_classes(rng, n):
    a = rng.multivariate_normal([0, 0], [[1.0, 0.0], [0.0, 1.0]], size=n)
    b = rng.multivariate_normal([0.5, 0], [[4.0, 1.5], [1.5, 2.0]], size=n)
    x = np.vstack([a, b])
    y = np.array([0] * n + [1] * n)
    return x, y
