"""Cross-product sums, and the linear models that rest on them, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparkwright.operators.crossproducts import cross_products


def test_sums_match_numpy_for_each_group(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4))
    rows = [(i % 3, *map(float, r)) for i, r in enumerate(x)] + [(0, None, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "g int, a double, b double, c double, d double").repartition(5)
    found = cross_products(df, [F.col(c) for c in "abcd"], group=F.col("g"))
    full = np.array([[0 if v is None else v for v in r] for r in rows], float)
    for g in range(3):
        own = np.column_stack([np.ones(np.sum(full[:, 0] == g)), full[full[:, 0] == g, 1:]])
        assert np.allclose(found[g], own.T @ own)
    assert cross_products(df.where("false"), [F.col("a")]) == {}
