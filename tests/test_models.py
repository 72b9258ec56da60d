"""Least squares, penalised paths, metrics and nearest neighbours on planted data."""

from __future__ import annotations

import numpy as np
import pytest

from sparkwright.operators import metrics


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(11)
    x1, x2 = rng.normal(size=400), rng.normal(size=400)
    y = 2.0 + 3.0 * x1 - 1.5 * x2 + rng.normal(scale=0.1, size=400)
    rows = [(i, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(zip(x1, x2, y))]
    rows.append((400, None, 1.0, 5.0))
    return spark.createDataFrame(rows, "id long, x1 double, x2 double, y double"), x1, x2, y


def test_f_measures_with_undefined_class(spark):
    # Class 3 is never predicted and class 9 never occurs: their F counts 0.
    rows = [(1, 1), (1, 1), (2, 1), (2, 2), (3, 2), (1, 9)]
    df = spark.createDataFrame(rows, "a int, p int")
    f = metrics.f_measure(df, "a", "p").first()
    tp = {1: 2, 2: 1, 3: 0}
    sup = {1: 3, 2: 2, 3: 1}
    pred = {1: 3, 2: 2, 3: 0}
    fs = [2 * tp[c] / (sup[c] + pred[c]) if sup[c] + pred[c] else 0.0 for c in (1, 2, 3)]
    assert f["macro"] == pytest.approx(np.mean(fs))
    assert f["micro"] == pytest.approx(2 * 3 / (6 + 6))
    w = metrics.weighted_f1(df, "a", "p").first()["weighted_f1"]
    assert w == pytest.approx(sum(fs[i] * sup[c] for i, c in enumerate((1, 2, 3))) / 6)
