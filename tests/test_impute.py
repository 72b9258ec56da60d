"""Imputers: donors come from the right band, observed cells never change."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.operators import impute


@pytest.fixture(scope="module")
def readings(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(400):
        park = int(rng.integers(1, 4))
        day = int(rng.integers(1, 366))
        a = None if rng.random() < 0.3 else float(rng.normal())
        b = None if rng.random() < 0.3 else float(rng.normal())
        rows.append((i, park, day, a, b, "train" if i < 300 else "test"))
    rows.append((1000, 1, 3, None, None, "test"))
    rows.append((1001, 9, 200, None, 1.0, "test"))
    return spark.createDataFrame(rows, "id long, park long, doy int, a double, b double, split string")


def _circular(d1, d2):
    d = abs(d1 - d2) % 365
    return min(d, 365 - d)


def test_seasonal_donor_from_band_and_observed_kept(spark, readings):
    donors = readings.filter((F.col("split") == "train") & F.col("a").isNotNull() & F.col("b").isNotNull())
    out = impute.impute_seasonal_donor(readings, donors, "park", "doy", "id", ["a", "b"], radius=10, seed=4)
    src = {r["id"]: r for r in readings.collect()}
    dons = {r["id"]: r for r in donors.collect()}
    rows = out.collect()
    assert len(rows) == len(src)
    for r in rows:
        s = src[r["id"]]
        for c in ("a", "b"):
            if s[c] is not None:
                assert r[c] == s[c]
        if r["donor_id"] is None:
            band = [d for d in dons.values() if d["park"] == s["park"] and _circular(d["doy"], s["doy"]) <= 10]
            assert not band or (s["a"] is not None and s["b"] is not None)
        else:
            d = dons[r["donor_id"]]
            assert d["park"] == s["park"] and _circular(d["doy"], s["doy"]) <= 10
            for c in ("a", "b"):
                if s[c] is None:
                    assert r[c] == d[c]
    again = impute.impute_seasonal_donor(readings.repartition(5), donors, "park", "doy", "id", ["a", "b"],
                                         radius=10, seed=4)
    assert sorted((r["id"], r["donor_id"] or -1) for r in again.collect()) == \
        sorted((r["id"], r["donor_id"] or -1) for r in rows)


def test_random_donor_draws_observed_train_values(spark, readings):
    train = readings.filter(F.col("split") == "train")
    out = impute.impute_random_donor(readings, ["a"], train, "id", seed=2).collect()
    observed = {r["a"] for r in train.collect() if r["a"] is not None}
    src = {r["id"]: r["a"] for r in readings.collect()}
    for r in out:
        if src[r["id"]] is not None:
            assert r["a"] == src[r["id"]]
        else:
            assert r["a"] in observed
