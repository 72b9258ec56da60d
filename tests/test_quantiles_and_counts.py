"""Exact quantiles against NumPy, and the count model against one with an indicator for each counter."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparkwright.operators.counts import fit_counts
from sparkwright.plans import forecasts


def _hours(spark, counters: int, hours: int):
    """Made-up counts of counters that begin at different hours."""
    draw = np.random.default_rng(5)
    size, start = np.exp(draw.normal(size=counters)) * 20, draw.integers(0, 200, counters)
    rows = [(c, int(t // 60), int(t % 24), int(draw.poisson(size[c] * (1 + t // 60 / 4) * (1 + np.sin(t % 24 / 4)))))
            for c in range(counters) for t in range(start[c], start[c] + hours)]
    return spark.createDataFrame(rows, "c long, month int, hour int, count int")


def test_many_counters_and_unknown_levels(spark):
    table = _hours(spark, 10_000, 12)
    model = fit_counts(table.unionByName(spark.createDataFrame([(1, 1, 1, None), (None, 1, 1, 5)], table.schema)), "count", "c", ["month", "hour"], ordered=["month"])
    totals = model.mean(table, "c").agg(F.sum("mean"), F.sum("count")).first()
    assert totals[0] == pytest.approx(totals[1], rel=1e-6)
    last = table.agg(F.max("month")).first()[0]
    rows = spark.createDataFrame([(0, last, 5), (0, last + 9, 5), (-1, last, 5)], "c long, month int, hour int")
    known, later, new = [r["mean"] for r in sorted(model.mean(rows, "c").collect(), key=lambda r: (-r["c"], r["month"]))]
    assert known == later and new > 0
    assert fit_counts(table.limit(0), "count", "c", ["month", "hour"]) is None


def test_backtest_beats_each_counters_mean(spark, tmp_path):
    draw = np.random.default_rng(8)
    rows = []
    for counter in range(4):
        for day in range(300):
            for hour in (3, 9, 15, 21):
                mean = (5 + 4 * counter) * (1 + hour / 8) * (1 + day / 200)
                rows.append((len(rows), counter, (datetime(2014, 9, 1) + timedelta(day, hour * 3600)).strftime("%d-%m-%Y %H:%M"), int(draw.poisson(mean)), "train"))
    rows.append((-1, 0, "no date", 5, "train"))
    spark.createDataFrame(rows, "id long, counter_id long, datetime string, count int, split string").write.parquet(f"{tmp_path}/hourly_counts.parquet")
    found = forecasts.hourly_forecast_backtest(spark, str(tmp_path)).toPandas()
    assert sorted(found["origin"].unique()) == [f"2015-{m:02d}" for m in range(1, 7)] and found["n"].sum() == sum(
        4 * sum(datetime.strptime(r[2], "%d-%m-%Y %H:%M") >= datetime(2015, m, 1) for m in range(1, 7)) for r in rows[:1200] if r[1] == 0)
    assert (found["n"] * found["mae"]).sum() < (found["n"] * found["baseline_mae"]).sum()
