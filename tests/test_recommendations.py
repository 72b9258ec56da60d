"""Recommended problems are new, in reach and hardest first."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from sparkwright.plans import recommendations


def test_choice_equals_all_pairs(spark):
    draw = np.random.default_rng(1)
    problems = pd.DataFrame({"problem_id": [f"p{i}" for i in range(60)], "part": draw.normal(-1, 1, 60).round(1)})
    coders = [(f"u{i}", float(draw.normal()), draw.choice(60, draw.integers(0, 30), replace=False).tolist()) for i in range(50)] + [("none", 9.0, [])]
    got = recommendations.first_in_reach(spark.createDataFrame(coders, "user_id string, part double, tried array<int>"), problems)
    expected = []
    for user, part, tried in coders:
        attempts = 1 + 5 / (1 + np.exp(-problems["part"] - part))
        own = [i for i in range(60) if attempts[i] < 2.5 and i not in tried][:10]
        expected += [(user, rank, f"p{i}") for rank, i in enumerate(own, 1)]
    assert sorted(tuple(r)[:3] for r in got.collect()) == sorted(expected)


def test_recommendations_keep_their_laws(spark, small_dir):
    data_dir = os.path.join(os.path.dirname(small_dir), "sf0.01")
    found, errors = recommendations.recommended(spark, data_dir)
    got = found.toPandas()
    assert errors["model"] < errors["mean"]
    lines = pd.read_parquet(f"{data_dir}/submissions.parquet")[["user_id", "problem_id"]].drop_duplicates()
    assert len(got) and got.merge(lines).empty and not got.duplicated(["user_id", "problem_id"]).any()
    assert got["expected_attempts"].between(1, 2.5, inclusive="left").all() and got["rank"].between(1, 10).all()
    levels = pd.read_parquet(f"{data_dir}/problems.parquet").set_index("problem_id")["level_type"].fillna("")
    got = got.assign(level=got["problem_id"].map(levels), ease=-got["expected_attempts"]).sort_values(["user_id", "rank"])
    best_first = got.sort_values(["user_id", "level", "ease"], ascending=[True, False, False], kind="stable")
    assert (got["expected_attempts"].to_numpy() == best_first["expected_attempts"].to_numpy()).all()
