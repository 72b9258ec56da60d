"""The tweet classifiers against the trivial answers, and small fixes around them."""

from __future__ import annotations

import os

import numpy as np
import pytest
from sparkwright.plans.classifiers import best_threshold, tweet_stack


@pytest.mark.parametrize("goal,n_max,c", [("f1", 3, 1.0), ("accuracy", 1, 0.1)])
def test_tweet_stack_beats_trivial_answers(spark, goal, n_max, c):
    labels, found = tweet_stack(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), n_max, c, goal)
    assert labels.filter("label not in (0, 1)").isEmpty()
    if goal == "f1":
        assert found["f1"] > 2 * found["share"] / (1 + found["share"])  # all rows called positive
    else:
        assert found["accuracy"] >= 1 - found["share"] and found["found"] > 0


def test_best_threshold(spark):
    rows = spark.createDataFrame([(0.9, 1.0), (0.8, 0.0), (0.7, 1.0), (0.2, 0.0), (0.1, 0.0)], "score double, label double")
    assert best_threshold(rows, "f1") == 0.7
    assert best_threshold(rows, "accuracy") in (0.7, 0.9)
