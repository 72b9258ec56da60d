"""Problems to try next: the hardest ones that a coder should still solve in few attempts."""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.plans.classifiers import attempts_inputs, holdout
from sparkwright.plans.tabular import is_train
from sparkwright.session import cut_lineage, load_table

log = logging.getLogger(__name__)

#: Problems per coder, and the expected attempts that they stay below.
AT_MOST, REACH = 10, 2.5


def first_in_reach(coders: DataFrame, problems: pd.DataFrame, at_most: int = AT_MOST, reach: float = REACH) -> DataFrame:
    """Rows (user_id, rank, problem_id, expected_attempts): each coder's first new problems in reach.

    ``coders`` has user_id, ``part`` and ``tried``, the places in ``problems`` of those already tried.
    ``problems`` is ordered by what comes first for everybody, and has problem_id and ``part``.  The
    attempts expected of a coder and a problem are 1 + 5 / (1 + exp(-sum of their parts)).
    """
    names, parts = problems["problem_id"].to_numpy(), problems["part"].to_numpy(float)
    limit = np.log((reach - 1) / (6 - reach))

    def choose(batches):
        for batch in batches:
            users, ranks, found, expected = [], [], [], []
            for user, part, tried in zip(batch["user_id"], batch["part"], batch["tried"]):
                near = np.flatnonzero(parts + part < limit)[:at_most + len(tried)]
                own = near[~np.isin(near, tried)][:at_most]
                users += [user] * len(own)
                ranks += range(1, len(own) + 1)
                found += names[own].tolist()
                expected += (1 + 5 / (1 + np.exp(-parts[own] - part))).tolist()
            yield pd.DataFrame({"user_id": users, "rank": ranks, "problem_id": found, "expected_attempts": expected})

    return coders.select("user_id", "part", "tried").mapInPandas(choose, "user_id string, rank int, problem_id string, expected_attempts double")


def recommended(spark: SparkSession, data_dir: str, seed: int = 42) -> tuple[DataFrame, dict[str, float]]:
    """Recommendations for all coders, and the squared errors on held-out lines of the model and of the mean.

    The model is a logistic regression on attempts between 1 and 6, so it adds up a coder's part and a
    problem's part.  Within a level, problems then come in the same order for every coder, and no pair of
    coder and problem has to be scored that isn't looked at.  The table of problems is a catalogue that
    doesn't grow with coders or submissions; it goes to every task.
    """
    lines, filled, feats = attempts_inputs(spark, data_dir)
    share = (F.col("attempts_range") - 1) / 5.0
    rows = cut_lineage(lines.filter(is_train() & F.col("attempts_range").isNotNull()).select(
        share.alias("label"), array_to_vector(F.array(*[x for _, x in feats])).alias("features"),
        holdout(lines, ["user_id", "problem_id"], seed).alias("held")))
    model = GeneralizedLinearRegression(family="binomial", link="logit", regParam=1e-6, maxIter=25)
    fitted = rows.filter("not held")
    mean = fitted.agg(F.avg("label")).first()[0]
    errors = model.fit(fitted).transform(rows.filter("held")).agg(
        (25 * F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("model"), (25 * F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("mean")).first()
    log.info("expected attempts: squared errors on held-out lines %s", errors.asDict())
    final = model.fit(rows)

    def part(side: str) -> Column:
        return sum((F.lit(float(w)) * x for w, (own, x) in zip(final.coefficients, feats) if own == side), F.lit(0.0))

    # The hardest level first, problems without a level last.
    problems = load_table(spark, data_dir, "problems").withColumn("level", F.col("level_type")).withColumns(filled["problem"]).select(
        "problem_id", "level", part("problem").alias("part")).orderBy(F.desc_nulls_last("level"), "part", "problem_id").toPandas()
    places = spark.createDataFrame([(p, i) for i, p in enumerate(problems["problem_id"])], "problem_id string, place int")
    tried = load_table(spark, data_dir, "submissions").join(places, "problem_id").groupBy("user_id").agg(F.collect_set("place").alias("tried"))
    coders = load_table(spark, data_dir, "coders").withColumns(filled["coder"]).select("user_id", (part("coder") + final.intercept).alias("part"))
    coders = coders.join(tried, "user_id", "left").withColumn("tried", F.coalesce("tried", F.array().cast("array<int>")))
    return first_in_reach(coders, problems), errors.asDict()


def problem_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten new problems for each coder, the hardest in reach first."""
    return recommended(spark, data_dir)[0]
