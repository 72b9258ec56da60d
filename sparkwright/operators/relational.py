"""Keyed table plumbing: split unions, key alignment, per-group first rows,
level unions and score-to-class rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_splits(train: DataFrame, test: DataFrame, split: str = "split") -> DataFrame:
    """Stack train and test by column name for shared preparation, with a
    ``split`` literal; columns missing on one side (the target) are null."""
    return (train.withColumn(split, F.lit("train"))
            .unionByName(test.withColumn(split, F.lit("test")), allowMissingColumns=True))


def check_key_alignment(a: DataFrame, b: DataFrame, key: str, order: str | None = None) -> DataFrame:
    """Do two tables hold the same keys, as often, and (optionally) in the same order?

    One row: keys only in ``a``, keys only in ``b``, keys whose counts
    differ, and, when ``order`` names a position column present in both,
    keys whose positions differ.  Built from a full outer join of per-key
    counts, so no table passes through the driver.
    """
    ca = a.groupBy(key).agg(F.count(F.lit(1)).alias("_na"), *([F.min(order).alias("_oa")] if order else []))
    cb = b.groupBy(key).agg(F.count(F.lit(1)).alias("_nb"), *([F.min(order).alias("_ob")] if order else []))
    j = ca.join(cb, key, "full_outer")
    aggs = [
        F.count_if(F.col("_nb").isNull()).alias("only_left"),
        F.count_if(F.col("_na").isNull()).alias("only_right"),
        F.count_if(F.col("_na").isNotNull() & F.col("_nb").isNotNull() & (F.col("_na") != F.col("_nb")))
        .alias("count_mismatch"),
    ]
    if order:
        aggs.append(F.count_if(F.col("_oa").isNotNull() & F.col("_ob").isNotNull()
                               & (F.col("_oa") != F.col("_ob"))).alias("order_mismatch"))
    out = j.agg(*aggs)
    ok = (F.col("only_left") == 0) & (F.col("only_right") == 0) & (F.col("count_mismatch") == 0)
    if order:
        ok = ok & (F.col("order_mismatch") == 0)
    return out.withColumn("aligned", ok)


def submission_faults(lines: DataFrame, expected: DataFrame, key: str, value: str) -> DataFrame:
    """Ids of a prediction table that would make it invalid: (key, lines, fault).

    The first fault that applies: ``foreign`` ids aren't expected, ``missing`` ones have no line,
    ``repeated`` ones several, and ``empty`` ones no value.  A table that holds each expected id once,
    with a value, gives no rows.  Only counts of each id are joined, so it doesn't matter how often one occurs.
    """
    own = lines.groupBy(key).agg(F.count("*").alias("lines"), F.count(value).alias("_values"))
    wanted = expected.select(F.col(key).alias("_key")).distinct().withColumn("_wanted", F.lit(True))
    fault = (F.when(F.col("_wanted").isNull(), "foreign").when(F.col("lines").isNull(), "missing")
             .when(F.col("lines") > 1, "repeated").when(F.col("_values") == 0, "empty"))
    return (own.join(wanted, F.col(key) == F.col("_key"), "full_outer").withColumn("fault", fault).where("fault is not null")
            .select(F.coalesce(key, "_key").alias(key), F.coalesce("lines", F.lit(0)).alias("lines"), "fault"))


def take_first(df: DataFrame, n: int, order: Sequence[str], by: Sequence[str] = (), salts: int = 64) -> DataFrame:
    """The first ``n`` rows by ``order`` (ties broken by the order columns as
    given), overall or within each ``by`` group.

    Per group, rows are first cut to n within (group, salt) and only the
    survivors (at most salts x n per group) are ranked per group, so a large
    group never sits in one window.
    """
    by = list(by)
    if not by:
        return df.orderBy(*order).limit(n)
    salt = F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % salts
    first = (df.withColumn("_s", salt)
             .withColumn("_r", F.row_number().over(Window.partitionBy(*by, "_s").orderBy(*order)))
             .filter(F.col("_r") <= n).drop("_s", "_r"))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
            .filter(F.col("rank") <= n))


def distinct_levels(dfs: Sequence[DataFrame], col: str) -> DataFrame:
    """Distinct non-null values of ``col`` over several tables (UNION DISTINCT)."""
    parts = [d.select(F.col(col).alias("level")) for d in dfs]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.filter(F.col("level").isNotNull()).distinct()


def score_to_class(score: Column, rule: str = "half", threshold: float = 0.8) -> Column:
    """Turn a model score into a class.

    Rules: ``half`` 1 when p > 0.5 else 0; ``logit`` 1 when the logit is > 0
    (sigmoid > 0.5); ``three`` +1 above t, -1 below 1 - t, else 0;
    ``sign_round`` sign(round(x)); ``floor`` floor(x).
    """
    if rule == "half":
        return F.when(score.isNull(), None).when(score > 0.5, 1).otherwise(0)
    if rule == "logit":
        return F.when(score.isNull(), None).when(score > 0.0, 1).otherwise(0)
    if rule == "three":
        return (F.when(score.isNull(), None).when(score > threshold, 1)
                .when(score < 1 - threshold, -1).otherwise(0))
    if rule == "sign_round":
        return F.signum(F.bround(score, 0)).cast("int")
    if rule == "floor":
        return F.floor(score).cast("int")
    raise ValueError(f"unknown rule {rule!r}")


def first_argmax(scores: Column) -> Column:
    """0-based position of the first largest value of an array of scores."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
