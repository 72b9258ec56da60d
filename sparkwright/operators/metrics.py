"""Evaluation metrics from a distributed confusion table.

Every metric starts from ``(actual, predicted, n)`` counts, a partial
aggregation over the scored rows; the per-class arithmetic then runs on that
small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """(actual, predicted, n) over rows with both values present."""
    return (
        df.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
        .groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def confusion_matrix(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Square count table over the union of labels seen in either column, zero-filled."""
    counts = confusion_counts(df, actual, predicted)
    labels = counts.select(F.col("actual").alias("l")).union(counts.select(F.col("predicted").alias("l"))).distinct()
    # The label set is tiny; a label-by-label grid is built from its array.
    grid = labels.agg(F.collect_set("l").alias("ls")).select(
        F.explode("ls").alias("actual"), F.col("ls"))
    grid = grid.select("actual", F.explode("ls").alias("predicted"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def per_class_counts(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Per true class c: support n_c, true positives, predicted count p_c."""
    counts = confusion_counts(df, actual, predicted)
    truth = counts.groupBy(F.col("actual").alias("c")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp"),
    )
    pred = counts.groupBy(F.col("predicted").alias("c")).agg(F.sum("n").alias("pred"))
    return truth.join(pred, "c", "left").withColumn("pred", F.coalesce(F.col("pred"), F.lit(0)))


def f_beta(tp, pred, support, beta: float = 1.0):
    """F-beta from true positives, predicted and actual counts; 0 when undefined."""
    b2 = beta * beta
    denom = (1 + b2) * tp + b2 * (support - tp) + (pred - tp)
    return F.when(denom > 0, (1 + b2) * tp / denom).otherwise(F.lit(0.0))


def error_rates(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """1 - recall per true class, and an overall row (class null) with error and accuracy."""
    pc = per_class_counts(df, actual, predicted)
    per = pc.select(F.col("c").alias("class"),
                    (F.lit(1.0) - F.col("tp") / F.col("support")).alias("error"),
                    F.lit(None).cast("double").alias("accuracy"))
    tot = pc.agg((F.sum("tp") / F.sum("support")).alias("acc")).select(
        F.lit(None).cast(pc.schema["c"].dataType).alias("class"),
        (F.lit(1.0) - F.col("acc")).alias("error"), F.col("acc").alias("accuracy"))
    return per.unionByName(tot)


def f_measure(df: DataFrame, actual: str, predicted: str, beta: float = 1.0,
              positive=1) -> DataFrame:
    """Micro F (pooled counts), macro F (mean over true classes, 0 when undefined)
    and the F of the positive class."""
    pc = per_class_counts(df, actual, predicted).withColumn(
        "f", f_beta(F.col("tp"), F.col("pred"), F.col("support"), beta))
    return pc.agg(
        # Pooled over every scored row, so predictions of labels that never
        # occur count as false positives: micro F equals accuracy.
        f_beta(F.sum("tp"), F.sum("support"), F.sum("support"), beta).alias("micro"),
        F.avg("f").alias("macro"),
        F.coalesce(F.max(F.when(F.col("c") == F.lit(positive), F.col("f"))), F.lit(0.0)).alias("positive"),
    )


def weighted_f1(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Sum over true classes of (n_c / n) * F1_c; predictions outside the label set are wrong."""
    pc = per_class_counts(df, actual, predicted).withColumn(
        "f", f_beta(F.col("tp"), F.col("pred"), F.col("support")))
    return pc.agg(
        (F.sum(F.col("support") * F.col("f")) / F.sum("support")).alias("weighted_f1"),
        F.sum("support").cast("long").alias("n"),
    )


def accuracy(df: DataFrame, actual: str, predicted: str) -> float:
    row = df.filter(F.col(actual).isNotNull()).agg(
        F.avg((F.col(actual) == F.col(predicted)).cast("double"))).first()
    return row[0] if row[0] is not None else float("nan")


def rmse(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """sqrt(mean (a - p)^2) and n over rows with both present."""
    ok = df.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    d = F.col(actual) - F.col(predicted)
    return ok.agg(F.sqrt(F.avg(d * d)).alias("rmse"), F.count(F.lit(1)).alias("n"))


def log_loss_from_logits(df: DataFrame, label: str, logit: str) -> DataFrame:
    """Mean of log(1 + e^z) - y z, computed as max(z,0) - y z + log1p(e^-|z|)."""
    z, y = F.col(logit), F.col(label)
    loss = F.greatest(z, F.lit(0.0)) - y * z + F.log1p(F.exp(-F.abs(z)))
    return df.filter(y.isNotNull() & z.isNotNull()).agg(
        F.avg(loss).alias("log_loss"), F.count(F.lit(1)).alias("n"))


def positive_f1(df: DataFrame, actual: str, predicted: str, positive=1) -> float:
    """F1 of the positive class as a number (for model selection)."""
    row = df.agg(
        F.count_if((F.col(actual) == positive) & (F.col(predicted) == positive)).alias("tp"),
        F.count_if((F.col(actual) != positive) & (F.col(predicted) == positive)).alias("fp"),
        F.count_if((F.col(actual) == positive) & (F.col(predicted) != positive)).alias("fn"),
    ).first()
    denom = 2 * row["tp"] + row["fp"] + row["fn"]
    return 2 * row["tp"] / denom if denom else 0.0

