"""Splitting and rebalancing jobs over train employees and loans.

All draws are keyed by seed and row id, so reruns and re-partitioned runs
return the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators import sampling
from sparkwright.plans.tabular import is_train
from sparkwright.session import load_table


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "employees").filter(is_train()).select("employee_id", "is_promoted")


def train_valid_split(spark: SparkSession, data_dir: str, size: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact 20% holdout of train loans."""
    loans = load_table(spark, data_dir, "loan_applications").filter(is_train()).select("loan_id")
    out = sampling.train_valid_split(loans, "loan_id", size, seed)
    return out.select("loan_id", F.when(F.col("part") == "valid", "holdout").otherwise("train").alias("part"))


def undersample(spark: SparkSession, data_dir: str, seed: int = 42, cap: int | None = None) -> DataFrame:
    """Each promotion class reduced to the smallest class size."""
    return sampling.undersample(_employees(spark, data_dir), "is_promoted", "employee_id", seed, cap).select(
        "employee_id", "is_promoted")


def oversample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each promotion class topped up to the largest class size."""
    out = sampling.oversample(_employees(spark, data_dir), "is_promoted", "employee_id", seed)
    return out.select("employee_id", F.col("copy").cast("int").alias("copy"), "is_promoted")


def equalsample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each promotion class moved to the rounded mean class size."""
    out = sampling.equalsample(_employees(spark, data_dir), "is_promoted", "employee_id", seed)
    return out.select("employee_id", F.col("copy").cast("int").alias("copy"), "is_promoted")


def class_weights(spark: SparkSession, data_dir: str, positive_weight: float | None = None) -> DataFrame:
    """Balanced weights of the tweet label classes."""
    t = load_table(spark, data_dir, "tweets").filter(is_train())
    return sampling.class_weights(t, "label", positive_weight).select("label", "n", "weight")


CLASS_WEIGHTS_SQL = """
SELECT label, count(*) AS n, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM tweets WHERE split = 'train' AND label IS NOT NULL GROUP BY label
"""


def epoch_batches(spark: SparkSession, data_dir: str, epochs: int = 3, batch_size: int = 32,
                  seed: int = 42) -> DataFrame:
    """Shuffled batch assignment of train employees for three epochs."""
    return sampling.epoch_batches(_employees(spark, data_dir), "employee_id", epochs, batch_size, seed)
