"""Sums of products of all pairs of columns, the shared basis of linear models.

Each task adds up X'X of its rows batch by batch in NumPy and hands on one upper
triangle per group; Spark adds those up entry by entry.  A query plan therefore
stays the same size for two columns or for hundreds, and only the sums themselves,
d x d numbers a group, reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.session import ship_package


def cross_products(df: DataFrame, columns: Sequence[Column] | Column, size: int | None = None,
                   group: Column | None = None) -> dict[float, np.ndarray]:
    """``X'X`` for each value of ``group``, with a leading column of ones in X.

    ``columns`` are numbers, or one array column of ``size`` of them.  Entry
    (0, 0) is the number of rows.  A null counts as 0.  ``group`` is a number;
    without it, the only key is 0.  No rows give an empty dictionary.
    """
    ship_package(df.sparkSession)
    if isinstance(columns, Column):
        values = columns
    else:
        size = len(columns)
        values = F.array(*[c.cast("double") for c in columns]) if columns else F.array().cast("array<double>")
    d = size + 1
    upper = np.triu_indices(d)

    def add(batches):
        sums: dict[float, np.ndarray] = {}
        for batch in batches:
            groups = batch.column(0).to_numpy(zero_copy_only=False)
            x = np.ones((batch.num_rows, d))
            x[:, 1:] = batch.column(1).flatten().fill_null(0).to_numpy(zero_copy_only=False).reshape(batch.num_rows, size)
            for g in np.unique(groups).tolist():
                own = x[groups == g]
                sums[g] = sums.get(g, 0) + own.T @ own
        for g, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([g]), pa.array([total[upper]], pa.list_(pa.float64()))], ["g", "sums"])

    key = (group if group is not None else F.lit(0)).cast("double").alias("g")
    entries = df.select(key, values.alias("x")).mapInArrow(add, "g double, sums array<double>").select(
        "g", F.posexplode("sums").alias("entry", "value")).groupBy("g", "entry").agg(F.sum("value").alias("value")).toPandas()
    out = {}
    for g, own in entries.groupby("g"):
        total = np.zeros((d, d))
        at = own["entry"].to_numpy()
        total[upper[0][at], upper[1][at]] = total[upper[1][at], upper[0][at]] = own["value"].to_numpy()
        out[g] = total
    return out
