"""A table that follows a stream of readings: one row per key, each column at its latest known value.

A reading may arrive again with other gaps.  A later value replaces an earlier one, a later gap doesn't,
and the order of arrival makes no difference.

The stream keeps the newest known values of each key as its state.  After every batch, the rows that
changed are added to the stored table as new versions, so nothing is rewritten, and a batch that runs again
after a failure only adds the same rows once more.  ``current`` reads the newest version of every row.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import fresh_dir, local_path

#: Keeps the stream's state on disk, so it may outgrow the executors' memory.
PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def table_stream(spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int = 256 << 20) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``, a file or a folder, as a stream of its files.

    Each batch takes files of ``max_bytes_per_trigger`` together, so many small files don't make many batches.
    """
    table = os.path.join(data_dir, f"{name}.parquet")
    reader = spark.readStream.option("maxBytesPerTrigger", max_bytes_per_trigger).schema(spark.read.parquet(table).schema)
    local = local_path(table)
    if local is not None and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(table)


def latest_values(rows: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: how many ``readings`` it has, the ``last`` value of ``order``, and each column's latest known value."""
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(order).alias("at"), F.col(c).alias("value"))))["value"].alias(c) for c in columns]
    return rows.groupBy(*keys).agg(F.count("*").alias("readings"), F.max(order).alias("last"), *newest)


def follow(stream: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str], folder: str) -> None:
    """Bring the table stored in ``folder`` up to date with all files that have arrived."""
    spark = stream.sparkSession

    def add(changed: DataFrame, batch: int) -> None:
        changed.withColumn("version", F.lit(batch).cast("long")).write.mode("append").parquet(f"{folder}/versions")

    before = spark.conf.get(PROVIDER_KEY)
    spark.conf.set(PROVIDER_KEY, PROVIDER)
    try:
        query = (latest_values(stream, keys, order, columns).writeStream.outputMode("update").foreachBatch(add)
                 .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    finally:
        spark.conf.set(PROVIDER_KEY, before)
    query.awaitTermination()


def current(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """The stored table as it is now."""
    rows = spark.read.parquet(f"{folder}/versions")
    rest = [c for c in rows.columns if c not in keys and c != "version"]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "version").alias("row")).select(*keys, "row.*")


def footfall_live_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One up-to-date row per park and day from the stream of footfall readings."""
    stream, folder, keys = table_stream(spark, data_dir, "footfall"), fresh_dir(spark, "footfall-live"), ["park_id", "date"]
    follow(stream, keys, "id", [c for c in stream.columns if c not in ("id", "split", *keys)], folder)
    return current(spark, folder, keys).withColumnRenamed("last", "last_id")


_READINGS = ["location_type", "direction_of_wind", "average_breeze_speed", "max_breeze_speed", "min_breeze_speed", "var1",
             "average_atmospheric_pressure", "max_atmospheric_pressure", "min_atmospheric_pressure", "min_ambient_pollution",
             "max_ambient_pollution", "average_moisture_in_park", "max_moisture_in_park", "min_moisture_in_park", "footfall"]
FOOTFALL_LIVE_TABLE_SQL = "SELECT park_id, date, count(*) AS readings, max(id) AS last_id, " + ", ".join(
    f"arg_max({c}, id) FILTER ({c} IS NOT NULL) AS {c}" for c in _READINGS) + " FROM footfall GROUP BY park_id, date"
