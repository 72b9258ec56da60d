"""The live table equals one aggregation over all readings, however they arrive."""

from __future__ import annotations

from compare import duck, same_rows
from pyspark.sql import functions as F

from sparkwright.session import fresh_dir, load_table
from sparkwright.streaming import live_table


def test_batches_and_order_make_no_difference(spark, small_dir, scratch):
    footfall = load_table(spark, small_dir, "footfall")
    later = F.col("id") % 3 == 0
    table, folder, keys = f"{scratch}/footfall.parquet", fresh_dir(spark, "live-test"), ["park_id", "date"]
    columns = [c for c in footfall.columns if c not in ("id", "split", *keys)]
    for part in (later, ~later):  # the second run goes on where the first one stopped
        footfall.filter(part).repartition(2).write.mode("append").parquet(table)
        live_table.follow(live_table.table_stream(spark, scratch, "footfall"), keys, "id", columns, folder)
    got = live_table.current(spark, folder, keys).withColumnRenamed("last", "last_id")
    res = duck(small_dir).execute(live_table.FOOTFALL_LIVE_TABLE_SQL)
    assert same_rows(got.columns, got.collect(), [d[0] for d in res.description], res.fetchall()) is None


def test_single_file_and_gaps(spark, odd_dir):
    got = live_table.footfall_live_table(spark, odd_dir)
    res = duck(odd_dir).execute(live_table.FOOTFALL_LIVE_TABLE_SQL)
    assert same_rows(got.columns, got.collect(), [d[0] for d in res.description], res.fetchall()) is None


def test_many_small_files_are_one_batch(spark, small_dir, scratch):
    load_table(spark, small_dir, "footfall").repartition(6).write.parquet(f"{scratch}/footfall.parquet")
    folder = fresh_dir(spark, "live-test")
    live_table.follow(live_table.table_stream(spark, scratch, "footfall"), ["park_id", "date"], "id", ["footfall"], folder)
    assert spark.read.parquet(f"{folder}/versions").select("version").distinct().count() == 1
