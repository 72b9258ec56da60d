"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.session import fresh_dir, load_table


def documents(spark, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return load_table(spark, data_dir, "documents")


#: Spark then deletes a query's shuffle files as soon as its result is written.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once into the shared folder and read it back.

    Later steps then start from the written table, also after an executor
    is lost, and none of them runs the steps before it again.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, label)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    table.written_to = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that ``materialise`` has written and nothing reads any more."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(table.written_to)
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of one slice hold about ``limit`` bytes.

    A batch may hold thousands of very long texts; working through slices
    bounds the memory of the arrays derived from them.  A single longer text
    is a slice of its own.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        first = total = 0
        for i, n in enumerate(sizes):
            if total and total + n > limit:
                yield batch.slice(first, i - first)
                first, total = i, 0
            total += n
        if batch.num_rows > first:
            yield batch.slice(first)


def different_texts(rows: DataFrame, label: str) -> dict:
    """How many different texts each label has."""
    return {r[0]: r[1] for r in rows.select(label, F.xxhash64("text").alias("text")).distinct().groupBy(label).count().collect()}


#: Rows of (key, value) that may be sent to every task.
SENT_ROWS = 1_000_000


def with_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", how: str = "inner") -> DataFrame:
    """Join short label rows to documents; up to ``SENT_ROWS`` labels go to the texts, so that the texts stay put."""
    small = labels.limit(SENT_ROWS + 1).count() <= SENT_ROWS
    return docs.join(F.broadcast(labels) if small else labels, key, how)
