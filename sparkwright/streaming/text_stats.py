"""Structured Streaming form of the raw-text statistics.

The statistics are row-local, so the stream needs no state: each micro-batch
of new files is projected and appended to a Parquet sink.  The file sink and
its checkpoint give exactly-once output, so a restarted query neither loses
nor repeats rows, whatever the micro-batch sizes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkwright.functions.text import DEFAULT_STOPWORDS, text_stats
from sparkwright.session import fresh_dir, local_path


def text_stats_stream(spark: SparkSession, source: str, key: str = "id", text: str = "tweet",
                      max_bytes_per_trigger: int = 256 << 20, glob: str | None = None) -> DataFrame:
    """A streaming DataFrame of ``key`` and the seven statistics of ``text``,
    reading the Parquet files of the folder ``source`` (those matching
    ``glob`` when given) as they arrive, in batches of ``max_bytes_per_trigger``."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_bytes_per_trigger)
    batch = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
        batch = batch.option("pathGlobFilter", glob)
    schema = batch.parquet(source).schema
    stream = reader.schema(schema).parquet(source)
    stats = text_stats(F.col(text), DEFAULT_STOPWORDS)
    return stream.select(key, *[v.alias(k) for k, v in stats.items()])


def run_to_sink(stream: DataFrame, sink: str, checkpoint: str, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now into a Parquet sink with a checkpoint, then stop."""
    query = (stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    return query


def tweet_stream_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet statistics computed by a checkpointed stream over the tweet table,
    read back from the stream's sink once all available files are processed."""
    base = fresh_dir(spark, "tweet-stats-stream")
    sink, checkpoint = f"{base}/sink", f"{base}/checkpoint"
    table = f"{data_dir}/tweets.parquet"
    local = local_path(table)
    if local is not None and os.path.isfile(local):
        stream = text_stats_stream(spark, data_dir, glob="tweets.parquet")
    else:
        stream = text_stats_stream(spark, table)
    run_to_sink(stream, sink, checkpoint)
    return spark.read.parquet(sink)
