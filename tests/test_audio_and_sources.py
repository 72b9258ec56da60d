"""Clip operators, media and text-file sources, checkpointed tables and the
streaming statistics, on small inputs built by each test."""

from __future__ import annotations

import io
import os
import struct
import wave
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sparkwright.streaming.text_stats import run_to_sink, text_stats_stream


def _wav(path, samples, rate, channels):
    with wave.open(path, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(2)
        w.setframerate(rate)
        w.writeframes(np.asarray(samples, dtype="<i2").tobytes())


def _png(path, levels, h, w):
    raw = b"".join(b"\x00" + bytes(levels[r * w:(r + 1) * w]) for r in range(h))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    data = (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))
    with open(path, "wb") as fh:
        fh.write(data)
    return data


def _clips(spark, rows):
    return spark.createDataFrame(rows, "id long, rate int, channels int, samples array<float>")


def test_stream_equals_batch_and_restarts_without_repeats(spark, scratch):
    from sparkwright.functions.text import DEFAULT_STOPWORDS, text_stats

    src = os.path.join(scratch, "src")
    # Made-up tweets, including a repeated text under a new id and an empty one.
    first = spark.createDataFrame([(1, " hi @user #tag 123 WOW"), (2, "the cat  sat"), (3, "")], "id long, tweet string")
    second = spark.createDataFrame([(4, "the cat  sat"), (5, "ALL CAPS 9")], "id long, tweet string")
    first.coalesce(1).write.parquet(src)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    run_to_sink(text_stats_stream(spark, src), sink, ckpt)
    second.coalesce(1).write.mode("append").parquet(src)
    run_to_sink(text_stats_stream(spark, src), sink, ckpt)
    run_to_sink(text_stats_stream(spark, src), sink, ckpt)
    got = sorted(map(tuple, spark.read.parquet(sink).collect()))
    stats = text_stats(F.col("tweet"), DEFAULT_STOPWORDS)
    exp = sorted(map(tuple, first.unionByName(second).select("id", *[v.alias(k) for k, v in stats.items()])
                     .collect()))
    assert got == exp


def test_small_files_share_a_batch_of_the_stream(spark, scratch):
    spark.range(6).selectExpr("id", "'made up' AS tweet").repartition(6).write.parquet(f"{scratch}/src")
    run_to_sink(text_stats_stream(spark, f"{scratch}/src"), f"{scratch}/sink", f"{scratch}/ckpt")
    assert spark.read.parquet(f"{scratch}/sink").count() == 6
    assert [f for f in os.listdir(f"{scratch}/ckpt/commits") if f.isdigit()] == ["0"]
