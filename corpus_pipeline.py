"""From raw documents to packed training sequences, stage by stage.

Each stage gets all documents that the one before it kept, is written as Parquet
into the session's shared folder, and is read again by the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.decontaminate import without_benchmark
from sparkwright.llm.language_id import UNKNOWN, fit_languages, language
from sparkwright.llm.packing import packed_documents
from sparkwright.llm.secrets import redact_secrets
from sparkwright.llm.simhash_dedup import without_near_duplicates
from sparkwright.llm.tables import documents, materialise
from sparkwright.session import load_table

#: A text whose most likely language is less certain than this goes.
LEAST_CERTAIN = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no language that can be told: null, without letters, or too uncertain.

    If no text's language is known, there is nothing to tell them by, and all texts with letters stay.
    """
    model = fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language(model, F.col("text"), spark)
    return docs.withColumn("_found", found).where(
        (F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= LEAST_CERTAIN)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link."""
    return without_near_duplicates(docs, width=3, radius=2)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark(docs, load_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets within texts by a mark, and count the characters again."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 2,048 tokens, with the tokenizer in ``TOKENIZER_DIR``."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret scan", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packing."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
