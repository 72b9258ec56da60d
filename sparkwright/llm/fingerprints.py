"""SimHash fingerprints of documents, and the search for close ones, in DataFrame functions only.

Each pair of neighbouring words votes with its hash: for every bit, its weight (its
length in characters) counts for 1 or against it.  The 64-bit fingerprint has the
bits with a majority.  Votes for bits ``i`` and ``i + 32`` are added up in the two
halves of one long, so a document needs 32 sums; a text's weights add up to less than
2^32, as it has at most 2^31 bytes.

To find all fingerprints within ``radius`` bits, they are cut into ``radius + 3``
blocks.  Close ones agree in at least three blocks, so a table for every choice of
three blocks, keyed by those, holds them next to each other; each candidate's
distance is then counted.

A null text counts as empty.  A text of one word has that word as its only pair; one
without words has fingerprint 0.  Every row gets a fingerprint, whatever its id.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOW = (1 << 32) - 1


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def fingerprint(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Rows (key, fingerprint): the fingerprint of each key's text; ``key`` has no repeats and no nulls."""
    words = F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"\s+")
    pairs = (docs.select(key, F.filter(words, lambda w: w != "").alias("_w"))
             .select(key, F.explode_outer(F.arrays_zip(
                 F.col("_w").alias("a"), F.expr("slice(_w, 2, greatest(size(_w), 1))").alias("b"))).alias("_p"), F.size("_w").alias("_n"))
             # The last word has no neighbour; it only counts where it is the only one.
             .where(F.col("_p.b").isNotNull() | (F.col("_n") < 2))
             .select(key, F.xxhash64("_p.a", "_p.b").alias("_h"),
                     (F.coalesce(F.length("_p.a"), F.lit(0)) + F.coalesce(F.length("_p.b"), F.lit(0))).cast("long").alias("_v")))
    sums = [F.sum(F.shiftrightunsigned("_h", i).bitwiseAND(F.lit((1 << 32) + 1)) * F.col("_v")).alias(f"_s{i}") for i in range(32)]
    votes = pairs.groupBy(key).agg(F.sum("_v").alias("_all"), *sums)
    bits = F.lit(0).cast("long")
    for i in range(32):
        low, high = F.col(f"_s{i}").bitwiseAND(F.lit(LOW)), F.shiftrightunsigned(F.col(f"_s{i}"), 32)
        bits = bits.bitwiseOR(F.when(low * 2 > F.col("_all"), F.lit(1 << i)).otherwise(F.lit(0).cast("long")))
        bits = bits.bitwiseOR(F.when(high * 2 > F.col("_all"), F.lit((1 << i + 32) - (1 << 64 if i == 31 else 0))).otherwise(F.lit(0).cast("long")))
    return votes.select(key, bits.alias("fingerprint"))


def _tables(prints: DataFrame, radius: int) -> DataFrame:
    """One row per fingerprint and choice of three blocks: the table's number and the bits of its blocks."""
    edges = [64 * i // (radius + 3) for i in range(radius + 4)]
    blocks = [sum(1 << b for b in range(x, y)) for x, y in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(blocks, 3)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])
    return prints.select("fingerprint", F.posexplode(masks).alias("table", "_m")).select(
        "fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("_m")).alias("block"))


def close_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """Rows (fingerprint, near): for each different fingerprint of ``queries``, how many other ones of ``prints`` are within the radius."""
    asked = _tables(queries.select("fingerprint").distinct(), radius).withColumnRenamed("fingerprint", "asked")
    found = (asked.join(_tables(prints.select("fingerprint").distinct(), radius), ["table", "block"])
             .where((F.col("asked") != F.col("fingerprint"))
                    & (F.bit_count(F.col("asked").bitwiseXOR(F.col("fingerprint"))) <= radius))
             .select("asked", "fingerprint").distinct())
    return found.groupBy(F.col("asked").alias("fingerprint")).agg(F.count("*").alias("near"))
