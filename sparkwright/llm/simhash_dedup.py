"""Near-duplicate groups of documents by SimHash and bit-sliced comparison.

**Fingerprints.** A text's words (runs of characters other than ASCII white
space, A-Z lower-cased) give overlapping shingles; a bit of the 64-bit
fingerprint is 1 if it is set in over half of the shingles' XXH64 hashes.  A
text of fewer words is one shingle, and one without words (or null) has
fingerprint zero, which links like any other.

**Links.** Fingerprints within ``radius`` bits of each other link, and a group is
whatever links reach.  Bits are cut into ``radius + 2`` blocks; two linked
fingerprints agree in at least two of them, so each pair of blocks is a key under
which linked fingerprints meet.  A key with very many fingerprints is cut by the
same rule once more, on its remaining bits in small blocks, which leaves at most a
few hundred different fingerprints to a key.  No key is capped.

Within a key, bit planes are stored vertically: one array per bit position holds
that bit of every fingerprint.  A fingerprint is compared with a whole block at
once by adding the planes that differ into carry-save counters, and a block is
left as soon as all its members are past the radius.  A key gives at most one link
per member, not its pairs.

Equal texts, and other texts of equal fingerprint, are one row from the start, so
a group of a million copies costs as much as one document.  Null ids take part and
never become a group's name unless all its ids are null.  An empty table gives an
empty result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.tables import documents, materialise, slices
from sparkwright.session import ship_package

#: Fingerprints under one key that are compared in one go; more are keyed again.
TOGETHER = 2048
ALL = np.uint64((1 << 64) - 1)
#: Shingles hashed at a time.
SHINGLES = 1 << 15


def simhash(text: bytes | None, width: int) -> int:
    """The fingerprint of a UTF-8 text from shingles of ``width`` words."""
    import xxhash

    words = (text or b"").lower().split()  # of bytes: ASCII letters, ASCII white space
    if not words:
        return 0
    many = max(1, len(words) - width + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "int64", len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[:many].tolist()
    ends = (ends[width - 1:] - 1).tolist() if len(words) >= width else [len(joined)]
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, "int64")
    for i in range(0, many, SHINGLES):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[i:i + SHINGLES], ends[i:i + SHINGLES])], "<u8")
        votes += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(votes * 2 > many, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, fingerprint long) of all documents."""
    ship_package(docs.sparkSession)

    def hashed(batches):
        for batch in slices(batches, "text", 64 << 20):
            prints = np.array([simhash(t.as_py(), width) for t in batch.column("text")], "<u8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view("<i8"))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def block_masks(bits: list[int], blocks: int, radius: int) -> list[int]:
    """Masks of which at least one hides every difference of up to ``radius`` of these bits: all choices of blocks."""
    cut = [sum(1 << b for b in part.tolist()) for part in np.array_split(np.array(bits), blocks)]
    return [sum(kept) for kept in combinations(cut, blocks - radius)]


def linked(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the position of its group's first member; groups are what links of ``radius`` bits reach."""
    n = len(prints)
    planes = np.packbits(np.unpackbits(prints.view("u1").reshape(n, 8), axis=1, bitorder="little").T, axis=1, bitorder="little")
    pad = -planes.shape[1] % 8
    planes = np.ascontiguousarray(np.pad(planes, ((0, 0), (0, pad)))).view("<u8")  # [64, members / 64]
    varying = [b for b in range(64) if planes[b].any() and np.unpackbits(planes[b].view("u1"), bitorder="little")[:n].sum() < n]
    group, seen = np.arange(n), np.zeros(n, bool)
    for first in range(n):
        wave = [] if seen[first] else [first]
        seen[first] = True
        while wave:
            near = np.zeros(planes.shape[1], "<u8")
            blocks, within = _within(planes, varying, int(prints[wave.pop()]), radius)
            near[blocks] = within
            found = np.flatnonzero(np.unpackbits(near.view("u1"), bitorder="little")[:n].astype(bool) & ~seen)
            seen[found] = True
            group[found] = first
            wave.extend(found.tolist())
    return group


def _within(planes: np.ndarray, varying: list[int], value: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of 64 members that hold any within the radius of ``value``, and the bits of those members."""
    blocks = np.arange(planes.shape[1])
    counters = np.zeros((radius.bit_length() + 1, len(blocks)), "<u8")
    past = np.zeros(len(blocks), "<u8")
    for turn, b in enumerate(varying, 1):
        carry = planes[b][blocks]
        if value >> b & 1:
            carry = ~carry
        for level in range(len(counters)):
            counters[level], carry = counters[level] ^ carry, counters[level] & carry
        past |= carry
        if turn % 8 == 0 or turn == len(varying):
            past |= _over(counters, radius)
            alive = past != ALL
            if not alive.all():  # all members of the other blocks are past the radius
                blocks, counters, past = blocks[alive], counters[:, alive], past[alive]
    return blocks, ~past


def _over(counters: np.ndarray, radius: int) -> np.ndarray:
    """Bits set where the vertical counters exceed the radius, compared from the highest level down."""
    over, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for level in reversed(range(len(counters))):
        if radius >> level & 1:
            equal = equal & counters[level]
        else:
            over = over | (equal & counters[level])
            equal = equal & ~counters[level]
    return over


def _keyed(prints: DataFrame, masks: list[int], key: str) -> DataFrame:
    """One row per fingerprint and mask, with the mask's number and the bits it keeps."""
    return prints.select("*", F.posexplode(F.array(*[F.lit(_signed(m)) for m in masks])).alias(f"{key}_mask", "_m")).withColumn(
        key, F.col("fingerprint").bitwiseAND(F.col("_m"))).drop("_m")


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Rows (a, b), a < b: links between different fingerprints that connect all groups of ``radius`` bits.

    ``prints`` has each fingerprint once; it is read several times.
    """
    ship_package(prints.sparkSession)
    masks = block_masks(list(range(64)), radius + 2, radius)
    keyed = _keyed(prints.select("fingerprint"), masks, "key")
    sizes = keyed.groupBy("key_mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    sizes = materialise(sizes, "keys")
    small = (keyed.join(sizes.where(F.col("n") <= TOGETHER), ["key_mask", "key"])
             .groupBy("key_mask", "key").agg(F.collect_list("fingerprint").alias("members")).select("members"))
    # Crowded keys: the bits that the key leaves free, in blocks of about four, keyed by all but `radius` of them.
    crowded = keyed.join(sizes.where(F.col("n") > TOGETHER).drop("n"), ["key_mask", "key"])
    finer: Column | None = None
    for number, mask in enumerate(masks):
        free = [b for b in range(64) if not mask >> b & 1]
        own = F.array(*[F.lit(_signed(m)) for m in block_masks(free, max(radius + 1, len(free) // 4), radius)])
        finer = F.when(F.col("key_mask") == number, own) if finer is None else finer.when(F.col("key_mask") == number, own)
    crowded = (crowded.select("fingerprint", "key_mask", "key", F.posexplode(finer).alias("sub_mask", "_m"))
               .groupBy("key_mask", "key", "sub_mask", F.col("fingerprint").bitwiseAND(F.col("_m")).alias("sub"))
               .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members"))

    def compare(batches):
        for batch in batches:
            left, right = [], []
            for members in batch.column("members"):
                prints = np.sort(members.values.to_numpy())
                group = linked(prints.view("<u8"), radius)
                others = group != np.arange(len(prints))
                left.append(prints[group[others]])
                right.append(prints[others])
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    return small.unionByName(crowded).mapInArrow(compare, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root): the smallest node that links (a, b) reach, for each node that has any.

    Each turn hands every node's neighbours on to the smallest of them (the
    alternating large and small stars), until all nodes hang on their roots.
    """
    edges = materialise(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("u < v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("root")).union(
                edges.select("u", "u").distinct())
        before = state
        # Large star: larger neighbours move from a node to the smallest node around it.
        both = edges.select(F.col("v").alias("x"), F.col("u").alias("y")).union(edges.select(F.col("u").alias("x"), F.col("v").alias("y")))
        least = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        large = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).join(least, "x").select(
            F.col("y").alias("v"), F.col("m").alias("u")).distinct()
        # Small star: smaller neighbours, and the node itself, move to the smallest of them.
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
        edges = materialise(small.select("e.v", F.col("e.m").alias("u")).where("u < v").distinct(), "links")


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, fingerprint, component_id) of all documents; component_id is the group's smallest doc_id."""
    prints = materialise(fingerprints(docs, width, id_col, text_col), "fingerprints")
    each = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = components(fingerprint_links(each, radius))
    grouped = each.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    names = grouped.join(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group, with all columns: the one with the smallest id (null before any), or text hash for equal ids."""
    # Different texts may share an id, so a row is known by both; rows alike in both are copies.
    rows = docs.withColumn("_row", F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    groups = materialise(near_duplicates(rows.select("_row", text_col), width, radius, "_row", text_col), "groups").withColumnRenamed("doc_id", "_row")
    kept = rows.join(groups.where("_row > component_id").select("_row").distinct(), "_row", "left_anti")
    repeated = groups.groupBy("_row").count().where("count > 1").select("_row")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "_row", "left_anti").unionByName(kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by fingerprints of three-word shingles within two bits."""
    return near_duplicates(documents(spark, data_dir), 3, 2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
