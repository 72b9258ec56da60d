"""Find passages of benchmark items in documents.

Texts are compared by shingles of five words (letters and digits, lower-cased).
For every item size, windows of that many shingles slide over the documents; each
window gets a 64-bit SimHash of its weighted shingles (a repeated one weighs more).
Fingerprints are compared in eight blocks of eight bits: two of them within
``RADIUS`` bits differ in at most two bits of some block, so looking up each
block's close values finds all of them.  What it finds is decided by the exact
weighted Jaccard similarity of the shingles.

An index of shingles names the items that a text shares enough of them with to be
similar at all.  A window is only fingerprinted around an item's own shingles and
compared with that item, which drops no match however many items there are.

The benchmark is read in blocks of bounded size, each sent to all tasks, so it may
grow; documents are scanned once per block.  Null and empty texts and items match
nothing.  A text or item of under five words is one shingle.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.shingles import shingled
from sparkwright.llm.tables import documents, slices
from sparkwright.session import load_table, ship_package

WIDTH, SIMILARITY, RADIUS = 5, 0.8, 20
#: Bytes of benchmark text in a block.
BLOCK_BYTES = 8 << 20
_NEAR = np.bitwise_count(np.arange(256, dtype="u1")[:, None] ^ np.arange(256, dtype="u1")) <= RADIUS // 8


def _prints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the windows of ``size`` shingles from each start, as rows of eight bytes."""
    low = int(starts.min())
    bits = np.unpackbits(hashes[low:int(starts.max()) + size].view("u1").reshape(-1, 8), axis=1)
    sums = np.concatenate([np.zeros((1, 64), "int32"), np.cumsum(bits, axis=0, dtype="int32")])
    return np.packbits((sums[starts - low + size] - sums[starts - low]) * 2 > size, axis=1)


class BenchmarkIndex:
    """Items with their fingerprints, and the items that hold each shingle."""

    def __init__(self, texts: list[bytes]):
        found = shingled(texts, WIDTH)
        bounds = found.bounds
        self.items = [found.hashes[a:b] for a, b in zip(bounds, bounds[1:])]
        self.counts = [Counter(h.tolist()) for h in self.items]
        self.sizes = np.diff(bounds)
        self.prints = np.concatenate([_prints(h, np.array([0]), len(h)) if len(h) else np.zeros((1, 8), "u1") for h in self.items])
        held = np.unique(np.rec.fromarrays([found.hashes, np.repeat(np.arange(len(texts)), self.sizes)], names="hash,item"))
        self.hashes, self.owner = np.ascontiguousarray(held["hash"]), np.ascontiguousarray(held["item"])
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.hashes >> np.uint64(42)] = True

    def find(self, texts: list[bytes]) -> list[tuple[int, int, float]]:
        """(text, item, similarity) for every item that a window of a text matches, with its best window."""
        found = shingled(texts, WIDTH)
        hits = np.flatnonzero(self.maybe[found.hashes >> np.uint64(42)])
        left = np.searchsorted(self.hashes, found.hashes[hits])
        right = np.searchsorted(self.hashes, found.hashes[hits], "right")
        hits, left, right = (x[right > left] for x in (hits, left, right))
        edges = np.searchsorted(hits, found.bounds)
        out = []
        for row in np.flatnonzero(np.diff(edges)).tolist():
            own = slice(edges[row], edges[row + 1])
            first, last = found.bounds[row:row + 2]
            for item in self._sharing(left[own], right[own], last - first):
                similarity = self._best(found.hashes[first:last], hits[own] - first, item)
                if similarity:
                    out.append((row, item, similarity))
        return out

    def _sharing(self, left: np.ndarray, right: np.ndarray, length: int) -> list[int]:
        """The items that share enough shingles with a text of some length for a similar window.

        ``left`` and ``right`` bound the owners of each shared shingle of the text.
        """
        starts, at, times = np.unique(left, return_index=True, return_counts=True)
        many = right[at] - starts
        entries = np.arange(many.sum()) + np.repeat(starts - np.cumsum(many) + many, many)
        items, which = np.unique(self.owner[entries], return_inverse=True)
        shared = np.bincount(which, np.repeat(times, many))
        # Similarity s of a window and an item with n shingles together takes s / (1 + s) * n common ones.
        together = self.sizes[items] + np.minimum(self.sizes[items], length)
        return items[shared * (1 + SIMILARITY) >= SIMILARITY * together - 1e-6].tolist()

    def _best(self, hashes: np.ndarray, spots: np.ndarray, item: int) -> float:
        """The highest similarity of an item and the windows that cover any of its shingles; 0 below ``SIMILARITY``."""
        size = int(self.sizes[item])
        window = min(size, len(hashes))
        spots = spots[np.isin(hashes[spots], self.items[item])]
        covered = np.zeros(len(hashes) + 1, "int64")
        np.add.at(covered, np.maximum(spots - window + 1, 0), 1)
        np.add.at(covered, spots + 1, -1)
        starts = np.flatnonzero(np.cumsum(covered)[:len(hashes) - window + 1])
        best = 0.0
        for part in np.split(starts, np.flatnonzero(np.diff(starts // 4096)) + 1):
            windows = _prints(hashes, part, window)
            close = _NEAR[windows, self.prints[item]].any(1)
            close &= np.bitwise_count(windows ^ self.prints[item]).sum(1) <= RADIUS
            for a in part[close].tolist():
                shared = (Counter(hashes[a:a + window].tolist()) & self.counts[item]).total()
                best = max(best, shared / (window + size - shared))
        return best if best >= SIMILARITY else 0.0


def benchmark_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text"):
    """Yield (ids, index) for blocks of items of about ``BLOCK_BYTES``, each broadcast to all tasks."""
    items = benchmark.select(F.col(id_col).alias("item"), F.lower(text_col).cast("binary").alias("text")).where("length(text) > 0")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        if rows:
            index = BenchmarkIndex([bytes(r["text"]) for r in rows])
            yield [r["item"] for r in rows], benchmark.sparkSession.sparkContext.broadcast(index)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, item_id, similarity): the items that documents hold, by similarity of 0.8 or more."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.lower(text_col).cast("binary").alias("text"))
    kind, item_kind = rows.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    schema = f"doc_id {kind.simpleString()}, item_id {item_kind.simpleString()}, similarity double"

    def search(names, index):
        def run(batches):
            for batch in slices(batches, "text"):
                found = index.value.find([t.as_py() or b"" for t in batch.column("text")])
                if found:
                    row, item, similarity = zip(*found)
                    items = pa.array([names[i] for i in item])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row)), items, pa.array(similarity)], ["doc_id", "item_id", "similarity"])
        return rows.mapInArrow(run, schema)

    parts = [search(names, index) for names, index in benchmark_blocks(benchmark)]
    return reduce(DataFrame.unionByName, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no item of the benchmark, with all their columns."""
    ship_package(docs.sparkSession)
    for _, index in benchmark_blocks(benchmark):
        def clean(batches, index=index):
            for batch in slices(batches, text_col):
                texts = [(t.as_py() or "").lower().encode() for t in batch.column(text_col)]
                dirty = {row for row, _, _ in index.value.find(texts)}
                yield batch.take(pa.array([i for i in range(len(texts)) if i not in dirty], pa.int64()))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents of a data folder."""
    return benchmark_matches(documents(spark, data_dir), load_table(spark, data_dir, "benchmark"))
