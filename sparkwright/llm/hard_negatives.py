"""Hard negatives: rows of another label that are nearly as like an anchor as its positives.

Vectors are compared by the inner product of their components, scaled and rounded down to whole
numbers, so scores are exact and ties are real ones.  An anchor's positives are the best rows of its own
label.  Each positive has a window of scores, a share of its own, from which the best rows of other labels come.

Rows lie in blocks, and every anchor searches every block for its best rows by the threshold algorithm
(Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware"):

- each block has its rows sorted by every component; an anchor reads these lists from the top where its
  own component is positive, and from the bottom where it is negative;
- rows met in any list are scored in full;
- the components reached last bound the score of all rows not met yet.  The search ends once
  this bound is strictly below the last place of every window, or below the window itself.

The best of all blocks are then ranked.  Work grows with anchors times rows, but what meets in one
task is bounded by ``ROWS`` and ``ANCHORS``.

Rows with a null id or label, a null vector, or a null or infinite component take no part; of rows that
share an id, one does.  Shorter vectors count as ending in zeros.  Scores are exact up to 2^53.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.tables import materialise
from sparkwright.session import ship_package

#: Rows and anchors that meet in one task, about.
ROWS, ANCHORS = 16_384, 4_096


class Block:
    """Rows of a block with a sorted list for each component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        # Sums of whole numbers below 2^24 are exact in single precision.
        exact = np.abs(vectors).max(initial=0) ** 2 * max(1, vectors.shape[1]) < 1 << 24
        self.vectors = vectors[order].astype("f4" if exact else "f8")
        self.lists = np.ascontiguousarray(np.argsort(self.vectors, axis=0).T)

    def best(self, anchor: np.ndarray, rows: np.ndarray, windows: list[tuple[float, float]], n: int) -> list[list[tuple[int, int]]]:
        """The first ``n`` of some rows (a mask) in each window of scores: (score, id), higher scores and then smaller ids first."""
        anchor = anchor.astype(self.vectors.dtype)
        size, up, down = len(self.ids), np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        seen, scores, found = np.zeros(size, bool), np.zeros(size, "f8"), [[] for _ in windows]
        open_windows, depth = set(range(len(windows))), max(32, size // 256)
        while open_windows:
            depth = min(depth, size)
            met = np.zeros(size, bool)
            met[self.lists[up, size - depth:]] = True
            met[self.lists[down, :depth]] = True
            new = np.flatnonzero(met & ~seen)
            scores[new] = self.vectors[new] @ anchor
            seen |= met
            edge = np.concatenate([self.vectors[self.lists[up, size - depth], up] * anchor[up], self.vectors[self.lists[down, depth - 1], down] * anchor[down]])
            bound = edge.sum(dtype="f8")
            if depth == size:
                # Rows not met have zeros, or a zero anchor, in all components.
                seen[:] = True
            whole = seen.all()
            for w in [w for w in open_windows if whole or bound < windows[w][1]]:
                low, high = windows[w]
                inside = np.flatnonzero(seen & rows & (scores >= low) & (scores <= high))
                if len(inside) > n:
                    last = np.partition(scores[inside], len(inside) - n)[len(inside) - n]
                    inside = inside[scores[inside] >= last]
                inside = inside[np.argsort(-scores[inside], kind="stable")][:n]
                if whole or bound < low or len(inside) == n and bound < scores[inside[-1]]:
                    found[w] = [(int(scores[i]), int(self.ids[i])) for i in inside]
                    open_windows.remove(w)
            depth *= 4
        return found


def _vectors(column: pa.ChunkedArray, scale: int, dimensions: int) -> np.ndarray:
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), dimensions))
    out[np.arange(dimensions) < lengths[:, None]] = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype("f8"))
    return out


def hard_negatives(items: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor and positive: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``items`` has id, label, vector and anchor (whether to mine for this row); other columns are ignored.
    Negatives score between ``low`` and ``high`` per cent of their positive.  Anchors without
    positives, and positives without negatives, have no rows.
    """
    spark = items.sparkSession
    ship_package(spark)
    infinite = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = items.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~infinite)
    rows = materialise(sound.groupBy(F.col("id").cast("long").alias("id")).agg(F.min(F.struct("label", "vector", F.coalesce("anchor", F.lit(False)).alias("anchor"))).alias("_row"))
                       .select("id", "_row.*"), "vectors")
    n, anchors, dimensions = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    row_parts, anchor_parts, dimensions = -(-n // ROWS) or 1, -(-anchors // ANCHORS) or 1, dimensions or 0
    part = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Each block of rows meets each block of anchors in one task.
    blocks = rows.select("id", F.xxhash64("label").alias("label"), "vector", part("id", row_parts).alias("block"), every(anchor_parts).alias("part"))

    def search(anchors: DataFrame, wanted: int, same: bool) -> DataFrame:
        """Rows (anchor_id, positive_id, positive_score, id, score): the first of every block."""
        def meet(left: pa.Table, right: pa.Table) -> pa.Table:
            out = []
            if left.num_rows and right.num_rows:
                block = Block(left["id"].to_numpy(), left["label"].to_numpy(), _vectors(left["vector"], scale, dimensions))
                given = (right[c].to_pylist() for c in ("own", "own_label", "positives"))
                for own, label, pairs, vector in zip(*given, _vectors(right["own_vector"], scale, dimensions), strict=True):
                    if same:
                        mask, windows, pairs = (block.labels == label) & (block.ids != own), [(-np.inf, np.inf)], [{"id": None, "score": None}]
                    else:
                        # Whole scores from low to high per cent; below zero there are none.
                        mask, windows = block.labels != label, [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in pairs]
                    for pair, found in zip(pairs, block.best(vector, mask, windows, wanted), strict=True):
                        out += [(own, pair["id"], pair["score"], other, score) for score, other in found]
            columns = list(zip(*out, strict=True)) or [[]] * 5
            return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(("anchor_id", "positive_id", "positive_score", "id", "score"), columns, strict=True)})

        asked = anchors.select(F.col("id").alias("own"), F.xxhash64("label").alias("own_label"), F.col("vector").alias("own_vector"), "positives",
                               part("id", anchor_parts).alias("own_part"), every(row_parts).alias("own_block"))
        found = (blocks.groupBy("block", "part").cogroup(asked.groupBy("own_block", "own_part"))
                 .applyInArrow(meet, "anchor_id long, positive_id long, positive_score long, id long, score long"))
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)

    given = rows.where("anchor")
    none = F.lit(None).cast("array<struct<id:long,score:long>>")
    own = (search(given.withColumn("positives", none), positives, True).groupBy("anchor_id")
           .agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    asked = materialise(given.join(own, F.col("id") == F.col("anchor_id")), "anchors")
    return search(asked, negatives, False).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
