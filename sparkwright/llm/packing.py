"""Pack documents of tokens into as few fixed-size sequences as possible.

Documents longer than a sequence are cut into full pieces with one shorter
piece in front.  The plan is a linear grouping scheme:

1. pieces longer than an eighth of a sequence are sorted and dealt into groups
   of equal cardinality, and each length is rounded up to its group's largest;
2. with so few sizes left, a linear program (column generation with a knapsack
   for pricing) finds how often to use each configuration of sizes;
3. actual pieces take the places of the rounded ones;
4. what is left, and all short pieces, go best-fit into the room that remains.

The plan depends only on how many pieces there are of each length, at most one
number per length.  It is a list of runs, ``pieces i0 to i1 of length n go m to
a sequence from sequence s on``, whose number depends on the sequence size and
not on the rows.  The pieces themselves are numbered and placed on the
executors.

Null texts count as empty; every document ends with ``end_id``, so an empty one
has one token.  Null and repeated ids are packed like any others.  An empty
table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm.tables import documents, materialise
from sparkwright.llm.tokens import encoder, read_definition
from sparkwright.session import ship_package

#: Groups of equal cardinality among the long pieces.
GROUPS = 100
#: Pieces of a length that one task numbers.
NUMBERED_TOGETHER = 20_000


@dataclass
class Room:
    """``n`` alike sequences from ``first`` on, filled up to ``used``."""

    first: int
    n: int
    used: int


class Plan:
    """Runs of alike pieces and their places, built up from counts by length."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, first piece, per sequence, sequence, offset
        self._rooms: dict[int, list[Room]] = defaultdict(list)
        self._free: list[int] = []  # sizes of rooms that exist, ascending

    def open(self, n: int) -> Room:
        room = Room(self.sequences, n, 0)
        self.sequences += n
        return room

    def put(self, room: Room, length: int, first: int, each: int = 1) -> None:
        """Place ``each`` pieces of a length, from the ``first`` on, in every sequence of the room."""
        self.runs.append((length, first, each, room.first, room.used))
        room.used += length * each

    def keep(self, room: Room) -> None:
        free = self.capacity - room.used
        if free and room.n:
            if not self._rooms[free]:
                insort(self._free, free)
            self._rooms[free].append(room)

    def tightest(self, length: int) -> Room | None:
        """Take out a room with the least space that still holds the length."""
        at = bisect_left(self._free, length)
        if at == len(self._free):
            return None
        rooms = self._rooms[self._free[at]]
        room = rooms.pop()
        if not rooms:
            del self._free[at]
        return room

    def best_fit(self, length: int, first: int, n: int) -> None:
        """Place pieces ``first`` to ``first + n`` of a length, opening sequences when no room is left."""
        while n:
            room = self.tightest(length) or self.open(-(-n // (self.capacity // length)))
            each = min((self.capacity - room.used) // length, max(1, n // room.n))
            full = min(room.n, n // each)
            if full < room.n:
                self.keep(Room(room.first + full, room.n - full, room.used))
                room.n = full
            self.put(room, length, first, each)
            self.keep(room)
            first, n = first + full * each, n - full * each


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """How often to use which multiset of sizes: the cutting-stock linear program by column generation."""
    k = len(sizes)
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.linalg.inv(patterns)
    most = int(capacity // sizes.min())
    for step in range(40 * k):
        value = inverse.sum(axis=0)  # duals: each configuration costs one sequence
        best = np.zeros(capacity + 1)
        picks = []
        for _ in range(most):  # the most valuable configuration with one more piece at each turn
            longer, pick = best.copy(), np.full(capacity + 1, -1)
            for g in range(k):
                if value[g] > 0:
                    with_g = best[:capacity + 1 - sizes[g]] + value[g]
                    better = with_g > longer[sizes[g]:] + 1e-12
                    longer[sizes[g]:][better] = with_g[better]
                    pick[sizes[g]:][better] = g
            picks.append(pick)
            if (pick < 0).all():
                break
            best = longer
        if best[capacity] <= 1 + 1e-6:
            break
        column, room = np.zeros(k), capacity
        for pick in reversed(picks):
            if pick[room] >= 0:
                column[pick[room]] += 1
                room -= sizes[pick[room]]
        change, amount = inverse @ column, inverse @ demand
        ratio = np.where(change > 1e-9, np.maximum(amount, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        patterns[:, out] = column
        if step % 50 == 49:
            inverse = np.linalg.inv(patterns)
        else:
            inverse[out] /= change[out]
            others = np.arange(k) != out
            inverse[others] -= np.outer(change[others], inverse[out])
    amount = np.linalg.solve(patterns, demand)
    return [(patterns[:, j].astype(int), amount[j]) for j in range(k)]


def plan(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> Plan:
    """Places for ``counts[length]`` pieces of each length."""
    out = Plan(capacity)
    long = sorted((n for n in counts if n > capacity // 8 and n < capacity), reverse=True)
    if counts.get(capacity):
        out.put(out.open(counts[capacity]), capacity, 0)
    total = sum(counts[n] for n in long)
    left: dict[int, list[tuple[int, int]]] = defaultdict(list)
    if total:
        size = -(-total // groups)
        dealt: list[list[list[int]]] = [[]]  # per group: [length, first piece, pieces]
        room = size
        for n in long:
            first, rest = 0, counts[n]
            while rest:
                take = min(rest, room)
                dealt[-1].append([n, first, take])
                first, rest, room = first + take, rest - take, room - take
                if not room:
                    dealt.append([])
                    room = size
        dealt = [g for g in dealt if g]
        rounded: dict[int, list[list[int]]] = {}
        for g in dealt:
            rounded.setdefault(g[0][0], []).extend(g)
        sizes = np.array(list(rounded))
        demand = np.array([sum(run[2] for run in rounded[s]) for s in sizes], float)
        for pattern, amount in configurations(sizes, demand, capacity):
            # The smallest place is left open: the fitting that follows finds the piece that fills it best.
            slots = [rounded[int(sizes[g])] for g in np.flatnonzero(pattern) for _ in range(pattern[g])]
            slots = slots[:-1] if len(slots) > 1 else slots
            rest = int(amount + 1e-6)
            while rest and slots:
                # As many sequences as get the same lengths, one for each slot, from what the groups still have.
                wanted = defaultdict(int)
                for runs in slots:
                    wanted[id(runs)] += 1
                if not all(runs for runs in slots):
                    break
                same = min(rest, *(runs[0][2] // wanted[id(runs)] for runs in slots))
                together = same > 0
                same = same or 1
                if not together and any(sum(r[2] for r in runs) < wanted[id(runs)] for runs in slots):
                    break
                place = out.open(same)
                for runs in slots:
                    length, first, n = runs[0]
                    out.put(place, length, first)
                    runs[0][1:] = [first + same, n - same]
                    if n == same:
                        del runs[0]
                out.keep(place)
                rest -= same
        for runs in rounded.values():
            for length, first, n in runs:
                left[length].append((first, n))
    for n in counts:
        if n <= capacity // 8:
            left[n].append((0, counts[n]))
    for n in sorted(left, reverse=True):
        for first, some in left[n]:
            out.best_fit(n, first, some)
    return out


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, piece, start, length, ids_crc32): each document's pieces of at most ``capacity`` tokens.

    ``tokenizer`` is the definition, as read from a ``tokenizers`` file.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def cut(batches):
        words = encoder(tokenizer)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            out = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py() or "") + end
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    stop = start + ((n - start - 1) % capacity + 1)
                    out.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, piece = stop, piece + 1
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add (sequence_id, offset) to rows with (doc_id, piece, length), none longer than ``capacity``.

    ``pieces`` is read three times and should be a written table.
    """
    ship_package(pieces.sparkSession)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = sorted(plan(counts, capacity).runs)
    table = np.array(runs or [(0,) * 5], "int64")
    shared = pieces.sparkSession.sparkContext.broadcast(table)
    parts = max(counts.values(), default=0) // NUMBERED_TOGETHER + 1

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        t = shared.value
        n, i = length.to_numpy("int64"), number.to_numpy("int64")
        at = np.searchsorted(t[:, 0] * (1 << 45) + t[:, 1], n * (1 << 45) + i, "right") - 1
        _, first, each, sequence, offset = t[at].T
        return pd.DataFrame({"sequence_id": sequence + (i - first) // each, "offset": offset + (i - first) % each * n})

    # A piece's number among those of its length: the pieces in earlier parts, and its place in its own.
    rows = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    before = (rows.groupBy("length", "_part").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n"))
              .drop("_n"))
    own = Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "start")
    return (rows.withColumn("_own", F.row_number().over(own) - 1)
            .join(before, ["length", "_part"])
            .withColumn("_place", placed("length", F.col("_before") + F.col("_own")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Cut whole documents into pieces and place each in a sequence of ``capacity`` tokens."""
    pieces = materialise(cut_documents(docs, read_definition(tokenizer_file), capacity), "pieces")
    return pack(pieces, capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents' pieces in sequences of 2,048 tokens, with the tokenizer in ``TOKENIZER_DIR``."""
    import os

    return packed_documents(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
