"""Repair conversations at the least cost, so that user and assistant take turns.

A sound conversation is empty, or turns of a user and an assistant by turns, with at most
one system turn before them.  A turn is faulty if it is blank, if it repeats the role and text
of an earlier one, or if its text breaks off before a full stop; only the first of these
counts.  A repair keeps, relabels (R) or deletes turns and inserts empty ones; the
audit is the string of its edits' initials, and equally cheap repairs are told apart by it.

The cheapest repair is a lightest derivation: an item (turns done, last role) follows from
an earlier one by an edit, whose function adds its cost and its initial.  Longer audits
come after their beginnings, so no item can be improved once it leaves the agenda, and
the search ends when the goal does (Knuth, "A generalization of Dijkstra's algorithm").

Only the faults and first letters of roles take part in it, one character for a turn.  They
are ordered by ranges, so a very long conversation lies in many partitions; each stretch is
solved for every role that may precede it, and the solved stretches are the edits of a
second, much shorter derivation.  Turns that agree in all columns are counted first.

Null roles and texts count as empty, null turns come first, and turns of the same number follow in the order of
their roles and texts.  A conversation's audit has to fit into one cell (2 GB).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.tables import materialise, slices
from sparkwright.session import ship_package

KEEP, RELABEL, DELETE, INSERT, CUT = 0, 3, 4, 3, 3
#: What may stand before a turn: nothing, the system's turn, a user's, an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that a relabelled or inserted one becomes there.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: One character a turn, by the first letter of its role (o: any other): whole, cut off, blank, repeated.
WHOLE, CUT_OFF, BLANK, REPEATED = "suao", "SUAO", "0123", "4567"
#: Stretches of at most so many different turns are solved at once.
STRETCH = 256
SPACE = " \t\n\x0b\x0c\r"
ORDER = ["conv_id", "turn", "role", "begin", "same"]


@lru_cache(maxsize=256)
def edits(turn: str) -> dict[int, list[tuple[int, int, str]]]:
    """What can be done about a turn, by what stands before it: (what then stands last, cost, audit)."""
    if turn in BLANK + REPEATED:
        return {before: [(before, DELETE, "D")] for before in range(4)}
    cut = CUT if turn in CUT_OFF else 0
    is_now = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(turn.lower())
    found = {}
    for before in range(4):
        found[before] = [(before, DELETE, "D")]
        # An insertion comes right before a turn that stays; two would only lead back to the same role.
        for place, cost, audit in ((before, 0, ""), (NEXT[before], INSERT, "I")):
            if is_now == NEXT[place] or is_now == SYSTEM and place == NOTHING:
                found[before].append((is_now, cost + KEEP + cut, audit + "K"))
            found[before].append((NEXT[place], cost + RELABEL + cut, audit + "R"))
    return found


#: Insertions after the last turn.
END = {NOTHING: [(NOTHING, 0, "")], SYSTEM: [(ASSISTANT, 2 * INSERT, "II")], USER: [(ASSISTANT, INSERT, "I")], ASSISTANT: [(ASSISTANT, 0, "")]}


def derivations(steps: list[dict[int, list[tuple[int, int, str]]]], before: int) -> Iterator[tuple[int, int, str]]:
    """The lightest way through all steps to each last role, lightest first: (last role, cost, audit)."""
    agenda, final = [(0, "", 0, before)], set()
    while agenda:
        cost, audit, done, last = heappop(agenda)
        if (done, last) in final:
            continue
        final.add((done, last))
        if done == len(steps):
            yield last, cost, audit
            continue
        for then, more, edit in steps[done].get(last, ()):
            if (done + 1, then) not in final:
                heappush(agenda, (cost + more, audit + edit, done + 1, then))


@lru_cache(maxsize=1 << 14)
def stretch(turns: str) -> dict[int, list[tuple[int, int, str]]]:
    """A stretch of turns as one step."""
    steps = [edits(turn) for turn in turns]
    return {before: list(derivations(steps, before)) for before in range(4)}


def cheapest(steps: list[dict[int, list[tuple[int, int, str]]]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation."""
    while len(steps) > STRETCH:
        steps = [{before: list(derivations(steps[i:i + STRETCH], before)) for before in range(4)} for i in range(0, len(steps), STRETCH)]
    return next(derivations([*steps, END], NOTHING))[1:]


WAYS = pa.list_(pa.struct([("before", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))


def _solved(turns: pa.Array) -> pa.Array:
    def rows(text: str) -> list[dict]:
        parts = [stretch(text[i:i + STRETCH]) for i in range(0, len(text), STRETCH)]
        whole = parts[0] if len(parts) == 1 else {before: list(derivations(parts, before)) for before in range(4)}
        return [{"before": before, "last": last, "cost": cost, "audit": audit} for before, ways in whole.items() for last, cost, audit in ways]

    return pa.array([rows(text) for text in turns.to_pylist()], WAYS)


def _joined(stretches: pa.Array) -> pa.Array:
    def repair(stretches: list[list[dict]]) -> dict:
        steps = [{before: [(w["last"], w["cost"], w["audit"]) for w in ways if w["before"] == before] for before in range(4)} for ways in stretches]
        return dict(zip(("cost", "audit"), cheapest(steps), strict=True))

    return pa.array([repair(ways) for ways in stretches.to_pylist()], pa.struct([("cost", pa.int64()), ("audit", pa.string())]))


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with what orders them: ``begin`` and ``same`` stand for the text."""
    text = F.coalesce("text", F.lit(""))
    return conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.substring(text, 1, 64).alias("begin"), F.xxhash64(text).alias("same"), text.alias("text"))


def repairs(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``conversations`` has conv_id, turn, role and text; other columns are ignored.  Returns
    (conv_id, blank, duplicate, truncated, illegal, cost, audit): how many turns have each fault first,
    how many neighbours can't follow each other, and the repair.
    """
    ship_package(conversations.sparkSession)
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    kind = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), WHOLE).otherwise(CUT_OFF)
    different = _turns(conversations).withColumn("kind", kind).groupBy(*ORDER, "kind").agg(F.count("*").cast("int").alias("copies"))
    placed = materialise(different.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).withColumn("place", F.monotonically_increasing_id()), "turns")

    # The first turn with some text has the least place.
    said = placed.where(F.col("kind") != BLANK).groupBy("conv_id", "role", "same").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    again = said.where("n > 1").select(*[F.col(c).alias(f"_{c}") for c in ("conv_id", "role", "same")], "first")
    keys = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("conv_id", "role", "same")]
    letter = F.substring("role", 1, 1)
    role = F.when(letter == "s", 1).when(letter == "u", 2).when(letter == "a", 3).otherwise(4)
    sign = lambda signs: F.substring(signs, role, F.lit(1))
    repeated = sign(F.lit(REPEATED))
    turns = (F.when(F.col("kind") == BLANK, F.repeat(sign(F.col("kind")), F.col("copies")))
             .otherwise(F.concat(F.when(F.col("place") > F.col("first"), repeated).otherwise(sign(F.col("kind"))), F.repeat(repeated, F.col("copies") - 1))))
    written = placed.join(again, keys, "left").select("conv_id", "place", turns.alias("turns"))

    def in_order(rows: str, order: str, column: str):
        return F.transform(F.array_sort(F.collect_list(F.struct(order, rows))), lambda x: x[column])

    solved = F.arrow_udf(_solved, "array<struct<before:int,last:int,cost:long,audit:string>>")
    joined = F.arrow_udf(_joined, "struct<cost:long,audit:string>")
    stretches = (written.groupBy("conv_id", F.shiftright("place", 8).alias("stretch")).agg(F.array_join(in_order("turns", "place", "turns"), "").alias("turns"))
                 .withColumn("ways", solved("turns")))
    whole = stretches.groupBy("conv_id").agg(F.array_join(in_order("turns", "stretch", "turns"), "").alias("turns"), in_order("ways", "stretch", "ways").alias("ways"))
    count = lambda signs: F.regexp_count("turns", F.lit(f"[{signs}]")).cast("long")
    roles = F.translate("turns", CUT_OFF + BLANK + REPEATED, WHOLE * 3)
    legal = F.regexp_count(roles, F.lit("(?=su|ua|au)."))
    return whole.withColumn("_repair", joined("ways")).select(
        "conv_id", count(BLANK).alias("blank"), count(REPEATED).alias("duplicate"), count(CUT_OFF).alias("truncated"),
        (F.length("turns") - 1 - legal).cast("long").alias("illegal"), "_repair.cost", "_repair.audit")


def repaired_turns(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired conversations, given what ``repairs`` found: rows (conv_id, turn, role, text, edit).

    Inserted turns have no turn number and an empty text.  The turns of a conversation come one after
    another in one partition, in order, and pass through its task as a stream.
    """
    columns = "conv_id", "turn", "role", "text", "edit"

    def apply(batches):
        conv, audit, at, last = None, "", 0, NOTHING
        out: list[tuple] = []

        def insert():
            nonlocal at, last
            while audit[at:at + 1] == "I":
                last, at = NEXT[last], at + 1
                out.append((conv, None, ROLES[last], "", "I"))

        for batch in batches:
            for part in slices([batch], "text"):
                for own, turn, role, text, plan in zip(*(part.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "audit")), strict=True):
                    if plan is not None:
                        insert()
                        conv, audit, at, last = own, plan, 0, NOTHING
                        continue
                    insert()
                    edit, at = audit[at], at + 1
                    if edit == "R":
                        last = NEXT[last]
                        role = ROLES[last]
                    elif edit == "K":
                        last = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                    if edit != "D":
                        out.append((conv, turn, role, text, edit))
                yield pa.RecordBatch.from_pylist([dict(zip(columns, row, strict=True)) for row in out], schema)
                out.clear()
        insert()
        yield pa.RecordBatch.from_pylist([dict(zip(columns, row, strict=True)) for row in out], schema)

    ship_package(conversations.sparkSession)
    types = dict(conversations.dtypes)
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    schema = pa.schema([("conv_id", arrow[types["conv_id"]]), ("turn", arrow[types["turn"]]), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
    rows = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    # Each conversation's audit comes before its turns.
    both = rows.unionByName(found.select("conv_id", "audit"), allowMissingColumns=True)
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:]).select("conv_id", "turn", "role", "text", "audit")
            .mapInArrow(apply, f"conv_id {types['conv_id']}, turn {types['turn']}, role string, text string, edit string"))
