from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from sparkwright.llm import conversations
from sparkwright.llm.conversations import cheapest, edits, repaired_turns, repairs, stretch


def every_repair(turns):
    """All repairs with at most two insertions in a row, as (cost, audit)."""
    for kept in itertools.product("KRD", repeat=len(turns)):
        for gaps in itertools.product(range(3), repeat=len(turns) + 1):
            audit = "".join("I" * gap + edit for gap, edit in zip(gaps, kept)) + "I" * gaps[-1]
            cost = 3 * audit.count("I") + 3 * audit.count("R") + 4 * audit.count("D") + 3 * sum(t.isupper() and e != "D" for t, e in zip(turns, kept))
            if any(t.isdigit() and e != "D" for t, e in zip(turns, kept)):
                continue
            free = [set("ua")] * gaps[0]
            for turn, edit, gap in zip(turns, kept, gaps[1:]):
                free += [{turn.lower()}] if edit == "K" else [set("ua")] if edit == "R" else []
                free += [set("ua")] * gap
            if any(re.fullmatch("(s?(ua)+)?", "".join(roles)) for roles in itertools.product(*free)):
                yield cost, audit


def test_cheapest_repair_equals_all_repairs_tried():
    draw = random.Random(3)
    for n in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 3, 3, 4, 4):
        turns = "".join(draw.choice("suaosuaSUAO05") for _ in range(n))
        assert cheapest([edits(t) for t in turns]) == min(every_repair(turns)), turns


def test_stretches_give_the_same_repair(monkeypatch):
    draw = random.Random(5)
    for n in (5, 17, 40):
        turns = "".join(draw.choice("suauauaUA15o") for _ in range(n))
        whole = cheapest([edits(t) for t in turns])
        assert cheapest([stretch(turns[i:i + 3]) for i in range(0, n, 3)]) == whole
        monkeypatch.setattr(conversations, "STRETCH", 4)
        assert cheapest([edits(t) for t in turns]) == whole
        monkeypatch.undo()


def plain(rows):
    """Signs of a conversation's turns, one after another."""
    seen, signs = set(), ""
    for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or "")):
        role, text = role or "", text or ""
        place = "sua".find(role[:1]) if role[:1] else 3
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        signs += ("0123" if not end else "4567" if (role, text) in seen else "suao" if end in ".!?" else "SUAO")[place]
        seen.add((role, text))
    return signs


def test_repairs_of_odd_conversations(spark):
    """Made-up turns with nulls, repeats and long conversations."""
    draw = random.Random(9)
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (2, None, None, None), (3, 0, "user", "Cut"), (4, 5, "system", "Be kind."),
            (5, 0, "user", "A."), (5, 0, "user", "A."), (5, 0, "user", "A."), (5, 3, "assistant", "x" * 100_000 + "!"), (6, 1, "tool", " \n")]
    rows += [(7, draw.choice([None, *range(900)]), draw.choice(["user", "assistant", "system", "User", ""]), draw.choice("abcdefgh") * draw.randrange(3) + draw.choice([".", "", "?  "])) for _ in range(1500)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("audit", F.lit(1)).repartition(5)
    found = repairs(table)
    by_conv = {r["conv_id"]: r for r in found.collect()}
    turns = {c: sorted((r[1:] for r in rows if r[0] == c), key=lambda r: (r[0] is not None, r[0] or 0)) for c in by_conv}
    assert set(by_conv) == set(range(1, 8))
    for conv, row in by_conv.items():
        signs = plain(turns[conv])
        letters = signs.translate(str.maketrans("SUAO01234567", "suao" * 3))
        assert (row["cost"], row["audit"]) == cheapest([edits(t) for t in signs])
        assert [row[c] for c in ("blank", "duplicate", "truncated")] == [sum(t in x for t in signs) for x in ("0123", "4567", "SUAO")]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(letters))
    after = {}
    for r in repaired_turns(table, found).collect():
        after.setdefault(r["conv_id"], []).append(r)
    for conv, turns in after.items():
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in turns))
        assert "".join(t["edit"] for t in turns) == by_conv[conv]["audit"].replace("D", "")
    assert [(t["role"], t["text"]) for t in after[1]] == [("user", "Hi."), ("assistant", "Hello.")]
    assert repairs(table.limit(0)).count() == 0 and repaired_turns(table.limit(0), found.limit(0)).count() == 0
