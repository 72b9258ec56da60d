from __future__ import annotations

import random
import zlib
from functools import cache

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkwright.llm import tokens
from sparkwright.llm.packing import packed_documents, plan
from sparkwright.llm.token_store import read_documents, write_tokens


@cache
def _tokenizer(path):
    return Tokenizer.from_file(path)


def _plain_ids(path, text):
    return _tokenizer(path).encode(text or "", add_special_tokens=False).ids


def test_word_ids_equal_whole_text_ids(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokens, "PART_CHARS", 20)
    words, draw = tokens.WordEncoder(tokens.read_definition(tokenizer_file)), random.Random(1)
    alphabet = "abÉß  \n\t'sé1., 　\x1c中 <|endoftext|>"
    for _ in range(3000):
        text = "".join(draw.choice(alphabet) for _ in range(draw.randint(0, 40)))
        assert np.frombuffer(words.encode(text), "<u4").tolist() == _plain_ids(tokenizer_file, text)


def test_plan_places_every_piece_without_gaps():
    draw = random.Random(2)
    for n in (0, 1, 40, 3000):
        counts = {}
        for _ in range(n):
            size = min(512, max(1, int(draw.lognormvariate(5, 1))))
            counts[size] = counts.get(size, 0) + 1
        made = plan(counts, 512, groups=30)
        runs = sorted(made.runs)
        used: dict[int, list] = {}
        for size, many in counts.items():
            own = [r for r in runs if r[0] == size]
            for i in range(many):
                _, first, each, sequence, offset = [r for r in own if r[1] <= i][-1]
                used.setdefault(sequence + (i - first) // each, []).append((offset + (i - first) % each * size, size))
        for places in used.values():
            at = 0
            for offset, size in sorted(places):
                assert offset == at
                at += size
            assert at <= 512
        assert len(used) == made.sequences
        total = sum(size * many for size, many in counts.items())
        assert made.sequences <= 1.03 * total / 512 + 2


def test_packing_keeps_all_tokens_of_odd_documents(odd_docs, tokenizer_file):
    rows = packed_documents(odd_docs, tokenizer_file, 256).collect()
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    assert {r["doc_id"] for r in rows} == set(texts)
    for doc, text in texts.items():
        ids = [*_plain_ids(tokenizer_file, text), 0]
        own = sorted({(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == doc})
        assert sum(p[2] for p in own) == len(ids) and all(p[2] == 256 for p in own[1:])
        for _, start, n, crc in own:
            assert crc == zlib.crc32(np.array(ids[start:start + n], "<u4").tobytes())
    assert packed_documents(odd_docs.limit(0), tokenizer_file, 256).count() == 0


def test_token_files_round_trip(spark, odd_docs, tokenizer_file, scratch):
    write_tokens(odd_docs, f"{scratch}/tokens", tokens.read_definition(tokenizer_file))
    rows = sorted(read_documents(spark, f"{scratch}/tokens").collect(), key=lambda r: r["start"])
    expected = odd_docs.orderBy(F.asc_nulls_first("doc_id"), "text").collect()
    at = 0
    for got, doc in zip(rows, expected, strict=True):
        ids = [*_plain_ids(tokenizer_file, doc["text"]), 0]
        assert (got["doc_id"], got["start"]) == (doc["doc_id"], at)
        assert np.frombuffer(got["ids"], "<u4").tolist() == ids
        at += len(ids)
    assert {r["doc_id"] for r in read_documents(spark, f"{scratch}/tokens", [7, 8, 99]).collect()} == {7, 8}
