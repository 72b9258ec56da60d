"""Repeatable made-up prose for the tests."""

from __future__ import annotations

import random

WORDS = "the river of stone carries slow green light over hills and under old quiet bridges near warm towns".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + (str(draw.randrange(99)) if draw.random() < 0.2 else "") for _ in range(n))
