"""Keyed random draws.

``F.rand`` depends on how rows are partitioned, so a sample taken with it
changes when a cluster re-plans a job or an executor is lost and a task is
re-run.  Every random choice in this library is instead a pure function of a
seed, a salt naming the draw, and the row's key: the same seed gives the same
result whatever the partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def _as_col(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.lit(x)
    return F.lit(x)


def keyed_uniform(seed: int, salt: str, *keys) -> Column:
    """Uniform draw in (0, 1) from ``xxhash64(seed, salt, keys...)``.

    ``keys`` are Columns (or literals) identifying the row and the draw.
    The top 53 bits of the hash give a double that is never 0 or 1.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[_as_col(k) for k in keys])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def keyed_normal(seed: int, salt: str, *keys) -> Column:
    """Standard normal draw by Box-Muller over two keyed uniforms."""
    u1 = keyed_uniform(seed, salt + ":n1", *keys)
    u2 = keyed_uniform(seed, salt + ":n2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def keyed_index(seed: int, salt: str, n: Column, *keys) -> Column:
    """Uniform integer in ``[0, n)`` (n a Column), or null when n is 0 or null."""
    u = keyed_uniform(seed, salt, *keys)
    return F.when(n > 0, F.floor(u * n).cast("long"))
