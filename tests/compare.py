"""Row-set comparison with float tolerance, for checking jobs against SQL."""

from __future__ import annotations

import math
import os

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def _key(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def raw(v):
    """Plain Python values from a Spark or DuckDB row cell."""
    if isinstance(v, (list, tuple)):
        return [raw(x) for x in v]
    if hasattr(v, "toArray"):
        return [float(x) for x in v.toArray()]
    return v


def same_rows(got_cols, got_rows, exp_cols, exp_rows) -> str | None:
    """None when both row sets match (order-free, floats to 1e-6), else a message."""
    if list(got_cols) != list(exp_cols):
        return f"columns {list(got_cols)} != {list(exp_cols)}"
    a = _key([[raw(x) for x in r] for r in got_rows])
    b = _key([[raw(x) for x in r] for r in exp_rows])
    if len(a) != len(b):
        return f"{len(a)} rows != {len(b)} rows"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[0]}"
    return None


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con
