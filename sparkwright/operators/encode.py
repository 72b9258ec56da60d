"""Encoders and scalers fitted on train rows and applied to any rows.

Fitted state is small (level lists, means, spreads) and is applied as literal
expressions, so applying an encoder is a narrow projection with no shuffle.
Level lists are bounded by ``MAX_LEVELS``; beyond it use the sparse
``OneHotEncoder`` path in Spark ML.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LEVELS = 5000


def fitted_levels(df: DataFrame, col: str) -> list:
    """Sorted distinct non-null values of ``col`` (binary order for strings)."""
    levels = df.select(col).filter(F.col(col).isNotNull()).distinct()
    n = levels.count()
    if n > MAX_LEVELS:
        raise ValueError(f"{col} has {n} levels, more than {MAX_LEVELS}; use a sparse encoder")
    return sorted(r[0] for r in levels.collect())


def binary_code(col: Column, levels: Sequence, signed: bool = True) -> Column:
    """First level -1 (or 0), second +1 (or 1), missing or unseen 0."""
    lo, hi = (-1, 1) if signed else (0, 1)
    out = F.lit(0)
    if len(levels) > 0:
        out = F.when(col == F.lit(levels[0]), F.lit(lo))
        if len(levels) > 1:
            out = out.when(col == F.lit(levels[1]), F.lit(hi))
        out = out.otherwise(F.lit(0))
    return out.cast("int")


def ordinal_code(col: Column, levels: Sequence, reverse: bool = False) -> Column:
    """1-based position in ``levels`` (or len+1 minus it when reversed); missing 0."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), col) if levels else F.lit(0)
    if reverse:
        pos = F.when(pos > 0, F.lit(len(levels) + 1) - pos).otherwise(0)
    return F.coalesce(pos, F.lit(0)).cast("int")


def align_levels(col: Column, levels: Sequence) -> Column:
    """Keep values in ``levels``; anything else becomes null."""
    return F.when(col.isin(*levels), col)


def one_hot_columns(col: str, levels: Sequence, drop_first: bool = True,
                    sep: str = "_") -> dict[str, Column]:
    """Indicator columns ``<col><sep><level>`` (first sorted level dropped).

    A null or unseen value gives 0 in every indicator.
    """
    use = list(levels)[1:] if drop_first else list(levels)
    c = F.col(col)
    return {f"{col}{sep}{lv}": F.coalesce((c == F.lit(lv)).cast("int"), F.lit(0)) for lv in use}


def one_hot_long(df: DataFrame, key: str, cols: Sequence[str], levels: Mapping[str, Sequence],
                 drop_first: bool = True) -> DataFrame:
    """One-hot indicators in long form: one row per (key, feature) with value."""
    entries = []
    for col in cols:
        for name, expr in one_hot_columns(col, levels[col], drop_first).items():
            entries.append(F.struct(F.lit(name).alias("feature"), expr.alias("value")))
    return df.select(F.col(key), F.inline(F.array(*entries)))


def split_tags(col: Column, sep: str = ",") -> Column:
    """Tags split on ``sep`` only, spaces and case kept, empty pieces dropped."""
    parts = F.split(col, sep)
    return F.filter(parts, lambda t: t != F.lit(""))


def tag_vocabulary(df: DataFrame, tags: str, sep: str = ",") -> list[str]:
    """Sorted distinct tags of the table (fitted state, bounded by ``MAX_LEVELS``)."""
    vocab = df.select(F.explode(split_tags(F.col(tags), sep)).alias("t")).distinct()
    n = vocab.count()
    if n > MAX_LEVELS:
        raise ValueError(f"{n} distinct tags; use a sparse encoder")
    return sorted(r[0] for r in vocab.collect())


def tag_multi_hot_long(df: DataFrame, key: str, tags: str, sep: str = ",") -> DataFrame:
    """One row per (key, tag) for every distinct tag in the table; 1 if listed, else 0.

    The vocabulary is fitted once; every row then expands over it in a narrow
    projection, with no join.
    """
    vocab = tag_vocabulary(df, tags, sep)
    arr = split_tags(F.col(tags), sep)
    return df.select(
        F.col(key),
        F.inline(F.array(*[
            F.struct(F.lit(t).alias("tag"),
                     F.coalesce(F.array_contains(arr, F.lit(t)).cast("int"), F.lit(0)).alias("value"))
            for t in vocab
        ])) if vocab else F.inline(F.array().cast("array<struct<tag:string,value:int>>")),
    )


def tag_indicator_columns(tags: str, vocab: Sequence[str], sep: str = ",",
                          prefix: str = "tag_") -> dict[str, Column]:
    """Wide 0/1 tag columns for a fixed vocabulary."""
    arr = split_tags(F.col(tags), sep)
    return {f"{prefix}{i}": F.coalesce(F.array_contains(arr, F.lit(t)).cast("int"), F.lit(0))
            for i, t in enumerate(vocab)}


def frequency_encode(df: DataFrame, key: str, fit_on: DataFrame, out: str = "user_freq") -> DataFrame:
    """ln(train row count of the key); keys unseen in train get 0.

    The count table is an aggregate over train; it is joined back with a
    shuffle join (or broadcast when AQE finds it small).
    """
    counts = fit_on.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    return df.join(counts, key, "left").withColumn(
        out, F.when(F.col("_c") >= 1, F.log(F.col("_c"))).otherwise(F.lit(0.0))
    ).drop("_c")


def fit_standardizer(fit_on: DataFrame, cols: Sequence[str], ddof: int = 1) -> dict[str, tuple]:
    """Train mean and spread (divisor n - ddof) per column, from one aggregate."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"),
                 (F.stddev_samp(x) if ddof == 1 else F.stddev_pop(x)).alias(f"s_{c}")]
    row = fit_on.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardize_columns(stats: Mapping[str, tuple]) -> dict[str, Column]:
    """z = (x - mean)/sd; a constant (or undefined-spread) column gives 0."""
    out = {}
    for c, (m, s) in stats.items():
        x = F.col(c).cast("double")
        if m is None:
            out[c] = F.lit(None).cast("double")
        elif not s:
            out[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c] = (x - F.lit(m)) / F.lit(s)
    return out


def polynomial_exponents(n_vars: int, degree: int) -> list[tuple[int, ...]]:
    """All exponent tuples with total degree 1..degree, by degree then lexicographic."""
    out = []
    for d in range(1, degree + 1):
        for combo in itertools.product(range(d, -1, -1), repeat=n_vars):
            if sum(combo) == d:
                out.append(combo)
    return out


def polynomial_terms(cols: Sequence[str], degree: int = 5) -> dict[str, Column]:
    """Monomials named by exponents 'a_b_c_d'; a null input gives null."""
    out = {}
    for ex in polynomial_exponents(len(cols), degree):
        term = F.lit(1.0)
        for c, e in zip(cols, ex):
            for _ in range(e):
                term = term * F.col(c).cast("double")
        out["_".join(map(str, ex))] = term
    return out


def pairwise_products(cols: Sequence[str]) -> list[tuple[str, str, Column]]:
    """x_i * x_j for i <= j in listed order."""
    return [(a, b, F.col(a) * F.col(b))
            for i, a in enumerate(cols) for b in cols[i:]]


def pairwise_ratios(cols: Sequence[str], eps: float = 1e-6) -> list[tuple[str, str, Column]]:
    """x_j/(x_i + eps) for i < j and the signed square root for i = j, per row."""
    out = []
    for i, a in enumerate(cols):
        x = F.col(a)
        out.append((a, a, F.signum(x) * F.sqrt(F.abs(x))))
        for b in cols[i + 1:]:
            out.append((a, b, F.try_divide(F.col(b), x + F.lit(eps))))
    return out


def pairs_long(df: DataFrame, key: str, pairs: list[tuple[str, str, Column]]) -> DataFrame:
    """Pairwise features in long form: one row per (key, a, b) with value."""
    return df.select(F.col(key), F.inline(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), v.cast("double").alias("value"))
        for a, b, v in pairs
    ])))
