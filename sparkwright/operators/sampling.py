"""Exact, repeatable splitting, sampling and class rebalancing.

All samplers rank rows by a keyed uniform draw (see ``functions.draws``), so a
sample depends only on the seed and the row keys, never on partitioning.

Exact ranks are computed without a window over a whole class (which would put
a hot class into one task): draws are cut into buckets, bucket counts are
aggregated (a small table), their running offsets are joined back, and rows
are ranked only within ``(group, bucket)``.  The bucket count grows with the
largest group, so each window partition stays small at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.functions.draws import keyed_uniform

# Rows per (group, bucket) window partition that the bucket count aims for.
_ROWS_PER_BUCKET = 200_000


def _key_cols(keys: Sequence[str] | str) -> list[Column]:
    if isinstance(keys, str):
        keys = [keys]
    return [F.col(k) for k in keys]


def rank_by_draw(
    df: DataFrame,
    u: Column,
    group: Sequence[str] = (),
    pos_col: str = "pos",
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Add ``pos_col``: the 0-based rank of draw ``u`` within ``group``.

    Ranks are exact and ties (probability ~0) are broken by the draw's own
    bits, so ``pos`` is a uniformly random permutation of ``0..n_g-1``.
    ``group_sizes`` (group columns plus ``n``) may be passed when already known.
    """
    group = list(group)
    work = df.withColumn("_u", u)
    if group_sizes is None:
        group_sizes = work.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    largest = group_sizes.agg(F.max("n")).first()[0] or 0
    n_buckets = 1
    while n_buckets * _ROWS_PER_BUCKET < largest:
        n_buckets *= 2
    work = work.withColumn(
        "_b", F.least(F.floor(F.col("_u") * n_buckets).cast("int"), F.lit(n_buckets - 1))
    )
    counts = work.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy("_b") if group else Window.orderBy("_b")
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_c")
    ranked = work.join(offsets, on=[*group, "_b"], how="inner")
    within = Window.partitionBy(*group, "_b").orderBy("_u", F.xxhash64(*df.columns))  # equal draws: by content
    return ranked.withColumn(
        pos_col, (F.col("_off") + F.row_number().over(within) - 1).cast("long")
    ).drop("_u", "_b", "_off")


def train_valid_split(
    df: DataFrame, key: str | Sequence[str], size: float | int = 0.2, seed: int = 42
) -> DataFrame:
    """Exact-size, unstratified holdout: adds ``part`` = 'valid' or 'train'.

    ``size`` below 1 is a share (holdout rows = round-half-even(size * N)),
    otherwise a row count.  The holdout is the rows with the smallest draws.
    """
    keys = _key_cols(key)
    n = df.count()
    if size < 1:
        # Python's round is half-to-even, as the split count needs.
        n_hold = int(round(size * n))
    else:
        n_hold = min(int(size), n)
    ranked = rank_by_draw(df, keyed_uniform(seed, "split", *keys), pos_col="_pos")
    return ranked.withColumn(
        "part", F.when(F.col("_pos") < n_hold, "valid").otherwise("train")
    ).drop("_pos")


def class_sizes(df: DataFrame, label: str) -> DataFrame:
    """Rows per non-null label value, as ``(label, n)``."""
    return df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def undersample(
    df: DataFrame, label: str, key: str | Sequence[str], seed: int = 42, cap: int | None = None
) -> DataFrame:
    """Each class keeps m = smallest class size (or min(cap, size)) distinct rows.

    Rows with a null label are dropped; the kept rows are the m smallest draws
    in each class.
    """
    keys = _key_cols(key)
    sizes = class_sizes(df, label)
    if cap is None:
        m = sizes.agg(F.min("n")).first()[0] or 0
        target = F.lit(m)
    else:
        target = F.least(F.col("n"), F.lit(int(cap)))
    targets = sizes.withColumn("_t", target)
    ranked = rank_by_draw(
        df.filter(F.col(label).isNotNull()), keyed_uniform(seed, "under", *keys),
        group=[label], pos_col="_pos", group_sizes=sizes,
    )
    return (
        ranked.join(F.broadcast(targets.select(label, "_t")), on=label)
        .filter(F.col("_pos") < F.col("_t"))
        .drop("_pos", "_t")
    )


def _draw_copies(
    df: DataFrame, label: str, keys: list[Column], seed: int, plan: DataFrame, salt: str
) -> DataFrame:
    """Add ``extra`` draws with replacement per class, as rows with ``copy`` 1, 2, ...

    ``plan`` holds ``(label, n, extra)``.  Draw j of class c picks the row at
    position floor(u(seed, c, j) * n) of the class; draws are generated by a
    range over all extras, spread over many tasks, and matched to rows by an
    equi-join on ``(label, pos)``.
    """
    spark = df.sparkSession
    plan = plan.filter(F.col("extra") > 0)
    w = Window.orderBy(label)
    plan = plan.withColumn(
        "_start", F.coalesce(F.sum("extra").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    rows = plan.collect()
    if not rows:
        return df.limit(0).withColumn("copy", F.lit(0).cast("long"))
    total = sum(r["extra"] for r in rows)
    # The class list is bounded by the number of labels; it maps a draw id to its class.
    bounds = spark.createDataFrame(
        [(r[label], int(r["n"]), int(r["_start"]), int(r["extra"])) for r in rows],
        schema=f"{label} {df.schema[label].dataType.simpleString()}, n long, _start long, extra long",
    )
    draws = spark.range(0, total, numPartitions=max(1, min(4096, total // 1_000_000 + 1)))
    draws = draws.join(
        F.broadcast(bounds),
        (F.col("id") >= F.col("_start")) & (F.col("id") < F.col("_start") + F.col("extra")),
    )
    draws = draws.select(
        label,
        (F.col("id") - F.col("_start") + 1).alias("copy"),
        F.floor(
            keyed_uniform(seed, salt, F.col(label).cast("string"), F.col("id") - F.col("_start"))
            * F.col("n")
        ).cast("long").alias("pos"),
    )
    ranked = rank_by_draw(df, keyed_uniform(seed, salt + ":order", *keys), group=[label])
    return ranked.join(draws, on=[label, "pos"]).drop("pos")


def oversample(df: DataFrame, label: str, key: str | Sequence[str], seed: int = 42) -> DataFrame:
    """Keep every row (copy 0) and top each class up to the largest with replacement."""
    keys = _key_cols(key)
    base = df.filter(F.col(label).isNotNull())
    sizes = class_sizes(base, label)
    biggest = sizes.agg(F.max("n")).first()[0] or 0
    plan = sizes.withColumn("extra", F.lit(biggest) - F.col("n"))
    extra = _draw_copies(base, label, keys, seed, plan, "over")
    return base.withColumn("copy", F.lit(0).cast("long")).unionByName(extra)


def equalsample(df: DataFrame, label: str, key: str | Sequence[str], seed: int = 42) -> DataFrame:
    """Move every class to t = round-half-even(mean class size).

    Larger classes keep t distinct rows (copy 0); smaller ones keep all rows
    and add t - n_c draws with replacement (copy 1, 2, ...).
    """
    keys = _key_cols(key)
    base = df.filter(F.col(label).isNotNull())
    sizes = class_sizes(base, label)
    mean = sizes.agg(F.avg("n")).first()[0] or 0
    t = int(round(mean))
    ranked = rank_by_draw(base, keyed_uniform(seed, "equal:keep", *keys), group=[label],
                          pos_col="_pos", group_sizes=sizes)
    kept = ranked.filter(F.col("_pos") < t).drop("_pos").withColumn("copy", F.lit(0).cast("long"))
    plan = sizes.withColumn("extra", F.greatest(F.lit(t) - F.col("n"), F.lit(0)))
    extra = _draw_copies(base, label, keys, seed, plan, "equal")
    return kept.unionByName(extra)


def class_weights(
    df: DataFrame, label: str, positive_weight: float | None = None
) -> DataFrame:
    """Per-class weights: balanced n/(k*n_c), or 1 and ``positive_weight`` for 0/1."""
    sizes = class_sizes(df, label)
    if positive_weight is not None:
        return sizes.withColumn(
            "weight", F.when(F.col(label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0))
        )
    n, k = sizes.agg(F.sum("n"), F.count(F.lit(1))).first()
    return sizes.withColumn("weight", F.lit(float(n or 0)) / (F.lit(float(k or 1)) * F.col("n")))


def epoch_batches(
    df: DataFrame, key: str, epochs: int = 3, batch_size: int = 32, seed: int = 42
) -> DataFrame:
    """Assign every row to a batch in each of several independently shuffled epochs.

    Returns ``(epoch, key, batch, position)``: within an epoch the rows take a
    random order (position from 0) and batch = floor(position / batch_size).
    """
    rows = df.select(key, F.explode(F.sequence(F.lit(1), F.lit(int(epochs)))).alias("epoch"))
    sizes = rows.groupBy("epoch").agg(F.count(F.lit(1)).alias("n"))
    ranked = rank_by_draw(
        rows, keyed_uniform(seed, "epoch", F.col("epoch"), F.col(key)), group=["epoch"],
        pos_col="position", group_sizes=sizes,
    )
    return ranked.select(
        "epoch", key,
        F.floor(F.col("position") / batch_size).cast("int").alias("batch"),
        F.col("position").cast("int").alias("position"),
    )


def kfold_assign(df: DataFrame, key: str | Sequence[str], folds: int, seed: int,
                 label: str | None = None) -> DataFrame:
    """Add ``fold`` in 0..folds-1; stratified by ``label`` when given.

    Rows are ranked by a keyed draw (within each class when stratified) and
    dealt round-robin, so fold sizes differ by at most one per class.
    """
    keys = _key_cols(key)
    group = [label] if label else []
    ranked = rank_by_draw(df, keyed_uniform(seed, "fold", *keys), group=group, pos_col="_pos")
    return ranked.withColumn("fold", (F.col("_pos") % folds).cast("int")).drop("_pos")
