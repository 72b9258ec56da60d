"""Missing-value imputation: constants, train statistics, donors and regressions.

Every imputer changes only missing cells.  Statistics are fitted on train
rows (``fit_on``) and applied to any rows.  Random imputers draw with keyed
uniforms, so results do not depend on partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.functions.draws import keyed_normal, keyed_uniform
from sparkwright.operators.linear import OlsFit, ols_fit
from sparkwright.operators.quantiles import exact_quantiles
from sparkwright.operators.sampling import rank_by_draw


def impute_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls with fixed values per column."""
    return df.fillna(dict(values))


def fit_median_mode(fit_on: DataFrame, numeric: Sequence[str], strings: Sequence[str]) -> dict:
    """Exact medians (midpoint for even counts) and modes (ties to smallest)."""
    out: dict = {c: median for c, (median,) in exact_quantiles(fit_on, {c: F.col(c) for c in numeric}, [0.5]).items()}
    for c in strings:
        counts = fit_on.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        top = counts.agg(F.max("n")).first()[0]
        out[c] = None if top is None else counts.filter(F.col("n") == top).agg(F.min(c)).first()[0]
    return out


def impute_group_mean(df: DataFrame, col: str, by: str | Sequence[str]) -> DataFrame:
    """Missing ``col`` takes the mean of observed values of the same group.

    The group means are an aggregate joined back on the key (a shuffle join
    that AQE turns into a broadcast when the mean table is small); an
    all-missing group stays missing.
    """
    by = [by] if isinstance(by, str) else list(by)
    means = df.groupBy(*by).agg(F.avg(col).alias("_gm"))
    return df.join(means, by, "left").withColumn(
        col, F.coalesce(F.col(col), F.col("_gm"))
    ).drop("_gm")


def impute_random_donor(df: DataFrame, cols: Sequence[str], fit_on: DataFrame, key: str,
                        seed: int = 42) -> DataFrame:
    """Each missing cell takes a value drawn uniformly from observed train rows.

    Observed train values of a column are numbered 0..n-1 (exact keyed ranks),
    each missing cell draws a position floor(u * n), and the value is fetched
    by an equi-join on that position.  No cell is matched against all donors.
    """
    out = df
    for c in cols:
        donors = fit_on.filter(F.col(c).isNotNull()).select(F.col(key).alias("_dk"), F.col(c).alias("_dv"))
        n = donors.count()
        if n == 0:
            continue
        numbered = rank_by_draw(donors, keyed_uniform(seed, f"donor-order:{c}", F.col("_dk")),
                                pos_col="_pos").select("_pos", "_dv")
        need = out.withColumn(
            "_pos",
            F.when(F.col(c).isNull(),
                   F.floor(keyed_uniform(seed, f"donor:{c}", F.col(key)) * F.lit(n)).cast("long"))
            # Rows without a gap match no donor; their keys below 0 spread them over the join's partitions.
            .otherwise(-1 - F.pmod(F.xxhash64(key), F.lit(1 << 40))),
        )
        out = need.join(numbered, "_pos", "left").withColumn(
            c, F.coalesce(F.col(c), F.col("_dv"))
        ).drop("_pos", "_dv")
    return out


def impute_regression(df: DataFrame, target: str, predictors: Sequence[str],
                      fit_on: DataFrame | None = None) -> tuple[DataFrame, OlsFit]:
    """Fill gaps in ``target`` with OLS predictions from ``predictors``.

    The fit uses rows of ``fit_on`` (default: ``df``) complete in target and
    predictors; only missing targets with complete predictors are filled.
    """
    fit = ols_fit(fit_on if fit_on is not None else df, target, predictors)
    pred = fit.predict([F.col(p) for p in predictors])
    complete = F.lit(True)
    for p in predictors:
        complete = complete & F.col(p).isNotNull() & ~F.isnan(F.col(p).cast("double"))
    gap = F.col(target).isNull() | F.isnan(F.col(target).cast("double"))
    filled = F.when(gap & complete, pred).when(gap, F.lit(None)).otherwise(F.col(target))
    return df.withColumn(target, filled), fit


def impute_chained(df: DataFrame, targets: Sequence[str], base_predictors: Sequence[str],
                   key: str, train_filter=None) -> DataFrame:
    """One ordered pass of regression imputation.

    For each target in order: fit OLS on train rows (``train_filter``, a
    Column; default all rows) complete in target and current predictors, fill
    its gaps where predictors are present, then add it to the predictors.

    Each filled column feeds the next model, so the prediction expressions
    would nest ten deep; the narrow working table (key, predictors, targets
    and the train flag) is checkpointed to the shared folder after every
    step, which keeps each step's plan flat and its lineage short.  The
    filled columns are joined back to ``df`` on ``key`` at the end.
    """
    from sparkwright.session import cut_lineage

    flag = train_filter if train_filter is not None else F.lit(True)
    cols = list(dict.fromkeys([*base_predictors, *targets]))
    work = cut_lineage(df.select(key, *cols, flag.alias("_train")))
    preds = list(base_predictors)
    for t in targets:
        work, _ = impute_regression(work, t, preds, fit_on=work.filter(F.col("_train")))
        work = cut_lineage(work)
        preds.append(t)
    return df.drop(*targets).join(work.select(key, *targets), key, "left")


def impute_stochastic(df: DataFrame, target: str, predictors: Sequence[str], key: str,
                      fit_on: DataFrame, seed: int = 42) -> DataFrame:
    """Fill gaps with Normal(fit, se_fit), se_fit = s * sqrt(x'(X'X)^-1 x).

    Adds ``fit`` and ``se_fit`` columns; observed targets are never changed.
    """
    fit = ols_fit(fit_on, target, predictors)
    cols = [F.col(p) for p in predictors]
    draw = fit.predict(cols) + fit.se_fit(cols) * keyed_normal(seed, f"stoch:{target}", F.col(key))
    return (
        df.withColumn("fit", fit.predict(cols))
        .withColumn("se_fit", fit.se_fit(cols))
        .withColumn(target, F.coalesce(F.col(target), draw))
    )


def circular_band(day: str, radius: int) -> F.Column:
    """Array of (j, day) for the 2r+1 days of a 365-day circle around ``day``."""
    return F.transform(
        F.sequence(F.lit(-radius), F.lit(radius)),
        lambda k: F.struct(
            (k + F.lit(radius)).alias("j"),
            (F.pmod(F.col(day) - 1 + k, F.lit(365)) + 1).alias("day"),
        ),
    )


def band_donor_counts(rows: DataFrame, donors: DataFrame, by: str, day: str,
                      radius: int) -> DataFrame:
    """For each distinct (by, day) of ``rows``: donors per band day with running offsets.

    Donor counts are aggregated per (by, day) first; each recipient key then
    expands into its 2r+1 band days and joins those counts.  Output columns:
    by, day, band (array of struct j, bday, cnt, before), total.
    """
    counts = donors.groupBy(by, F.col(day).alias("bday")).agg(F.count(F.lit(1)).alias("cnt"))
    keys = rows.select(by, day).filter(F.col(day).isNotNull()).distinct()
    exploded = keys.select(by, day, F.inline(circular_band(day, radius)).alias("j", "bday"))
    band = exploded.join(counts, [by, "bday"], "left").withColumn(
        "cnt", F.coalesce(F.col("cnt"), F.lit(0)))
    w = Window.partitionBy(by, day).orderBy("j")
    band = band.withColumn(
        "before", F.coalesce(F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return band.groupBy(by, day).agg(
        F.sort_array(F.collect_list(F.struct("j", "bday", "cnt", "before"))).alias("band"),
        F.sum("cnt").alias("total"),
    )


def impute_seasonal_donor(df: DataFrame, donors: DataFrame, by: str, day: str, key: str,
                          cols: Sequence[str], radius: int = 10, seed: int = 42) -> DataFrame:
    """Fill all gaps of a row from one random donor of the same group within a day band.

    ``donors`` are complete train rows (columns ``by``, ``day``, ``key``,
    ``cols``).  The donor is uniform over the band: the draw picks a position
    in the band's total, the running counts name the band day, and a keyed
    rank within (by, day) names the donor row, fetched by an equi-join.
    Adds ``donor_id`` (null when no gap or no donor).
    """
    any_gap = F.lit(False)
    for c in cols:
        any_gap = any_gap | F.col(c).isNull()
    dn = donors.select(F.col(by), F.col(day).alias("bday"), F.col(key).alias("donor_id"),
                       *[F.col(c).alias(f"_d_{c}") for c in cols])
    sizes = dn.groupBy(by, "bday").agg(F.count(F.lit(1)).alias("n"))
    numbered = rank_by_draw(dn, keyed_uniform(seed, "band-order", F.col("donor_id")),
                            group=[by, "bday"], pos_col="_pos", group_sizes=sizes)
    df = df.withColumn("_gap", any_gap)
    needy = df.filter(F.col("_gap"))
    band = band_donor_counts(needy, dn.select(by, F.col("bday").alias(day)), by, day, radius)
    picked = (
        needy.select(key, by, day).join(band, [by, day], "inner")
        .filter(F.col("total") > 0)
        .withColumn("_r", F.floor(keyed_uniform(seed, "band-draw", F.col(key)) * F.col("total")).cast("long"))
        .withColumn("_hit", F.filter("band", lambda b: (F.col("_r") >= b["before"]) &
                                     (F.col("_r") < b["before"] + b["cnt"]))[0])
        .select(key, by, F.col("_hit.bday").alias("bday"),
                (F.col("_r") - F.col("_hit.before")).alias("_pos"))
    )
    chosen = picked.join(numbered, [by, "bday", "_pos"], "inner").drop(by, "bday", "_pos")
    out = df.join(chosen, key, "left")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_d_{c}")))
    return out.withColumn("donor_id", F.when(F.col("_gap"), F.col("donor_id"))).drop(
        "_gap", *[f"_d_{c}" for c in cols])
