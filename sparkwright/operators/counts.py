"""Poisson model of counts with an effect for each of any number of counters.

The mean count of a counter at some time is its own level times the effects of the
time's calendar parts.  Given those, a counter's level is its sum of counts over the sum of the
effects at its times, so levels never enter a design matrix: they are an aggregate by counter, and
Newton's method runs over the calendar effects alone.  Each step takes two aggregates over the rows, one by
counter and one by calendar cell; only sums as large as the calendar reach the driver.  The fit equals that of
a model with an indicator for every counter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.crossproducts import cross_products

STEPS, TOLERANCE = 30, 1e-9


@dataclass
class CountModel:
    """``effects`` has the log effect of each level of each part; ``levels`` the mean level of each counter."""

    effects: dict[str, dict]
    levels: DataFrame
    ordered: tuple[str, ...]
    usual: float

    def mean(self, rows: DataFrame, counter: str, out: str = "mean") -> DataFrame:
        """Add the mean count.

        Unknown counters have the usual level.  Unknown levels of an ordered part
        take the effect of the last known one before, those of other parts none.
        """
        log = F.lit(0.0)
        for part, effects in self.effects.items():
            own = F.lit(None)
            for level, effect in sorted(effects.items(), reverse=True):
                known = F.col(part) >= level if part in self.ordered else F.col(part) == level
                own = F.when(known, effect) if level == max(effects) else own.when(known, effect)
            log = log + own.otherwise(effects[min(effects)] if part in self.ordered else 0.0)
        levels = self.levels.select(F.col("counter").alias("_counter"), "level")
        return rows.join(levels, F.col(counter) == F.col("_counter"), "left").withColumn(
            out, F.coalesce("level", F.lit(self.usual)) * F.exp(log)).drop("_counter", "level")


def fit_counts(train: DataFrame, count: str, counter: str, parts: Sequence[str], ordered: Sequence[str] = ()) -> CountModel | None:
    """Fit the model; rows with a null in any of these columns take no part, and without rows there is no model."""
    sound = train.select(F.col(counter).alias("counter"), F.col(count).cast("double").alias("y"), *parts).dropna()
    cells = sound.groupBy(*parts).agg(F.sum("y").alias("y"), F.count("*").alias("n")).toPandas()
    if not len(cells):
        return None
    levels = {part: sorted(cells[part].unique().tolist()) for part in parts}
    first = np.cumsum([0, *(len(own) - 1 for own in levels.values())])
    size = int(first[-1])

    def indicators(table) -> np.ndarray:
        """One column for each level but the first."""
        return np.hstack([(table[part].to_numpy()[:, None] == own[1:]) for part, own in levels.items()]).astype(float)

    x = indicators(cells)
    summed = x.T @ cells["y"].to_numpy()
    # A start from each level's own mean count.
    rate = lambda rows: (cells["y"][rows].sum() + 0.5) / (cells["n"][rows].sum() + 0.5)
    beta = np.array([np.log(rate(cells[part] == level) / rate(cells[part] == own[0])) for part, own in levels.items() for level in own[1:]])

    # Each row's levels as places in the list of effects, whose last one is 0.
    place = [F.when(F.array_position(F.lit(own), F.col(part)) > 1, F.array_position(F.lit(own), F.col(part)) + int(start) - 2).otherwise(size).cast("int").alias(f"p{i}")
             for i, ((part, own), start) in enumerate(zip(levels.items(), first))]
    rows = sound.select("counter", "y", *place, *parts).persist()
    place_of = [i for i, own in enumerate(levels.values()) for _ in own[1:]]

    def by_counter(beta: np.ndarray) -> DataFrame:
        """Sums of counts, of effects, and of the effects at each level, for every counter."""
        known = f"array({', '.join(f'{b!r}D' for b in [*beta.tolist(), 0.0])})"
        effect = F.expr("exp(" + " + ".join(["0D", *(f"get({known}, p{i})" for i in range(len(levels)))]) + ")")
        sums = [F.expr(f"sum(if(p{i} = {k}, e, 0D)) as s{k}") for k, i in enumerate(place_of)]
        return rows.withColumn("e", effect).groupBy("counter").agg(F.sum("y").alias("y"), F.sum("e").alias("e"), *sums).persist()

    def likelihood(own: DataFrame, beta: np.ndarray):
        """Log-likelihood with the best levels, and sums over counters for its slopes."""
        m = cross_products(own, [F.sqrt("y"), F.expr("sqrt(y) * ln(e)"), *[F.expr(f"sqrt(y) / e * s{k}") for k in range(size)]])[0.0]
        return beta @ summed - m[1, 2], m

    own = by_counter(beta)
    value, m = likelihood(own, beta)
    for _ in range(STEPS if size else 0):
        level = own.select(F.col("counter").alias("_counter"), F.expr("y / e").alias("level"))
        exposed = rows.join(level, F.col("counter") == F.col("_counter")).groupBy(*parts).agg(F.sum("level").alias("level")).toPandas()
        z = indicators(exposed)
        curve = (z * (exposed["level"].to_numpy() * np.exp(z @ beta))[:, None]).T @ z - m[3:, 3:]
        step = np.linalg.lstsq(curve + np.eye(size) * 1e-9 * max(1.0, np.trace(curve) / size), summed - m[1, 3:], rcond=1e-12)[0]
        step = np.clip(step, -3, 3)
        while True:
            own.unpersist()
            own = by_counter(beta + step)
            new, m = likelihood(own, beta + step)
            if new >= value - abs(value) * 1e-12 or np.abs(step).max() < TOLERANCE:
                break
            step /= 4
        gain, beta, value = new - value, beta + step, new
        if gain <= TOLERANCE * (1 + cells["y"].sum()) ** 0.5 or np.abs(step).max() < TOLERANCE:
            break

    rows.unpersist()
    final = own.select("counter", F.expr("y / e").alias("level"), "y", "e")
    usual = final.agg(F.sum("y") / F.sum("e")).first()[0]
    effects = {part: dict(zip(own, [0.0, *beta[a:b].tolist()], strict=True)) for (part, own), a, b in zip(levels.items(), first, first[1:])}
    return CountModel(effects, final.select("counter", "level"), tuple(ordered), usual)
