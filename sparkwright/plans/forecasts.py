"""Hourly counts: a forecast for the test hours, and how far off earlier forecasts would have been.

Counts follow a Poisson model with calendar effects and a level for each counter
(``operators.counts``), so the number of counters has no limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions import dates
from sparkwright.operators.counts import CountModel, fit_counts
from sparkwright.session import load_table, side_by_side

CALENDAR = ["year", "month", "day", "weekday", "hour"]
#: Known months from which the backtest forecasts.
ORIGINS = 6


def is_train():
    """Rows of the train split."""
    return F.col("split") == "train"


def hourly_count_features(h: DataFrame) -> DataFrame:
    """Parse the day-first datetime and add calendar parts."""
    h = h.withColumn("ts", dates.parse_day_first_timestamp(F.col("datetime")))
    parts = dates.calendar_parts(F.col("ts"))
    return h.withColumns({c: parts[c] for c in CALENDAR})


def fit_hourly(train: DataFrame) -> CountModel | None:
    """Fit the count model; a year after the last known one is taken to be like that."""
    return fit_counts(train, "count", "counter_id", CALENDAR, ordered=["year"])


def forecast(model: CountModel, rows: DataFrame) -> DataFrame:
    """Add ``forecast``, the mean count rounded half to even; null where the time can't be parsed."""
    whole = F.greatest(F.bround("_mean", 0), F.lit(0.0)).cast("long")
    return model.mean(rows, "counter_id", "_mean").withColumn("forecast", F.when(F.col("ts").isNotNull(), whole)).drop("_mean")


def hourly_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each test hour's count from calendar parts and counter with a Poisson model.

    With no usable train hours there is nothing to fit: every test row is
    returned with a null count.
    """
    h = hourly_count_features(load_table(spark, data_dir, "hourly_counts"))
    test, model = h.filter(F.col("split") == "test"), fit_hourly(h.filter(is_train()))
    if model is None:
        return test.select("id", F.lit(None).cast("long").alias("count"))
    return forecast(model, test).select("id", F.col("forecast").alias("count"))


def hourly_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of forecasts made at the start of each of the last six known months, by month and counter.

    ``baseline_mae`` is the error of forecasting each counter's mean count so far.  Counters
    without earlier counts are left out.
    """
    known = hourly_count_features(load_table(spark, data_dir, "hourly_counts").filter(is_train()))
    known = known.where(F.col("ts").isNotNull() & F.col("count").isNotNull()).withColumn("at", F.date_format("ts", "yyyy-MM")).persist()
    origins = sorted(r["at"] for r in known.select("at").distinct().collect())[-ORIGINS:]

    def errors(origin: str) -> DataFrame | None:
        before = known.where(F.col("at") < origin)
        model = fit_hourly(before)
        if model is None:
            return None
        usual = before.groupBy("counter_id").agg(F.avg("count").alias("usual"))
        later = forecast(model, known.where(F.col("at") >= origin).join(usual, "counter_id"))
        off = lambda c: F.avg(F.abs(F.col("count") - F.col(c)))
        return later.groupBy(F.lit(origin).alias("origin"), F.col("at").alias("month"), "counter_id").agg(
            F.count("*").alias("n"), F.avg("count").alias("mean_count"), off("forecast").alias("mae"), off("usual").alias("baseline_mae"))

    result = spark.createDataFrame([], "origin string, month string, counter_id long, n long, mean_count double, mae double, baseline_mae double")
    for found in side_by_side(spark, [lambda origin=origin: errors(origin) for origin in origins], ORIGINS):
        result = result if found is None else result.unionByName(found)
    return result
