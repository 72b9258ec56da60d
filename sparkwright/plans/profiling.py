"""Profiling jobs over the competition tables.

Each job reads its table, runs one profiling operator and returns a long
table.  The ``*_SQL`` constants restate each result in plain SQL over the
same tables (registered as views by name); the tests run them in DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators import profile
from sparkwright.session import fresh_dir, load_table
from sparkwright.sources.files import checkpoint_features

# The ten weather readings of the footfall table, in imputation order.
WEATHER = [
    "direction_of_wind", "average_breeze_speed", "max_breeze_speed", "min_breeze_speed",
    "var1", "average_atmospheric_pressure", "max_atmospheric_pressure",
    "min_atmospheric_pressure", "min_ambient_pollution", "max_ambient_pollution",
]


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of promoted and not-promoted employees among labelled train rows."""
    emp = load_table(spark, data_dir, "employees").filter(F.col("split") == "train")
    return profile.class_distribution(emp, "is_promoted")


CLASS_DISTRIBUTION_SQL = """
SELECT is_promoted AS value, count(*) AS n,
       round_even(count(*) / sum(count(*)) OVER (), 2) AS share
FROM employees WHERE split = 'train' AND is_promoted IS NOT NULL GROUP BY 1
"""


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether question id and username identify rows."""
    q = load_table(spark, data_dir, "questions")
    return profile.key_uniqueness(q, ["id", "username"])


KEY_UNIQUENESS_SQL = """
SELECT 'id' AS "column", count(*) AS rows, count(DISTINCT id) AS "distinct",
       count(*) FILTER (WHERE id IS NULL) AS nulls,
       count(DISTINCT id) = count(*) AND count(*) FILTER (WHERE id IS NULL) = 0 AS "unique"
FROM questions
UNION ALL
SELECT 'username', count(*), count(DISTINCT username), count(*) FILTER (WHERE username IS NULL),
       count(DISTINCT username) = count(*) AND count(*) FILTER (WHERE username IS NULL) = 0
FROM questions
"""


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, split, label, hashtag, length and repeated-text counts of tweets in one pass."""
    t = load_table(spark, data_dir, "tweets")
    # How often each text occurs: an aggregate joined back on the text.
    reps = t.groupBy("tweet").agg(F.count(F.lit(1)).alias("_copies"))
    t = t.join(reps, "tweet", "left")
    return profile.count_where(t, {
        "rows": F.lit(True),
        "train": F.col("split") == "train",
        "test": F.col("split") == "test",
        "positive": (F.col("split") == "train") & (F.col("label") == 1),
        "with_hashtag": F.col("tweet").contains("#"),
        "over_280": F.length("tweet") > 280,
        "repeated_text": F.col("_copies") > 1,
    })


CONDITIONAL_COUNTS_SQL = """
WITH t AS (SELECT *, count(*) OVER (PARTITION BY tweet) AS copies FROM tweets)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE split = 'train') AS train,
       count(*) FILTER (WHERE split = 'test') AS test,
       count(*) FILTER (WHERE split = 'train' AND label = 1) AS positive,
       count(*) FILTER (WHERE contains(tweet, '#')) AS with_hashtag,
       count(*) FILTER (WHERE length(tweet) > 280) AS over_280,
       count(*) FILTER (WHERE copies > 1) AS repeated_text
FROM t
"""


def column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of each categorical loan column over train rows."""
    loans = load_table(spark, data_dir, "loan_applications").filter(F.col("split") == "train")
    cols = {c: F.col(c) for c in ["gender", "married", "dependents", "self_employed"]}
    cols["credit_history"] = F.col("credit_history").cast("string")
    cols["loan_amount_term"] = F.col("loan_amount_term").cast("string")
    return profile.column_mode(loans, cols)


COLUMN_MODE_SQL = """
WITH v AS (
  SELECT 'gender' AS "column", gender AS value FROM loan_applications WHERE split = 'train'
  UNION ALL SELECT 'married', married FROM loan_applications WHERE split = 'train'
  UNION ALL SELECT 'dependents', dependents FROM loan_applications WHERE split = 'train'
  UNION ALL SELECT 'self_employed', self_employed FROM loan_applications WHERE split = 'train'
  UNION ALL SELECT 'credit_history', CAST(credit_history AS VARCHAR) FROM loan_applications WHERE split = 'train'
  UNION ALL SELECT 'loan_amount_term', CAST(loan_amount_term AS VARCHAR) FROM loan_applications WHERE split = 'train'
), c AS (SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", value AS mode, n FROM (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value COLLATE "binary") AS r FROM c)
WHERE r = 1
"""


def density_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel-density peak of loan amount per property area (train rows)."""
    loans = load_table(spark, data_dir, "loan_applications").filter(F.col("split") == "train")
    return profile.density_mode(loans, "loan_amount", by=["property_area"])


DENSITY_MODE_SQL = """
WITH v AS (SELECT property_area, loan_amount AS x FROM loan_applications
           WHERE split = 'train' AND loan_amount IS NOT NULL AND NOT isnan(loan_amount)),
s AS (SELECT property_area, count(*) AS n, stddev_samp(x) AS sd,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, min(x) AS lo, max(x) AS hi
      FROM v GROUP BY 1),
b AS (SELECT *, CASE WHEN n >= 2 THEN 0.9 * least(sd, (q3 - q1) / 1.34) * pow(n, -0.2) END AS h FROM s),
g AS (SELECT property_area, gi, lo - 3 * h + gi * (hi - lo + 6 * h) / 511 AS gp, h
      FROM b, range(0, 512) t(gi) WHERE h > 0),
d AS (SELECT g.property_area, gi, gp, sum(exp(-0.5 * ((gp - x) / g.h) ^ 2)) AS dens
      FROM g JOIN v USING (property_area) GROUP BY ALL),
p AS (SELECT property_area, gp AS peak FROM (
        SELECT *, row_number() OVER (PARTITION BY property_area ORDER BY dens DESC, gi) AS r FROM d)
      WHERE r = 1)
SELECT b.property_area, b.n, b.h AS bandwidth, p.peak FROM b LEFT JOIN p USING (property_area)
"""


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the ten weather readings over complete rows."""
    return profile.correlation_matrix(load_table(spark, data_dir, "footfall"), WEATHER)


def _weather_corr_sql() -> str:
    complete = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in WEATHER)
    parts = []
    for a in WEATHER:
        for b in WEATHER:
            r = "1.0" if a == b else f"corr({a}, {b})"
            parts.append(
                f"SELECT '{a}' AS a, '{b}' AS b, count(*) AS n, "
                f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN {r} END AS r FROM c")
    return f"WITH c AS (SELECT * FROM footfall WHERE {complete})\n" + "\nUNION ALL\n".join(parts)


WEATHER_CORRELATION_SQL = _weather_corr_sql()


def equal_width_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question views in 50 equal-width bins."""
    return profile.equal_width_histogram(load_table(spark, data_dir, "questions"), "views", 50)


EQUAL_WIDTH_HISTOGRAM_SQL = """
WITH v AS (SELECT views AS x FROM questions WHERE views IS NOT NULL AND NOT isnan(views)),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM v),
c AS (SELECT least(CAST(floor((x - lo) / w) AS INTEGER) + 1, 50) AS bin, count(*) AS n FROM v, r GROUP BY 1)
SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * w AS lo, CASE WHEN b = 50 THEN hi ELSE lo + b * w END AS hi,
       coalesce(c.n, 0) AS n
FROM r, range(1, 51) t(b) LEFT JOIN c ON c.bin = t.b
"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the loan table."""
    return profile.table_profile(load_table(spark, data_dir, "loan_applications"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percentage per footfall column."""
    return profile.null_profile(load_table(spark, data_dir, "footfall"))


def row_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per loan application, plus the table total."""
    loans = load_table(spark, data_dir, "loan_applications")
    cols = [c for c in loans.columns if c not in ("loan_id", "split")]
    return profile.row_null_counts(loans, "loan_id", cols)


def quantile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of train question upvotes."""
    q = load_table(spark, data_dir, "questions").filter(F.col("split") == "train")
    return profile.quantile_summary(q, "upvotes")


QUANTILE_SUMMARY_SQL = """
SELECT count(upvotes) AS n, min(upvotes) AS "min", avg(upvotes) AS mean,
       quantile_cont(upvotes, 0.5) AS median, quantile_cont(upvotes, 0.95) AS p95,
       quantile_cont(upvotes, 0.99) AS p99, max(upvotes) AS "max"
FROM questions WHERE split = 'train' AND upvotes IS NOT NULL
"""


def feature_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footfall readings written to a folder in the shared storage and read back.

    The table is written twice into the same folder to show that a rerun
    replaces the earlier output rather than appending to it.
    """
    f = load_table(spark, data_dir, "footfall").select("id", "park_id", "date", "footfall")
    path = fresh_dir(spark, "footfall-features")
    checkpoint_features(f, path)
    return checkpoint_features(f, path)


FEATURE_CHECKPOINT_SQL = "SELECT id, park_id, date, footfall FROM footfall"


SHIFT_COLUMNS = ["user_id", "problem_id", "country", "rank", "level_type"]


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far test submissions differ from train submissions in coders, problems and their attributes.

    Lines are counted per coder and problem first, so the joins see each pair once.
    """
    lines = load_table(spark, data_dir, "submissions").groupBy("user_id", "problem_id").agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test"))
    rows = lines.join(load_table(spark, data_dir, "coders").select("user_id", "country", "rank"), "user_id", "left").join(
        load_table(spark, data_dir, "problems").select("problem_id", "level_type"), "problem_id", "left")
    return profile.value_shift(rows, {c: F.col(c) for c in SHIFT_COLUMNS}, "train", "test").withColumnsRenamed(
        {"before_values": "train_values", "after_values": "test_values"})


TRAIN_TEST_SHIFT_SQL = "WITH s AS (SELECT * FROM submissions LEFT JOIN coders USING (user_id) LEFT JOIN problems USING (problem_id)), " \
    "sizes AS (SELECT count(*) FILTER (split = 'train') AS n, count(*) FILTER (split = 'test') AS m FROM s)" + "\nUNION ALL\n".join(f"""
SELECT '{c}' AS feature, count(*) FILTER (a > 0) AS train_values, count(*) FILTER (b > 0) AS test_values,
       count(*) FILTER (a = 0 AND b > 0) AS new_values, coalesce(sum(b) FILTER (a = 0), 0)::BIGINT AS new_rows,
       sum(abs(a / nullif(n, 0) - b / nullif(m, 0))) / 2 AS distance
FROM (SELECT {c}, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'test') AS b FROM s GROUP BY {c}), sizes""" for c in SHIFT_COLUMNS)
