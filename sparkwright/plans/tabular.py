"""Row-level preparation jobs: joins, recodes, imputers, encoders and features.

Each job reads the table(s) it needs and returns its documented columns.  The
``*_SQL`` constants state the same result in SQL for the DuckDB tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions import dates, numeric
from sparkwright.operators import encode, impute, windows
from sparkwright.plans.profiling import WEATHER
from sparkwright.session import load_table

def is_train():
    """Rows of the train split."""
    return F.col("split") == "train"

# As-of instant for elapsed-time features of the coder table.
CODER_AS_OF = "2018-01-01 00:00:00"


def submission_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submission line with its coder's and problem's attributes (left joins).

    Coders and problems are unique on their keys, so each line keeps exactly
    one row.  Spark picks the join strategy from table sizes; AQE splits
    skewed user or problem keys.
    """
    subs = load_table(spark, data_dir, "submissions")
    coders = load_table(spark, data_dir, "coders").select("user_id", "country", "rank", "rating")
    probs = load_table(spark, data_dir, "problems").select("problem_id", "level_type", "points", "tags")
    return subs.join(coders, "user_id", "left").join(probs, "problem_id", "left").select(
        "user_id", "problem_id", "attempts_range", "split", "country", "rank", "rating",
        "level_type", "points", "tags")


SUBMISSION_ENRICHMENT_SQL = """
SELECT s.user_id, s.problem_id, s.attempts_range, s.split, c.country, c.rank, c.rating,
       p.level_type, p.points, p.tags
FROM submissions s LEFT JOIN coders c USING (user_id) LEFT JOIN problems p USING (problem_id)
"""


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test question rows (and users) whose username never occurs in train."""
    q = load_table(spark, data_dir, "questions")
    test = q.filter(F.col("split") == "test")
    seen = q.filter(is_train()).select("username").distinct()
    cold = test.join(seen, "username", "left_anti")
    c = cold.agg(F.count(F.lit(1)).alias("cold_rows"), F.count_distinct("username").alias("cold_users"))
    t = test.agg(F.count(F.lit(1)).alias("test_rows"))
    row_t = t.first()["test_rows"]
    return c.select(
        F.lit(row_t).cast("long").alias("test_rows"), "cold_rows", "cold_users",
        (F.col("cold_rows") / F.when(F.lit(row_t) > 0, F.lit(row_t))).alias("share"))


COLD_START_ROWS_SQL = """
WITH t AS (SELECT * FROM questions WHERE split = 'test'),
c AS (SELECT * FROM t WHERE username NOT IN (SELECT username FROM questions WHERE split = 'train' AND username IS NOT NULL))
SELECT (SELECT count(*) FROM t) AS test_rows, count(*) AS cold_rows, count(DISTINCT username) AS cold_users,
       count(*) / nullif((SELECT count(*) FROM t), 0) AS share FROM c
"""


def fat_content_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fat spellings recoded to Low/Reg and outlet size to an ordinal."""
    s = load_table(spark, data_dir, "outlet_sales")
    return s.select("item_identifier", "outlet_identifier",
                    numeric.fat_content(F.col("item_fat_content")).alias("fat"),
                    numeric.outlet_size_code(F.col("outlet_size")).alias("size_code"))


FAT_CONTENT_RECODE_SQL = """
SELECT item_identifier, outlet_identifier,
       CASE WHEN item_fat_content IN ('Low Fat', 'low fat', 'LF') THEN 'Low' ELSE 'Reg' END AS fat,
       CAST(CASE outlet_size WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 WHEN 'Small' THEN 1 ELSE 0 END AS INTEGER) AS size_code
FROM outlet_sales
"""

# Bank score columns of the post table, in table order.
BANKS = ["sberbank", "vtb", "gazprom", "alfabank", "bankmoskvy", "raiffeisen", "uralsib", "rshb"]


def bank_score_sum(cols=BANKS):
    """Sum of the integer bank scores ('-1', '0', '1'); other text adds nothing."""
    parts = [F.when(F.col(c).isin("-1", "0", "1"), F.col(c).cast("int")).otherwise(0) for c in cols]
    return sum(parts[1:], parts[0])


def post_label_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train post labels: sign of the summed bank scores."""
    p = load_table(spark, data_dir, "bank_posts").filter(is_train())
    label = F.signum(bank_score_sum()).cast("int")
    return p.select("id", label.alias("label"), (label != 0).alias("non_neutral"))


POST_LABEL_SIGN_SQL = """
SELECT id, CAST(sign(""" + " + ".join(
    f"(CASE WHEN {c} IN ('-1','0','1') THEN CAST({c} AS INTEGER) ELSE 0 END)" for c in BANKS
) + """) AS INTEGER) AS label, sign(""" + " + ".join(
    f"(CASE WHEN {c} IN ('-1','0','1') THEN CAST({c} AS INTEGER) ELSE 0 END)" for c in BANKS
) + """) <> 0 AS non_neutral
FROM bank_posts WHERE split = 'train'
"""


def _complete(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footfall readings with all ten weather columns present."""
    f = load_table(spark, data_dir, "footfall")
    return f.filter(_complete(WEATHER)).select("id", "park_id", "date")


COMPLETE_ROWS_SQL = "SELECT id, park_id, date FROM footfall WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})" for c in WEATHER)


def constant_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines with missing categories as 0 and stay '4+' as 4."""
    p = load_table(spark, data_dir, "purchases")
    p = impute.impute_constant(p, {"product_category_2": 0, "product_category_3": 0})
    stay = F.when(F.col("stay_in_current_city_years") == "4+", F.lit(4)).otherwise(
        F.col("stay_in_current_city_years").try_cast("int"))
    return p.select("user_id", "product_id", "product_category_2", "product_category_3",
                    stay.cast("int").alias("stay_years"))


CONSTANT_FILL_SQL = """
SELECT user_id, product_id, coalesce(product_category_2, 0) AS product_category_2,
       coalesce(product_category_3, 0) AS product_category_3,
       CAST(CASE WHEN stay_in_current_city_years = '4+' THEN 4 ELSE TRY_CAST(stay_in_current_city_years AS INTEGER) END AS INTEGER) AS stay_years
FROM purchases
"""

LOAN_NUMERIC_IMPUTE = ["loan_amount", "loan_amount_term", "credit_history"]
LOAN_STRING_IMPUTE = ["gender", "married", "dependents", "self_employed"]


def median_mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan gaps filled with train medians (numbers) and modes (strings)."""
    loans = load_table(spark, data_dir, "loan_applications")
    fitted = impute.fit_median_mode(loans.filter(is_train()), LOAN_NUMERIC_IMPUTE, LOAN_STRING_IMPUTE)
    ch = fitted["credit_history"]
    fill = {
        "loan_amount": F.coalesce(F.col("loan_amount"), F.lit(fitted["loan_amount"]).cast("double")),
        "loan_amount_term": F.coalesce(F.col("loan_amount_term"), F.lit(fitted["loan_amount_term"]).cast("double")),
        "credit_history": F.coalesce(F.col("credit_history"),
                                     F.bround(F.lit(ch).cast("double"), 0).cast("int")).cast("int"),
    }
    for c in LOAN_STRING_IMPUTE:
        fill[c] = F.coalesce(F.col(c), F.lit(fitted[c]).cast("string"))
    return loans.select("loan_id", *[fill[c].alias(c) for c in LOAN_NUMERIC_IMPUTE + LOAN_STRING_IMPUTE])


def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM loan_applications WHERE split = 'train' AND {c} IS NOT NULL "
            f"GROUP BY 1 ORDER BY count(*) DESC, {c} COLLATE \"binary\" LIMIT 1)")


MEDIAN_MODE_IMPUTE_SQL = f"""
WITH m AS (SELECT median(loan_amount) AS la, median(loan_amount_term) AS lt,
                  CAST(round_even(median(credit_history), 0) AS INTEGER) AS ch
           FROM loan_applications WHERE split = 'train')
SELECT loan_id, coalesce(loan_amount, m.la) AS loan_amount, coalesce(loan_amount_term, m.lt) AS loan_amount_term,
       coalesce(credit_history, m.ch) AS credit_history,
       coalesce(gender, {_mode_sql('gender')}) AS gender,
       coalesce(married, {_mode_sql('married')}) AS married,
       coalesce(dependents, {_mode_sql('dependents')}) AS dependents,
       coalesce(self_employed, {_mode_sql('self_employed')}) AS self_employed
FROM loan_applications, m
"""


def group_mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing item weight filled with the item's mean weight over train and test."""
    s = load_table(spark, data_dir, "outlet_sales")
    return impute.impute_group_mean(s, "item_weight", "item_identifier").select(
        "item_identifier", "outlet_identifier", "item_weight")


GROUP_MEAN_IMPUTE_SQL = """
SELECT item_identifier, outlet_identifier,
       coalesce(item_weight, avg(item_weight) OVER (PARTITION BY item_identifier)) AS item_weight
FROM outlet_sales
"""


def random_donor_impute(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Missing loan amount and self-employment drawn from observed train values."""
    loans = load_table(spark, data_dir, "loan_applications")
    out = impute.impute_random_donor(loans, ["loan_amount", "self_employed"], loans.filter(is_train()),
                                     "loan_id", seed)
    return out.select("loan_id", "loan_amount", "self_employed")


def regression_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average pressure gaps filled by OLS on location type and moisture."""
    f = load_table(spark, data_dir, "footfall")
    out, _ = impute.impute_regression(
        f, "average_atmospheric_pressure", ["location_type", "average_moisture_in_park"])
    return out.select("id", "average_atmospheric_pressure")


REGRESSION_IMPUTE_SQL = """
WITH d AS (SELECT CAST(location_type AS DOUBLE) AS x1, average_moisture_in_park AS x2,
                  average_atmospheric_pressure AS y FROM footfall
           WHERE average_atmospheric_pressure IS NOT NULL AND NOT isnan(average_atmospheric_pressure)
             AND location_type IS NOT NULL
             AND average_moisture_in_park IS NOT NULL AND NOT isnan(average_moisture_in_park)),
s AS (SELECT count(*) AS n, sum(x1) AS s1, sum(x2) AS s2, sum(y) AS sy, sum(x1*x1) AS s11, sum(x2*x2) AS s22,
             sum(x1*x2) AS s12, sum(x1*y) AS s1y, sum(x2*y) AS s2y FROM d),
c AS (SELECT n * s11 - s1 * s1 AS a11, n * s12 - s1 * s2 AS a12, n * s22 - s2 * s2 AS a22,
             n * s1y - s1 * sy AS b1, n * s2y - s2 * sy AS b2, n, s1, s2, sy, s11 FROM s),
b AS (SELECT CASE WHEN a11 <= 1e-9 * n * s11 THEN 0.0 ELSE (b1 * a22 - b2 * a12) / (a11 * a22 - a12 * a12) END AS beta1,
             CASE WHEN a11 <= 1e-9 * n * s11 THEN b2 / a22 ELSE (b2 * a11 - b1 * a12) / (a11 * a22 - a12 * a12) END AS beta2,
             n, s1, s2, sy FROM c)
SELECT id, CASE WHEN (average_atmospheric_pressure IS NULL OR isnan(average_atmospheric_pressure))
                     AND location_type IS NOT NULL
                     AND average_moisture_in_park IS NOT NULL AND NOT isnan(average_moisture_in_park)
                THEN (sy - beta1 * s1 - beta2 * s2) / n + beta1 * location_type + beta2 * average_moisture_in_park
                WHEN isnan(average_atmospheric_pressure) THEN NULL
                ELSE average_atmospheric_pressure END AS average_atmospheric_pressure
FROM footfall, b
"""

MOISTURE = ["average_moisture_in_park", "max_moisture_in_park", "min_moisture_in_park"]


def chained_weather_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered regression-imputation pass over the ten weather columns."""
    f = load_table(spark, data_dir, "footfall").withColumn(
        "location_type", F.col("location_type").cast("double"))
    out = impute.impute_chained(f, WEATHER, ["location_type", *MOISTURE], "id", train_filter=is_train())
    return out.select("id", "direction_of_wind", "var1", "max_ambient_pollution")


def stochastic_income_impute(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Missing loan amounts drawn from Normal(OLS fit on income, se of the fit)."""
    loans = load_table(spark, data_dir, "loan_applications")
    out = impute.impute_stochastic(loans, "loan_amount", ["applicant_income"], "loan_id",
                                   loans.filter(is_train()), seed)
    return out.select("loan_id", "fit", "se_fit", "loan_amount")


PURCHASE_LEVELS = list(range(0, 21))


def fixed_level_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories kept within 0..20 and codes within train's levels."""
    p = load_table(spark, data_dir, "purchases")
    train = p.filter(is_train())
    ages = encode.fitted_levels(train, "age")
    cities = encode.fitted_levels(train, "city_category")
    return p.select(
        "user_id", "product_id",
        encode.align_levels(F.col("product_category_1"), PURCHASE_LEVELS).alias("product_category_1"),
        encode.align_levels(F.col("age"), ages).alias("age"),
        encode.align_levels(F.col("city_category"), cities).alias("city_category"))


FIXED_LEVEL_ALIGN_SQL = """
SELECT user_id, product_id,
       CASE WHEN product_category_1 BETWEEN 0 AND 20 THEN product_category_1 END AS product_category_1,
       CASE WHEN age IN (SELECT age FROM purchases WHERE split = 'train') THEN age END AS age,
       CASE WHEN city_category IN (SELECT city_category FROM purchases WHERE split = 'train') THEN city_category END AS city_category
FROM purchases
"""

LOAN_BINARY = ["gender", "married", "self_employed", "education"]
LOAN_ORDINAL = ["dependents", "property_area"]


def binary_ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed binary and 1-based ordinal codes of loan categoricals (train levels)."""
    loans = load_table(spark, data_dir, "loan_applications")
    train = loans.filter(is_train())
    cols = [encode.binary_code(F.col(c), encode.fitted_levels(train, c)).alias(c) for c in LOAN_BINARY]
    cols += [encode.ordinal_code(F.col(c), encode.fitted_levels(train, c)).alias(c) for c in LOAN_ORDINAL]
    return loans.select("loan_id", *cols)


def _binary_sql(c: str) -> str:
    lv = f"(SELECT list(DISTINCT {c} ORDER BY {c}) FROM loan_applications WHERE split = 'train' AND {c} IS NOT NULL)"
    return (f"CAST(CASE WHEN {c} = {lv}[1] THEN -1 WHEN {c} = {lv}[2] THEN 1 ELSE 0 END AS INTEGER) AS {c}")


def _ordinal_sql(c: str) -> str:
    lv = f"(SELECT list(DISTINCT {c} ORDER BY {c}) FROM loan_applications WHERE split = 'train' AND {c} IS NOT NULL)"
    return f"CAST(coalesce(list_position({lv}, {c}), 0) AS INTEGER) AS {c}"


BINARY_ORDINAL_ENCODE_SQL = (
    "SELECT loan_id, " + ", ".join([_binary_sql(c) for c in LOAN_BINARY] + [_ordinal_sql(c) for c in LOAN_ORDINAL])
    + " FROM loan_applications"
)

EMPLOYEE_CATEGORICALS = ["department", "education", "gender", "recruitment_channel"]


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee categoricals one-hot with the first sorted train level dropped (long form)."""
    emp = load_table(spark, data_dir, "employees")
    train = emp.filter(is_train())
    levels = {c: encode.fitted_levels(train, c) for c in EMPLOYEE_CATEGORICALS}
    return encode.one_hot_long(emp, "employee_id", EMPLOYEE_CATEGORICALS, levels, drop_first=True)


ONE_HOT_DROP_FIRST_SQL = "\nUNION ALL\n".join(
    f"""SELECT e.employee_id, '{c}_' || l.lv AS feature, CAST(coalesce(e.{c} = l.lv, false) AS INTEGER) AS value
FROM employees e, (SELECT lv FROM (SELECT DISTINCT {c} AS lv FROM employees WHERE split = 'train' AND {c} IS NOT NULL)
                   WHERE lv > (SELECT min({c}) FROM employees WHERE split = 'train')) l"""
    for c in EMPLOYEE_CATEGORICALS
)


def tag_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 indicator per distinct problem tag."""
    return encode.tag_multi_hot_long(load_table(spark, data_dir, "problems"), "problem_id", "tags")


TAG_MULTI_HOT_SQL = """
WITH v AS (SELECT DISTINCT t AS tag FROM (SELECT unnest(string_split(tags, ',')) AS t FROM problems) WHERE t <> '')
SELECT p.problem_id, v.tag, CAST(coalesce(list_contains(string_split(p.tags, ','), v.tag), false) AS INTEGER) AS value
FROM problems p, v
"""


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question user replaced by the log of its train row count (0 if unseen)."""
    q = load_table(spark, data_dir, "questions")
    return encode.frequency_encode(q, "username", q.filter(is_train())).select("id", "user_freq")


FREQUENCY_ENCODE_SQL = """
SELECT q.id, coalesce(ln(c.n), 0.0) AS user_freq FROM questions q
LEFT JOIN (SELECT username, count(*) AS n FROM questions WHERE split = 'train' GROUP BY 1) c USING (username)
"""

EMPLOYEE_NUMERIC = ["age", "length_of_service", "avg_training_score"]


def standardize(spark: SparkSession, data_dir: str, ddof: int = 1) -> DataFrame:
    """Employee numerics as z-scores with train mean and sample spread."""
    emp = load_table(spark, data_dir, "employees")
    stats = encode.fit_standardizer(emp.filter(is_train()), EMPLOYEE_NUMERIC, ddof)
    z = encode.standardize_columns(stats)
    return emp.select("employee_id", *[z[c].alias(c) for c in EMPLOYEE_NUMERIC])


STANDARDIZE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in EMPLOYEE_NUMERIC
) + " FROM employees WHERE split = 'train')\nSELECT employee_id, " + ", ".join(
    f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} WHEN {c} IS NOT NULL THEN 0.0 END AS {c}" for c in EMPLOYEE_NUMERIC
) + " FROM employees, s"


def _question_features(spark: SparkSession, data_dir: str) -> DataFrame:
    q = load_table(spark, data_dir, "questions")
    return encode.frequency_encode(q, "username", q.filter(is_train()))


QUESTION_POLY_INPUTS = ["reputation", "answers", "views", "user_freq"]


def polynomial_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-5 monomials of reputation, answers, views and user frequency (long form)."""
    q = _question_features(spark, data_dir)
    terms = encode.polynomial_terms(QUESTION_POLY_INPUTS, 5)
    return q.select("id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("term"), expr.alias("value")) for name, expr in terms.items()
    ])))


def pairwise_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of every pair of weather columns, squares included (long form)."""
    f = load_table(spark, data_dir, "footfall")
    return encode.pairs_long(f, "id", encode.pairwise_products(WEATHER))


PAIRWISE_PRODUCTS_SQL = "\nUNION ALL\n".join(
    f"SELECT id, '{a}' AS a, '{b}' AS b, {a} * {b} AS value FROM footfall"
    for i, a in enumerate(WEATHER) for b in WEATHER[i:]
)


def pairwise_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ratios of weather column pairs and signed square roots (long form)."""
    f = load_table(spark, data_dir, "footfall")
    return encode.pairs_long(f, "id", encode.pairwise_ratios(WEATHER))


PAIRWISE_RATIOS_SQL = "\nUNION ALL\n".join(
    [f"SELECT id, '{a}' AS a, '{a}' AS b, sign({a}) * sqrt(abs({a})) AS value FROM footfall" for a in WEATHER]
    + [f"SELECT id, '{a}' AS a, '{b}' AS b, CASE WHEN {a} + 1e-6 <> 0 THEN {b} / ({a} + 1e-6) END AS value FROM footfall"
       for i, a in enumerate(WEATHER) for b in WEATHER[i + 1:]]
)


def log_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piecewise log of question reputation, answers and views."""
    q = load_table(spark, data_dir, "questions")
    return q.select("id", *[numeric.log_normalize(F.col(c)).alias(f"{c}_log")
                            for c in ["reputation", "answers", "views"]])


def _log_normalize_sql(c: str) -> str:
    return f"CASE WHEN {c} >= 1 THEN ln({c}) WHEN {c} >= 0 THEN -1.0 END"


LOG_NORMALIZE_SQL = "SELECT id, " + ", ".join(
    f"{_log_normalize_sql(c)} AS {c}_log" for c in ["reputation", "answers", "views"]) + " FROM questions"


def loan_log_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log income features and unit changes of loan amount and term."""
    loans = load_table(spark, data_dir, "loan_applications")
    feats = numeric.loan_log_rescale(F.col("applicant_income"), F.col("coapplicant_income"),
                                     F.col("loan_amount"), F.col("loan_amount_term"))
    return loans.select("loan_id", *[v.alias(k) for k, v in feats.items()])


LOAN_LOG_RESCALE_SQL = """
SELECT loan_id, CASE WHEN applicant_income > 0 THEN ln(applicant_income) END AS log_income,
       CASE WHEN coapplicant_income >= 0 THEN ln(1 + coapplicant_income) END AS log1p_coincome,
       loan_amount * 1000 AS amount, loan_amount_term / 12 AS term_years
FROM loan_applications
"""


def loan_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve affordability features of each loan application."""
    loans = load_table(spark, data_dir, "loan_applications")
    feats = numeric.loan_affordability(
        F.col("applicant_income"), F.col("coapplicant_income"),
        numeric.dependents_count(F.col("dependents")), F.col("loan_amount"), F.col("loan_amount_term"))
    return loans.select("loan_id", *[v.alias(k) for k, v in feats.items()])


LOAN_AFFORDABILITY_SQL = """
WITH b AS (SELECT loan_id, applicant_income + coapplicant_income AS total,
                  CASE WHEN dependents = '3+' THEN 3.0 ELSE TRY_CAST(dependents AS DOUBLE) END + 2 AS heads,
                  loan_amount AS amount, loan_amount_term AS term FROM loan_applications),
c AS (SELECT *, total - 300 * heads AS net, (1 + term / 100) / 100 AS rate FROM b),
d AS (SELECT *, CASE WHEN term <> 0 THEN amount / term END * pow(1 + rate, term / 12) AS annuity FROM c)
SELECT loan_id, total, net,
       CASE WHEN amount <> 0 THEN total / amount END AS total_per_amount,
       CASE WHEN amount <> 0 THEN net / amount END AS net_per_amount,
       CASE WHEN heads <> 0 THEN net / heads END AS net_per_head,
       rate, annuity,
       CASE WHEN annuity <> 0 THEN net / annuity END AS net_per_annuity,
       total - annuity AS total_left,
       CASE WHEN total <> 0 THEN (total - annuity) / total END AS total_left_share,
       net - annuity AS net_left,
       CASE WHEN net <> 0 THEN (net - annuity) / net END AS net_left_share
FROM d
"""


def ratio_to_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomes and loan amount divided by their train medians."""
    loans = load_table(spark, data_dir, "loan_applications")
    cols = ["applicant_income", "coapplicant_income", "loan_amount"]
    out = windows.ratio_to_center(loans, cols, loans.filter(is_train()), "median")
    return out.select("loan_id", *[f"{c}_ratio" for c in cols])


RATIO_TO_MEDIAN_SQL = """
WITH m AS (SELECT median(applicant_income) AS a, median(coapplicant_income) AS c, median(loan_amount) AS l
           FROM loan_applications WHERE split = 'train')
SELECT loan_id, CASE WHEN a <> 0 THEN applicant_income / a END AS applicant_income_ratio,
       CASE WHEN c <> 0 THEN coapplicant_income / c END AS coapplicant_income_ratio,
       CASE WHEN l <> 0 THEN loan_amount / l END AS loan_amount_ratio
FROM loan_applications, m
"""


def coder_elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from registration and from last login to the fixed as-of time."""
    c = load_table(spark, data_dir, "coders")
    return c.select(
        "user_id",
        dates.elapsed_days(F.col("registration_time_seconds"), CODER_AS_OF).alias("days_registered"),
        dates.elapsed_days(F.col("last_online_time_seconds"), CODER_AS_OF).alias("days_offline"))


CODER_ELAPSED_DAYS_SQL = """
SELECT user_id, (1514764800 - registration_time_seconds) / 86400.0 AS days_registered,
       (1514764800 - last_online_time_seconds) / 86400.0 AS days_offline FROM coders
"""


def _counts_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    h = load_table(spark, data_dir, "hourly_counts")
    return h.withColumn("ts", dates.parse_day_first_timestamp(F.col("datetime")))


def parse_count_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-first count datetimes parsed to timestamps (null when invalid)."""
    return _counts_ts(spark, data_dir).select("id", "ts")


PARSE_COUNT_TIMESTAMPS_SQL = """
SELECT id, CASE WHEN regexp_matches(datetime, '^\\d{2}-\\d{2}-\\d{4} \\d{2}:\\d{2}$')
                THEN try_strptime(datetime, '%d-%m-%Y %H:%M') END AS ts FROM hourly_counts
"""


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of each hourly reading."""
    h = _counts_ts(spark, data_dir)
    parts = dates.calendar_parts(F.col("ts"))
    return h.select("id", *[v.cast("int").alias(k) for k, v in parts.items()])


CALENDAR_PARTS_SQL = """
WITH t AS (SELECT id, CASE WHEN regexp_matches(datetime, '^\\d{2}-\\d{2}-\\d{4} \\d{2}:\\d{2}$')
                THEN try_strptime(datetime, '%d-%m-%Y %H:%M') END AS ts FROM hourly_counts)
SELECT id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS weekday, CAST(dayofyear(ts) AS INTEGER) AS day_of_year,
       CAST(weekofyear(ts) AS INTEGER) AS iso_week, CAST(hour(ts) AS INTEGER) AS hour FROM t
"""


def day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night, morning, afternoon or evening of each hourly reading."""
    h = _counts_ts(spark, data_dir)
    return h.select("id", dates.day_part(F.col("ts")).alias("day_part"))


DAY_PART_SQL = """
WITH t AS (SELECT id, CASE WHEN regexp_matches(datetime, '^\\d{2}-\\d{2}-\\d{4} \\d{2}:\\d{2}$')
                THEN try_strptime(datetime, '%d-%m-%Y %H:%M') END AS ts FROM hourly_counts),
h AS (SELECT id, hour(ts) + minute(ts) / 60.0 AS h FROM t)
SELECT id, CASE WHEN h < 6 THEN 'night' WHEN h < 12 THEN 'morning' WHEN h < 18 THEN 'afternoon'
                WHEN h < 24 THEN 'evening' END AS day_part FROM h
"""


def _footfall_days(spark: SparkSession, data_dir: str) -> DataFrame:
    f = load_table(spark, data_dir, "footfall")
    d = dates.parse_day_first_date(F.col("date"))
    return f.withColumn("_date", d).withColumn("doy", dates.circular_day_of_year(d))


def park_weather_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags 1..5 of breeze speed and var1 within each park in date order."""
    f = _footfall_days(spark, data_dir)
    out = windows.lag_features(f, ["average_breeze_speed", "var1"], 5, "park_id", ["_date", "id"])
    return out.select("id", "average_breeze_speed_lag1", "average_breeze_speed_lag5", "var1_lag1", "var1_lag5")


PARK_WEATHER_LAGS_SQL = """
WITH f AS (SELECT *, try_strptime(date, '%d-%m-%Y') AS d FROM footfall),
w AS (SELECT id, row_number() OVER p AS rn,
             first(average_breeze_speed) OVER p AS fb, first(var1) OVER p AS fv,
             lag(average_breeze_speed, 1) OVER p AS b1, lag(average_breeze_speed, 5) OVER p AS b5,
             lag(var1, 1) OVER p AS v1, lag(var1, 5) OVER p AS v5
      FROM f WINDOW p AS (PARTITION BY park_id ORDER BY d, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT id, CASE WHEN rn <= 1 THEN fb ELSE b1 END AS average_breeze_speed_lag1,
       CASE WHEN rn <= 5 THEN fb ELSE b5 END AS average_breeze_speed_lag5,
       CASE WHEN rn <= 1 THEN fv ELSE v1 END AS var1_lag1,
       CASE WHEN rn <= 5 THEN fv ELSE v5 END AS var1_lag5 FROM w
"""


def _donor_pool(f: DataFrame) -> DataFrame:
    """Complete train readings, the donors of the seasonal imputers."""
    return f.filter(is_train() & _complete(WEATHER) & F.col("doy").isNotNull())


def seasonal_band_donors(spark: SparkSession, data_dir: str, radius: int = 10) -> DataFrame:
    """Complete train readings of the same park within a circular day-of-year band."""
    f = _footfall_days(spark, data_dir)
    donors = _donor_pool(f).select("park_id", "doy")
    band = impute.band_donor_counts(f, donors, "park_id", "doy", radius).select("park_id", "doy", "total")
    return f.join(band, ["park_id", "doy"], "left").select(
        "id", F.col("doy").cast("int").alias("day_of_year"),
        F.when(F.col("doy").isNotNull(), F.coalesce(F.col("total"), F.lit(0))).cast("long").alias("donors"))


SEASONAL_BAND_DONORS_SQL = """
WITH f AS (SELECT *, least(dayofyear(try_strptime(date, '%d-%m-%Y')), 365) AS doy FROM footfall),
d AS (SELECT park_id, doy FROM f WHERE split = 'train' AND """ + " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})" for c in WEATHER) + """ AND doy IS NOT NULL)
SELECT f.id, CAST(f.doy AS INTEGER) AS day_of_year,
       CASE WHEN f.doy IS NOT NULL THEN (SELECT count(*) FROM d WHERE d.park_id = f.park_id
            AND least(abs(d.doy - f.doy), 365 - abs(d.doy - f.doy)) <= 10) END AS donors
FROM f
"""


def seasonal_donor_impute(spark: SparkSession, data_dir: str, radius: int = 10, seed: int = 42) -> DataFrame:
    """Weather gaps filled from one random complete train reading of the park's season band."""
    f = _footfall_days(spark, data_dir)
    donors = _donor_pool(f).select("park_id", "doy", "id", *WEATHER)
    out = impute.impute_seasonal_donor(f, donors, "park_id", "doy", "id", WEATHER, radius, seed)
    return out.select("id", "donor_id", "average_breeze_speed", "var1", "max_ambient_pollution")
