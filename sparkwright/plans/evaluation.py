"""Evaluation jobs: votes, averages, confusion tables, metrics and simple models.

Where a metric needs predictions, the job uses a fixed baseline rule built
from the table's own columns, so the metric itself can be checked exactly.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.functions.numeric import log_normalize
from sparkwright.operators import metrics
from sparkwright.operators.encode import fit_standardizer, standardize_columns
from sparkwright.operators.linear import coefficient_table, ols_fit
from sparkwright.operators.models import gaussian_nb, gaussian_nb_scores
from sparkwright.operators.neighbours import knn_vote as knn
from sparkwright.operators.relational import check_key_alignment, submission_faults
from sparkwright.plans.tabular import BANKS, is_train
from sparkwright.session import load_table
from sparkwright.sources.files import read_predictions

log = logging.getLogger(__name__)


def bank_predictions(posts: DataFrame) -> DataFrame:
    """Long (id, model, prediction) rows: model m predicts the m-th bank score."""
    entries = F.array(*[
        F.struct(F.lit(m + 1).alias("model"),
                 F.when(F.col(c).isin("-1", "0", "1"), F.col(c).cast("int")).alias("prediction"))
        for m, c in enumerate(BANKS)
    ])
    return posts.select("id", F.inline(entries)).filter(F.col("prediction").isNotNull())


def vote(predictions: DataFrame, key: str, pred: str = "prediction") -> DataFrame:
    """Most frequent prediction per key, ties to the smallest; votes = predictions cast.

    Counts are aggregated per (key, prediction) first, so the final pick per
    key runs over a handful of rows.
    """
    counts = predictions.groupBy(key, pred).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(
        F.max_by(F.col(pred), F.struct(F.col("_n"), -F.col(pred))).cast("int").alias("label"),
        F.sum("_n").cast("int").alias("votes"),
    )


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote of eight per-bank 'models' over each post."""
    return vote(bank_predictions(load_table(spark, data_dir, "bank_posts")), "id")


MAJORITY_VOTE_SQL = """
WITH p AS (""" + "\nUNION ALL\n".join(
    f"SELECT id, {m + 1} AS model, CAST({c} AS INTEGER) AS prediction FROM bank_posts WHERE {c} IN ('-1','0','1')"
    for m, c in enumerate(BANKS)) + """),
c AS (SELECT id, prediction, count(*) AS n FROM p GROUP BY ALL)
SELECT id, CAST(arg_max(prediction, n * 10 - prediction) AS INTEGER) AS label, CAST(sum(n) AS INTEGER) AS votes
FROM c GROUP BY id
"""


def average_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of four regressors' predictions per row, skipping missing ones."""
    s = load_table(spark, data_dir, "outlet_sales")
    preds = [F.col("item_mrp"), F.col("item_mrp") * 2, F.col("item_visibility") * 1000, F.col("item_weight")]
    present = [F.when(p.isNotNull() & ~F.isnan(p), p) for p in preds]
    n = sum((p.isNotNull().cast("int") for p in present), F.lit(0))
    total = sum((F.coalesce(p, F.lit(0.0)) for p in present), F.lit(0.0))
    return s.select("item_identifier", "outlet_identifier",
                    F.when(n > 0, total / n).alias("mean"), n.cast("int").alias("n"))


AVERAGE_PREDICTIONS_SQL = """
WITH p AS (SELECT item_identifier, outlet_identifier, item_mrp AS a, item_mrp * 2 AS b,
                  item_visibility * 1000 AS c, CASE WHEN NOT isnan(item_weight) THEN item_weight END AS d
           FROM outlet_sales)
SELECT item_identifier, outlet_identifier,
       (coalesce(a, 0) + coalesce(b, 0) + coalesce(c, 0) + coalesce(d, 0))
         / nullif((a IS NOT NULL)::INT + (b IS NOT NULL)::INT + (c IS NOT NULL)::INT + (d IS NOT NULL)::INT, 0) AS mean,
       CAST((a IS NOT NULL)::INT + (b IS NOT NULL)::INT + (c IS NOT NULL)::INT + (d IS NOT NULL)::INT AS INTEGER) AS n
FROM p
"""


def _credit_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = load_table(spark, data_dir, "loan_applications").filter(is_train())
    return loans.select(
        F.col("loan_status").alias("actual"),
        F.when(F.col("credit_history") == 1, "Y").when(F.col("credit_history") == 0, "N").alias("predicted"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square confusion table of loan status against a credit-history rule."""
    return metrics.confusion_matrix(_credit_rule(spark, data_dir), "actual", "predicted")


CONFUSION_MATRIX_SQL = """
WITH r AS (SELECT loan_status AS actual,
                  CASE WHEN credit_history = 1 THEN 'Y' WHEN credit_history = 0 THEN 'N' END AS predicted
           FROM loan_applications WHERE split = 'train'),
c AS (SELECT actual, predicted, count(*) AS n FROM r WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY ALL),
l AS (SELECT actual AS l FROM c UNION SELECT predicted FROM c)
SELECT a.l AS actual, p.l AS predicted, coalesce(c.n, 0) AS n
FROM l a, l p LEFT JOIN c ON c.actual = a.l AND c.predicted = p.l
"""


def _attempts(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    s = load_table(spark, data_dir, "submissions").filter(is_train())
    if rule == "ones":
        pred = F.lit(1)
    else:
        pred = F.when(F.length("problem_id") % 2 == 0, F.lit(2)).otherwise(F.lit(1))
    return s.select(F.col("attempts_range").alias("actual"), pred.alias("predicted"))


def error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall error and per-class error of predicting attempts range 1 everywhere."""
    return metrics.error_rates(_attempts(spark, data_dir, "ones"), "actual", "predicted")


ERROR_RATES_SQL = """
WITH r AS (SELECT attempts_range AS a, 1 AS p FROM submissions WHERE split = 'train' AND attempts_range IS NOT NULL)
SELECT a AS class, 1 - avg((a = p)::DOUBLE) AS error, NULL::DOUBLE AS accuracy FROM r GROUP BY a
UNION ALL SELECT NULL, 1 - avg((a = p)::DOUBLE), avg((a = p)::DOUBLE) FROM r
"""


def f_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro, macro and positive-class F1 of a problem-id-length rule."""
    return metrics.f_measure(_attempts(spark, data_dir, "length"), "actual", "predicted", 1.0, 1)


_F_PARTS_SQL = """
WITH r AS (SELECT attempts_range AS a, CASE WHEN length(problem_id) % 2 = 0 THEN 2 ELSE 1 END AS p
           FROM submissions WHERE split = 'train' AND attempts_range IS NOT NULL),
cls AS (SELECT a AS c, count(*) AS support, count(*) FILTER (WHERE a = p) AS tp FROM r GROUP BY a),
pc AS (SELECT p AS c, count(*) AS pred FROM r GROUP BY p),
f AS (SELECT c, support, tp, coalesce(pred, 0) AS pred,
             CASE WHEN tp + support + coalesce(pred, 0) > 0 THEN 2.0 * tp / (support + coalesce(pred, 0)) ELSE 0 END AS f1
      FROM cls LEFT JOIN pc USING (c))
"""

F_MEASURE_SQL = _F_PARTS_SQL + """
SELECT 2.0 * sum(tp) / (sum(support) + (SELECT count(*) FROM r)) AS micro, avg(f1) AS macro,
       coalesce(max(f1) FILTER (WHERE c = 1), 0.0) AS positive FROM f
"""


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 of the problem-id-length rule."""
    return metrics.weighted_f1(_attempts(spark, data_dir, "length"), "actual", "predicted")


WEIGHTED_F1_SQL = _F_PARTS_SQL + """
SELECT sum(support * f1) / sum(support) AS weighted_f1, sum(support)::BIGINT AS n FROM f
"""


def rmse_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE on the log scale of a views-based upvote rule."""
    q = load_table(spark, data_dir, "questions").filter(is_train())
    scored = q.select(log_normalize(F.col("upvotes")).alias("a"),
                      log_normalize(F.col("views") / 1000).alias("p"))
    return metrics.rmse(scored, "a", "p")


RMSE_LOG_SQL = """
WITH s AS (SELECT CASE WHEN upvotes >= 1 THEN ln(upvotes) WHEN upvotes >= 0 THEN -1.0 END AS a,
                  CASE WHEN views / 1000 >= 1 THEN ln(views / 1000) WHEN views / 1000 >= 0 THEN -1.0 END AS p
           FROM questions WHERE split = 'train')
SELECT sqrt(avg((a - p) ^ 2)) AS rmse, count(*) AS n FROM s WHERE a IS NOT NULL AND p IS NOT NULL
"""


def binary_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy of promotion labels under a training-score logit rule."""
    e = load_table(spark, data_dir, "employees").filter(is_train())
    scored = e.select(F.col("is_promoted").cast("double").alias("y"),
                      ((F.col("avg_training_score") - 70) / 10.0).alias("z"))
    return metrics.log_loss_from_logits(scored, "y", "z")


BINARY_LOG_LOSS_SQL = """
WITH s AS (SELECT is_promoted::DOUBLE AS y, (avg_training_score - 70) / 10.0 AS z FROM employees
           WHERE split = 'train' AND is_promoted IS NOT NULL)
SELECT avg(greatest(z, 0) - y * z + ln(1 + exp(-abs(z)))) AS log_loss, count(*) AS n FROM s
"""


def ols_coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of loan amount regressed on the two incomes (train rows)."""
    loans = load_table(spark, data_dir, "loan_applications").filter(is_train())
    fit = ols_fit(loans, "loan_amount", ["applicant_income", "coapplicant_income"])
    return coefficient_table(spark, fit)


NB_FEATURES = ["age", "length_of_service", "avg_training_score"]


def gaussian_nb_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes promotion posteriors for every employee."""
    e = load_table(spark, data_dir, "employees")
    model = gaussian_nb(e.filter(is_train() & F.col("is_promoted").isNotNull()), "is_promoted", NB_FEATURES)
    scores = gaussian_nb_scores(e, "employee_id", model, "is_promoted", NB_FEATURES)
    p1 = F.col("p_1") if "p_1" in scores.columns else F.lit(None).cast("double")
    p0 = F.col("p_0") if "p_0" in scores.columns else F.lit(None).cast("double")
    return scores.select("employee_id", p1.alias("prob1"),
                         F.when(p1.isNull(), F.lit(None)).when(p1 > p0, 1).otherwise(0).cast("int").alias("predicted"))


GAUSSIAN_NB_SCORES_SQL = """
WITH m AS (SELECT is_promoted AS c, ln(count(*) / sum(count(*)) OVER ()) AS lp, """ + ", ".join(
    f"avg({f}) AS m_{f}, var_pop({f}) AS v_{f}" for f in NB_FEATURES) + """
           FROM employees WHERE split = 'train' AND is_promoted IS NOT NULL GROUP BY 1),
s AS (SELECT e.employee_id, m.c, m.lp + """ + " + ".join(
    f"(-0.5 * ln(2 * pi() * v_{f}) - (e.{f} - m_{f}) ^ 2 / (2 * v_{f}))" for f in NB_FEATURES) + """ AS ll
      FROM employees e, m),
w AS (SELECT employee_id, max(ll) FILTER (WHERE c = 0) AS l0, max(ll) FILTER (WHERE c = 1) AS l1 FROM s GROUP BY 1)
SELECT employee_id, 1 / (1 + exp(l0 - l1)) AS prob1, CASE WHEN l1 > l0 THEN 1 ELSE 0 END AS predicted FROM w
"""

KNN_FEATURES = ["applicant_income", "coapplicant_income", "loan_amount"]


def knn_vote(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Loan status of each complete test loan by a vote of its 3 nearest train loans."""
    loans = load_table(spark, data_dir, "loan_applications")
    complete = loans
    for c in KNN_FEATURES:
        complete = complete.filter(F.col(c).isNotNull() & ~F.isnan(c))
    train = complete.filter(is_train() & F.col("loan_status").isNotNull())
    stats = fit_standardizer(train, KNN_FEATURES, ddof=1)
    z = standardize_columns(stats)
    scaled = complete.select("loan_id", "loan_status", "split", *[z[c].alias(c) for c in KNN_FEATURES])
    return knn(scaled.filter(is_train() & F.col("loan_status").isNotNull()),
               scaled.filter(F.col("split") == "test"), "loan_id", "loan_status", KNN_FEATURES, k)


KNN_VOTE_SQL = """
WITH c AS (SELECT * FROM loan_applications WHERE applicant_income IS NOT NULL AND coapplicant_income IS NOT NULL
             AND loan_amount IS NOT NULL AND NOT isnan(loan_amount) AND NOT isnan(applicant_income)
             AND NOT isnan(coapplicant_income)),
st AS (SELECT avg(applicant_income) AS ma, stddev_samp(applicant_income) AS sa, avg(coapplicant_income) AS mc,
              stddev_samp(coapplicant_income) AS sc, avg(loan_amount) AS ml, stddev_samp(loan_amount) AS sl
       FROM c WHERE split = 'train' AND loan_status IS NOT NULL),
z AS (SELECT loan_id, loan_status, split, (applicant_income - ma) / sa AS a, (coapplicant_income - mc) / sc AS b,
             (loan_amount - ml) / sl AS l FROM c, st),
tr AS (SELECT * FROM z WHERE split = 'train' AND loan_status IS NOT NULL),
te AS (SELECT * FROM z WHERE split = 'test'),
p AS (SELECT te.loan_id, tr.loan_id AS tk, tr.loan_status AS tl,
             row_number() OVER (PARTITION BY te.loan_id ORDER BY (te.a - tr.a) ^ 2 + (te.b - tr.b) ^ 2 + (te.l - tr.l) ^ 2, tr.loan_id) AS r
      FROM te, tr),
v AS (SELECT loan_id, tl, count(*) AS n, min(r) AS best FROM p WHERE r <= 3 GROUP BY ALL)
SELECT loan_id, tl AS loan_status FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY n DESC, best) AS o FROM v) WHERE o = 1
"""


def submission_audit(spark: SparkSession, path: str, template: DataFrame, key: str = "id", value: str = "upvotes") -> DataFrame:
    """Check a prediction file, a headered CSV, before it is handed in; ``template`` has the ids that it must hold.

    Returns the faulty ids.  The file as a whole is accepted if there are none, and
    the log says whether it is and how its ids differ from the template's.
    """
    schema = T.StructType([T.StructField(key, template.schema[key].dataType), T.StructField(value, T.DoubleType())])
    lines = read_predictions(spark, path, schema)
    faults = submission_faults(lines, template, key, value).persist()
    if faults.isEmpty():
        log.info("%s: accepted", path)
    else:
        log.warning("%s: rejected; %s", path, check_key_alignment(template, lines, key).first().asDict())
    return faults
