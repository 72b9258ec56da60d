"""Classification jobs: attempt ranges, promotions, loan approval and tweet
sentiment.

Each job prepares features with the library's operators, holds out a keyed
20% of train rows to report a metric, fits Spark ML or closed-form models,
and returns one label per test row.  Reported metrics are logged.
"""

from __future__ import annotations

import logging
from functools import partial
from functools import reduce as reduce_rows

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions import dates, numeric
from sparkwright.functions.draws import keyed_uniform
from sparkwright.functions.text import (
    DEFAULT_STOPWORDS, letter_tokens, ngrams, remove_stopwords, text_stats, word_runs,
)
from sparkwright.operators import classify, corpus, encode, impute, metrics, sampling
from sparkwright.operators.models import design_matrix
from sparkwright.plans.tabular import CODER_AS_OF, is_train
from sparkwright.plans.text import lexicon_table
from sparkwright.session import cut_lineage, load_table, side_by_side
from sparkwright.sources.files import submitted

log = logging.getLogger(__name__)


def holdout(df: DataFrame, key: list[str], seed: int = 42, share: float = 0.2) -> Column:
    """True for a keyed ~share of rows (a fixed, partition-independent holdout)."""
    return keyed_uniform(seed, "holdout", *[F.col(k) for k in key]) < F.lit(share)


def _number_copies(pred: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Number identical test lines 1, 2, ... within their key."""
    w = Window.partitionBy(*keys).orderBy(out)
    return pred.withColumn("line", F.row_number().over(w).cast("int"))


# ------------------------------------------------------------------ attempts

def attempts_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, dict[str, Column]], list[tuple[str, Column]]]:
    """Submissions with what is known of their coder and problem, and how to describe either.

    Returns the lines, the filled and derived columns of ``coder`` and ``problem``, and
    the features, each with the side that it describes.
    """
    subs = load_table(spark, data_dir, "submissions")
    coders = load_table(spark, data_dir, "coders")
    probs = load_table(spark, data_dir, "problems")
    df = subs.join(coders, "user_id", "left").join(probs, "problem_id", "left")
    fitted = impute.fit_median_mode(df.filter(is_train()), ["points"], ["level_type"])
    filled = {
        "coder": {
            "country": F.coalesce(F.col("country"), F.lit("unknown")),
            "days_registered": dates.elapsed_days(F.col("registration_time_seconds"), CODER_AS_OF),
            "days_offline": dates.elapsed_days(F.col("last_online_time_seconds"), CODER_AS_OF),
        },
        "problem": {
            "level_type": F.coalesce(F.col("level_type"), F.lit(fitted["level_type"])),
            "points": F.coalesce(F.col("points"), F.lit(fitted["points"])),
        },
    }
    df = df.withColumns(filled["coder"] | filled["problem"])
    train = df.filter(is_train())
    feats = [(side, e.cast("double")) for c, side in (("rank", "coder"), ("level_type", "problem"), ("country", "coder"))
             for e in encode.one_hot_columns(c, encode.fitted_levels(train, c)).values()]
    feats += [("problem", e.cast("double")) for e in encode.tag_indicator_columns("tags", encode.tag_vocabulary(probs, "tags")).values()]
    feats += [("problem" if c == "points" else "coder", F.coalesce(F.col(c).cast("double"), F.lit(0.0))) for c in
              ["submission_count", "problem_solved", "contribution", "follower_count", "max_rating", "rating",
               "points", "days_registered", "days_offline"]]
    return df, filled, feats


def attempts_range_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Attempts-range class (1..6) of each test submission line from joined coder and problem attributes."""
    df, _, feats = attempts_inputs(spark, data_dir)
    df = df.withColumn("_hold", holdout(df, ["user_id", "problem_id"], seed))
    x = df.select("user_id", "problem_id", "split", "_hold", F.col("attempts_range").cast("double").alias("label"),
                  array_to_vector(F.array(*[x for _, x in feats])).alias("features")).cache()
    fit_rows = x.filter(is_train() & F.col("label").isNotNull() & ~F.col("_hold"))
    forest = RandomForestClassifier(numTrees=50, maxDepth=10, seed=seed, featureSubsetStrategy="sqrt")
    hold = forest.fit(fit_rows).transform(x.filter(is_train() & F.col("label").isNotNull() & F.col("_hold")))
    wf1 = metrics.weighted_f1(hold, "label", "prediction").first()["weighted_f1"]
    log.info("attempts_range weighted F1 on holdout: %s", wf1)
    model = forest.fit(x.filter(is_train() & F.col("label").isNotNull()))
    test = model.transform(x.filter(F.col("split") == "test")).select(
        "user_id", "problem_id", F.col("prediction").cast("int").alias("attempts_range"))
    return _number_copies(test, ["user_id", "problem_id"], "attempts_range").select(
        "user_id", "problem_id", "line", "attempts_range")


# ----------------------------------------------------------------- employees

EMP_CATS = ["department", "region", "education", "gender", "recruitment_channel"]
EMP_NUMS = ["no_of_trainings", "age", "previous_year_rating", "length_of_service", "kpis_met", "awards_won",
            "avg_training_score"]


def employee_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled, one-hot and population-standardised employee features."""
    e = load_table(spark, data_dir, "employees").fillna({"education": "Unknown", "previous_year_rating": 3.0})
    train = e.filter(is_train())
    levels = {c: encode.fitted_levels(train, c) for c in EMP_CATS}
    stats = encode.fit_standardizer(train, EMP_NUMS, ddof=0)
    z = encode.standardize_columns(stats)
    x, _ = design_matrix(e, levels, numeric=[z[c] for c in EMP_NUMS],
                         keep=["employee_id", "split", "is_promoted"])
    return x.withColumn("label", F.col("is_promoted").cast("double"))


def _cv_f1(rows: DataFrame, candidates: dict, folds: int = 3) -> dict:
    """Mean F1 of each candidate over the folds; all fits run side by side."""
    def score(make, fold: int) -> float:
        model = make().fit(rows.filter(F.col("fold") != fold))
        return metrics.positive_f1(model.transform(rows.filter(F.col("fold") == fold)), "label", "prediction")

    scores = side_by_side(rows.sparkSession, [partial(score, make, fold) for make in candidates.values() for fold in range(folds)], 8)
    return {name: sum(scores[i * folds:(i + 1) * folds]) / folds for i, name in enumerate(candidates)}


def grid_search(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Stratified 3-fold search of logistic-regression C on positive-class F1, with a disjoint holdout."""
    x = employee_design(spark, data_dir).filter(is_train() & F.col("label").isNotNull())
    x = x.withColumn("_hold", holdout(x, ["employee_id"], seed))
    tune = sampling.kfold_assign(x.filter(~F.col("_hold")), "employee_id", 3, seed, label="label").cache()
    n = tune.count()

    def model(c: float, rows: int) -> LogisticRegression:
        return LogisticRegression(regParam=1.0 / (c * rows), elasticNetParam=0.0, standardization=False, maxIter=100)

    scores = _cv_f1(tune, {c: partial(model, c, n) for c in (0.01, 0.1, 1.0, 10.0)})
    best = max(scores, key=lambda c: (scores[c], -c))
    hold_f1 = metrics.positive_f1(model(best, n).fit(tune).transform(x.filter(F.col("_hold"))), "label", "prediction")
    return spark.createDataFrame(
        [(c, f, c == best, hold_f1 if c == best else None) for c, f in scores.items()],
        "c double, cv_f1 double, best boolean, holdout_f1 double")


def promotion_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Promotion 0/1 of each test employee from a weighted logistic or boosted model chosen by F1."""
    x = employee_design(spark, data_dir)
    lab = x.filter(is_train() & F.col("label").isNotNull())
    lab = lab.withColumn("_hold", holdout(lab, ["employee_id"], seed))
    pos_share = lab.agg(F.avg("label")).first()[0] or 0.5
    w = (1 - pos_share) / max(pos_share, 1e-9)
    lab = lab.withColumn("weight", F.when(F.col("label") == 1, F.lit(w)).otherwise(F.lit(1.0)))
    tune = sampling.kfold_assign(lab.filter(~F.col("_hold")), "employee_id", 3, seed, label="label").cache()
    n = tune.count()
    candidates = {
        "logistic_c1": lambda: LogisticRegression(weightCol="weight", regParam=1.0 / n, maxIter=100,
                                                  standardization=False),
        "logistic_c01": lambda: LogisticRegression(weightCol="weight", regParam=10.0 / n, maxIter=100,
                                                   standardization=False),
        "boosted": lambda: GBTClassifier(weightCol="weight", maxIter=20, maxDepth=4, seed=seed),
    }
    scores = _cv_f1(tune, candidates)
    best = max(scores, key=lambda k: (scores[k], k))
    model = candidates[best]().fit(tune)
    log.info("promotion: %s chosen, holdout F1 %s", best,
             metrics.positive_f1(model.transform(lab.filter(F.col("_hold"))), "label", "prediction"))
    final = candidates[best]().fit(lab)
    return submitted(final.transform(x.filter(F.col("split") == "test")).select(
        "employee_id", F.col("prediction").cast("int").alias("is_promoted")), "promotion")


def forest_feature_importance(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Forest impurity importance and holdout accuracy lost when each feature is permuted.

    A feature is permuted by pairing each holdout row with the row at the
    same position of a second keyed order (an equi-join on position), so no
    values pass through the driver.
    """
    e = load_table(spark, data_dir, "employees").fillna({"education": "Unknown", "previous_year_rating": 3.0})
    lab = e.filter(is_train() & F.col("is_promoted").isNotNull())
    lab = lab.withColumn("_hold", holdout(lab, ["employee_id"], seed)).withColumn(
        "label", F.col("is_promoted").cast("double"))
    feats = EMP_NUMS
    asm = VectorAssembler(inputCols=feats, outputCol="features")
    model = RandomForestClassifier(numTrees=50, maxDepth=8, seed=seed).fit(asm.transform(lab.filter(~F.col("_hold"))))
    hold = lab.filter(F.col("_hold")).select("employee_id", "label", *feats).cache()
    base = metrics.accuracy(model.transform(asm.transform(hold)), "label", "prediction")
    order = sampling.rank_by_draw(hold, keyed_uniform(seed, "perm-a", F.col("employee_id")), pos_col="_pa")
    rows = []
    for i, f in enumerate(feats):
        other = sampling.rank_by_draw(hold.select("employee_id", F.col(f).alias("_v")),
                                      keyed_uniform(seed, f"perm-{f}", F.col("employee_id")), pos_col="_pa")
        permuted = order.drop(f).join(other.select("_pa", F.col("_v").alias(f)), "_pa")
        acc = metrics.accuracy(model.transform(asm.transform(permuted)), "label", "prediction")
        rows.append((f, float(model.featureImportances[i]), float(base - acc)))
    out = spark.createDataFrame(rows, "feature string, impurity double, permutation_drop double")
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.col("impurity").desc(), "feature"))
                          .cast("int"))


# --------------------------------------------------------------------- loans

LOAN_NUMS = ["applicant_income", "coapplicant_income", "loan_amount", "loan_amount_term", "credit_history"]


def loan_features(loans: DataFrame, train: DataFrame, seed: int, study: bool) -> tuple[DataFrame, list[str]]:
    """Encoded, imputed loan features; the study form adds affordability ratios."""
    cols = {}
    for c in ["gender", "married", "self_employed", "education"]:
        cols[c] = encode.binary_code(F.col(c), encode.fitted_levels(train, c)).cast("double")
    for c in ["dependents", "property_area"]:
        cols[c] = encode.ordinal_code(F.col(c), encode.fitted_levels(train, c)).cast("double")
    loans = impute.impute_random_donor(loans, ["loan_amount", "loan_amount_term", "credit_history"],
                                       train, "loan_id", seed)
    for c in LOAN_NUMS:
        cols[c] = F.col(c).cast("double")
    if study:
        aff = numeric.loan_affordability(F.col("applicant_income"), F.col("coapplicant_income"),
                                         F.coalesce(numeric.dependents_count(F.col("dependents")), F.lit(0.0)),
                                         F.col("loan_amount"), F.col("loan_amount_term"))
        for k in ["total_per_amount", "net_per_amount", "net_per_annuity", "total_left_share"]:
            cols[k] = F.coalesce(aff[k], F.lit(0.0))
        cols["log_income"] = F.log1p(F.greatest(F.col("applicant_income"), F.lit(0.0)))
    out = loans.select("loan_id", "split", "loan_status", *[v.alias(k) for k, v in cols.items()])
    return out.fillna(0.0, subset=list(cols)), list(cols)


def _assembled(df: DataFrame, names: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep").transform(df).withColumn(
        "label", F.when(F.col("loan_status") == "Y", 1.0).when(F.col("loan_status") == "N", 0.0))


def _compare(spark: SparkSession, data_dir: str, study: bool, seed: int = 42) -> DataFrame:
    loans = load_table(spark, data_dir, "loan_applications")
    train = loans.filter(is_train())
    feats, names = loan_features(loans, train, seed, study)
    x = _assembled(feats.filter(is_train() & F.col("loan_status").isNotNull()), names)
    # Checkpoints cut the long plan of imputation joins and keyed ranks, so
    # the many model fits below neither re-plan nor recompute it.
    x = cut_lineage(sampling.train_valid_split(x, "loan_id", 0.2, seed))
    fit_rows, valid = x.filter(F.col("part") == "train"), x.filter(F.col("part") == "valid")
    samplers = {
        "under": lambda d: sampling.undersample(d, "label", "loan_id", seed),
        "over": lambda d: sampling.oversample(d, "label", "loan_id", seed).withColumn(
            "loan_id", F.concat_ws("#", "loan_id", F.col("copy").cast("string"))),
        "equal": lambda d: sampling.equalsample(d, "label", "loan_id", seed),
    }
    models = ["logistic", "naive_bayes", "linear_discriminant", "decision_tree", "random_forest",
              "boosted_trees", "linear_svm"]
    boards = []
    for sname, sampler in samplers.items():
        sampled = cut_lineage(sampler(fit_rows).select("features", "label"))
        scorers = classify.fit_models(sampled, models, len(names), 2)
        preds = classify.long_predictions(scorers, valid.select("loan_id", "features"), "loan_id").cache()
        voted = classify.vote(preds, "loan_id").withColumn("model", F.lit("vote"))
        board = classify.leaderboard(preds.unionByName(voted), valid, "loan_id", "label",
                                     times={k: t for k, (_, t) in scorers.items()})
        boards.append(board.withColumn("sampler", F.lit(sname)))
    out = boards[0]
    for b in boards[1:]:
        out = out.unionByName(b)
    return out.select("sampler", "model", "error", "class_error", "micro_f1", "macro_f1", "seconds")


def loan_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of seven classifiers and their vote under three rebalancers (loan study features)."""
    return _compare(spark, data_dir, study=True)


def model_score_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of seven classifiers and their vote under three rebalancers (encoded raw features)."""
    return _compare(spark, data_dir, study=False)


ENSEMBLE_MODELS = ["logistic", "naive_bayes", "linear_discriminant", "decision_tree", "random_forest",
                   "boosted_trees", "linear_svm"]


def loan_approval_ensemble(spark: SparkSession, data_dir: str, rounds: int = 10, fraction: float = 0.8,
                           seed: int = 42, min_votes: int | None = None) -> DataFrame:
    """Approve a test loan when enough of 10 rounds x 7 models vote yes.

    Rounds and their fits run side by side.  Each round redoes the random imputation, draws floor(0.8 N) train rows
    without replacement (keyed ranks) and fits seven models.  The default
    threshold is a strict majority of the votes actually cast.
    """
    loans = load_table(spark, data_dir, "loan_applications")
    train = loans.filter(is_train())

    def votes(r: int) -> DataFrame:
        feats, names = loan_features(loans, train, seed + r, study=True)
        x = cut_lineage(_assembled(feats, names))
        lab = x.filter(is_train() & F.col("label").isNotNull())
        take = int(fraction * lab.count())
        ranked = sampling.rank_by_draw(lab, keyed_uniform(seed + r, "round", F.col("loan_id")), pos_col="_p")
        sub = cut_lineage(ranked.filter(F.col("_p") < take).select("features", "label"))
        scorers = classify.fit_models(sub, ENSEMBLE_MODELS, len(names), 2)
        return classify.long_predictions(scorers, x.filter(F.col("split") == "test").select("loan_id", "features"), "loan_id")

    preds = reduce_rows(DataFrame.unionByName, side_by_side(spark, [partial(votes, r) for r in range(rounds)], 5))
    tally = preds.groupBy("loan_id").agg(
        F.sum(F.when(F.col("prediction") == 1.0, 1).otherwise(0)).cast("int").alias("yes_votes"),
        F.count(F.lit(1)).cast("int").alias("votes"))
    need = F.lit(min_votes) if min_votes is not None else F.floor(F.col("votes") / 2) + 1
    return submitted(tally.select("loan_id", F.when(F.col("yes_votes") >= need, "Y").otherwise("N").alias("loan_status"),
                                  "yes_votes", "votes"), "loan-approval")


# -------------------------------------------------------------------- tweets

#: Coefficients of all text models that are fitted at the same time.
COEFFICIENTS = 2_000_000


def _tweet_tokens(t: DataFrame) -> DataFrame:
    toks = t.withColumn("tokens", remove_stopwords(letter_tokens(F.col("tweet")), DEFAULT_STOPWORDS))
    toks = corpus.remove_frequent_terms(toks, "tokens", toks.filter(is_train()), 10)
    return corpus.stem_tokens(toks, "id", "tokens", "english")


def best_threshold(scored: DataFrame, goal: str) -> float:
    """The probability of label 1, in hundredths, from which on calling a row positive serves the goal best.

    ``goal`` is ``f1`` of the positive class, or ``accuracy`` among thresholds
    that find at least one positive row.
    """
    bins = scored.groupBy(F.round("score", 2).alias("at")).agg(F.sum("label").alias("ones"), F.count("*").alias("n"))
    rows = sorted(((r["at"], r["ones"], r["n"]) for r in bins.collect()), reverse=True)
    ones, total = sum(r[1] for r in rows), sum(r[2] for r in rows)
    best, found, called = (-1.0, 0.5), 0.0, 0
    for at, hits, n in rows:
        found, called = found + hits, called + n
        value = 2 * found / (called + ones) if goal == "f1" else (total - ones - called + 2 * found) / total
        if found:
            best = max(best, (value, at))
    return best[1]


def tweet_stack(spark: SparkSession, data_dir: str, n_max: int, c: float, goal: str, seed: int = 42,
                folds: int = 5) -> tuple[DataFrame, dict[str, float]]:
    """Stacked tweet classifier: TF-IDF logistic model, then a second model on its
    out-of-fold label, seven raw-text statistics and lexicon polarity.

    Both models weigh the classes evenly, and out-of-fold scores set the threshold
    for ``goal``.  A fifth of the labelled rows measures the second model before
    it is fitted again on all of them.  Returns the test labels and the measures.
    """
    t = load_table(spark, data_dir, "tweets")
    stats = text_stats(F.col("tweet"), DEFAULT_STOPWORDS)
    base = t.select("id", "split", "label", *[F.coalesce(v.cast("double"), F.lit(0.0)).alias(k)
                                              for k, v in stats.items()])
    stemmed = _tweet_tokens(t)
    grams = stemmed.select("id", ngrams(word_runs(F.array_join("tokens", " "), 2), 1, n_max).alias("grams"))
    pol = corpus.lexicon_polarity(stemmed, "id", "tokens", lexicon_table(spark)).select("id", "polarity")
    df = base.join(grams, "id").join(pol, "id").withColumn("label", F.col("label").cast("double"))
    labelled = is_train() & F.col("label").isNotNull()
    sizes = sampling.class_weights(df.filter(labelled), "label").select("label", "weight")
    df = df.join(F.broadcast(sizes), "label", "left").withColumn("_hold", labelled & holdout(df, ["id"], seed)).withColumn(
        "fold", F.floor(keyed_uniform(seed, "stack-fold", F.col("id")) * folds).cast("int")).cache()
    n = df.filter(labelled).count()
    vec = cut_lineage(corpus.tfidf_vectors(df, "id", "grams", labelled).drop("grams"))

    text_model = LogisticRegression(regParam=1.0 / (c * n), maxIter=100, standardization=False, weightCol="weight")
    # Each fold is scored by a model of the others, and the test rows by one of all folds.
    scored_by = [(F.col("fold") != f, labelled & (F.col("fold") == f)) for f in range(folds)] + [(F.lit(True), F.col("split") == "test")]
    # Each fit keeps some twenty vectors of coefficients on the driver, so long ones leave room for fewer at once.
    at_once = max(1, min(len(scored_by), COEFFICIENTS // max(vec.first()["features"].size, 1)))
    parts = side_by_side(spark, [lambda own=own, rows=rows: text_model.fit(vec.filter(labelled & own)).transform(vec.filter(rows)) for own, rows in scored_by], at_once)
    text_labels = reduce_rows(DataFrame.unionByName, [p.select("id", F.col("prediction").alias("text_label")) for p in parts])
    second = vec.select("id", "split", "label", "weight", "_hold", "polarity", *stats.keys()).join(text_labels, "id")
    names = ["text_label", "polarity", *stats.keys()]
    s2 = cut_lineage(VectorAssembler(inputCols=names, outputCol="features").transform(second))

    def scored(model, rows):
        return model.transform(rows).withColumn("score", vector_to_array("probability")[1])

    stack = LogisticRegression(maxIter=100, weightCol="weight")
    first = stack.fit(s2.filter(labelled & ~F.col("_hold")))
    cut = best_threshold(scored(first, s2.filter(labelled & ~F.col("_hold"))), goal)
    called = F.when(F.round("score", 2) >= cut, 1.0).otherwise(0.0)
    hold = scored(first, s2.filter("_hold")).withColumn("prediction", called).cache()
    measures = {"f1": metrics.positive_f1(hold, "label", "prediction"), "accuracy": metrics.accuracy(hold, "label", "prediction"),
                "share": hold.agg(F.avg("label")).first()[0], "found": hold.filter("label = 1 and prediction = 1").count()}
    log.info("tweet stack holdout: %s", measures)
    final = scored(stack.fit(s2.filter(labelled)), s2.filter(F.col("split") == "test"))
    return submitted(final.select("id", called.cast("int").alias("label")), "tweets"), measures


def tweet_sentiment_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 label of each test tweet from 1-3-gram TF-IDF logistic regression (C=1), stacked."""
    return tweet_stack(spark, data_dir, n_max=3, c=1.0, goal="f1")[0]


def hate_speech_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 label of each test tweet from unigram TF-IDF logistic regression (C=0.1), stacked."""
    return tweet_stack(spark, data_dir, n_max=1, c=0.1, goal="accuracy")[0]
