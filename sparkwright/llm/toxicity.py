"""Score texts for toxicity with a subsequence string-kernel support vector machine.

The kernel compares two words by the triples of letters that they share in order,
with up to two other characters between; each skipped character weakens a triple.
So ``idxiot`` and ``idi0t`` still resemble ``idiot``, and an unseen ending hardly
matters.  Anything but letters is left out of a word, and letters standing alone in a row (``i d i o t``) are read as one word.

Learning from texts labelled 0 or 1:

1. Words are counted by the different words before them, apart for each label.
   Copied passages give a word one context only, offensive words turn up in many.
   Words that have more of their contexts in toxic texts than chance can explain
   (a likelihood ratio, for as many words as are tested) are the positive examples,
   and the commonest of them the Nystroem landmarks.
2. A linear support vector machine is fitted on the landmark features, against
   words of clean texts.  Its weights fold back into one table over triples, so a
   word is scored by look-ups however many landmarks there are.
3. A text is judged by its three most offensive words: a logistic regression on
   their margins, fitted on other labelled texts, gives the probability.

At most about ``SAMPLE`` texts of each label are learned from, half for step 1 and 2,
half for step 3.  Null and empty texts get the score of a text without any
offensive word.  Without both labels, every score is the share of label 1.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.tables import different_texts, documents, materialise, with_labels
from sparkwright.session import load_table, ship_package

#: Labelled texts of each label to learn from.
SAMPLE = 8000
LANDMARKS, CLEAN_WORDS = 300, 30_000
#: Contexts that a positive example needs in toxic texts.
CONTEXTS = 3
#: Times that a positive example must be likelier in toxic texts than in clean ones.
ODDS = 8
TABLE = 1 << 16
DECAY = 0.7
#: Characters of a longer token are read in overlapping pieces of this size.
PIECE = 32
_PAIRS = [(a, b) for b in range(2, 5) for a in range(1, b)]  # places of a triple's second and third letter
FLOOR = -1.5
NO_LETTERS = re.compile(r"[^\w\s]+|[\d_]+")


def _triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table places [word, triple] and weights of the words' gapped triples; each row's weights have length 1."""
    size = min(PIECE, max(map(len, words), default=1)) + 4
    text = np.frombuffer("".join([w[:PIECE].ljust(size, "\0") for w in words]).encode("utf-32-le", "replace"), "<u4")
    text = text.reshape(len(words), size)
    places, weights = [], []
    for a, b in _PAIRS:
        x, y, z = text[:, :size - 4], text[:, a:size - 4 + a], text[:, b:size - 4 + b]
        h = ((x * np.uint32(0x9E3779B1)) ^ y) * np.uint32(0x85EBCA6B)
        h = (h ^ (h >> np.uint32(13)) ^ z) * np.uint32(0xC2B2AE35)
        places.append(h >> np.uint32(16))
        weights.append(np.where(z > 0, DECAY ** (b - 2), 0))
    weight = np.concatenate(weights, 1).astype("f4")
    return np.concatenate(places, 1), weight / np.maximum(np.sqrt((weight ** 2).sum(1, keepdims=True)), 1e-9)


def words_of(text: str) -> list[str]:
    """A lower-cased text's words; letters that stand alone in a row of three or more become one word."""
    words = text.split()
    alone = [i for i, w in enumerate(words) if len(w) == 1]
    if len(alone) < 3:
        return words
    runs, first = [], 0
    for i in range(1, len(alone) + 1):
        if i == len(alone) or alone[i] != alone[i - 1] + 1:
            if i - first >= 3:
                runs.append("".join(words[alone[first]:alone[i - 1] + 1]))
            first = i
    return words + runs


@dataclass
class ToxicityModel:
    """A weight per triple, an offset, and the logistic regression on a text's three highest margins."""

    table: np.ndarray
    offset: float
    logistic: np.ndarray = field(default_factory=lambda: np.zeros(4))
    _known: dict[str, float] = field(default_factory=dict)
    _mild: set[str] = field(default_factory=set)

    def margins(self, words: list[str]) -> np.ndarray:
        """The support vector machine's margin of each word; of a long one, its most offensive piece's."""
        pieces, owner = [], []
        for i, w in enumerate(words):
            w = w if w.isalpha() else "".join(filter(str.isalpha, w))
            for at in range(0, max(1, len(w) - PIECE // 2), PIECE // 2):
                pieces.append(w[at:at + PIECE])
                owner.append(i)
        out = np.full(len(words), -np.inf)
        for at in range(0, len(pieces), 2000):
            places, weights = _triples(pieces[at:at + 2000])
            np.maximum.at(out, owner[at:at + 2000], np.einsum("ij,ij->i", self.table[places], weights) + self.offset)
        return out

    def top(self, texts: list[str]) -> np.ndarray:
        """The three highest margins of each text's words, none below ``FLOOR``."""
        split = [words_of(t) for t in texts]
        if len(self._mild) > 1_000_000:
            self._mild.clear()
            self._known.clear()
        new = sorted(set().union(*split) - self._mild - self._known.keys(), key=len)  # alike sizes waste less room
        margins = self.margins(new)
        self._mild.update(w for w, m in zip(new, margins.tolist()) if m <= FLOOR)
        self._known.update((w, m) for w, m in zip(new, margins.tolist()) if m > FLOOR)
        out = np.full((len(texts), 3), FLOOR)
        for row, words in zip(out, split):
            found = sorted((self._known[w] for w in words if w in self._known), reverse=True)[:3]
            row[:len(found)] = found
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        x = np.column_stack([self.top(texts), np.ones(len(texts))])
        return 1 / (1 + np.exp(-(x @ self.logistic)))


def fit_margin(positive: list[str], weights: np.ndarray, negative: list[str], landmarks: list[str]) -> ToxicityModel:
    """A squared-hinge support vector machine on Nystroem features of the words, folded into one table."""
    basis = np.zeros((TABLE, len(landmarks)), "f4")
    for i, (places, w) in enumerate(zip(*_triples(landmarks))):
        np.add.at(basis[:, i], places, w)
    values, vectors = np.linalg.eigh((basis.T @ basis).astype(float))
    kept = values > 1e-4 * values[-1]
    root = vectors[:, kept] / np.sqrt(values[kept])

    words = positive + negative
    features = np.concatenate([
        np.stack([w[w > 0] @ basis[p[w > 0]] for p, w in zip(*_triples(words[i:i + 2000]))]) @ root
        for i in range(0, len(words), 2000)])
    x = np.column_stack([features, np.ones(len(words))])
    y = np.repeat([1.0, -1.0], [len(positive), len(negative)])
    share = np.concatenate([weights / weights.sum(), np.full(len(negative), 1 / max(1, len(negative)))])
    beta, penalty = np.zeros(x.shape[1]), 1e-4 * np.append(np.ones(x.shape[1] - 1), 1e-3)
    for _ in range(30):  # Newton's method: the active set settles in a few turns
        active = y * (x @ beta) < 1
        xa = x[active] * share[active, None]
        new = np.linalg.solve(xa.T @ x[active] + np.diag(penalty), xa.T @ y[active])
        if np.allclose(new, beta, atol=1e-7):
            break
        beta = new
    return ToxicityModel((basis @ (root @ beta[:-1])).astype("f4"), float(beta[-1]))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge and softened labels (Platt's)."""
    soft = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((y == 0).sum() + 2))
    beta = np.zeros(x.shape[1])
    ridge = 1e-2 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (soft - p) - ridge @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel | float:
    """Learn from all rows with a text and a label of 0 or 1, copies counting once; the share of label 1 if there aren't both."""
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.lower(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where(
        F.col("text").isNotNull() & F.col("label").isin(0, 1))
    sizes = different_texts(rows, "label")
    if len(sizes) < 2:
        return float(sizes.get(1, 0) > 0)
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    chosen = rows.where(draw < F.when(F.col("label") == 1, SAMPLE / sizes[1]).otherwise(SAMPLE / sizes[0])).distinct()
    half = F.pmod(F.xxhash64("text", F.lit("half")), F.lit(2))

    def in_context(batches):
        for batch in batches:
            found = set()
            for text, label in zip(batch["text"], batch["label"]):
                words = NO_LETTERS.sub("", text).split()
                found.update((label, w, before) for before, w in zip(["", *words], words) if len(w) > 2)
            yield pd.DataFrame(list(found), columns=["label", "word", "before"])

    pairs = chosen.where(half == 0).mapInPandas(in_context, "label int, word string, before string").distinct()
    contexts = materialise(pairs.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")), "contexts")
    toxic, both, tested = contexts.agg(F.sum("toxic"), F.sum("n"), F.count_if(F.col("toxic") >= CONTEXTS)).first()
    if not toxic or toxic == both:
        return sizes[1] / sum(sizes.values())
    share = toxic / both
    clean = F.col("n") - F.col("toxic")
    surprise = (F.col("toxic") * F.log(F.col("toxic") / (F.col("n") * share))
                + F.when(clean > 0, clean * F.log(clean / (F.col("n") * (1 - share)))).otherwise(0))
    odd = (F.col("toxic") >= CONTEXTS) & (F.col("toxic") * (1 - share) > ODDS * clean * share) & (surprise > float(np.log(tested + 1)) + 1)
    ranked = contexts.withColumn("odd", F.coalesce(odd, F.lit(False)))
    positive = ranked.where("odd").orderBy(F.desc("toxic"), "word").limit(20 * LANDMARKS).toPandas()
    negative = ranked.where(~F.col("odd") & (clean > 0)).orderBy(F.xxhash64("word")).limit(CLEAN_WORDS).toPandas()
    if positive.empty or negative.empty:
        return sizes[1] / sum(sizes.values())
    common = positive["word"].tolist()[:LANDMARKS]
    model = fit_margin(positive["word"].tolist(), positive["toxic"].to_numpy(float) ** 0.5, negative["word"].tolist(), common)
    sent = labelled.sparkSession.sparkContext.broadcast(model)

    def margins(batches):
        for batch in batches:
            yield pd.DataFrame({"top": list(sent.value.top(batch["text"].tolist())), "label": batch["label"]})

    known = chosen.where(half == 1).mapInPandas(margins, "top array<double>, label int").toPandas()
    if known["label"].nunique() < 2:
        return sizes[1] / sum(sizes.values())
    model.logistic = _logistic(np.column_stack([np.stack(known["top"]), np.ones(len(known))]), known["label"].to_numpy())
    return model


def toxicity(model: ToxicityModel | float, text: Column, spark: SparkSession) -> Column:
    """The probability that a text is toxic, as a column."""
    if isinstance(model, float):
        return F.lit(model)
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        rows = texts.tolist()
        return pd.Series(np.concatenate([sent.value.scores(rows[i:i + 500]) for i in range(0, len(rows), 500)] or [np.zeros(0)]))

    return scored(F.coalesce(F.lower(text), F.lit("")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that never saw the labels of the held-out third."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = load_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(with_labels(docs.where(~held_out).select("doc_id", "text"), labels))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text"), spark).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))
