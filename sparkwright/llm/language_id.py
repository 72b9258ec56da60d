"""Predict the language of texts from hashed character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of 1- to 4-letter
n-grams, trained with follow-the-regularised-leader and elastic-net penalties.
Document frequencies cover all training texts.  The weights are fitted on a
sample of at most about ``SAMPLE`` texts a language: ``SHARDS`` shares of it are fitted
side by side and the results are averaged.  Copies of a text count once in it.  A second sample sets the temperature that
makes the probabilities honest.

Texts are lower-cased and anything but letters counts as a space.  A null text, or
one without a letter, is ``und`` with score 0, and so is every text if there was
nothing to learn from.  Rows without a language or text aren't learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.tables import different_texts, documents, slices
from sparkwright.session import ship_package

FEATURES = 1 << 17
ORDERS = 4
#: Texts of each language to fit on, and to calibrate on.
SAMPLE, CALIBRATION = 4000, 1000
SHARDS = 6
#: Follow-the-regularised-leader: learning rate, its smoothing, and the two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
UNKNOWN = "und"
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """Each code point's value: itself if a letter, else a space."""
    if not _letters:
        _letters.append(np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], "u4"))
    return _letters[0]


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all n-grams, one row per order and a column per character, and the texts' bounds.

    A character's n-gram begins there; one that would run into the next text is
    feature 0, which has no weight.
    """
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    points = np.frombuffer((" ".join(texts) + " ").encode("utf-32-le", "replace"), "<u4")
    points = _letter_table()[np.minimum(points, 0x10FFFF)]
    points[bounds[1:] - 1] = 0
    out = np.zeros((ORDERS, len(points)), "u4")
    total = np.zeros(len(points), "u4")
    ends = points == 0
    broken = ends.copy()
    for n in range(ORDERS):
        total[:len(points) - n] = (total[:len(points) - n] ^ points[n:]) * np.uint32(0x9E3779B1)
        if n:
            broken[:len(points) - n] |= ends[n:]
        out[n] = np.where(broken, 0, ((total ^ (total >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(15)) | 1)
    return out, bounds


@dataclass
class LanguageModel:
    """Languages, a weight row per feature (TF-IDF included), biases and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str]) -> np.ndarray:
        features, bounds = grams(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for row in features:
            total += np.add.reduceat(self.weights[row], bounds[:-1], axis=0, dtype="float64")
        return total / (ORDERS * np.diff(bounds))[:, None] + self.bias

    def probabilities(self, texts: list[str]) -> np.ndarray:
        return _softmax(self.logits(texts) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


class Leader:
    """Follow-the-regularised-leader for one shard of texts."""

    def __init__(self, classes: int, idf: np.ndarray):
        self.idf = idf
        self.z = np.zeros((FEATURES + 1, classes))  # the last row is the bias
        self.n = np.zeros((FEATURES + 1, classes))

    def weights(self, rows=slice(None)) -> np.ndarray:
        z, n = self.z[rows], self.n[rows]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def learn(self, text: str, label: int) -> None:
        features, bounds = grams([text])
        rows, counts = np.unique(features, return_counts=True)
        rows = np.append(rows, FEATURES)
        x = np.append(counts / (ORDERS * bounds[1]) * self.idf[rows[:-1]], 1.0)
        w = self.weights(rows)
        error = _softmax(x @ w)
        error[label] -= 1
        gradient = x[:, None] * error
        n = self.n[rows]
        self.z[rows] += gradient - (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / ALPHA * w
        self.n[rows] = n + gradient ** 2


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts."""
    def count(batches):
        total, docs, seen = np.zeros(FEATURES, "i8"), 0, np.zeros(FEATURES, bool)
        for batch in slices(batches, "text"):
            features, bounds = grams(batch.column("text").to_pylist())
            for a, b in zip(bounds, bounds[1:]):
                own = features[:, a:b]
                seen[own] = True
                total += seen
                seen[own] = False
            docs += batch.num_rows
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(total[found], docs))], ["feature", "n"])

    rows = texts.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(FEATURES + 1, "i8")
    total[rows["feature"].to_numpy("i8")] = rows["n"]
    return total[:-1], int(total[-1])


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learn from all rows that have a text and a language; None if there are none."""
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.lower(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    sizes = different_texts(rows, "lang")
    if not sizes:
        return None
    languages = sorted(sizes)
    number = {lang: i for i, lang in enumerate(languages)}
    found, docs = _document_frequencies(rows)
    # TF is counted in hundredths, so that weights and penalties are of ordinary size.
    idf = 100 * np.log((1 + docs) / (1 + found))
    idf[0] = 0
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[x for lang in languages for x in (F.lit(lang), F.lit(SAMPLE / sizes[lang]))])[F.col("lang")]
    calibration = share * (CALIBRATION / SAMPLE)
    shared = labelled.sparkSession.sparkContext.broadcast(idf)

    def train(batches):
        leaders: dict[int, Leader] = {}
        sizes: dict[int, int] = {}
        for batch in batches:
            for text, lang, shard in zip(batch["text"], batch["lang"], batch["shard"]):
                if shard not in leaders:
                    leaders[shard], sizes[shard] = Leader(len(languages), shared.value), 0
                leaders[shard].learn(text, number[lang])
                sizes[shard] += 1
        for shard, leader in leaders.items():
            yield pd.DataFrame({"n": [sizes[shard]], "weights": [leader.weights().astype("f4").tobytes()]})

    # The draw's lower fifth calibrates, the next part trains; where rows are few, both take all they can.
    chosen = rows.where((draw >= F.least(calibration, F.lit(0.2))) & (draw < F.least(calibration, F.lit(0.2)) + share)).distinct()
    # The text decides the shard, so there are never more weights to collect than SHARDS, whatever the partitions.
    shard = F.pmod(F.xxhash64("text", F.lit("shard")), F.lit(SHARDS))
    fitted = chosen.withColumn("shard", shard).repartition(SHARDS, "shard").mapInPandas(train, "n long, weights binary").collect()
    if not fitted:  # a handful of rows, all drawn for calibration
        fitted = rows.distinct().withColumn("shard", F.lit(0)).repartition(1).mapInPandas(train, "n long, weights binary").collect()
    total = sum(r["n"] for r in fitted)
    weights = sum(np.frombuffer(r["weights"], "f4").reshape(FEATURES + 1, -1) * (r["n"] / total) for r in fitted)
    model = LanguageModel(languages, (weights[:-1] * idf[:, None]).astype("f4"), weights[-1])

    held = rows.where(draw < F.least(calibration, F.lit(0.2))).distinct()
    sent = labelled.sparkSession.sparkContext.broadcast(model)

    def logits(batches):
        for batch in batches:
            yield pd.DataFrame({"logits": list(sent.value.logits(list(batch["text"]))), "label": batch["lang"].map(number)})

    known = held.mapInPandas(logits, "logits array<double>, label int").toPandas()
    if len(known) >= 20:
        x, y = np.stack(known["logits"]), known["label"].to_numpy()
        # One imagined error: a faultless sample doesn't prove that errors are impossible.
        truth = np.full(x.shape, 1 / (len(y) + 1) / x.shape[1])
        truth[np.arange(len(y)), y] += len(y) / (len(y) + 1)
        grid = np.geomspace(0.02, 5, 120)
        loss = [-(truth * np.log(_softmax(x / t) + 1e-300)).sum(1).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
    return model


def language(model: LanguageModel | None, text: Column, spark: SparkSession) -> Column:
    """A struct column (lang, score) for a text column."""
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return none
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        model, rows, at = sent.value, texts.tolist(), 0
        found = []
        while at < len(rows):  # about four million characters at a time
            end, size = at, 0
            while end < len(rows) and (end == at or size + len(rows[end]) < 1 << 22):
                size += len(rows[end])
                end += 1
            found.append(model.probabilities(rows[at:end]))
            at = end
        p = np.concatenate(found) if found else np.zeros((0, len(model.languages)))
        return pd.DataFrame({"lang": np.array(model.languages, object)[p.argmax(1)], "score": p.max(1)})

    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    answer = predicted(F.coalesce(F.lower(text), F.lit("")))
    return F.struct(F.when(letters, answer["lang"]).otherwise(UNKNOWN).alias("lang"),
                    F.when(letters, answer["score"]).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out quarter."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language(model, F.col("text"), spark).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
