"""Classify texts by quality, learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: with the share `prior` of good texts, the risk
of calling an unlabelled text bad is known up to what the good ones among them
add, and that is estimated from the trusted ones and subtracted.  Where the
difference falls below zero the model overfits, and the step is reversed
(non-negative risk).  Bad labels serve only to estimate the prior.

The model is fitted on the driver from the features of a sample of bounded size:
about `MAX_TRUSTED` good and `MAX_UNLABELLED` other texts, drawn by a hash of
the id.  All texts are scored.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TRUSTED, MAX_UNLABELLED = 8_000, 16_000
THRESHOLD = 0.3
FOLDS = 5  # fold 0 is held out
HIDDEN, STEPS, RATE = 12, 800, 0.02
_SIGNS = [*b"|%&*#$!?.,:;@<>{}/\\_=()[]-\"'"]


def features(text: str | None) -> np.ndarray:
    """Shares of character classes and signs, repetition of words and lines, and lengths of a whole text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    n = max(1, len(data))
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    w = max(1, len(words))
    shares = np.array([counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum(), counts[128:].sum(), counts[10],
                       counts[:9].sum(), *counts[_SIGNS]]) / n
    repeats = [sum(map(eq, words, words[1:])) / w, sum(map(eq, words, words[2:])) / w, len(set(words)) / w,
               len(set(lines)) / len(lines)]
    return np.concatenate([np.sqrt(shares), repeats, [np.log1p(w), np.log1p(n / w), np.log1p(w / len(lines))]]).astype(np.float32)


class Model:
    """A network with one hidden layer over standardized features."""

    def __init__(self, rows: np.ndarray):
        rng = np.random.default_rng(0)
        self.mean, self.scale = rows.mean(0), rows.std(0) + 1e-3
        self.parts = [rng.normal(0, 0.3, (rows.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -6, 6)

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.parts[0] + self.parts[1])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Estimated probability that a text is good."""
        margin = self.hidden(self.inputs(rows)) @ self.parts[2] + self.parts[3]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def gradient(self, x: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        """Of the sum of slope times margin."""
        h = self.hidden(x)
        back = slope[:, None] * self.parts[2] * (1 - h * h)
        return [x.T @ back, back.sum(0), h.T @ slope, slope.sum(keepdims=True)]


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float) -> Model:
    """Minimise the non-negative unbiased risk with logistic loss."""
    model = Model(np.concatenate([trusted, unlabelled]))
    if not len(trusted) or not len(unlabelled):
        return model
    good, other = model.inputs(trusted), model.inputs(unlabelled)
    first, second = [[np.zeros_like(p) for p in model.parts] for _ in range(2)]
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(model.hidden(x) @ model.parts[2] + model.parts[3], -30, 30)))
    for step in range(1, STEPS + 1):
        p, u = sigmoid(good), sigmoid(other)
        as_bad = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
        slope_p, slope_u = -prior * p / len(p), u / len(u)  # of the risk of calling texts bad
        if as_bad >= 0:
            slope_p = slope_p + prior * (p - 1) / len(p)
        else:
            slope_p, slope_u = -slope_p, -slope_u
        grads = [a + b + 1e-4 * w for a, b, w in zip(model.gradient(good, slope_p), model.gradient(other, slope_u), model.parts, strict=True)]
        for part, g, m, v in zip(model.parts, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            part -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def is_held_out(doc_id: Column) -> Column:
    """Rows of fold 0, by the id's checksum; null ids are in no fold and held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on `docs` (doc_id, text) and `labels` (doc_id, quality 0 or 1), held-out rows excluded.

    A document with several labels counts as good only if all say so; null
    labels are ignored.  The prior is the share of good ones among the labelled.
    """
    known = labels.where("doc_id is not null and quality is not null").where(~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    counts = known.agg(F.count("*").alias("n"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good")).first()
    at_random = lambda share: F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))
    trusted = known.where("quality = 1").where(at_random(MAX_TRUSTED / max(1, counts.good))).select(
        "doc_id", F.lit(True).alias("trusted"))
    pool = docs.select("doc_id", "text").where(~is_held_out(F.col("doc_id")))
    share = MAX_UNLABELLED / max(1, docs.count())

    @F.pandas_udf("array<float>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    rows = pool.join(F.broadcast(trusted), "doc_id", "left").where(F.col("trusted") | at_random(share)).select(
        F.coalesce("trusted", F.lit(False)).alias("trusted"), at_random(share).alias("drawn"),
        described("text").alias("x")).toPandas()
    width = len(features(""))
    if not len(rows):
        return Model(np.zeros((1, width)))
    table, trusted, drawn = np.stack(rows["x"]).astype(np.float64), rows["trusted"].to_numpy(bool), rows["drawn"].to_numpy(bool)
    return fit(table[trusted], table[drawn], counts.good / max(1, counts.n))


def quality_score(text: Column, model: Model) -> Column:
    """Probability of good quality for each whole text; null counts as empty."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([features(t) for t in texts])) if len(texts) else [], dtype="float64")
    return scored(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it passes; `held_out` marks rows that no label was learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
