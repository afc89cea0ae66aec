"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Most toxic documents are never labelled, so unlabelled text can't stand for clean text. Non-negative
positive-unlabelled learning (Kiryo et al., 2017) takes the share of toxic documents as given and corrects for those
hidden in the unlabelled sample: the clean part of the risk is the unlabelled risk less the share that toxic texts
explain, and never below zero. The classifier is logistic over words and word beginnings, so inflected forms count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import map_texts, small_batches, utf8_rows
from .words import FOLDED_VALUE, NOT_ALNUM, U, mix, word_hashes, word_spans

TOXIC_SAMPLE, UNLABELLED_SAMPLE = 2000, 6000  # texts that the model is fitted on, at most about
MOST_FEATURES = 2048
BEGINNING = 5  # bytes
STEPS, RATE, DECAY = 400, 0.05, 1e-5
LEAST_SHARE = 0.01


def text_features(data: np.ndarray) -> np.ndarray:
    """The distinct words and word beginnings of a text, as sorted hashes."""
    starts, ends = word_spans(data, NOT_ALNUM)
    whole = word_hashes(data, starts, ends, FOLDED_VALUE)
    long = ends - starts >= BEGINNING
    begun = word_hashes(data, starts[long], starts[long] + BEGINNING, FOLDED_VALUE)
    return np.unique(np.concatenate([whole, mix(begun + U(1))]))


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted
    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray) -> float:
        """The probability that a text with these features is toxic."""
        where = np.searchsorted(self.features, found)
        where[where == len(self.features)] = 0
        known = where[self.features[where] == found] if len(self.features) else where[:0]
        return float(1 / (1 + np.exp(-(self.bias + self.weights[known].sum()))))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], share: float) -> ToxicityModel:
    """Minimise the non-negative risk under the sigmoid loss, which no single text dominates; ``share`` is the part of all documents that is toxic."""
    prior = float(np.log(share / (1 - share)))
    if not toxic or not unlabelled:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), prior)
    names, in_toxic = np.unique(np.concatenate(toxic), return_counts=True)
    others, counts = np.unique(np.concatenate(unlabelled), return_counts=True)
    in_others = np.zeros(len(names))
    _, a, b = np.intersect1d(names, others, assume_unique=True, return_indices=True)
    in_others[a] = counts[b]
    p, q = in_toxic / len(toxic), in_others / len(unlabelled)
    both = (in_toxic + in_others + 1) / (len(toxic) + len(unlabelled) + 2)
    signal = (p - q) / np.sqrt(both * (1 - both) * (1 / len(toxic) + 1 / len(unlabelled)))
    best = np.argsort(-signal, kind="stable")[:MOST_FEATURES]
    features = np.sort(names[best[signal[best] > 4]])

    def matrix(texts: list[np.ndarray]) -> np.ndarray:
        return np.array([np.isin(features, t, assume_unique=True) for t in texts], dtype=np.float32)

    x, u = matrix(toxic), matrix(unlabelled)
    w = np.zeros(len(features) + 1, dtype=np.float32)  # the last is the bias
    w[-1] = -1
    moment, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        px, pu = _sigmoid(x @ w[:-1] + w[-1]), _sigmoid(u @ w[:-1] + w[-1])
        slope_x, slope_u = share * px * (1 - px) / len(x), pu * (1 - pu) / len(u)
        if pu.mean() >= share * px.mean():
            gx, gu = -2 * slope_x, slope_u
        else:  # the clean part of the risk fell below zero, so the sample is overfitted: step back
            gx, gu = slope_x, -slope_u
        gradient = np.append(x.T @ gx + u.T @ gu + DECAY * w[:-1], gx.sum() + gu.sum())
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        w -= RATE * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(features, w[:-1], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str, text_col: str, label_col: str) -> ToxicityModel:
    """Fit a model on bounded samples, chosen by a hash of the id, of the rows where ``learn_from`` holds."""
    rows = docs.where(learn_from).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label is not null")
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    counted = rows.select("id").join(known, "id", "left").agg(
        F.count("*"), F.count("label"), F.coalesce(F.sum((F.col("label") == 1).cast("int")), F.lit(0))
    )
    n, n_known, n_toxic = counted.first()
    share = min(max(n_toxic / max(n_known, 1), LEAST_SHARE), 0.5)
    draw = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(10**6)) / 1e6
    toxic = rows.join(known.where("label = 1").select("id"), "id").where(draw < TOXIC_SAMPLE / max(n_toxic, 1))
    some = rows.where(draw < UNLABELLED_SAMPLE / max(n, 1))
    sets = [
        [
            np.frombuffer(r.found, dtype=np.uint64)
            for r in map_texts(t, "text", "found binary", lambda d: (text_features(d).tobytes(),)).collect()
        ]
        for t in (toxic, some)
    ]
    return fit(*sets, share)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """``docs`` without its text, plus ``score``: the probability (0 to 1) that the text is toxic.

    ``labels`` has ``id_col`` and ``label_col`` (1: toxic); ``learn_from`` picks the documents to learn from. A score
    sees the text alone. Null and empty texts get the score of a text without any sign. Without a toxic example all
    scores are the smallest assumed share. Equal texts get equal scores. A column named ``score`` is replaced.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(train(docs, labels, learn_from, id_col, text_col, label_col))
    return map_texts(docs.drop("score"), text_col, "score double", lambda d: (model.value.score(text_features(d)),))
