"""Language identification with a string kernel.

Two texts are alike as far as they contain the same character n-grams (of one to three characters, each counted once).
A bounded sample of labelled texts gives the landmarks; every text is described by its kernel with them (the Nyström
approximation), and one ridge regression for each language, against the rest, scores it. Scoring a batch is two
matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import small_batches, utf8_rows

BITS = 14  # n-grams are hashed to 2**BITS columns
LANDMARKS_PER_LANGUAGE = 16
SAMPLE_PER_LANGUAGE = 400  # labelled texts that the model is fitted on
RIDGE = 1e-3
LETTER = regex.compile(r"\p{L}")


def ngram_presence(text: str) -> np.ndarray:
    """Which hashed n-grams of one to three characters a text contains."""
    found = np.zeros(1 << BITS, dtype=bool)
    codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)
    grams = codes
    for n in range(3):
        if n:
            grams = grams[:-1] * np.uint32(0x01000193) + codes[n:]
        found[(grams * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(32 - BITS)] = True
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # columns: unit vectors of presence
    weights: np.ndarray

    def scores(self, presence: np.ndarray) -> np.ndarray:
        """Regression values of texts (rows of presence) for each language: about 1 for its own, -1 for others."""
        length = np.sqrt(np.maximum(presence.sum(axis=1, keepdims=True), 1))
        return (presence.astype(np.float32) @ self.landmarks / length) @ self.weights


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Kernel ridge regression of each language against the rest."""
    names = sorted(set(languages))
    x = np.array([ngram_presence(t) for t in texts], dtype=np.float32)
    x /= np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
    label = np.array([names.index(v) for v in languages])
    marks = np.concatenate([np.flatnonzero(label == k)[:LANDMARKS_PER_LANGUAGE] for k in range(len(names))])
    landmarks = x[marks]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    phi = (x @ landmarks.T) @ root
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    size = np.bincount(label, minlength=len(names))[label][:, None]  # every language weighs the same
    solved = np.linalg.solve(phi.T @ (phi / size) + RIDGE * np.eye(len(marks)), phi.T @ (target / size))
    return LanguageModel(names, np.ascontiguousarray(landmarks.T), (root @ solved).astype(np.float32))


def train(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> LanguageModel:
    """Fit a model on at most about ``SAMPLE_PER_LANGUAGE`` texts of each language, chosen by a hash of their id."""
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rates = rows.groupBy(lang_col).agg((SAMPLE_PER_LANGUAGE * 1e6 / F.count("*")).alias("rate"))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(10**6)) < F.col("rate")
    chosen = rows.select(id_col, lang_col).join(rates, lang_col).where(drawn).select(id_col)
    sample = rows.join(chosen, id_col, "left_semi").select(text_col, lang_col, id_col).toPandas().sort_values(id_col)
    if sample.empty:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros((0, 0), np.float32))
    return fit(sample[text_col].tolist(), sample[lang_col].tolist())


def identify_language(
    docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """id, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    The model learns from the rows where ``learn_from`` holds and the language is known. A prediction sees the text
    alone. Null texts and texts without a letter are ``und`` with score 0, and so is everything if nothing could be
    learned. Equal rows get equal answers; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    small_batches(spark)
    model = spark.sparkContext.broadcast(train(docs.where(learn_from), id_col, text_col, lang_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in batches:
            texts = [d.tobytes().decode("utf-8", errors="replace") for d in utf8_rows(batch.column("text"))]
            named = np.array([bool(m.languages) and LETTER.search(t) is not None for t in texts], dtype=bool)
            pred, score = np.full(len(texts), "und", dtype=object), np.zeros(len(texts))
            if named.any():
                found = m.scores(np.array([ngram_presence(t) for t, ok in zip(texts, named, strict=True) if ok]))
                pred[named] = np.array(m.languages, dtype=object)[found.argmax(axis=1)]
                score[named] = np.clip((found.max(axis=1) + 1) / 2, 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(pred, pa.string()), pa.array(score)], names=["id", "lang_pred", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
