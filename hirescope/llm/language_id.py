"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Grams of one to three characters are hashed to `FEATURES` columns. Their document frequencies come from all
labelled texts, the weights from a bounded sample of them, by follow-the-regularised-leader with an elastic
net. A temperature fitted on a part of the sample that the weights have not seen calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.tables import in_python
from hirescope.llm.words import mix
from hirescope.session import share_package

FEATURES = 2**14
# The answer for texts without a letter.
UNDETERMINED = "und"
# Texts are turned into dense feature rows this many at a time.
ROWS = 64


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(texts: list[str]) -> np.ndarray:
    """Counts of the hashed grams of each text, lower-cased; everything but letters counts as a space."""
    padded = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(_letters()[codes], codes, 32).astype(np.uint64)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in padded])
    counts = np.zeros(len(texts) * FEATURES)
    gap = np.zeros(len(codes), bool)  # a space after a space
    gap[1:] = (codes[1:] == 32) & (codes[:-1] == 32)
    hashes, valid = codes, codes != 32
    for n in (1, 2, 3):
        if n > 1:
            hashes = hashes[:-1] * np.uint64(0x10FFFF + n) + codes[n - 1 :]
            valid = (codes != 32 if n == 2 else valid)[: len(hashes)] | (codes[n - 1 :] != 32)
            valid = valid & (row[: len(hashes)] == row[n - 1 :]) & ~gap[n - 1 :] & ~gap[1 : len(hashes) + 1]
        columns = (mix(hashes[valid] + np.uint64(n)) >> np.uint64(50)).astype(np.int64)
        counts += np.bincount(row[: len(hashes)][valid] * FEATURES + columns, minlength=len(counts))
    return counts.reshape(len(texts), FEATURES)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = np.log1p(counts) * idf
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-12)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


@dataclass
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # (features, languages)
    temperature: float = 1.0

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; `UNDETERMINED` with score 0 where there is no letter."""
        languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if self.languages:
            for at in range(0, len(texts), ROWS):
                counts = gram_counts([t or "" for t in texts[at : at + ROWS]])
                chances = _softmax(_weighted(counts, self.idf) @ self.weights / self.temperature)
                for i in np.flatnonzero(counts.any(1)):
                    languages[at + i], scores[at + i] = self.languages[chances[i].argmax()], chances[i].max()
        return languages, scores


def follow_the_leader(rows: np.ndarray, labels: np.ndarray, classes: int, alpha=2.0, beta=1.0, l1=0.02, l2=0.02, epochs=4) -> np.ndarray:
    """Weights by follow-the-regularised-leader with per-coordinate rates and an elastic net."""
    z, n, order = np.zeros((rows.shape[1], classes)), np.zeros((rows.shape[1], classes)), np.random.default_rng(0)

    def solved(z, n):
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0)

    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = np.flatnonzero(rows[i])
            w, x = solved(z[at], n[at]), rows[i, at]
            error = _softmax(x @ w)
            error[labels[i]] -= 1
            gradient = np.outer(x, error)
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    return solved(z, n)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, texts = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        column = batch["text"]
        for at in range(0, len(column), ROWS):
            total += (gram_counts(column.slice(at, ROWS).to_pylist()) > 0).sum(0)
        texts += len(column)
    # The last row counts the texts themselves.
    yield pa.RecordBatch.from_pydict({"feature": np.arange(FEATURES + 1), "texts": np.append(total, texts)})


def fit(labelled: DataFrame, per_language: int = 300) -> Model:
    """Learns from `text` and `lang`. Rows where either is null are skipped.

    Document frequencies cover every row. The weights use at most `per_language` different texts of each language,
    chosen by a hash of the text, which bounds what the session's process holds. Without rows the model
    knows no language.
    """
    rows = labelled.select("text", "lang").dropna()
    frequencies = in_python(rows.select("text"), _document_frequencies, "feature long, texts long")
    known = {r.feature: r.texts for r in frequencies.groupBy("feature").agg(F.sum("texts").alias("texts")).collect()}
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    # The hashes alone find each language's limit, so texts that are not chosen stay where they are.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    # Dealt by hash too, so that each task passes on only the first few of a language.
    limits = (hashed.select("lang", "hash").repartition("lang", "hash").distinct().withColumn("place", place).filter(F.col("place") <= per_language)
              .groupBy(F.col("lang").alias("of")).agg(F.max("hash").alias("limit")))  # one row per language
    chosen = (hashed.join(F.broadcast(limits), (F.col("lang") == F.col("of")) & (F.col("hash") <= F.col("limit")))
              .groupBy("hash", "lang").agg(F.min("text").alias("text")).orderBy("hash", "lang").select("text", "lang").collect())
    df = np.array([known.get(i, 0) for i in range(FEATURES + 1)], float)
    idf = np.log((1 + df[-1]) / (1 + df[:-1])) + 1
    languages = sorted({r.lang for r in chosen})
    if not languages:
        return Model([], idf, np.zeros((FEATURES, 0)))
    counts = [gram_counts([r.text for r in chosen[at : at + ROWS]]).astype(np.float32) for at in range(0, len(chosen), ROWS)]
    features = np.concatenate([_weighted(c, idf).astype(np.float32) for c in counts])
    labels = np.array([languages.index(r.lang) for r in chosen])
    unseen = np.arange(len(chosen)) % 5 == 4
    model = Model(languages, idf, follow_the_leader(features[~unseen], labels[~unseen], len(languages)))
    if unseen.any():
        logits, grid = features[unseen] @ model.weights, np.geomspace(0.05, 10, 60)
        loss = [-np.log(_softmax(logits / t)[np.arange(len(logits)), labels[unseen]] + 1e-12).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
    return model


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Adds the struct column `language` (`lang`, `score`) to `docs`, computed from `text` alone."""
    share_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        languages, scores = shared.value.predict([t if isinstance(t, str) else None for t in texts])
        return pd.DataFrame({"lang": languages, "score": scores})

    return docs.withColumn("language", predict("text"))
