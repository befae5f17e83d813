"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal: every coordinate has its own learning rate, and L1
regularisation leaves most weights at exactly zero, so what scoring tasks receive is a short list of
(bucket, weight) pairs. Words are maximal runs of letters, digits and underscores, in lower case;
a document's features are its distinct words, pairs of neighbours and pairs one word apart.

Defined results: null or empty text scores the model's base rate; repeated rows score alike; without
any labelled document every score is 0; extra columns are ignored.
"""

from __future__ import annotations

import re
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.texts import documents, fit_in_task, fold, id_and_text, map_slices, sampled, without_ids
from shelfspark.tables import read_table

BUCKETS = 1 << 20
WORD = re.compile(r"\w+")
# Weights are fitted on about this many labelled documents at most, which bounds the fitting task.
TRAINING_ROWS = 12_000
THRESHOLD = 0.5


class WordHashes(dict):
    """Word to 32-bit hash, remembered by the worker process and emptied when it grows large."""

    def __missing__(self, word: str) -> int:
        if len(self) > 400_000:
            self.clear()
        self[word] = h = crc32(word.encode("utf-8", "surrogatepass"))
        return h


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    return WordHashes()


def features(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Buckets of a text's words, neighbouring pairs and skip-one pairs, repeats included."""
    words = WORD.findall((text or "").lower())
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    grams = np.concatenate([h, h[:-1] * np.uint64(0x9E3779B1) + h[1:] + np.uint64(1), h[:-2] * np.uint64(0x85EBCA77) + h[2:] + np.uint64(2)])
    grams *= np.uint64(0x9E3779B97F4A7C15)
    return (grams >> np.uint64(44)).astype(np.int64)


def fit_ftrl(rows: pd.DataFrame, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0, epochs: int = 6) -> dict:
    """Non-zero weights and bias of the regression; ``rows`` has doc_id, text and toxic (0 or 1)."""
    if not len(rows):
        return {"buckets": np.zeros(0, np.int64), "weights": np.zeros(0, np.float32), "bias": -np.inf}
    hashes = WordHashes()
    order = np.argsort([crc32(f"{i} order".encode()) for i in rows["doc_id"]], kind="stable")
    found = [np.append(np.unique(features(rows["text"].iat[i], hashes)), BUCKETS) for i in order]  # the last is the bias
    labels = rows["toxic"].to_numpy(float)[order]
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    lasso = np.full(BUCKETS + 1, l1)
    lasso[BUCKETS] = 0

    def weights(at) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - lasso[at], 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for at, label in zip(found, labels, strict=True):
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(slice(None))
    kept = np.flatnonzero(w[:BUCKETS])
    return {"buckets": kept, "weights": w[kept].astype(np.float32), "bias": float(w[BUCKETS])}


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> dict:
    """Fit on labelled documents, about ``most`` of them chosen by a hash of their id.

    Documents with conflicting labels count as toxic; null labels are left out.
    """
    known = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
    )
    chosen = sampled(known, "doc_id", most, known.count())
    return fit_in_task(id_and_text(docs).join(chosen, "doc_id"), fit_ftrl)


def toxicity_scores(docs: DataFrame, model: dict) -> DataFrame:
    """(doc_id, score, predicted) for every document, scored over its whole text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # at most one weight per bucket, mostly zeros left out

    def make():
        weights, hashes = np.zeros(BUCKETS, np.float32), word_hashes()
        weights[sent.value["buckets"]] = sent.value["weights"]

        def score(text: str | None) -> float:
            at = features(text, hashes)
            at = np.unique(at[weights[at] != 0])
            return float(1 / (1 + np.exp(-np.clip(weights[at].sum(dtype=float) + sent.value["bias"], -700, 700))))

        def each(rows):
            scores = [score(t) for t in rows["text"]]
            return {"doc_id": rows["doc_id"], "score": scores, "predicted": [int(s >= THRESHOLD) for s in scores]}

        return each

    return map_slices(id_and_text(docs), make, "doc_id bigint, score double, predicted int")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents the model doesn't reject, with their columns unchanged.

    Rows with a null doc_id are kept: nothing can be decided about them by id.
    """
    return without_ids(docs, toxicity_scores(docs, train(docs, labels)).where("predicted = 1"))


def query_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model that saw only the labels outside the held-out fold."""
    docs = documents(spark, root)
    labels = read_table(spark, root, "labels").where(fold("doc_id", 5) != 0)
    scores = toxicity_scores(docs, train(docs, labels))
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
