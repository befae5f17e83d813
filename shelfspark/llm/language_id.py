"""Language of a text by hierarchical discrimination.

Linear support vector machines first decide between language families, then between each two
languages of the winning family; every machine votes and the class with most votes wins. Features are
shares of hashed runs of one to three characters, so a machine is one weight per bucket and a text's
margin is the mean weight of its runs, added up in chunks whatever the text's length.

Defined results: null texts and texts without a letter are ``und`` with score 0, as is everything
when no document has a language to learn from; languages of no listed family form one of their own;
repeated rows get the same answer.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.texts import documents, fit_in_task, fold, id_and_text, map_slices

FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
BITS = 13
ROWS_PER_LANGUAGE = 400  # about so many documents of each language are learnt from
CHUNK = 1 << 18  # characters
LETTER = re.compile(r"[^\W\d_]")
SPACES = re.compile(r"[\W\d_]+")


def has_letter(text: str) -> bool:
    """Fractions, superscripts and Roman numeral signs are word characters but no letters."""
    return any(m[0].isalpha() for m in LETTER.finditer(text))


def runs(text: str) -> np.ndarray:
    """Buckets of all runs of one to three characters; anything but letters counts as one space."""
    plain = f" {SPACES.sub(' ', text.lower())} "
    c = np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    two = c[:-1] * np.uint64(1_000_003) + c[1:]
    three = two[:-1] * np.uint64(1_000_003) + c[2:]
    found = np.concatenate([c, two + np.uint64(1 << 60), three + np.uint64(1 << 61)]) * np.uint64(0x9E3779B97F4A7C15)
    return (found >> np.uint64(64 - BITS)).astype(np.int64)


def machine(x: np.ndarray, sign: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine, by subgradient steps on the balanced squared hinge loss."""
    share = np.where(sign > 0, 0.5 / max((sign > 0).sum(), 1), 0.5 / max((sign < 0).sum(), 1))
    w, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    rate = 0.5 / max(float((x**2).sum(axis=1).max()), 1e-9)
    for _ in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ w))
        speed = 0.9 * speed - rate * (penalty * w - 2 * ((share * sign * slack).astype(np.float32) @ x))
        w += speed
    return w


def fit_machines(rows: pd.DataFrame) -> dict:
    """Classes compared by each machine and all weights; ``rows`` has doc_id, text and lang."""
    family_of = {lang: family for family, langs in FAMILIES.items() for lang in langs}
    rows = rows[np.array([has_letter(t or "") for t in rows["text"]], bool)].sort_values(["doc_id", "text"])
    langs = sorted(set(rows["lang"]))
    model = {"langs": langs, "family_of": {lang: family_of.get(lang, "other") for lang in langs}, "pairs": [], "weights": np.zeros((1 << BITS, 0), np.float32)}
    if not langs:
        return model
    texts, labels = list(rows["text"]), list(rows["lang"])
    for doc_id, text, lang in zip(rows["doc_id"], rows["text"], rows["lang"], strict=True):
        words = text.split()  # a few words from anywhere in the text, so that short texts are learnt too
        at = crc32(f"{doc_id} words".encode())
        if has_letter(short := " ".join(words[at % len(words) :][: 1 + at % 7])):
            texts.append(short)
            labels.append(lang)
    x = np.empty((len(texts), 1 << BITS), np.float32)
    for i, text in enumerate(texts):
        found = runs(text)
        x[i] = np.bincount(found, minlength=1 << BITS) / len(found)
    scale = (1 / np.sqrt(x.mean(axis=0) + 1e-5)).astype(np.float32)
    x *= scale
    own, families = np.array(labels), np.array([model["family_of"][lang] for lang in labels])
    weights = []
    for classes, names in [(families, sorted(set(families)))] + [(own, [x for x in langs if model["family_of"][x] == f]) for f in sorted(set(families))]:
        for a, b in combinations(names, 2):
            among = (classes == a) | (classes == b)
            weights.append(machine(x[among], np.where(classes[among] == a, 1.0, -1.0)) * scale)
            model["pairs"].append((a, b))
    if weights:
        model["weights"] = np.stack(weights, axis=1)
    return model


def predict(text: str | None, model: dict) -> tuple[str, float]:
    """Language and a score from 0 to 1: how sure the least certain machine that decided was."""
    if not model["langs"] or not text or not has_letter(text):
        return "und", 0.0
    total, n = np.zeros(len(model["pairs"])), 0
    for at in range(0, len(text), CHUNK):
        found = runs(text[at : at + CHUNK])
        total += np.array([np.take(w, found).sum(dtype=float) for w in model["weights"].T])
        n += len(found)
    margins = dict(zip(model["pairs"], total / n, strict=True))

    def vote(names: list[str]) -> tuple[str, float]:
        votes, sure = Counter(dict.fromkeys(names, 0.0)), {}
        for a, b in combinations(names, 2):
            winner, margin = (a, margins[a, b]) if margins[a, b] >= 0 else (b, -margins[a, b])
            votes[winner] += 1 + np.tanh(margin) / len(names) ** 2  # margins only settle ties
            sure[winner] = min(sure.get(winner, np.inf), margin)
        best = max(names, key=lambda name: votes[name])
        return best, sure.get(best, np.inf)

    family, first = vote(sorted(set(model["family_of"].values())))
    lang, second = vote([x for x in model["langs"] if model["family_of"][x] == family])
    return lang, float(1 / (1 + np.exp(-3 * min(first, second, 10.0))))


def train(docs: DataFrame, most: int = ROWS_PER_LANGUAGE) -> dict:
    """Fit on documents with a known language, about ``most`` of each, chosen by a hash of their id."""
    known = id_and_text(docs, "lang").where("lang is not null and text is not null")
    shares = known.groupBy("lang").agg(F.least(F.lit(1.0), most / F.count("*")).alias("share"))
    chosen = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    return fit_in_task(chosen.select("doc_id", "text", "lang"), fit_machines)


def languages(docs: DataFrame, model: dict) -> DataFrame:
    """(doc_id, lang_pred, score) for every document."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # one weight per bucket and pair of classes

    def make():
        model = sent.value | {"weights": np.asfortranarray(sent.value["weights"])}

        def each(rows):
            found = [predict(t, model) for t in rows["text"]]
            return {"doc_id": rows["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

        return each

    return map_slices(id_and_text(docs), make, "doc_id bigint, lang_pred string, score double")


def query_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents with machines that saw only those outside the held-out fold."""
    docs = documents(spark, root)
    found = languages(docs, train(docs.where(fold("doc_id", 4) != 2)))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
