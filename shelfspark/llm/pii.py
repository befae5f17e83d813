"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns with checks (address parts up to 255, Luhn sums, digit counts) give spans that are
always redacted. High-recall generators propose further, overlapping candidates: every run of whole
digit groups in any punctuation, and words around anything like an at sign. Boosted trees, one model
per kind, score each candidate on its format and context. They learn from made-up values in the
surroundings of a sample of the texts; thresholds are calibrated on others, in the surroundings of all
texts. What is selected never overlaps a strict span.

Defined results: null text counts as empty and gives no spans; repeated rows give the same spans;
without training documents only the strict spans are found.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfspark.llm.boosting import boost, probability
from shelfspark.llm.pii_examples import examples, luhn
from shelfspark.llm.texts import ROWS_AT_ONCE, documents, fit_in_task, id_and_text, map_slices, sampled

KINDS = ("email", "ip", "card", "phone")
# Documents in whose surroundings the trees learn, about this many at most.
TRAINING_ROWS = 4_000
PRECISION = 0.95  # of the candidates above a threshold
BINS = 200  # of the score histograms

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats and the look-behind keep very long digit runs linear; they match the same spans.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Wide nets: digit groups with up to three separators between them, and words around an at sign, spelt out or not.
NUMBERS = re.compile(r"[+(]{0,2}[0-9](?:[ ().\-/]{0,3}[0-9]){6,}+")
GROUP = re.compile(r"[+(]{0,2}([0-9]+)")
AT = re.compile(r"(?i)\s?(?:[(\[]at[)\]]|@)\s?")
LAST_WORD = re.compile(r"[^\s@]{1,64}\Z")
HOST = re.compile(r"(?i)[\w-]{1,63}(?:(?:\.|\s?[(\[]dot[)\]]\s?)[\w-]{1,63}){1,8}")
DIGITS = {1: (4, 12), 2: (16, 19), 3: (7, 15)}  # of an IP address, a card and a phone number
HINTS = re.compile(r"(?i)(mail)|(\bip\b|addr|host)|(card|visa|pay)|(tel|phone|call|fax|mobil)|(token|key|hash|id\b|isbn|order)")

Span = tuple[int, int]


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> dict[str, list[Span]]:
    """Spans of each kind that pass its check: leftmost, non-overlapping, in code points."""
    numbers = [m for m in CARD.finditer(text) if m.end() - m.start() > 15]
    return {
        "email": list(emails(text)),
        "ip": [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))],
        "card": [m.span() for m in numbers if 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d)],
        "phone": [m.span() for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15] if "+" in text else [],
    }


def candidates(text: str) -> list[tuple[int, Span]]:
    """(index of the kind, span) of everything the wide nets catch; spans may overlap.

    The digits a number can have bound how many runs begin at each group, so the work is linear.
    """
    found = []
    if "@" in text or "at" in text:
        for m in AT.finditer(text):
            word = LAST_WORD.search(text, max(0, m.start() - 64), m.start())
            if word and (host := HOST.match(text, m.end())):
                found.append((0, (word.start(), host.end())))
    for m in NUMBERS.finditer(text):
        groups = [(g.start(), g.end(), g.end() - g.start(1)) for g in GROUP.finditer(text, m.start(), m.end())]
        for first, (start, _, _) in enumerate(groups):
            total = 0
            for last in range(first, min(len(groups), first + 19)):
                total += groups[last][2]
                if total > 19:
                    break
                span = start, groups[last][1]
                found += [(kind, span) for kind, (least, most) in DIGITS.items() if least <= total <= most and (kind != 1 or last == first + 3)]
    return found


def describe(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    start, end = span
    s = text[start : min(end, start + 400)]
    numbers = re.findall("[0-9]+", s)
    groups = [len(g) for g in numbers] or [0]
    digits = digits_of(s)
    gaps = set(re.findall("[^0-9]+", s[1:]))
    before, after = text[max(0, start - 1) : start], text[end : end + 1]
    hint = {m.lastindex for m in HINTS.finditer(text[max(0, start - 24) : start])}
    return [
        end - start, len(digits), len(digits) / len(s), len(groups), max(groups), min(groups), s.count("."), s.count("-"), s.count(" "),
        s.count("(") + s.count(")"), s[0] == "+", "@" in s, "." in s.partition("@")[2], sum(c.isalpha() for c in s) / len(s),
        16 <= len(digits) <= 19 and luhn(digits), max(groups) < 4 and all(int(g) < 256 for g in numbers), s[0] == "0", s[0] == "(", s.count("/"),
        groups[0], groups[-1], len(gaps), text[max(0, start - 2) : start].strip(" ")[-1:].isdigit(), text[end : end + 2].strip(" ")[:1].isdigit(),
        before.isalnum(), after.isalnum(), before.isspace() or not before, after.isspace() or not after, *(k in hint for k in range(1, 6)),
    ]


def labelled(seed: str, text: str, one: bool) -> Iterator[tuple[int, bool, list[float]]]:
    """(index of the kind, whether it is one, features) of candidates at made-up values in a text's surroundings."""
    for kind, around, (start, end) in examples(seed, text, one):
        for k, span in candidates(around):
            if span[0] < end and start < span[1]:
                yield k, kind == KINDS[k] and span == (start, end), describe(around, span)


def fit_models(rows: pd.DataFrame) -> list[dict]:
    """Boosted trees for each kind."""
    seen: list[list] = [[] for _ in KINDS]
    for doc_id, text in sorted(zip(rows["doc_id"].astype(str), rows["text"].fillna(""), strict=True)):
        for kind, own, features in labelled(f"fit {doc_id}", text, False):
            seen[kind].append((own, features))
    # Without documents there is nothing to learn, and every score stays near 0.
    return [boost(np.array([f for _, f in found] or np.zeros((0, 1)), float), np.array([own for own, _ in found], float)) for found in seen]


def thresholds(docs: DataFrame, models: list[dict]) -> list[float]:
    """The lowest score of each kind, 0.5 at least, from which PRECISION holds, by histograms over all documents.

    Every document is the surroundings of one made-up value. A kind that a small table has none of keeps 0.5.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def make():
        def each(rows):
            found: list[list] = [[] for _ in KINDS]
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                for kind, own, features in labelled(f"calibrate {doc_id}", text or "", True):
                    found[kind].append((own, features))
            counts = np.zeros((len(KINDS), BINS, 2), int)
            for kind, pairs in enumerate(found):
                if pairs:
                    score = probability(sent.value[kind], np.array([f for _, f in pairs], float))
                    np.add.at(counts[kind], (np.minimum((score * BINS).astype(int), BINS - 1), [int(own) for own, _ in pairs]), 1)
            kind, level, own = np.nonzero(counts)
            return {"kind": kind, "level": level, "own": own, "n": counts[kind, level, own]}

        return each

    histogram = np.zeros((len(KINDS), BINS, 2))
    summed = map_slices(id_and_text(docs), make, "kind int, level int, own int, n bigint").groupBy("kind", "level", "own").agg({"n": "sum"})
    for kind, level, own, n in summed.collect():  # at most a few rows for each bin
        histogram[kind, level, own] = n
    found = []
    for counts in histogram:
        above = np.cumsum(counts[::-1], axis=0)[::-1]
        good = np.flatnonzero((above[:, 1] > 0) & (above[:, 1] >= PRECISION * above.sum(axis=1)))
        found.append(max(0.5, float(good[0]) / BINS) if len(good) else np.inf if counts[:, 1].any() else 0.5)
    return found


def all_spans(text: str, models: list[tuple[dict, float]]) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Strict spans, and strict plus selected ones, of each kind in order of start."""
    strict = strict_spans(text)
    spans = {k: list(v) for k, v in strict.items()}
    if proposed := candidates(text):
        # Strict spans of different kinds may overlap, so what they cover is kept as separate stretches, in order.
        taken: list[Span] = []
        for start, end in sorted(s for v in strict.values() for s in v):
            if taken and start < taken[-1][1]:
                taken[-1] = taken[-1][0], max(end, taken[-1][1])
            else:
                taken.append((start, end))
        x = np.array([describe(text, span) for _, span in proposed], float)
        kinds = np.array([k for k, _ in proposed])
        p = np.zeros(len(proposed))
        for k, (model, threshold) in enumerate(models):
            if (rows := np.flatnonzero(kinds == k)).size:
                scored = probability(model, x[rows])
                p[rows] = np.where(scored >= threshold, scored, 0)
        for i in np.argsort(-p, kind="stable")[: np.count_nonzero(p)]:
            start, end = proposed[i][1]
            place = bisect_left(taken, (start, end))
            if (not place or taken[place - 1][1] <= start) and (place == len(taken) or end <= taken[place][0]):
                taken.insert(place, (start, end))
                spans[KINDS[kinds[i]]].append((start, end))
    return strict, {k: sorted(v) for k, v in spans.items()}


def listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in spans[kind])


def train(docs: DataFrame, most: int = TRAINING_ROWS) -> list[tuple[dict, float]]:
    """A model and a threshold for each kind."""
    models = fit_in_task(sampled(id_and_text(docs), "doc_id", most, docs.count()), fit_models)
    return list(zip(models, thresholds(docs, models), strict=True))


def personal_data(docs: DataFrame, models: list[tuple[dict, float]]) -> DataFrame:
    """Per document: counts and digest of the strict spans, and the list of all spans."""
    sent = docs.sparkSession.sparkContext.broadcast(models)  # a few dozen small trees

    def make():
        def each(rows):
            found = [all_spans(t or "", sent.value) for t in rows["text"]]
            return {
                "doc_id": rows["doc_id"],
                **{f"n_{kind}": [len(strict[kind]) for strict, _ in found] for kind in KINDS},
                "base_sha256": [sha256(listed(strict).encode()).hexdigest() for strict, _ in found],
                "spans": [listed(spans) for _, spans in found],
            }

        return each

    return map_slices(id_and_text(docs), make, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")


def redact(text: str, spans: dict[str, list[Span]]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, end = [], 0
    for start, stop, kind in sorted((s, e, kind) for kind, found in spans.items() for s, e in found):
        if start >= end:
            parts += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def redacted(docs: DataFrame, models: list[tuple[dict, float]]) -> DataFrame:
    """The documents with personal data replaced in ``text``, and ``n_chars``, where present, set anew."""
    sent = docs.sparkSession.sparkContext.broadcast(models)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                texts = [t if t is None else redact(t, all_spans(t, sent.value)[1]) for t in rows.column(names.index("text")).to_pylist()]
                columns = list(rows.columns)
                columns[names.index("text")] = pa.array(texts, rows.schema.field(names.index("text")).type)
                if "n_chars" in names:
                    at = names.index("n_chars")
                    columns[at] = pa.array([t if t is None else len(t) for t in texts], rows.schema.field(at).type)
                yield pa.RecordBatch.from_arrays(columns, schema=rows.schema)

    return docs.mapInArrow(run, docs.schema)


def query_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data in all documents."""
    docs = documents(spark, root)
    return personal_data(docs, train(docs))
