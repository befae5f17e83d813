"""Filter counts against applying the filters in every order, one document at a time."""

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from shelfspark.llm.filter_audit import audit_documents


def failures(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": copy,
    }


def plain(rows, labels):
    """``rows`` are (doc_id, text, lang); ``labels`` maps identifiers to (quality, toxic)."""
    first, parts, out = {}, {}, []
    for doc_id, text, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, lang in rows:
        found = failures(text or "", first[text or ""] < doc_id)
        parts.setdefault(lang or "", []).append((found, *labels.get(doc_id, (0, 0))))
    for part, docs in parts.items():
        steps, removals = [], Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[0][name]]
                left = [d for d in left if not d[0][name]]
                failing = [d for d in docs if d[0][name]]
                removals[name] += len(gone)
                only = sum(sum(d[0].values()) == 1 for d in failing)
                good, toxic = sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)
                steps.append((name, part, "".join(order), step, len(left), len(gone), len(failing) - len(gone), only, good, toxic))
        out += [(*row, removals[name]) for name, *row in steps]
    return sorted(out)


def test_audit(spark, prose):
    long = [prose(230) for _ in range(12)]
    texts = long + long[:4] + [long[5] + " #", prose(20), "HELLO " + prose(10), "X Y Z " * 90, "one two " * 150, "a | b", None, "", " \t"]
    rows = [(i, text, ["en", "de", None, ""][i % 4]) for i, text in enumerate(texts + texts[3:9])]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(rows), 2)] + [(3, None, 1), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("good", F.lit("x"))
    found = audit_documents(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"), F.col("lang"))
    assert sorted(map(tuple, found.collect())) == plain(rows, {i: (q, t) for i, q, t in labels})


def test_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(5, 1, 0), (5, 0, 1)], "doc_id bigint, quality int, toxic int")
    steps = audit_documents(odd_documents, labels, F.col("lang")).where("filter_order in ('EDCBA', 'ABCDE') and step = 1").orderBy("filter_order").collect()
    # All texts but one are short. Repeated rows are no copies of each other; only the empty text is one, of the null text.
    assert [(r.part, r.kept, r.removed, r.good_lost, r.toxic_lost) for r in steps] == [("en", 1, 8, 2, 2), ("en", 8, 1, 0, 0)]
    assert audit_documents(odd_documents.limit(0), labels, F.col("lang")).collect() == []
