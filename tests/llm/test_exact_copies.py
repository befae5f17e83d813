"""Groups of equal texts against a dictionary of all texts."""

import re
from hashlib import sha256

from shelfspark.llm.exact_copies import exact_copies, without_copies


def plain(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return sorted((i, min(ids), len(ids), i == min(ids), sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)


def test_every_copy_is_found(spark, prose):
    texts = [prose(40) for _ in range(60)]
    hot, shared = prose(30), prose(200)
    rows = texts + texts[:20] + [t.replace(" ", "\t \n", 3) for t in texts[:10]] + [hot] * 150
    rows += [f"{shared} {i % 7}" for i in range(40)] + [None, "", " ", "\t", "a\x1cb", "a b", "é", "é", "A", "a"]
    rows = [(1000 - i, text) for i, text in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    assert sorted(map(tuple, exact_copies(docs).collect())) == plain(rows)


def test_odd_rows(spark, odd_documents):
    found = {(r.doc_id, r.text_sha256[:6]): (r.keep_id, r.group_size) for r in exact_copies(odd_documents).collect()}
    assert len(found) == odd_documents.distinct().count()
    assert found[2, sha256(b"").hexdigest()[:6]] == (1, 2)
    repeated = exact_copies(odd_documents).where("doc_id = 5").orderBy("kept").collect()
    assert [(r.keep_id, r.group_size, r.kept) for r in repeated] == [(5, 2, False), (5, 2, True)]
    assert exact_copies(odd_documents).where("doc_id is null").first().kept
    assert exact_copies(odd_documents.limit(0)).collect() == []


def test_documents_keep_their_columns(spark, odd_documents):
    renamed = odd_documents.withColumnRenamed("fp", "found_id").withColumnRenamed("spans", "keep_id")
    left = without_copies(renamed)
    assert left.columns == renamed.columns
    assert left.count() == odd_documents.count() - 1  # the empty text, which equals the null one
