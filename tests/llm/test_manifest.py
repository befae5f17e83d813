"""Manifests against trees built level by level, and witnesses of changed documents."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfspark.llm.manifest import checked_manifest, manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def root_and_witnesses(leaves):
    witnesses, nodes = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        runs, nodes = [nodes[i : i + 16] for i in range(0, len(nodes), 16)], []
        for run in runs:
            digests = [d for d, _ in run]
            for k, (_, below) in enumerate(run):
                for i in below:
                    witnesses[i].append((digests[:k], digests[k + 1 :]))
            nodes.append((digest(*digests), [i for _, below in run for i in below]))
    return nodes[0][0], witnesses


def plain(rows, received):
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r.source == source), key=lambda r: r.doc_id)
        trees.append((own, *root_and_witnesses([leaf(r, r.text) for r in own])))
    root, tops = root_and_witnesses([subroot for _, subroot, _ in trees])
    out = []
    for (own, subroot, witnesses), top in zip(trees, tops, strict=True):
        for row, witness in zip(own, witnesses, strict=True):
            node = leaf(row, received(row))
            for before, after in witness + top:
                node = digest(*before, node, *after)
            siblings = [d for before, after in witness + top for d in before + after]
            out.append((row.doc_id, leaf(row, row.text), subroot, root, digest(*siblings), node, node == root))
    return sorted(out)


@pytest.mark.parametrize("sizes", [[1], [16], [17], [1, 257, 4096], [4097, 2, 1, 300], [1] * 20])
def test_manifest(spark, sizes):
    names = [None, "é", "", "b", "B", *(f"s{i}" for i in range(20))]
    rows = [(n * 7919 % 100_003, f"Text {n}" if n % 50 else None, names[k], "en" if n % 3 else None, n) for k, size in enumerate(sizes) for n in range(k * 5000, k * 5000 + size)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars bigint").repartition(4)
    found = checked_manifest(docs, F.when(F.col("doc_id") % 4 == 0, F.lower("text")).otherwise(F.col("text")))
    want = plain(docs.collect(), lambda r: r.text.lower() if r.doc_id % 4 == 0 and r.text else r.text)
    assert sorted(map(tuple, found.collect())) == want


def test_odd_rows(spark, odd_documents):
    found = manifest(odd_documents).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in odd_documents.collect())
    assert len({r.root for r in found}) == 1 and all(r.leaf == r.received for r in found)
    assert manifest(odd_documents.limit(0)).collect() == []
