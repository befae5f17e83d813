"""A Merkle manifest of a corpus: one root digest, and for every document a witness that it belongs to it.

Each document is a leaf. The leaves of a source, by ascending identifier, form a tree in which up to 16
neighbours make a parent; the sources' roots form one more tree above. Digests are written as text.

Trees grow by appends. A new leaf starts a partial witness, and every time its open subtree's siblings
are complete the witness is extended by them. A task appends one aligned block of leaves at a time, so no
tree passes through a single task; the block's root is then appended, as a leaf is, to a tree of blocks.
When that tree is finished, the witnesses of its nodes complete those of the leaves below.

A witness has one text per level, from the leaf upwards: the digests of all nodes with the same parent,
with ``*`` in place of the node itself. Putting a digest there and hashing the text gives the next level,
so a document can be checked with a SQL expression and without the rest of the corpus.

Defined results: rows that share source and identifier are ordered by their digests, rows without an
identifier come first, and null is a source of its own. Other columns than those of ``FIELDS`` are ignored.
An empty table has no leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.texts import saved

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS
OWN = "*"
ROWS_OUT = 1024

NODE = "tree string, place bigint, size bigint, digest string"
WITNESSED = "tree string, place bigint, digest string, witness array<string>, top string, doc_id bigint, received string"


def digest_of(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each preceded by its length in bytes, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class OpenTree:
    """A tree that leaves are appended to, with the witness of each leaf as far as it is known."""

    def __init__(self, keep_witnesses: bool):
        self.levels: list[list[tuple[str, int]]] = [[]]  # open nodes: digest and first leaf below
        self.witnesses: list[list[str]] = []
        self.leaves, self.keep_witnesses = 0, keep_witnesses

    def append(self, digest: str) -> None:
        if self.keep_witnesses:
            self.witnesses.append([])
        self.leaves += 1
        self._add(0, digest, self.leaves - 1)

    def _add(self, level: int, digest: str, first: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append((digest, first))
        if len(self.levels[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Turn a level's open nodes into one node above and extend the witnesses below by their siblings."""
        nodes, self.levels[level] = self.levels[level], []
        digests = [digest for digest, _ in nodes]
        if self.keep_witnesses:
            ends = [first for _, first in nodes[1:]] + [self.leaves]
            for k, ((_, first), end) in enumerate(zip(nodes, ends, strict=True)):
                siblings = "".join([*digests[:k], OWN, *digests[k + 1 :]])
                for witness in self.witnesses[first:end]:
                    witness.append(siblings)
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), nodes[0][1])

    def close(self, levels: int | None) -> str:
        """Complete what is open, through so many levels or until one node remains, and return that node."""
        level = 0
        while level < levels if levels is not None else len(self.levels[level]) != 1 or any(self.levels[level + 1 :]):
            if self.levels[level]:
                self._complete(level)
            level += 1
        return self.levels[level][0][0]


def levels_in_block(size: int) -> int | None:
    return BLOCK_LEVELS if size > BLOCK else None


def placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's ``place`` in its ``tree`` (from 0) and the tree's ``size``.

    Nodes are sorted in ranges; only the number of nodes per range and tree is added up across ranges.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    ranged = saved(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id()))
    # The upper bits of a row's number name its range.
    counts = ranged.groupBy(F.col("tree").alias("of_tree"), F.shiftright("row", 33).alias("range")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("of_tree")
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n")
    offsets = counts.select("of_tree", "range", (before - F.col("first")).alias("offset"), F.sum("n").over(tree).alias("size"))
    same = F.col("tree").eqNullSafe(F.col("of_tree")) & (F.shiftright("row", 33) == F.col("range"))
    return ranged.join(offsets, same).withColumn("place", F.col("row") + F.col("offset")).drop("of_tree", "range", "offset", "row")


def by_block(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def block_roots(nodes: DataFrame) -> DataFrame:
    """The root of every aligned block of nodes, as nodes of the next level."""
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, size, grown = None, 0, OpenTree(False)

        def root() -> pa.RecordBatch:
            row = {"tree": [at[0]], "place": [at[1]], "size": [-(-size // BLOCK)], "digest": [grown.close(levels_in_block(size))]}
            return pa.RecordBatch.from_pydict(row, schema=schema)

        for batch in batches:
            for tree, block, of, digest in zip(*(batch.column(c).to_pylist() for c in ("tree", "block", "size", "digest")), strict=True):
                if at != (tree, block):
                    if at:
                        yield root()
                    at, size, grown = (tree, block), of, OpenTree(False)
                grown.append(digest)
        if at:
            yield root()

    blocks = nodes.select("tree", F.floor(F.col("place") / BLOCK).alias("block"), "place", "size", "digest")
    return by_block(blocks).mapInArrow(run, NODE)


def grown_trees(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of these blocks, and so on up to one root per tree."""
    levels = [nodes, saved(block_roots(nodes))]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        levels.append(saved(block_roots(levels[-1])))
    return levels


def witnessed(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Every node with its witness: that within its block, then the block's own, which ``above`` holds.

    A block's witness travels as one row ahead of the block's nodes.
    """
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("digest", pa.string()), ("witness", pa.list_(pa.string())), ("top", pa.string()), ("doc_id", pa.int64()), ("received", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grown, head, held = OpenTree(True), None, []

        def finished() -> Iterator[pa.RecordBatch]:
            grown.close(levels_in_block(held[0]["size"]))
            for start in range(0, len(held), ROWS_OUT):
                rows = held[start : start + ROWS_OUT]
                columns = {c: [r.get(c) for r in rows] for c in ("tree", "place", "digest", "doc_id", "received")}
                columns["witness"] = [w + head["witness"] for w in grown.witnesses[start : start + ROWS_OUT]]
                yield pa.RecordBatch.from_pydict(columns | {"top": [head["top"]] * len(rows)}, schema=schema)

        for batch in batches:
            for row in batch.to_pylist():
                if row["place"] < 0:
                    if held:
                        yield from finished()
                    grown, head, held = OpenTree(True), row, []
                else:
                    grown.append(row["digest"])
                    held.append(row)
        if held:
            yield from finished()

    heads = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("bigint").alias("place"), "witness", "top")
    rows = nodes.withColumn("block", F.floor(F.col("place") / BLOCK))
    return by_block(rows.unionByName(heads, allowMissingColumns=True)).mapInArrow(run, WITNESSED)


def witnesses_down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest nodes with their witnesses, given those of the trees' roots; only leaves have a doc_id."""
    for nodes in reversed(levels[:-1]):
        above = witnessed(nodes, above)
    return above


def manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, witness, received) per document.

    ``subroot`` is the root of the document's source. ``received`` is the leaf that a document has with the
    text in the column of that name, such as a copy to be checked; without one it equals ``leaf``.
    """
    leaf = digest_of([F.col(c) for c in FIELDS])
    other = leaf if received is None else F.when(received.eqNullSafe(F.col("text")), leaf).otherwise(digest_of([*[F.col(c) for c in FIELDS[:-1]], received]))
    digests = docs.select(F.col("source").cast("string").alias("tree"), F.col("doc_id").cast("bigint").alias("doc_id"), leaf.alias("digest"), other.alias("received"))
    sources = grown_trees(placed(digests, "doc_id", "digest", "received"))
    roots = sources[-1]
    tops = placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "source").select("tree", "place", "size", "digest", "source")
    corpus = grown_trees(tops)
    root = corpus[-1].select("digest").first()
    if root is None:
        return docs.sparkSession.createDataFrame([], "doc_id bigint, leaf string, subroot string, root string, witness array<string>, received string")
    start = corpus[-1].select("tree", "place", F.array().cast("array<string>").alias("witness"), F.lit(None).cast("string").alias("top"))
    of_sources = witnesses_down(corpus, start)
    above = tops.join(of_sources.select(F.col("place").alias("at"), "witness"), F.col("place") == F.col("at")).select(F.col("source").alias("tree"), F.lit(0).cast("bigint").alias("place"), "witness", F.col("digest").alias("top"))
    return witnesses_down(sources, above).select("doc_id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), F.lit(root[0]).alias("root"), "witness", "received")


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf gives with a witness."""
    return F.aggregate(witness, leaf, lambda node, siblings: F.sha2(F.replace(siblings, F.lit(OWN), node), 256))


def proof(witness: Column) -> Column:
    """A short name of a witness: the SHA-256 of all its siblings."""
    return F.sha2(F.replace(F.array_join(witness, ""), F.lit(OWN), F.lit("")), 256)


def checked_manifest(docs: DataFrame, received: Column) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified): whether the received texts belong to the corpus."""
    root = folded(F.col("received"), F.col("witness"))
    return manifest(docs, received).select(
        "doc_id", "leaf", "subroot", "root", proof(F.col("witness")).alias("proof_sha256"), root.alias("folded_root"), (root == F.col("root")).alias("verified")
    )
