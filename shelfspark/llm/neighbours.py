"""Approximate nearest neighbours through a graph that links every vector to near ones.

The graph is built by NN-descent: a neighbour's neighbours are likely neighbours, so each round joins
every vector's links with the linked vectors, compares those that meet, and keeps each one's nearest.
Random hyperplanes deal the vectors into small blocks that give the first links. A query starts at its
own place in the graph and searches greedily: the neighbours of its nearest vectors so far are
compared until no new one enters the list.

Equal vectors are one node of the graph, whatever their number, and are told apart again in the
result. Blocks, link lists and batches have fixed sizes, so no task's memory grows with the table.

Defined results: vectors that are null, zero, or hold null or non-finite components take no part, nor
do rows without vec_id; repeated rows count once; with fewer than the asked neighbours all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.texts import saved
from shelfspark.tables import read_table

LINKS = 20  # kept for each vector
MEETING = 28  # linked vectors compared with each other at each vector, nearest first
BLOCK = 512  # vectors compared with each other for the first links
TREES = 4
ROUNDS = 6
BEAM = 300  # nearest vectors whose neighbours a query looks at


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that take part, once each."""
    vector = F.col("embedding").cast("array<float>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint"), vector.alias("vector")).where("vec_id is not null and vector is not null")
    return rows.where(~bad & F.exists("vector", lambda x: x != 0)).distinct()


def nodes_of(rows: DataFrame, most: int) -> DataFrame:
    """(node, vector, members): one row for each different vector, with the ``most`` smallest ids that have it."""
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("rank") <= most)
    return ranked.groupBy("vector").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("members")).select("node", "vector", "members")


def distance(a: Column, b: Column) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def nearest(links: DataFrame, key: str, most: int) -> DataFrame:
    """The ``most`` nearest links (key, other, d) of each key, each pair once."""
    once = links.groupBy(key, "other").agg(F.min("d").alias("d"))
    return once.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy("d", "other"))).where(F.col("rank") <= most).drop("rank")


def _squares(x: np.ndarray) -> np.ndarray:
    """Squared distances between all vectors of each group; x has groups, vectors, components.

    Summed in double precision, as near copies differ by less than single precision leaves of their norms.
    """
    x = x.astype(np.float64)
    norms = (x * x).sum(axis=-1)
    return np.maximum(norms[..., :, None] + norms[..., None, :] - 2 * (x @ x.swapaxes(-1, -2)), 0).astype(np.float32)


def first_links(nodes: DataFrame, count: int, links: int) -> DataFrame:
    """Links inside blocks that random hyperplanes cut out, over several rounds of cuts."""
    cuts = max(0, round(np.log2(max(1, count / (BLOCK / 2)))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).to_pylist(), np.float32).reshape(batch.num_rows, -1)
            for tree in range(TREES):
                planes = np.random.default_rng(tree).standard_normal((x.shape[1], cuts))
                leaf = ((x @ planes > 0) << np.arange(cuts)).sum(axis=1) if cuts else np.zeros(len(x), int)
                yield pa.RecordBatch.from_pydict({"tree": pa.array([tree] * len(x), pa.int32()), "leaf": pa.array(leaf, pa.int64()), "node": batch.column(0), "vector": batch.column(1)})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, d = rows["node"].to_numpy(), _squares(np.stack(rows["vector"]).astype(np.float32))
        np.fill_diagonal(d, np.inf)
        k = min(links, len(ids) - 1)
        best = np.argpartition(d, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), int)
        return pd.DataFrame({"node": np.repeat(ids, k), "other": ids[best].ravel(), "d": np.take_along_axis(d, best, 1).ravel()})

    leaves = saved(nodes.select("node", "vector").mapInArrow(cut, "tree int, leaf bigint, node bigint, vector array<float>"))
    sizes = leaves.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    # Dealt anew for each tree, so that links join the parts of a leaf that no plane cuts, such as near copies.
    dealt = leaves.join(sizes, ["tree", "leaf"]).withColumn("part", F.pmod(F.xxhash64("tree", "node"), "parts"))
    return dealt.groupBy("tree", "leaf", "part").applyInPandas(compare, "node bigint, other bigint, d float")


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the vectors that meet at each node; a link is new if it beats the worst that its vector has."""
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            lists = batch.column(0).slice(at, 512)
            sizes = np.diff(lists.offsets.to_numpy())
            met = lists.flatten()
            ids, worst = met.field("other").to_numpy(), met.field("worst").to_numpy()
            flat = np.frombuffer(b"".join(met.field("packed").to_pylist()), np.float32).reshape(len(ids), -1)
            row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            x = np.zeros((len(sizes), sizes.max(), flat.shape[1]), np.float32)
            bound, name = np.full(x.shape[:2], -1.0, np.float32), np.full(x.shape[:2], -1)
            x[row, place], bound[row, place], name[row, place] = flat, worst, ids
            d = _squares(x)
            d[(name[:, None, :] < 0) | (name[:, :, None] == name[:, None, :])] = np.inf
            best = np.argpartition(d, min(7, d.shape[2] - 1), axis=2)[:, :, :8]
            near = np.take_along_axis(d, best, 2)
            g, a, b = np.nonzero(near < bound[:, :, None])
            yield pa.RecordBatch.from_pydict({"node": pa.array(name[g, a], pa.int64()), "other": pa.array(name[g, best[g, a, b]], pa.int64()), "d": pa.array(near[g, a, b], pa.float32())})


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [np.array(v, np.float32).tobytes() for v in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_pydict({"node": batch.column(0), "packed": pa.array(packed, pa.binary())})


def neighbour_graph(nodes: DataFrame, links: int = LINKS, rounds: int = ROUNDS) -> DataFrame:
    """(node, other, d): each node's nearest others found, d being the squared distance in single precision."""
    packed = saved(nodes.select("node", "vector").mapInArrow(_packed, "node bigint, packed binary"))
    graph = saved(nearest(first_links(nodes, nodes.count(), links), "node", links))
    total = None
    for _ in range(rounds):
        # Nodes with full lists take only nearer links, the others any.
        worst = graph.groupBy("node").agg(F.when(F.count("*") >= links, F.max("d")).otherwise(F.lit(float("inf"))).cast("float").alias("worst"))
        both = graph.union(graph.select("other", "node", "d"))
        own = nodes.select("node", F.col("node").alias("other"), F.lit(-1.0).cast("float").alias("d"))
        meeting = nearest(both.union(own), "node", MEETING).select(F.col("node").alias("place"), "other")
        known = packed.join(worst, "node", "left").select(F.col("node").alias("other"), "packed", F.coalesce("worst", F.lit(float("inf")).cast("float")).alias("worst"))
        groups = meeting.join(known, "other").groupBy("place").agg(F.collect_list(F.struct("other", "worst", "packed")).alias("met"))
        new = groups.select("met").mapInArrow(_meet, "node bigint, other bigint, d float")
        graph = saved(nearest(graph.union(new), "node", links))
        before, total = total, graph.agg(F.count("*"), F.sum("d")).first()
        if before and before[0] == total[0] and (before[1] or 0) - (total[1] or 0) <= 0.002 * (total[1] or 0):
            break
    return graph


def search(nodes: DataFrame, graph: DataFrame, queries: DataFrame, beam: int = BEAM, steps: int = 8) -> DataFrame:
    """(query_node, other, d): the ``beam`` nearest nodes found for each node in ``queries`` (query_node), itself included."""
    vectors = nodes.select("node", "vector")
    asked = saved(queries.join(vectors, F.col("query_node") == F.col("node")).select("query_node", F.col("vector").alias("query_vector")))
    ways = saved(graph.select("node", "other").union(graph.select("other", "node")).distinct())
    found = asked.select("query_node", F.col("query_node").alias("other"), F.lit(0.0).alias("d"), F.lit(False).alias("looked_at"))
    for _ in range(steps):
        edge = found.where(~F.col("looked_at")).select("query_node", F.col("other").alias("node"))
        new = edge.join(ways, "node").select("query_node", "other").distinct().join(found.select("query_node", "other"), ["query_node", "other"], "left_anti")
        measured = new.join(vectors.withColumnRenamed("node", "other"), "other").join(asked, "query_node")
        measured = measured.select("query_node", "other", distance(F.col("query_vector"), F.col("vector")).alias("d"), F.lit(False).alias("looked_at"))
        every = found.withColumn("looked_at", F.lit(True)).union(measured)
        order = Window.partitionBy("query_node").orderBy("d", "other")
        found = saved(every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= beam).drop("rank"))
        if found.where(~F.col("looked_at")).isEmpty():
            break
    return found.select("query_node", "other", "d")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest others found for each row that ``is_query`` picks by vec_id."""
    rows = saved(usable(vectors))
    nodes = saved(nodes_of(rows, k + 1))
    named = rows.where(is_query).join(nodes.select("node", "vector"), "vector").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query_node"))
    named = saved(named)
    found = search(nodes, neighbour_graph(nodes), named.select("query_node").distinct())
    order = Window.partitionBy("query_node").orderBy("d", "vec_id")
    members = found.join(nodes.select(F.col("node").alias("other"), F.explode("members").alias("vec_id")), "other")
    best = members.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1).select("query_node", "vec_id", "d")
    results = named.join(best, "query_node").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("d", "vec_id"))
    return results.select("query_id", rank.alias("rank"), "vec_id", F.col("d").alias("score")).where(F.col("rank") <= k)


def query_nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest others of every hundredth vector."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
