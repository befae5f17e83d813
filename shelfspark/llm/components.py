"""Connected components of a link table, computed with joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.texts import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links ``a``, ``b``; the root is the component's smallest node.

    Alternates two steps until the links stop changing: each node hands its larger neighbours to the
    smallest node it knows, then each node hands its smaller neighbours there. Every step is a minimum
    per node, which combines before the shuffle, and a join, which adaptive execution can split for a
    node with very many links. Links are written to the shared checkpoint folder between rounds.
    """
    links = saved(_tidy(links.select("a", "b")))
    before = None
    while before != (now := _digest(links)):
        before = now
        links = saved(_to_smallest(_to_smallest(links, larger=True), larger=False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    sides = links.union(back) if larger else links
    smallest = sides.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("m"))
    moved = (back if larger else links).join(smallest, F.col("a") == F.col("node"))
    if larger:  # a node's larger neighbours link to the smallest node it knows
        return _tidy(moved.select(F.col("b").alias("a"), F.col("m").alias("b")))
    return _tidy(moved.select("b", "m").union(smallest.select("node", "m")).toDF("a", "b"))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 31)))).first())
