"""Neighbours at equal distances come in the order of their ids."""

import itertools

from pyspark.sql import functions as F

from shelfspark.llm import neighbours


def test_ties_go_to_smaller_ids(spark):
    """Points of a small grid, one of them stored twice, have many exactly equal distances."""
    points = [*itertools.product((1.0, 2.0, 3.0), repeat=3), (2.0, 2.0, 2.0)]
    vectors = dict(enumerate(map(list, reversed(points))))
    frame = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 9 == 0).collect()
    for query in range(0, len(vectors), 9):
        order = sorted((sum((a - b) ** 2 for a, b in zip(vectors[query], v, strict=True)), i) for i, v in vectors.items() if i != query)
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])] == [i for _, i in order[:10]]
