"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.llm.tables import remove_stored, stored


#: Edges that one task joins up at a time before any shuffle.
_AT_ONCE = 1 << 20


def _local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each part of a partition by edges from every node to its smallest in that part."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.setdefault(x, x)) != x:
            above[x] = above[up]  # halves the path
            x = up
        return x

    def edges() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(above), pa.int64()), pa.array([top(x) for x in list(above)], pa.int64())], ["node", "root"]
        )

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
        if len(above) >= _AT_ONCE:
            yield edges()
            above.clear()
    if above:
        yield edges()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (long columns ``a`` and ``b``).

    ``root`` is the smallest node that can be reached. Each round links every
    node's larger neighbours, then its smaller ones, to its smallest neighbour
    until all edges point at roots, which takes few rounds even for long chains.
    A node with very many neighbours only ever meets one row, its minimum.
    Edges may repeat or point both ways; loops add their node.
    """
    loops = stored(edges.select("a", "b").mapInArrow(_local_roots, "node long, root long"), "edges")
    current = loops.where("node != root")
    before, state, old = None, _state(current), []
    while state != before and state[0]:
        both = current.select("node", "root").unionAll(current.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("m")).withColumn("m", F.least("node", "m"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("m").alias("root"))
        large = large.where("node != root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("m"))
        small = large.join(least, "node")
        small = small.select("node", F.col("m").alias("root")).unionAll(small.select(F.col("root").alias("node"), "m"))
        current = stored(small.where("node != root").distinct(), "edges")
        remove_stored(edges.sparkSession, *old)
        old = [current]
        before, state = state, _state(current)
    nodes = loops.select("node").distinct()
    return nodes.join(current, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
