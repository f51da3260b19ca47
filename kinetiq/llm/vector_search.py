"""Exact search for the vectors with the largest inner products, by statistics of segments.

Components become whole numbers, so that scores are exact and ties real. A
vector is cut into a few segments, then into more. The means and deviations of
two vectors' segments bound their distance from below, and so their inner
product from above. Only candidates that may still be among the best go from
the coarse bound to the finer one, and from there to their exact product.

Queries and candidates travel as blocks of many vectors. A tile compares one
block of queries with one lane of candidates and passes on each query's best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinetiq.llm.tables import stored

#: Segments of the coarse and of the finer bound.
LEVELS = (4, 16)
#: Queries that a tile holds in memory.
BLOCK_QUERIES = 1 << 13
#: Candidates that pass through a tile, a few thousand at a time; fewer where that keeps more cores busy.
LANE_ROWS, LEAST_LANE_ROWS = 1 << 17, 1 << 12
#: Whole numbers up to here are exact as doubles.
_EXACT = float(1 << 53)
#: Room for rounding in a bound, as a share of the lengths' product.
_ROUNDING = 1e-9


def whole_numbers(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of all components end to end, each row's number of them, and which rows are usable."""
    size = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
    with np.errstate(over="ignore", invalid="ignore"):
        flat = np.floor(flat * scale)
    row = np.repeat(np.arange(len(size)), size)
    return flat, size, (size > 0) & (np.bincount(row[~np.isfinite(flat)], minlength=len(size)) == 0)


def _pack(scale: float) -> Callable:
    """Vectors of one length as one row: their row numbers, ids and components; queries once more in a row of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, size, usable = whole_numbers(batch.column("_vector"), scale)
            start = np.cumsum(size) - size
            rows, ids = (batch.column(c).to_numpy() for c in ("_row", "vec_id"))
            asked = pc.fill_null(batch.column("_query"), False).to_numpy(zero_copy_only=False)
            for width in np.unique(size[usable]).tolist():
                for query in (False, True):
                    at = np.flatnonzero(usable & (size == width) & (asked | (not query)))
                    if at.size:
                        values = flat[start[at][:, None] + np.arange(width)]
                        row = [query, width, len(at), rows[at].tobytes(), ids[at].tobytes(), values.tobytes()]
                        yield pa.RecordBatch.from_pydict(dict(zip(_PACKED, ([v] for v in row), strict=True)), _PACKED_TYPES)

    return run


_PACKED = ["query", "width", "n", "rows", "ids", "data"]
_PACKED_TYPES = pa.schema(list(zip(_PACKED, [pa.bool_(), pa.int32(), pa.int64(), *[pa.binary()] * 3], strict=True)))


def segments(values: np.ndarray, parts: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that two rows' products sum to at least their inner product."""
    edge = np.unique(np.linspace(0, values.shape[1], parts + 1).astype(int))
    out = []
    for a, b in zip(edge, edge[1:], strict=False):
        part = values[:, a:b]
        out += [part.mean(1) * np.sqrt(b - a), part.std(1) * np.sqrt(b - a)]
    return np.stack(out, axis=1)


def products(values: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers with one more; numbers too large for doubles are multiplied as Python's."""
    if len(values) == 0 or np.abs(values).max() * np.abs(query).max() * len(query) < _EXACT:
        return (values @ query).astype(np.int64)
    whole = [int(x) for x in query]
    return np.array([sum(int(x) * y for x, y in zip(row, whole, strict=True)) for row in values], dtype=object)


class _Queries:
    """A block of queries and the best candidates that each has met."""

    def __init__(self, k: int):
        self.k, self.parts = k, []

    def add(self, rows: np.ndarray, ids: np.ndarray, values: np.ndarray) -> None:
        self.parts.append((rows, ids, values))

    def ready(self) -> None:
        self.rows, self.ids, self.values = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        self.parts = []
        self.levels = [segments(self.values, parts) for parts in LEVELS]
        self.length = np.linalg.norm(self.values, axis=1)
        self.best: list[list[tuple[int, int]]] = [[] for _ in self.rows]  # (-score, id), ascending
        self.least = np.full(len(self.rows), -np.inf)  # what a candidate must reach

    def compare(self, rows: np.ndarray, ids: np.ndarray, values: np.ndarray) -> None:
        if self.parts:
            self.ready()
        levels = [segments(values, parts) for parts in LEVELS]
        room = _ROUNDING * np.linalg.norm(values, axis=1).max() * self.length
        for at in range(0, len(self.rows), 256):
            coarse = self.levels[0][at : at + 256] @ levels[0].T
            for i, bound in enumerate(coarse, at):
                need = self.least[i] - room[i]
                left = np.flatnonzero(~(bound < need))
                for ours, theirs in zip(self.levels[1:], levels[1:], strict=True):
                    left = left[~(theirs[left] @ ours[i] < need)]
                left = left[rows[left] != self.rows[i]]
                if left.size:
                    self._merge(i, products(values[left], self.values[i]), ids[left])

    def _merge(self, i: int, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(scores) > self.k:
            top = np.flatnonzero(scores >= np.partition(scores, -self.k)[-self.k])
            top = top[np.lexsort((ids[top], -scores[top]))][: self.k]
            scores, ids = scores[top], ids[top]
        found = [(-int(s), int(v)) for s, v in zip(scores, ids, strict=True)]
        self.best[i] = sorted(self.best[i] + found)[: self.k]
        if len(self.best[i]) == self.k:
            self.least[i] = -self.best[i][-1][0]

    def result(self) -> Iterator[pa.RecordBatch]:
        if self.parts:  # no candidate came
            return
        out = [(r, q, v, max(-(1 << 63), min((1 << 63) - 1, -s))) for r, q, best in zip(self.rows.tolist(), self.ids.tolist(), self.best, strict=True) for s, v in best]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["_row", "query_id", "vec_id", "score"])


def _search(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, queries = None, None
        for batch in batches:
            for row in batch.to_pylist():  # each holds many vectors
                here = (row["width"], row["block"], row["lane"])
                if here != tile:
                    if queries:
                        yield from queries.result()
                    tile, queries = here, _Queries(k) if row["query"] else None
                if queries:
                    block = (np.frombuffer(row["rows"], np.int64), np.frombuffer(row["ids"], np.int64), np.frombuffer(row["data"]).reshape(row["n"], -1))
                    (queries.add if row["query"] else queries.compare)(*block)
        if queries:
            yield from queries.result()

    return run


def vector_search(vectors: DataFrame, queries: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding", scale: float = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row that ``queries`` selects, the ``k`` others with the largest scores.

    The score is the inner product of ``floor(scale * x)`` over all components;
    of equal ones the smaller id comes first. A query with fewer candidates gets all of them.

    Rows without an id, and vectors that are null or empty or hold null or
    non-finite components, take no part; vectors of different length never
    meet. Repeated rows are candidates, and queries, of their own. Scores beyond
    64 bits are returned as the nearest 64-bit number. Other columns are ignored.
    """
    source = vectors.select(
        F.monotonically_increasing_id().alias("_row"), F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("_vector"), queries.alias("_query")
    ).where("vec_id is not null")
    packed = source.mapInArrow(_pack(scale), "query boolean, width int, n long, rows binary, ids binary, data binary")
    packed = stored(packed, "vector-blocks")
    total = dict(packed.groupBy("query").agg(F.sum("n")).collect())
    blocks = -(-total.get(True, 1) // BLOCK_QUERIES)
    busy = min(2 * vectors.sparkSession.sparkContext.defaultParallelism, -(-total.get(False, 1) // LEAST_LANE_ROWS))
    lanes = max(busy, -(-total.get(False, 1) // LANE_ROWS))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    place = F.xxhash64("rows")
    asked = packed.where("query").withColumn("block", F.pmod(place, F.lit(blocks)).cast("int")).withColumn("lane", every(lanes))
    given = packed.where("not query").withColumn("lane", F.pmod(place, F.lit(lanes)).cast("int")).withColumn("block", every(blocks))
    tile = ["width", "block", "lane"]
    found = (
        asked.unionByName(given)
        .repartition(*tile)
        .sortWithinPartitions(*tile, F.desc("query"))
        .mapInArrow(_search(k), "_row long, query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("_row", "query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
