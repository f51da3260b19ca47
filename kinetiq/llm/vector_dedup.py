"""Near-duplicate vectors by cosine, found through a hash on the E8 lattice.

Each of several tables projects the unit vectors at random into eight
dimensions and decodes them to the nearest point of the E8 lattice, the densest
packing there. A vector is filed under that point and under the next nearest
one, so that close vectors on two sides of a border still meet. Vectors that
meet are compared by their cosine in double precision. A pair that meets several
times counts where it meets first, so only sums and connecting links leave a
task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.llm.graphs import connected_components
from kinetiq.llm.ngram_join import whole_groups
from kinetiq.llm.tables import stored
from kinetiq.llm.words import lists, mix, signed

#: With these, a pair with a cosine of 0.9 meets in some table with a chance over 0.999.
TABLES = 24
SCALE = 4.5
#: Vectors of one cell that a task compares with as many others.
BLOCK_ROWS = 4096


def _even(x: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates of even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(x - near)[odd].argmax(1)
    near[odd, worst] += np.where((x - near)[odd, worst] >= 0, 1, -1)
    return near


def nearest_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 lattice point of each row of eight numbers, and its neighbour nearest to the row."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    home = np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)
    rest = x - home
    size, sign = np.abs(rest), np.where(rest >= 0, 1.0, -1.0)
    rows = np.arange(len(x))
    # The 240 shortest steps: two coordinates by one, or all by a half with an even number of minus signs.
    top = np.argsort(-size, axis=1)[:, :2]
    two = np.zeros_like(x)
    two[rows[:, None], top] = np.take_along_axis(sign, top, 1)
    all_half = sign / 2
    odd = np.flatnonzero((all_half < 0).sum(1) % 2)
    all_half[odd, size[odd].argmin(1)] *= -1
    step = np.where(((rest * two).sum(1) >= (rest * all_half).sum(1))[:, None], two, all_half)
    return home, home + step


def cells(unit: np.ndarray, tables: int, scale: float) -> np.ndarray:
    """The two cell keys of each unit vector in each table, as (vectors, tables, 2)."""
    width = unit.shape[1]
    out = np.empty((len(unit), tables, 2), dtype=np.uint64)
    factors = mix(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)
    for t in range(tables):
        projection = np.random.default_rng(t).normal(size=(width, 8)) * (scale / 8)
        for side, point in enumerate(nearest_points(unit @ projection)):
            code = (point * 2).astype(np.int64).view(np.uint64)  # twice the coordinates are whole
            out[:, t, side] = mix((code * factors).sum(1, dtype=np.uint64) + np.uint64(t))
    return out


def _file(vector: str, tables: int, scale: float) -> Callable:
    """Per vector: ``vec_id``, its ``class`` (0 if it links with nothing), ``unit`` vector and ``cells``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [None if v is None or None in v else np.array(v, dtype=np.float64) for v in batch.column(vector).to_pylist()]
            usable = [v is not None and len(v) > 0 and bool(np.isfinite(v).all()) and bool(v.any()) for v in values]
            kind = np.zeros(len(values), dtype=np.uint64)
            units: list[bytes | None] = [None] * len(values)
            keys = np.zeros((len(values), tables, 2), dtype=np.uint64)
            for width in {len(v) for v, ok in zip(values, usable, strict=True) if ok}:
                at = np.array([i for i, ok in enumerate(usable) if ok and len(values[i]) == width])
                unit = np.stack([values[i] / np.abs(values[i]).max() for i in at]) + 0.0
                unit /= np.linalg.norm(unit, axis=1)[:, None]
                factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
                kind[at] = mix((mix(unit.view(np.uint64)) * factors).sum(1, dtype=np.uint64) + np.uint64(width)) | np.uint64(1)
                keys[at] = cells(unit, tables, scale) + np.uint64(width)
                for i, row in zip(at, unit, strict=True):
                    units[i] = row.tobytes()
            counts = np.where(usable, 2 * tables, 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), signed(kind), pa.array(units, pa.binary()), lists(signed(keys[usable].ravel()), counts)],
                ["vec_id", "class", "unit", "cells"],
            )

    return run


def _compare(threshold: float, tables: int) -> Callable:
    """Per tile: how many vectors each class links with (``n``), and links that connect them (``b``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in whole_groups(batches, "tile"):
            kind, copies, side = (tile.column(c).to_numpy() for c in ("class", "copies", "side"))
            cell = tile.column("cell")[0].as_py()
            units = [np.frombuffer(u) for u in tile.column("unit").to_pylist()]
            if len({len(u) for u in units}) > 1:
                continue  # cells of different widths that happen to share a key
            unit = np.stack(units)
            keys = np.array(tile.column("cells").to_pylist(), dtype=np.int64).reshape(len(kind), tables, 2)
            own = int(np.flatnonzero((keys[0] == cell).any(1))[0])
            crossed = side.min() != side.max()
            count, label, links = np.zeros(len(kind), dtype=np.int64), np.arange(len(kind)), []
            for at in range(0, len(kind), 256):
                i, j = np.nonzero(unit[at : at + 256] @ unit.T >= threshold)
                i += at
                keep = (i < j) & ((side[i] != side[j]) | (not crossed))
                i, j = i[keep], j[keep]
                for part in range(0, len(i), 1 << 16):
                    a, b = i[part : part + (1 << 16)], j[part : part + (1 << 16)]
                    # Counted here only if the pair meets in no earlier table and in no smaller cell of this one.
                    x, y = keys[a, : own + 1], keys[b, : own + 1]
                    met = (x[:, :, :, None] == y[:, :, None, :]).any(3)
                    here = np.where(met[:, own], x[:, own], np.iinfo(np.int64).max).min(1)
                    first = ~met[:, :own].any((1, 2)) & (here == cell)
                    a, b = a[first], b[first]
                    np.add.at(count, a, copies[b])
                    np.add.at(count, b, copies[a])
                    while (apart := np.flatnonzero(label[a] != label[b])).size:
                        p, q = a[apart[0]], b[apart[0]]
                        links.append((int(kind[p]), int(kind[q])))
                        label[label == label[p]] = label[q]
                        a, b = a[apart], b[apart]
            some = np.flatnonzero(count)
            a, b = (list(c) for c in zip(*links, strict=True)) if links else ([], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array([*kind[some].tolist(), *a], pa.int64()), pa.array([None] * len(some) + b, pa.int64()), pa.array([*count[some].tolist(), *[0] * len(a)], pa.int64())],
                ["class", "b", "n"],
            )

    return run


def vector_duplicates(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", threshold: float = 0.9, tables: int = TABLES, scale: float = SCALE
) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id, n_links, component_id, kept``.

    Two vectors link when their cosine is at least ``threshold``. ``n_links``
    counts the others that a vector links with, ``component_id`` is the smallest
    id it can reach over links, and ``kept`` marks the vector with that id.

    Equal directions are compared once for all their copies. Vectors that are
    null, empty or zero, or that hold nulls or numbers that are not finite, link
    with nothing; so do vectors of different length. Repeated rows link with each other.
    """
    source = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("_vector"))
    filed = stored(
        source.mapInArrow(_file("_vector", tables, scale), f"vec_id {source.schema['vec_id'].dataType.simpleString()}, class long, unit binary, cells array<long>"),
        "vector-cells",
    )
    usable = filed.where("class != 0")
    classes = usable.groupBy("class").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.first("unit").alias("unit"), F.first("cells").alias("cells")
    )
    classes = stored(classes, "vector-classes")

    # Full cells are cut into blocks; a tile compares two blocks.
    members = classes.select("class", F.explode(F.array_distinct("cells")).alias("cell"))
    blocks = members.groupBy("cell").count().where("count > 1").select("cell", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    side = F.pmod(F.xxhash64("class"), F.col("blocks"))
    members = members.join(blocks, "cell").withColumn("side", side)
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = members.withColumn("tile", F.xxhash64("cell", F.least("side", "other"), F.greatest("side", "other")))
    compared = (
        members.select("class", "cell", "side", "tile")
        .join(classes.drop("least"), "class")
        .repartition("tile")
        .sortWithinPartitions("tile", "side", "class")
        .mapInArrow(_compare(threshold, tables), "class long, b long, n long")
    )
    compared = stored(compared, "vector-links")
    links = compared.where("b is not null").select(F.col("class").alias("a"), "b")
    counts = compared.groupBy("class").agg(F.sum("n").alias("n"))
    roots = connected_components(links).withColumnRenamed("node", "class")
    found = classes.select("class", "copies", "least").join(counts, "class", "left").join(roots, "class", "left")
    found = found.withColumn("root", F.coalesce("root", "class"))
    least = found.groupBy("root").agg(F.min("least").alias("component"))
    found = found.join(least, "root").select("class", "component", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("links"))
    out = filed.select("vec_id", "class").join(found, "class", "left")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
