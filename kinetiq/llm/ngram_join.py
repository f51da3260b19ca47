"""Similarity join of texts on the Jaccard similarity of their word n-gram sets.

1. Every text becomes a set of hashed word n-grams. Texts with equal sets form
   one class, which goes on as a single row.
2. Classes that agree on a group of minimum hashes are brought together. The
   number of groups follows from the threshold: a pair at the threshold is
   missed with a chance below ``MISS``, a closer pair with less.
3. Such neighbourhoods are cut, in order of set size, into blocks, and a tile
   compares two blocks whose sizes allow the threshold. In a tile each set has
   a bitmap in which every n-gram flips one bit. Differing bits bound the
   overlap from above, so most pairs are ruled out by counting bits; the rest
   are intersected exactly as sorted arrays. A pair that is already connected
   is not compared again, and only links that connect are returned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinetiq.llm.graphs import connected_components
from kinetiq.llm.tables import row_key, rows_with_keys, stored
from kinetiq.llm.words import ALPHANUMERIC, Words, blocks, lists, mix, signed, split_words

#: Largest chance that a pair at the threshold meets in no neighbourhood.
MISS = 1e-7
#: Minimum hashes that must agree at once.
TOGETHER = 4
#: N-grams in one block of a tile: 16 MB of hashes.
BLOCK_GRAMS = 1 << 21


def _bands(threshold: float) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - threshold**TOGETHER))


def gram_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, one after the other, and their number per text.

    A text of fewer words, but not none, has one n-gram: all its words.
    """
    counts = words.counts()
    grams, at = words.grams(size)
    row = words.row[at]
    for n in range(1, size):
        if (short := np.flatnonzero(counts == n)).size:
            more, at = words.grams(n)
            whole = np.isin(words.row[at], short)
            grams, row = np.concatenate([grams, more[whole]]), np.concatenate([row, words.row[at][whole]])
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    return grams[new], np.bincount(row[new], minlength=len(counts))


def _describe(text: str, keep: list[str], word_bytes: np.ndarray, size: int, bands: int) -> Callable:
    """Per text: kept columns, ``n_shingles``, ``set_id`` (a digest of the set) and its ``bands``."""
    factors = mix(np.arange(1, bands * TOGETHER + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            grams, counts = gram_sets(split_words(batch.column(text), word_bytes), size)
            full = np.flatnonzero(counts)
            first = (np.cumsum(counts) - counts)[full]
            digest = np.zeros(len(counts), dtype=np.uint64)
            groups = np.zeros((len(full), bands), dtype=np.uint64)
            if full.size:
                digest[full] = mix(np.add.reduceat(mix(grams), first) + counts[full].astype(np.uint64))
                low = (grams >> np.uint64(32)).astype(np.uint32)
                for k, factor in enumerate(factors):
                    least = np.minimum.reduceat(low * factor, first)
                    groups[:, k // TOGETHER] = mix(groups[:, k // TOGETHER] + least + np.uint64(k + 1))
            columns = [batch.column(c) for c in keep]
            columns += [pa.array(counts), signed(digest), lists(signed(groups.ravel()), np.where(counts > 0, bands, 0))]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "n_shingles", "set_id", "bands"])

    return run


def _sets(text: str, keep: list[str], word_bytes: np.ndarray, size: int) -> Callable:
    """Per text: kept columns and ``grams``, its sorted n-gram hashes as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            grams, counts = gram_sets(split_words(batch.column(text), word_bytes), size)
            offsets = np.concatenate([[0], np.cumsum(counts) * 8]).astype(np.int32)
            data = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(grams.tobytes())])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), data], [*keep, "grams"])

    return run


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of the rows that share ``key``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits per set, in which each n-gram has flipped one bit."""
    bits = 1 << min(13, max(8, int(np.median([len(s) for s in sets])).bit_length() + 1))
    out = np.zeros((len(sets), bits // 8), dtype=np.uint8)
    for i, grams in enumerate(sets):
        flips = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        out[i] = np.packbits(flips.astype(bool))
    return out.view(np.uint64)


def links_in_tile(ids: np.ndarray, sets: list[np.ndarray], threshold: Fraction, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of sets (sorted by size) that meet the threshold and, together, connect all that do.

    With ``sides``, two sets of one side are known to be compared elsewhere.
    """
    size = np.array([len(s) for s in sets])
    bitmaps = _bitmaps(sets)
    label = np.arange(len(sets))
    up, down = threshold.numerator, threshold.denominator
    out, hub = [], -1

    def linked(i: int, j: int) -> bool:
        a, b = sets[i], sets[j]
        place = np.searchsorted(b, a)
        place[place == len(b)] = 0
        common = int(np.count_nonzero(b[place] == a))
        return common * down >= up * (len(a) + len(b) - common)

    def join(i: int, j: int) -> None:
        out.append((int(ids[i]), int(ids[j])))
        label[label == label[i]] = label[j]

    for i in range(1, len(sets)):
        low = int(np.searchsorted(size[:i] * down, up * size[i]))
        if low <= hub < i and (sides is None or sides[hub] != sides[i]) and linked(i, hub):
            join(i, hub)
        rest = low + np.flatnonzero(label[low:i] != label[i])
        if sides is not None:
            rest = rest[sides[rest] != sides[i]]
        if not rest.size:
            continue
        apart = np.bitwise_count(bitmaps[rest] ^ bitmaps[i]).sum(1, dtype=np.int64)
        total = size[rest] + size[i]
        most = (total - apart) // 2  # the overlap can't be larger
        for j in rest[most * down >= up * (total - most)][::-1]:
            if label[j] != label[i] and linked(i, j):
                join(i, j)
                hub = j
    return out


def _tile_links(threshold: Fraction) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in whole_groups(batches, "tile"):
            ids = tile.column("set_id").to_numpy()
            once = np.concatenate([[True], ids[1:] != ids[:-1]])  # repeated rows
            tile = tile.filter(pa.array(once))
            sets = [np.frombuffer(x, dtype=np.uint64) for x in tile.column("grams").to_pylist()]
            side = tile.column("block").to_numpy()
            links = links_in_tile(ids[once], sets, threshold, side if (side != side[0]).any() else None)
            if links:
                a, b = zip(*links, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def ngram_join(
    documents: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    keep: tuple[str, ...] = (),
    size: int = 5,
    threshold: float = 0.8,
    word_bytes: np.ndarray = ALPHANUMERIC,
) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``keep``, ``row_key``, ``n_shingles``, ``set_id``, ``component_id``, ``component_set``.

    Texts are compared as sets of ``size``-word n-grams with A-Z lower-cased and
    link when intersection / union >= ``threshold``, computed in whole numbers.
    ``component_id`` is the smallest id that can be reached over links,
    itself included. Where ids repeat or are null it does not tell components apart;
    ``component_set``, the ``set_id`` of one member, does.

    A text with fewer words has one n-gram; null texts and texts without words
    have none and link with nothing. Rows that repeat are linked with each
    other; a null id is never a component's smallest unless it has no other.
    """
    ratio = Fraction(threshold).limit_denominator(1000)
    keep = tuple(dict.fromkeys(c for c in keep if c not in (doc_id, text)))
    bands = _bands(threshold)
    source = documents.withColumn("row_key", row_key(doc_id, text)).withColumn("_text", F.col(text))
    kept = [doc_id, *keep, "row_key"]
    schema = ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in kept)
    described = stored(
        source.select(*kept, "_text").mapInArrow(
            _describe("_text", kept, word_bytes, size, bands), f"{schema}, n_shingles long, set_id long, bands array<long>"
        ),
        "ngram-sets",
    )
    full = described.where("n_shingles > 0")
    classes = full.groupBy("set_id").agg(
        F.min(doc_id).alias("least_id"), F.min(F.struct("row_key", "n_shingles", "bands")).alias("one")
    )
    classes = stored(classes.select("set_id", "least_id", "one.*"), "ngram-classes")

    agreeing = classes.select("set_id", F.explode("bands").alias("band"))
    shared = agreeing.groupBy("band").agg(F.min("set_id").alias("b"), F.max("set_id").alias("last")).where("b < last")
    near = agreeing.join(shared, "band").where("set_id != b").select(F.col("set_id").alias("a"), "b")
    neighbourhoods = connected_components(near).withColumnsRenamed({"node": "set_id", "root": "near"})

    by_size = Window.partitionBy("near").orderBy("n_shingles", "set_id").rowsBetween(Window.unboundedPreceding, 0)
    members = classes.select("set_id", "row_key", "n_shingles").join(neighbourhoods, "set_id")
    members = members.withColumn("block", F.floor(F.sum("n_shingles").over(by_size) / BLOCK_GRAMS))
    members = stored(members, "ngram-members")
    ranges = members.groupBy("near", "block").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    other = ranges.select("near", F.col("block").alias("block2"), F.col("low").alias("low2"))
    possible = (F.col("block") == F.col("block2")) | (
        (F.col("block") < F.col("block2")) & (F.col("high") * ratio.denominator >= F.col("low2") * ratio.numerator)
    )
    pairs = ranges.join(other, "near").where(possible).withColumn("tile", F.xxhash64("near", "block", "block2"))
    tiles = pairs.select("near", "block", "tile").unionAll(pairs.where("block != block2").select("near", "block2", "tile"))

    texts = rows_with_keys(source.select("row_key", "_text"), members.drop("n_shingles"), "row_key")
    here = texts.schema
    names = ["set_id", "near", "block"]
    sets = texts.mapInArrow(
        _sets("_text", names, word_bytes, size), ", ".join(f"{c} {here[c].dataType.simpleString()}" for c in names) + ", grams binary"
    )
    links = (
        sets.join(tiles, ["near", "block"])
        .select("tile", "block", "set_id", F.length("grams").alias("bytes"), "grams")
        .repartition("tile")
        .sortWithinPartitions("tile", "bytes", "set_id")
        .mapInArrow(_tile_links(ratio), "a long, b long")
    )
    roots = connected_components(links)
    found = classes.select("set_id", "least_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    found = found.withColumn("root", F.coalesce("root", "set_id"))
    least = found.groupBy("root").agg(F.min("least_id").alias("component_id"))
    components = found.join(least, "root").select("set_id", "component_id", F.col("root").alias("component_set"))
    return (
        described.drop("bands")
        .withColumn("_set", F.when(F.col("n_shingles") > 0, F.col("set_id")))
        .join(components.withColumnRenamed("set_id", "_set"), "_set", "left")
        .withColumn("component_id", F.when(F.col("_set").isNull(), F.col(doc_id)).otherwise(F.col("component_id")))
        .drop("_set")
    )
