"""Find documents that contain passages of benchmark items (test-set contamination).

Both sides are reduced to winnowed fingerprints: of every few consecutive word
k-grams the one with the smallest hash is kept. A shared span of ``window``
words always has a kept k-gram in common, so joining fingerprints finds every
such span; each join hit is then extended word by word to prove that a whole
window is shared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.llm.tables import stored
from kinetiq.llm.words import ALPHANUMERIC, Words, blocks, least_in_windows, lists, signed, split_words

WINDOW = 10
#: Flags of the broadcast fingerprint filter: 4 MB, whatever the size of the benchmark.
FILTER_SIZE = 1 << 22

_HIT = "gram long, at int, length int, around binary"


def _fingerprints(words: Words, window: int, short: list[int], whole_texts: bool) -> tuple[np.ndarray, ...]:
    """(hash, word position, length) of each fingerprint, in no particular order.

    Texts of at least ``window`` words give winnowed k-grams. For benchmark items
    (``whole_texts``) that are shorter, the whole text is one fingerprint;
    documents give all runs of the lengths in ``short`` to meet them.
    """
    k = (window + 1) // 2
    grams, at = words.grams(k)
    if whole_texts:
        long_enough = words.counts()[words.row[at]] >= window
        grams, at = grams[long_enough], at[long_enough]
    kept = least_in_windows(grams, at, words.row[at], window - k + 1)
    found = [(grams[kept], at[kept], np.full(len(kept), k))]
    for length in short:
        grams, at = words.grams(length)
        if whole_texts:
            exact = words.counts()[words.row[at]] == length
            grams, at = grams[exact], at[exact]
        found.append((grams ^ np.uint64(length), at, np.full(len(at), length)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _around(words: Words, at: np.ndarray, window: int) -> pa.Array:
    """The 32-bit word hashes from ``window - k`` before to ``window`` after each position; 0 outside the text."""
    k = (window + 1) // 2
    place = at[:, None] + np.arange(k - window, window)
    inside = (place >= words.first[words.row[at]][:, None]) & (place < words.first[words.row[at] + 1][:, None])
    near = words.hashes[np.where(inside, place, 0)].astype(np.uint32) | np.uint32(1)
    near[~inside] = 0
    width = 4 * near.shape[1]
    offsets = np.arange(len(at) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(near.tobytes())])


def _scan(text: str, keep: list[str], window: int, short: list[int], flags=None) -> Callable:
    """A function over Arrow batches: per text the kept columns, ``n_words`` and ``hits``.

    With ``flags`` (documents), only fingerprints that the benchmark may have are returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            words = split_words(batch.column(text), ALPHANUMERIC)
            grams, at, length = _fingerprints(words, window, short, flags is None)
            if flags is not None:
                known = flags.value[grams & np.uint64(FILTER_SIZE - 1)]
                grams, at, length = grams[known], at[known], length[known]
            order = np.argsort(at, kind="stable")
            grams, at, length = grams[order], at[order], length[order]
            row = words.row[at]
            hits = pa.StructArray.from_arrays(
                [signed(grams), pa.array((at - words.first[row]).astype(np.int32)), pa.array(length.astype(np.int32)), _around(words, at, window)],
                ["gram", "at", "length", "around"],
            )
            columns = [batch.column(c) for c in keep]
            columns += [pa.array(words.counts()), lists(hits, np.bincount(row, minlength=batch.num_rows))]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "n_words", "hits"])

    return run


def _extend(window: int) -> Callable:
    """A function over joined fingerprints: those that lie in a shared window, with the shared span."""
    k = (window + 1) // 2
    side = window - k

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            ours, theirs = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint32).reshape(n, -1)
                for c in ("around", "item_around")
            )
            same = (ours == theirs) & (ours != 0)
            left = np.logical_and.accumulate(same[:, side - 1 :: -1] if side else same[:, :0], axis=1).sum(1)
            right = np.logical_and.accumulate(same[:, side:], axis=1).sum(1)
            at, length = (batch.column(c).to_numpy() for c in ("at", "length"))
            whole = batch.column("whole").to_numpy(zero_copy_only=False)
            hit = whole | (left + right >= window)
            start = np.where(whole, at, at - left)
            end = np.where(whole, at + length, at + right)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("item_id"), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                ["row", "item_id", "start", "end"],
            ).filter(pa.array(hit))

    return run


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    keep: tuple[str, ...] = ("doc_id",),
    window: int = WINDOW,
) -> DataFrame:
    """Per row of ``documents``: the columns ``keep``, ``n_words``, ``n_hit``, ``items``, ``spans``.

    Words are runs of digits, Latin letters and non-ASCII characters, compared
    with A-Z lower-cased. A window is ``window`` consecutive words of a benchmark
    item; an item with fewer words is one window. ``n_hit`` counts the document's
    words inside any occurrence of a window, ``items`` lists the distinct items
    concerned (as strings, sorted) and ``spans`` the matched word ranges.

    Null and empty texts have no words and match nothing; an item without words
    or without an id is ignored; repeated rows on either side are each
    reported, or counted, once per row. Either table may be empty.
    """
    spark = documents.sparkSession
    text_of = F.col(text).alias("_text")
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), text_of).where("item_id is not null")
    shape = f"n_words long, hits array<struct<{_HIT}>>"
    counted = items.mapInArrow(_scan("_text", [], window, []), shape)
    short = sorted(r[0] for r in counted.where(F.col("n_words").between(1, window - 1)).select("n_words").distinct().collect())
    prints = (
        items.mapInArrow(_scan("_text", ["item_id"], window, short), "item_id string, " + shape)
        .select("item_id", "n_words", F.inline("hits"))
        .select("gram", "item_id", F.col("around").alias("item_around"), (F.col("n_words") < window).alias("whole"))
    )
    prints = stored(prints, "benchmark-fingerprints")
    flags = np.zeros(FILTER_SIZE, dtype=bool)
    places = prints.select(F.pmod("gram", F.lit(FILTER_SIZE)).cast("int").alias("at")).distinct()
    flags[places.toArrow().column("at").to_numpy()] = True  # at most FILTER_SIZE numbers

    kept = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep)
    scan = _scan("_text", list(keep), window, short, spark.sparkContext.broadcast(flags))
    rows = documents.select(*keep, text_of).mapInArrow(scan, f"{kept}, {shape}")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "document-fingerprints")

    spans = (
        rows.where(F.size("hits") > 0)
        .select("row", F.inline("hits"))
        .join(prints, "gram")
        .select("row", "item_id", "at", "length", "around", "item_around", "whole")
        .mapInArrow(_extend(window), "row long, item_id string, start int, end int")
    )
    hits = spans.groupBy("row").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"),
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
    )
    covered = F.expr("size(array_distinct(flatten(transform(spans, s -> sequence(s.start, s.end - 1)))))")
    return rows.drop("hits").join(hits, "row", "left").select(
        *keep,
        "n_words",
        F.when(F.col("spans").isNull(), F.lit(0)).otherwise(covered).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
    )
