"""Rank documents for query texts by their words, skipping most of what cannot reach the top.

Every task turns its documents into shards: for each word that a query has, the
documents that hold it and how often, in compressed blocks. A block also states
its largest count and its shortest document, which bound the score of any
document in it.

Queries are answered shard by shard. A word's bound over its whole list says
which lists are essential: documents found only in the others cannot reach the
k-th best score so far. Documents of the essential lists are looked up in the
other lists, unless a block's bound rejects them before the block is unpacked.
The best of all shards are merged at the end.

All scores are whole numbers, so they do not depend on how documents are dealt.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinetiq.llm.tables import stored
from kinetiq.llm.words import ALPHANUMERIC, blocks, signed, split_words

SHARD_DOCUMENTS = 1 << 14
#: Documents of one word in a block.
BLOCK = 128
#: Flags of the broadcast filter of query words: 4 MB, whatever their number.
FILTER_SIZE = 1 << 22
#: Query words that are broadcast at once (32 MB); more are answered in turn.
WORDS_AT_ONCE = 1 << 21
#: A word's share in a score is at most its weight times this.
_UNIT = 1_000_000_000

_SHARD = "n_documents long, n_words long, ids binary, lengths binary, words array<struct<word:long,documents:int>>, most binary, shortest binary, sizes binary, data binary"
_NAMES = ["n_documents", "n_words", "ids", "lengths", "words", "most", "shortest", "sizes", "data"]


def share(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a word that occurs ``times`` adds to a score before its weight; ``norm`` is 100 for a text of mean length."""
    return _UNIT * times // (1000 * times + 20 * norm)


def length_norm(words: np.ndarray, n_texts: int, n_words: int) -> np.ndarray:
    """50, and 50 more for each mean length that a text has."""
    return 50 + 50 * words * n_texts // max(n_words, 1)


def _counted(texts: pa.Array, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text; and text, word and count of each flagged word of each text."""
    words = split_words(texts, ALPHANUMERIC)
    at = np.flatnonzero(flags[words.hashes & np.uint64(FILTER_SIZE - 1)])
    row, word = words.row[at], words.hashes[at]
    order = np.lexsort((word, row))
    row, word = row[order], word[order]
    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (word[1:] != word[:-1])])[: len(row)])
    return words.counts(), row[first], word[first], np.diff(np.append(first, len(row)))


def _shard(ids: np.ndarray, lengths: np.ndarray, doc: np.ndarray, word: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """One row that holds a whole shard."""
    order = np.lexsort((doc, word))
    doc, word, times = doc[order].astype(np.uint16), word[order], times[order].astype(np.uint32)
    first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])[: len(word)])
    size = np.diff(np.append(first, len(word)))
    cuts = np.concatenate([np.arange(a, a + n, BLOCK) for a, n in zip(first, size, strict=True)] or [np.empty(0, np.int64)]).astype(np.int64)
    ends = np.append(cuts, len(word))[1:]
    packed = [zlib.compress(doc[a:b].tobytes() + times[a:b].tobytes(), 1) for a, b in zip(cuts, ends, strict=True)]
    most = np.maximum.reduceat(times, cuts) if len(cuts) else times
    shortest = np.minimum.reduceat(lengths[doc], cuts) if len(cuts) else lengths[:0]
    sizes = np.stack([np.array([len(p) for p in packed], np.int64), doc[ends - 1].astype(np.int64)], axis=1)
    lists = [{"word": int(w), "documents": int(n)} for w, n in zip(word[first].view(np.int64), size, strict=True)]
    row = [int((lengths > 0).sum()), int(lengths.sum()), ids.tobytes(), lengths.tobytes(), lists, most.tobytes(), shortest.tobytes(), sizes.tobytes(), b"".join(packed)]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.struct({"word": pa.int64(), "documents": pa.int32()})), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], _NAMES)


def _index(flags) -> Callable:
    """Documents as shards of at most ``SHARD_DOCUMENTS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in blocks(batches, "_text"):
            for at in range(0, batch.num_rows, SHARD_DOCUMENTS):
                some = batch.slice(at, SHARD_DOCUMENTS)
                if held + some.num_rows > SHARD_DOCUMENTS:
                    yield _shard(*(np.concatenate(x) for x in zip(*parts, strict=True)))
                    parts, held = [], 0
                lengths, row, word, times = _counted(some.column("_text"), flags.value)
                parts.append((some.column("doc_id").to_numpy(), lengths, row + held, word, times))
                held += some.num_rows
        if parts:
            yield _shard(*(np.concatenate(x) for x in zip(*parts, strict=True)))

    return run


class Shard:
    """A stored shard, whose blocks are unpacked when first needed."""

    def __init__(self, row: dict, n_texts: int, n_words: int):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.norm = length_norm(np.frombuffer(row["lengths"], np.int64), n_texts, n_words)
        self.bound = share(np.frombuffer(row["most"], np.uint32).astype(np.int64), length_norm(np.frombuffer(row["shortest"], np.int64), n_texts, n_words))
        sizes = np.frombuffer(row["sizes"], np.int64).reshape(-1, 2)
        self.last, self.end, self.data = sizes[:, 1], np.cumsum(sizes[:, 0]), row["data"]
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.lists: dict[int, tuple[int, int, int]] = {}  # first block, end, largest share
        at = 0
        for entry in row["words"]:
            end = at - (-entry["documents"] // BLOCK)
            self.lists[entry["word"]] = (at, end, int(self.bound[at:end].max()))
            at = end

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block, in order, and the word's share in each one's score."""
        if i not in self.blocks:
            raw = zlib.decompress(self.data[self.end[i - 1] if i else 0 : self.end[i]])
            n = len(raw) // 6
            doc = np.frombuffer(raw, np.uint16, n).astype(np.int64)
            self.blocks[i] = doc, share(np.frombuffer(raw, np.uint32, n, 2 * n).astype(np.int64), self.norm[doc])
        return self.blocks[i]

    def best(self, words: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that may be among the ``k`` best, given that ``least`` is needed."""
        lists = sorted((int(w) * self.lists[t][2], int(w), *self.lists[t][:2]) for t, w in zip(words.tolist(), weights, strict=True) if t in self.lists)
        below = np.cumsum([0] + [x[0] for x in lists])  # the most that the first lists add together
        essential = int(np.searchsorted(below[1:], least))
        score = np.zeros(len(self.ids), dtype=np.int64)
        for _, weight, first, end in lists[essential:]:
            for i in range(first, end):
                doc, part = self.block(i)
                score[doc] += weight * part
        left = np.flatnonzero(score)
        for at in range(essential - 1, -1, -1):
            _, weight, first, end = lists[at]
            left = left[score[left] + below[at + 1] >= least]
            near = first + np.searchsorted(self.last[first:end], left)
            most = np.where(near < end, weight * self.bound[np.minimum(near, end - 1)], 0)
            keep = score[left] + below[at] + most >= least
            left, near = left[keep], near[keep]
            for i in np.unique(near[near < end]).tolist():
                doc, part = self.block(i)
                here = left[near == i]
                place = np.minimum(np.searchsorted(doc, here), len(doc) - 1)
                score[here] += np.where(doc[place] == here, weight * part[place], 0)
        left = left[score[left] >= max(least, 1)]
        ids, found = self.ids[left], score[left]
        order = np.lexsort((ids, -found))[:k]
        return ids[order], found[order]


def _answer(queries, k: int, n_texts: int, n_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked)
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard(batch.slice(i, 1).to_pylist()[0], n_texts, n_words)
                for q, (_, words, weights) in enumerate(asked):
                    ids, scores = best[q]
                    more = shard.best(words, weights, k, int(scores[-1]) if len(scores) == k else 0)
                    ids, scores = np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]])
                    order = np.lexsort((ids, -scores))[:k]
                    best[q] = ids[order], scores[order]
        for (query, _, _), (ids, scores) in zip(asked, best, strict=True):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], ["_query", "doc_id", "score"])

    return run


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "_text"):
        words = split_words(batch.column("_text"), ALPHANUMERIC)
        yield pa.RecordBatch.from_arrays([batch.column("_query").take(pa.array(words.row)), signed(words.hashes)], ["_query", "word"])


def ranked_search(
    documents: DataFrame, queries: DataFrame, k: int = 50, text: str = "text", doc_id: str = "doc_id", query_id: str = "item_id"
) -> DataFrame:
    """``query_id, rank, doc_id, score``: for each query text the ``k`` documents with the highest scores above 0.

    Words are runs of digits, Latin letters and non-ASCII characters with A-Z
    lower-cased; a query's repeated words count once. A word that few documents
    hold weighs more, its repetitions in a document add less and less, and long
    documents need more of them. Equal scores are ranked by id.

    Null texts and texts without words match nothing. Rows without an id take no
    part. Repeated documents are ranked one by one; a query that repeats with
    the same text is answered once. Either table may be empty; other columns are ignored.
    """
    spark = documents.sparkSession
    asked = queries.select(F.col(query_id).alias("_id"), F.col(text).alias("_text")).where("_id is not null and _text is not null").distinct()
    asked = stored(asked.withColumn("_query", F.monotonically_increasing_id()), "search-queries")
    words = stored(asked.select("_query", "_text").mapInArrow(_query_words, "_query long, word long").distinct(), "search-words")
    flags = np.zeros(FILTER_SIZE, dtype=bool)
    places = words.select(F.pmod("word", F.lit(FILTER_SIZE)).cast("int").alias("at")).distinct()
    flags[places.toArrow().column("at").to_numpy()] = True  # at most FILTER_SIZE numbers

    source = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("_text")).where("doc_id is not null")
    index = stored(source.mapInArrow(_index(spark.sparkContext.broadcast(flags)), _SHARD), "search-shards")
    n_texts, n_words = index.agg(F.coalesce(F.sum("n_documents"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holding = index.select(F.inline("words")).groupBy("word").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_texts + 2) / (2 * F.col("df") + 1)))
    turns = -(-words.count() // WORDS_AT_ONCE) or 1
    weighted = words.join(holding, "word").groupBy("_query").agg(F.sort_array(F.collect_list(F.struct("word", weight.alias("w")))).alias("words"))
    weighted = stored(weighted.select("_query", "words.word", "words.w", F.pmod(F.xxhash64("_query"), F.lit(turns)).alias("turn")), "search-weights")

    found = None
    for turn in range(turns):
        some = weighted.where(F.col("turn") == turn).toArrow().to_pylist()
        some = [(r["_query"], np.array(r["word"], np.int64), np.array(r["w"], np.int64)) for r in some]
        part = index.mapInArrow(_answer(spark.sparkContext.broadcast(some), k, n_texts, n_words), "_query long, doc_id long, score long")
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("_query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("_query", F.col("_id").alias(query_id)), "_query").select(query_id, "rank", "doc_id", "score")
