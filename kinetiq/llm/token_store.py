"""Token ids of a corpus in raw binary files, with constant-time access by document id.

Payload files hold nothing but ids, 2 or 4 bytes each (little-endian), in
ascending document order across files. The index maps a document's key to its
place: keys are dealt to buckets by hash, and each bucket has a minimal perfect
hash function, that is, levels of bits in which every key owns exactly one. The
rank of that bit is the key's slot in arrays of fingerprint, file, offset and
length. The fingerprint tells keys that are not in the store.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from unicodedata import category, is_normalized

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetiq.llm.ngram_join import whole_groups
from kinetiq.llm.tables import stored
from kinetiq.llm.words import blocks, mix
from kinetiq.session import fresh_dir

#: Keys per bucket of the index, on average.
BUCKET_KEYS = 1 << 15
#: Distinct words whose ids a Python worker remembers: up to about 250 MB.
CACHED_WORDS = 1_200_000
#: A point or comma beside other punctuation, with which it forms one piece.
_CROWDED = re.compile(r"[.,](?:(?=[^\w\s]|_)|(?<=[^\w\s].)|(?<=_.))")
_LEVELS = 60


class _ByteLetters(dict):
    """How byte-level tokenizers write a character: one letter for each of its bytes."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        pieces = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        return self.setdefault(code, "".join(text for text, _ in pieces))


class WordIds(dict):
    """The ids of words as bytes, encoded when first asked for."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.letters = _ByteLetters()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text from the tokenizer itself."""
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and (word.isascii() or is_normalized("NFC", word)) and word == word.lower():
            # Composed, lower-case letters alone need only the tokenizer's model.
            letters = word if word.isascii() else word.translate(self.letters)
            ids = array(self.code, [t.id for t in self.model.tokenize(letters)]).tobytes()
        else:
            ids = self.encode(word)
        self[word] = ids
        return ids


class WordCache:
    """Encodes texts with a ``tokenizers`` file, remembering the ids of words where that gives the same ids.

    It does for byte-level tokenizers that drop white space and case and set
    punctuation apart. A few probes decide that; any other tokenizer encodes
    whole texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.known = WordIds(path)
        self.dtype = np.dtype("<u2" if self.known.code == "H" else "<u4")
        self.control = {t.content.lower() for t in self.known.tokenizer.get_added_tokens_decoder().values()} | {"<|"}
        probes = [("The cat\n\t sat", "the", "cat", "sat"), ("Ab, éß9. x", "ab", ",", "éß", "9", ".", "x"), ("it's  a-b", "it's", "a-b")]
        self.by_word = all(self.known.encode(whole) == b"".join(map(self.known.__getitem__, parts)) for whole, *parts in probes)

    def _as_written(self, text: str, low: str) -> bool:
        """Whether lower-casing first may change the ids: it can complete a control token, or a letter that a mark joins."""
        return any(t in low for t in self.control) or (not text.isascii() and any(category(c)[0] == "M" for c in set(text)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; null is empty."""
        if not self.by_word:
            return [self.known.encode(t or "") for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
            self.known[""] = b""
        out, ids = [], self.known.__getitem__
        for text in texts:
            text = text or ""
            low = text.lower()
            if self._as_written(text, low):
                out.append(self.known.encode(text))
                continue
            # Texts with characters that change with their place in a word, or into several, are left as they are.
            simple = len(low) == len(text) and "Σ" not in text
            text = (low if simple else text).replace("\n", " ").replace("\t", " ").replace("\r", " ")
            if simple and not _CROWDED.search(text):
                text = text.replace(".", " . ").replace(",", " , ")
            out.append(b"".join(map(ids, text.split(" "))))
        return out


_caches: dict[str, WordCache] = {}


def word_cache(path: str) -> WordCache:
    """The cache of this Python worker, which lives on from task to task."""
    if path not in _caches:
        _caches[path] = WordCache(path)
    return _caches[path]


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store behind a path or URI as Spark writes it, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _writer(tokenizer: str, folder: str, end_id: int) -> Callable:
    """Write the ids of a partition, sorted by document, to one new file; one row per document says where they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(tokenizer)
        store, root = file_system(folder)
        # A repeated task writes another file; the rows that Spark keeps name the file they belong to.
        name, at, last, copy, out = f"{uuid.uuid4().hex}.ids", 0, object(), 0, None
        end, width = np.array([end_id], dtype=cache.dtype).tobytes(), cache.dtype.itemsize
        try:
            for batch in blocks(batches, "text"):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}")
                rows = []
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), cache.encode(batch.column("text").to_pylist()), strict=True):
                    copy = copy + 1 if doc_id == last else 0
                    last = doc_id
                    out.write(ids + end)
                    size = len(ids) // width + 1
                    rows.append((doc_id, copy, name, at, size, width))
                    at += size
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PLACE_TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, _PLACE)
        finally:
            if out is not None:
                out.close()

    return run


_PLACE = ["doc_id", "copy", "file", "offset", "n_tokens", "width"]
_PLACE_TYPES = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int32()]


def _place(key: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(key + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Levels of flags in which each of the distinct 64-bit keys owns one flag.

    A key takes its place in the first level where no other key wants it.
    """
    levels: list[np.ndarray] = []
    while len(keys):
        if len(levels) == _LEVELS:
            raise ValueError("two documents have the same key")
        size = len(keys) * 3 // 2 + 1
        at = _place(keys, len(levels), size)
        wanted = np.bincount(at, minlength=size)
        levels.append(wanted == 1)
        keys = keys[wanted[at] != 1]
    return levels


def slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key, from 0; -1 for keys that surely have none. An unknown key may get any slot."""
    out = np.full(len(keys), -1, dtype=np.int64)
    before = 0
    for i, flags in enumerate(levels):
        rest = np.flatnonzero(out < 0)
        at = _place(keys[rest], i, len(flags))
        hit = flags[at]
        out[rest[hit]] = before + np.cumsum(flags)[at[hit]] - 1
        before += int(flags.sum())
    return out


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return mix(keys ^ np.uint64(0x5BF03635)).astype(np.uint32)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "bucket"):
        keys = table.column("key").to_numpy().view(np.uint64)
        levels = perfect_hash(keys)
        order = np.argsort(slots(levels, keys))
        table = table.take(pa.array(order))
        yield pa.RecordBatch.from_pydict(
            {
                "bucket": pa.array([table.column("bucket")[0].as_py()], pa.int64()),
                "levels": pa.array([[np.packbits(x).tobytes() for x in levels]], pa.list_(pa.binary())),
                "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int32())),
                "fingerprints": pa.array([_fingerprint(keys[order]).tobytes()]),
                **{c: pa.array([table.column(c).to_pylist()], pa.list_(table.schema.field(c).type)) for c in _PLACE[2:]},
            }
        )


_INDEX = (
    "bucket long, levels array<binary>, sizes array<int>, fingerprints binary, "
    "file array<string>, offset array<long>, n_tokens array<long>, width array<int>"
)


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            levels = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for b, n in zip(row["levels"], row["sizes"], strict=True)]
            keys = np.array([k["key"] for k in row["keys"]], dtype=np.int64).view(np.uint64)
            slot = slots(levels, keys)
            known = (slot >= 0) & (np.frombuffer(row["fingerprints"], np.uint32)[slot] == _fingerprint(keys))
            found = [(k["doc_id"], k["copy"], *(row[c][s] for c in _PLACE[2:])) for k, s, ok in zip(row["keys"], slot, known, strict=True) if ok]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), _PLACE_TYPES, strict=True)], _PLACE)


def _fetch(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        name, source = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # bounds what is held at once
                part, ids = batch.slice(at, 256), []
                for file, offset, n, width in zip(*(part.column(c).to_pylist() for c in _PLACE[2:]), strict=True):
                    if file != name:
                        name, source = file, store.open_input_file(f"{root}/{file}")
                    ids.append(np.frombuffer(source.read_at(n * width, offset * width), f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "copy", "file", "offset")), pa.array(ids, pa.binary())], ["doc_id", "copy", "file", "offset", "ids"])

    return run


@dataclass(frozen=True)
class TokenStore:
    """A written store: its payload ``folder``, its ``index`` table with ``buckets`` rows, and each file's first id in ``starts``."""

    folder: str
    index: DataFrame
    buckets: int
    starts: DataFrame

    def keyed(self, documents: DataFrame) -> DataFrame:
        """Add ``key`` and ``bucket`` to rows of ``doc_id, copy``."""
        return documents.withColumn("key", _key()).withColumn("bucket", F.pmod("key", F.lit(self.buckets)))

    def read(self, documents: DataFrame) -> DataFrame:
        """Look up distinct rows of ``doc_id, copy``: ``start`` (ids of all documents before) and ``ids`` (4 bytes each).

        Rows that are not in the store are left out.
        """
        keys = self.keyed(documents.select("doc_id", "copy")).groupBy("bucket").agg(F.collect_list(F.struct("key", "doc_id", "copy")).alias("keys"))
        types = "doc_id long, copy int, file string, offset long, n_tokens long, width int"
        places = self.index.join(keys, "bucket").mapInArrow(_look_up, types)
        found = places.repartition("file").sortWithinPartitions("file", "offset")
        found = found.mapInArrow(_fetch(self.folder), "doc_id long, copy int, file string, offset long, ids binary")
        return found.join(self.starts, "file").select("doc_id", "copy", (F.col("first") + F.col("offset")).alias("start"), "ids")


def _key() -> Column:
    return F.xxhash64("doc_id", F.col("doc_id").isNull(), "copy")


def write_token_store(documents: DataFrame, tokenizer: str, end_id: int) -> tuple[TokenStore, DataFrame]:
    """Encode every whole text of ``documents`` (doc_id, text) and write its ids, then ``end_id``.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can
    open. Returns the store and its keys (``doc_id, copy``). Rows that share an
    id are kept apart by ``copy``, from 0; null ids come first and a null text
    is empty. The files lie in the cluster's shared folder.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "token-ids")
    schema = "doc_id long, copy int, file string, offset long, n_tokens long, width int"
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    places = stored(ordered.mapInArrow(_writer(tokenizer, folder, end_id), schema), "token-places")
    files = places.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("least"), F.count("*").alias("rows")).collect()
    first, starts = 0, []
    for f in sorted(files, key=lambda f: (f.least is not None, f.least or 0)):  # one row a task
        starts.append((f.file, first))
        first += f.n
    buckets = max(1, -(-sum(f.rows for f in files) // BUCKET_KEYS))
    store = TokenStore(folder, places, buckets, spark.createDataFrame(starts, "file string, first long"))
    entries = store.keyed(places).drop("doc_id", "copy").repartition("bucket").sortWithinPartitions("bucket")
    index = stored(entries.mapInArrow(_build, _INDEX), "token-index")
    return TokenStore(folder, index, buckets, store.starts), places.select("doc_id", "copy")
