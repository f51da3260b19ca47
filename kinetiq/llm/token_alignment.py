"""Align the tokens that two tokenizers make of the same texts, and count which tokens go together.

Both tokenizers cover a text's bytes without gaps. In every batch of texts an
as-of join, keyed by document, finds for each token the token of the other side
that covers its first byte. Both directions together are all overlapping
pairs; where the two tokens of a pair end on the same byte, a group ends. Tokens
of one group are linked. Links of all texts are then counted by Spark, so that
every text can be told how usual its links are.

The first tokenizer is a byte-level one (a ``tokenizers`` file), the second a
sentencepiece model.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.llm.tables import remove_stored, stored
from kinetiq.llm.words import blocks, lists

#: How byte-level tokenizers cut a text before they merge bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Groups with more links are counted by their different tokens; one text may never align between its ends.
LARGE_GROUP = 1 << 10
#: Different links up to this number (64 MB) are sent to all executors; more are joined by a shuffle.
BROADCAST_LINKS = 1 << 21

_LINKS = "array<struct<a:int,b:int,n:long>>"


class ByteLevel:
    """Ids of a byte-level tokenizer file, with the strings of its control tokens taken as plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["id"] for t in spec["added_tokens"]}
        vocabulary = {text: i for text, i in spec["model"]["vocab"].items() if i not in special}
        merged = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
        first = len(vocabulary) - len(merged)
        cut = spec["pre_tokenizer"] or {}
        plain = spec["normalizer"] is None and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
        if not plain or any(vocabulary[m.replace(" ", "")] != i for i, m in enumerate(merged, first)):
            raise ValueError(f"{path} is no byte-level tokenizer whose ids follow its merges")
        # Visible characters stand for their own byte, the others for 256 and up in order.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        ranks = {bytes(byte[c] for c in text): i for text, i in vocabulary.items()}
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        self.encoding = tiktoken.Encoding("byte level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(" " + text)


class SentencePieces:
    """Ids of a sentencepiece model, which itself puts a space before a text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        every = range(self.model.vocab_size())
        self.pieces = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(every, map(self.model.id_to_piece, every), strict=True)
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


def encoded(tokenizer: ByteLevel | SentencePieces, text: str) -> bytes:
    """The ids of a space and the text as 32-bit numbers; none if the tokens' bytes differ from these."""
    ids = tokenizer.encode(text)
    same = b"".join(map(tokenizer.pieces.__getitem__, ids)) == b" " + text.encode()
    return array("i", ids).tobytes() if same else b""


class Side:
    """The tokens of some texts end to end: ids, first and last byte, and each one's text."""

    def __init__(self, ids: list[bytes], size: np.ndarray):
        self.count = np.array([len(x) // 4 for x in ids], dtype=np.int64)
        self.ids = np.frombuffer(b"".join(ids), dtype=np.int32).astype(np.int64)
        self.end = np.cumsum(size[self.ids])
        self.start = self.end - size[self.ids]
        self.doc = np.repeat(np.arange(len(ids)), self.count)

    def table(self, name: str) -> pd.DataFrame:
        return pd.DataFrame({"at": self.start, "doc": self.doc, name: np.arange(len(self.ids))})


def common_ends(a: Side, b: Side) -> np.ndarray:
    """The byte offsets at which tokens of both sides end."""
    left, right = a.table("a"), b.table("b")
    pairs = pd.concat([pd.merge_asof(left, right, on="at", by="doc"), pd.merge_asof(right, left, on="at", by="doc")])
    x, y = pairs["a"].to_numpy(), pairs["b"].to_numpy()
    ends = a.end[x]
    marked = np.zeros(ends.max(initial=0) + 1, dtype=bool)
    marked[ends[ends == b.end[y]]] = True
    return np.flatnonzero(marked)


def _weighted_unique(key: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(key, kind="stable")
    key, n = key[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
    return key[first], np.add.reduceat(n, first) if len(first) else n


def linked(a: Side, b: Side, size_a: np.ndarray, size_b: np.ndarray, width: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Every text's different links as keys (text, id, id), with how often each occurs; ``size_*`` are tokens per group."""
    first_a, first_b, links = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b, size_a * size_b
    small = links <= LARGE_GROUP
    each = np.repeat(np.where(small, size_b, 0), size_a)  # partners of each token
    x = np.repeat(np.arange(len(a.ids)), each)
    y = np.arange(len(x)) - np.repeat(np.cumsum(each) - each, each) + np.repeat(np.repeat(first_b, size_a), each)
    keys, counts = [(a.doc[x] * width[0] + a.ids[x]) * width[1] + b.ids[y]], [np.ones(len(x), dtype=np.int64)]
    for g in np.flatnonzero(~small):
        at, to = first_a[g], first_b[g]
        ours, n = np.unique(a.ids[at : at + size_a[g]], return_counts=True)
        theirs, m = np.unique(b.ids[to : to + size_b[g]], return_counts=True)
        keys.append((((a.doc[at] * width[0] + ours) * width[1])[:, None] + theirs).ravel())
        counts.append((n[:, None] * m).ravel())
    return _weighted_unique(np.concatenate(keys), np.concatenate(counts))


def group_texts(a: Side, b: Side, size_a: np.ndarray, size_b: np.ndarray, names: list[str], width: int) -> list[str]:
    """Every text's groups written as ``a1,a2|b1;a3|b2,b3``."""
    codes = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
    last_a, last_b = np.zeros(len(a.ids), dtype=np.int64), np.zeros(len(b.ids), dtype=np.int64)
    last_a[np.cumsum(size_a) - 1] = last_b[np.cumsum(size_b) - 1] = 1
    codes[np.arange(len(a.ids)) + np.repeat(np.cumsum(size_b) - size_b, size_a)] = 2 * a.ids + last_a
    codes[np.arange(len(b.ids)) + np.repeat(np.cumsum(size_a), size_b)] = 2 * (b.ids + width) + last_b
    codes, edge, name = codes.tolist(), [0, *np.cumsum(a.count + b.count).tolist()], names.__getitem__
    return ["".join(map(name, codes[i:j]))[:-1] for i, j in zip(edge, edge[1:], strict=False)]


_tokenizers: dict[tuple[str, str], tuple[ByteLevel, SentencePieces, list[str]]] = {}


def _loaded(first: str, second: str) -> tuple[ByteLevel, SentencePieces, list[str]]:
    """Both tokenizers and their ids as written in groups; they stay in the Python worker from task to task."""
    if (first, second) not in _tokenizers:
        a, b = ByteLevel(first), SentencePieces(second)
        names = [f"{i}{c}" for i in range(len(a.pieces)) for c in ",|"] + [f"{i}{c}" for i in range(len(b.pieces)) for c in ",;"]
        _tokenizers[first, second] = a, b, names
    return _tokenizers[first, second]


def _align(first: str, second: str, keep: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two, names = _loaded(first, second)
        width, sizes = (len(one.pieces), len(two.pieces)), [np.array([len(p) for p in t.pieces]) for t in (one, two)]
        for batch in blocks(batches, "_text"):
            texts = batch.column("_text").to_pylist()
            ids = [(encoded(one, t), encoded(two, t)) if t else (b"", b"") for t in texts]
            at = [i for i, both in enumerate(ids) if all(both)]
            a, b = (Side([ids[i][side] for i in at], sizes[side]) for side in (0, 1))
            ends = common_ends(a, b)
            size_a, size_b = (np.diff(np.searchsorted(s.end, ends, side="right"), prepend=0) for s in (a, b))
            doc = a.doc[np.cumsum(size_a) - 1]
            keys, counts = linked(a, b, size_a, size_b, width)
            pair = keys % (width[0] * width[1])
            columns = [pa.array(pair // width[1], pa.int32()), pa.array(pair % width[1], pa.int32()), pa.array(counts)]

            def spread(values: np.ndarray, at: list[int] = at, n: int = len(texts)) -> np.ndarray:
                out = np.zeros(n, dtype=np.int64)
                out[at] = values
                return out

            groups = [""] * len(texts)
            for i, text in zip(at, group_texts(a, b, size_a, size_b, names, width[0]), strict=True):
                groups[i] = text
            per_text = [a.count, b.count, np.bincount(doc, minlength=len(at))]
            links = lists(pa.StructArray.from_arrays(columns, ["a", "b", "n"]), spread(np.bincount(keys // (width[0] * width[1]), minlength=len(at))))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), *(pa.array(spread(v)) for v in per_text), pa.array(groups), links], [*keep, "n_a", "n_b", "n_groups", "groups", "links"]
            )

    return run


def token_alignment(documents: DataFrame, first: str, second: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row of ``documents``: the columns ``keep``, ``n_a``, ``n_b``, ``n_groups``, ``groups``, ``links``.

    ``n_a`` and ``n_b`` count the tokens that the byte-level tokenizer file
    ``first`` and the sentencepiece model ``second`` make of a space and the
    text. Groups are the shortest runs of tokens that cover the same bytes,
    written as ``a1,a2|b1;a3|b2,b3`` in ``groups``. ``links`` holds each
    different pair of ids of one group and its number of occurrences.

    Null and empty texts, and texts that the second tokenizer does not give back
    unchanged, have no tokens: zeros, an empty string and no links. Strings of
    control tokens are plain text. Repeated rows are aligned one by one.
    """
    shape = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep)
    source = documents.select(*keep, F.col(text).alias("_text"))
    return source.mapInArrow(_align(first, second, list(keep)), f"{shape}, n_a long, n_b long, n_groups long, groups string, links {_LINKS}")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, texts, best``: in how many rows of ``aligned`` two ids are linked, and whether no other partner of ``a`` has more."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("texts"))
    counts = stored(counts, "token-links")
    most = counts.groupBy("a").agg(F.max("texts").alias("most"))
    return counts.join(most, "a").select("a", "b", "texts", (F.col("texts") == F.col("most")).alias("best"))


def usual_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` without its links, but with ``n_links``, ``n_best`` (links to the first id's most usual partner) and ``count_sum``."""
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-rows")
    known = stored(counts, "token-link-counts")
    if known.count() <= BROADCAST_LINKS:
        known = F.broadcast(known)
    summed = (
        rows.select("_row", F.inline("links"))
        .join(known, ["a", "b"])
        .groupBy("_row")
        .agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("texts")).alias("count_sum"))
    )
    totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return rows.join(summed, "_row", "left").select(*(c for c in aligned.columns if c != "links"), *totals)
