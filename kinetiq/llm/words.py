"""Words of whole texts as numpy arrays of 64-bit hashes, for use inside Spark tasks.

Texts arrive as Arrow batches and are read as UTF-8 bytes. A table of 256
flags says which bytes belong to words, so a batch of texts is split and
hashed with a few array operations and no loop over words. Equal words have
equal hashes on every machine; different words collide with a chance of about
2**-56 per pair. Work is cut into blocks of half a megabyte of text, so memory
does not depend on Arrow's batch size; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Word bytes: digits, Latin letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True
#: Word bytes: everything but ASCII white space.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[32, 9, 10, 11, 12, 13]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any bits of the result can serve as a hash."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power(which: str, n: int) -> np.ndarray:
    """Powers 0 to n-1 of the hash base (``up``) or of its inverse modulo 2**64 (``down``)."""
    have = _powers[which]
    if len(have) < n:
        factor = _BASE if which == "up" else pow(_BASE, -1, 1 << 64)
        have = np.full(n, factor, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 2 * BLOCK_BYTES:  # a very long text's table is not kept
            _powers[which] = have
    return have[:n]


@dataclass
class Words:
    """The words of some texts: ``hashes``, their byte range, and each text's first word in ``first``.

    Text ``i`` has words ``first[i]`` to ``first[i + 1]``; ``row`` gives each word's text.
    """

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray
    text_start: np.ndarray

    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words within a text, and the position of each run's first word."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        gram = self.hashes[:n].copy()
        for j in range(1, k):
            gram *= np.uint64(_BASE)
            gram += self.hashes[j : j + n]
        at = np.flatnonzero(self.row[:n] == self.row[k - 1 : k - 1 + n])
        return mix(gram[at] + np.uint64(k)), at


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the byte offset where each begins (with the total last); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Split texts into runs of ``word_bytes``, hashing each word with A-Z lower-cased."""
    data, offsets = utf8(texts)
    inside = word_bytes[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    before[offsets] = False  # a word never continues into the next text
    after[offsets] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data]] * _power("up", len(data)), out=total[1:])
    hashes = mix((total[end] - total[start]) * _power("down", len(data) + 1)[start])
    first = np.searchsorted(start, offsets)
    return Words(hashes, start, end, np.repeat(np.arange(len(texts)), np.diff(first)), first, offsets[:-1])


def blocks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``BLOCK_BYTES`` of text, or one text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            limit = (ends[at - 1] if at else 0) + BLOCK_BYTES
            to = max(at + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as Spark longs."""
    return pa.array(x.view(np.int64))


def lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """Consecutive values as one list per count."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)


def least_in_windows(grams: np.ndarray, at: np.ndarray, row: np.ndarray, width: int) -> np.ndarray:
    """Winnowing: indexes of grams that are the smallest in some window of ``width`` consecutive grams.

    Windows lie within one text (``row`` of each gram). A text with fewer grams
    than ``width`` forms one window. Ties are all kept, so what is chosen
    depends on a window's content alone: two texts that share a span of
    ``width`` grams have a chosen gram in common there.
    """
    n = len(grams)
    if n == 0:
        return np.empty(0, np.int64)
    edge = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1], [True]]))
    length = np.diff(edge)
    # Each text gets room of width-1 largest values behind it, so that windows never mix texts.
    room = width - 1
    to = np.arange(n) + np.repeat(np.arange(len(length)) * room, length)
    padded = np.full(n + len(length) * room, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[to] = grams
    least = padded.copy()
    done = 1
    while done < width:  # minimum over 1, 2, 4 ... then width grams from each place on
        step = min(done, width - done)
        least[:-step] = np.minimum(least[:-step], least[step:])
        done += step
    # A window is whole when it begins at most length - width into its text, or at 0 in a short text.
    place = np.arange(n) - np.repeat(edge[:-1], length)
    whole = place <= np.repeat(np.maximum(length - width, 0), length)
    reach = np.zeros(len(padded), dtype=np.uint64)
    reach[to[whole]] = least[to[whole]]  # 0: no window begins here
    most = reach.copy()
    done = 1
    while done < width:  # the largest of the window minima that cover each place
        step = min(done, width - done)
        most[step:] = np.maximum(most[step:], most[:-step].copy())
        done += step
    return np.flatnonzero(most[to] == grams)
