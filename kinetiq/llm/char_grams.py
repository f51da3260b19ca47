"""Hashed character n-grams of whole texts, and a linear classifier on them trained by FTRL."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.llm.words import blocks

#: Features in one row of partial counts.
_CHUNK = 1 << 10

_letters: list[np.ndarray] = []


def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000))
    return _letters[0]


@dataclass(frozen=True)
class CharGrams:
    """Which n-grams to take (``sizes``) and into how many features (``2**bits``) to hash them.

    Texts are lower-cased and everything but letters counts as a space; each
    text is read as if a space stood before it.
    """

    sizes: tuple[int, ...]
    bits: int

    def of(self, texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
        """Per text the feature of every n-gram occurrence, and whether it has a letter."""
        lower = [(t or "").lower() for t in texts]
        codes = np.frombuffer((" " + " ".join(lower) + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        is_letter = letters()[codes]
        codes = np.where(is_letter, codes, np.uint32(32))
        start = np.concatenate([[0], np.cumsum([len(t) + 1 for t in lower])])  # of the space before each text
        hashed = np.zeros(len(codes), dtype=np.uint32)
        found: list[list[np.ndarray]] = [[] for _ in lower]
        for n in range(1, max(self.sizes) + 1):
            m = len(codes) - n + 1
            if m <= 0:
                break
            hashed = (hashed[:m] + codes[n - 1 :] + np.uint32(n)) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
            if n in self.sizes:
                place = (hashed * np.uint32(0x85EBCA77)) >> np.uint32(32 - self.bits)
                for i in range(len(lower)):
                    # Up to the space behind the text, so that word ends count; an empty text has none.
                    end = start[i + 1] + 2 - n if lower[i] else start[i]
                    found[i].append(place[start[i] : max(start[i], end)])
        total = np.concatenate([[0], np.cumsum(is_letter)])
        has_letter = total[start[1:]] > total[start[:-1]]
        return [np.concatenate(f) if f else np.empty(0, np.uint32) for f in found], has_letter


class Distinct:
    """Distinct features of one text after another, without sorting."""

    def __init__(self, bits: int):
        self.last = np.empty(1 << bits, dtype=np.int32)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        order = np.arange(len(features), dtype=np.int32)
        self.last[features] = order
        return features[self.last[features] == order]


def document_frequencies(texts: DataFrame, grams: CharGrams, classes: int) -> np.ndarray:
    """How many rows of each class (column ``y``, from 0) have each feature; the last column counts the rows.

    ``texts`` has ``text`` and ``y``. Every task counts into a table of fixed
    size; the tables are added up in pieces by Spark.
    """
    size = 1 << grams.bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((classes, size + _CHUNK), dtype=np.uint32)
        distinct = Distinct(grams.bits)
        for batch in blocks(batches, "text"):
            labels = batch.column("y").to_pylist()
            for y, features in zip(labels, grams.of(batch.column("text").to_pylist())[0], strict=True):
                table[y, distinct(features)] += 1
                table[y, size] += 1
        pieces = table.reshape(classes, -1, _CHUNK)
        y, piece = np.nonzero(pieces.any(axis=2))
        if len(y):
            yield pa.RecordBatch.from_arrays(
                [pa.array(y), pa.array(piece), pa.array([p.tobytes() for p in pieces[y, piece]], pa.binary())], ["y", "piece", "counts"]
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for y, piece, counts in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                more = np.frombuffer(counts, dtype=np.uint32).astype(np.int64)
                total[y, piece] = total[y, piece] + more if (y, piece) in total else more
        if total:
            y, piece = zip(*total, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(y), pa.array(piece), pa.array([v.tobytes() for v in total.values()])], ["y", "piece", "counts"])

    schema = "y long, piece long, counts binary"
    parts = texts.select("text", "y").mapInArrow(count, schema).repartition("y", "piece").mapInArrow(add, schema)
    out = np.zeros((classes, size + _CHUNK), dtype=np.int64)
    for y, piece, counts in parts.toLocalIterator():
        out[y, piece * _CHUNK : (piece + 1) * _CHUNK] = np.frombuffer(counts, dtype=np.int64)
    return out[:, : size + 1]


def train_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    features: int,
    epochs: int = 4,
    rate: float = 0.5,
    l1: float = 1e-3,
    l2: float = 1e-3,
    seed: int = 0,
) -> np.ndarray:
    """Multinomial logistic regression on sparse examples (features, values, class) by follow the regularised leader.

    Each weight is the closed-form minimum of all its gradients so far plus an
    elastic-net penalty, so weights whose gradients stay within ``l1`` are 0.
    The last feature should be a constant for the intercept.
    """
    z = np.zeros((features, classes))
    n = np.zeros((features, classes))

    def weights(at) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - l1, 0)
        return -np.sign(z[at]) * pull / ((1 + np.sqrt(n[at])) / rate + l2)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in rng.permutation(len(examples)):
            at, value, y = examples[k]
            w = weights(at)
            p = softmax(value @ w)
            p[y] -= 1
            g = value[:, None] * p
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / rate * w
            n[at] = more
    return weights(slice(None))


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def temperature(scores: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the scores that gives held-out classes ``y`` the highest likelihood."""
    if not len(y):
        return 1.0
    choices = np.geomspace(0.05, 20, 120)
    loss = [-np.log(softmax(scores / t)[np.arange(len(y)), y] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def scored_texts(documents: DataFrame, text: str, keep: list[str], score: Callable[[], Callable[[list], tuple]], schema: str) -> DataFrame:
    """The columns ``keep`` and those of ``schema`` for every text; of two with the same name, that of ``schema``.

    ``score()`` is called once a task and returns a function from texts to columns.
    """
    names = [column.split()[0] for column in schema.split(", ")]
    keep = [c for c in keep if c not in names]
    if text in keep:
        texts = documents.select(*keep)
    else:
        text, texts = "_text", documents.select(*keep, F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = score()
        for batch in blocks(batches, text):
            values = scorer(batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *map(pa.array, values)], [*keep, *names])

    kept = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep]
    return texts.mapInArrow(run, ", ".join([*kept, schema]))


def fit_on_sample(sample: DataFrame, example: Callable, classes: int, features: int, calibrate: bool = False, **settings) -> tuple[np.ndarray, float]:
    """Train on a bounded sample (``text, y``) in one task; returns weights and a temperature.

    ``example()`` is called in the task and returns a function from texts to
    (features, values) pairs. With ``calibrate`` every fifth row only serves to
    choose the temperature.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepare, rows = example(), []
        for batch in blocks(batches, "text"):
            y = batch.column("y").to_pylist()
            rows += [(at, value, k) for (at, value), k in zip(prepare(batch.column("text").to_pylist()), y, strict=True)]
        rows.sort(key=lambda r: (r[2], len(r[0]), float(r[1].sum())))  # whatever order the rows arrive in
        aside = rows[2::5] if calibrate else []
        weights = train_ftrl([r for i, r in enumerate(rows) if not calibrate or i % 5 != 2], classes, features, **settings)
        scores = np.array([value @ weights[at] for at, value, _ in aside]).reshape(-1, classes)
        heat = temperature(scores, np.array([y for *_, y in aside], dtype=int))
        yield pa.RecordBatch.from_pydict({"weights": [weights.astype(np.float32).tobytes()], "heat": [heat]})

    row = sample.select("text", "y").repartition(1).mapInArrow(run, "weights binary, heat double").first()
    return np.frombuffer(row.weights, dtype=np.float32).reshape(features, classes), row.heat
