"""Batches of texts of similar length, with the least padding that a number of buckets allows.

Dynamic programming over the histogram of all lengths chooses the bucket
boundaries; inside a bucket, texts are dealt to batches that fill a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetiq.llm.tables import stored
from kinetiq.operators.ranking import ordered_index

BUCKETS = 16
TOKEN_BUDGET = 32_768
#: Binary digits of a length that the histogram tells apart: lengths up to 512 are exact, longer ones to 1/256.
DIGITS = 9


def best_boundaries(longest: np.ndarray, texts: np.ndarray, buckets: int) -> list[int]:
    """The lengths to pad to, ascending, that add the fewest padding tokens over a histogram.

    ``longest`` holds each bin's largest length, ascending, and ``texts`` its
    number of texts. What a bucket costs is its largest length times its texts;
    the tokens themselves are the same for every choice.
    """
    n, count = len(longest), np.concatenate([[0], np.cumsum(texts)]).astype(np.float64)
    if not n:
        return []
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        new[0] = 0
        for end in range(1, n + 1):
            total = cost[:end] + longest[end - 1] * (count[end] - count[:end])
            cut[end] = int(np.argmin(total))
            new[end] = total[cut[end]]
        cost = new
        cuts.append(cut)
    out, end = [], n
    for cut in reversed(cuts):
        if end:
            out.append(int(longest[end - 1]))
            end = int(cut[end])
    return out[::-1]


def length_buckets(
    documents: DataFrame, tokens: Column, keep: tuple[str, ...] = ("doc_id",), buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET
) -> DataFrame:
    """Per row of ``documents``: ``keep``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch``, ``place``.

    ``tokens`` gives a row's number of tokens; null or less than 1 counts as 1.
    A batch holds texts of one bucket and at most ``token_budget`` tokens with
    padding; a text that is longer forms a batch of its own. ``batch`` counts
    from 0 within a bucket and ``place`` from 0 within a batch. Which texts share a batch depends on a
    hash, not on their order. Repeated rows each get a place.
    """
    rows = documents.select(*keep, F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long").alias("n_tokens"))
    rows = stored(rows, "text-lengths")
    step = F.expr(f"shiftleft(1L, greatest(0, length(bin(n_tokens)) - {DIGITS}))")
    bins = rows.groupBy(F.ceil(F.col("n_tokens") / step) * step).agg(F.max("n_tokens").alias("longest"), F.count("*").alias("texts"))
    found = sorted((r.longest, r.texts) for r in bins.select("longest", "texts").collect())  # at most 256 bins per doubling
    longest, texts = (np.array(c, dtype=np.int64) for c in zip(*found, strict=True)) if found else (np.empty(0), np.empty(0))
    bounds = best_boundaries(longest, texts, buckets)
    first, table = 0, []
    for bound in bounds:
        table.append((bound, first, max(1, token_budget // bound)))
        first = int(texts[longest <= bound].sum())
    table = table or [(1, 0, token_budget)]

    bucket = F.size(F.filter(F.array(*[F.lit(b) for b, *_ in table]), lambda b: b < F.col("n_tokens")))
    placed = ordered_index(rows.withColumn("bucket", bucket), ["bucket", F.xxhash64("n_tokens", *keep)], "_at")
    of = lambda i: F.element_at(F.array(*[F.lit(t[i]).cast("long") for t in table]), F.col("bucket") + 1)
    at = F.col("_at") - of(1)
    return placed.select(
        *keep, "n_tokens", "bucket", of(0).alias("padded_length"), F.floor(at / of(2)).alias("batch"), (at % of(2)).cast("int").alias("place")
    )
