"""Repeatable pseudo-random numbers derived from row content.

A seeded ``randomSplit`` changes with partitioning and row order. Hashing the
row's own values instead gives every row the same number in every run, on any
cluster layout, and gives identical rows the same number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def unit_hash(salt: str, cols: Sequence[Column | str]) -> Column:
    """A number in [0, 1) from a 64-bit hash of ``salt`` and the columns.

    Different salts give independent numbers for the same row.
    """
    if all(isinstance(c, str) for c in cols):
        args = ", ".join("`" + c.replace("`", "``") + "`" for c in cols)
        h = F.expr(f"xxhash64('{salt}', {args})")
    else:
        h = F.xxhash64(F.lit(salt), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def vector_digest(features: Column | str) -> Column:
    """A 128-bit digest of a feature array, for counting distinct vectors without shuffling them.

    Each element is hashed as (is null, value): Spark's hash skips null
    elements, so the flag keeps null positions apart. Adding 0.0 turns -0.0
    into 0.0 (equal values hash alike, as they group alike); NaNs hash alike
    because hashing uses their canonical bit pattern. Two differently salted
    64-bit hashes make a collision between different vectors vanishingly
    unlikely.
    """
    arr = F.col(features) if isinstance(features, str) else features
    normalized = F.transform(
        arr, lambda x: F.struct(x.isNull().alias("n"), F.coalesce(x + F.lit(0.0), F.lit(0.0)).alias("v"))
    )
    return F.struct(
        F.xxhash64(F.lit("kinetiq-vector-a"), normalized).alias("a"),
        F.xxhash64(F.lit("kinetiq-vector-b"), normalized).alias("b"),
    )
