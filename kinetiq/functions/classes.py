"""Expressions that turn class indexes into activity names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_class_index(index: Column, size: Column) -> Column:
    """True when ``index`` is a whole number in ``0 .. size - 1``."""
    return (
        index.isNotNull()
        & (index >= F.lit(0))
        & (index < size.cast("double"))
        & (index == F.floor(index))
    )


def class_name(names: Column, index: Column) -> Column:
    """Element ``index`` (0-based, a double) of ``names``; null when the index is
    null, not whole, outside the list, or the list is null."""
    return F.when(
        is_class_index(index, F.size(names)),
        F.try_element_at(names, (index + F.lit(1)).try_cast("int")),
    )


def class_indexes(k: Column) -> Column:
    """``[0, 1, ..., k-1]`` as an array; empty when ``k`` is 0 or null."""
    return F.when(k > F.lit(0), F.sequence(F.lit(0), k - F.lit(1))).otherwise(
        F.array().cast("array<int>")
    )
