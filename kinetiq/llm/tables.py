"""Row keys, stored intermediate tables and joins that leave most texts where they are."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetiq.session import fresh_dir

#: Bits of the broadcast key filter: 2 MB, whatever the number of keys.
FILTER_BITS = 1 << 24
#: Bytes of one Arrow batch; Spark's default of 64 MB is much for tasks that hold several batches of text at once.
BATCH_BYTES = 1 << 20
_SLOT = 1 << 15  # bits in one value of bitmap_construct_agg


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    Later stages then start from files, so a lost executor costs only its own
    running tasks and no stage before this one runs twice. Also limits the
    session's Arrow batches to ``BATCH_BYTES``, which bounds the memory of the
    operators' Python workers.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    path = fresh_dir(df.sparkSession, purpose)
    if _inner:
        _inner[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Paths that ``stored`` wrote within each running call of ``settled``.
_inner: list[list[str]] = []


def _remove(spark: SparkSession, folders: set[str]) -> None:
    jvm = spark.sparkContext._jvm
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def remove_stored(spark: SparkSession, *tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` wrote in this run and that nothing reads any more."""
    for table in tables:
        _remove(spark, {f.rsplit("/", 1)[0] for f in table.inputFiles()})


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now: it does so when their owners are collected as garbage."""
    spark.sparkContext._jvm.System.gc()


def settled(spark: SparkSession, make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Store the table that ``make`` returns, then delete all that was stored while making it."""
    _inner.append([])
    try:
        out = make()
        inner = _inner.pop()
        _inner.append([])
        result = stored(out, purpose)
    finally:
        written = _inner.pop()
    if _inner:
        _inner[-1] += written
    _remove(spark, set(inner))
    free_shuffles(spark)
    return result


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content; rows that agree in all these columns share it."""
    return F.xxhash64(*columns)


def _marked(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add ``_maybe``: false only where ``key`` is surely not among ``keys``.

    The keys become a bitmap of fixed size, which is broadcast. With very many
    keys most bits are set and the mark only stops saving work.
    """
    at = F.pmod(F.col(key), F.lit(FILTER_BITS))
    slot, place = (at / _SLOT).cast("int"), (at % _SLOT).cast("int")
    bits = keys.groupBy(slot.alias("_slot")).agg(F.bitmap_construct_agg(place.cast("long")).alias("_bits"))
    byte = F.expr(f"substring(_bits, cast(pmod(`{key}`, {FILTER_BITS}) % {_SLOT} div 8 as int) + 1, 1)")
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    shift = F.expr(f"cast(pmod(`{key}`, {FILTER_BITS}) % 8 as int)")
    mask = F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), shift + 1)
    return (
        df.join(F.broadcast(bits), slot == F.col("_slot"), "left")
        .withColumn("_maybe", F.coalesce(value.bitwiseAND(mask) != 0, F.lit(False)))
        .drop("_slot", "_bits")
    )


def key_flags(keys: DataFrame, key: str, least: int = 1 << 20, most: int = 1 << 28) -> np.ndarray:
    """A filter of the long column ``key``: a bit for each value's remainder, in bytes.

    It has about 16 bits a key, so that few others pass, but never more than
    ``most`` (32 MB): beyond 16 million keys more of the others pass.
    """
    bits = min(most, max(least, 1 << (16 * keys.count()).bit_length()))
    at = F.pmod(F.col(key), F.lit(bits))
    rows = keys.groupBy((at / _SLOT).cast("int").alias("slot")).agg(F.bitmap_construct_agg((at % _SLOT).cast("long")).alias("bits"))
    flags = np.zeros((bits // _SLOT, _SLOT // 8), dtype=np.uint8)
    for row in rows.toLocalIterator():
        flags[row["slot"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return flags.ravel()


def flagged(flags: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit keys may be among those of ``key_flags``."""
    at = keys & np.uint64(8 * len(flags) - 1)
    return (flags[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) != 0


def rows_with_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` joined with ``keys`` on the long column ``key``; other rows are not shuffled."""
    near = _marked(df, keys.select(key), key).where("_maybe").drop("_maybe")
    return near.join(keys, key)


def rows_without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``keys``; only rows that might have such a key are shuffled."""
    marked = _marked(df, keys.select(key), key)
    near = marked.where("_maybe").join(keys.select(key).distinct(), key, "left_anti")
    return marked.where("not _maybe").unionByName(near).drop("_maybe")
