"""Deal linked rows to shards of equal row counts so that few links are cut.

Balanced label propagation: rows start in shards by hash. In every round, joins
tell each row where the rows it is linked with are, and rows move to the shard
that has most of them, as far as quotas allow: a shard takes as many rows as
leave it in the same round, and those it has room for. Rows without links fill
up the shards at the end, so that all counts are at most one apart.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.llm.tables import remove_stored, stored
from kinetiq.operators.ranking import ordered_index

ROUNDS = 8
#: A quota is filled in this many steps squared; rows of one link are in neighbouring steps.
_STEPS = 8


def _cycle(wanted: np.ndarray) -> list[int]:
    """Shards of which each has rows that want to go to the next, and the last to the first; empty if there are none."""
    alive = np.ones(len(wanted), dtype=bool)
    while (stuck := alive & ~(wanted[:, alive] > 0).any(1)).any():
        alive &= ~stuck
    walk = np.flatnonzero(alive)[:1].tolist()
    while walk:
        after = int(np.flatnonzero(alive & (wanted[walk[-1]] > 0))[0])
        if after in walk:
            return walk[walk.index(after) :]
        walk.append(after)
    return walk


def quotas(wanted: np.ndarray, free: np.ndarray) -> np.ndarray:
    """How many of the ``wanted`` moves (from, to) may be made so that no shard gains more rows than it has room for."""
    left, free = wanted - np.minimum(wanted, wanted.T), free.copy()  # exchanges between two shards
    while cycle := _cycle(left):
        at = cycle, cycle[1:] + cycle[:1]
        left[at] -= left[at].min()
    while (takes := np.minimum(left, free)).any():
        start, to = np.unravel_index(takes.argmax(), takes.shape)
        n = takes[start, to]
        left[start, to] -= n
        free[to] -= n
        free[start] += n
    return wanted - left


def _propagate(rows: DataFrame, edges: DataFrame | None, shards: int, capacity: int, rounds: int) -> DataFrame:
    """Move linked rows (``_row, _link, shard``) towards the shards of the rows they are linked with."""
    spark = rows.sparkSession
    for turn in range(rounds):
        load = dict(rows.groupBy("shard").count().collect())
        here = rows.groupBy("_link", "shard").agg(F.count("*").alias("n"))
        if edges is not None:
            beside = edges.join(here.withColumnRenamed("_link", "b"), "b").select(F.col("a").alias("_link"), "shard", "n")
            here = here.unionAll(beside).groupBy("_link", "shard").agg(F.sum("n").alias("n"))
        rank = F.struct("n", F.xxhash64("_link", "shard", F.lit(turn)).alias("h"), F.col("shard").alias("s"))
        places = here.groupBy("_link").agg(F.sort_array(F.collect_list(rank), asc=False).alias("places"))  # one entry a shard at most
        places = stored(places, "shard-places")  # a plain table, so that Spark can split a link with very many rows
        best = F.filter("places", lambda p: (p.n < capacity) | (p.s == F.col("shard")))[0].s  # a full shard's link goes on elsewhere
        step = F.pmod(F.xxhash64("_link"), F.lit(_STEPS)) * _STEPS + F.pmod(F.xxhash64("_row"), F.lit(_STEPS))
        wishes = rows.join(places, "_link").select("_row", "_link", "shard", F.coalesce(best, "shard").alias("to"), step.cast("int").alias("step"))
        wishes = stored(wishes, "shard-wishes")
        demand = np.zeros((shards, shards, _STEPS**2), dtype=np.int64)
        for start, to, at, n in wishes.where("to != shard").groupBy("shard", "to", "step").count().collect():  # at most one row a cell
            demand[start, to, at] = n
        free = np.array([max(0, capacity - load.get(s, 0)) for s in range(shards)])
        allowed = quotas(demand.sum(2), free)
        until = (np.cumsum(demand, axis=2) <= allowed[:, :, None]).sum(2) * (allowed > 0)
        if not until.any():
            remove_stored(spark, wishes, places)
            break
        limit = F.element_at(F.array(*[F.lit(int(u)) for u in until.ravel()]), F.col("shard") * shards + F.col("to") + 1)
        moved = F.when((F.col("to") != F.col("shard")) & (F.col("step") < limit), F.col("to")).otherwise(F.col("shard"))
        moved = stored(wishes.select("_row", "_link", moved.alias("shard")), "shard-rows")
        remove_stored(spark, wishes, places)
        rows = moved
    return rows


def balanced_shards(documents: DataFrame, link: str, shards: int, rounds: int = ROUNDS, edges: DataFrame | None = None) -> DataFrame:
    """``documents`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps within a shard).

    Rows with equal values in ``link`` (a long) are linked; a null links with
    nothing. ``edges`` links rows of different values too: each of its rows names
    two values of ``link`` in the long columns ``a`` and ``b``; nulls, loops and
    repeated edges change nothing. Links with more rows than a shard may hold are spread over several.
    Shards' row counts are at most one apart. Repeated rows are dealt like others.
    Columns that are named ``shard`` or ``slot`` already are replaced.
    """
    kept = [c for c in documents.columns if c not in ("shard", "slot")]
    rows = documents.withColumn("_row", F.monotonically_increasing_id()).withColumn("_link", F.col(link))
    rows = stored(rows, "shard-input")
    total = rows.count()
    size = [total // shards + (s < total % shards) for s in range(shards)]
    start = F.pmod(F.xxhash64("_row"), F.lit(shards)).cast("int").alias("shard")
    several = rows.where("_link is not null").groupBy("_link").count().where("count > 1").select("_link")
    if edges is not None:
        edges = edges.select("a", "b").where("a != b")
        edges = stored(edges.unionAll(edges.select("b", "a")).distinct(), "shard-edges")
        several = several.unionAll(edges.select("a")).distinct()
    linked = stored(rows.select("_row", "_link").join(several, "_link").select("_row", "_link", start), "shard-rows")
    moved = _propagate(linked, edges, shards, total // shards, rounds).select("_row", F.col("shard").alias("_moved"))
    dealt = rows.join(moved, "_row", "left")
    dealt = dealt.withColumn("_from", F.coalesce("_moved", start)).withColumn("_single", F.col("_moved").isNull()).drop("_moved")

    # Rows without links come last in each shard; those beyond its size go where rows are missing.
    placed = ordered_index(dealt, ["_from", "_single", "_link", "_row"], "_at")
    have = dict(placed.groupBy("_from").count().collect())
    first, over, gap, table, gaps = 0, 0, 0, [], []
    for s in range(shards):
        n = have.get(s, 0)
        table.append((first, size[s], over))
        if n < size[s]:
            gaps.append((gap, s, n))
            gap += size[s] - n
        first += n
        over += max(0, n - size[s])
    of = lambda i: F.element_at(F.array(*[F.lit(t[i]).cast("long") for t in table]), F.col("_from") + 1)
    at = F.col("_at") - of(0)
    surplus = of(2) + at - of(1)
    shard, slot = F.col("_from"), at
    for before, s, n in gaps:  # the last gap that begins at or before a surplus row's number takes it
        takes = (at >= of(1)) & (surplus >= before)
        shard = F.when(takes, F.lit(s)).otherwise(shard)
        slot = F.when(takes, surplus - before + n).otherwise(slot)
    return placed.select(*kept, shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))
