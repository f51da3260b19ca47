"""Turn stated probabilities into chances of being right, by isotonic regression that is spread over the cluster.

Neighbouring groups whose accuracies fall are pooled. Pooling may go in any
order, so every range of confidences is pooled in its own task first, and only
the steps that remain meet in one task per run.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pooled(groups: list[tuple[int, int]]) -> list[int]:
    """The step of each group (rows, correct ones), in order of confidence, after pooling all that fall."""
    steps: list[list[int]] = []  # rows, correct rows, groups
    for rows, correct in groups:
        steps.append([rows, correct, 1])
        while len(steps) > 1 and steps[-2][1] * steps[-1][0] > steps[-1][1] * steps[-2][0]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last, strict=True)]
    return [i for i, step in enumerate(steps) for _ in range(step[2])]


def _pool_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the steps of each run within a sorted partition by their lowest confidence."""
    for batch in batches:  # a batch is a range of its own
        frame = batch.to_pandas()
        for _, run in frame.groupby("run_id", sort=False):
            step = pd.Series(pooled(list(zip(run["rows"].tolist(), run["correct"].tolist(), strict=True))), index=run.index)
            yield pa.RecordBatch.from_pandas(run.assign(step=run["confidence"].groupby(step).transform("first")), preserve_index=False)


def _pool_run(steps: pd.DataFrame) -> pd.DataFrame:
    steps = steps.sort_values("step")
    block = pd.Series(pooled(list(zip(steps["rows"].tolist(), steps["correct"].tolist(), strict=True))), index=steps.index)
    total = steps[["rows", "correct"]].groupby(block).transform("sum")
    return steps[["run_id", "step"]].assign(calibrated=total["correct"] / total["rows"])


def confidence_groups(scores: DataFrame) -> DataFrame:
    """``run_id, confidence, rows, correct``: scored rows by run and the largest probability they state.

    Rows without label, prediction or a list of finite probabilities are left out.
    """
    usable = F.col("label").isNotNull() & F.col("prediction").isNotNull() & (F.size("probability") > 0)
    finite = F.forall("probability", lambda p: p.isNotNull() & (F.abs(p) < float("inf")))
    right = F.count_if(F.col("label") == F.col("prediction"))
    return scores.where(usable & finite).groupBy("run_id", F.array_max("probability").alias("confidence")).agg(F.count("*").alias("rows"), right.alias("correct"))


def calibrate(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each group with its ``step``, and the mapping ``run_id, step, calibrated``.

    ``calibrated`` never falls as confidence rises and is as close to the groups'
    accuracies as that allows. A later prediction takes the value of the highest
    ``step`` at or below its confidence. The first frame is checkpointed.
    """
    ranged = groups.repartitionByRange("run_id", "confidence").sortWithinPartitions("run_id", "confidence")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in groups.schema)
    stepped = ranged.mapInArrow(_pool_ranges, f"{schema}, step double").checkpoint()
    steps = stepped.groupBy("run_id", "step").agg(F.sum("rows").alias("rows"), F.sum("correct").alias("correct"))
    return stepped, steps.groupBy("run_id").applyInPandas(_pool_run, "run_id long, step double, calibrated double")
