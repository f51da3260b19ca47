"""Where jobs keep files that outlive one action: models, exports, stream state.

Everything goes under the folder the cluster names in ``spark.checkpoint.dir``,
which must be storage that every executor and the driver share. Only on a
local master, where that is unset, a fresh temporary folder stands in.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job files, from ``spark.checkpoint.dir``."""
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            path = None
    if path:
        path = path.rstrip("/")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(f"{path}/rdd")
        return path
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage that all executors share"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="kinetiq-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_FALLBACK[key] = folder
    return _LOCAL_FALLBACK[key]


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/kinetiq/{purpose}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, purpose: str, key: str) -> str:
    """A path under the shared folder that is the same for the same key."""
    return f"{shared_dir(spark)}/kinetiq/{purpose}/{key}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` writes under the shared folder."""
    shared_dir(spark)
