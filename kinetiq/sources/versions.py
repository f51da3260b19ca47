"""Folders that change as a whole: every write makes a new version, and readers take the latest complete one.

Where versions add up instead of replacing each other, readers take all complete ones.

A version counts only once it is entered in the folder's list, after all of it
was written. A job lost on the way leaves the earlier version in place, and
nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetiq.sources.storage import path_exists, qualified


def write_version(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Call ``write`` with a new folder under ``path``, then make that folder the current version; returns it."""
    name = uuid.uuid4().hex
    write(f"{path}/{name}")
    _enter(spark, path, name)
    return f"{path}/{name}"


def link_version(spark: SparkSession, path: str, folder: str) -> None:
    """Make ``folder``, complete and wherever it lies, the current version of ``path`` without copying it."""
    _enter(spark, path, qualified(spark, folder))


def _enter(spark: SparkSession, path: str, name: str) -> None:
    entry = spark.createDataFrame([(name, time.time_ns())], "name string, written_at bigint")
    entry.coalesce(1).write.mode("append").parquet(f"{path}/versions")


def _folder(path: str, name: str) -> str:
    return name if "/" in name else f"{path}/{name}"


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, f"{path}/versions/_SUCCESS"):
        return None
    return spark.read.schema("name string, written_at bigint").parquet(f"{path}/versions")


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the latest complete version under ``path``, if there is one."""
    versions = _versions(spark, path)
    return versions and _folder(path, versions.agg(F.max_by("name", "written_at")).first()[0])


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """The folders of all complete versions under ``path``, oldest first."""
    versions = _versions(spark, path)
    return [_folder(path, row.name) for row in versions.orderBy("written_at").collect()] if versions else []


def written_at(spark: SparkSession, path: str) -> datetime | None:
    """When the latest complete version under ``path`` was written (UTC), if there is one."""
    versions = _versions(spark, path)
    return versions and datetime.fromtimestamp(versions.agg(F.max("written_at")).first()[0] / 1e9, UTC)
