"""File-system checks through Hadoop's FileSystem API, so any shared store works."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when something exists at ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` in full, with its file system, so that it can be stored and read from anywhere."""
    fs, jpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(jpath).toString())


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, as tables of several part files are."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def path_signature(spark: SparkSession, *paths: str) -> str:
    """A short digest of the paths, their sizes and modification times.

    Used to tell whether a saved model was trained from the same input files.
    """
    digest = hashlib.sha256()
    for path in paths:
        fs, jpath = _fs_and_path(spark, path)
        status = fs.getFileStatus(jpath)
        qualified = str(fs.makeQualified(jpath).toString())
        summary = fs.getContentSummary(jpath)
        digest.update(
            f"{qualified}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}".encode()
        )
    return digest.hexdigest()[:16]
