"""Existence checks and folder listings on local or cluster storage.

Local paths use the operating system; URI paths (``hdfs://``, ``s3a://``,
...) go through the Hadoop FileSystem of the session, so the same code
works against the shared storage a cluster names in its settings.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def _local(path: str) -> str:
    return path[len("file://"):] if path.startswith("file://") else path.replace("file:", "", 1)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    if _is_local(path):
        return os.path.exists(_local(path))
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    if _is_local(path):
        root = _local(path)
        if not os.path.isdir(root):
            return []
        return sorted(d for d in os.listdir(root) if os.path.isdir(os.path.join(root, d)))
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
