"""Versioned folders: write a new version, read the newest complete one.

Results and tables are never overwritten in place. Each write goes to a new child
folder ``v=<number>-<tag>`` under the root, and Spark's commit marks it complete with
``_SUCCESS``. Readers pick the complete version with the highest number, so:

- a plan can read the current version while writing the next one;
- a failed or interrupted write leaves an incomplete folder that readers ignore;
- replacing earlier output never deletes anything.

Listing goes through the Hadoop FileSystem of the session, so the same code works on
HDFS, object stores and local disks.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """``(number, path)`` of the newest complete version under ``root``.

    The folder is listed once, and versions are then checked from the newest down, so older
    versions cost no calls of their own.
    """
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return None
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        number = name[len(_PREFIX):].split("-", 1)[0]
        if name.startswith(_PREFIX) and number.isdigit():
            found.append((int(number), name))
    for number, name in sorted(found, reverse=True):
        path = f"{root.rstrip('/')}/{name}"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            return number, path
    return None


def new_version_path(spark: SparkSession, root: str, number: int | None = None) -> tuple[int, str]:
    """Path for the next version (or for a given version number)."""
    if number is None:
        latest = latest_version(spark, root)
        number = max(latest[0] + 1 if latest else 0, int(time.time() * 1000))
    return number, f"{root.rstrip('/')}/{_PREFIX}{number:015d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version under ``root`` and return it as read back."""
    _, path = new_version_path(df.sparkSession, root)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
