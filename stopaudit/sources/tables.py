"""Snapshot tables for merge jobs.

Plain Parquet has no in-place MERGE, so a merge writes the merged rows as the next numbered
snapshot folder (``snapshot=000001``, ``snapshot=000002``, ...) and readers take the newest.
Older snapshots stay as history; nothing is deleted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SNAPSHOT = re.compile(r"snapshot=(\d+)$")


def _snapshots(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = _SNAPSHOT.search(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def latest_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The newest complete snapshot of the table at ``path``, or None when there is none."""
    versions = _snapshots(spark, path)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{path}/snapshot={versions[-1]:06d}")


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next snapshot of the table at ``path`` and return it as stored."""
    spark = df.sparkSession
    versions = _snapshots(spark, path)
    nxt = (versions[-1] + 1) if versions else 1
    target = f"{path}/snapshot={nxt:06d}"
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)
