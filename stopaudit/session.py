"""Session helpers: the shared work folder and stored-table round trips."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder for written tables, checkpoints and models.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder. Only on a local master
    with neither set is a fresh local folder made and registered as the checkpoint folder; a
    cluster must name a shared folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stopaudit-"))
        path = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable per-job, per-input folder under the shared folder, so reruns replace their own outputs."""
    key = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/stopaudit/{job}/{key}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Write a table, replacing what an earlier run wrote there."""
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, which cuts the lineage."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def fresh_path(spark: SparkSession, job: str) -> str:
    """A new folder name under the shared folder, for tables that only this run reads."""
    return f"{shared_dir(spark)}/stopaudit/{job}/{uuid.uuid4().hex}"


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())


def input_state(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = ("traffic_stops", "crime_reports")) -> str:
    """A digest of the tables' file names, sizes and change times, which changes when their data do."""
    found = []
    for table in tables:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
        files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()
