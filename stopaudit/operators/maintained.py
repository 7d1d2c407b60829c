"""Arrest rates that are kept current from changes, without counting all stops again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopaudit.sources.stops import distinct_stops
from stopaudit.sources.tables import latest_snapshot, write_snapshot

GROUP = ("city", "year", "subject_race")
COUNTS = ("stops", "known", "arrests")
STORED = "city string, year int, subject_race string, stops bigint, known bigint, arrests bigint, delivery string"


def stop_changes(new: DataFrame, old: DataFrame | None = None) -> DataFrame:
    """What differs between two snapshots of the stops, as rows to add (change 1) and to take away (change -1).

    A corrected stop is taken away as it was and added as it is. Copies of a stop count once. Without ``old``, all stops are new.
    """
    columns = ("stop_id", *GROUP, "arrested")
    added = distinct_stops(new.select(*columns)).withColumn("change", F.lit(1))
    if old is None:
        return added
    both = added.unionByName(distinct_stops(old.select(*columns)).withColumn("change", F.lit(-1)))
    return both.groupBy(*columns).agg(F.sum("change").cast("int").alias("change")).filter("change <> 0")


def apply_changes(spark: SparkSession, path: str, changes: DataFrame, delivery: str) -> DataFrame:
    """Update the counts stored at ``path`` by a delivery of changes, and return them.

    Each update is a new snapshot that names its delivery, so the counts and the record of what they hold can't part. A
    delivery that is already in changes nothing.
    """
    now = latest_snapshot(spark, path, spark.createDataFrame([], STORED).schema)
    if now is not None and not spark.read.schema(STORED).parquet(path).filter(F.col("delivery") == delivery).isEmpty():
        return now
    change = F.col("change").cast("long")
    summed = changes.groupBy(*GROUP).agg(F.sum(change).alias("stops"), F.sum(F.when(F.col("arrested").isNotNull(), change).otherwise(0)).alias("known"),
                                         F.sum(F.when(F.col("arrested"), change).otherwise(0)).alias("arrests"))
    mark = spark.range(1).selectExpr("null AS city", "null AS year", "null AS subject_race", "0 AS stops", "0 AS known", "0 AS arrests")  # else a delivery without rows leaves no trace
    rows = summed.unionByName(mark) if now is None else summed.unionByName(mark).unionByName(now.drop("delivery"))
    updated = rows.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in COUNTS]).filter("stops > 0 or city is null").withColumn("delivery", F.lit(delivery))
    return write_snapshot(updated.select(*[F.col(f.name).cast(f.dataType) for f in spark.createDataFrame([], STORED).schema]), path)


def stored_arrest_rates(counts: DataFrame) -> DataFrame:
    """Arrest rates (percent) from stored counts; null where no stop has a known arrest."""
    return counts.filter("stops > 0").select(*GROUP, *COUNTS, F.try_divide(100.0 * F.col("arrests"), F.col("known")).alias("arrest_rate"))
