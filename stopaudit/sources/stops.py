"""Stop records: declared schema, re-delivery collapse, validation with quarantine, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

from stopaudit.session import fresh_path, stored
from stopaudit.sources.tables import latest_snapshot, write_snapshot

STOP_SCHEMA = StructType([
    StructField("stop_id", LongType()),
    StructField("stop_date", DateType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("day_of_week", StringType()),
    StructField("hour", DoubleType()),
    StructField("city", StringType()),
    StructField("subject_race", StringType()),
    StructField("subject_sex", StringType()),
    StructField("subject_age", DoubleType()),
    StructField("reason_for_stop", StringType()),
    StructField("search_conducted", BooleanType()),
    StructField("outcome", StringType()),
    StructField("outcome_missing", BooleanType()),
    StructField("arrested", BooleanType()),
    StructField("officer_id", LongType()),
    StructField("violation", StringType()),
    StructField("recorded_at", TimestampNTZType()),
])

STOP_COLUMNS = tuple(f.name for f in STOP_SCHEMA.fields)

#: Up to so many ids of re-delivered stops are sent to every executor.
MAX_REPEATED_IDS = 3_000_000


def read_stops(spark: SparkSession, path: str) -> DataFrame:
    """Read stop records with the declared schema (Catalyst prunes unused columns at the scan)."""
    return spark.read.schema(STOP_SCHEMA).parquet(path)


def distinct_stops(stops: DataFrame) -> DataFrame:
    """One row per stop_id.

    Re-delivered copies are identical in every column, so a plain ``distinct`` over the selected
    columns (stop_id included) keeps one row per stop. Spark plans it as a partial + final hash
    aggregate: even a stop delivered very many times collapses map-side before the shuffle.
    Call it after filters and projections so less data is shuffled.
    """
    return stops.distinct()


def distinct_whole_stops(stops: DataFrame) -> DataFrame:
    """The rows of ``distinct_stops``, for wide rows of which few are copies.

    A pass over the ids alone finds the stops that were delivered more than once. Only their rows, and those
    without an id, are shuffled; the others stay where they are read. With more than ``MAX_REPEATED_IDS`` such
    stops all rows are shuffled. ``stops`` is read several times: pass a stored table.
    """
    known = stops.filter(F.col("stop_id").isNotNull())
    ids = known.groupBy("stop_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("stop_id")
    ids = stored(ids, fresh_path(stops.sparkSession, "repeated_stops"))
    if ids.count() > MAX_REPEATED_IDS:
        return distinct_stops(stops)
    ids = F.broadcast(ids)
    copies = known.join(ids, "stop_id", "left_semi").unionByName(stops.filter(F.col("stop_id").isNull()))
    return known.join(ids, "stop_id", "left_anti").unionByName(distinct_stops(copies))


def invalid_reason(age_min: float = 10, age_max: float = 100) -> F.Column:
    """First failed validity rule of a stop record, or null when valid."""
    age = F.col("subject_age")
    hour = F.col("hour")
    return (F.when(age.isNotNull() & ((age < age_min) | (age > age_max)), "age")
            .when(hour.isNotNull() & ((hour < 0) | (hour > 23)), "hour")
            .when(F.col("recorded_at") < F.col("stop_date").cast("timestamp_ntz"), "recorded_before_stop"))


def load_stop_records(stops: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Collapse re-deliveries, split valid from invalid records and write both.

    Returns the clean records and the quarantined ones, each as stored in its own table under ``path``. Copies
    are equal, so they are valid or invalid together. A rerun replaces both tables, so the same input always
    gives the same two parts.
    """
    checked = stops.withColumn("invalid_reason", invalid_reason())
    clean = distinct_whole_stops(checked.filter("invalid_reason is null").select(*STOP_COLUMNS))
    rejected = distinct_stops(checked.filter("invalid_reason is not null"))
    return stored(clean, f"{path}/clean"), stored(rejected, f"{path}/rejected")


def merge_stops(table_path: str, delivery: DataFrame) -> DataFrame:
    """Merge a delivery into the stop table by stop_id and store the result as its next snapshot.

    A delivered stop replaces the stored row unless the stored one was recorded later; new stops
    are added; other stored rows stay. The merge is one aggregation by stop_id, so rerunning it
    with the same delivery yields the same rows.
    """
    spark = delivery.sparkSession
    columns = delivery.columns
    current = latest_snapshot(spark, table_path, delivery.schema)
    incoming = delivery.withColumn("_side", F.lit(1))
    if current is None:
        merged_input = incoming
    else:
        merged_input = current.select(*columns).withColumn("_side", F.lit(0)).unionByName(incoming)
    winner = F.max_by(F.struct(*columns), F.struct("recorded_at", "_side")).alias("row")
    merged = merged_input.groupBy("stop_id").agg(winner).select("row.*")
    return write_snapshot(merged, table_path)
