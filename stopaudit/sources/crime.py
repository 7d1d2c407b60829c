"""City-year crime table: declared schema, rates per 1,000 residents, CSV round trip, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from stopaudit.sources.tables import latest_snapshot, write_snapshot

CRIME_SCHEMA = StructType([
    StructField("city", StringType()),
    StructField("year", IntegerType()),
    StructField("population", LongType()),
    StructField("violent_crime", DoubleType()),
    StructField("murder", DoubleType()),
    StructField("forcible_rape", DoubleType()),
    StructField("robbery", LongType()),
    StructField("aggravated_assault", DoubleType()),
    StructField("property_crime", DoubleType()),
    StructField("burglary", LongType()),
    StructField("larceny_theft", DoubleType()),
    StructField("motor_vehicle_theft", DoubleType()),
    StructField("arson", DoubleType()),
])

CRIME_COLUMNS = tuple(f.name for f in CRIME_SCHEMA.fields)


def read_crime(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet crime table by column name; any extra (index) column is not read."""
    return spark.read.schema(CRIME_SCHEMA).parquet(path)


def read_crime_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed crime CSV by column name, with or without a leading unnamed index column.

    Cells are read as text and cast by name to the declared types, so column order in the file
    does not matter and an index column (blank header, read as ``_c0``) is dropped.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in CRIME_SCHEMA.fields])


def write_crime_csv(crime: DataFrame, path: str) -> None:
    """Write the crime table as CSV with one header line and no index column, replacing earlier runs."""
    crime.select(*CRIME_COLUMNS).coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def per_thousand(count: str, population: str = "population") -> F.Column:
    """``count / population * 1000``; null when either is null or the population is 0."""
    return F.try_divide(F.col(count).cast("double"), F.col(population).cast("double")) * F.lit(1000.0)


def crime_rates(crime: DataFrame) -> DataFrame:
    """city, year, population and the violent and property crime rates per 1,000 residents."""
    return crime.select(
        "city", "year", "population",
        per_thousand("violent_crime").alias("violent_crime_rate"),
        per_thousand("property_crime").alias("property_crime_rate"),
    )


def merge_crime(table_path: str, delivery: DataFrame) -> DataFrame:
    """Merge delivered city-year rows into the stored crime table; delivered rows replace stored ones."""
    spark = delivery.sparkSession
    columns = delivery.columns
    current = latest_snapshot(spark, table_path, delivery.schema)
    incoming = delivery.withColumn("_side", F.lit(1))
    if current is None:
        both = incoming
    else:
        both = current.select(*columns).withColumn("_side", F.lit(0)).unionByName(incoming)
    winner = F.max_by(F.struct(*columns), F.col("_side")).alias("row")
    merged = both.groupBy("city", "year").agg(winner).select("row.*")
    return write_snapshot(merged, table_path)
