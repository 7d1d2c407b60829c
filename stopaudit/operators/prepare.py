"""The analysis base: prepared stops, crime enrichment, reason folding and exclusion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopaudit.config import DEFAULT_CONFIG, AuditConfig
from stopaudit.sources.crime import crime_rates
from stopaudit.sources.stops import distinct_stops

PREPARED_COLUMNS = (
    "stop_id", "year", "month", "day_of_week", "hour", "city", "subject_race", "subject_sex", "subject_age",
    "reason_for_stop", "search_conducted", "outcome", "arrested",
)


def prepare_stops(stops: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG,
                  columns: tuple[str, ...] = PREPARED_COLUMNS) -> DataFrame:
    """Stops of the studied races with a recorded outcome and known hour and age, one row per stop.

    The filters run before the re-delivery collapse so they reach the Parquet scan, and only the
    requested columns are shuffled.
    """
    kept = stops.filter(
        F.col("subject_race").isin(*cfg.race_order)
        & ~F.col("outcome_missing")
        & F.col("hour").isNotNull()
        & F.col("subject_age").isNotNull()
    )
    cols = [F.col("hour").cast("int").alias("hour") if c == "hour" else F.col(c) for c in columns]
    return distinct_stops(kept.select(*cols))


def city_mean_rates(rates: DataFrame) -> DataFrame:
    """Unweighted mean of each city's non-null yearly rates."""
    return rates.groupBy("city").agg(
        F.avg("violent_crime_rate").alias("city_violent_rate"),
        F.avg("property_crime_rate").alias("city_property_rate"),
    )


def enrich_stops(prepared: DataFrame, crime: DataFrame) -> DataFrame:
    """Attach city-year crime rates to each stop, filling gaps with the city's mean yearly rate.

    Both crime-side tables have one row per city-year or city; Spark broadcasts them after its
    size check, so the stop side is not shuffled for the join.
    """
    rates = crime_rates(crime).select("city", "year", "violent_crime_rate", "property_crime_rate")
    means = city_mean_rates(rates)
    joined = (prepared.join(rates, ["city", "year"], "left")
              .join(means, ["city"], "left"))
    return joined.select(
        *[c for c in prepared.columns],
        F.coalesce("violent_crime_rate", "city_violent_rate").alias("violent_crime_rate"),
        F.coalesce("property_crime_rate", "city_property_rate").alias("property_crime_rate"),
    )


def cities_without_crime(prepared: DataFrame, crime: DataFrame) -> DataFrame:
    """Cities of stops that have no row in the crime table (their rates stay null), with their stops."""
    return (prepared.groupBy("city").agg(F.count(F.lit(1)).alias("stops"))
            .join(crime.select("city").distinct(), "city", "left_anti"))


def top_reason_values(prepared: DataFrame, k: int) -> DataFrame:
    """The k most frequent non-null reasons; ties by reason ascending. Columns: rank, reason_for_stop, stops."""
    counts = (prepared.filter(F.col("reason_for_stop").isNotNull())
              .groupBy("reason_for_stop").agg(F.count(F.lit(1)).alias("stops")))
    top = counts.orderBy(F.desc("stops"), F.asc("reason_for_stop")).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("stops"), F.asc("reason_for_stop"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "reason_for_stop", "stops")


def fold_reasons(prepared: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add reason_cat: the reason if it is among the top ones, else 'Other' (null reasons included)."""
    top = top_reason_values(prepared, cfg.top_reasons).select(
        "reason_for_stop", F.col("reason_for_stop").alias("_top"))
    return (prepared.join(F.broadcast(top), "reason_for_stop", "left")
            .withColumn("reason_cat", F.coalesce(F.col("_top"), F.lit("Other")))
            .drop("_top"))


def exclude_reason(prepared: DataFrame, reason: str) -> DataFrame:
    """Drop stops whose reason is exactly ``reason``; null reasons and spelling variants stay."""
    return prepared.filter(~F.col("reason_for_stop").eqNullSafe(reason))
