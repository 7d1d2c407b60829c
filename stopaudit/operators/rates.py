"""Group rates of prepared stops and descriptive tables of the crime data.

Every table here is a single partial + final aggregation over the stops (map-side combine, so a
dominant city or race only grows a per-task hash map) followed by work on the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopaudit.config import DEFAULT_CONFIG, AuditConfig
from stopaudit.functions.labels import outcome_label
from stopaudit.functions.stats import count_true, pct, rank_in, season_of_month, share_true, wald_half_width
from stopaudit.sources.crime import crime_rates


def _rate_ci(keys: list[str], prepared: DataFrame, z: float) -> DataFrame:
    agg = prepared.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), share_true(F.col("arrested")).alias("p"))
    return agg.select(*keys, pct(F.col("p")).alias("rate"),
                      pct(wald_half_width(F.col("p"), F.col("n"), z)).alias("ci"), "n")


def arrest_rate_ci(prepared: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Arrest rate (%) and 95% half-width by race, in the studied race order."""
    out = _rate_ci(["subject_race"], prepared, cfg.z)
    return (out.withColumn("race_rank", rank_in(F.col("subject_race"), cfg.race_order))
            .filter(F.col("race_rank") > 0)
            .select("subject_race", "race_rank", "rate", "ci", "n")
            .orderBy("race_rank"))


def arrest_rate_ci_by_reason(prepared: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Arrest rate and half-width by race within each reason, groups of at least ``min_reason_group`` stops."""
    out = _rate_ci(["reason_for_stop", "subject_race"],
                   prepared.filter(F.col("reason_for_stop").isNotNull()), cfg.z)
    return (out.filter(F.col("n") >= cfg.min_reason_group)
            .withColumn("race_rank", rank_in(F.col("subject_race"), cfg.race_order))
            .select("reason_for_stop", "subject_race", "race_rank", "rate", "ci", "n")
            .orderBy("reason_for_stop", "race_rank"))


def _column_name(value: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in value).strip("_")


def arrest_rate_matrix(prepared: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """City-by-race matrix of arrest rates (%) for the studied cities and races."""
    studied = prepared.filter(F.col("city").isin(*cfg.city_order))
    wide = (studied.groupBy("city").pivot("subject_race", list(cfg.race_order))
            .agg(pct(share_true(F.col("arrested")))))
    races = [F.col(f"`{r}`").alias(_column_name(r)) for r in cfg.race_order]
    return (wide.select("city", rank_in(F.col("city"), cfg.city_order).alias("city_rank"), *races)
            .orderBy("city_rank"))


def search_rate(prepared: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of stops with a search (%) by race, in the studied race order."""
    agg = prepared.groupBy("subject_race").agg(
        F.count(F.lit(1)).alias("stops"),
        count_true(F.col("search_conducted")).cast("long").alias("searched"),
        pct(share_true(F.col("search_conducted"))).alias("search_rate"))
    return (agg.withColumn("race_rank", rank_in(F.col("subject_race"), cfg.race_order))
            .filter(F.col("race_rank") > 0)
            .select("subject_race", "race_rank", "stops", "searched", "search_rate")
            .orderBy("race_rank"))


def city_year_context(prepared: DataFrame, crime: DataFrame) -> DataFrame:
    """Stops, arrests and arrest rate per city-year beside that year's reported crime rates.

    The stops are aggregated first; only the city-year rows meet the crime table.
    """
    agg = prepared.groupBy("city", "year").agg(
        F.count(F.lit(1)).alias("stops"),
        count_true(F.col("arrested")).cast("long").alias("arrests"),
        pct(share_true(F.col("arrested"))).alias("arrest_rate"))
    rates = crime_rates(crime).select("city", "year", "violent_crime_rate", "property_crime_rate")
    return agg.join(rates, ["city", "year"], "inner").orderBy("city", "year")


def outcome_distribution(prepared: DataFrame) -> DataFrame:
    """Stops per recorded outcome value with display label and share; null and 'nan' excluded."""
    counts = (prepared.filter(F.col("outcome").isNotNull() & (F.col("outcome") != "nan"))
              .groupBy("outcome").agg(F.count(F.lit(1)).alias("stops")))
    total = F.sum("stops").over(Window.partitionBy())
    return (counts.select("outcome", outcome_label(F.col("outcome")).alias("label"), "stops",
                          (F.col("stops") / total).alias("share"))
            .orderBy(F.desc("stops"), "outcome"))


def reason_counts(prepared: DataFrame) -> DataFrame:
    """Every distinct reason (null included) with its stops and arrests."""
    return (prepared.groupBy("reason_for_stop").agg(
        F.count(F.lit(1)).alias("stops"), count_true(F.col("arrested")).cast("long").alias("arrests"))
        .orderBy(F.desc("stops"), "reason_for_stop"))


def season_counts(prepared: DataFrame) -> DataFrame:
    """Stops, arrests and arrest rate by season of the stop month."""
    return (prepared.withColumn("season", season_of_month(F.col("month")))
            .groupBy("season").agg(
                F.count(F.lit(1)).alias("stops"),
                count_true(F.col("arrested")).cast("long").alias("arrests"),
                pct(share_true(F.col("arrested"))).alias("arrest_rate")))


def hour_weekday_counts(prepared: DataFrame) -> DataFrame:
    """Stops and arrest rate per weekday and hour of day."""
    return (prepared.groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("stops"), pct(share_true(F.col("arrested"))).alias("arrest_rate"))
        .select("day_of_week", F.col("hour").cast("int").alias("hour"), "stops", "arrest_rate")
        .orderBy("day_of_week", "hour"))


def dataset_summary(prepared: DataFrame) -> DataFrame:
    """One row: stops, distinct cities, year range and overall arrest rate (%)."""
    return prepared.agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_distinct("city").alias("cities"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        pct(share_true(F.col("arrested"))).alias("arrest_rate_pct"))


def crime_preview(crime: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` crime rows in city then year order, with their rates and position."""
    first = crime_rates(crime).orderBy("city", "year").limit(rows)
    w = Window.orderBy("city", "year")
    return first.select(F.row_number().over(w).cast("int").alias("position"), "city", "year", "population",
                        "violent_crime_rate", "property_crime_rate")


def crime_summary(crime: DataFrame) -> DataFrame:
    """One row: crime rows, distinct cities and year range."""
    return crime.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("city").alias("cities"),
                     F.min("year").alias("min_year"), F.max("year").alias("max_year"))


def crime_avg_by_city(crime: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean yearly violent and property rates per studied city, also rounded half-to-even to 1 place."""
    rates = crime_rates(crime).filter(F.col("city").isin(*cfg.city_order))
    agg = rates.groupBy("city").agg(
        F.count(F.lit(1)).alias("years"),
        F.avg("violent_crime_rate").alias("avg_violent_rate"),
        F.avg("property_crime_rate").alias("avg_property_rate"))
    return (agg.select("city", rank_in(F.col("city"), cfg.city_order).alias("city_rank"), "years",
                       "avg_violent_rate", "avg_property_rate",
                       F.bround("avg_violent_rate", 1).alias("avg_violent_rate_1dp"),
                       F.bround("avg_property_rate", 1).alias("avg_property_rate_1dp"))
            .orderBy("city_rank"))


def crime_year_gaps(crime: DataFrame) -> DataFrame:
    """City-years missing inside each city's span of reported years."""
    spans = crime.groupBy("city").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    every = spans.select("city", F.explode(F.sequence("lo", "hi")).alias("year"))
    return (every.join(crime.select("city", "year"), ["city", "year"], "left_anti")
            .orderBy("city", "year"))
