"""Data-quality reports over raw stop records: lateness, spelling variants, consistency, codes, officers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopaudit.functions.stats import count_true, pct
from stopaudit.functions.text import collapse_space, strip_outer_space
from stopaudit.sources.stops import distinct_stops

# A statute code: two upper-case letters, '-', digits, '.', digits (e.g. TC-142.3).
STATUTE_CODE = r"^[A-Z]{2}-[0-9]+\.[0-9]+$"


def delay_days(stop_date: F.Column, recorded_at: F.Column) -> F.Column:
    """Whole days from the start of the stop day to the recording time, rounded down."""
    return F.datediff(recorded_at.cast("timestamp_ntz").cast("date"), stop_date)


def late_arrival_report(stops: DataFrame, late_days: int = 30) -> DataFrame:
    """Per city and stop year: stops, stops recorded more than ``late_days`` days late, max delay, late share."""
    base = distinct_stops(stops.select("stop_id", "city", "year", "stop_date", "recorded_at"))
    d = base.withColumn("delay_days", delay_days(F.col("stop_date"), F.col("recorded_at")))
    agg = d.groupBy("city", "year").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_if(F.col("delay_days") > late_days).cast("long").alias("late_stops"),
        F.max("delay_days").alias("max_delay_days"))
    return (agg.withColumn("late_share", F.col("late_stops") / F.col("stops"))
            .orderBy("city", "year"))


def text_variant_report(stops: DataFrame, columns: tuple[str, ...] = ("subject_race", "reason_for_stop", "outcome")) -> DataFrame:
    """Raw spellings whose case- and blank-normalised form is shared with another raw spelling.

    Values are counted per distinct raw value first, so the variant search only sees the
    (small) vocabulary of each column, never the stop rows.
    """
    base = distinct_stops(stops.select("stop_id", *columns))
    stacked = base.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])).alias("v")
    ).select("v.*").filter(F.col("raw_value").isNotNull())
    counts = stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("normalized", collapse_space(F.col("raw_value")))
    shared = (counts.groupBy("column_name", "normalized").agg(F.count(F.lit(1)).alias("spellings"))
              .filter(F.col("spellings") >= 2).drop("spellings"))
    return (counts.join(shared, ["column_name", "normalized"])
            .select("column_name", "raw_value", "normalized", "rows")
            .orderBy("column_name", "normalized", "raw_value"))


def outcome_consistency(stops: DataFrame) -> DataFrame:
    """Per city: stops whose arrest flag and outcome text disagree, and whose missing-outcome marker is wrong."""
    base = distinct_stops(stops.select("stop_id", "city", "outcome", "outcome_missing", "arrested"))
    o = F.lower(F.trim(F.col("outcome")))
    missing = o.isNull() | (o == "nan")
    is_arrest = F.coalesce(o == "arrest", F.lit(False))
    arrest_mismatch = ((F.col("arrested") & ~is_arrest) | (~F.col("arrested") & is_arrest))
    missing_mismatch = ((F.col("outcome_missing") & ~missing) | (~F.col("outcome_missing") & missing))
    return (base.groupBy("city").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_if(arrest_mismatch).cast("long").alias("arrest_mismatch"),
        F.count_if(missing_mismatch).cast("long").alias("missing_mismatch"))
        .orderBy("city"))


def approx_distinct_officers(stops: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct officers per city (copies do not change a distinct count)."""
    return (stops.groupBy("city").agg(F.approx_count_distinct("officer_id", rsd).alias("officers"))
            .orderBy("city"))


def approx_age_quantiles(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median of age per race; every value is an age that occurs."""
    q = F.percentile_approx("subject_age", [0.25, 0.5, 0.75], accuracy)
    return (prepared.groupBy("subject_race").agg(q.alias("q"))
            .select("subject_race", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"))
            .orderBy("subject_race"))


def violation_code_counts(stops: DataFrame) -> DataFrame:
    """Stops and arrests per statute code cited in the violation text; narrative parts are ignored."""
    base = stops.select("stop_id", "violation", "arrested").filter(F.col("violation").isNotNull())
    parts = base.select("stop_id", "arrested",
                        F.explode(F.split("violation", ";")).alias("part"))
    codes = (parts.select("stop_id", "arrested", strip_outer_space(F.col("part")).alias("code"))
             .filter(F.col("code").rlike(STATUTE_CODE)))
    # One row per (stop, code): collapses re-delivered copies and codes repeated within a stop.
    cited = codes.dropDuplicates(["stop_id", "code"])
    return (cited.groupBy("code").agg(F.count(F.lit(1)).alias("stops"),
                                      count_true(F.col("arrested")).cast("long").alias("arrests"))
            .orderBy(F.desc("stops"), "code"))


def officer_stop_profile(stops: DataFrame) -> DataFrame:
    """Per officer: main city (most stops, ties by name), stops, searches, arrests, arrest rate, date range.

    Aggregates by (officer, city) first, then by officer, so both steps combine map-side.
    """
    base = distinct_stops(stops.filter(F.col("officer_id").isNotNull())
                          .select("stop_id", "officer_id", "city", "search_conducted", "arrested", "stop_date"))
    per_city = base.groupBy("officer_id", "city").agg(
        F.count(F.lit(1)).alias("stops"),
        count_true(F.col("search_conducted")).cast("long").alias("searches"),
        count_true(F.col("arrested")).cast("long").alias("arrests"),
        F.count("arrested").alias("known"),
        F.min("stop_date").alias("first_stop"),
        F.max("stop_date").alias("last_stop"))
    main_city = F.min(F.struct((-F.col("stops")).alias("neg"), F.col("city").alias("city")))["city"]
    per_officer = per_city.groupBy("officer_id").agg(
        main_city.alias("city"),
        F.sum("stops").alias("stops"),
        F.sum("searches").alias("searches"),
        F.sum("arrests").alias("arrests"),
        F.sum("known").alias("known"),
        F.min("first_stop").alias("first_stop"),
        F.max("last_stop").alias("last_stop"))
    return per_officer.select(
        "officer_id", "city", "stops", "searches", "arrests",
        pct(F.try_divide(F.col("arrests").cast("double"), F.col("known").cast("double"))).alias("arrest_rate"),
        "first_stop", "last_stop").orderBy("officer_id")
