"""Named analysis jobs: each takes ``(spark, data_dir)`` and returns its result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopaudit.config import DEFAULT_CONFIG, RACE_BLIND_FEATURES, SEARCH_AWARE_FEATURES
from stopaudit.operators import  peers, quality, rates
from stopaudit.operators.prepare import (cities_without_crime, enrich_stops, exclude_reason as drop_reason,
                                         fold_reasons, top_reason_values)
from stopaudit.plans import inputs
from stopaudit.session import fresh_path, input_state, stored, table_path, work_path, write_table
from stopaudit.sources import sheets
from stopaudit.sources.crime import crime_rates as rates_of, read_crime_csv, write_crime_csv
from stopaudit.sources.stops import STOP_COLUMNS, load_stop_records

CFG = DEFAULT_CONFIG


# ---------------------------------------------------------------- preparation


def prepared_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studied races, recorded outcome, known hour and age; one row per stop."""
    return inputs.prepared(spark, data_dir, CFG)


def _enriched_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The enriched stops and the stop cities without crime rows, both stored in a new folder; the list is made from the stored stops."""
    out, crime = fresh_path(spark, "enriched_stops"), inputs.crime(spark, data_dir)
    base = inputs.prepared(spark, data_dir, CFG, ("city", "year", "subject_race", "arrested"))
    stops = stored(enrich_stops(base, crime).select(
        "stop_id", "city", "year", "subject_race", "arrested", "violent_crime_rate", "property_crime_rate"), f"{out}/stops")
    return stops, stored(cities_without_crime(stops, crime), f"{out}/cities_without_crime")


def enriched_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared stops with city-year crime rates (gaps filled with the city mean), stored as a table.

    Also stores the list of stop cities that have no crime rows beside it.
    """
    return _enriched_tables(spark, data_dir)[0]


def enrich_stops_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """All prepared-stop columns plus the filled crime rates."""
    return inputs.enriched(spark, data_dir, CFG)


def stop_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean stop table (re-deliveries collapsed, invalid records quarantined with a reason)."""
    out = work_path(spark, "stop_records_load", data_dir)
    clean, _ = load_stop_records(inputs.stops(spark, data_dir), out)
    return clean.select(*STOP_COLUMNS)


def stop_records_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop records that the load rejects, with the first rule that each fails, as stored."""
    out = work_path(spark, "stop_records_quarantine", data_dir)
    _, rejected = load_stop_records(inputs.stops(spark, data_dir), out)
    return rejected.select(*STOP_COLUMNS, F.col("invalid_reason").alias("reason"))


def stop_cities_without_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities of prepared stops without any crime row, with their stops, as stored beside the enriched stops."""
    return _enriched_tables(spark, data_dir)[1]


def stops_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared stops written partitioned by year and city (rerun replaces its partitions), read back.

    Spark gathers the rows of a year and city and splits them by size, so that a large city has many writers.
    """
    out = work_path(spark, "stops_partitioned_export", data_dir)
    prep = inputs.prepared(spark, data_dir, CFG)
    (prep.hint("rebalance", "year", "city").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year", "city").parquet(out))
    schema = prep.schema
    back = spark.read.schema(schema).option("basePath", out).parquet(out)
    return back.select("stop_id", "year", "city", "subject_race", "arrested")


# ---------------------------------------------------------------- descriptive rates


def dataset_summary(spark, data_dir):
    return rates.dataset_summary(inputs.prepared(spark, data_dir, CFG, ("city", "year", "arrested")))


def arrest_rate_ci(spark, data_dir):
    return rates.arrest_rate_ci(inputs.prepared(spark, data_dir, CFG, ("subject_race", "arrested")), CFG)


def arrest_rate_ci_by_reason(spark, data_dir):
    return rates.arrest_rate_ci_by_reason(inputs.prepared(spark, data_dir, CFG, ("subject_race", "reason_for_stop", "arrested")), CFG)


def arrest_rate_matrix(spark, data_dir):
    return rates.arrest_rate_matrix(inputs.prepared(spark, data_dir, CFG, ("city", "subject_race", "arrested")), CFG)


def search_rate(spark, data_dir):
    return rates.search_rate(inputs.prepared(spark, data_dir, CFG, ("subject_race", "search_conducted")), CFG)


def city_year_context(spark, data_dir):
    return rates.city_year_context(inputs.prepared(spark, data_dir, CFG, ("city", "year", "arrested")), inputs.crime(spark, data_dir))


def outcome_distribution(spark, data_dir):
    return rates.outcome_distribution(inputs.prepared(spark, data_dir, CFG, ("outcome",)))


def top_reasons(spark, data_dir):
    return top_reason_values(inputs.prepared(spark, data_dir, CFG, ("reason_for_stop",)), CFG.top_reasons)


def reason_counts(spark, data_dir):
    return rates.reason_counts(inputs.prepared(spark, data_dir, CFG, ("reason_for_stop", "arrested")))


def season_counts(spark, data_dir):
    return rates.season_counts(inputs.prepared(spark, data_dir, CFG, ("month", "arrested")))


def hour_weekday_counts(spark, data_dir):
    return rates.hour_weekday_counts(inputs.prepared(spark, data_dir, CFG, ("day_of_week", "hour", "arrested")))


def approx_age_quantiles(spark, data_dir):
    return quality.approx_age_quantiles(inputs.prepared(spark, data_dir, CFG, ("subject_race", "subject_age")))


# ---------------------------------------------------------------- crime table


def crime_rates(spark, data_dir):
    return rates_of(inputs.crime(spark, data_dir))


def crime_preview(spark, data_dir):
    return rates.crime_preview(inputs.crime(spark, data_dir))


def crime_summary(spark, data_dir):
    return rates.crime_summary(inputs.crime(spark, data_dir))


def crime_avg_by_city(spark, data_dir):
    return rates.crime_avg_by_city(inputs.crime(spark, data_dir), CFG)


def crime_year_gaps(spark, data_dir):
    return rates.crime_year_gaps(inputs.crime(spark, data_dir))


# ---------------------------------------------------------------- spreadsheets


def sheet_headers(spark, data_dir):
    return sheets.sheet_headers(inputs.cells(spark, data_dir)).orderBy("file_name")


def sheet_column_names(spark, data_dir):
    return sheets.sheet_column_names(inputs.cells(spark, data_dir)).orderBy("file_name", "position")


def sheet_city_year_counts(spark, data_dir):
    return sheets.sheet_city_year_counts(inputs.cells(spark, data_dir), CFG.city_order).orderBy("city", "year")


def _ingested_sheets(spark, data_dir):
    """The crime table as CSV and the rejected files, both stored in a new folder."""
    cells, out = inputs.cells(spark, data_dir), fresh_path(spark, "crime_sheet_ingest")
    rejected = stored(sheets.rejected_files(cells), f"{out}/rejected_files")
    write_crime_csv(sheets.ingest_sheets(cells, CFG.city_order), f"{out}/crime_csv")
    return read_crime_csv(spark, f"{out}/crime_csv"), rejected


def crime_sheet_ingest(spark, data_dir):
    """Clean city-year crime table from the spreadsheets, written as headed CSV and read back.

    Files without a header line are stored beside it as a rejects table.
    """
    return _ingested_sheets(spark, data_dir)[0]


def sheet_rejected_files(spark, data_dir):
    """State spreadsheets without a header line, as the ingest stores them."""
    return _ingested_sheets(spark, data_dir)[1].select("file_name")


def crime_csv_roundtrip(spark, data_dir):
    """The ingested crime table written as headed CSV (no index column) and read back by name."""
    cells = inputs.cells(spark, data_dir)
    out = work_path(spark, "crime_csv_roundtrip", data_dir)
    write_crime_csv(sheets.ingest_sheets(cells, CFG.city_order), f"{out}/crime_csv")
    return read_crime_csv(spark, f"{out}/crime_csv")


# ---------------------------------------------------------------- data quality


def late_arrival_report(spark, data_dir):
    return quality.late_arrival_report(inputs.stops(spark, data_dir), CFG.late_days)


def text_variant_report(spark, data_dir):
    return quality.text_variant_report(inputs.stops(spark, data_dir))


def outcome_consistency(spark, data_dir):
    return quality.outcome_consistency(inputs.stops(spark, data_dir))


def approx_distinct_officers(spark, data_dir):
    return quality.approx_distinct_officers(inputs.stops(spark, data_dir))


def violation_code_counts(spark, data_dir):
    return quality.violation_code_counts(inputs.stops(spark, data_dir))


def officer_stop_profile(spark, data_dir):
    return quality.officer_stop_profile(inputs.stops(spark, data_dir))


def officer_peer_benchmark(spark, data_dir):
    return peers.officer_peer_benchmark(inputs.stops(spark, data_dir))


def adjusted_race_odds(spark, data_dir):
    columns = ("city", "year", "reason_for_stop", "subject_race", "arrested")
    return peers.adjusted_race_odds(inputs.prepared(spark, data_dir, CFG, columns), CFG.race_order)


# ---------------------------------------------------------------- labels


# ---------------------------------------------------------------- inferential model


def reason_folded(spark, data_dir):
    prep = inputs.prepared(spark, data_dir, CFG, ("reason_for_stop",))
    return fold_reasons(prep, CFG).select("stop_id", "reason_for_stop", "reason_cat")


def exclude_reason(spark, data_dir):
    prep = inputs.prepared(spark, data_dir, CFG, ("reason_for_stop", "arrested"))
    return drop_reason(prep, CFG.excluded_reason).select("stop_id", "reason_for_stop", "arrested")


# ---------------------------------------------------------------- race-blind classifier
