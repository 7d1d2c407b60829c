"""Input tables of a data folder and the shared derived inputs of several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopaudit.config import DEFAULT_CONFIG, AuditConfig
from stopaudit.operators.encode import label_encode, split_parts
from stopaudit.operators.prepare import PREPARED_COLUMNS, enrich_stops, prepare_stops
from stopaudit.session import fresh_path, input_state, path_exists, stored, table_path, work_path
from stopaudit.sources.crime import read_crime
from stopaudit.sources.stops import read_stops


def stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stops(spark, table_path(data_dir, "traffic_stops"))


def crime(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_crime(spark, table_path(data_dir, "crime_reports"))


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "crime_sheet_cells"))


def prepared(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, columns: tuple[str, ...] = PREPARED_COLUMNS) -> DataFrame:
    """Prepared stops with ``stop_id`` and the named columns, so that no others are read or shuffled."""
    return prepare_stops(stops(spark, data_dir), cfg, tuple(dict.fromkeys(("stop_id", *columns))))


def enriched(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, columns: tuple[str, ...] = PREPARED_COLUMNS) -> DataFrame:
    """Prepared stops with the named columns, ``city`` and ``year`` among them, and the crime rates of their city and year."""
    return enrich_stops(prepared(spark, data_dir, cfg, columns), crime(spark, data_dir))


def model_table(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label-coded classifier rows with their split part, written once and read back.

    Storing the table fixes each stop's part for every later job (training, scoring, audit)
    and cuts the lineage of preparation, enrichment, coding and split.
    """
    path = work_path(spark, "model_rows", data_dir, repr(cfg), input_state(spark, data_dir))
    rows = split_parts(stored(label_encode(enriched(spark, data_dir, cfg), cfg), fresh_path(spark, "coded_rows")), cfg)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored_model_table(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The stored classifier rows, made when missing."""
    path = work_path(spark, "model_rows", data_dir, repr(cfg), input_state(spark, data_dir))
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    return model_table(spark, data_dir, cfg)


def train_part(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("part") == "train")


def test_part(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("part") == "test")
