"""Clean a document corpus for training: judge quality, drop common lines and near duplicates, decontaminate, encode.

Each stage takes the documents that the stage before kept and returns those to keep, with the columns of
``documents``; the last returns token ids. ``run`` stores every stage's result in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopaudit.llm.bpe import code_texts
from stopaudit.llm.decontaminate import find_benchmark_text
from stopaudit.llm.line_dedup import drop_common_lines
from stopaudit.llm.quality import fit_line_model, judge_quality
from stopaudit.llm.queries import vocabulary
from stopaudit.llm.simhash import drop_near_duplicates
from stopaudit.session import fresh_path, table_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and are mostly content."""
    model = fit_line_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return judge_quality(docs, model).filter("kept").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that ten or more of them share."""
    return drop_common_lines(docs, min_docs=10).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = find_benchmark_text(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), size=10)
    return found.filter("n_hit = 0").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return code_texts(docs.select("doc_id", "lang", "source", "text"), vocabulary(), decode=False).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_quality),
    ("common lines", drop_lines),
    ("near duplicates", one_of_each),
    ("benchmark text", drop_benchmark_text),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the token ids of those that stay."""
    folder, docs = fresh_path(spark, "corpus"), spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
