"""Named jobs over the corpus tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopaudit.llm.bpe import code_texts
from stopaudit.llm.decontaminate import find_benchmark_text
from stopaudit.llm.language import fit_language_model, identify_language
from stopaudit.llm.line_dedup import drop_common_lines
from stopaudit.llm.personal_data import CHECKED, find_personal_data, fit_span_model
from stopaudit.llm.quality import fit_line_model, judge_quality
from stopaudit.llm.simhash import near_duplicate_groups
from stopaudit.llm.token_files import read_token_files, write_token_files
from stopaudit.llm.warc import normalise_archives, read_archives, write_archives
from stopaudit.session import fresh_path, table_path

WARC_DATE = "2024-01-01T00:00:00Z"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """The content of a vocabulary file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that at least ten documents share; per document, the counts and a digest of what stays."""
    kept = drop_common_lines(_table(spark, data_dir, "documents").select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: fingerprints of 3-word shingles within 2 bits."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out of the fit to measure it."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = fit_language_model(docs.filter("not held_out").select("text", "lang"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document's words, symbols and repeats, and judge whether it stays."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, fit_line_model(docs, _table(spark, data_dir, "labels"))).drop("text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into token ids and decode them; per document, the number of ids and both digests."""
    coded = code_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary())
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids into binary files and read each back by its key; per document, its place, size and checksum."""
    docs, end = _table(spark, data_dir, "documents"), 2
    files = write_token_files(docs, vocabulary(), fresh_path(spark, "token_files"), end)
    before = files.select("file", (F.sum("n_ids").over(Window.orderBy("first_key")) - F.col("n_ids")).alias("before"))  # one row a file
    found = read_token_files(docs.select("doc_id"), files).join(before, "file")
    return found.select(F.col("key").alias("doc_id"), (F.col("before") + F.col("start")).alias("start"), F.col("n_ids").alias("n_tokens"), F.crc32("payload").alias("ids_crc32"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in 10-word passages of a benchmark, and the items they come from."""
    found = find_benchmark_text(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"), size=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document: counts and digest of the checked ones, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_span_model(docs))
    sure = F.filter("spans", lambda s: s["base"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, CHECKED), F.sha2(listed(sure), 256).alias("base_sha256"), listed("spans").alias("spans"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page into web archives, normalise them to one gzip member per record, and read all records back."""
    folder = fresh_path(spark, "warc")
    write_archives(_table(spark, data_dir, "pages"), f"{folder}/crawled", WARC_DATE)
    records = read_archives(normalise_archives(spark, f"{folder}/crawled", f"{folder}/records"))

    def page(uri: str):
        return F.regexp_extract(uri, r"^<urn:page:(-?\d+)>$", 1).cast("bigint")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("kind").alias("record_type"), page("refers_to").alias("refers_to"))
