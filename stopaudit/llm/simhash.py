"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopaudit.llm.components import connected_components
from stopaudit.llm.text import pieces, small_batches, utf8
from stopaudit.session import fresh_path, shared_dir, stored

BITS = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """64 bits; each is 1 if it is set in over half of the hashes of all word shingles, repeats included.

    Words are cut at ASCII white space, after lower-casing A to Z. A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint 0. Returned as a signed number.
    """
    words = text.lower().split()
    if not words:
        return 0
    total, ones, step = max(1, len(words) - shingle + 1), np.zeros(BITS, np.int64), 1 << 14
    for start in range(0, total, step):
        grams = [b" ".join(words[i:i + shingle]) for i in range(start, min(total, start + step))]
        hashes = np.array([xxhash.xxh64_intdigest(x, 42) for x in grams], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total).view(">i8")[0])


def _fingerprints(shingle: int):
    @F.arrow_udf("bigint")
    def fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in pieces(texts):
            yield pa.array([fingerprint(x, shingle) for x in utf8(part)], pa.int64())
    return fingerprints


def _ball(radius: int) -> Column:
    """All masks of up to ``radius`` bits, each with its number of bits."""
    masks = [(sum(1 << b for b in bits), n) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    signed = [(m - (1 << BITS) if m >= 1 << (BITS - 1) else m, n) for m, n in masks]
    return F.array(*[F.struct(F.lit(m).cast("bigint").alias("mask"), F.lit(n).alias("n")) for m, n in signed])


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (``print``) within ``max_bits`` differing bits.

    Two such fingerprints meet in the middle: some value lies within half the distance of both. Each
    fingerprint is sent to all values around it. At a value, every fingerprint is linked to the smallest of
    the nearer half, from which all are within ``max_bits``. That joins what all pairs would join, with one
    link a row; a value is reached by no more fingerprints than its ball holds, however large the table.
    """
    near = max_bits // 2
    sent = (prints.select("print", F.explode(_ball(max_bits - near)).alias("step"))
            .select(F.col("print").bitwiseXOR(F.col("step.mask")).alias("value"), "print",
                    *([] if max_bits % 2 == 0 else [(F.col("step.n") <= near).alias("near")])))
    nearer = F.col("print") if max_bits % 2 == 0 else F.when(F.col("near"), F.col("print"))
    centre = F.min(nearer).over(Window.partitionBy("value"))
    links = sent.select(F.col("print").alias("a"), centre.alias("b")).filter("a <> b")
    return links.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or by others, at ``max_bits`` or fewer bits.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: doc_id,
    ``version`` (hash of the text, which tells apart rows that share a doc_id), ``print`` (bigint),
    ``component_id`` (smallest doc_id of the group; null only if all are null) and ``stays`` (true for
    the group's first document by doc_id, null last, then version; repeated rows of it are all true).
    Null, empty and wordless texts share fingerprint 0 and so one group. An empty table gives an empty one.

    Copies are folded into their fingerprint before any search, so a large group of copies costs one row.
    """
    small_batches(docs.sparkSession)
    shared_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), _fingerprints(shingle)("text").alias("print")).checkpoint()
    order = [F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), F.col("version")]
    prints = rows.groupBy("print").agg(F.min(F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)])).alias("first"))
    roots = connected_components(linked_fingerprints(prints.select("print"), max_bits))
    classes = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    firsts = stored(classes.groupBy("root").agg(F.min("first").alias("first")), fresh_path(docs.sparkSession, "groups"))
    found = classes.select("print", "root").join(firsts, "root").select("print", "first")
    stays = (F.col("doc_id").eqNullSafe(F.col("component_id"))) & (F.col("version") == F.col("first.o2"))
    return (rows.join(found, "print")
            .withColumn("component_id", F.when(~F.col("first.o0"), F.col("first.o1")))
            .select("doc_id", "version", "print", "component_id", stays.alias("stays")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    The document that stays is the group's first by doc_id; of repeated rows of it, one stays.
    """
    groups = near_duplicate_groups(docs, shingle, max_bits).filter("stays").select(F.col("doc_id").alias("id"), "version").distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_version"))
    same = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_version") == F.col("version"))
    return rows.join(groups, same, "left_semi").dropDuplicates(["row_id", "row_version"]).select("doc.*")
