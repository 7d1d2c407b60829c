"""Remove lines that many documents share: menus, licence notes, cookie banners."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopaudit.llm.text import pieces, small_batches, utf8
from stopaudit.session import fresh_path, stored

WHITE = b" \t\n\x0b\x0c\r"
KEYS = pa.list_(pa.struct([("key", pa.binary()), ("at", pa.list_(pa.int32()))]))
KEPT = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])


def line_keys(text: bytes) -> dict[bytes, list[int]]:
    """128-bit hash of each distinct normalised line of a text, with the line numbers where it stands.

    A line is normalised by stripping ASCII white space and lower-casing A to Z; empty ones have no key.
    """
    found: dict[bytes, list[int]] = {}
    for at, line in enumerate(text.split(b"\n")):
        if line := line.strip(WHITE).lower():
            found.setdefault(xxhash.xxh3_128_digest(line), []).append(at)
    return found


def _line_keys(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for part in pieces(texts):
        yield pa.array([[{"key": k, "at": at} for k, at in line_keys(x).items()] for x in utf8(part)], KEYS)


def _without_lines(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, drops in columns:
        done = 0
        for part in pieces([texts]):
            out = []
            for text, drop in zip(utf8(part), drops.slice(done, len(part)).to_pylist()):
                lines = text.split(b"\n")
                gone = {at for group in drop or () for at in group}
                kept = b"\n".join(x for at, x in enumerate(lines) if at not in gone) if gone else text
                out.append({"text": kept.decode(), "n_lines": len(lines), "n_dropped": len(gone)})
            done += len(part)
            yield pa.array(out, KEPT)


def drop_common_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Drop every line whose normalised form occurs in at least ``min_docs`` documents.

    ``docs`` has ``doc_id`` and ``text``. All its columns are returned with ``text`` replaced, plus
    ``n_lines`` (before) and ``n_dropped``, which replace input columns of those names. The other lines
    are joined again by line breaks. Each row counts as one document, also when its doc_id is null or
    repeated. A null or empty text is one empty line and returns as the empty text; empty lines are
    never dropped. An empty table gives an empty table.

    Only hashes and line numbers are counted and joined; the texts are shuffled once, by document. Counts
    are summed before their shuffle. The common lines' hashes are written to the shared folder, so that Spark
    knows their size: it broadcasts few of them, and else splits the join partition of a very common line.
    """
    small_batches(docs.sparkSession)
    keys = F.arrow_udf(_line_keys, "array<struct<key: binary, at: array<int>>>")
    without = F.arrow_udf(_without_lines, "struct<text: string, n_lines: bigint, n_dropped: bigint>").asNondeterministic()
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    lines = rows.select("id", "version", F.explode(keys("doc.text")).alias("line")).select("id", "version", "line.*")
    counted = lines.groupBy("key").count().filter(F.col("count") >= min_docs).select("key")
    common = stored(counted, fresh_path(docs.sparkSession, "common_lines"))
    drops = (lines.join(common, "key", "left_semi").groupBy("id", "version").agg(F.collect_set("at").alias("drops"))
             .select(F.col("id").alias("drop_id"), F.col("version").alias("drop_version"), "drops"))
    same = F.col("id").eqNullSafe(F.col("drop_id")) & (F.col("version") == F.col("drop_version"))
    out = rows.join(drops, same, "left").select("doc", without("doc.text", "drops").alias("new"))
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return out.select(*[F.col("new.text") if c == "text" else F.col(f"doc.`{c}`") for c in names], "new.n_lines", "new.n_dropped")
