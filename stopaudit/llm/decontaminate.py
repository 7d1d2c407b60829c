"""Find and remove passages of evaluation benchmarks in training documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopaudit.llm.text import mixed, pieces, small_batches, utf8
from stopaudit.session import fresh_path, stored

#: A to Z become lower case, other ASCII bytes that are no letter or digit become blanks.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Bits of the filter for each benchmark window, at least and at most in all (32 MB), and how many of them a window sets.
BITS, LEAST_BITS, MOST_BITS, PROBES = 32, 1 << 10, 1 << 28, 8
#: An odd number and its inverse among 64-bit numbers, for hashes of runs of words.
BASE = 0x9E3779B97F4A7C15
BACK = pow(BASE, -1, 1 << 64)
SPOT = pa.struct([("start", pa.int32()), ("size", pa.int32()), ("window", pa.binary())])
POSSIBLE = pa.struct([("n_words", pa.int64()), ("spots", pa.list_(SPOT))])
HITS = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("clean", pa.string())])
HITS_SQL = "struct<n_words: bigint, n_hit: bigint, items: array<string>, clean: string>"


class Words:
    """The normalised words of a batch of texts, one after the other, with hashes of all runs of them."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(PLAIN, np.uint8)[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]]
        ends = ends - ends[0]
        inside, cuts = data != 32, np.zeros(len(data) + 1, bool)
        cuts[1:-1] = inside[1:] != inside[:-1]
        cuts[ends] = True
        cuts = np.flatnonzero(cuts)
        own = inside[cuts[:-1]]
        self.words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).filter(pa.array(own))
        self.text = np.searchsorted(ends, cuts[:-1][own], side="right") - 1
        self.first = np.searchsorted(self.text, np.arange(len(texts) + 1))
        coded = self.words.dictionary_encode()
        hashes = np.array([xxhash.xxh3_64_intdigest(x) for x in coded.dictionary.to_pylist()], np.uint64)[coded.indices.to_numpy()]
        powers = np.cumprod(np.full(len(hashes), BASE, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
        self.back = np.cumprod(np.full(len(hashes), BACK, np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the runs of ``size`` words of one text start, and a hash of each."""
        last = max(0, len(self.text) - size + 1)
        starts = np.flatnonzero(self.text[:last] == self.text[size - 1:size - 1 + last])
        return starts, mixed((self.sums[starts + size] - self.sums[starts]) * self.back[starts], size)

    def run(self, start: int, size: int) -> bytes:
        return b" ".join(self.words.slice(start, size).to_pylist())


@dataclass(frozen=True)
class WindowFilter:
    """A Bloom filter of the benchmark's windows, and their lengths."""

    bits: np.ndarray  # 64 a number
    sizes: list[int]

    def possible(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes may be among those of the benchmark."""
        left = np.arange(len(hashes))
        for probe in range(PROBES):
            at = place(hashes[left], probe, 64 * len(self.bits))
            left = left[(self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)]
        return left


def place(hashes: np.ndarray, probe: int, n_bits: int) -> np.ndarray:
    """The bit of each hash for a probe; ``n_bits`` is a power of two."""
    return (hashes + np.uint64(probe) * (hashes >> np.uint64(32) | np.uint64(1))) & np.uint64(n_bits - 1)


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """All runs of ``size`` words of ``benchmark`` (item_id, text) with their hashes; an item with fewer words, but not none, is one run."""
    kind = pa.list_(pa.struct([("size", pa.int32()), ("window", pa.binary()), ("hash", pa.int64())]))

    @F.arrow_udf("array<struct<size: int, window: binary, hash: bigint>>")
    def windows(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in pieces(texts, 1 << 20):
            words = Words(part)
            lengths, out = np.diff(words.first), [[] for _ in range(len(part))]
            for n in np.unique(np.minimum(lengths[lengths > 0], size)).tolist():
                for start, code in zip(*(x.tolist() for x in words.windows(n))):
                    text = words.text[start]
                    if n == min(size, lengths[text]):
                        out[text].append({"size": n, "window": words.run(start, n), "hash": code - (code >> 63 << 64)})
            yield pa.array(out, kind)

    return benchmark.select(F.col("item_id").cast("string").alias("item"), F.explode(windows("text")).alias("at")).select("item", "at.*").distinct()


def window_filter(told: DataFrame) -> WindowFilter:
    """The filter of all windows. Its size grows with their number up to 32 MB; beyond that, more runs of words are looked up in vain."""
    n_bits = LEAST_BITS
    while n_bits < min(MOST_BITS, BITS * told.count()):
        n_bits *= 2

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hash").to_numpy().view(np.uint64)
            at = np.unique(np.concatenate([place(hashes, probe, n_bits) for probe in range(PROBES)]))
            words, first = np.unique(at >> np.uint64(6), return_index=True)
            bits = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first) if len(at) else at
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "bits": bits.view(np.int64)})

    found = told.select("hash").mapInArrow(partial, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(n_bits // 64, np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return WindowFilter(bits, sorted(r["size"] for r in told.select("size").distinct().collect()))


def _result(text: bytes, n_words: int, spans: list[tuple[int, int]], items: set[str], clean: bool) -> dict:
    hit = bytearray(n_words)
    for start, size in spans:
        hit[start:start + size] = b"\1" * size
    if clean and spans:
        places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(PLAIN))]
        kept, done = [], 0
        for run in re.finditer(b"\1+", bytes(hit)):
            kept.append(text[done:places[run.start()][0]])
            done = places[run.end() - 1][1]
        text = b"".join([*kept, text[done:]])
    return {"n_words": n_words, "n_hit": hit.count(1), "items": sorted(items), "clean": text.decode() if clean else None}


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = 10, clean: bool = False) -> DataFrame:
    """Look for every window of ``size`` words of ``benchmark`` (item_id, text) in the whole text of each document.

    Letters A to Z are lower-cased; words are runs of letters, digits and non-ASCII characters. Adds n_words,
    n_hit (words inside any occurrence), ``items`` (sorted ids of the items found) and, if ``clean``, the text
    without those words, in place of input columns of those names. Null texts and items without words match
    nothing; items without an id count as hits but are not listed; repeated items are one. Every row of
    ``docs`` returns once.

    A filter of the windows' hashes, of bounded size, is broadcast and tells nearly all documents to be clean. Only documents with
    possible hits are stored and shuffled: their windows are compared with the benchmark's, word for word, in a join.
    """
    spark = docs.sparkSession
    small_batches(spark)
    folder = fresh_path(spark, "benchmark_text")
    told = stored(benchmark_windows(benchmark, size), f"{folder}/windows")
    shared = spark.sparkContext.broadcast(window_filter(told))

    @F.arrow_udf("struct<n_words: bigint, spots: array<struct<start: int, size: int, window: binary>>>")
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for part in pieces(texts):
            words = Words(part)
            spots: list[list[dict]] = [[] for _ in range(len(part))]
            for n in known.sizes:
                starts, hashes = words.windows(n)
                for start in starts[known.possible(hashes)].tolist():
                    text = words.text[start]
                    spots[text].append({"start": start - words.first[text], "size": n, "window": words.run(start, n)})
            yield pa.StructArray.from_arrays([pa.array(np.diff(words.first)), pa.array(spots, pa.list_(SPOT))], fields=list(POSSIBLE))

    @F.arrow_udf(HITS_SQL)
    def summed(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, counts, spans, items in columns:
            rows = zip(utf8(texts), counts.to_pylist(), spans.to_pylist(), items.to_pylist())
            yield pa.array([_result(x, n, [(s["start"], s["size"]) for s in a or ()], set(b or ()), clean) for x, n, a, b in rows], HITS)

    scanned = docs.select(F.struct("*").alias("doc")).select("doc", scan.asNondeterministic()("doc.text").alias("found"))
    some = stored(scanned.filter("size(found.spots) > 0").withColumns({"id": F.col("doc.doc_id"), "version": F.xxhash64("doc.text")}), f"{folder}/possible")
    items = told.groupBy("window").agg(F.collect_set("item").alias("window_items"))
    hits = (some.select("id", "version", F.explode("found.spots").alias("at")).select("id", "version", "at.*").join(items, "window")
            .groupBy("id", "version").agg(F.collect_set(F.struct("start", "size")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("window_items"))).alias("items"))
            .withColumnsRenamed({"id": "hit_id", "version": "hit_version"}))
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version"))
    marked = some.join(hits, same, "left").select("doc", summed("doc.text", "found.n_words", "spans", "items").alias("found"))
    text = F.coalesce("doc.text", F.lit("")) if clean else F.lit(None).cast("string")
    rest = scanned.filter("size(found.spots) = 0").select("doc", F.struct(
        F.col("found.n_words").alias("n_words"), F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<string>").alias("items"), text.alias("clean")).alias("found"))
    names = [c for c in docs.columns if c not in HITS.names]
    return rest.union(marked).select(*[F.col(f"doc.`{c}`") for c in names], "found.*").drop(*([] if clean else ["clean"]))
