"""Token ids of documents in binary files, with an index that finds any document by its key in constant time.

A folder holds for each range of keys ``<name>.ids``, the ids of its documents one after the other in ascending order of
key, as unsigned little-endian numbers of the width that the vocabulary needs, and ``<name>.npz``, the index of the range.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopaudit.llm.bpe import shared_coder
from stopaudit.llm.text import mixed, pieces, small_batches
from stopaudit.session import stored

FILES = "file string, first_key bigint, last_key bigint, n_docs bigint, n_ids bigint"
FOUND = "key bigint, file string, start bigint, n_ids bigint, payload binary"
#: Bytes read at once, at most, unless a document is longer.
READ = 8 << 20


class PerfectHash(NamedTuple):
    """Gives each of n different keys a place of its own from 0 to n-1.

    The keys are scattered over a row of bits twice as long as their number. A key that is alone at its bit takes it, the
    others go on to a next, shorter row. The place of a key is the number of taken bits before its own.
    """

    sizes: np.ndarray  # bits of each row
    words: np.ndarray  # all rows, 64 bits a word
    ranks: np.ndarray  # taken bits before each word

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        rows, left = [], keys
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = (mixed(left, len(rows)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            rows.append(alone)
            left = left[~alone[at]]
        words = np.packbits(np.concatenate([*rows, np.zeros(0, bool)]), bitorder="little").view("<u8")
        return cls(np.array([len(x) for x in rows], np.int64), words, np.cumsum(np.append(0, np.bitwise_count(words)), dtype=np.int64)[:-1])

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; a key that was not among the n has any place, or -1."""
        places, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for seed, size in enumerate(self.sizes.tolist()):
            at = start + (mixed(keys[left], seed) % np.uint64(size)).astype(np.int64)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            taken = (word >> bit & np.uint64(1)).astype(bool)
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            places[left[taken]] = (self.ranks[at >> 6] + before)[taken]
            left, start = left[~taken], start + size
        return places


class KeyIndex(NamedTuple):
    """Where the ids of each key's document lie in a file, and a fingerprint by which a foreign key is told."""

    hash: PerfectHash
    prints: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, sizes: np.ndarray) -> KeyIndex:
        """The index of documents stored in this order; a key that is there twice finds its first document."""
        distinct, first = np.unique(keys, return_index=True)
        found = PerfectHash.of(distinct)
        order = np.empty(len(distinct), np.int64)
        order[found.places(distinct)] = np.arange(len(distinct))
        starts = np.cumsum(np.append(0, sizes))[first]
        return cls(found, mixed(distinct, -1)[order], starts[order], sizes[first][order])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which keys have a document, and these documents' starts and sizes in ids."""
        if not len(self.prints):
            return np.zeros(len(keys), bool), self.starts, self.sizes
        places = self.hash.places(keys)
        known = (places >= 0) & (self.prints[places] == mixed(keys, -1))
        return known, self.starts[places[known]], self.sizes[places[known]]

    def saved(self, kind: np.dtype) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.hash._asdict(), prints=self.prints, starts=self.starts, lengths=self.sizes, kind=np.zeros(0, kind))
        return out.getvalue()

    @classmethod
    def loaded(cls, data: bytes) -> tuple[KeyIndex, np.dtype]:
        at = np.load(io.BytesIO(data))
        return cls(PerfectHash(*(at[x] for x in PerfectHash._fields)), at["prints"], at["starts"], at["lengths"]), at["kind"].dtype


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int, docs_per_file: int = 20_000) -> DataFrame:
    """Encode each whole ``text`` of ``docs`` (doc_id, text), add ``end_id`` and write all ids in order of doc_id into files.

    ``path`` is a new folder that all executors reach. Returns a row for each file: its name, smallest and largest doc_id, and numbers of
    documents and ids. A null text is empty. Documents without doc_id come first and can't be found by key, nor can any but
    the first (by text) of those that share a doc_id. No documents give no files. A file takes its name only when it is complete, so a task can be repeated.
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast(vocabulary)
    fs.FileSystem.from_uri(path)[0].create_dir(fs.FileSystem.from_uri(path)[1])
    n_files = max(spark.sparkContext.defaultParallelism, -(-docs.count() // docs_per_file))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, keys, sizes = shared_coder(shared.value), [], []
        kind = np.dtype("<u2" if max(coder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        name = f"part-{TaskContext.get().partitionId():06d}"
        store, folder = fs.FileSystem.from_uri(path)
        draft = f"{folder}/{name}.{uuid.uuid4().hex}"
        with store.open_output_stream(f"{draft}.ids", compression=None) as out:
            for batch in batches:
                keys.append(batch.column("doc_id"))
                for part in pieces([batch.column("text")]):
                    ids = coder.code(part)
                    out.write(np.insert(ids.values.to_numpy(), ids.offsets.to_numpy()[1:], end_id).astype(kind).tobytes())
                    sizes.append(ids.value_lengths().to_numpy().astype(np.int64) + 1)
        if not sizes:
            store.delete_file(f"{draft}.ids")
            return
        keys, sizes = pa.chunked_array(keys), np.concatenate(sizes)
        known = pc.drop_null(keys).to_numpy()
        with store.open_output_stream(f"{draft}.npz", compression=None) as out:
            index = KeyIndex.of(known, sizes[keys.null_count:])
            out.write(index._replace(starts=index.starts + sizes[:keys.null_count].sum()).saved(kind))
        for end in ("ids", "npz"):
            store.move(f"{draft}.{end}", f"{folder}/{name}.{end}")
        ends = [int(known[0]), int(known[-1])] if len(known) else [None, None]
        yield pa.RecordBatch.from_pylist([{"file": f"{path}/{name}", "first_key": ends[0], "last_key": ends[1], "n_docs": len(sizes), "n_ids": int(sizes.sum())}])

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange(n_files, "doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, FILES), f"{path}/files")


def read_ranges(file: pa.NativeFile, starts: np.ndarray, sizes: np.ndarray) -> Iterator[bytes]:
    """The bytes of each range of a file; ranges in order that lie side by side are read together, up to ``READ`` bytes."""
    ends, at = (starts + sizes).tolist(), 0
    starts = starts.tolist()
    while at < len(starts):
        stop = at + 1
        while stop < len(starts) and starts[stop] == ends[stop - 1] and ends[stop] - starts[at] <= READ:
            stop += 1
        file.seek(starts[at])
        data = memoryview(file.read(ends[stop - 1] - starts[at]))
        for i in range(at, stop):
            yield bytes(data[starts[i] - starts[at]:ends[i] - starts[at]])
        at = stop


def read_token_files(keys: DataFrame, files: DataFrame) -> DataFrame:
    """Read the documents of given keys (one column, bigint) from the files that ``write_token_files`` has listed.

    Returns key, file, start (ids before the document in its file), n_ids, and payload: the ids as unsigned 32-bit
    little-endian numbers. Keys without a document, null included, give no row; a key that is given twice gives two. The driver holds the
    first key of each file.
    """
    spark = keys.sparkSession
    ranges = sorted((r["first_key"], r["file"]) for r in files.filter("first_key is not null").select("first_key", "file").collect())
    if not ranges:
        return spark.createDataFrame([], FOUND)
    small_batches(spark)
    shared = spark.sparkContext.broadcast((np.array([x for x, _ in ranges]), [x for _, x in ranges]))
    kind = pa.schema([("key", pa.int64()), ("file", pa.string()), ("start", pa.int64()), ("n_ids", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, names = shared.value
        now = index = width = file = None
        for batch in batches:
            wanted = batch.column(0).to_numpy()
            which = np.searchsorted(firsts, wanted, side="right") - 1
            for k in np.unique(which[which >= 0]).tolist():
                if k != now:
                    store, path = fs.FileSystem.from_uri(names[k])
                    with store.open_input_stream(f"{path}.npz", compression=None) as saved:
                        index, width = KeyIndex.loaded(saved.read())
                    now, file = k, store.open_input_file(f"{path}.ids")
                own = wanted[which == k]
                known, starts, sizes = index.find(own)
                rows, held = [], 0
                for key, start, data in zip(own[known].tolist(), starts.tolist(), read_ranges(file, starts * width.itemsize, sizes * width.itemsize)):
                    rows.append((key, names[k], start, len(data) // width.itemsize, np.frombuffer(data, width).astype("<u4").tobytes()))
                    held += len(data)
                    if held > READ:
                        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), kind)], schema=kind)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), kind)], schema=kind)

    key = F.col(f"`{keys.columns[0]}`").cast("bigint").alias("key")
    tasks = max(spark.sparkContext.defaultParallelism, len(ranges))
    return keys.select(key).filter("key is not null").repartitionByRange(tasks, "key").sortWithinPartitions("key").mapInArrow(read, FOUND)
