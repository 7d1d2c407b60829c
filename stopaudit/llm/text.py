"""Helpers for the column functions that read texts in Python tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: A to Z in upper case; every other byte or character stays as it is.
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Rows that a task hands to Python at once.
BATCH = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Bound the session's Arrow batches to ``BATCH`` rows: whole texts are long, and a task holds several batches."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH:
        spark.conf.set(BATCH_SETTING, BATCH)


def pieces(arrays: Iterable[pa.Array], max_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Cut arrays of texts into slices of about ``max_bytes``, so that a task's memory stays level.

    Order and number of the rows stay; one text longer than ``max_bytes`` is a slice by itself. Memory that Arrow
    has freed goes back to the system after each slice: Python processes outlive their tasks, and several share a machine.
    """
    for array in arrays:
        ends = np.cumsum(pc.fill_null(pc.binary_length(array), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(array):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield array.slice(start, stop - start)
            pa.default_memory_pool().release_unused()
            start = stop


def utf8(array: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in array.cast(pa.binary()).to_pylist()]


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Scatter 64-bit numbers over all 64-bit numbers; different ones stay different."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
