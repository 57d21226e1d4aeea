"""Reading text columns of Arrow batches as flat byte arrays.

Operators that work on every byte of a corpus look at a whole Arrow batch at
once: one array with the bytes of all texts, and the offset where each text
starts. No Python string is made per row. Batches are cut into slices of
bounded size, so memory does not depend on how long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Rows that Spark hands to a Python worker at once. Texts of 100 kB then make
# a batch of some 50 MB, not one of a gigabyte.
ROWS_PER_BATCH = 512


def bound_batches(spark: SparkSession) -> None:
    """Keep the Arrow batches of this session small enough for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets) of a text column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    binary = column.cast(pa.binary()) if pa.types.is_string(column.type) else column
    binary = binary.cast(pa.large_binary())
    if binary.null_count:
        binary = pc.fill_null(binary, b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most `most_bytes` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finalizer)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


# One random 64-bit value per byte, for hashes of byte strings.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95  # odd, so every power has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    out = np.ones(max(count, 1), np.uint64)
    done = 1
    with np.errstate(over="ignore"):
        while done < count:
            step = np.uint64(pow(base, done, 1 << 64))
            take = min(done, count - done)
            out[done:done + take] = out[:take] * step
            done += take
    return out[:count]


class RollingHash:
    """Hashes of any substring of a byte array from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        with np.errstate(over="ignore"):
            terms = BYTE_CODES[data] * powers(_BASE, len(data))
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self._unshift = powers(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Mixed hash of data[start:end] for each pair; equal strings agree."""
        with np.errstate(over="ignore"):
            return mix((self._sums[ends] - self._sums[starts]) * self._unshift[starts] + (ends - starts).astype(np.uint64))
