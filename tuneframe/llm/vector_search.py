"""Nearest vectors by cosine over randomly rotated one-bit codes.

Every vector is scaled to length one, turned by a random rotation into a longer
space and reduced to the signs of its coordinates, packed into machine words. A
query's inner product with a vector follows from the bits that the two share and
one correction number per vector, with a known error bound. A query is compared
with the codes of all vectors; those whose upper bound reaches the k-th best
exact cosine found so far are compared exactly.

Vectors and queries meet in blocks of fixed size, so memory is bounded and the
work spreads over all executors, however many queries there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_path

BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
QUERY_BITS = 4  # a query's coordinates are rounded to 16 steps


@dataclass(frozen=True)
class Search:
    """`longer` bits of code per dimension, rounded up to whole words; `doubt`
    is the width of the error bound in standard deviations."""

    nearest: int = 5
    longer: int = 4
    doubt: float = 2.5
    block: int = 4096
    query_block: int = 1024


@lru_cache(maxsize=8)
def rotation(size: int, bits: int) -> np.ndarray:
    """`size` orthonormal rows in a space of `bits` dimensions."""
    random = np.random.default_rng(size).normal(size=(bits, size))
    return np.linalg.qr(random)[0].T


def code_bits(size: int, search: Search) -> int:
    return -(-size * search.longer // 64) * 64


def encode(unit: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(packed signs, correction): the correction is the inner product of a
    turned vector with the unit vector of its signs."""
    turned = unit @ rotation(unit.shape[1], bits)
    packed = np.packbits(turned > 0, axis=1).view(np.uint64)
    return packed, np.abs(turned).sum(axis=1) / np.sqrt(bits)


def estimate(codes: np.ndarray, corrections: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Estimated inner products (query, vector) from packed bits."""
    bits = codes.shape[1] * 64
    turned = queries @ rotation(queries.shape[1], bits)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2 ** QUERY_BITS - 1), 1e-12)
    levels = np.rint((turned - low) / step).astype(np.uint8)
    shared = np.zeros((len(queries), len(codes)), np.int32)
    for plane in range(QUERY_BITS):
        packed = np.packbits((levels >> plane) & 1, axis=1).view(np.uint64)
        for word in range(codes.shape[1]):
            shared += np.bitwise_count(packed[:, word, None] & codes[None, :, word]).astype(np.int32) << plane
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int32)
    positive = step * shared + low * ones
    return (2 * positive - turned.sum(axis=1, keepdims=True)) / np.sqrt(bits) / corrections


def cosine(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows; equal rows give equal values anywhere."""
    length = np.sqrt((one * one).sum(axis=1)) * np.sqrt((two * two).sum(axis=1))
    return (one * two).sum(axis=1) / length


def search_block(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, codes: np.ndarray,
                 corrections: np.ndarray, search: Search) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, chosen vectors, cosines): at least the nearest ones of each query
    within the block; a query never meets its own row."""
    unit = queries / np.sqrt((queries * queries).sum(axis=1, keepdims=True))
    bound = search.doubt * np.sqrt(np.maximum(1 - corrections ** 2, 0) / (codes.shape[1] * 64 - 1)) / corrections
    for at in range(0, len(queries), 128):
        guessed = estimate(codes, corrections, unit[at:at + 128])
        guessed[query_rows[at:at + 128, None] == rows[None, :]] = -np.inf
        for k, guess in enumerate(guessed, at):
            first = np.argpartition(-guess, min(4 * search.nearest, len(guess)) - 1)[:4 * search.nearest]
            first = first[guess[first] > -np.inf]
            exact = np.sort(cosine(np.repeat(queries[k:k + 1], len(first), 0), vectors[first]))
            reached = exact[-search.nearest] if len(exact) >= search.nearest else -np.inf
            chosen = np.union1d(first, np.flatnonzero((guess + bound >= reached) & (guess > -np.inf)))
            scores = cosine(np.repeat(queries[k:k + 1], len(chosen), 0), vectors[chosen])
            if len(scores) > search.nearest:
                least = np.partition(scores, -search.nearest)[-search.nearest]
                chosen, scores = chosen[scores >= least], scores[scores >= least]
            yield k, chosen, scores


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite, complete and not all zero."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(wrong, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def _blocks(rows: DataFrame, size: int, bits: Search | None) -> DataFrame:
    """Rows of equal dimension packed into blocks of at most `size`."""
    def pack(part: list[tuple[int, int | None, bytes]], dimension: int) -> dict:
        vectors = np.frombuffer(b"".join(p[2] for p in part)).reshape(len(part), dimension)
        made = {"dimension": dimension, "rows": np.array([p[0] for p in part], np.int64).tobytes(),
                "ids": [p[1] for p in part], "vectors": vectors.tobytes()}
        if bits is not None:
            unit = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
            codes, corrections = encode(unit, code_bits(dimension, bits))
            made |= {"codes": codes.tobytes(), "corrections": corrections.tobytes()}
        return made

    kinds = {"dimension": pa.int32(), "rows": pa.binary(), "ids": pa.list_(pa.int64()), "vectors": pa.binary()}
    schema = "dimension int, rows binary, ids array<long>, vectors binary"
    if bits is not None:
        kinds |= {"codes": pa.binary(), "corrections": pa.binary()}
        schema += ", codes binary, corrections binary"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            for row, vec_id, vector in zip(batch.column("row").to_pylist(), batch.column("vec_id").to_pylist(), batch.column("embedding")):
                values = vector.values.to_numpy(zero_copy_only=False)
                part = waiting.setdefault(len(values), [])
                part.append((row, vec_id, values.tobytes()))
                if len(part) == size:
                    yield pa.RecordBatch.from_pylist([pack(waiting.pop(len(values)), len(values))], pa.schema(kinds))
        for dimension, part in waiting.items():
            yield pa.RecordBatch.from_pylist([pack(part, dimension)], pa.schema(kinds))

    return rows.select("row", "vec_id", "embedding").mapInArrow(run, schema)


def nearest_vectors(vectors: DataFrame, is_query: Column, search: Search = Search()) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest other rows of each query row.

    `vectors` has vec_id and embedding; `is_query` picks the queries among its
    rows. Ties go to the smaller vec_id. Vectors that are null, zero, or hold
    null or non-finite components take no part; vectors of different dimension
    are not compared. A repeated row is a candidate for its twin. With too few
    candidates a query has fewer results."""
    spark = vectors.sparkSession
    path = fresh_path(spark, "vector-search")
    vectors.where(usable(F.col("embedding"))).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(is_query, F.lit(False)).alias("is_query")).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    # Of rows with one and the same vector only the smallest ids can be among
    # the nearest, one more than asked for as a query is not its own neighbour.
    order = Window.partitionBy("embedding").orderBy(F.asc_nulls_last("vec_id"), "row")
    distinct = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= search.nearest + 1)
    _blocks(distinct, search.block, search).withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{path}/blocks")
    _blocks(rows.where("is_query"), search.query_block, None).write.parquet(f"{path}/queries")
    blocks = spark.read.parquet(f"{path}/blocks")
    asked = spark.read.parquet(f"{path}/queries").select(
        "dimension", F.col("rows").alias("q_rows"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    # Every block of queries goes to every block of vectors of its dimension.
    sent = asked.join(blocks.select("dimension", "block"), "dimension").drop("dimension")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                size = pair["dimension"]
                queries = np.frombuffer(pair["q_vectors"]).reshape(-1, size)
                query_rows, own = np.frombuffer(pair["q_rows"], np.int64), np.frombuffer(pair["rows"], np.int64)
                ids = pair["ids"]
                found = [(int(query_rows[k]), pair["q_ids"][k], ids[i], int(own[i]), float(score)) for k, chosen, scores in search_block(
                    queries, query_rows, np.frombuffer(pair["vectors"]).reshape(-1, size), own,
                    np.frombuffer(pair["codes"], np.uint64).reshape(len(own), -1), np.frombuffer(pair["corrections"]), search,
                ) for i, score in zip(chosen, scores)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64() if k == 4 else pa.int64()) for k, c in enumerate(zip(*found))],
                                                     ["query_row", "query_id", "vec_id", "row", "score"])

    before = spark.conf.get(BATCH)
    spark.conf.set(BATCH, "8")  # a row is a block of some megabytes
    try:
        blocks.join(sent, "block").mapInArrow(
            run, "query_row long, query_id long, vec_id long, row long, score double").write.parquet(f"{path}/found")
    finally:
        spark.conf.set(BATCH, before)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row")
    return spark.read.parquet(f"{path}/found").withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= search.nearest).select("query_id", "rank", "vec_id", "score")
