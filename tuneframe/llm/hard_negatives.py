"""Hard negatives: for an anchor and a similar vector of its own label, the most
similar vectors of other labels that are not more similar than that one.

Scores are inner products of whole numbers, so they are exact and the same
everywhere. One more coordinate gives all vectors the same length; then a window
of scores is a window of distances from the anchor, and a multiway hyperplane tree
(`split_tree`) tells which leaves can hold such vectors. The tree is fitted on a
bounded sample; every vector is in a leaf, and leaves are compared exactly.

Leaves are stored in blocks of bounded size, so one leaf may hold any part of the
table. The anchors that reach a leaf are sent to each of its blocks and stream past
it; neither a leaf nor its anchors are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_path
from .split_tree import SplitTree
from .vector_search import BATCH

MOST = 2 ** 62  # above every score
BLOCK_BYTES = 1 << 20
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Mining:
    """Components are multiplied by `scale` and rounded down. Each anchor has
    `positives` vectors of its label, and each of those `negatives` of others, with
    at least `percent` of its score. The tree is fitted on `sample` vectors."""

    scale: int = 256
    positives: int = 5
    negatives: int = 5
    percent: int = 80
    sample: int = 16_384


class Space:
    """The tree and the length that all vectors get."""

    def __init__(self, sample: np.ndarray, square: int, least: int):
        self.square = float(square)
        self.exact = np.float64 if square < 2 ** 53 else np.int64
        self.tree = SplitTree(self.lift(sample), least=least)

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with a coordinate more, all of the same length."""
        vectors = vectors.astype(float)
        rest = np.sqrt(np.maximum(self.square - (vectors * vectors).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def leaves(self, anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """(anchor, leaf): whether a leaf may hold scores from `lows` to `highs`."""
        anchors = anchors.astype(float)
        own = (anchors * anchors).sum(axis=1)
        inner, outer = (np.sqrt(np.maximum(own + self.square - 2.0 * bound, 0)) for bound in (highs, lows))
        slack = 1e-6 * np.sqrt(self.square) + 1e-6  # far above any rounding error
        return self.tree.reachable(np.column_stack([anchors, np.zeros(len(anchors))]), inner - slack, outer + slack)


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists have one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@contextmanager
def _batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand at most `rows` rows to a Python worker at once, for what runs inside."""
    before = spark.conf.get(BATCH)
    spark.conf.set(BATCH, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH, before)


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(wrong, F.lit(True)) & (F.size(vector) > 0)


def _with_leaves(rows: DataFrame, space: Space) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = space.tree.assign(space.lift(_matrix(batch.column("vector"))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], [*batch.schema.names, "leaf"])

    return rows.select("row", "vec_id", "label", "vector").mapInArrow(
        run, "row long, vec_id long, label long, vector array<long>, leaf long")


def _blocks(rows: DataFrame, space: Space) -> DataFrame:
    """The rows of each leaf in blocks, one for each Arrow batch that has some.
    `reach` tells how far the rows of a block are from the split points above them."""
    kinds = pa.schema({"block": pa.int64(), "leaf": pa.int64(), "rows": pa.list_(pa.int64()), "ids": pa.list_(pa.int64()),
                       "labels": pa.list_(pa.int64()), "vectors": pa.binary(), "reach": pa.binary()})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            leaves = batch.column("leaf").to_numpy()
            bounds = np.flatnonzero(np.diff(leaves, prepend=-1, append=-1))
            for start, end in zip(bounds, bounds[1:]):
                part, leaf = batch.slice(start, end - start), int(leaves[start])
                vectors = _matrix(part.column("vector"))
                yield pa.RecordBatch.from_pylist([{
                    "block": block, "leaf": leaf, "rows": part.column("row").to_pylist(), "ids": part.column("vec_id").to_pylist(),
                    "labels": part.column("label").to_pylist(), "vectors": vectors.tobytes(),
                    "reach": space.tree.reach(leaf, space.lift(vectors)).tobytes()}], kinds)
                block += 1

    return rows.repartitionByRange("leaf", "row").sortWithinPartitions("leaf").mapInArrow(
        run, "block long, leaf long, rows array<long>, ids array<long>, labels array<long>, vectors binary, reach binary")


def _learn_ranges(blocks: DataFrame, space: Space) -> None:
    """Give the tree the distance ranges of all rows. Their number depends on the
    tree alone, so they fit the driver."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reaches: dict[int, np.ndarray] = {}
        for batch in batches:
            for leaf, data in zip(batch.column("leaf").to_pylist(), batch.column("reach").to_pylist()):
                _widen(reaches, leaf, data)
        yield pa.RecordBatch.from_pydict({"leaf": list(reaches), "reach": [r.tobytes() for r in reaches.values()]},
                                         pa.schema({"leaf": pa.int64(), "reach": pa.binary()}))

    reaches: dict[int, np.ndarray] = {}
    merged = blocks.select("leaf", "reach").repartition("leaf").mapInArrow(run, "leaf long, reach binary")
    for leaf, data in merged.collect():
        _widen(reaches, leaf, bytes(data))
    space.tree.learn(reaches)


def _widen(reaches: dict[int, np.ndarray], leaf: int, data: bytes) -> None:
    low, high = np.frombuffer(data).reshape(2, -1)
    if leaf in reaches:
        low, high = np.minimum(low, reaches[leaf][0]), np.maximum(high, reaches[leaf][1])
    reaches[leaf] = np.stack([low, high])


def _routed(asked: DataFrame, space: Space, own_leaf: bool) -> DataFrame:
    """One row for each anchor and leaf that may hold what it asks for, or only
    the leaf that the anchor itself falls into."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = _matrix(batch.column("vector"))
            if own_leaf:
                at, leaves = np.arange(len(anchors)), space.tree.assign(space.lift(anchors))
            else:
                lows = np.array([min(x) for x in batch.column("lows").to_pylist()], float)
                highs = np.array([max(x) for x in batch.column("highs").to_pylist()], float)
                at, leaves = np.nonzero(space.leaves(anchors, lows, highs))
            sent = batch.take(pa.array(at))
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(leaves.astype(np.int64))], [*batch.schema.names, "leaf"])

    return asked.select("anchor", "own", "vector", "lows", "highs").mapInArrow(
        run, "anchor long, own long, vector array<long>, lows array<long>, highs array<long>, leaf long")


def _meet(block: dict, anchors: pa.RecordBatch, exact: type, other_labels: bool, most: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(anchor, window, row, vec_id, score): the best of a block in each window."""
    own = anchors.column("own").to_numpy()
    rows = anchors.column("anchor").to_numpy()
    lows, highs = anchors.column("lows").to_pylist(), anchors.column("highs").to_pylist()
    scores = (_matrix(anchors.column("vector")).astype(exact) @ block["vectors"].astype(exact).T).astype(np.int64)
    fits = (own[:, None] == block["labels"]) != other_labels
    fits &= (scores >= np.array([min(x) for x in lows])[:, None]) & (scores <= np.array([max(x) for x in highs])[:, None])
    fits &= rows[:, None] != block["rows"]
    for k in np.flatnonzero(fits.any(axis=1)):
        found = np.flatnonzero(fits[k])
        found = found[np.lexsort((block["rows"][found], block["order"][found], -scores[k, found]))]
        falling = -scores[k, found]
        for window, (low, high) in enumerate(zip(lows[k], highs[k])):
            start, end = np.searchsorted(falling, -high), np.searchsorted(falling, -low, side="right")
            for i in found[start:min(end, start + most)]:
                yield int(rows[k]), window, int(block["rows"][i]), block["ids"][i], int(scores[k, i])


def _open(row: dict) -> dict:
    ids = row["ids"]
    return {"rows": np.array(row["rows"]), "labels": np.array(row["labels"]), "ids": ids,
            "order": np.array([2 ** 63 - 1 if i is None else i for i in ids]),  # those without an id come last
            "vectors": np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)}


def _search(asked: DataFrame, blocks: DataFrame, space: Space, most: int, other_labels: bool = False, own_leaf: bool = False) -> DataFrame:
    """The `most` best vectors in each score window of each anchor.

    `asked` has anchor (its row), own (its label), vector, and the windows' lows
    and highs. Each block meets the anchors that were sent to its leaf."""
    exact = space.exact
    sent = _routed(asked, space, own_leaf).join(blocks.select("leaf", "block"), "leaf").drop("leaf")
    data = blocks.drop("leaf", "reach")
    stream = data.unionByName(sent, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", F.asc_nulls_first("anchor"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            # A block comes first, then its anchors.
            heads = np.flatnonzero(batch.column("anchor").is_null().to_numpy(zero_copy_only=False))
            bounds = np.unique(np.concatenate([[0], heads, heads + 1, [batch.num_rows]]))
            for start, end in zip(bounds, bounds[1:]):
                part = batch.slice(start, end - start)
                if start in heads:
                    block = part
                    continue
                if isinstance(block, pa.RecordBatch):  # only blocks with anchors are unpacked
                    block = _open(block.select(["rows", "ids", "labels", "vectors"]).to_pylist()[0])
                found = list(_meet(block, part, exact, other_labels, most))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["anchor", "place", "row", "vec_id", "score"])

    best = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row")
    return stream.mapInArrow(run, "anchor long, place long, row long, vec_id long, score long").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= most)


def _fit(rows: DataFrame, mining: Mining) -> Space:
    square, count = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)), F.count("*")).first()
    if square >= 2 ** 62:
        raise ValueError("components too large for scores of 64 bits")
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("row")).limit(mining.sample).select("vector").collect()])
    # Split further where more than four blocks of rows are to be expected.
    return Space(sample, int(square * (1 + 1e-9)) + 1, 4 * _block_rows(sample.shape[1]) * len(sample) // count + 1)


def _block_rows(size: int) -> int:
    return max(1, BLOCK_BYTES // (8 * size))


def _mine(rows: DataFrame, size: int, mining: Mining, path: str) -> DataFrame:
    spark = rows.sparkSession
    space = _fit(rows, mining)
    # Of equal vectors with one label only the smallest ids can be among the
    # first, one more than asked for as an anchor is not its own positive.
    order = Window.partitionBy("vector", "label").orderBy(F.asc_nulls_last("vec_id"), "row")
    distinct = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max(mining.positives, mining.negatives) + 1)
    _with_leaves(distinct, space).write.parquet(f"{path}/leaves")
    with _batches(spark, _block_rows(size)):
        _blocks(spark.read.parquet(f"{path}/leaves"), space).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    _learn_ranges(blocks, space)

    anchors = rows.where("is_anchor").select(F.col("row").alias("anchor"), F.col("label").alias("own"), "vector", F.col("vec_id").alias("anchor_id"))
    all_scores = anchors.withColumns({"lows": F.array(F.lit(-MOST)), "highs": F.array(F.lit(MOST))})
    with _batches(spark, 128):
        # What an anchor finds in its own leaf limits how far it has to look.
        _search(all_scores, blocks, space, mining.positives, own_leaf=True).write.parquet(f"{path}/first")
        least = spark.read.parquet(f"{path}/first").groupBy("anchor").agg(F.count("*").alias("found"), F.min("score").alias("least"))
        low = F.when(F.col("found") == mining.positives, F.col("least")).otherwise(-MOST)
        _search(all_scores.join(least, "anchor", "left").withColumn("lows", F.array(low)), blocks, space, mining.positives).select(
            "anchor", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        ).write.parquet(f"{path}/positives")
        positives = spark.read.parquet(f"{path}/positives").where("positive_score >= 0")  # below, no score is low and high enough
        # The share of a score, rounded up; in two parts, as the product may not fit 64 bits.
        low = F.expr(f"positive_score div 100 * {mining.percent} + (positive_score % 100 * {mining.percent} + 99) div 100")
        window = F.struct("place", low.alias("low"), F.col("positive_score").alias("high"))
        windows = positives.groupBy("anchor").agg(F.sort_array(F.collect_list(window)).alias("w"))
        asked = anchors.join(windows.select("anchor", F.col("w.low").alias("lows"), F.col("w.high").alias("highs")), "anchor")
        _search(asked, blocks, space, mining.negatives, other_labels=True).write.parquet(f"{path}/negatives")
    negatives = spark.read.parquet(f"{path}/negatives")
    return negatives.join(positives, ["anchor", "place"]).join(anchors.select("anchor", "anchor_id"), "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, mining: Mining = Mining()) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `vectors` has vec_id, embedding and label; `is_anchor` picks the anchors among
    its rows. Equal scores go by vec_id, those without one last. Rows without a
    label, and vectors that are null, empty or hold null or non-finite components,
    take no part; vectors of different dimension are not compared. A repeated row
    counts as another row. Further columns are ignored."""
    spark = vectors.sparkSession
    path = fresh_path(spark, "negatives")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * mining.scale))
    vectors.where(usable(F.col("embedding")) & F.col("label").isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    found = spark.createDataFrame([], FOUND)
    for (size,) in rows.select(F.size("vector")).distinct().collect():  # one dimension, as a rule
        found = found.union(_mine(rows.where(F.size("vector") == size), size, mining, f"{path}/{size}"))
    return found
