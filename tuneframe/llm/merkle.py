"""A Merkle manifest of a table: one root that vouches for every row.

Every row becomes a leaf, the SHA-256 of its fields. The rows of one source, in
order of doc_id, form a tree in which each node is the hash of up to sixteen nodes
below it; the roots of all sources, in order of source, form one more tree. Who
knows the root can check a single row from its proof: the other nodes of every run
on the way up.

The work goes by superblocks, runs of 4,096 nodes of one tree. First each
superblock is reduced to its top node, and the top nodes to theirs, until one
node of each tree is left: two rounds for 16 million rows of a source, three for
68 billion. Then the way leads down again: the nodes of a superblock meet, in one
cogroup, the few outer nodes that their proofs need, and the group finishes its
own part of every proof and folds the received rows up to the root. No task ever
holds more than a superblock, however many rows one source has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ids import dense_ids
from ..session import fresh_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 16
LEVELS = 3  # levels of a superblock
BLOCK = RUN ** LEVELS
DIGEST = 64  # characters

# A node of a tree: `place` counts from 0 on its level, `size` is the number of
# nodes that the tree has there.
_NODES = "tree long, place long, size long, node string"
# A node's proof: for each run on the way up, how many digests stand in front of
# the node and how many behind it, and all those digests in a row.
_PROOFS = "tree long, place long, node string, subroot string, sides array<int>, others string"


def leaf(values: dict[str, Column]) -> Column:
    """SHA-256 of the fields, each as its number of UTF-8 bytes, a colon and its
    text, or `-` if null, so that different rows never give the same input."""
    texts = [values[name].cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of a superblock level by level, up to its top. A tree of `size`
    nodes ends where one is left."""
    levels = [nodes]
    while len(levels) <= LEVELS and size > 1:
        nodes = [digest("".join(nodes[i:i + RUN])) for i in range(0, len(nodes), RUN)]
        size = -(-size // RUN)
        levels.append(nodes)
    return levels


def _proofs(nodes: list[str], size: int, above: pd.DataFrame) -> Iterator[tuple[list[int], str]]:
    """(sides, others) of each node of a superblock, given the row with its top's
    proof; without one the top is the root."""
    *below, _ = _levels(nodes, size)
    found: Iterable = [([], "")] if above.empty else [(list(above["sides"].iloc[0]), above["others"].iloc[0])]
    for level in reversed(below):
        found = _widen(level, list(found))
    return iter(found)


def _widen(level: list[str], above: list[tuple[list[int], str]]) -> Iterator[tuple[list[int], str]]:
    """Proofs of the nodes of a level: the rest of their run, then their parent's proof."""
    for i in range(len(level)):
        at = i % RUN
        run = level[i - at:i - at + RUN]
        sides, others = above[i // RUN]
        yield [at, len(run) - 1 - at, *sides], "".join(run[:at] + run[at + 1:]) + others


def fold(node: str, sides: list[int], others: str) -> str:
    """The root that follows from a node and its proof."""
    at = 0
    for before, behind in zip(sides[::2], sides[1::2]):
        middle, end = at + before * DIGEST, at + (before + behind) * DIGEST
        node = digest(others[at:middle] + node + others[middle:end])
        at = end
    return node


def _block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {BLOCK}"))


def _tops(nodes: DataFrame) -> DataFrame:
    """The top node of every superblock, as the nodes of the next round."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        first = group.iloc[0]
        top = _levels(group["node"].tolist(), int(first["size"]))[-1]
        return pd.DataFrame({"tree": first["tree"], "place": first["place"] // BLOCK, "size": -(-first["size"] // BLOCK), "node": top})

    return _block(nodes).groupBy("tree", "block").applyInPandas(run, _NODES)


def _grow(nodes: DataFrame, largest: int, path: str) -> list[DataFrame]:
    """`nodes` and the top nodes of every further round, until each tree has one."""
    rounds = [nodes]
    while largest > 1:
        _tops(rounds[-1]).write.parquet(f"{path}/{len(rounds)}")
        rounds.append(nodes.sparkSession.read.parquet(f"{path}/{len(rounds)}"))
        largest = -(-largest // BLOCK)
    return rounds


def _meet(nodes: DataFrame, above: DataFrame, finish: Callable, schema: str) -> DataFrame:
    """Each superblock together with the proof of its top node."""
    return _block(nodes).groupBy("tree", "block").cogroup(
        above.withColumnRenamed("place", "block").groupBy("tree", "block")).applyInPandas(finish, schema)


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Proofs of the nodes of the first of `rounds`; `above` has those of the last one's tops."""
    def run(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        proofs = pd.DataFrame(_proofs(group["node"].tolist(), group["size"].iloc[0], above), columns=["sides", "others"])
        subroot = None if above.empty else above["subroot"].iloc[0]
        return pd.concat([group[["tree", "place", "node"]].reset_index(drop=True), proofs], axis=1).assign(subroot=subroot)

    for nodes in reversed(rounds):
        above = _meet(nodes, above, run, _PROOFS)
    return above


def _ordered_leaves(docs: DataFrame, received: dict[str, Column], path: str) -> tuple[DataFrame, DataFrame]:
    """(leaves with their places in the trees, one row for each source)."""
    spark = docs.sparkSession
    own = {name: F.col(name) for name in FIELDS}
    other = leaf({**own, **received})
    # Rows that share a doc_id follow each other by leaf, so the root does not
    # depend on how the table is stored.
    docs.select("source", F.col("doc_id").cast("long"), leaf(own).alias("node"), other.alias("received")).write.parquet(f"{path}/leaves")
    order = ["source", "doc_id", "node", "received"]
    spark.read.parquet(f"{path}/leaves").repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")).write.parquet(f"{path}/ordered")
    leaves = spark.read.parquet(f"{path}/ordered")
    # How many rows of a source each partition has: a source spans neighbouring ones.
    spans = leaves.groupBy("source", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    dense_ids(spans.groupBy("source").agg(F.sum("rows").alias("size")), "source", "tree", -1).write.parquet(f"{path}/sources")
    sources = spark.read.parquet(f"{path}/sources")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    same = spans["source"].eqNullSafe(sources["source"])
    spans = spans.join(sources, same).select(spans["source"].alias("of"), F.col("part").alias("in_part"), "first", "before", "tree", "size")
    placed = leaves.join(spans, leaves["source"].eqNullSafe(spans["of"]) & (F.col("part") == F.col("in_part")))
    return placed.select("tree", (F.col("row") - F.col("first") + F.col("before")).alias("place"), "size", "node", "received",
                         F.col("doc_id").cast("string")), sources  # as text, since pandas makes numbers with nulls inexact


def verify(docs: DataFrame, received: dict[str, Column], proofs: bool = False) -> DataFrame:
    """Check a copy of `docs` row by row against the root of the original.

    `received` gives the fields that may differ in the copy, as expressions over
    `docs`. Returns for each row its doc_id, leaf, subroot (of its source), root,
    proof_sha256 (digest of all digests in its proof), folded_root (what follows
    from the received row and the proof) and verified. `proofs` adds the proof
    itself: sides and others.

    Null fields, sources and doc_ids count as values of their own and come first;
    repeated rows are leaves of their own. Further columns are ignored. An empty
    table has no root and gives no rows."""
    spark = docs.sparkSession
    path = fresh_path(spark, "merkle")
    leaves, sources = _ordered_leaves(docs, received, path)
    count, largest = sources.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    trees = _grow(leaves.select("tree", "place", "size", "node"), largest, f"{path}/trees")
    subroots = trees[-1].select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).cast("long").alias("size"), "node")
    top = _grow(subroots, count, f"{path}/top")
    root = top[-1].first()
    above = _descend(top[:-1] or top, spark.createDataFrame([], _PROOFS)).select(
        F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "node", F.col("node").alias("subroot"), "sides", "others")

    def finish(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        found = _proofs(group["node"].tolist(), group["size"].iloc[0], above)
        rows = [(digest(others), fold(got, sides, others), *([sides, others] if proofs else [])) for got, (sides, others) in zip(group["received"], found)]
        made = pd.DataFrame(rows, columns=["proof_sha256", "folded_root", *(["sides", "others"] if proofs else [])])
        kept = group[["doc_id", "node"]].rename(columns={"node": "leaf"}).reset_index(drop=True)
        return pd.concat([kept, made], axis=1).assign(subroot=above["subroot"].iloc[0])

    schema = "doc_id string, leaf string, subroot string, proof_sha256 string, folded_root string"
    found = _meet(leaves, _descend(trees[1:-1], above), finish, schema + (", sides array<int>, others string" if proofs else ""))
    return found.select(
        F.col("doc_id").cast("long"), "leaf", "subroot", F.lit(root and root["node"]).alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"), *(["sides", "others"] if proofs else []))
