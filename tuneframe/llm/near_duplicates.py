"""Near-duplicate documents by MinHash with tensored tables.

A document is the set of its distinct word shingles. Two small collections of
short MinHash keys are computed for it, and every pair of a left and a right
key names one bucket of a hash table. `halves` keys on each side thus serve
`halves ** 2` tables, so the number of hash functions grows with the square
root of the number of tables.

Documents with one and the same set are folded first, so thousands of copies
count as one. In each bucket all members are first compared with one of them.
The sets of buckets whose members are not one component after that are joined
on their rarest shingles: two sets that are near must share one of these, so no
link among them is missed, and text that many sets have in common pairs none of
them. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import star_links
from ..session import fresh_path
from .arrow_text import RollingHash, bound_batches, mix, powers, slices, text_bytes
from .extra_columns import carries_extra_columns

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Bits a document in the sketch of wanted ones, and most bits in all (16 MB).
MARKS_EACH, MOST_MARKS = 32, 1 << 27


@dataclass(frozen=True)
class Rule:
    """What counts as near: shingle length in words and least similarity in
    per cent of the union; `halves` keys of `rows` hashes on each side.

    At similarity s a pair shares a bucket with probability
    (1 - (1 - s**rows)**halves)**2: 0.999 for 85 %, 0.998 for 80 %."""

    words: int = 5
    percent: int = 80
    rows: int = 2
    halves: int = 7


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): the distinct shingle hashes of each text, ascending.

    A-Z count as lower case; words are split at white space. A text with fewer
    words than a shingle has its whole sequence as one shingle; a text without
    words, or null, has none."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    inside = ~SPACES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    begins &= inside
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    ends[cuts[cuts > 0] - 1] = True
    ends &= inside
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    codes = RollingHash(data).of(starts, stops)
    doc = np.searchsorted(offsets, starts, side="right") - 1
    counts = np.bincount(doc, minlength=len(offsets) - 1)
    first = np.cumsum(counts) - counts
    # Shingles start at every word that has enough words after it in its text,
    # and at the first word of a shorter text.
    place = np.arange(len(starts)) - first[doc]
    length = np.minimum(counts[doc], words)
    whole = place + length <= counts[doc]
    at = np.flatnonzero(whole & ((counts[doc] >= words) | (place == 0)))
    factor = powers(0x9E3779B97F4A7C15, words + 1)
    shingles = length[at].astype(np.uint64)
    with np.errstate(over="ignore"):
        for k in range(words):
            there = k < length[at]
            shingles += np.where(there, codes[np.minimum(at + k, len(codes) - 1)] * factor[k + 1], np.uint64(0))
    shingles = mix(shingles)
    order = np.lexsort((shingles, doc[at]))
    shingles, owner = shingles[order], doc[at][order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[new], owner[new]
    sizes = np.bincount(owner, minlength=len(offsets) - 1)
    return shingles, np.concatenate([[0], np.cumsum(sizes)])


def _half_keys(shingles: np.ndarray, offsets: np.ndarray, rule: Rule) -> np.ndarray:
    """Two collections of keys, `halves` each, per non-empty set."""
    starts = offsets[:-1][offsets[1:] > offsets[:-1]]
    keys = np.zeros((len(starts), 2 * rule.halves), np.uint64)
    if len(starts):
        with np.errstate(over="ignore"):
            for k in range(keys.shape[1]):
                for row in range(rule.rows):
                    seed = mix(np.array([k * 64 + row + 1], np.uint64))[0] | np.uint64(1)
                    # High bits of a product with an odd factor, after mixing.
                    order = (shingles ^ (shingles >> np.uint64(29))) * seed
                    keys[:, k] = keys[:, k] * np.uint64(0x9E3779B97F4A7C15) + mix(np.minimum.reduceat(order, starts))
    return mix(keys)


def _name(shingles: bytes) -> bytes | None:
    """Name of a set of shingles; none for the empty set."""
    return hashlib.blake2b(shingles, digest_size=16).digest() if shingles else None


def _signatures(rule: Rule):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            shingles, offsets = shingle_sets(part.column("text"), rule.words)
            sizes = np.diff(offsets)
            keys = np.zeros((len(sizes), 2 * rule.halves), np.uint64)
            keys[sizes > 0] = _half_keys(shingles, offsets, rule)
            node = [_name(shingles[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
            flat = pa.array(keys.view(np.int64).ravel())
            ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * keys.shape[1])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("version"), pa.array(sizes.astype(np.int64)), pa.array(node, pa.binary()),
                 pa.ListArray.from_arrays(ends, flat)], ["doc_id", "version", "n_shingles", "node", "keys"])
    return run


def _sketch(codes: DataFrame) -> np.ndarray:
    """A map of bits, with the one of each `code` set, as bytes. Its size is a power of two."""
    size = min(MOST_MARKS, max(1 << 15, 1 << (MARKS_EACH * codes.count()).bit_length()))
    bit = F.col("code").bitwiseAND(F.lit(size - 1)) + 1
    blocks = codes.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    sketch = np.zeros((size >> 15, 1 << 12), np.uint8)
    for block, bits in blocks.collect():
        sketch[block - 1] = np.frombuffer(bits, np.uint8)
    return sketch.ravel()


def _full_sets(rule: Rule, sketch: np.ndarray):
    """Sets of the texts whose `code` is in the sketch."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column("code").to_numpy() & (8 * len(sketch) - 1)
            yield batch.filter(pa.array((sketch[bit >> 3] >> (bit & 7) & 1).astype(bool)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(marked(batches), "text"):
            shingles, offsets = shingle_sets(part.column("text"), rule.words)
            sets = [shingles[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_name(one) for one in sets], pa.binary()), pa.array(sets, pa.binary())], ["node", "shingles"])
    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for one, two in zip(batch.column("left"), batch.column("right")):
                x, y = np.frombuffer(one.as_py(), np.uint64), np.frombuffer(two.as_py(), np.uint64)
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    near.append(False)
                    continue
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                near.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
    return run


def document_sets(docs: DataFrame, rule: Rule) -> DataFrame:
    """(doc_id, version, n_shingles, node, keys): `node` names the document's set of
    shingles (null for an empty one), `keys` holds its half keys."""
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        _signatures(rule), "doc_id long, version long, n_shingles long, node binary, keys array<long>")


def _buckets(nodes: DataFrame, rule: Rule) -> DataFrame:
    """(bucket, node, doc_id, n_shingles) for every pair of a left and a right half key."""
    m = rule.halves
    left = nodes.select("node", "doc_id", "n_shingles", "keys", F.posexplode(F.slice("keys", 1, m)).alias("i", "l"))
    return left.select("node", "doc_id", "n_shingles", "i", "l", F.posexplode(F.slice("keys", m + 1, m)).alias("j", "r")).select(
        F.xxhash64("i", "j", "l", "r").alias("bucket"), "node", "doc_id", "n_shingles")


def _stored_buckets(docs: DataFrame, nodes: DataFrame, rule: Rule, path: str) -> DataFrame:
    """Members of all buckets with two sets or more, with the bucket's size."""
    buckets = _buckets(nodes, rule)
    crowded = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets.join(crowded, "bucket").select("bucket", "node", "doc_id", "n_shingles", "size").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _stored_sets(docs: DataFrame, members: DataFrame, rule: Rule, path: str) -> DataFrame:
    """Full sets of all members, read from one document for each.

    Texts stay where they are read: a sketch of the members' ids tells which ones to
    take. The few others that it lets through add sets that no join looks for."""
    code = F.xxhash64("doc_id").alias("code")
    sketch = _sketch(members.select(code).distinct())
    bound_batches(docs.sparkSession)
    (docs.select(code, "text").mapInArrow(_full_sets(rule, sketch), "node binary, shingles binary")
     .groupBy("node").agg(F.any_value("shingles").alias("shingles")).write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Full sets as lists of numbers."""
    for batch in batches:
        packed = batch.column("shingles").to_pylist()
        ends = np.cumsum([0, *(len(one) // 8 for one in packed)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int64)))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in ("node", "root", "n_shingles")), lists], ["node", "root", "n_shingles", "shingles"])


def _rare_shingles(members: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """(node, root, n_shingles, place, shingle): the rarest shingles of each member.

    All sets are ordered alike, by how many members have a shingle. A near set
    has at least `percent` of a set's shingles, so it can't lack all of the first
    ones once they are more than the rest of the per cent."""
    bound_batches(members.sparkSession)
    single = members.join(sets, "node").select("node", "root", "n_shingles", "shingles").mapInArrow(
        _listed, "node binary, root binary, n_shingles long, shingles array<long>").select(
        "node", "root", "n_shingles", F.explode("shingles").alias("shingle"))
    ordered = single.join(single.groupBy("shingle").count(), "shingle").groupBy("node", "root", "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ordered"))
    most = F.floor(F.col("n_shingles") * (100 - rule.percent) / 100).cast("int") + 1
    return ordered.select("node", "root", "n_shingles", F.posexplode(F.slice("ordered", F.lit(1), most)).alias("place", "one")).where(
        "one.count > 1").select("node", "root", "n_shingles", "place", "one.shingle")


def _rare_pairs(rare: DataFrame, rule: Rule) -> DataFrame:
    """(a, b): pairs of different components that share a rare shingle and can be near."""
    other = rare.toDF("other", "other_root", "other_n", "other_place", "shingle")
    # The first shingle that two sets share has all further ones behind it in both.
    shared = F.least(F.col("n_shingles") - F.col("place"), F.col("other_n") - F.col("other_place"))
    return rare.join(other, "shingle").where(
        (F.col("root") < F.col("other_root"))
        & ((100 + rule.percent) * shared >= rule.percent * (F.col("n_shingles") + F.col("other_n")))
    ).select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """The pairs (a, b) whose full sets are near."""
    return (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .select("a", "b", "left", "right")
            .mapInArrow(_confirm(rule.percent), "a binary, b binary").checkpoint())


def _links(docs: DataFrame, nodes: DataFrame, rule: Rule) -> DataFrame:
    """Stars (a, b) over set names: b is the smallest name of a's component."""
    path = fresh_path(docs.sparkSession, "near-duplicates")
    members = _stored_buckets(docs, nodes, rule, f"{path}/buckets")
    sets = _stored_sets(docs, members, rule, f"{path}/sets")
    first = F.min(F.struct("doc_id", "node", "n_shingles")).alias("first")
    lead = members.groupBy("bucket").agg(first).select(
        "bucket", F.col("first.node").alias("pivot"), F.col("first.n_shingles").alias("pivot_n"))
    pairs = members.join(lead, "bucket").where(
        (F.col("node") != F.col("pivot"))
        & (100 * F.least("n_shingles", "pivot_n") >= rule.percent * F.greatest("n_shingles", "pivot_n"))
    ).select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
    stars = star_links(_confirmed(pairs, sets, rule))
    rooted = members.where("size > 2").join(stars.toDF("node", "root"), "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    divided = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    unclear = rooted.join(divided, "bucket", "left_semi").select("node", "root", "n_shingles").distinct().checkpoint()
    found = _confirmed(_rare_pairs(_rare_shingles(unclear, sets, rule), rule), sets, rule)
    return star_links(found.union(stars))


def near_duplicates(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """(doc_id, n_shingles, component_id, root, version, kept), one row per row of `docs`.

    `docs` has the columns doc_id (long) and text; others are ignored.
    component_id is the smallest doc_id that can be reached over links, the
    document itself included, and `kept` marks the rows that carry it. `root` names
    the component whatever the ids are, and `version` is a hash of the text. A null,
    empty or blank text has no shingles and no root, links with nothing and is kept. Repeated rows share a component
    and are all kept or all dropped. An empty table gives an empty result."""
    path = fresh_path(docs.sparkSession, "document-sets")
    document_sets(docs, rule).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    nodes = stored.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n_shingles"), F.any_value("keys").alias("keys"))
    labels = nodes.select("node", "first_id")
    stars = _links(docs, nodes.withColumnRenamed("first_id", "doc_id"), rule)
    roots = stars.union(stars.select("b", "b").distinct()).toDF("node", "root")
    linked = roots.join(labels, "node")
    least = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    joined = roots.join(least, "root")
    placed = labels.join(joined, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"), F.coalesce("component_id", "first_id").alias("component_id"))
    return stored.drop("keys").join(placed, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "root", "version",
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


@carries_extra_columns
def keep_one_of_each(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """The rows of `docs` that remain when one document of each group stays.

    The one with the smallest doc_id stays; of several rows with that id, one.
    Documents that are not linked all stay, also if they share an id or have
    none. Documents without words are all different; repeated rows count once."""
    found = near_duplicates(docs, rule)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")).alias("first")
    linked = found.where("root is not null").groupBy("root").agg(first).select("first.doc_id", "first.version")
    chosen = linked.union(found.where("root is null").select("doc_id", "version").distinct())
    # The join and the removal of repeats have the same keys, none of them null, so texts are shuffled once.
    unnamed, number = F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0))
    keys = ["_unnamed", "_number", "_version"]
    chosen = chosen.select(unnamed.alias("_unnamed"), number.alias("_number"), F.col("version").alias("_version"))
    marked = docs.select("*", unnamed.alias("_unnamed"), number.alias("_number"), F.xxhash64("text").alias("_version"))
    return marked.join(chosen, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)
