"""Removal of byte strings that an earlier document already has.

A string of `length` bytes is compared where a fixed rule places its anchor: the
position in it whose short gram has the smallest hash. Neighbouring strings
mostly share an anchor and form one run, so a text is described by one entry for
some twenty bytes, and equal strings always meet under one anchor.

1. The entries of all texts are dealt out by anchor. A run that also occurs in a
   document with a smaller doc_id is repeated as a whole.
2. Where runs under one anchor differ, only some of their strings may be equal:
   the edges of a repeated passage. The suffixes at these places are sorted, and
   equal neighbours are found in the sorted order.

Entries are packed into arrays, a few rows for each task, and every task merges
runs that it has met before, so copies do not pile up in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_path
from .arrow_text import RollingHash, bound_batches, slices, text_bytes
from .suffix_sort import as_words, sort_strings

GRAM = 20
LAST_ID = 2 ** 63 - 1  # stands for a null doc_id: later than all others
BUCKET_BYTES = 48_000_000  # text whose entries one task matches at a time
# Suffixes take far more room than entries, so they are sorted in smaller parts.
FINER = 8
PLACE = np.uint64((1 << 32) - 1)
# Runs are only compared under one anchor; with its 32 bits these are enough.
RUN_BITS = np.uint64((1 << 48) - 1)


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, first, last, anchor hash, run hash) of the runs of every text:
    strings of `length` bytes starting at first..last share one anchor."""
    gram = min(GRAM, length)
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    hashes = RollingHash(data)
    at = np.arange(len(data) - gram + 1)
    grams = hashes.of(at, at + gram)
    # Smallest hash, then leftmost place, over all windows by doubling.
    least = (grams & ~PLACE) | at.astype(np.uint64)
    span, wanted = 1, length - gram + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    sizes = np.diff(offsets)
    starts = at[:len(least)]
    inside = starts + length <= np.repeat(offsets[1:], sizes)[:len(starts)]
    starts, anchor = starts[inside], (least[inside] & PLACE).astype(np.int64)
    if not len(starts):
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    begins = np.flatnonzero(new)
    first, last = starts[begins], starts[np.append(begins[1:], len(starts)) - 1]
    text = np.searchsorted(offsets, first, side="right") - 1
    return text, first, last, grams[anchor[begins]], hashes.of(first, last + length) & RUN_BITS


def _binary_rows(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Distinct owners (which are sorted), each with its values as bytes."""
    begins = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else np.zeros(0, np.int64)
    width = values.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    ends = (np.append(begins, len(owner)) * width).astype(np.int32)
    data = np.ascontiguousarray(values)
    return owner[begins], pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _ids(part: pa.RecordBatch) -> np.ndarray:
    return part.column("doc_id").fill_null(LAST_ID).to_numpy(zero_copy_only=False)


ENTRY = np.dtype([("anchor", "<u4"), ("run", "<u4"), ("run_high", "<u2"), ("doc", "<u2")])
ENTRIES = "bucket int, doc_id long, removed binary, docs binary, entries binary"
FINDINGS = "doc_id long, removed binary, disputed binary"


def _describe(length: int, buckets: int):
    """Entries of all runs by bucket; runs seen before in the same slice are
    known to be repeated and are reported right away."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            ids = _ids(part)
            text, _, _, anchor, whole = find_runs(*text_bytes(part.column("text")), length)
            order = np.lexsort((ids[text], whole))
            text, anchor, whole = text[order], anchor[order], whole[order]
            new = np.ones(len(text), bool)
            new[1:] = whole[1:] != whole[:-1]
            first_id = ids[text[np.flatnonzero(new)]][np.cumsum(new) - 1] if len(text) else ids[text]
            later = np.flatnonzero(ids[text] > first_id)
            later = later[np.argsort(ids[text[later]], kind="stable")]
            owners, removed = _binary_rows(ids[text[later]], whole[later])
            yield _batch(ENTRIES, bucket=owners % buckets, doc_id=owners, removed=removed)
            text, anchor, whole = text[new], anchor[new], whole[new]
            bucket = (anchor >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            entries = np.zeros(len(order), ENTRY)
            entries["anchor"], entries["doc"] = anchor[order] & PLACE, text[order]
            entries["run"], entries["run_high"] = whole[order] & PLACE, whole[order] >> np.uint64(32)
            numbers, packed = _binary_rows(bucket[order].astype(np.int64), entries)
            yield _batch(ENTRIES, bucket=numbers, docs=pa.array([ids.tobytes()] * len(numbers), pa.binary()), entries=packed)
    return run


def _batch(schema: str, **columns) -> pa.RecordBatch:
    """A batch with these columns; the others of the schema are null."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    size = len(next(iter(columns.values())))
    fields = [field.split() for field in schema.split(", ")]
    arrays = [pa.nulls(size, kinds[kind]) if columns.get(name) is None else
              columns[name] if isinstance(columns[name], pa.Array) else pa.array(columns[name]).cast(kinds[kind])
              for name, kind in fields]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _by_bucket(rows: DataFrame, buckets: int, solve: Callable, schema: str) -> DataFrame:
    """Hand the rows of each bucket to `solve`; findings pass through."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting = None, []
        for batch in batches:
            if "removed" in batch.schema.names:
                ready = batch.filter(batch.column("removed").is_valid())
                yield _batch(schema, doc_id=ready.column("doc_id"), removed=ready.column("removed"))
                batch = batch.filter(batch.column("removed").is_null())
            for row in batch.to_pylist():
                if row["bucket"] != now and waiting:
                    yield from solve(waiting)
                    waiting = []
                now = row["bucket"]
                waiting.append(row)
        if waiting:
            yield from solve(waiting)

    return rows.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(run, schema)


def _match(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    """Runs that an earlier document has, and runs that differ from another one
    under the same anchor; of equal runs only the earliest is disputed."""
    entries = [np.frombuffer(row["entries"], ENTRY) for row in rows]
    doc = np.concatenate([np.frombuffer(row["docs"], np.int64)[part["doc"]] for row, part in zip(rows, entries)])
    anchor, low, high = (np.concatenate([part[name] for part in entries]) for name in ("anchor", "run", "run_high"))
    whole = low.astype(np.uint64) | high.astype(np.uint64) << np.uint64(32)
    order = np.lexsort((doc, whole, anchor))
    doc, anchor, whole = doc[order], anchor[order], whole[order]
    new_anchor, new_run = np.ones(len(doc), bool), np.ones(len(doc), bool)
    new_anchor[1:] = anchor[1:] != anchor[:-1]
    new_run[1:] = new_anchor[1:] | (whole[1:] != whole[:-1])
    first_id = doc[np.flatnonzero(new_run)][np.cumsum(new_run) - 1]
    begins = np.flatnonzero(new_anchor)
    group = np.cumsum(new_anchor) - 1
    several = (np.add.reduceat(new_run.astype(np.int64), begins) > 1) & (
        np.maximum.reduceat(doc, begins) > np.minimum.reduceat(doc, begins))
    for name, chosen in (("removed", doc > first_id), ("disputed", new_run & several[group])):
        at = np.flatnonzero(chosen)
        at = at[np.argsort(doc[at], kind="stable")]
        owners, runs = _binary_rows(doc[at], whole[at])
        yield _batch(FINDINGS, doc_id=owners, **{name: runs})


MARKED = ("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, version long, text binary, "
          "ranges binary, disputed binary")


def _finish(data: np.ndarray, ranges: np.ndarray) -> tuple[int, int, str]:
    """(bytes removed, maximal removed runs, digest of the rest)."""
    edge = np.bincount(ranges[:, 0], minlength=len(data) + 1) - np.bincount(ranges[:, 1], minlength=len(data) + 1)
    gone = np.cumsum(edge)[:len(data)] > 0
    spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum())
    return int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()


def _mark(length: int):
    """Finish the texts without disputed runs; keep the others with their runs."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros((0, 2), np.int64)
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            repeated = [np.frombuffer(b"".join(x or []), np.uint64) for x in part.column("removed").to_pylist()]
            disputed = [np.frombuffer(b"".join(x or []), np.uint64) for x in part.column("disputed").to_pylist()]
            text, first, last, _, whole = find_runs(data, offsets, length)
            borders = np.searchsorted(text, np.arange(len(offsets)))
            rows = []
            for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
                own, mine = data[offsets[k]:offsets[k + 1]], slice(borders[k], borders[k + 1])
                ranges, open_ = none, none
                if len(repeated[k]) or len(disputed[k]):
                    places = np.stack([first[mine], last[mine] + length], 1) - offsets[k]
                    gone = np.isin(whole[mine], repeated[k])
                    ranges, open_ = places[gone], places[np.isin(whole[mine], disputed[k]) & ~gone]
                if len(open_):
                    raw = own.tobytes()
                    version = int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "little", signed=True)
                    rows.append((doc_id, len(own), None, None, None, version, raw, ranges.tobytes(), open_.tobytes()))
                else:
                    rows.append((doc_id, len(own), *_finish(own, ranges), None, None, None, None))
            names = [field.split()[0] for field in MARKED.split(", ")]
            yield _batch(MARKED, **{name: None if all(v is None for v in column) and name != "doc_id" else pa.array(column, _kind(name))
                                    for name, column in zip(names, zip(*rows))})
    return run


def _kind(name: str) -> pa.DataType:
    return {"kept_sha256": pa.string(), "text": pa.binary(), "ranges": pa.binary(), "disputed": pa.binary()}.get(name, pa.int64())


PASSAGES = "bucket int, owners binary, texts binary"
OWNER = np.dtype([("doc", "<i8"), ("version", "<i8"), ("first", "<i4"), ("size", "<i4")])


def _passages(length: int, buckets: int):
    """The text of every disputed run, dealt out by anchor."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            text, first, _, anchor, _ = find_runs(data, offsets, length)
            ids, versions = _ids(part), part.column("version").to_numpy()
            dealt: dict[int, list[tuple[tuple, bytes]]] = {}
            for k, raw in enumerate(part.column("disputed").to_pylist()):
                places = np.frombuffer(raw, np.int64).reshape(-1, 2)
                mine = np.searchsorted(text, [k, k + 1])
                at = mine[0] + np.searchsorted(first[mine[0]:mine[1]], places[:, 0] + offsets[k])
                for (begin, end), bucket in zip(places.tolist(), ((anchor[at] >> np.uint64(32)) % np.uint64(buckets)).tolist()):
                    dealt.setdefault(bucket, []).append((
                        (ids[k], versions[k], begin, end - begin), data[offsets[k] + begin:offsets[k] + end].tobytes()))
            yield _batch(PASSAGES, bucket=np.array(list(dealt), np.int64), owners=pa.array(
                [np.array([x[0] for x in same], OWNER).tobytes() for same in dealt.values()], pa.binary()),
                texts=pa.array([b"".join(x[1] for x in same) for same in dealt.values()], pa.binary()))
    return run


EDGES = "doc_id long, version long, ranges binary"


def _compare(length: int) -> Callable:
    """Sort the suffixes of disputed runs; report those that an earlier document has."""
    def solve(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        owners = np.concatenate([np.frombuffer(row["owners"], OWNER) for row in rows])
        data = np.frombuffer(b"".join(row["texts"] for row in rows), np.uint8)
        count = owners["size"].astype(np.int64) - length + 1
        owner = np.repeat(np.arange(len(owners)), count)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        begins = np.cumsum(owners["size"], dtype=np.int64) - owners["size"]
        order, group = sort_strings(as_words(data, begins[owner] + inner, length))
        doc = owners["doc"][owner]
        first_id = np.full(group[-1] + 1, LAST_ID)
        np.minimum.at(first_id, group, doc[order])
        gone = np.sort(order[doc[order] > first_id[group]])
        who = owners[owner[gone]]
        start = who["first"] + inner[gone]
        by = np.lexsort((start, who["version"], who["doc"]))
        who, start = who[by], start[by]
        new = np.ones(len(who), bool)
        new[1:] = (who["doc"][1:] != who["doc"][:-1]) | (who["version"][1:] != who["version"][:-1])
        ranges = np.stack([start, start + length], 1).astype(np.int64)
        at = np.flatnonzero(new)
        _, packed = _binary_rows(np.cumsum(new), ranges)
        yield _batch(EDGES, doc_id=who["doc"][at], version=who["version"][at], ranges=packed)
    return solve


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _complete(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            ranges = np.frombuffer(row["ranges"] + b"".join(row["edges"] or []), np.int64).reshape(-1, 2)
            rows.append((row["doc_id"], len(row["text"]), *_finish(np.frombuffer(row["text"], np.uint8), ranges)))
        if rows:
            names = [field.split()[0] for field in RESULT.split(", ")]
            yield _batch(RESULT, **{name: pa.array(column, _kind(name)) for name, column in zip(names, zip(*rows))})


def remove_repeated(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256), one row per row of
    `docs` (doc_id, text).

    Removed is each byte inside a string of `length` bytes that also starts in a
    document with a smaller doc_id; matches do not cross documents. A null text
    is empty. Rows with equal doc_ids do not remove each other's text, and a null
    doc_id counts as larger than all others."""
    spark = docs.sparkSession
    bound_batches(spark)
    path = fresh_path(spark, "repeated-text")
    texts = docs.select("doc_id", "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(spark.sparkContext.defaultParallelism, -(-total // BUCKET_BYTES))
    found = _by_bucket(texts.mapInArrow(_describe(length, buckets), ENTRIES), buckets, _match, FINDINGS)
    known = found.groupBy(F.col("doc_id").alias("known_id")).agg(
        F.collect_list("removed").alias("removed"), F.collect_list("disputed").alias("disputed"))
    texts.join(known, F.coalesce("doc_id", F.lit(LAST_ID)) == F.col("known_id"), "left").select(
        "doc_id", "text", "removed", "disputed").mapInArrow(_mark(length), MARKED).write.parquet(f"{path}/marked", compression="zstd")
    marked = spark.read.parquet(f"{path}/marked")
    open_ = marked.where("text is not null")
    edges = _by_bucket(open_.select("doc_id", "version", "text", "disputed").mapInArrow(_passages(length, FINER * buckets), PASSAGES),
                       FINER * buckets, _compare(length), EDGES)
    edges = edges.groupBy(F.col("doc_id").alias("edge_id"), "version").agg(F.collect_list("ranges").alias("edges"))
    completed = open_.join(edges.withColumnRenamed("version", "edge_version"), (
        F.coalesce("doc_id", F.lit(LAST_ID)) == F.col("edge_id")) & (F.col("version") == F.col("edge_version")), "left").select(
        "doc_id", "text", "ranges", "edges").mapInArrow(_complete, RESULT)
    return marked.where("text is null").select(*completed.columns).union(completed)
