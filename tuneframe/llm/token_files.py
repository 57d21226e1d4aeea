"""Token ids of a corpus in binary files, with a compact index of its documents.

A file holds the ids of many documents in a row, two or four bytes each. Behind
them come the places where documents end and the documents' own ids, both
ascending and so in Elias-Fano code: a trainer finds any document by a few bit
counts and one seek, without a table of 64-bit offsets in memory.

Documents are dealt out by ranges of doc_id, and each task encodes and writes its
range. Tasks report their files in a manifest. Only files in the manifest belong
to the corpus, so one left behind by a lost executor is never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .arrow_text import bound_batches, slices
from .byte_pieces import encoder
from .elias_fano import EliasFano, pack
from .storage import open_folder

MAGIC = b"TOKENS01"
_FOOT = struct.Struct("<QQqQB8s")  # bytes of both indexes, first doc_id, documents without one, bytes an id, MAGIC
FILE_TOKENS = 1 << 28  # a task starts another file beyond this number of ids
PIECE = 1 << 22  # ids read at once


class TokenFileWriter:
    """Writes documents in ascending order of doc_id, those without one first."""

    def __init__(self, file: BinaryIO, id_bytes: int):
        self._file, self._kind = file, np.dtype(f"<u{id_bytes}")
        self._lengths: list[np.ndarray] = []
        self._doc_ids: list[np.ndarray] = []
        self._unnamed = self.documents = self.tokens = 0
        file.write(MAGIC)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        self._file.write(ids.astype(self._kind).tobytes())
        self._lengths.append(np.diff(offsets))
        self._unnamed += doc_ids.null_count
        self._doc_ids.append(doc_ids.drop_null().to_numpy(zero_copy_only=False))
        self.documents += len(doc_ids)
        self.tokens += len(ids)

    def close(self) -> None:
        ends = pack(np.cumsum(np.concatenate(self._lengths)))
        names = np.concatenate(self._doc_ids).astype(np.int64)
        first = int(names[0]) if len(names) else 0
        named = pack(names.view(np.uint64) - np.array(first, np.int64).view(np.uint64))
        self._file.write(ends + named + _FOOT.pack(len(ends), len(named), first, self._unnamed, self._kind.itemsize, MAGIC))
        self._file.close()


class TokenFile:
    """Reads one file: any document by its place, or stretches of documents."""

    def __init__(self, file: BinaryIO):
        self._file = file
        end = file.seek(0, 2) - _FOOT.size
        file.seek(max(end, 0))
        foot = file.read(_FOOT.size)
        if len(foot) < _FOOT.size or foot[-len(MAGIC):] != MAGIC:
            raise ValueError("not a complete token file")
        ends, named, self._first, self._unnamed, id_bytes, _ = _FOOT.unpack(foot)
        self._kind = np.dtype(f"<u{id_bytes}")
        file.seek(end - ends - named)
        self._ends, self._named = EliasFano(file.read(ends)), EliasFano(file.read(named))

    def __len__(self) -> int:
        return len(self._ends)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from place `start` of the file to before `stop`."""
        self._file.seek(len(MAGIC) + start * self._kind.itemsize)
        return np.frombuffer(self._file.read((stop - start) * self._kind.itemsize), self._kind)

    def document(self, index: int) -> np.ndarray:
        return self.ids(self._ends.select(index - 1) if index else 0, self._ends.select(index))

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """The doc_ids of some documents, null for those without one."""
        unnamed = max(min(self._unnamed, stop) - start, 0)
        found = self._named.values(max(start - self._unnamed, 0), max(stop - self._unnamed, 0))
        names = (found + np.array(self._first, np.int64).view(np.uint64)).view(np.int64)
        return pa.concat_arrays([pa.nulls(unnamed, pa.int64()), pa.array(names, pa.int64())])

    def stretches(self, most: int = PIECE) -> Iterator[tuple[int, int, np.ndarray]]:
        """(first document, end, offsets in the file): some `most` ids each, one document at least."""
        at, before = 0, 0
        while at < len(self):
            ends = self._ends.values(at, at + 65_536).astype(np.int64)
            take = max(1, int(np.searchsorted(ends, before + most, side="right")))
            yield at, at + take, np.concatenate([[before], ends[:take]])
            at, before = at + take, int(ends[take - 1])


def _with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same documents, each with `end_id` behind it."""
    moved = offsets + np.arange(len(offsets))
    out = np.full(int(moved[-1]), end_id, np.uint32)
    own = np.ones(len(out), bool)
    own[moved[1:] - 1] = False
    out[own] = ids
    return out, moved


def write_corpus(docs: DataFrame, tokenizer: str, folder: str, manifest: str, end_id: int, id_bytes: int = 2) -> None:
    """Encode every text of `docs` (doc_id, text), put `end_id` behind each, and
    write them to files in `folder`, listed in the table `manifest`.

    `tokenizer` is a byte-level tokenizer file that every executor can read. A null
    text counts as empty. Rows without a doc_id come first; rows that share one
    keep the order of the table. Further columns are ignored."""
    bound_batches(docs.sparkSession)
    if id_bytes not in (2, 4):
        raise ValueError("an id takes 2 or 4 bytes")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        part, number, out, path = TaskContext.get().partitionId(), 0, None, ""

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "path": path,
                                                "documents": out.documents, "tokens": out.tokens}])

        for rows in slices(batches, "text"):
            ids, offsets = _with_end(*encoder(tokenizer).encode(rows.column("text")), end_id)
            if int(ids.max()) >> (8 * id_bytes):
                raise ValueError(f"an id does not fit {id_bytes} bytes")
            if out is not None and out.tokens + len(ids) > FILE_TOKENS:
                yield finished()
                out, number = None, number + 1
            if out is None:
                path = f"ids-{uuid.uuid4().hex}.bin"
                out = TokenFileWriter(system.open_output_stream(f"{root}/{path}", compression=None), id_bytes)
            out.add(rows.column("doc_id"), ids, offsets)
        if out is not None:
            yield finished()

    # The row number spreads many rows without a doc_id, or with one and the same.
    numbered = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    ordered = numbered.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    ordered.select("doc_id", "text").mapInArrow(
        run, "part long, number long, path string, documents long, tokens long").write.parquet(manifest)


def read_corpus(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the files in `files`, a manifest: doc_id, start, ids.

    `start` counts the ids of all documents before it in the whole corpus; `ids`
    are its own, as little-endian 32-bit numbers. Files are read side by side."""
    # One row for each file of up to a gigabyte, so one task can add them up.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with system.open_input_file(f"{root}/{path}") as raw:
                    file = TokenFile(raw)
                    for first, end, offsets in file.stretches():
                        ids = file.ids(int(offsets[0]), int(offsets[-1])).astype("<u4")
                        bounds = pa.py_buffer(((offsets - offsets[0]) * 4).astype(np.int64))
                        binary = pa.Array.from_buffers(pa.large_binary(), end - first, [None, bounds, pa.py_buffer(ids)])
                        yield pa.RecordBatch.from_arrays(
                            [file.doc_ids(first, end), pa.array(offsets[:-1] + start), binary.cast(pa.binary())], ["doc_id", "start", "ids"])

    return placed.repartitionByRange(max(1, files.count()), "start").mapInArrow(run, "doc_id long, start long, ids binary")


def corpus_digest(documents: DataFrame) -> DataFrame:
    """Length and checksum of each document that `read_corpus` gives."""
    return documents.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
