"""Web pages as WARC archives: writing, and reading record by record.

An archive file is a sequence of gzip members, one for each record. Pages with
equal payloads are stored once: the one with the largest page_id as a response,
the others as revisits that refer to it. The reader walks through a file from
front to back with a bounded buffer, takes each record's length from its header
and checks every payload against its digest.

Tasks write their files straight to the archive folder through Arrow's file
systems and report them in a manifest. Only files in the manifest belong to the
archive, so one left behind by a lost executor is never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow_text import bound_batches

GZIP = 31  # zlib's window size for members with a gzip header
CHUNK = 1 << 17
FILE_BYTES = 1 << 30  # a task starts another file beyond this size
END = b"\r\n\r\n"
PAGE = "<urn:page:{}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool,
           date: str) -> bytes:
    """One uncompressed record: WARC header, HTTP header and payload.

    A revisit keeps the HTTP header, with the payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    header = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
              f"WARC-Record-ID: {PAGE.format('' if page_id is None else page_id)}", f"WARC-Date: {date}",
              f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(block)}"]
    if url:
        header.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        header += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"WARC-Refers-To: {PAGE.format(refers_to)}"]
    return "\r\n".join(header).encode() + END + block + END


class RecordReader:
    """Reads the records of one archive file in order.

    Each step gives (headers, payload length, payload digest); the payload goes
    through the digest piece by piece and is never held as a whole."""

    def __init__(self, file: BinaryIO):
        self._file, self._raw, self._member, self._text = file, b"", None, b""

    def _more(self) -> bool:
        """Decompress some more of the present member; False at its end."""
        if self._member.eof:
            return False
        if not self._raw:
            self._raw = self._file.read(CHUNK)
            if not self._raw:
                raise ValueError("the archive ends inside a record")
        self._text += self._member.decompress(self._raw, CHUNK)
        self._raw = self._member.unused_data if self._member.eof else self._member.unconsumed_tail
        return True

    def _header(self) -> list[str]:
        while END not in self._text:
            if not self._more():
                raise ValueError("a header without an end")
        head, self._text = self._text.split(END, 1)
        return head.decode().split("\r\n")

    def __iter__(self) -> Iterator[tuple[dict[str, str], int, str]]:
        while self._raw or (raw := self._file.read(CHUNK)):
            self._raw = self._raw or raw
            self._member, self._text = zlib.decompressobj(GZIP), b""
            lines = self._header()
            if not lines[0].startswith("WARC/"):
                raise ValueError("not a WARC record")
            headers = dict(line.split(": ", 1) for line in lines[1:])
            left = int(headers["Content-Length"])
            http = self._header()
            left -= len("\r\n".join(http).encode()) + len(END)
            size = int(dict(line.split(": ", 1) for line in http[1:])["Content-Length"])
            digest, read = hashlib.sha1(), 0
            while read < left:
                if not self._text and not self._more():
                    raise ValueError("a record shorter than its length")
                piece, self._text = self._text[:left - read], self._text[left - read:]
                digest.update(piece)
                read += len(piece)
            while self._more():
                pass
            if self._text != END:
                raise ValueError("a record longer than its length")
            stated = headers["WARC-Payload-Digest"].removeprefix("sha1:")
            if headers["WARC-Type"] == "response" and (read != size or base64.b32encode(digest.digest()).decode() != stated):
                raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its digest")
            yield headers, size, stated


def _page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_archives(pages: DataFrame, folder: str, manifest: str, least_bytes: int = 0) -> None:
    """Write every row of `pages` (page_id, url, html) as a record to archives
    in `folder`, and the list of files to the table `manifest`.

    Payloads of `least_bytes` bytes or more are stored once. A null html is an
    empty payload; of repeated rows with the largest page_id each is a response."""
    bound_batches(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    named = html.withColumn("digest", F.unhex(F.sha1(F.col("html").cast("binary"))))
    stored = named.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("first_id"))
    marked = named.join(stored, "digest", "left").withColumn(
        "revisit", F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        path, out, count = "", None, 0

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

        for batch in batches:
            for page_id, url, text, digest, first_id, revisit in zip(*(column.to_pylist() for column in batch.columns)):
                if out is not None and out.tell() > FILE_BYTES:
                    yield finished()
                    out = None
                if out is None:
                    path, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{path}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                plain = record(page_id, url, text.encode(), base64.b32encode(digest).decode(), first_id, revisit, date)
                out.write(packer.compress(plain) + packer.flush())
                count += 1
        if out is not None:
            yield finished()

    marked.select("page_id", "url", "html", "digest", "first_id", "revisit").mapInArrow(
        run, "path string, records long").write.parquet(manifest)


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """The records of the archives named in `files` (path), one row each:
    page_id, payload_bytes, payload_digest, record_type, refers_to.

    For a revisit, length and digest are those of the payload it refers to. A
    damaged record stops the job with an error. Archives are read side by side,
    one task for each."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with system.open_input_stream(f"{root}/{path}", compression=None, buffer_size=CHUNK) as file:
                    rows: list[tuple] = []
                    for headers, size, digest in RecordReader(file):
                        rows.append((_page_of(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"],
                                     _page_of(headers.get("WARC-Refers-To"))))
                        if len(rows) == 10_000:
                            yield _rows(rows)
                            rows = []
                    if rows:
                        yield _rows(rows)

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return files.select("path").repartitionByRange(max(1, files.count()), "path").mapInArrow(run, schema)
