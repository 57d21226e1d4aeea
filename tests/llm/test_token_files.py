"""Token files: compact numbers, single documents, and whole tables."""

import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tuneframe.llm import token_files
from tuneframe.llm.byte_pieces import PieceEncoder
from tuneframe.llm.elias_fano import EliasFano, pack
from tuneframe.llm.storage import arrow_address
from tuneframe.session import fresh_path

END = 2


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 700), st.integers(0, 2**64 - 1)), max_size=900), st.data())
def test_packed_numbers_come_back(numbers, data):
    numbers.sort()
    packed = EliasFano(pack(np.array(numbers, np.uint64)))
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(numbers))] * 2)))
    assert packed.values(start, stop).tolist() == numbers[start:stop]
    assert [packed.select(i) for i in range(start, stop)] == numbers[start:stop]
    with pytest.raises(IndexError):
        packed.select(len(numbers))


def test_packed_offsets_take_little_space():
    offsets = np.cumsum(np.random.default_rng(1).integers(1, 600, 100_000)).astype(np.uint64)
    assert len(pack(offsets)) * 8 < 11 * len(offsets)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_library(tokenizer_path):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\n\n", "\t", "a", "Bc", "'s", "'", "é", "漢", "\u00a0", "\u3000", "1", "!?", "<|endoftext|>", "\x1c", "\x85", "я", "😀", "\u0301"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(5000)] + [None, "", " ", "x" * 5000, "word " * 20_000]
    ids, offsets = PieceEncoder(tokenizer_path).encode(pa.array(texts))
    want = Tokenizer.from_file(tokenizer_path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [e.ids for e in want]


def test_single_documents_of_a_file():
    out = io.BytesIO()
    out.close, close = lambda: None, out.close
    writer = token_files.TokenFileWriter(out, 2)
    documents = [np.arange(n, dtype=np.uint32) + n for n in (3, 1, 700, 2)]
    writer.add(pa.array([None, -5, 7, 2**62]), np.concatenate(documents), np.cumsum([0] + [len(d) for d in documents]))
    writer.close()
    file = token_files.TokenFile(out)
    assert [file.document(i).tolist() for i in range(len(file))] == [d.tolist() for d in documents]
    assert file.doc_ids(0, 4).to_pylist() == [None, -5, 7, 2**62] and file.doc_ids(2, 3).to_pylist() == [7]
    assert [(a, b) for a, b, _ in file.stretches(4)] == [(0, 2), (2, 3), (3, 4)]
    with pytest.raises(ValueError):
        token_files.TokenFile(io.BytesIO(out.getvalue()[:-3]))
    close()


def corpus(spark, docs, tokenizer):
    path = fresh_path(spark, "tokens")
    token_files.write_corpus(docs, tokenizer, f"{path}/files", f"{path}/manifest", END)
    return token_files.corpus_digest(token_files.read_corpus(spark.read.parquet(f"{path}/manifest"), f"{path}/files"))


def test_a_table_is_written_and_read_back(spark, docs, prose, empty, tokenizer_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 2000)  # several files a task
    from pyspark.sql import functions as F

    added = [(-3, "long text " * 40_000), (None, "no id"), (None, None), (9, "same id"), (9, "same id")]
    rows = prose + added
    table = docs.drop("score").union(spark.createDataFrame(added, "doc_id long, text string")).withColumn("start", F.lit("x")).withColumn("row", F.lit(1))
    got = sorted(map(tuple, corpus(spark, table, tokenizer_path).collect()), key=lambda r: r[1])
    library, want, start = Tokenizer.from_file(tokenizer_path), [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [END]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
    assert corpus(spark, empty, tokenizer_path).count() == 0


def test_addresses_of_shared_stores():
    assert arrow_address("s3a://bucket/a b") == "s3://bucket/a b"
    assert arrow_address("file:/data/x") == "file:/data/x" and arrow_address("hdfs://host/x") == "hdfs://host/x"
