"""Training-data jobs: each is a function of (spark, folder of raw tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path
from ..sources.tables import read_table
from . import chat_format, decontaminate, language_id, page_text, repeated_text, secret_scan, token_files, vector_search, web_archive
from . import near_duplicates as near
from . import pieces


def tokenizer_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and digest what a trainer reads back."""
    return chat_format.read_back(chat_format.format_turns(conversations))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the ids; the
    other quarter is held out for judging the model."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them again."""
    return pieces.encode_documents(read_table(spark, root, "documents"), tokenizer_model())


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth embedding."""
    return vector_search.nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = decontaminate.find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return decontaminate.contamination_digest(found)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked when 85 % of their three-word shingles agree."""
    docs = read_table(spark, root, "documents")
    return near.near_duplicates(docs, near.Rule(words=3, percent=85, halves=6)).select(
        "doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that earlier documents already have."""
    return repeated_text.remove_repeated(read_table(spark, root, "documents"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, root, "pages")
    return page_text.extract(pages, page_text.train(pages)).withColumn("n_chars", F.char_length("text").cast("long"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger."""
    docs = read_table(spark, root, "documents")
    return secret_scan.findings_digest(secret_scan.scan(docs, fresh_path(spark, "secret-ledger")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every web page, written to archives and read back from them."""
    path = fresh_path(spark, "archives")
    web_archive.write_archives(read_table(spark, root, "pages"), f"{path}/files", f"{path}/manifest")
    return web_archive.read_archives(spark.read.parquet(f"{path}/manifest"), f"{path}/files")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, written to binary files and read back."""
    path = fresh_path(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_corpus(read_table(spark, root, "documents"), tokenizer, f"{path}/files", f"{path}/manifest", end_id=2)
    return token_files.corpus_digest(token_files.read_corpus(spark.read.parquet(f"{path}/manifest"), f"{path}/files"))
