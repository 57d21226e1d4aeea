"""Streaming jobs run to completion over a folder of raw tables.

Each job reads its table as a file stream, runs until it has consumed what is
available, stops, and is started again from the same checkpoint (a restart),
which must add nothing; then the result table is read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import coverage
from ..session import fresh_path
from ..sources.archive import read_archive
from ..sources.tables import ACCESS_LOG, PLAY_MESSAGES, read_table, table_path
from ..streaming import jobs as S

CATCH_UP = {"availableNow": True}


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table of `root` read as a file stream (new files are new data).

    The table is one file or a folder of files. A stream takes a plain path for a
    folder only, but a pattern for either, so the table's name is given as one."""
    schema = spark.read.parquet(table_path(root, name)).schema
    reader = spark.readStream.schema(schema).option("basePath", root)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(root, f"{{{name}}}"))


def run_twice(start) -> None:
    """Run a catch-up stream, then restart it from its checkpoint."""
    for _ in range(2):
        queries = start()
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()


def write_log_archive(spark: SparkSession, root: str) -> str:
    """Archive the whole access log; returns the archive's folder."""
    base = fresh_path(spark, "log-archive")
    run_twice(lambda: S.archive_logs(table_stream(spark, root, ACCESS_LOG), f"{base}/archive", f"{base}/checkpoint",
                                     trigger=CATCH_UP))
    return f"{base}/archive"


def archive_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_archive(spark, write_log_archive(spark, root))


def archive_audit(spark: SparkSession, root: str) -> DataFrame:
    """Archive the access log, then compare what lies in storage with it."""
    return coverage.archive_audit(spark, write_log_archive(spark, root), read_table(spark, root, ACCESS_LOG))


def play_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "play-ingest")
    run_twice(lambda: S.ingest_plays(table_stream(spark, root, PLAY_MESSAGES), f"{base}/plays",
                                     f"{base}/quarantine", f"{base}/checkpoint", trigger=CATCH_UP))
    return spark.read.parquet(f"{base}/plays")


def listening_report_stream(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "listening-report")
    run_twice(lambda: S.listening_report_stream(table_stream(spark, root, PLAY_MESSAGES), f"{base}/report",
                                                f"{base}/checkpoint", trigger=CATCH_UP))
    return S.read_latest(spark, f"{base}/report")


def plays_per_day_stream(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "plays-per-day")
    run_twice(lambda: S.plays_per_day_stream(table_stream(spark, root, PLAY_MESSAGES), f"{base}/days",
                                             f"{base}/checkpoint", trigger=CATCH_UP))
    return S.read_latest(spark, f"{base}/days")
