"""The log archive in storage: text files in one folder for each ingest day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """The archive's files as path, dt, name, size and modified_at, in the form of
    the stored listing. Contents are not read.

    Where a stream wrote the archive, only files that it committed count; files
    whose names begin with a dot or an underscore are bookkeeping and never do."""
    files = spark.read.format("binaryFile").load(archive_root)
    return files.select(
        "path", F.col("dt").cast("date").alias("dt"), F.element_at(F.split("path", "/"), -1).alias("name"),
        F.col("length").alias("size"), F.col("modificationTime").alias("modified_at"))


def read_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """The archived lines with their day folder, of the same files."""
    return spark.read.text(archive_root, lineSep="\n").select(F.col("dt").cast("date").alias("dt"), F.col("value").alias("line"))
