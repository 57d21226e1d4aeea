"""Reading the service's raw tables from a folder of Parquet files.

Each raw input is one Parquet dataset named after it: `<root>/<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRACK_CATALOG = "track_catalog"
CATALOG_UPDATE = "catalog_update"
PLAY_MESSAGES = "play_messages"
ACCESS_LOG = "access_log"
ARCHIVE_FILES = "archive_files"
APP_REQUESTS = "app_requests"

# Session setting for inputs of a few large files; see `spread`.
INPUT_PARTITIONS = "spark.tuneframe.inputPartitions"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out to as many partitions as `INPUT_PARTITIONS` says, for
    tables that are one file which Spark can't split. Without the setting the
    scan stays as it is, without a shuffle."""
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
