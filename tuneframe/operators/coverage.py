"""Whether data that was read or stored is all there: topic offsets without
records, and archive folders against the lines received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import utc_date
from ..sources.archive import list_archive, read_archive
from ..sources.topic import is_json_object


def topic_coverage(messages: DataFrame) -> DataFrame:
    """One row for each topic partition: its first and last offset, how many
    messages it has, how many offsets between them have none, and how many
    messages are not a play.

    Offsets are counted in bitmaps of 32,768 offsets each, which are merged before
    anything is shuffled. So a message that was read twice hides no gap, and a
    partition with most of the messages still spreads over many tasks."""
    number = F.col("msg_offset") + 1  # the bitmap functions count from 1
    stretches = messages.groupBy("topic_partition", F.bitmap_bucket_number(number).alias("stretch")).agg(
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"), F.count("*").alias("messages"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(number))).alias("offsets"),
        F.count_if(~is_json_object("value")).alias("undecoded"),
        F.min("published_at").alias("first_published_at"), F.max("published_at").alias("last_published_at"))
    first, last = F.min("first_offset"), F.max("last_offset")
    return stretches.groupBy("topic_partition").agg(
        first.alias("first_offset"), last.alias("last_offset"), F.sum("messages").alias("messages"),
        (last - first + 1 - F.sum("offsets")).alias("missing_offsets"), F.sum("undecoded").alias("undecoded"),
        F.min("first_published_at").alias("first_published_at"), F.max("last_published_at").alias("last_published_at"))


def archive_audit(spark: SparkSession, archive_root: str, lines: DataFrame) -> DataFrame:
    """One row for each day folder of a log archive: its files, their size, the
    lines in them, and how many of `lines` were received that day.

    Files and sizes come from the storage's listing. Every byte of a file that is
    not part of a line's text is a line feed, so one pass over the text counts the
    line feeds, also those inside lines and a missing one at the end."""
    stored = list_archive(spark, archive_root).groupBy("dt").agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))
    text = read_archive(spark, archive_root).groupBy("dt").agg(F.sum(F.octet_length("line")).alias("text_bytes"))
    received = lines.groupBy(utc_date("received_at").alias("dt")).agg(F.count("*").alias("received"))
    return stored.join(text, "dt", "left").join(received, "dt", "left").select(
        "dt", "files", "bytes", (F.col("bytes") - F.coalesce("text_bytes", F.lit(0))).alias("lines"),
        F.coalesce("received", F.lit(0)).alias("received"))
