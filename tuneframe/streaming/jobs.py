"""Structured Streaming jobs: log archiving, play ingestion and the
continuously maintained listening reports.

Every job takes a streaming DataFrame (a Kafka or file source) and a
checkpoint folder, and returns the started query. Sinks are exactly-once:
file sinks commit through their metadata log, and the report tables get a new
version with each micro-batch, so a replayed batch overwrites its own version
instead of adding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.exprs import hours, utc_date
from ..operators.artists import activity_events, event_message
from ..operators.listening import (
    REPORT_KEYS, clean_plays, report_aggregate, report_from_aggregate, report_leaders, report_metric, report_sections,
)
from ..sources.topic import MESSAGE_KEYS, is_json_object, publish, replay_events

# How often a continuously running archive job commits new files; each
# commit starts new files, so files also roll while data keeps arriving.
ARCHIVE_ROLL = "120 seconds"
# Upper bound on lines per archived file.
ARCHIVE_MAX_LINES = 1_000_000


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def archive_logs(lines: DataFrame, archive_root: str, checkpoint: str, trigger: dict | None = None,
                 time_col: str = "received_at", line_col: str = "line") -> StreamingQuery:
    """Write every log line unchanged as one text line under the folder of the
    UTC date of `time_col` (the ingest time by default)."""
    out = lines.select(F.col(line_col).alias("value"), utc_date(time_col).alias("dt"))
    writer = (
        out.writeStream.format("text").partitionBy("dt")
        .option("path", archive_root).option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", ARCHIVE_MAX_LINES).option("lineSep", "\n").outputMode("append")
    )
    return _trigger(writer, trigger or {"processingTime": ARCHIVE_ROLL}).start()


def ingest_plays(messages: DataFrame, plays_path: str, quarantine_path: str, checkpoint: str,
                 trigger: dict | None = None) -> list[StreamingQuery]:
    """Append decoded plays to a plays table and undecodable messages to a
    quarantine table. The two sinks are separate queries over the same
    source, each with its own checkpoint, so each message lands in exactly
    one of them exactly once."""
    decoded = replay_events(messages)
    plays = decoded.where("decoded").drop("decoded")
    quarantine = messages.select(*MESSAGE_KEYS, "value").where(~is_json_object("value"))
    queries = []
    for df, path, name in ((plays, plays_path, "plays"), (quarantine, quarantine_path, "quarantine")):
        w = (df.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append"))
        queries.append(_trigger(w, trigger).start())
    return queries


def publish_activity(requests: DataFrame, artists: DataFrame, topic: str, checkpoint: str, fmt: str = "parquet",
                     options: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Publish the activity event of every dashboard request to a topic.

    Views are checked against `artists`, the stored table as it is when the query
    starts; after a new delivery of the catalog, restart the query from its
    checkpoint. A file-backed topic gets every event exactly once. With
    `fmt='kafka'` the broker may get the events of one batch again if the query
    dies before it has noted them."""
    messages = event_message(activity_events(requests, artists))
    return publish(messages, topic, fmt=fmt, options=options, checkpoint=checkpoint, trigger=trigger)


# Versions of a result table that stay readable.
KEPT_VERSIONS = 2


def _write_version(result: DataFrame, path: str, version: int) -> None:
    """Write a result table as a new version in place of the oldest one that is
    kept. A batch that runs again after a failure replaces its own version."""
    (result.withColumns({"version": F.lit(version).cast("long"), "slot": F.lit(version % KEPT_VERSIONS)})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(path))


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a versioned result table."""
    table = spark.read.parquet(path)
    newest = table.agg(F.max("version").alias("version"))
    return table.join(F.broadcast(newest), "version").drop("version", "slot")


def _stored_measures(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """All measures of the report after a batch, from the query's own state."""
    state = spark.read.format("statestore").option("batchId", batch_id).load(checkpoint)
    # The state holds the running count and sums in the order of the aggregates.
    measures = F.col("value").cast("struct<n:long,ms:long,music_ms:long>")
    keys = [F.col("key")[k].alias(k) for k in REPORT_KEYS]
    return report_sections(state.select(*keys, F.col("key.spark_grouping_id").alias("_gid"), measures.alias("m")).select(
        *REPORT_KEYS, "_gid", "m.*"))


def listening_report_stream(messages: DataFrame, report_path: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Maintain the listening report over a play topic stream.

    All measures are one streaming aggregation (grouping sets) whose state lives in
    the checkpoint; no watermark is set, so a play arriving years late still counts
    in its own year and hour. A batch hands on only the keys that it changed. The
    new report follows from those and the keys of the last report, kept in
    `<checkpoint>-leaders`, because keys that are in neither can't rise. Only if a
    reported key falls (a play of negative length) are all keys ranked again."""
    agg = report_aggregate(clean_plays(replay_events(messages)))
    leaders_path = f"{checkpoint}-leaders"

    def publish_report(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.checkpoint(eager=True)  # read several times below
        leaders = changed
        if batch_id:
            known = spark.read.parquet(leaders_path).where(F.col("version") == batch_id - 1).drop("version", "slot")
            same = known["section"].eqNullSafe(changed["section"]) & known["key"].eqNullSafe(changed["key"])
            before, now = (d.select("section", "key", report_metric().alias("metric")) for d in (known, changed))
            fallen = before.join(now, ["section", "key"]).where(now["metric"] < before["metric"])
            if not fallen.isEmpty():
                known = _stored_measures(spark, checkpoint, batch_id - 1)
                same = known["section"].eqNullSafe(changed["section"]) & known["key"].eqNullSafe(changed["key"])
            leaders = changed.unionByName(known.join(changed, same, "left_anti"))
        _write_version(report_leaders(leaders), leaders_path, batch_id)
        shown = spark.read.parquet(leaders_path).where(F.col("version") == batch_id)
        _write_version(report_from_aggregate(shown), report_path, batch_id)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish_report)
    return _trigger(writer, trigger).start()


def daily_music(batch: DataFrame) -> DataFrame:
    return batch.select("play_date", "plays", hours("ms").alias("hours"))


def plays_per_day_stream(messages: DataFrame, result_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Plays and music hours per calendar day of play time, kept as streaming
    state (one row per day) without a watermark, so late plays count in their
    own day."""
    clean = clean_plays(replay_events(messages))
    per_day = (
        clean.where(F.col("is_music") & F.col("played_at").isNotNull())
        .groupBy(F.to_date("played_at").alias("play_date"))
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("ms").alias("ms"))
    )
    writer = (per_day.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: _write_version(daily_music(batch), result_path, batch_id)))
    return _trigger(writer, trigger).start()
