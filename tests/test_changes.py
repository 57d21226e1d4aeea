"""Behaviour when inputs change, jobs stop half-way, or messages are broken."""

import pytest
from pyspark.sql import functions as F

from fixtures import catalog_frame
from tuneframe.operators import etl, graph, models, reload
from tuneframe.plans import catalog_jobs
from tuneframe.plans.catalog_store import store_catalog
from tuneframe.session import fresh_path
from tuneframe.sources import topic
from tuneframe.sources.archive import read_archive
from tuneframe.streaming.jobs import archive_logs


def test_a_changed_source_gives_a_new_catalog(spark):
    root = fresh_path(spark, "changing")
    raw = catalog_frame(spark)
    raw.limit(2).write.parquet(f"{root}/track_catalog.parquet")
    assert catalog_jobs.catalog_counts(spark, root).first().n_tracks == 2
    raw.write.mode("overwrite").parquet(f"{root}/track_catalog.parquet")
    assert catalog_jobs.catalog_counts(spark, root).first().n_tracks == raw.count() > 2


def test_an_interrupted_reload_stores_every_credit_once(spark, monkeypatch):
    root = store_catalog(spark, catalog_frame(spark).limit(2), fresh_path(spark, "half")).root
    incoming = etl.clean_catalog(catalog_frame(spark).withColumn("line_no", F.col("id")))
    credits = etl.build_track_artists

    def stopping(*args):
        monkeypatch.setattr(reload.etl, "build_track_artists", credits)
        credits(*args).write.mode("append").parquet(f"{root}/track_artists")
        raise RuntimeError("stopped")

    monkeypatch.setattr(reload.etl, "build_track_artists", stopping)
    with pytest.raises(RuntimeError):
        reload.apply_update(spark, root, incoming, fresh_path(spark, "added"))
    reload.apply_update(spark, root, incoming, fresh_path(spark, "added"))
    stored = spark.read.parquet(f"{root}/track_artists")
    whole = store_catalog(spark, catalog_frame(spark), fresh_path(spark, "whole"))
    assert stored.count() == stored.distinct().count() == whole.track_artists.count()


def test_only_whole_json_objects_are_decoded(spark):
    # Made-up messages; the third repeats a key.
    values = ['{"ts":"a"}', '{"ts":"a"} junk', '{"ts":"a","ts":"b"}', ' {"ts":"a"}\n', '{"ts":"a"}{}', '{"ts":"a"}]', "[1]", "", None, "{"]
    rows = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                                 "topic_partition int, msg_offset long, published_at timestamp, value string")
    got = {r.msg_offset: (r.decoded, r.ts) for r in topic.replay_events(rows).collect()}
    assert [k for k in sorted(got) if got[k][0]] == [0, 2, 3]
    assert got[0][1] == "a" and got[1][1] is None


def test_archived_lines_keep_carriage_returns(spark):
    source, root, progress = (fresh_path(spark, name) for name in ("lines", "archive", "archive-progress"))
    spark.createDataFrame([("a\rb",), ("c",)], "line string").withColumn(
        "received_at", F.lit("2024-10-01 10:00:00").cast("timestamp")).write.parquet(source)
    stream = spark.readStream.schema("line string, received_at timestamp").parquet(source)
    archive_logs(stream, root, progress, trigger={"availableNow": True}).awaitTermination()
    assert sorted(r.line for r in read_archive(spark, root).collect()) == ["a\rb", "c"]


def test_events_are_published_from_a_stream_across_a_restart(spark):
    source, target, progress = (fresh_path(spark, name) for name in ("events", "topic", "topic-progress"))
    for value in ("one", "two"):
        spark.createDataFrame([(value,)], "value string").write.mode("append").parquet(source)
        stream = spark.readStream.schema("value string").parquet(source)
        topic.publish(stream, target, checkpoint=progress).awaitTermination()
    assert sorted(r.value for r in topic.read_published(spark, target).collect()) == ["one", "two"]


def test_kafka_records_become_messages(spark):
    records = spark.sql("select 3 as partition, 7L as offset, timestamp'2024-01-01' as timestamp, cast('{}' as binary) as value, 't' as topic")
    row = topic.messages_of(records).first()
    assert (row.topic_partition, row.msg_offset, row.value) == (3, 7, "{}")


def test_a_label_does_not_reach_its_own_features(spark):
    # Random labels over many small categories.
    rows = spark.range(20_000).select(
        "id", (F.col("id") % 4000).alias("key"), (F.xxhash64("id", F.lit(1)) % 2 == 0).cast("double").alias("label"),
        F.pmod(F.xxhash64("id"), F.lit(models.FOLDS)).alias("_fold"))
    coded = models.with_label_mean(rows, "key", "label", 0.5, "rate")
    assert abs(coded.select(F.corr("rate", "label")).first()[0]) < 0.1
    assert coded.count() == 20_000


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(150).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    star = spark.range(1001, 1400).select(F.col("id").alias("src"), F.lit(1000).cast("long").alias("dst"))
    nodes = spark.range(151).union(spark.range(1000, 1400)).union(spark.range(5000, 5001))
    got = graph.connected_components(nodes, chain.union(star)).groupBy("component").count().collect()
    assert {(r.component, r["count"]) for r in got} == {(0, 151), (1000, 400), (5000, 1)}
