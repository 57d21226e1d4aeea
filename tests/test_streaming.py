"""Streams equal batch results across several micro-batches and a restart."""

import json
from pyspark.sql import functions as F

from tests.fixtures import MESSAGE_SCHEMA, messages_frame, play_values
from tuneframe.operators import listening as L
from tuneframe.session import fresh_path
from tuneframe.sources.archive import read_archive
from tuneframe.sources.topic import read_published, replay_events
from tuneframe.streaming import jobs as S


def test_report_stream_equals_batch_after_restart(spark):
    # Made-up plays; the last one is years late.
    values = play_values() * 3 + ['{"ts": "2001-01-01T00:00:00Z", "master_metadata_track_name": "Old", "ms_played": 60000}']
    msgs = messages_frame(spark, values)
    base = fresh_path(spark, "test-report-stream")
    src, out, ck = f"{base}/topic", f"{base}/report", f"{base}/ck"
    chunks = [msgs.where(F.col("msg_offset") % 3 == i) for i in range(3)]

    def run():
        stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        S.listening_report_stream(stream, out, ck).awaitTermination()

    chunks[0].coalesce(1).write.mode("append").parquet(src)
    run()
    for c in chunks[1:]:
        c.coalesce(1).write.mode("append").parquet(src)
    run()
    run()
    got = sorted(tuple(r) for r in S.read_latest(spark, out).collect())
    expected = sorted(tuple(r) for r in L.listening_report(L.clean_plays(replay_events(msgs))).collect())
    assert got == expected
    assert ("years", 1, "2001", 0.0) in got


def test_report_stream_ranks_only_changed_keys(spark, monkeypatch):
    # Made-up plays of many artists. In the third batch the leader loses time, so
    # that an artist who was never reported and did not change comes back.
    def play(artist, minutes):
        return json.dumps({"ts": "2022-05-01T10:00:00Z", "master_metadata_track_name": "T", "master_metadata_album_artist_name": artist,
                           "ms_played": minutes * 60_000, "platform": f"p{artist}"})

    batches = [[play(f"a{i:02}", 100 + i) for i in range(30)], [play("a03", 500), play("new", 5)], [play("a29", -90)], [play("a00", 1)]]
    base = fresh_path(spark, "test-report-changes")
    src, out, ck = f"{base}/topic", f"{base}/report", f"{base}/ck"
    ranked, all_keys = [], []
    monkeypatch.setattr(S, "report_leaders", lambda agg: ranked.append(agg.count()) or L.report_leaders(agg))
    stored = S._stored_measures
    monkeypatch.setattr(S, "_stored_measures", lambda *args: all_keys.append(args[2]) or stored(*args))
    values = []
    for batch in batches:
        values += batch
        messages_frame(spark, batch).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(src)
        S.listening_report_stream(stream, out, ck).awaitTermination()
        got = sorted(map(tuple, S.read_latest(spark, out).collect()))
        assert got == sorted(map(tuple, L.listening_report(L.clean_plays(replay_events(messages_frame(spark, values)))).collect()))
    assert all_keys == [1]  # all keys were needed once, as of the second batch
    assert ranked[0] > 90 and max(ranked[1], ranked[3]) < 50
    assert spark.read.parquet(out).select("version").distinct().count() == S.KEPT_VERSIONS


def test_ingest_splits_plays_and_quarantine_once(spark):
    values = play_values() + ["[]", "", "not json"]
    msgs = messages_frame(spark, values)
    base = fresh_path(spark, "test-ingest")
    src = f"{base}/topic"
    for i in range(2):
        msgs.where(F.col("msg_offset") % 2 == i).coalesce(1).write.mode("append").parquet(src)
    for _ in range(2):
        stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        for q in S.ingest_plays(stream, f"{base}/plays", f"{base}/bad", f"{base}/ck"):
            q.awaitTermination()
    plays = spark.read.parquet(f"{base}/plays")
    bad = spark.read.parquet(f"{base}/bad")
    assert plays.count() == 7 and bad.count() == 3
    keys = plays.select("topic_partition", "msg_offset").union(bad.select("topic_partition", "msg_offset"))
    assert keys.distinct().count() == len(values)


def test_archive_keeps_every_line_by_ingest_day(spark):
    import datetime
    rows = [("f", i, datetime.datetime(2024, 1, 1 + i % 3, 23, 59), f"line {i}" if i % 4 else "") for i in range(12)]
    rows.append(rows[1])  # a line read twice is archived twice
    lines = spark.createDataFrame(rows, "log_file string, line_no bigint, received_at timestamp, line string")
    base = fresh_path(spark, "test-archive")
    lines.coalesce(1).write.parquet(f"{base}/in")
    for _ in range(2):
        stream = spark.readStream.schema(lines.schema).parquet(f"{base}/in")
        S.archive_logs(stream, f"{base}/archive", f"{base}/ck", trigger={"availableNow": True}).awaitTermination()
    got = sorted((r.dt, r.line) for r in read_archive(spark, f"{base}/archive").collect())
    assert got == sorted((r[2].date(), r[3]) for r in rows)
