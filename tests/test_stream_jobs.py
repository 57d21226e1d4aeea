"""Streaming jobs over tables that are folders of several files."""

import datetime

from tests.fixtures import messages_frame, play_values
from tuneframe.operators import listening
from tuneframe.plans import stream_jobs
from tuneframe.session import fresh_path
from tuneframe.sources.tables import ACCESS_LOG, PLAY_MESSAGES, table_path
from tuneframe.sources.topic import replay_events

# Made-up log lines, received on two days.
LINES = [("access.log", i, datetime.datetime(2024, 1, 1 + i % 2, 12), f"line {i}") for i in range(10)]


def log_folder(spark):
    root = fresh_path(spark, "test-log-folder")
    lines = spark.createDataFrame(LINES, "log_file string, line_no bigint, received_at timestamp, line string")
    lines.repartition(3).write.parquet(table_path(root, ACCESS_LOG))
    return root


def test_archive_audit_of_a_log_in_several_files(spark):
    got = stream_jobs.archive_audit(spark, log_folder(spark)).orderBy("dt").collect()
    assert [(r.dt.day, r.bytes, r.lines, r.received) for r in got] == [(1, 35, 5, 5), (2, 35, 5, 5)]


def test_archive_of_a_log_in_several_files(spark):
    got = stream_jobs.archive_logs(spark, log_folder(spark)).collect()
    assert sorted((r.dt, r.line) for r in got) == sorted((at.date(), line) for _, _, at, line in LINES)


def play_folder(spark):
    """A topic in several files, and its folder of tables."""
    root = fresh_path(spark, "test-play-folder")
    messages = messages_frame(spark, [*play_values(), "not json"])
    messages.repartition(3).write.parquet(table_path(root, PLAY_MESSAGES))
    return messages, root


def test_report_of_a_topic_in_several_files(spark):
    messages, root = play_folder(spark)
    expected = listening.listening_report(listening.clean_plays(replay_events(messages)))
    assert sorted(map(tuple, stream_jobs.listening_report_stream(spark, root).collect())) == sorted(map(tuple, expected.collect()))


def test_ingest_of_a_topic_in_several_files(spark):
    messages, root = play_folder(spark)
    expected = replay_events(messages).where("decoded").drop("decoded")
    assert sorted(map(str, stream_jobs.play_ingest(spark, root).collect())) == sorted(map(str, expected.collect()))


def test_days_of_a_topic_in_several_files(spark):
    messages, root = play_folder(spark)
    music = listening.clean_plays(replay_events(messages)).where("is_music and played_at is not null")
    expected = music.selectExpr("to_date(played_at) as day").groupBy("day").count()
    got = stream_jobs.plays_per_day_stream(spark, root).select("play_date", "plays")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
