import json

from pyspark.sql import functions as F

from tests.fixtures import MESSAGE_SCHEMA, messages_frame, play_values
from tuneframe.operators import listening as L
from tuneframe.sources.topic import newest_messages, replay_events


def clean(spark, values=None, partitions=1):
    return L.clean_plays(replay_events(messages_frame(spark, values, partitions)), keep=("username",))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_report_parts(spark):
    c = clean(spark)
    assert rows(L.listening_totals(c)) == [(7, 2.0)]
    assert rows(L.top_played_artists(c)) == [("Ada", 1.5), ("Bo", 0.2), ("Cy", 0.2)]
    assert rows(L.top_played_tracks(c)) == [("Dawn — Ada", 1.5), ("Dusk — Bo", 0.2), ("Noon — Ada", 0.0)]
    assert rows(L.hours_by_year(c)) == [(2022, 1.0), (2023, 0.8)]
    by_hour = {h: p for h, p, _ in rows(L.plays_by_hour(c))}
    assert len(by_hour) == 24 and by_hour[0] == 1 and by_hour[8] == 1 and by_hour[23] == 2
    assert sum(by_hour.values()) == 4
    assert rows(L.top_platforms(c)) == [("ios", 2), ("unknown", 2), ("web", 2)]
    assert rows(L.most_skipped(c)) == [("Ada", 1), ("Cy", 1)]


def test_report_sections_equal_their_jobs(spark):
    c = clean(spark, partitions=3)
    report = L.listening_report(c)
    def section(name):
        return [(r.label, r.value) for r in report.where(F.col("section") == name).orderBy("rank").collect()]
    assert section("top_artists") == [(a, h) for a, h in rows(L.top_played_artists(c))]
    assert section("top_tracks") == [(a, h) for a, h in rows(L.top_played_tracks(c))]
    assert section("years") == [(str(y), h) for y, h in rows(L.hours_by_year(c))]
    assert section("hours") == [(str(h), float(p)) for h, p, _ in rows(L.plays_by_hour(c))]
    assert section("platforms") == [(p, float(n)) for p, n in rows(L.top_platforms(c))]
    assert section("skipped") == [(a, float(n)) for a, n in rows(L.most_skipped(c))]
    assert section("totals") == [("total_events", 7.0), ("total_hours", 2.0)]


def test_report_is_empty_without_decodable_messages(spark):
    c = clean(spark, values=["[]", "null", "junk"])
    assert L.listening_report(c).count() == 0


def test_decoding_is_strict_about_types(spark):
    # Made-up messages: a string where a number belongs, a number where text
    # belongs, escaped text, and values that are not one JSON object.
    values = [json.dumps({"ms_played": "123", "username": 5, "platform": "café", "skipped": "true"}),
              '{"ms_played": 7, "platform": "caf\\u00e9"}', "[]", "", "42"]
    got = replay_events(messages_frame(spark, values)).orderBy("msg_offset").collect()
    assert [r.decoded for r in got] == [True, True, False, False, False]
    assert (got[0].ms_played, got[0].username, got[0].platform, got[0].skipped) == (None, None, "café", None)
    assert (got[1].ms_played, got[1].platform) == (7, "café")


def test_recent_plays_titles(spark):
    values = [json.dumps({"episode_name": "Ep", "ms_played": 1500}),
              json.dumps({"master_metadata_track_name": "", "ms_played": 1499}),
              json.dumps({"master_metadata_track_name": "T", "master_metadata_album_artist_name": "A"})]
    got = rows(L.recent_plays(replay_events(messages_frame(spark, values))).select("title", "seconds"))
    assert got == [("T", 0), ("Unknown", 1), ("Ep", 2)]


def test_recent_plays_read_the_end_of_a_topic_only(spark):
    # Made-up topic: partition 0 ends in 70 broken messages, partition 1 is
    # sound, partition 2 has three messages.
    play = '{"master_metadata_track_name": "T"}'
    sent = [(0, o, None, play if o < 4930 else "{") for o in range(5000)] + [(1, o, None, play) for o in range(900)] + [(2, o, None, play) for o in range(3)]
    topic = spark.createDataFrame(sent, MESSAGE_SCHEMA)
    tail = newest_messages(topic, 10)
    assert {r.topic_partition: r["count"] for r in tail.groupBy("topic_partition").count().collect()} == {0: 160, 1: 160, 2: 3}
    assert rows(L.recent_plays(replay_events(tail))) == rows(L.recent_plays(replay_events(topic)))
    assert newest_messages(topic.limit(0), 10).count() == 0
