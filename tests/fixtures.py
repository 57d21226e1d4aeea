"""Small hand-made inputs, invented for the tests."""

import json

CATALOG_COLUMNS = (
    "id", "track_id", "artists", "album_name", "track_name", "popularity", "duration_ms",
    "explicit", "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo",
    "time_signature", "track_genre",
)


def catalog_rows():
    """Seven catalog rows: a song under two genres, repeated and spaced names,
    nulls, a `yes` flag and durations on the bucket edges."""
    base = dict(album_name="A", key="1", loudness="-5.0", mode="1", speechiness="0.1",
                acousticness="0.2", instrumentalness="0.0", liveness="0.1", valence="0.5",
                tempo="120.0", time_signature="4")
    rows = [
        (0, "t0", "Ada;Bo", "Dawn", "80", "179999", "True", "0.5", "0.25", "pop"),
        (1, "t0", "Ada;Bo", "Dawn", "70", "179999", "True", "0.5", "0.25", "rock"),
        (2, "t2", "Cy", "Dawn", "10", "180000", "False", "0.75", "0.5", "pop"),
        (3, "t3", "Ada; Ada", "Noon", None, "299999", "False", None, "0.75", "pop"),
        (4, "t4", "Bo", "Dusk", "40", "300000", "yes", "0.25", "1.0", "rock"),
        (5, "t5", "Ada", "Night", "90", None, None, "1.0", "0.0", None),
        (6, "t6", None, None, "0", "1000", "False", "0.0", "0.5", "rock"),
    ]
    out = []
    for (i, tid, artists, name, pop, dur, expl, energy, dance, genre) in rows:
        r = dict(base, id=i, track_id=tid, artists=artists, track_name=name, popularity=pop,
                 duration_ms=dur, explicit=expl, energy=energy, danceability=dance, track_genre=genre)
        out.append(tuple(r[c] for c in CATALOG_COLUMNS))
    return out


CATALOG_SCHEMA = "id bigint, " + ", ".join(f"{c} string" for c in CATALOG_COLUMNS[1:])


def catalog_frame(spark, rows=None):
    return spark.createDataFrame(rows or catalog_rows(), CATALOG_SCHEMA)


def play_values():
    """Seven plays: a late year boundary, an offset time, junk and null times,
    a play with no artist, one with no names and defaults to fill."""
    plays = [
        dict(ts="2022-12-31T23:30:00Z", ms_played=3600000, a="Ada", t="Dawn", platform="ios", skipped=False),
        dict(ts="2023-01-01T00:10:00Z", ms_played=1800000, a="Ada", t="Dawn", platform="ios", skipped=True),
        dict(ts="2023-12-31T23:30:00-05:00", ms_played=900000, a="Bo", t="Dusk", platform="", skipped=None),
        dict(ts="junk", ms_played=720000, a="Cy", t=None, platform="web", skipped=True),
        dict(ts="2023-06-01T08:00:00Z", ms_played=360000, a=None, t="Solo", platform="web", skipped=True),
        dict(ts="2023-06-01T09:00:00Z", ms_played=7200000, a=None, t=None, platform="ios", skipped=False),
        dict(ts=None, ms_played=None, a="Ada", t="Noon", platform=None, skipped=False),
    ]
    out = []
    for p in plays:
        obj = {"ts": p["ts"], "username": "u1", "platform": p["platform"], "ms_played": p["ms_played"],
               "master_metadata_album_artist_name": p["a"], "master_metadata_track_name": p["t"],
               "skipped": p["skipped"], "shuffle": False}
        out.append(json.dumps(obj))
    return out


MESSAGE_SCHEMA = "topic_partition int, msg_offset bigint, published_at timestamp, value string"


def messages_frame(spark, values=None, partitions=1):
    import datetime
    values = values if values is not None else play_values()
    t0 = datetime.datetime(2025, 1, 1)
    rows = [(i % partitions, i // partitions, t0 + datetime.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def catalog_row(i, **values):
    """One catalog row with plain defaults, overridden by `values`."""
    row = dict(zip(CATALOG_COLUMNS, catalog_rows()[0]))
    row.update(id=i, **values)
    return tuple(row[c] for c in CATALOG_COLUMNS)
