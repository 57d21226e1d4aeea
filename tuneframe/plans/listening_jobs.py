"""Listening jobs over the play topic, each taking a session and the folder of
raw tables. The topic is decoded once per job; the JSON parse is the
expensive step, so each job reads `value` once and prunes to the fields it
needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import listening as L
from ..operators import plays as P
from ..session import fresh_path
from ..sources.tables import PLAY_MESSAGES, read_table, spread
from ..sources.topic import newest_messages
from ..sources.topic import replay_events as decode
from .catalog_store import load_catalog

RECENT = 10  # plays in the recent-plays feed


def messages(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, PLAY_MESSAGES))


def replay_events(spark: SparkSession, root: str) -> DataFrame:
    """Every message from the earliest offset, decoded, undecodable flagged."""
    return decode(messages(spark, root))


def clean_plays(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return L.clean_plays(replay_events(spark, root), keep)


def _clean_job(fn, keep=()):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(clean_plays(spark, root, keep))
    job.__doc__ = fn.__doc__
    return job


listening_totals = _clean_job(L.listening_totals)
top_played_artists = _clean_job(L.top_played_artists)
top_played_tracks = _clean_job(L.top_played_tracks)
hours_by_year = _clean_job(L.hours_by_year)
plays_by_hour = _clean_job(L.plays_by_hour)
top_platforms = _clean_job(L.top_platforms)
most_skipped = _clean_job(L.most_skipped)
listening_report = _clean_job(L.listening_report)
skip_rate_by_artist = _clean_job(P.skip_rate_by_artist)
listener_reports = _clean_job(P.listener_reports, keep=("username",))
listening_sessions = _clean_job(P.listening_sessions, keep=("username",))
approx_listeners_per_artist = _clean_job(P.approx_listeners_per_artist, keep=("username",))
approx_play_quantiles = _clean_job(P.approx_play_quantiles)


listening_streaks = _clean_job(P.listening_streaks, keep=("username",))
artist_share_by_year = _clean_job(P.artist_share_by_year)


def platform_skip_rates(spark: SparkSession, root: str) -> DataFrame:
    """Skips by platform and by the reason a play started."""
    plays = decode(messages(spark, root), {"reason_start": ("reason_start", "text")})
    return P.platform_skip_rates(L.clean_plays(plays, keep=("reason_start",)))


def _stored_matches(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    path = fresh_path(spark, "matched-plays")
    clean = clean_plays(spark, root, keep=("track_uri", "username"))
    P.match_plays(clean, c.tracks, c.track_artists, c.artists, keep=("username",)).write.parquet(path)
    return spark.read.parquet(path)


def match_plays(spark: SparkSession, root: str) -> DataFrame:
    """Link every music play to its catalog track and store the links, as the
    base for analyses that need both."""
    return _stored_matches(spark, root).drop("username")


def listener_taste(spark: SparkSession, root: str) -> DataFrame:
    """Audio profile of each listener, comparable with the artist profiles."""
    return P.listener_taste(_stored_matches(spark, root), load_catalog(spark, root).tracks)


def recent_plays(spark: SparkSession, root: str) -> DataFrame:
    newest = newest_messages(read_table(spark, root, PLAY_MESSAGES), RECENT)
    return L.recent_plays(decode(newest), RECENT)


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    return P.duplicate_messages(messages(spark, root))


def unmatched_played_tracks(spark: SparkSession, root: str) -> DataFrame:
    return P.unmatched_played_tracks(replay_events(spark, root), load_catalog(spark, root).tracks)


def genre_listening_hours(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    clean = clean_plays(spark, root, keep=("track_uri",))
    return P.genre_listening_hours(clean, c.tracks, c.genres)
