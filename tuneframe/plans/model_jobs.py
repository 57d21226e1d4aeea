"""Graph and model jobs over the stored catalog and the play topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph, models
from ..operators.listening import clean_plays
from ..sources.tables import PLAY_MESSAGES, read_table
from ..sources.topic import replay_events
from .catalog_store import load_catalog


def artist_collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return graph.collaboration_components(c.artists, c.track_artists)


def popularity_model(spark: SparkSession, root: str) -> DataFrame:
    return models.popularity_model(load_catalog(spark, root).tracks)


def track_feature_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.track_feature_clusters(load_catalog(spark, root).tracks)


def skip_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Decoded music plays with a JSON boolean skip flag and the fields known
    when a play starts."""
    extra = {"shuffle": ("shuffle", "flag"), "reason_start": ("reason_start", "text")}
    decoded = replay_events(read_table(spark, root, PLAY_MESSAGES), extra_fields=extra)
    plays = decoded.where(F.col("skipped").isNotNull())
    return clean_plays(plays, keep=("username", "conn_country", "shuffle", "reason_start")).where("is_music").select(
        "topic_partition", "msg_offset", "skipped", "shuffle", "played_at", "reason_start", "platform",
        "conn_country", "username", "artist")


def skip_model(spark: SparkSession, root: str) -> DataFrame:
    return models.skip_model(skip_model_inputs(spark, root))
