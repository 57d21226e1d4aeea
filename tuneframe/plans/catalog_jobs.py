"""Catalog jobs: each takes a session and the folder of raw tables.

Every job reads `track_catalog` through the stored catalog (see
`catalog_store.load_catalog`), so the ETL runs once per application and the
analytics read compact Parquet with column pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import etl, quality
from ..operators.reload import apply_update
from ..operators.reload import catalog_changes as find_changes
from ..session import fresh_path
from ..sources.tables import CATALOG_UPDATE, TRACK_CATALOG, read_table
from .catalog_store import TABLES, build_catalog, load_catalog


def clean_catalog(spark: SparkSession, root: str) -> DataFrame:
    return etl.clean_catalog(read_table(spark, root, TRACK_CATALOG))


def build_genres(spark: SparkSession, root: str) -> DataFrame:
    return load_catalog(spark, root).genres


def build_artists(spark: SparkSession, root: str) -> DataFrame:
    return load_catalog(spark, root).artists


def build_tracks(spark: SparkSession, root: str) -> DataFrame:
    return load_catalog(spark, root).tracks


def build_track_artists(spark: SparkSession, root: str) -> DataFrame:
    return load_catalog(spark, root).track_artists


def catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the four tables; report the stored row counts."""
    catalog = load_catalog(spark, root, reuse=False)
    rows = [(name, int(catalog.counts[name])) for name in TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _genre_job(fn, **kw):
    def job(spark: SparkSession, root: str) -> DataFrame:
        c = load_catalog(spark, root)
        return fn(c.tracks, c.genres, **kw)
    job.__doc__ = fn.__doc__
    return job


genre_energy = _genre_job(cat.genre_energy)
genre_profile = _genre_job(cat.genre_profile)
genre_track_counts = _genre_job(cat.genre_track_counts)
genre_tempo = _genre_job(cat.genre_tempo)
genre_danceability = _genre_job(cat.genre_danceability)
genre_loudness = _genre_job(cat.genre_loudness)
genre_acoustic_energy = _genre_job(cat.genre_acoustic_energy)
genre_feature_correlation = _genre_job(cat.genre_feature_correlation)
tracks_multi_genre = _genre_job(cat.tracks_multi_genre)


def top_tracks(spark: SparkSession, root: str) -> DataFrame:
    return cat.top_tracks(load_catalog(spark, root).tracks)


def explicit_stats(spark: SparkSession, root: str) -> DataFrame:
    return cat.explicit_stats(load_catalog(spark, root).tracks)


def duration_buckets(spark: SparkSession, root: str) -> DataFrame:
    return cat.duration_buckets(load_catalog(spark, root).tracks)


def catalog_counts(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return cat.catalog_counts(c.tracks, c.artists, c.genres)


def catalog_home(spark: SparkSession, root: str) -> DataFrame:
    """The home page in one long table: top tracks, the genre profile and the
    headline counts, as (section, rank, label, metric, value) rows."""
    c = load_catalog(spark, root)

    def long_form(df: DataFrame, section: str, label: str, metrics: list[str], order: list) -> DataFrame:
        ranked = df.withColumn("rank", F.row_number().over(_ordered(order)))
        stacked = ranked.select(
            F.lit(section).alias("section"), "rank", F.col(label).cast("string").alias("label"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                for m in metrics])).alias("_m"),
        )
        return stacked.select("section", "rank", "label", "_m.metric", "_m.value")

    tops = long_form(cat.top_tracks(c.tracks), "top_tracks", "track_name",
                     ["popularity", "energy", "danceability"],
                     [F.col("popularity").desc_nulls_last(), F.col("track_name").asc_nulls_last()])
    prof = long_form(cat.genre_profile(c.tracks, c.genres), "genre_profile",
                     "genre_name", ["avg_popularity", "avg_energy", "avg_danceability"],
                     [F.col("avg_popularity").desc_nulls_last(), F.col("genre_name").asc()])
    counts = spark.createDataFrame(
        [("counts", 1, None, "n_tracks", float(c.counts["tracks"])),
         ("counts", 2, None, "n_artists", float(c.counts["artists"])),
         ("counts", 3, None, "n_genres", float(c.counts["genres"]))],
        "section string, rank int, label string, metric string, value double",
    )
    return tops.unionByName(prof).unionByName(counts)


def _ordered(order):
    # The inputs are top-k results of at most a few dozen rows.
    return Window.orderBy(*order)


def check_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Key, uniqueness, not-null, length and reference checks of the stored catalog."""
    c = load_catalog(spark, root)
    return quality.check_catalog(c.genres, c.artists, c.tracks, c.track_artists)


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stored values that `catalog_update` would change if reloads overwrote."""
    return find_changes(read_table(spark, root, TRACK_CATALOG), read_table(spark, root, CATALOG_UPDATE))


def catalog_reload(spark: SparkSession, root: str) -> DataFrame:
    """Apply `catalog_update` to a freshly stored catalog as insert-if-absent
    and return the added tracks. The delivery is then applied a second time,
    which must add nothing."""
    catalog = build_catalog(spark, root)
    incoming = etl.clean_catalog(read_table(spark, root, CATALOG_UPDATE))
    added = apply_update(spark, catalog.root, incoming, fresh_path(spark, "reload-added"))
    again = apply_update(spark, catalog.root, incoming, fresh_path(spark, "reload-again"))
    if again.limit(1).count():
        raise RuntimeError("applying the same delivery twice added rows")
    return added
