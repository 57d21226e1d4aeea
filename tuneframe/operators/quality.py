"""Data-quality report of the normalized catalog against its schema's keys,
uniqueness, not-null, length and reference constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import name_key

# Longest allowed text, in Unicode code points, per column.
MAX_LENGTHS = {
    ("tracks", "track_id"): 62,
    ("tracks", "track_name"): 500,
    ("tracks", "album_name"): 500,
    ("artists", "artist_name"): 255,
    ("genres", "genre_name"): 100,
}


def _rows(df: DataFrame, table: str, rules: dict) -> DataFrame:
    """One aggregate over `df` giving a (table_name, rule, violations) row per rule."""
    agg = df.agg(*[F.coalesce(expr, F.lit(0)).cast("long").alias(rule) for rule, expr in rules.items()])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(rule).alias("violations"))
        for rule in rules
    ])).alias("_r")).select("_r.*")


def _duplicated_rows(df: DataFrame, key) -> F.Column:
    return df.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)


def _unique_rule(df: DataFrame, table: str, rule: str, key) -> DataFrame:
    dup = _duplicated_rows(df, key)
    return _rows(dup, table, {rule: F.sum("_n")})


def _missing_refs(child: DataFrame, col: str, parent: DataFrame, parent_col: str, table: str, rule: str) -> DataFrame:
    refs = child.where(F.col(col).isNotNull())
    orphans = refs.join(parent.select(F.col(parent_col).alias(col)).distinct(), col, "left_anti")
    return _rows(orphans, table, {rule: F.count(F.lit(1))})


def check_catalog(genres: DataFrame, artists: DataFrame, tracks: DataFrame, track_artists: DataFrame) -> DataFrame:
    """One row per rule, zero counts included."""
    def too_long(table, col):
        return F.count_if(F.char_length(col) > MAX_LENGTHS[(table, col)])

    parts = [
        _unique_rule(tracks, "tracks", "primary_key", F.col("id")),
        _rows(tracks, "tracks", {
            "track_id_not_null": F.count_if(F.col("track_id").isNull()),
            "track_id_length": too_long("tracks", "track_id"),
            "track_name_length": too_long("tracks", "track_name"),
            "album_name_length": too_long("tracks", "album_name"),
        }),
        _rows(artists, "artists", {"artist_name_length": too_long("artists", "artist_name")}),
        _rows(genres, "genres", {"genre_name_length": too_long("genres", "genre_name")}),
        _unique_rule(artists, "artists", "artist_name_unique", name_key("artist_name")),
        _unique_rule(genres, "genres", "genre_name_unique", name_key("genre_name")),
        _missing_refs(tracks, "genre_id", genres, "genre_id", "tracks", "genre_fk"),
        _missing_refs(track_artists, "track_id", tracks, "id", "track_artists", "track_fk"),
        _missing_refs(track_artists, "artist_id", artists, "artist_id", "track_artists", "artist_fk"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
