"""Catalog ETL: type the flat catalog and normalize it into four tables.

    raw catalog ──clean_catalog──▶ typed rows
        typed ──build_genres──▶ genres(genre_id, genre_name)
        typed ──build_artists─▶ artists(artist_id, artist_name)
        typed + genres ──build_tracks──▶ tracks(..., genre_id)
        typed + artists ──build_track_artists──▶ track_artists(track_id, artist_id)

Names of genres and artists are compared ignoring case and accents. Each
dimension keeps the smallest spelling of a name in binary order and numbers
the names densely in that order, so the ids depend only on the set of names,
never on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import (
    lenient_float, lenient_int, missing_to_null, name_key, strip, text_flag,
)
from .ids import dense_ids

TEXT_COLUMNS = ("track_id", "artists", "album_name", "track_name", "track_genre")
INT_COLUMNS = ("popularity", "duration_ms", "key", "mode", "time_signature")
FLOAT_COLUMNS = (
    "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo",
)

# Column order of a typed catalog row.
TYPED_ORDER = (
    "id", "track_id", "artists", "album_name", "track_name", "popularity",
    "duration_ms", "explicit", "danceability", "energy", "key", "loudness",
    "mode", "speechiness", "acousticness", "instrumentalness", "liveness",
    "valence", "tempo", "time_signature", "track_genre",
)

# Column order of the tracks fact table.
TRACK_ORDER = (
    "id", "track_id", "track_name", "album_name", "popularity", "duration_ms",
    "explicit", "danceability", "energy", "key", "loudness", "mode",
    "speechiness", "acousticness", "instrumentalness", "liveness", "valence",
    "tempo", "time_signature", "genre_id",
)


def typed_column(name: str) -> Column:
    cell = missing_to_null(name)
    if name in INT_COLUMNS:
        return lenient_int(cell).alias(name)
    if name in FLOAT_COLUMNS:
        return lenient_float(cell).alias(name)
    if name == "explicit":
        return text_flag(cell).alias(name)
    return cell.alias(name)


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Type every raw catalog row; one output row per input row, same id.

    Missing-value tokens become null, numbers are read leniently (decimal text
    with sign, fraction and exponent, integers truncated toward zero) and bad
    numbers become null; `explicit` is true only for the text `true`.
    """
    cols = [F.col("id").cast("long").alias("id")]
    cols += [typed_column(c) for c in TYPED_ORDER[1:]]
    extra = [c for c in raw.columns if c not in TYPED_ORDER]
    return raw.select(*cols, *extra)


def credit_pieces(typed: DataFrame, *keep: str) -> DataFrame:
    """One row per `;`-separated piece of `artists`, stripped; `a;;b` gives an
    empty piece. Rows with null `artists` give none."""
    return typed.where(F.col("artists").isNotNull()).select(
        *keep, F.explode(F.split("artists", ";", -1)).alias("_piece")
    ).select(*keep, strip("_piece").alias("credit"))


def build_genres(typed: DataFrame) -> DataFrame:
    """Genre dimension: one row per distinct genre name (white space counts)."""
    names = (
        typed.where(F.col("track_genre").isNotNull())
        .groupBy(name_key("track_genre").alias("_k"))
        .agg(F.min("track_genre").alias("genre_name"))
        .select("genre_name")
    )
    return dense_ids(names, "genre_name", "genre_id").select("genre_id", "genre_name")


def build_artists(typed: DataFrame) -> DataFrame:
    """Artist dimension from the credit lists, spelling variants merged."""
    names = (
        credit_pieces(typed)
        .groupBy(name_key("credit").alias("_k"))
        .agg(F.min("credit").alias("artist_name"))
        .select("artist_name")
    )
    return dense_ids(names, "artist_name", "artist_id").select("artist_id", "artist_name")


def build_tracks(typed: DataFrame, genres: DataFrame) -> DataFrame:
    """Track fact table: the typed rows with the genre name replaced by its id.

    Every input row is kept; an unknown or null genre gives a null id.
    """
    g = genres.select(name_key("genre_name").alias("_gk"), "genre_id")
    joined = typed.join(g, name_key(typed["track_genre"]) == g["_gk"], "left")
    return joined.select(*TRACK_ORDER)


def build_track_artists(typed: DataFrame, artists: DataFrame) -> DataFrame:
    """Bridge table: one row per distinct (catalog row id, artist id) credit."""
    pieces = (
        credit_pieces(typed, "id")
        .select("id", name_key("credit").alias("_ck"))
        .distinct()
    )
    a = artists.select(name_key("artist_name").alias("_ak"), "artist_id")
    linked = pieces.join(a, pieces["_ck"] == a["_ak"], "inner")
    return linked.select(F.col("id").alias("track_id"), "artist_id").distinct()
