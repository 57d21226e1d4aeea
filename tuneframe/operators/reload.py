"""Insert-if-absent reloads of the stored catalog.

A later delivery of the catalog file is applied so that stored rows never
change: incoming row ids already stored are ignored, among incoming rows
sharing a new id the one earliest in the delivery wins, and names not yet
stored are added with ids continuing after the highest stored id. Applying
the same delivery twice adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import name_key
from ..session import checkpoint_root
from . import etl
from .ids import dense_ids


def first_per_id(incoming: DataFrame, order: str = "line_no") -> DataFrame:
    """For each id, the row with the smallest `order` (a partial aggregate, so
    an id repeated many times is combined map-side)."""
    cols = [c for c in incoming.columns if c != "id"]
    best = incoming.groupBy("id").agg(F.min_by(F.struct(*cols), F.col(order)).alias("_r"))
    return best.select("id", "_r.*")


def catalog_changes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """What a raw delivery says differently about ids of the raw catalog: one row
    per id and column whose cleaned values differ, with both uncleaned texts.

    A reload keeps the stored values, so this is the only place they show."""
    columns = etl.TYPED_ORDER[1:]

    def cells(raw: DataFrame, side: str) -> DataFrame:
        both = [F.struct(F.col(c).alias("text"), etl.typed_column(c).alias("value")).alias(c) for c in columns]
        return raw.select("id", F.struct(*both).alias(side))

    differing = F.array(*[
        F.when(~F.col(f"old.{c}.value").eqNullSafe(F.col(f"new.{c}.value")), F.struct(
            F.lit(c).alias("column_name"), F.col(f"old.{c}.text").alias("old_value"), F.col(f"new.{c}.text").alias("new_value")))
        for c in columns])
    return cells(stored, "old").join(cells(first_per_id(delivered), "new"), "id").select(
        "id", F.inline(F.filter(differing, lambda one: one.isNotNull())))


def new_names(names: DataFrame, name_col: str, stored: DataFrame, stored_name: str, stored_id: str,
              out_name: str, out_id: str) -> DataFrame:
    """Names (case and accents ignored) not yet stored, spelled by their
    smallest spelling and numbered after the highest stored id."""
    known = stored.select(name_key(stored_name).alias("_sk"))
    fresh = (
        names.where(F.col(name_col).isNotNull())
        .groupBy(name_key(name_col).alias("_k")).agg(F.min(name_col).alias(out_name))
    )
    fresh = fresh.join(known, fresh["_k"] == known["_sk"], "left_anti").select(out_name)
    top = stored.agg(F.max(stored_id).alias("_m")).first()["_m"] or 0
    return dense_ids(fresh, out_name, out_id, start=int(top)).select(out_id, out_name)


def apply_update(spark: SparkSession, root: str, incoming_typed: DataFrame, added_path: str) -> DataFrame:
    """Apply a cleaned delivery to the catalog stored under `root`; the added
    track rows are also written to `added_path` and returned from there."""
    checkpoint_root(spark)
    tracks = spark.read.parquet(f"{root}/tracks")
    genres = spark.read.parquet(f"{root}/genres")
    artists = spark.read.parquet(f"{root}/artists")

    new_rows = first_per_id(incoming_typed.join(tracks.select("id"), "id", "left_anti")).checkpoint(eager=True)

    added_genres = new_names(new_rows, "track_genre", genres, "genre_name", "genre_id", "genre_name", "genre_id")
    added_genres.write.mode("append").parquet(f"{root}/genres")
    pieces = etl.credit_pieces(new_rows)
    added_artists = new_names(pieces, "credit", artists, "artist_name", "artist_id", "artist_name", "artist_id")
    added_artists.write.mode("append").parquet(f"{root}/artists")

    all_genres = spark.read.parquet(f"{root}/genres")
    all_artists = spark.read.parquet(f"{root}/artists")
    etl.build_tracks(new_rows, all_genres).write.mode("overwrite").parquet(added_path)
    added = spark.read.parquet(added_path)
    # Tracks go last: a run that stopped in between finds their ids missing, does
    # its work again, and skips the credits that are stored.
    credits = etl.build_track_artists(new_rows, all_artists)
    stored = spark.read.parquet(f"{root}/track_artists")
    credits.join(stored, credits.columns, "left_anti").checkpoint(eager=True).write.mode("append").parquet(f"{root}/track_artists")
    added.write.mode("append").parquet(f"{root}/tracks")
    return added
