"""The stored catalog: clean, normalize and write the four tables once.

`load_catalog` runs the ETL from the raw catalog and stores genres and artists
before tracks and track_artists, so every stored reference points at a stored
row. Later jobs read the stored Parquet tables instead of redoing the ETL, the
way the service's dashboard reads its warehouse. Within one application a
stored catalog is reused as long as the source files stay the same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import etl
from ..session import fresh_path
from ..sources.tables import TRACK_CATALOG, read_table, table_path

TABLES = ("genres", "artists", "tracks", "track_artists")


@dataclass(frozen=True)
class Catalog:
    """Handles on a stored catalog and the row counts measured when storing it."""

    root: str
    genres: DataFrame
    artists: DataFrame
    tracks: DataFrame
    track_artists: DataFrame
    counts: dict

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", sort_by: str | None = None) -> None:
    if sort_by:
        df = df.sortWithinPartitions(sort_by)
    df.write.mode(mode).parquet(path)


def open_catalog(spark: SparkSession, root: str) -> Catalog:
    """Open a stored catalog folder; counts are measured on the stored rows."""
    frames = {name: spark.read.parquet(f"{root}/{name}") for name in TABLES}
    counts = {name: df.count() for name, df in frames.items()}
    return Catalog(root=root, counts=counts, **frames)


def store_catalog(spark: SparkSession, raw: DataFrame, root: str) -> Catalog:
    """Run the ETL on `raw` and write the four tables under `root`.

    Dimensions are written first; the bridge is sorted by artist so Parquet
    statistics let a per-artist lookup skip row groups.
    """
    # The typed rows feed all four tables; type them once.
    typed_path = f"{root}/_typed"
    etl.clean_catalog(raw).write.mode("overwrite").parquet(typed_path)
    typed = spark.read.parquet(typed_path)
    genres = etl.build_genres(typed)
    write_table(genres, f"{root}/genres")
    artists = etl.build_artists(typed)
    write_table(artists, f"{root}/artists")
    stored_genres = spark.read.parquet(f"{root}/genres")
    stored_artists = spark.read.parquet(f"{root}/artists")
    write_table(etl.build_tracks(typed, stored_genres), f"{root}/tracks")
    write_table(etl.build_track_artists(typed, stored_artists), f"{root}/track_artists", sort_by="artist_id")
    return open_catalog(spark, root)


_STORED: dict[tuple[str, str], tuple[tuple, Catalog]] = {}


def input_state(spark: SparkSession, path: str) -> tuple:
    """Number, size and a digest of the names and times of a dataset's files;
    it changes whenever the dataset is written again. Contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    named = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.select("path", "length", "modificationTime").agg(F.count(F.lit(1)), F.sum("length"), F.sum(named)).first())


def load_catalog(spark: SparkSession, source_root: str, reuse: bool = True) -> Catalog:
    """The catalog built from `<source_root>/track_catalog.parquet`.

    With `reuse`, a catalog that this application has built from the same files
    is returned; if they have changed since, or without `reuse`, it is built
    anew and takes the older one's place."""
    key = (spark.sparkContext.applicationId, source_root.rstrip("/"))
    state = input_state(spark, table_path(source_root, TRACK_CATALOG))
    if reuse and key in _STORED and _STORED[key][0] == state:
        return _STORED[key][1]
    catalog = build_catalog(spark, source_root)
    _STORED[key] = state, catalog
    return catalog


def build_catalog(spark: SparkSession, source_root: str) -> Catalog:
    """A new stored catalog that no other job sees, for changing it."""
    return store_catalog(spark, read_table(spark, source_root, TRACK_CATALOG), fresh_path(spark, "catalog"))
