from pyspark.sql import functions as F

from tests.fixtures import catalog_frame, catalog_row
from tuneframe.operators import etl
from tuneframe.operators.reload import apply_update
from tuneframe.plans.catalog_store import store_catalog
from tuneframe.session import fresh_path


def stored(spark, rows=None):
    return store_catalog(spark, catalog_frame(spark, rows), fresh_path(spark, "test-catalog"))


def test_normalized_sizes(spark):
    c = stored(spark)
    assert c.counts == {"genres": 2, "artists": 3, "tracks": 7, "track_artists": 8}
    assert [tuple(r) for r in c.genres.orderBy("genre_id").collect()] == [(1, "pop"), (2, "rock")]
    assert [tuple(r) for r in c.artists.orderBy("artist_id").collect()] == [(1, "Ada"), (2, "Bo"), (3, "Cy")]


def test_clean_catalog_parsing(spark):
    rows = [(0, None, None, None, None, " 12.7 ", "abc", " TRUE ", "NaN", "1e-1", "-3.9", "1,5", "inf",
             "2147483648", "-0", "0.5", "?", None, "n/a", "2147483648", "None")]
    df = spark.createDataFrame(rows, "id bigint, " + ", ".join(f"c{i} string" for i in range(20)))
    raw = df.toDF("id", "track_id", "artists", "album_name", "track_name", "popularity", "duration_ms",
                  "explicit", "danceability", "energy", "key", "loudness", "mode", "speechiness",
                  "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature",
                  "track_genre")
    r = etl.clean_catalog(raw).first()
    assert (r.popularity, r.duration_ms, r.explicit) == (12, None, True)
    assert r.danceability is None and abs(r.energy - 0.1) < 1e-7 and r.key == -3
    assert r.loudness is None and r.mode is None and r.speechiness == 2147483648.0
    assert r.acousticness == 0.0 and r.instrumentalness == 0.5 and r.liveness is None
    assert r.tempo is None and r.time_signature is None and r.track_genre is None


def test_spelling_variants_merge(spark):
    rows = [catalog_row(0, artists="Zoé", track_genre="pop"), catalog_row(1, artists="ZOE", track_genre="Pop")]
    c = stored(spark, rows)
    assert [tuple(r) for r in c.artists.collect()] == [(1, "ZOE")]
    assert c.track_artists.count() == 2
    assert [tuple(r) for r in c.genres.collect()] == [(1, "Pop")]


def test_reload_keeps_stored_rows_and_is_idempotent(spark):
    c = stored(spark)
    update = catalog_frame(spark).where("id in (0, 6)").withColumn("popularity", F.lit("1"))
    new = catalog_frame(spark).where("id = 2").withColumn("id", F.lit(100).cast("long")).withColumn(
        "artists", F.lit("Dee;ada")).withColumn("track_genre", F.lit("jazz"))
    incoming = etl.clean_catalog(update.unionByName(new).withColumn("line_no", F.col("id")))
    added = apply_update(spark, c.root, incoming, fresh_path(spark, "added"))
    assert [r.id for r in added.collect()] == [100]
    tracks = spark.read.parquet(f"{c.root}/tracks")
    assert tracks.where("id = 0").first().popularity == 80
    genres = {r.genre_name: r.genre_id for r in spark.read.parquet(f"{c.root}/genres").collect()}
    assert genres == {"pop": 1, "rock": 2, "jazz": 3}
    artists = {r.artist_name: r.artist_id for r in spark.read.parquet(f"{c.root}/artists").collect()}
    assert artists["Dee"] == 4 and len(artists) == 4
    links = {(r.track_id, r.artist_id) for r in spark.read.parquet(f"{c.root}/track_artists").collect()}
    assert {(100, 1), (100, 4)} <= links
    again = apply_update(spark, c.root, incoming, fresh_path(spark, "again"))
    assert again.count() == 0
    assert spark.read.parquet(f"{c.root}/tracks").count() == 8
