import os
import random

from pyspark.sql import functions as F

from tuneframe.operators import graph, models


def test_components_match_union_find(spark):
    rng = random.Random(3)
    credits = {(t, rng.randrange(60)) for t in range(80) for _ in range(rng.randrange(1, 4))}
    artists = spark.createDataFrame([(a,) for a in range(1, 61)], "artist_id bigint")
    ta = spark.createDataFrame([(t, a + 1) for t, a in credits], "track_id bigint, artist_id bigint")
    got = {r.artist_id: (r.component_id, r.component_size) for r in graph.collaboration_components(artists, ta).collect()}
    parent = list(range(61))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_track = {}
    for t, a in credits:
        by_track.setdefault(t, []).append(a + 1)
    for members in by_track.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    groups = {}
    for a in range(1, 61):
        groups.setdefault(find(a), []).append(a)
    expected = {a: (min(g), len(g)) for g in groups.values() for a in g}
    assert got == expected


def test_popularity_model_beats_the_mean_on_held_out_tracks(spark, data_root):
    from tuneframe.plans.catalog_store import load_catalog
    tracks = load_catalog(spark, os.path.join(data_root, "sf0.01")).tracks.where(F.col("popularity").isNotNull())
    train, test = tracks.randomSplit([0.8, 0.2], seed=11)
    held = test.withColumn("popularity", F.lit(None).cast("int"))
    pred = models.popularity_model(train.unionByName(held))
    scored = test.join(pred, "id")
    mean = train.agg(F.avg("popularity")).first()[0]
    m = scored.agg(F.avg(F.abs(F.col("popularity") - F.col("predicted_popularity"))).alias("mae"),
                   F.avg(F.abs(F.col("popularity") - F.lit(mean))).alias("base")).first()
    assert m.mae < 0.9 * m.base
    assert pred.where((F.col("predicted_popularity") < 0) | (F.col("predicted_popularity") > 100)).count() == 0


def test_clusters_cover_every_track(spark, data_root):
    from tuneframe.plans.catalog_store import load_catalog
    tracks = load_catalog(spark, os.path.join(data_root, "sf0.001")).tracks
    out = models.track_feature_clusters(tracks, k=4)
    assert out.count() == tracks.count() and out.select("cluster").distinct().count() <= 4
