"""Models trained and applied with Spark ML: track popularity, skip chance
and sound-alike clusters. Training and scoring are distributed Spark jobs;
category encodings are joins against small per-category aggregates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

AUDIO = ("danceability", "energy", "loudness", "speechiness", "acousticness",
         "instrumentalness", "liveness", "valence", "tempo")
TRACK_NUMERIC = AUDIO + ("key", "mode", "time_signature", "duration_ms")


FOLDS = 5


def with_label_mean(data: DataFrame, key: str, label: str, prior: float, out: str, weight: float = 20.0) -> DataFrame:
    """Add `out`: the mean label of the row's category, shrunk toward `prior`,
    over the rows of all folds but the row's own (column `_fold`). A row's
    label therefore never reaches its own features."""
    parts = data.where(F.col(label).isNotNull()).groupBy(key, "_fold").agg(
        F.sum(F.col(label).cast("double")).alias("_s"), F.count(F.lit(1)).alias("_n"))
    totals = parts.groupBy(key).agg(F.sum("_s").alias("_all_s"), F.sum("_n").alias("_all_n"))
    joined = data.join(totals, key, "left").join(parts, [key, "_fold"], "left")
    others, count = (F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0)) for a, b in (("_all_s", "_s"), ("_all_n", "_n")))
    return joined.withColumn(out, (others + weight * prior) / (count + weight)).drop("_s", "_n", "_all_s", "_all_n")


def _fold(*keys: str):
    return F.pmod(F.xxhash64(*keys), F.lit(FOLDS)).alias("_fold")


def _filled(df: DataFrame, cols, means: dict) -> list:
    return [F.coalesce(F.col(c).cast("double"), F.lit(means[c])).alias(f"f_{c}") for c in cols]


def popularity_model(tracks: DataFrame, seed: int = 7) -> DataFrame:
    """Predict popularity for every track from audio features, key, mode,
    meter, duration, the explicit flag and the genre (as its smoothed mean
    popularity). Gradient-boosted trees with absolute loss; predictions are
    clipped to [0, 100]. Returns (id, predicted_popularity)."""
    labelled = tracks.where(F.col("popularity").isNotNull())
    stats = labelled.agg(F.avg("popularity").alias("_prior"),
                         *[F.avg(F.col(c).cast("double")).alias(c) for c in TRACK_NUMERIC]).first()
    prior = float(stats["_prior"] or 0.0)
    means = {c: float(stats[c] or 0.0) for c in TRACK_NUMERIC}
    data = with_label_mean(tracks.select("*", _fold("id")), "genre_id", "popularity", prior, "f_genre").select(
        "id", F.col("popularity").cast("double").alias("label"),
        *_filled(tracks, TRACK_NUMERIC, means),
        F.coalesce(F.col("explicit").cast("double"), F.lit(0.0)).alias("f_explicit"),
        "f_genre",
    )
    features = [c for c in data.columns if c.startswith("f_")]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute", maxDepth=5,
                       maxIter=40, stepSize=0.2, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(data.where(F.col("label").isNotNull()))
    scored = model.transform(data)
    return scored.select("id", F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("prediction"))).alias(
        "predicted_popularity"))


SKIP_CATEGORIES = ("reason_start", "platform", "conn_country", "username", "artist")


def skip_model(plays: DataFrame, seed: int = 7) -> DataFrame:
    """Score the chance that a play is skipped from what is known when it
    starts: shuffle, start reason, platform, country, listener, artist and
    the play's hour and weekday. Categories enter as smoothed skip rates;
    gradient-boosted trees make the score. Input columns: topic_partition,
    msg_offset, skipped (label), shuffle, played_at and the categories.
    Returns (topic_partition, msg_offset, skip_probability)."""
    checkpoint_root(plays.sparkSession)
    # The columns are read many times below; the topic is decoded once.
    data = plays.select("topic_partition", "msg_offset", "shuffle", "played_at", F.col("skipped").cast("double").alias("label"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in SKIP_CATEGORIES],
                        _fold("topic_partition", "msg_offset")).checkpoint(eager=True)
    prior = float(data.agg(F.avg("label")).first()[0] or 0.0)
    for cat in SKIP_CATEGORIES:
        data = with_label_mean(data, cat, "label", prior, f"f_{cat}")
    data = data.select(
        "topic_partition", "msg_offset", "label", *[f"f_{c}" for c in SKIP_CATEGORIES],
        F.coalesce(F.col("shuffle").cast("double"), F.lit(0.5)).alias("f_shuffle"),
        F.coalesce(F.hour("played_at").cast("double"), F.lit(-1.0)).alias("f_hour"),
        F.coalesce(F.dayofweek("played_at").cast("double"), F.lit(-1.0)).alias("f_weekday"),
    )
    features = [c for c in data.columns if c.startswith("f_")]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxDepth=4, maxIter=30, seed=seed)
    scored = Pipeline(stages=[assembler, gbt]).fit(data).transform(data)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select("topic_partition", "msg_offset", prob.alias("skip_probability"))


def track_feature_clusters(tracks: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Group tracks into `k` sound-alike clusters by k-means over their
    standardized audio features (missing values take the feature mean).
    Returns (id, cluster, distance) with the distance to the cluster centre
    in standardized units."""
    stats = tracks.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in AUDIO]).first()
    means = {c: float(stats[c] or 0.0) for c in AUDIO}
    data = tracks.select("id", *_filled(tracks, AUDIO, means))
    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in AUDIO], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(data)
    scored = model.transform(data)
    centres = model.stages[-1].clusterCenters()
    centre_rows = tracks.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>")
    with_centre = scored.join(F.broadcast(centre_rows), "cluster")
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return with_centre.select("id", F.col("cluster").cast("int"), dist.alias("distance"))
