"""Artists with the nearest audio fingerprints, exactly and without comparing
all pairs.

Fingerprints are cut into boxes by a k-d tree over a sample, some hundred artists
each. An artist first looks in its own box; the distance of its last neighbour
there tells which other boxes could hold a nearer one, and only those are searched.
Each comparison of an artist with a box is one numpy operation that hands on
nothing but the nearest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_path
from .artists import FEATURES_3DP

LEAF = 1000  # distinct fingerprints that a box should hold
MOST_CUTS = 14  # levels of the tree; boxes keep their size up to 16 million fingerprints
SAMPLE = 50_000
VISITORS = 20_000  # artists that search one box in one task

_NEAR = "array<struct<square:double,id:bigint>>"


def fit_boxes(sample: np.ndarray, cuts: int) -> tuple[list[int], list[float]]:
    """(feature, value) at which each node of a k-d tree is cut; node n has the
    children 2n and 2n + 1. A node whose sample is all alike keeps it on one side."""
    features, values = [0] * 2 ** cuts, [np.inf] * 2 ** cuts
    parts = {1: sample}
    for node in range(1, 2 ** cuts):
        part = parts.pop(node)
        if len(part):
            spread = part.max(axis=0) - part.min(axis=0)
            features[node] = int(spread.argmax())
            column = part[:, features[node]]
            # The greatest value stays out of the lower half, so that both get some.
            values[node] = float(min(np.median(column), column[column < column.max()].max())) if spread.max() else np.inf
        right = part[:, features[node]] > values[node]
        parts[2 * node], parts[2 * node + 1] = part[~right], part[right]
    return features, values


def box_of(point: Column, features: list[int], values: list[float], cuts: int) -> Column:
    """The box that a fingerprint falls into."""
    if not cuts:
        return F.lit(1)
    feature, value = F.lit([f + 1 for f in features]), F.lit(values)
    return F.aggregate(F.sequence(F.lit(1), F.lit(cuts)), F.lit(1), lambda node, _: node * 2 + (
        F.element_at(point, F.element_at(feature, node + 1)) > F.element_at(value, node + 1)).cast("int"))


def _nearest(points: np.ndarray, box: pd.DataFrame, most: int) -> Iterator[list[dict]]:
    """For each point the `most` nearest artists of a box, by distance, then id."""
    ids = np.concatenate(box["ids"].to_list())
    others = np.repeat(np.array(box["point"].to_list()), box["ids"].str.len(), axis=0)
    for start in range(0, len(points), 256):
        part = points[start:start + 256]
        # Whole numbers, so the squares are exact and equal distances stay equal.
        squares = ((part * part).sum(axis=1)[:, None] + (others * others).sum(axis=1)) - 2 * part @ others.T
        last = np.partition(squares, min(most, len(ids)) - 1, axis=1)[:, min(most, len(ids)) - 1]
        for row, limit in zip(squares, last):
            found = np.flatnonzero(row <= limit)
            found = found[np.lexsort((ids[found], row[found]))][:most]
            yield [{"square": float(row[i]), "id": int(ids[i])} for i in found]


def _visits(points: DataFrame, boxes: list, most: int) -> DataFrame:
    """Each fingerprint with every other box that may hold a nearer artist than
    the last one it has."""
    names, low, high = (np.array([b[k] for b in boxes]) for k in range(3))

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 256):
                part = frame.iloc[start:start + 256]
                at = np.array(part["point"].to_list())[:, None]
                gaps = np.maximum(np.maximum(low - at, at - high), 0)
                limit = np.array([near[-1]["square"] if len(near) == most else np.inf for near in part["near"]])
                point, box = np.nonzero(((gaps * gaps).sum(axis=2) <= limit[:, None]) & (part["box"].to_numpy()[:, None] != names))
                yield part[["vector", "point"]].iloc[point].assign(box=names[box])

    return points.mapInPandas(run, "vector long, point array<double>, box int")


def nearest_artists(profiles: DataFrame, k: int = 5) -> DataFrame:
    """(artist_id, rank, other_artist_id, distance): the `k` other artists with the
    least Euclidean distance between the seven means of `artist_profile`, then the
    smallest id. Artists without all seven means have no fingerprint and no rows."""
    spark = profiles.sparkSession
    path = fresh_path(spark, "similarity")
    means = [F.round(F.col(f"avg_{name}") * 1000).cast("double") for name in FEATURES_3DP]
    known = profiles.select("artist_id", F.array(*means).alias("point")).where(~F.exists("point", F.isnull))
    known.write.parquet(f"{path}/artists")
    artists, most = spark.read.parquet(f"{path}/artists"), k + 1  # an artist is not its own neighbour
    # Many artists share a fingerprint, as on a common song; the smallest ids decide.
    first_ids = artists.withColumn("place", F.row_number().over(Window.partitionBy("point").orderBy("artist_id"))).where(F.col("place") <= most)
    shared = first_ids.groupBy("point").agg(F.sort_array(F.collect_list("artist_id")).alias("ids"))
    shared.withColumn("vector", F.monotonically_increasing_id()).write.parquet(f"{path}/points")
    points = spark.read.parquet(f"{path}/points")

    cuts = min(MOST_CUTS, max(0, int(np.ceil(np.log2(max(points.count(), 1) / LEAF)))))
    sample = np.array([r[0] for r in points.orderBy(F.xxhash64("point")).limit(SAMPLE).select("point").collect()] if cuts else [])
    tree = fit_boxes(sample, cuts) if cuts else ([], [])
    boxed = points.withColumn("box", box_of(F.col("point"), *tree, cuts))
    size = len(FEATURES_3DP)
    ends = [F.array(*[end(F.col("point")[i]) for i in range(size)]) for end in (F.min, F.max)]
    boxes = boxed.groupBy("box").agg(*ends).collect()  # 2 ** MOST_CUTS at most

    def own(box: pd.DataFrame) -> pd.DataFrame:
        return box[["vector", "point", "box"]].assign(near=list(_nearest(np.array(box["point"].to_list()), box, most)))

    boxed.groupBy("box").applyInPandas(own, f"vector long, point array<double>, box int, near {_NEAR}").write.parquet(f"{path}/own")
    first = spark.read.parquet(f"{path}/own")
    found = first.select("vector", "near")
    if len(boxes) > 1:
        _visits(first, boxes, most).write.parquet(f"{path}/visits")
        visits = spark.read.parquet(f"{path}/visits")
        visits.groupBy("box").agg(F.ceil(F.count("*") / VISITORS).cast("int").alias("tasks")).write.parquet(f"{path}/tasks")
        tasks = spark.read.parquet(f"{path}/tasks")
        visitors = visits.join(tasks, "box").withColumn("task", F.pmod(F.xxhash64("vector"), "tasks").cast("int")).drop("tasks")
        visited = boxed.join(tasks, "box").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).drop("tasks")

        def search(visitors: pd.DataFrame, box: pd.DataFrame) -> pd.DataFrame:
            if visitors.empty:
                return pd.DataFrame({"vector": [], "near": []})
            return visitors[["vector"]].assign(near=list(_nearest(np.array(visitors["point"].to_list()), box, most)))

        met = visitors.groupBy("box", "task").cogroup(visited.groupBy("box", "task")).applyInPandas(search, f"vector long, near {_NEAR}")
        found = found.union(met).groupBy("vector").agg(F.flatten(F.collect_list("near")).alias("near"))
    nearest = found.select("vector", F.slice(F.sort_array("near"), 1, most).alias("near")).join(points.select("vector", "point"), "vector")
    others = F.slice(F.filter("near", lambda other: other["id"] != F.col("artist_id")), 1, k)
    return artists.join(nearest, "point").select("artist_id", F.posexplode(others).alias("at", "other")).select(
        "artist_id", (F.col("at") + 1).alias("rank"), F.col("other.id").alias("other_artist_id"), (F.sqrt("other.square") / 1000).alias("distance"))
