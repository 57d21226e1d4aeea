"""Gap-based sessions per key, split so one hot key does not load one task.

Rows of one key form a session while consecutive times are at most `gap`
apart. Done naively, a window partitioned by key sends all rows of a hot key
(one listener or client with a fifth of all rows) to one task. Instead:

1. sessions are cut inside (key, day) chunks, which spreads a hot key's rows
   over many tasks, and each chunk-level session is reduced to one row
   (start, end, count, measures);
2. chunk-level sessions of a key are merged when the gap from one's end to
   the next one's start is at most `gap`. This second window runs over
   session rows, far fewer than input rows.

Because chunk-level sessions are maximal within their chunk, merging by the
same gap rule gives exactly the sessions a single ordered pass would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, sums: dict[str, str] | None = None) -> DataFrame:
    """One row per session: key, session_start, session_end, n, and the sums
    of `sums` (output name → input column)."""
    sums = sums or {}
    chunk = F.date_trunc("day", F.col(ts)).alias("_chunk")
    rows = df.select(key, ts, chunk, *[F.col(c).alias(f"_s_{o}") for o, c in sums.items()])

    def starts(prev_end: str, start: str, part: list[str]):
        w = Window.partitionBy(*part).orderBy(start)
        micros = F.timestamp_diff("MICROSECOND", F.lag(prev_end).over(w), F.col(start))
        return F.when(micros.isNull() | (micros > gap_seconds * 1_000_000), 1).otherwise(0), w

    first, w1 = starts(ts, ts, [key, "_chunk"])
    cut = rows.withColumn("_new", first).withColumn(
        "_sid", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0))
    )
    partial = cut.groupBy(key, "_chunk", "_sid").agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_end"), F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_s_{o}").alias(f"_s_{o}") for o in sums],
    )
    again, w2 = starts("_end", "_start", [key])
    merged = partial.withColumn("_new", again).withColumn(
        "_sid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0))
    )
    return merged.groupBy(key, "_sid").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_n").alias("n"), *[F.sum(f"_s_{o}").alias(o) for o in sums],
    ).drop("_sid")
