"""Listening analytics over decoded play events.

`clean_plays` normalizes decoded plays; every report below starts from it.
Hours are `sum(ms) / 3_600_000` rounded as printf('%.1f') does. Top-k lists
rank by the raw millisecond sum (not the rounded hours) with ties by label,
and every aggregate is a partial-then-final hash aggregate, so a hot artist or
listener is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import hours
from ..session import checkpoint_root

# An ISO play time: date and wall-clock time, optional fraction, optional zone
# (Z or ±hh:mm), which is ignored.
ISO_PLAY_TIME = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$"

TRACK_LABEL_SEP = " — "  # space, em dash, space

CLEAN_ORDER = (
    "topic_partition", "msg_offset", "ms", "artist", "track", "played_at",
    "platform", "skipped", "is_music",
)


def wall_clock(ts: str = "ts"):
    """The date and time written in an ISO text, without zone conversion."""
    c = F.col(ts)
    ok = c.rlike(ISO_PLAY_TIME)
    text = F.concat_ws(" ", F.regexp_extract(c, ISO_PLAY_TIME, 1), F.regexp_extract(c, ISO_PLAY_TIME, 2))
    return F.when(ok, text.try_cast("timestamp_ntz"))


def clean_plays(replayed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalize decoded plays; undecodable messages are left out, repeats kept.

    ms defaults to 0, empty names become null, a null or empty platform is
    `unknown`, a missing skip flag is false; a play is music when it names an
    artist or a track. `keep` carries further decoded columns along.
    """
    artist = F.nullif(F.col("master_metadata_album_artist_name"), F.lit(""))
    track = F.nullif(F.col("master_metadata_track_name"), F.lit(""))
    platform = F.when(F.col("platform").isNull() | (F.col("platform") == ""), F.lit("unknown")).otherwise(F.col("platform"))
    return replayed.where("decoded").select(
        "topic_partition", "msg_offset",
        F.coalesce(F.col("ms_played"), F.lit(0)).cast("long").alias("ms"),
        artist.alias("artist"), track.alias("track"),
        wall_clock("ts").alias("played_at"),
        platform.alias("platform"),
        F.coalesce(F.col("skipped"), F.lit(False)).alias("skipped"),
        (artist.isNotNull() | track.isNotNull()).alias("is_music"),
        *keep,
    )


def track_label():
    return F.concat(F.col("track"), F.lit(TRACK_LABEL_SEP), F.col("artist"))


def listening_totals(clean: DataFrame) -> DataFrame:
    """All events counted; hours of music rows only; 0.0 with no music."""
    music_ms = F.coalesce(F.sum(F.when(F.col("is_music"), F.col("ms"))), F.lit(0))
    return clean.agg(F.count(F.lit(1)).alias("total_events"), hours(music_ms).alias("total_hours"))


def _top_hours(df: DataFrame, label: str, k: int) -> DataFrame:
    return (
        df.groupBy(label).agg(F.sum("ms").alias("_ms"))
        .orderBy(F.col("_ms").desc(), F.col(label).asc())
        .limit(k)
        .select(label, hours("_ms").alias("hours"))
    )


def top_played_artists(clean: DataFrame, k: int = 10) -> DataFrame:
    return _top_hours(clean.where(F.col("artist").isNotNull()), "artist", k)


def top_played_tracks(clean: DataFrame, k: int = 10) -> DataFrame:
    both = clean.where(F.col("track").isNotNull() & F.col("artist").isNotNull())
    return _top_hours(both.withColumn("track_label", track_label()), "track_label", k)


def _timed_music(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("is_music") & F.col("played_at").isNotNull())


def hours_by_year(clean: DataFrame) -> DataFrame:
    """Music hours per wall-clock year; late plays count in their own year."""
    return (
        _timed_music(clean).groupBy(F.year("played_at").alias("year"))
        .agg(hours(F.sum("ms")).alias("hours")).orderBy("year")
    )


def _fill_hours(counts: DataFrame) -> DataFrame:
    """24 rows, hour 0 to 23, zero-filled, with intensity against the busiest hour."""
    spark = counts.sparkSession
    day = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    filled = day.join(counts, "hour", "left").select("hour", F.coalesce("plays", F.lit(0)).cast("long").alias("plays"))
    # The window runs over exactly 24 rows.
    busiest = F.max("plays").over(Window.partitionBy(F.lit(0)))
    intensity = F.when(busiest > 0, F.col("plays") / busiest).otherwise(F.lit(0.0))
    return filled.select("hour", "plays", intensity.alias("intensity")).orderBy("hour")


def plays_by_hour(clean: DataFrame) -> DataFrame:
    counts = _timed_music(clean).groupBy(F.hour("played_at").alias("hour")).agg(F.count(F.lit(1)).alias("plays"))
    return _fill_hours(counts)


def top_platforms(clean: DataFrame, k: int = 8) -> DataFrame:
    return (
        clean.where("is_music").groupBy("platform").agg(F.count(F.lit(1)).alias("plays"))
        .orderBy(F.col("plays").desc(), F.col("platform").asc()).limit(k)
    )


def most_skipped(clean: DataFrame, k: int = 10) -> DataFrame:
    """Artists by number of skips (not skip rate)."""
    return (
        clean.where(F.col("skipped") & F.col("artist").isNotNull())
        .groupBy("artist").agg(F.count(F.lit(1)).alias("skips"))
        .orderBy(F.col("skips").desc(), F.col("artist").asc()).limit(k)
    )


# Sections of the listening report, their limits and ranking.
TOP_SECTIONS = {"top_artists": 10, "top_tracks": 10, "platforms": 8, "skipped": 10}
# The report's grouping keys and the section of each.
REPORT_KEYS = {"k_artist": "top_artists", "k_track": "top_tracks", "k_year": "years", "k_hour": "hours",
               "k_platform": "platforms", "k_skip": "skipped"}
REPORT_COLUMNS = "section string, rank int, label string, value double"


def report_aggregate(clean: DataFrame) -> DataFrame:
    """Every measure of the report in one scan, as grouping sets.

    Each section has its own key column, null for rows the section does not
    count, so one Expand + partial aggregate covers all sections. Output:
    (section, key, n, ms, music_ms).
    """
    timed = F.col("is_music") & F.col("played_at").isNotNull()
    keyed = clean.select(
        F.col("artist").alias("k_artist"),
        F.when(F.col("track").isNotNull() & F.col("artist").isNotNull(), track_label()).alias("k_track"),
        F.when(timed, F.year("played_at")).alias("k_year"),
        F.when(timed, F.hour("played_at")).alias("k_hour"),
        F.when(F.col("is_music"), F.col("platform")).alias("k_platform"),
        F.when(F.col("skipped") & F.col("artist").isNotNull(), F.col("artist")).alias("k_skip"),
        "ms", "is_music",
    )
    sets = [[k] for k in REPORT_KEYS] + [[]]
    agg = keyed.groupingSets(sets, *REPORT_KEYS).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n"),
        F.sum("ms").alias("ms"),
        F.sum(F.when(F.col("is_music"), F.col("ms")).otherwise(0)).alias("music_ms"),
    )
    return report_sections(agg)


def report_sections(agg: DataFrame) -> DataFrame:
    """(section, key, n, ms, music_ms) of grouped measures with their grouping id."""
    # grouping_id has one bit per key, set when the key is aggregated away.
    full = (1 << len(REPORT_KEYS)) - 1
    section_of = F.when(F.col("_gid") == full, F.lit("totals"))
    for i, name in enumerate(REPORT_KEYS.values()):
        section_of = section_of.when(F.col("_gid") == full - (1 << (len(REPORT_KEYS) - 1 - i)), F.lit(name))
    key_text = F.coalesce(*[F.col(k).cast("string") for k in REPORT_KEYS])
    return agg.select(section_of.alias("section"), key_text.alias("key"), "n", "ms", "music_ms").where(
        (F.col("section") == "totals") | F.col("key").isNotNull()
    )


def report_metric():
    """What the top lists of the report rank by."""
    return F.when(F.col("section").isin("top_artists", "top_tracks"), F.col("ms")).otherwise(F.col("n"))


def report_leaders(agg: DataFrame) -> DataFrame:
    """The rows of a `report_aggregate` result that its report shows."""
    order = Window.partitionBy("section").orderBy(report_metric().desc(), "key")
    tops = agg.where(F.col("section").isin(*TOP_SECTIONS)).withColumn("_rank", F.row_number().over(order)).where(
        F.col("_rank") <= max(TOP_SECTIONS.values())).drop("_rank")
    return agg.where(~F.col("section").isin(*TOP_SECTIONS)).unionByName(tops)


def listening_report(clean: DataFrame) -> DataFrame:
    """The whole report as (section, rank, label, value) from one aggregate.

    The aggregate (one row per reported key) is checkpointed once, so the
    sections are ranked from it without decoding the topic again per section.
    """
    checkpoint_root(clean.sparkSession)
    return report_from_aggregate(report_aggregate(clean).checkpoint(eager=True))


def report_from_aggregate(agg: DataFrame) -> DataFrame:
    """Rank the sections of a `report_aggregate` result into the report."""
    totals = agg.where(F.col("section") == "totals")
    total_rows = totals.select(
        F.explode(F.array(
            F.struct(F.lit(1).alias("rank"), F.lit("total_events").alias("label"), F.col("n").cast("double").alias("value")),
            F.struct(F.lit(2).alias("rank"), F.lit("total_hours").alias("label"), hours("music_ms").alias("value")),
        )).alias("_r")
    ).select(F.lit("totals").alias("section"), "_r.rank", "_r.label", "_r.value")

    by_ms = F.col("section").isin("top_artists", "top_tracks")
    value = F.when(by_ms, hours("ms")).otherwise(F.col("n").cast("double"))
    tops = agg.where(F.col("section").isin(*TOP_SECTIONS)).select(
        "section", F.col("key").alias("label"), report_metric().alias("_metric"), value.alias("value")
    )
    w = Window.partitionBy("section").orderBy(F.col("_metric").desc(), F.col("label").asc())
    limit = F.lit(8)
    for name, k in TOP_SECTIONS.items():
        limit = F.when(F.col("section") == name, F.lit(k)).otherwise(limit)
    ranked = tops.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max(TOP_SECTIONS.values()))
    ranked = ranked.where(F.col("rank") <= limit).select("section", "rank", "label", "value")

    years = agg.where(F.col("section") == "years").select(
        F.lit("years").alias("section"),
        F.row_number().over(Window.partitionBy("section").orderBy(F.col("key").cast("int"))).alias("rank"),
        F.col("key").alias("label"), hours("music_ms").alias("value"),
    )
    hour_counts = agg.where(F.col("section") == "hours").select(
        F.col("key").cast("int").alias("hour"), F.col("n").alias("plays"))
    # The 24 hours come from the totals row, so an empty report has none.
    day = totals.select(F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    filled = day.join(hour_counts, "hour", "left").select(
        "hour", F.coalesce("plays", F.lit(0)).cast("long").alias("plays"))
    hour_rows = filled.select(
        F.lit("hours").alias("section"), (F.col("hour") + 1).alias("rank"),
        F.col("hour").cast("string").alias("label"), F.col("plays").cast("double").alias("value"),
    )
    return total_rows.unionByName(ranked).unionByName(years).unionByName(hour_rows)


def recent_plays(replayed: DataFrame, n: int = 10) -> DataFrame:
    """The `n` newest decoded messages: each partition's rows get a distance
    0, 1, 2 ... from its newest, and rows are taken by distance, then
    partition. Each partition contributes at most `n` rows to the ranking,
    so the per-partition limit runs before the shuffle."""
    w = Window.partitionBy("topic_partition").orderBy(F.col("msg_offset").desc())
    newest = replayed.where("decoded").withColumn("_d", F.row_number().over(w)).where(F.col("_d") <= n)
    title = F.coalesce(
        F.nullif(F.col("master_metadata_track_name"), F.lit("")),
        F.nullif(F.col("episode_name"), F.lit("")),
        F.lit("Unknown"),
    )
    ms = F.coalesce(F.col("ms_played"), F.lit(0))
    return (
        newest.orderBy("_d", "topic_partition").limit(n)
        .select(
            "topic_partition", "msg_offset", "ts", title.alias("title"),
            F.col("master_metadata_album_artist_name").alias("artist"),
            F.floor((ms + 500) / F.lit(1000)).cast("long").alias("seconds"),
            "skipped",
        )
    )
