"""DuckDB statements for the play-topic jobs."""

# Decoded, cleaned plays: a field counts only when its JSON type is the
# expected one; the play time is the wall clock written in `ts`.
CLEAN_PLAYS_SQL = r"""
WITH d AS (
  SELECT topic_partition, msg_offset, value
  FROM play_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), f AS (
  SELECT topic_partition, msg_offset,
    CASE WHEN json_type(value, '$.ms_played') IN ('BIGINT', 'UBIGINT') THEN CAST(value->>'$.ms_played' AS BIGINT) END AS ms_played,
    CASE WHEN json_type(value, '$.master_metadata_album_artist_name') = 'VARCHAR' THEN value->>'$.master_metadata_album_artist_name' END AS a,
    CASE WHEN json_type(value, '$.master_metadata_track_name') = 'VARCHAR' THEN value->>'$.master_metadata_track_name' END AS t,
    CASE WHEN json_type(value, '$.platform') = 'VARCHAR' THEN value->>'$.platform' END AS pf,
    CASE WHEN json_type(value, '$.skipped') = 'BOOLEAN' THEN CAST(value->>'$.skipped' AS BOOLEAN) END AS sk,
    CASE WHEN json_type(value, '$.ts') = 'VARCHAR' THEN value->>'$.ts' END AS ts
  FROM d
)
SELECT topic_partition, msg_offset,
  coalesce(ms_played, 0) AS ms,
  nullif(a, '') AS artist,
  nullif(t, '') AS track,
  CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
       THEN TRY_CAST(regexp_extract(ts, '^(\d{4}-\d{2}-\d{2})T', 1) || ' '
                     || regexp_extract(ts, 'T(\d{2}:\d{2}:\d{2}(\.\d+)?)', 1) AS TIMESTAMP) END AS played_at,
  CASE WHEN pf IS NULL OR pf = '' THEN 'unknown' ELSE pf END AS platform,
  coalesce(sk, false) AS skipped,
  (nullif(a, '') IS NOT NULL OR nullif(t, '') IS NOT NULL) AS is_music
FROM f
"""

LISTENING_TOTALS_SQL = f"""
WITH c AS ({CLEAN_PLAYS_SQL})
SELECT count(*) AS total_events,
       CAST(printf('%.1f', coalesce(sum(ms) FILTER (WHERE is_music), 0) / 3600000.0) AS DOUBLE) AS total_hours
FROM c
"""

TOP_PLAYED_ARTISTS_SQL = f"""
WITH c AS ({CLEAN_PLAYS_SQL})
SELECT artist, CAST(printf('%.1f', sum(ms) / 3600000.0) AS DOUBLE) AS hours
FROM c WHERE artist IS NOT NULL
GROUP BY artist ORDER BY sum(ms) DESC, artist ASC LIMIT 10
"""

TOP_PLAYED_TRACKS_SQL = f"""
WITH c AS ({CLEAN_PLAYS_SQL})
SELECT track || ' — ' || artist AS track_label, CAST(printf('%.1f', sum(ms) / 3600000.0) AS DOUBLE) AS hours
FROM c WHERE artist IS NOT NULL AND track IS NOT NULL
GROUP BY 1 ORDER BY sum(ms) DESC, track_label ASC LIMIT 10
"""

TOP_PLATFORMS_SQL = f"""
WITH c AS ({CLEAN_PLAYS_SQL})
SELECT platform, count(*) AS plays FROM c WHERE is_music
GROUP BY platform ORDER BY plays DESC, platform ASC LIMIT 8
"""

MOST_SKIPPED_SQL = f"""
WITH c AS ({CLEAN_PLAYS_SQL})
SELECT artist, count(*) AS skips FROM c WHERE skipped AND artist IS NOT NULL
GROUP BY artist ORDER BY skips DESC, artist ASC LIMIT 10
"""

SKIP_RATE_BY_ARTIST_SQL = f"""
WITH c AS ({CLEAN_PLAYS_SQL})
SELECT artist, count(*) AS plays, count(*) FILTER (WHERE skipped) AS skips,
       (count(*) FILTER (WHERE skipped)) / count(*) AS skip_rate
FROM c WHERE artist IS NOT NULL GROUP BY artist
"""

DUPLICATE_MESSAGES_SQL = """
SELECT value, count(*) AS copies, min(published_at) AS first_published_at, max(published_at) AS last_published_at
FROM play_messages GROUP BY value HAVING count(*) > 1
"""

STATEMENTS: dict[str, str] = {
    "listening_totals": LISTENING_TOTALS_SQL,
    "top_played_artists": TOP_PLAYED_ARTISTS_SQL,
    "top_played_tracks": TOP_PLAYED_TRACKS_SQL,
    "top_platforms": TOP_PLATFORMS_SQL,
    "most_skipped": MOST_SKIPPED_SQL,
    "skip_rate_by_artist": SKIP_RATE_BY_ARTIST_SQL,
    "duplicate_messages": DUPLICATE_MESSAGES_SQL,
}

HOURS_BY_YEAR_SQL = f"""
WITH c AS ({CLEAN_PLAYS_SQL})
SELECT CAST(year(played_at) AS INTEGER) AS year, CAST(printf('%.1f', sum(ms) / 3600000.0) AS DOUBLE) AS hours
FROM c WHERE is_music AND played_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""

PLAYS_BY_HOUR_SQL = f"""
WITH c AS ({CLEAN_PLAYS_SQL}),
h AS (SELECT CAST(hour(played_at) AS INTEGER) AS hour, count(*) AS plays
      FROM c WHERE is_music AND played_at IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
f AS (SELECT d.hour, coalesce(h.plays, 0) AS plays FROM d LEFT JOIN h USING (hour))
SELECT hour, plays, CASE WHEN max(plays) OVER () > 0 THEN plays / max(plays) OVER () ELSE 0.0 END AS intensity
FROM f ORDER BY hour
"""

RECENT_PLAYS_SQL = r"""
WITH d AS (
  SELECT topic_partition, msg_offset, value,
         row_number() OVER (PARTITION BY topic_partition ORDER BY msg_offset DESC) AS dist
  FROM play_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT topic_partition, msg_offset,
  CASE WHEN json_type(value, '$.ts') = 'VARCHAR' THEN value->>'$.ts' END AS ts,
  coalesce(nullif(CASE WHEN json_type(value, '$.master_metadata_track_name') = 'VARCHAR' THEN value->>'$.master_metadata_track_name' END, ''),
           nullif(CASE WHEN json_type(value, '$.episode_name') = 'VARCHAR' THEN value->>'$.episode_name' END, ''),
           'Unknown') AS title,
  CASE WHEN json_type(value, '$.master_metadata_album_artist_name') = 'VARCHAR' THEN value->>'$.master_metadata_album_artist_name' END AS artist,
  CAST(floor((coalesce(CASE WHEN json_type(value, '$.ms_played') IN ('BIGINT', 'UBIGINT') THEN CAST(value->>'$.ms_played' AS BIGINT) END, 0) + 500) / 1000) AS BIGINT) AS seconds,
  CASE WHEN json_type(value, '$.skipped') = 'BOOLEAN' THEN CAST(value->>'$.skipped' AS BOOLEAN) END AS skipped
FROM d ORDER BY dist, topic_partition LIMIT 10
"""

UNMATCHED_PLAYED_TRACKS_SQL = r"""
WITH d AS (
  SELECT CASE WHEN json_type(value, '$.track_uri') = 'VARCHAR' THEN value->>'$.track_uri' END AS track_uri,
         CASE WHEN json_type(value, '$.ms_played') IN ('BIGINT', 'UBIGINT') THEN CAST(value->>'$.ms_played' AS BIGINT) END AS ms_played,
         CASE WHEN json_type(value, '$.master_metadata_track_name') = 'VARCHAR' THEN value->>'$.master_metadata_track_name' END AS name
  FROM play_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), known AS (
  SELECT DISTINCT track_id FROM track_catalog
  WHERE track_id IS NOT NULL AND track_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
        '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
)
SELECT track_uri, count(*) AS plays, CAST(coalesce(sum(ms_played), 0) AS BIGINT) AS ms_played,
       min(nullif(name, '')) AS track_name
FROM d WHERE starts_with(track_uri, 'track:')
  AND substr(track_uri, 7) NOT IN (SELECT track_id FROM known)
GROUP BY track_uri
"""

STATEMENTS.update({
    "unmatched_played_tracks": UNMATCHED_PLAYED_TRACKS_SQL,
    "hours_by_year": HOURS_BY_YEAR_SQL,
    "plays_by_hour": PLAYS_BY_HOUR_SQL,
    "recent_plays": RECENT_PLAYS_SQL,
})
