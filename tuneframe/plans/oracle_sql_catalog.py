"""DuckDB statements for the catalog jobs.

The typed catalog follows the cleaning rules; genres are grouped by the name
lower-cased with accents removed, which agrees with the case- and
accent-insensitive collation on the genre names of the catalog.
"""

_MISSING = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
            "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")


def _cell(c: str) -> str:
    return f"CASE WHEN {c} IN ({_MISSING}) THEN NULL ELSE {c} END"


def _num(c: str) -> str:
    s = f"trim({_cell(c)})"
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


def _int(c: str) -> str:
    d = _num(c)
    return f"CASE WHEN trunc({d}) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc({d}) AS INTEGER) END"


def _float(c: str) -> str:
    s = f"trim({_cell(c)})"
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            f"AND isfinite(TRY_CAST({s} AS FLOAT)) THEN TRY_CAST({s} AS FLOAT) END")


TRACKS_SQL = f"""
WITH typed AS (
  SELECT id, {_cell('track_id')} AS track_id, {_cell('track_name')} AS track_name,
         {_int('popularity')} AS popularity, {_int('duration_ms')} AS duration_ms,
         CASE WHEN {_cell('explicit')} IS NULL THEN NULL ELSE lower(trim({_cell('explicit')})) = 'true' END AS explicit,
         {_float('energy')} AS energy, {_float('danceability')} AS danceability,
         {_float('tempo')} AS tempo, {_float('loudness')} AS loudness, {_float('acousticness')} AS acousticness,
         {_cell('track_genre')} AS track_genre
  FROM track_catalog
), genres AS (
  SELECT min(track_genre) AS genre_name, lower(strip_accents(track_genre)) AS k
  FROM typed WHERE track_genre IS NOT NULL GROUP BY k
)
SELECT typed.*, genres.genre_name
FROM typed LEFT JOIN genres ON lower(strip_accents(typed.track_genre)) = genres.k
"""

GENRE_TRACK_COUNTS_SQL = f"""
WITH t AS ({TRACKS_SQL})
SELECT genre_name, count(*) AS track_count FROM t WHERE genre_name IS NOT NULL
GROUP BY genre_name ORDER BY track_count DESC, genre_name ASC LIMIT 10
"""

DURATION_BUCKETS_SQL = f"""
WITH t AS ({TRACKS_SQL})
SELECT CASE WHEN duration_ms < 180000 THEN 'short (<3min)'
            WHEN duration_ms < 300000 THEN 'medium (3-5min)' ELSE 'long (>5min)' END AS duration_bucket,
       count(*) AS track_count
FROM t GROUP BY 1
"""

EXPLICIT_STATS_SQL = f"""
WITH t AS ({TRACKS_SQL})
SELECT explicit, count(*) AS track_count,
       round(CAST(CAST(avg(popularity) AS VARCHAR) AS DECIMAL(38, 12)), 1)::DOUBLE AS avg_popularity,
       round(CAST(CAST(avg(CAST(energy AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 12)), 3)::DOUBLE AS avg_energy
FROM t GROUP BY explicit
"""

TOP_TRACKS_SQL = f"""
WITH t AS ({TRACKS_SQL})
SELECT track_name, max(popularity) AS popularity, max(energy) AS energy, max(danceability) AS danceability
FROM t GROUP BY track_name
ORDER BY popularity DESC NULLS LAST, track_name ASC NULLS LAST LIMIT 20
"""

STATEMENTS: dict[str, str] = {
    "genre_track_counts": GENRE_TRACK_COUNTS_SQL,
    "duration_buckets": DURATION_BUCKETS_SQL,
    "explicit_stats": EXPLICIT_STATS_SQL,
    "top_tracks": TOP_TRACKS_SQL,
}


def _half_up(expr: str, digits: int) -> str:
    """ROUND half away from zero on the shortest decimal text of a double."""
    return f"round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12)), {digits})::DOUBLE"


def _genre_means(means: dict, order: str, k) -> str:
    cols = ", ".join(f"{_half_up(f'avg(CAST({c} AS DOUBLE))', d)} AS avg_{c}" for c, d in means.items())
    limit = f" LIMIT {k}" if k else ""
    return (f"WITH t AS ({TRACKS_SQL}) SELECT genre_name, {cols} FROM t WHERE genre_name IS NOT NULL "
            f"GROUP BY genre_name ORDER BY {order} DESC NULLS LAST, genre_name ASC{limit}")


STATEMENTS.update({
    "genre_energy": _genre_means({"energy": 3}, "avg_energy", None),
    "genre_profile": _genre_means({"popularity": 1, "energy": 3, "danceability": 3}, "avg_popularity", 15),
    "genre_tempo": _genre_means({"tempo": 1}, "avg_tempo", 10),
    "genre_danceability": _genre_means({"danceability": 3}, "avg_danceability", 10),
    "genre_loudness": _genre_means({"loudness": 2}, "avg_loudness", 10),
    "genre_acoustic_energy": _genre_means({"acousticness": 3, "energy": 3}, "avg_acousticness", 10),
})
