"""DuckDB statements for the access-log and archive jobs."""

# Parsed access log: the same four-group pattern, the time read with its
# offset and converted to UTC.
PARSED_LOG_SQL = r"""
WITH m AS (
  SELECT log_file, line_no, received_at, line,
         regexp_matches(line, '^(\S+).*\[(.+?)\]\s+"(\S+ \S+).*?" (\d+)') AS hit,
         regexp_extract(line, '^(\S+).*\[(.+?)\]\s+"(\S+ \S+).*?" (\d+)', ['ip', 't', 'req', 'st']) AS g
  FROM access_log
)
SELECT log_file, line_no, received_at,
       CASE WHEN hit THEN g.ip END AS ip,
       CASE WHEN hit THEN g.t END AS time_local,
       CASE WHEN hit THEN timezone('UTC', try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z')) END AS logged_at,
       CASE WHEN hit THEN g.req END AS request,
       CASE WHEN hit THEN TRY_CAST(g.st AS INTEGER) END AS status,
       CASE WHEN hit THEN starts_with(g.st, '2') END AS is_success,
       line AS raw
FROM m
"""

STATUS_BY_DAY_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT CAST(logged_at AS DATE) AS day, status, count(*) AS lines
FROM p WHERE logged_at IS NOT NULL AND status IS NOT NULL
GROUP BY 1, 2
"""

ERROR_RATE_BY_HOUR_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS lines,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors,
       (count(*) FILTER (WHERE status BETWEEN 500 AND 599)) / count(*) AS error_rate
FROM p WHERE logged_at IS NOT NULL AND status IS NOT NULL
GROUP BY 1
"""

TOP_REQUEST_PATHS_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT split_part(split_part(request, ' ', 2), '?', 1) AS path, count(*) AS lines,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors
FROM p WHERE request IS NOT NULL
GROUP BY 1 ORDER BY lines DESC, path ASC LIMIT 20
"""

LOG_INVENTORY_SQL = """
WITH days AS (SELECT DISTINCT dt FROM archive_files ORDER BY dt DESC LIMIT 5)
SELECT dt, name, size,
       CASE WHEN size < 1024 THEN size::VARCHAR || ' B'
            WHEN size < 1048576 THEN ((size * 10 + 512) // 1024 // 10)::VARCHAR || '.'
                 || ((size * 10 + 512) // 1024 % 10)::VARCHAR || ' KB'
            ELSE ((size * 10 + 524288) // 1048576 // 10)::VARCHAR || '.'
                 || ((size * 10 + 524288) // 1048576 % 10)::VARCHAR || ' MB' END AS size_label
FROM archive_files WHERE dt IN (SELECT dt FROM days)
"""

LATEST_LOG_LINES_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT log_file, line_no, received_at, ip, time_local, logged_at, request, status, is_success, raw
FROM p WHERE CAST(received_at AS DATE) = (SELECT max(CAST(received_at AS DATE)) FROM p)
ORDER BY logged_at DESC NULLS LAST, raw, log_file, line_no, received_at LIMIT 20
"""

STATEMENTS: dict[str, str] = {
}
