"""Reference SQL (DuckDB dialect) for the web-log jobs, over a view ``weblog_lines``.

Used by the tests to check the Spark jobs against an independent formulation.
"""

# First IPv4-shaped substring not touching a word character.
LOG_IPS = r"""
logs AS (
  SELECT file, line,
         nullif(regexp_extract(line,
           '(^|[^A-Za-z0-9_])([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})([^A-Za-z0-9_]|$)', 2), '') AS ip,
         string_split(line, ' ') AS f
  FROM weblog_lines)
"""

HITS_PER_IP = f"""
WITH {LOG_IPS}
SELECT ip, count(*) AS hits FROM logs WHERE ip IS NOT NULL GROUP BY ip
"""

TOP_TALKER_IPS = f"""
WITH {LOG_IPS}
SELECT ip, count(*) AS hits FROM logs WHERE ip IS NOT NULL GROUP BY ip
ORDER BY hits DESC, ip LIMIT 10
"""

COUNT_JPG_REQUESTS = f"""
WITH {LOG_IPS}
SELECT count(*) AS n FROM logs WHERE contains(f[7], 'jpg')
"""

HTML_REQUEST_COUNTS = f"""
WITH {LOG_IPS}
SELECT count(*) AS n_lines, count(*) FILTER (WHERE contains(f[7], 'html')) AS n_html FROM logs
"""

HTML_VISITOR_KEYS = f"""
WITH {LOG_IPS}
SELECT f[1] || '/' || f[3] AS visitor FROM logs WHERE contains(f[7], 'html')
"""

LOG_SUMMARY = f"""
WITH {LOG_IPS}
SELECT count(*) AS n_lines, count(ip) AS n_hits, count(DISTINCT ip) AS n_ips FROM logs
"""

REQUESTS = f"""
WITH {LOG_IPS},
parts AS (
  SELECT file, ip, f,
         timezone('UTC', try_strptime(regexp_extract(line, '\\[([^\\]]*)\\]', 1), '%d/%b/%Y:%H:%M:%S %z')) AS ts,
         regexp_extract(line, '^[^"]*"[^"]*"\\s*(\\S+)', 1) AS status_text,
         regexp_extract(line, '^[^"]*"[^"]*"\\s*\\S+\\s+(\\S+)', 1) AS size_text
  FROM logs)
SELECT file, ip, f[1] AS host, f[3] AS user_id, ts, f[7] AS path,
       CASE WHEN regexp_full_match(status_text, '[+-]?[0-9]+') THEN TRY_CAST(status_text AS INTEGER) END AS status,
       CASE WHEN regexp_full_match(size_text, '[+-]?[0-9]+') THEN TRY_CAST(size_text AS BIGINT) END AS size
FROM parts
"""

PARSE_ACCESS_LOG = f"SELECT * EXCLUDE (file) FROM ({REQUESTS})"

# Every request with a visitor and time, and the number of the visit it belongs to.
VISITS = f"""
req AS (
  SELECT host || '/' || user_id AS visitor, ts, path, size FROM ({REQUESTS})
  WHERE host IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL),
gaps AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY visitor ORDER BY ts) > INTERVAL 30 MINUTE, true) AS begins FROM req),
numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY visitor ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM gaps)
"""

WEBLOG_SESSIONS = f"""
WITH {VISITS}
SELECT visitor, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_requests, count(DISTINCT path) AS n_paths,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
       first(path ORDER BY ts, path) FILTER (WHERE path IS NOT NULL) AS entry_path,
       first(path ORDER BY ts DESC, path) FILTER (WHERE path IS NOT NULL) AS exit_path
FROM numbered GROUP BY visitor, visit
"""

PAGE_FLOW = f"""
WITH {VISITS},
views AS (SELECT DISTINCT visitor, visit, ts, path FROM numbered WHERE contains(path, 'html')),
steps AS (SELECT path AS page, lead(path) OVER (PARTITION BY visitor, visit ORDER BY ts, path) AS next_page FROM views)
SELECT page, next_page, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM steps GROUP BY page, next_page
"""

VISITOR_RETENTION = f"""
WITH {VISITS},
weeks AS (SELECT DISTINCT visitor, CAST(date_trunc('week', ts) AS DATE) AS week FROM req),
cohorts AS (SELECT visitor, min(week) AS cohort_week FROM weeks GROUP BY visitor),
sizes AS (SELECT cohort_week, count(*) AS n_visitors FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) // 7 AS INTEGER) AS weeks_later, any_value(s.n_visitors) AS n_visitors,
       count(*) AS n_active, count(*) / any_value(s.n_visitors) AS retention
FROM weeks w JOIN cohorts c ON c.visitor = w.visitor JOIN sizes s ON s.cohort_week = c.cohort_week GROUP BY 1, 2
"""

REQUEST_BURSTS = f"""
WITH req AS (SELECT ip, ts FROM ({REQUESTS}) WHERE ip IS NOT NULL AND ts IS NOT NULL),
counted AS (
  SELECT ip, ts, count(*) OVER (PARTITION BY ip ORDER BY ts
    RANGE BETWEEN CURRENT ROW AND INTERVAL 59999999 MICROSECOND FOLLOWING) AS peak FROM req)
SELECT ip, count(*) AS n_requests, max(peak) AS peak, first(ts ORDER BY peak DESC, ts) AS peak_at FROM counted GROUP BY ip
"""

SERVER_TRAFFIC = f"""
SELECT nullif(regexp_extract(file, '([^/]+)/[^/]*$', 1), '') AS server, date_trunc('hour', ts) AS hour,
       count(*) AS n_requests, count(*) FILTER (WHERE status >= 400) AS n_errors,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
FROM ({REQUESTS}) GROUP BY 1, 2
"""

HITS_PER_IP_BY_DAY = f"""
WITH req AS ({PARSE_ACCESS_LOG})
SELECT ip, CAST(ts AS DATE) AS day, count(*) AS hits FROM req WHERE ip IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_LOG_LINES = """
SELECT file, line, count(*) AS n FROM weblog_lines GROUP BY file, line HAVING count(*) > 1
"""

LATE_LOG_LINES = r"""
WITH d AS (
  SELECT file, line,
         CAST(try_strptime(regexp_extract(line, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):', 1), '%d/%b/%Y') AS DATE)
           AS request_day,
         TRY_CAST(regexp_extract(file, 'access-([0-9]{2})-([0-9]{2})\.log$', 1) AS INTEGER) AS m,
         TRY_CAST(regexp_extract(file, 'access-([0-9]{2})-([0-9]{2})\.log$', 2) AS INTEGER) AS dd
  FROM weblog_lines),
f AS (
  SELECT *, CAST(try_strptime(CAST(year(request_day) AS VARCHAR) || '-' || lpad(CAST(m AS VARCHAR), 2, '0')
                              || '-' || lpad(CAST(dd AS VARCHAR), 2, '0'), '%Y-%m-%d') AS DATE) AS same_year
  FROM d),
g AS (
  SELECT file, line, request_day,
         CASE WHEN date_diff('day', request_day, same_year) < -183 THEN CAST(same_year + INTERVAL 1 YEAR AS DATE)
              ELSE same_year END AS file_day
  FROM f)
SELECT file, line, request_day, file_day, date_diff('day', request_day, file_day) AS days_late
FROM g WHERE date_diff('day', request_day, file_day) > 0
"""
