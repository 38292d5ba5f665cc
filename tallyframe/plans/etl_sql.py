"""Reference SQL (DuckDB dialect) for the cleaning and fixed-centroid geo jobs,
over views ``device_lines`` and ``hail_lines``."""

DEVICE_STATUS = r"""
WITH s AS (
  SELECT string_split(line, substr(line, 20, 1)) AS f FROM device_lines WHERE length(line) >= 20),
t AS (
  SELECT TRY_CAST(f[13] AS DOUBLE) AS lat, TRY_CAST(f[14] AS DOUBLE) AS lon, f[1] AS date,
         string_split(f[2], ' ') AS name, f[3] AS device_id
  FROM s WHERE len(f) = 14)
SELECT lat, lon, date, name[1] AS manufacturer, coalesce(name[2], '') AS model, device_id
FROM t WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
"""

HAIL_POINTS_CTE = r"""
hf AS (SELECT string_split(line, ',') AS f FROM hail_lines),
points AS (
  SELECT TRY_CAST(f[3] AS DOUBLE) AS lat, TRY_CAST(f[2] AS DOUBLE) AS lon FROM hf
  WHERE len(f) = 10 AND f[1] <> '#ZTIME' AND f[8] <> '-999' AND f[9] <> '-999' AND f[10] <> '-999'
    AND f[8] = '100' AND TRY_CAST(f[3] AS DOUBLE) IS NOT NULL AND TRY_CAST(f[2] AS DOUBLE) IS NOT NULL)
"""

HAIL_SEVERE_POINTS = f"WITH {HAIL_POINTS_CTE} SELECT lat, lon FROM points"


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"least(greatest(power(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * power(sin(radians({lon2} - {lon1}) / 2), 2), 0.0), 1.0)")
    return f"(2 * 6371.0 * atan2(sqrt({a}), sqrt(1 - {a})))"


def chord(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    def v(la: str, lo: str) -> tuple[str, str, str]:
        return (f"cos(radians({la})) * cos(radians({lo}))", f"cos(radians({la})) * sin(radians({lo}))",
                f"sin(radians({la}))")
    p, q = v(lat1, lon1), v(lat2, lon2)
    return "sqrt(" + " + ".join(f"power(({a}) - ({b}), 2)" for a, b in zip(p, q)) + ")"


HAIL_DISTANCE_TO_SITE = f"""
WITH {HAIL_POINTS_CTE}
SELECT lat, lon, {haversine_km('lat', 'lon', '35.2', '-97.4')} AS great_circle_km,
       {chord('lat', 'lon', '35.2', '-97.4')} AS chord,
       sqrt(power(lat - 35.2, 2) + power(lon + 97.4, 2)) AS planar_deg
FROM points
"""

ASSIGNED_CTE = f"""
{HAIL_POINTS_CTE},
numbered AS (SELECT row_number() OVER () AS rid, lat, lon FROM points),
cents AS (SELECT * FROM (VALUES (0, 35.0, -97.0), (1, 40.0, -95.0), (2, 44.0, -92.0),
                                (3, 52.0, -177.0), (4, 52.0, 179.0)) AS c(cluster_id, clat, clon)),
dists AS (
  SELECT rid, lat, lon, cluster_id, clat, clon,
         {haversine_km('lat', 'lon', 'clat', 'clon')} AS distance FROM numbered, cents),
assigned AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance, cluster_id) AS rn FROM dists)
  WHERE rn = 1)
"""

NEAREST_CENTROID = f"WITH {ASSIGNED_CTE} SELECT lat, lon, CAST(cluster_id AS INTEGER) AS cluster_id, distance FROM assigned"

CLUSTER_RADIUS = f"""
WITH {ASSIGNED_CTE}
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, clat AS centroid_lat, clon AS centroid_lon,
       max(distance) OVER (PARTITION BY cluster_id) AS radius, distance, lat, lon
FROM assigned
"""

ONE_ROUND_CENTROIDS = f"""
WITH {ASSIGNED_CTE},
sums AS (
  SELECT cluster_id, count(*) AS n,
         sum(cos(radians(lat)) * cos(radians(lon))) AS x, sum(cos(radians(lat)) * sin(radians(lon))) AS y,
         sum(sin(radians(lat))) AS z, avg(lat) AS planar_lat, avg(lon) AS planar_lon
  FROM assigned GROUP BY cluster_id)
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, n, degrees(atan2(z, sqrt(x * x + y * y))) AS sph_lat,
       degrees(atan2(y, x)) AS sph_lon, planar_lat, planar_lon
FROM sums
"""


def _child(name: str) -> str:
    """Text of child ``name`` with the predefined entities decoded, NULL when absent."""
    raw = f"regexp_extract(e, '(?s)<{name}>(.*?)</{name}>', 1)"
    decoded = raw
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''"), ("&amp;", "&")):
        decoded = f"replace({decoded}, '{entity}', '{char}')"
    return f"CASE WHEN regexp_matches(e, '<{name}>') THEN {decoded} END"


ACTIVATIONS_CTE = rf"""
elements AS (
  SELECT file, unnest(regexp_extract_all(regexp_replace(content, '(?s)<!--.*?-->', '', 'g'),
           '(?s)<activation(?:\s[^>]*)?(?:/>|>.*?</activation\s*>)')) AS e
  FROM activation_xml),
records AS (
  SELECT file,
         CASE WHEN regexp_full_match(regexp_extract(e, '^<activation[^>]*\stimestamp="([^"]*)"', 1), '[+-]?[0-9]+')
              THEN timezone('UTC', to_timestamp(CAST(regexp_extract(e, '^<activation[^>]*\stimestamp="([^"]*)"', 1)
                                                 AS BIGINT))) END AS activated_at,
         CASE WHEN regexp_matches(e, '^<activation[^>]*\stype="') THEN
              regexp_extract(e, '^<activation[^>]*\stype="([^"]*)"', 1) END AS type,
         {_child('account-number')} AS account_number,
         {_child('device-id')} AS device_id,
         {_child('model')} AS model,
         {_child('phone-number')} AS phone_number
  FROM elements)
"""

PARSE_ACTIVATIONS = f"""
WITH {ACTIVATIONS_CTE}
SELECT file, activated_at, type, account_number, device_id, model, phone_number FROM records
"""

ACCOUNT_MODELS = f"""
WITH {ACTIVATIONS_CTE}
SELECT account_number || ':' || model AS account_model FROM records
WHERE account_number IS NOT NULL AND model IS NOT NULL
"""

DEVICE_TRACKS = f"""
WITH cleaned AS ({DEVICE_STATUS}),
reports AS (
  SELECT DISTINCT device_id, try_strptime(date, '%Y-%m-%d:%H:%M:%S') AS ts, lat, lon FROM cleaned
  WHERE try_strptime(date, '%Y-%m-%d:%H:%M:%S') IS NOT NULL),
steps AS (
  SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0 FROM reports
  WINDOW w AS (PARTITION BY device_id ORDER BY ts, lat, lon))
SELECT device_id, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS n_reports,
       coalesce(sum({haversine_km('lat0', 'lon0', 'lat', 'lon')}), 0.0) AS distance_km
FROM steps GROUP BY device_id
"""
