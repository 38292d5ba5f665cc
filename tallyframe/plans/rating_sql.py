"""Reference SQL (DuckDB dialect) for the rating jobs, over views ``rating_lines``,
``title_lines``, ``rating_blocks`` and ``probe_lines``."""

VALID_RATINGS = r"""
rated AS (
  SELECT string_split(regexp_replace(regexp_replace(line, '^\s+', ''), '[\s,]+$', ''), ',') AS f
  FROM rating_lines),
ratings AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS item_id, TRY_CAST(f[2] AS BIGINT) AS user_id,
         CAST(trunc(TRY_CAST(f[3] AS DOUBLE)) AS INTEGER) AS rating
  FROM rated
  WHERE len(f) = 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
"""

VALID_TITLES = r"""
titled AS (
  SELECT string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS f FROM title_lines),
title_rows AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS item_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
         f[3] AS title
  FROM titled WHERE len(f) = 3 AND regexp_full_match(f[1], '[+-]?[0-9]+')),
best_title AS (SELECT item_id, max(title) AS title FROM title_rows GROUP BY item_id),
titles AS (
  SELECT b.item_id, max(r.year) AS year, b.title
  FROM best_title b JOIN title_rows r ON r.item_id = b.item_id AND r.title = b.title
  GROUP BY b.item_id, b.title)
"""

ONE_PER_PAIR = """
pairs AS (SELECT user_id, item_id, max(rating) AS rating FROM ratings GROUP BY user_id, item_id)
"""

PARSE_FLAT_RATINGS = f"WITH {VALID_RATINGS} SELECT item_id, user_id, rating FROM ratings"

PARSE_TITLES = f"WITH {VALID_TITLES} SELECT item_id, year, title FROM titles"

RATING_TOTALS = f"""
WITH {VALID_RATINGS}, {VALID_TITLES}
SELECT t.title, CAST(sum(r.rating) AS BIGINT) AS total
FROM ratings r JOIN titles t ON r.item_id = t.item_id GROUP BY t.title
"""

TOP_RATED_TITLES = f"""
WITH totals AS ({RATING_TOTALS})
SELECT total, title FROM totals ORDER BY total DESC, title LIMIT 15
"""

UNMATCHED_RATING_ITEMS = f"""
WITH {VALID_RATINGS}, {VALID_TITLES}
SELECT item_id, count(*) AS n_lines FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM titles t WHERE t.item_id = r.item_id)
GROUP BY item_id
"""

CO_RATED_PAIRS = f"""
WITH {VALID_RATINGS}, {ONE_PER_PAIR}
SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b, a.rating AS rating_a, b.rating AS rating_b
FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.item_id < b.item_id
"""

CENTER_RATINGS = f"""
WITH {VALID_RATINGS}, {ONE_PER_PAIR}
SELECT user_id, item_id, rating, rating - avg(rating) OVER (PARTITION BY user_id) AS centered FROM pairs
"""


def cosine(of: str) -> str:
    """Cosine similarity of items (``of='item'``) or users over full-vector norms."""
    entity, shared = ("item_id", "user_id") if of == "item" else ("user_id", "item_id")
    a, b = ("item_a", "item_b") if of == "item" else ("user_a", "user_b")
    return f"""
WITH {VALID_RATINGS}, {ONE_PER_PAIR},
norms AS (SELECT {entity} AS e, sqrt(sum(rating * rating)) AS norm FROM pairs GROUP BY {entity})
SELECT x.{entity} AS {a}, y.{entity} AS {b}, count(*) AS n_common,
       sum(x.rating * y.rating) / (nx.norm * ny.norm) AS similarity
FROM pairs x JOIN pairs y ON x.{shared} = y.{shared} AND x.{entity} < y.{entity}
JOIN norms nx ON nx.e = x.{entity} JOIN norms ny ON ny.e = y.{entity}
GROUP BY x.{entity}, y.{entity}, nx.norm, ny.norm
"""


ITEM_COSINE_SIMILARITY = cosine("item")
USER_COSINE_SIMILARITY = cosine("user")

ITEM_PEARSON_SIMILARITY = f"""
WITH {VALID_RATINGS}, {ONE_PER_PAIR},
centred AS (SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY item_id) AS d FROM pairs),
sums AS (
  SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS n_common,
         sum(x.d * y.d) AS sab, sum(x.d * x.d) AS saa, sum(y.d * y.d) AS sbb
  FROM centred x JOIN centred y ON x.user_id = y.user_id AND x.item_id < y.item_id
  GROUP BY x.item_id, y.item_id)
SELECT item_a, item_b, n_common,
       CASE WHEN sqrt(saa) * sqrt(sbb) <> 0 THEN sab / (sqrt(saa) * sqrt(sbb)) END AS similarity
FROM sums
"""

ITEM_JACCARD_SIMILARITY = f"""
WITH {VALID_RATINGS}, {ONE_PER_PAIR},
sizes AS (SELECT item_id, count(*) AS size FROM pairs GROUP BY item_id),
common AS (
  SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS n_common
  FROM pairs x JOIN pairs y ON x.user_id = y.user_id AND x.item_id < y.item_id
  GROUP BY x.item_id, y.item_id)
SELECT item_a, item_b, n_common, n_common / (sa.size + sb.size - n_common) AS similarity
FROM common JOIN sizes sa ON sa.item_id = item_a JOIN sizes sb ON sb.item_id = item_b
"""

TOP_SIMILAR_ITEMS = f"""
WITH sims AS ({ITEM_COSINE_SIMILARITY}),
both_ways AS (
  SELECT item_a AS item_id, item_b AS neighbour_id, similarity, n_common FROM sims
  UNION ALL
  SELECT item_b AS item_id, item_a AS neighbour_id, similarity, n_common FROM sims),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC NULLS LAST, neighbour_id) AS rank
  FROM both_ways)
SELECT item_id, neighbour_id, CAST(rank AS INTEGER) AS rank, similarity, n_common FROM ranked WHERE rank <= 10
"""

BLOCK_RATINGS = r"""
headed AS (
  SELECT file, line_no, line,
         CASE WHEN regexp_full_match(line, '\s*[0-9]+:\s*')
              THEN TRY_CAST(regexp_extract(line, '([0-9]+)', 1) AS BIGINT) END AS header
  FROM rating_blocks),
blocks AS (
  SELECT *, last_value(header IGNORE NULLS) OVER (
           PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS item_id
  FROM headed),
records AS (
  SELECT item_id, string_split(line, ',') AS f FROM blocks WHERE header IS NULL AND item_id IS NOT NULL),
training AS (
  SELECT item_id, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS INTEGER) AS rating,
         TRY_CAST(f[3] AS DATE) AS rated_on
  FROM records
  WHERE len(f) = 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
    AND TRY_CAST(f[2] AS INTEGER) BETWEEN 1 AND 5
    AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[3] AS DATE) IS NOT NULL)
"""

PROBE_TARGETS_CTE = r"""
pheaded AS (
  SELECT file, line_no, line,
         CASE WHEN regexp_full_match(line, '\s*[0-9]+:\s*')
              THEN TRY_CAST(regexp_extract(line, '([0-9]+)', 1) AS BIGINT) END AS header,
         CASE WHEN regexp_matches(file, '(^|/)probe/') THEN 'probe'
              WHEN regexp_matches(file, '(^|/)qualifying/') THEN 'qualifying' END AS kind
  FROM probe_lines),
pblocks AS (
  SELECT *, last_value(header IGNORE NULLS) OVER (
           PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS item_id
  FROM pheaded),
targets AS (
  SELECT kind, item_id, TRY_CAST(line AS BIGINT) AS user_id, CAST(NULL AS DATE) AS rated_on
  FROM pblocks WHERE kind = 'probe' AND header IS NULL AND item_id IS NOT NULL
    AND regexp_full_match(line, '[+-]?[0-9]+')
  UNION ALL
  SELECT kind, item_id, TRY_CAST(split_part(line, ',', 1) AS BIGINT), TRY_CAST(split_part(line, ',', 2) AS DATE)
  FROM pblocks WHERE kind = 'qualifying' AND header IS NULL AND item_id IS NOT NULL
    AND len(string_split(line, ',')) = 2 AND regexp_full_match(split_part(line, ',', 1), '[+-]?[0-9]+')
    AND regexp_full_match(split_part(line, ',', 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(split_part(line, ',', 2) AS DATE) IS NOT NULL)
"""

RATING_BLOCKS_TO_RATINGS = f"WITH {BLOCK_RATINGS} SELECT item_id, user_id, rating, rated_on FROM training"

PROBE_TARGETS = f"WITH {PROBE_TARGETS_CTE} SELECT kind, item_id, user_id, rated_on FROM targets"

PROBE_PAIRS_MISSING_FROM_TRAINING = f"""
WITH {BLOCK_RATINGS}, {PROBE_TARGETS_CTE}
SELECT item_id, user_id, count(*) AS n_probe FROM targets t
WHERE kind = 'probe'
  AND NOT EXISTS (SELECT 1 FROM training r WHERE r.item_id = t.item_id AND r.user_id = t.user_id)
GROUP BY item_id, user_id
"""

PROBE_RMSE_ITEM_MEAN = f"""
WITH {BLOCK_RATINGS}, {PROBE_TARGETS_CTE},
probe AS (SELECT DISTINCT item_id, user_id FROM targets WHERE kind = 'probe'),
fit AS (SELECT * FROM training r
        WHERE NOT EXISTS (SELECT 1 FROM probe p WHERE p.item_id = r.item_id AND p.user_id = r.user_id)),
held AS (SELECT * FROM training r
         WHERE EXISTS (SELECT 1 FROM probe p WHERE p.item_id = r.item_id AND p.user_id = r.user_id)),
means AS (SELECT item_id, avg(rating) AS m FROM fit GROUP BY item_id)
SELECT count(*) AS n,
       sqrt(avg(power(coalesce(means.m, (SELECT avg(rating) FROM fit)) - held.rating, 2))) AS rmse
FROM held LEFT JOIN means ON means.item_id = held.item_id
"""

TITLE_TOTALS_BY_YEAR = f"""
WITH {VALID_RATINGS}, {VALID_TITLES}
SELECT t.year, count(DISTINCT t.title) AS n_titles, CAST(sum(r.rating) AS BIGINT) AS total
FROM ratings r JOIN titles t ON r.item_id = t.item_id GROUP BY t.year
"""

RECOMMEND_TITLES = f"""
WITH sims AS ({ITEM_COSINE_SIMILARITY}), {VALID_RATINGS}, {VALID_TITLES}, {ONE_PER_PAIR},
both_ways AS (
  SELECT item_a AS item_id, item_b AS candidate, round(similarity, 6) AS s FROM sims WHERE similarity IS NOT NULL
  UNION ALL
  SELECT item_b, item_a, round(similarity, 6) FROM sims WHERE similarity IS NOT NULL),
near AS (
  SELECT * FROM both_ways
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY s DESC, candidate) <= 10),
scores AS (
  SELECT p.user_id, n.candidate AS item_id, round(sum(n.s * p.rating), 6) AS score
  FROM pairs p JOIN near n ON n.item_id = p.item_id
  WHERE p.rating >= 3
    AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.user_id = p.user_id AND q.item_id = n.candidate)
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM scores)
SELECT user_id, CAST(rank AS INTEGER) AS rank, r.item_id, t.title, score
FROM ranked r LEFT JOIN titles t ON t.item_id = r.item_id WHERE rank <= 10
"""

# Whether a value is an integer, and the three outcomes of a line that is no header.
INTEGER = "regexp_full_match({0}, '[+-]?[0-9]+')"
RATING_LOAD_AUDIT = rf"""
WITH flat AS (
  SELECT file, string_split(regexp_replace(regexp_replace(line, '^\s+', ''), '[\s,]+$', ''), ',') AS f FROM rating_lines),
catalog AS (SELECT file, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS f FROM title_lines),
numbered AS (
  SELECT 'rating_blocks' AS source, file, line_no, line, 3 AS wanted FROM rating_blocks
  UNION ALL
  SELECT 'probe_lines', file, line_no, line, CASE WHEN regexp_matches(file, '(^|/)qualifying/') THEN 2 ELSE 1 END
  FROM probe_lines),
headed AS (
  SELECT *, string_split(line, ',') AS f, regexp_full_match(line, '\s*[0-9]+:\s*') AS is_header,
         count(*) FILTER (WHERE regexp_full_match(line, '\s*[0-9]+:\s*')) OVER (
           PARTITION BY source, file ORDER BY line_no) > 0 AS has_item
  FROM numbered),
outcomes AS (
  SELECT 'rating_lines' AS source, file, CASE
    WHEN len(f) <> 3 THEN 'misshaped'
    WHEN {INTEGER.format("f[1]")} AND {INTEGER.format("f[2]")}
      AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'accepted' ELSE 'unreadable' END AS outcome
  FROM flat
  UNION ALL
  SELECT 'title_lines', file, CASE WHEN len(f) <> 3 THEN 'misshaped'
    WHEN {INTEGER.format("f[1]")} THEN 'accepted' ELSE 'unreadable' END
  FROM catalog
  UNION ALL
  SELECT source, file, CASE WHEN is_header THEN 'header'
    WHEN trim(line) = '' OR len(f) <> wanted THEN 'misshaped'
    WHEN NOT has_item OR NOT {INTEGER.format("f[1]")} THEN 'unreadable'
    WHEN wanted = 1 THEN 'accepted'
    WHEN TRY_CAST(f[wanted] AS DATE) IS NULL OR NOT regexp_full_match(f[wanted], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'unreadable'
    WHEN wanted = 3 AND NOT regexp_full_match(f[2], '0*[1-5]') THEN 'unreadable' ELSE 'accepted' END
  FROM headed)
SELECT source, file, count(*) AS n_lines, count(*) FILTER (WHERE outcome = 'header') AS n_headers,
       count(*) FILTER (WHERE outcome = 'accepted') AS n_accepted,
       count(*) FILTER (WHERE outcome = 'misshaped') AS n_misshaped,
       count(*) FILTER (WHERE outcome = 'unreadable') AS n_unreadable
FROM outcomes GROUP BY source, file
"""

MONTHLY_TITLE_CHART = f"""
WITH {BLOCK_RATINGS}, {VALID_TITLES},
counts AS (
  SELECT CAST(date_trunc('month', r.rated_on) AS DATE) AS month, t.title, count(*) AS n_ratings, avg(r.rating) AS mean_rating
  FROM training r JOIN titles t ON t.item_id = r.item_id GROUP BY 1, 2),
placed AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n_ratings DESC, title) AS place FROM counts)
SELECT p.month, CAST(p.place AS INTEGER) AS place, p.title, p.n_ratings, p.mean_rating, CAST(q.place AS INTEGER) AS previous_place
FROM placed p LEFT JOIN placed q ON q.title = p.title AND q.month = p.month - INTERVAL 1 MONTH
WHERE p.place <= 10
"""
