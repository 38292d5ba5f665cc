"""Reference SQL (DuckDB dialect) for the advertising jobs, over a view ``ad_lines``."""

PARSE_AD_LINES = r"""
WITH f AS (
  SELECT string_split(line, chr(9)) AS f FROM ad_lines
  WHERE regexp_matches(file, '(^|/)ad_data[0-9]/part[^/]*$'))
SELECT nullif(f[1], '') AS campaign_id, nullif(f[2], '') AS date, nullif(f[3], '') AS time,
       nullif(f[4], '') AS keyword, nullif(f[5], '') AS display_site, nullif(f[6], '') AS placement,
       CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS was_clicked,
       CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS cpc
FROM f
"""

LOW_COST_SITES = f"""
WITH ads AS ({PARSE_AD_LINES})
SELECT display_site, CAST(sum(cpc) AS BIGINT) AS total_cost FROM ads WHERE was_clicked = 1
GROUP BY display_site ORDER BY total_cost ASC NULLS FIRST, display_site LIMIT 4
"""

HIGH_COST_KEYWORDS = f"""
WITH ads AS ({PARSE_AD_LINES})
SELECT keyword, CAST(sum(cpc) AS BIGINT) AS total_cost FROM ads
GROUP BY keyword ORDER BY total_cost DESC NULLS LAST, keyword ASC NULLS FIRST LIMIT 3
"""

AD_CLICK_THROUGH_RATE = f"""
WITH ads AS ({PARSE_AD_LINES}),
c AS (
  SELECT keyword, count(*) FILTER (WHERE was_clicked IN (0, 1)) AS impressions,
         count(*) FILTER (WHERE was_clicked = 1) AS clicks,
         count(*) FILTER (WHERE was_clicked IS NULL OR was_clicked NOT IN (0, 1)) AS unreadable_flags
  FROM ads GROUP BY keyword)
SELECT keyword, impressions, clicks, CASE WHEN impressions > 0 THEN clicks / impressions END AS ctr,
       unreadable_flags
FROM c
"""
