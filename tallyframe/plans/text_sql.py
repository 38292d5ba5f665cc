"""Reference SQL (DuckDB dialect) for the text jobs, over views ``corpus_lines``
and ``lexicon_lines``."""

KEYED = r"""
keyed AS (
  SELECT file,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS line_key,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS text
  FROM corpus_lines),
toks AS (SELECT file, line_key, regexp_extract_all(text, '[A-Za-z0-9_]+') AS t FROM keyed),
raw_words AS (SELECT file, line_key, unnest(t) AS w FROM toks),
words AS (SELECT file, line_key, lower(w) AS word FROM raw_words)
"""

LEXICON = r"""
lex AS (
  SELECT regexp_extract(file, '[^/]*$') AS list, line AS word FROM lexicon_lines
  WHERE NOT starts_with(line, ';')),
classes AS (
  SELECT word, min(CASE list WHEN 'positive-words.txt' THEN 0 ELSE 1 END) AS class_id
  FROM lex WHERE list IN ('positive-words.txt', 'negative-words.txt') GROUP BY word)
"""

WORD_COUNT = f"WITH {KEYED} SELECT word, count(*) AS n FROM words GROUP BY word"

TOP_WORDS = f"WITH {KEYED} SELECT word, count(*) AS n FROM words GROUP BY word ORDER BY n DESC, word LIMIT 20"

TOKEN_TABLE = f"""
WITH {KEYED}
SELECT file, line_key, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, lower(unnest(t)) AS word FROM toks
"""

AVG_WORD_LENGTH = f"""
WITH {KEYED}
SELECT substr(w, 1, 1) AS letter, avg(length(w)) AS avg_length FROM raw_words GROUP BY letter
"""

AVG_WORD_LENGTH_FOLDED = f"""
WITH {KEYED}
SELECT lower(substr(w, 1, 1)) AS letter, avg(length(w)) AS avg_length FROM raw_words GROUP BY letter
"""

SENTIMENT_WORD_COUNT = f"""
WITH {KEYED}, {LEXICON},
counts AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT CASE coalesce(c.class_id, 2) WHEN 0 THEN 'positive' WHEN 1 THEN 'negative' ELSE 'neutral' END AS sentiment,
       counts.word, counts.n
FROM counts LEFT JOIN classes c ON c.word = counts.word
"""

SENTIMENT_SCORE = f"""
WITH s AS ({SENTIMENT_WORD_COUNT}),
c AS (SELECT count(*) FILTER (WHERE sentiment = 'positive') AS p,
             count(*) FILTER (WHERE sentiment = 'negative') AS q,
             count(*) FILTER (WHERE sentiment = 'neutral') AS z FROM s)
SELECT p AS n_positive, q AS n_negative, z AS n_neutral,
       CASE WHEN p + q > 0 THEN (p - q) / (p + q) END AS sentiment,
       CASE WHEN p + q > 0 THEN p / (p + q) END AS positivity
FROM c
"""

SENTIMENT_SCORE_WEIGHTED = f"""
WITH s AS ({SENTIMENT_WORD_COUNT}),
c AS (SELECT CAST(coalesce(sum(n) FILTER (WHERE sentiment = 'positive'), 0) AS BIGINT) AS p,
             CAST(coalesce(sum(n) FILTER (WHERE sentiment = 'negative'), 0) AS BIGINT) AS q,
             CAST(coalesce(sum(n) FILTER (WHERE sentiment = 'neutral'), 0) AS BIGINT) AS z FROM s)
SELECT p AS n_positive, q AS n_negative, z AS n_neutral,
       CASE WHEN p + q > 0 THEN (p - q) / (p + q) END AS sentiment,
       CASE WHEN p + q > 0 THEN p / (p + q) END AS positivity
FROM c
"""

SENTIMENT_BY_WORK = f"""
WITH {KEYED}, {LEXICON},
fw AS (SELECT DISTINCT file, word FROM words),
per_file AS (
  SELECT fw.file,
         count(*) FILTER (WHERE c.class_id = 0) AS p, count(*) FILTER (WHERE c.class_id = 1) AS q,
         count(*) FILTER (WHERE c.class_id IS NULL) AS z
  FROM fw LEFT JOIN classes c ON c.word = fw.word GROUP BY fw.file),
files AS (SELECT DISTINCT file FROM corpus_lines),
every AS (
  SELECT files.file, coalesce(p, 0) AS p, coalesce(q, 0) AS q, coalesce(z, 0) AS z
  FROM files LEFT JOIN per_file ON per_file.file = files.file)
SELECT file, p AS n_positive, q AS n_negative, z AS n_neutral,
       CASE WHEN p + q > 0 THEN (p - q) / (p + q) END AS sentiment,
       CASE WHEN p + q > 0 THEN p / (p + q) END AS positivity
FROM every
"""

SENTIMENT_WITH_MODIFIERS = f"""
WITH {KEYED}, {LEXICON},
mods AS (
  SELECT split_part(line, chr(9), 1) AS word, max(CAST(substr(line, strpos(line, chr(9)) + 1) AS DOUBLE)) AS weight
  FROM lexicon_lines
  WHERE regexp_extract(file, '[^/]*$') = 'modifiers.txt' AND NOT starts_with(line, ';')
    AND regexp_full_match(substr(line, strpos(line, chr(9)) + 1), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
    AND strpos(line, chr(9)) > 0
  GROUP BY 1),
lt AS (SELECT file, list_transform(t, lambda x: lower(x)) AS t FROM toks),
occ AS (SELECT file, t[i] AS word, CASE WHEN i > 1 THEN t[i - 1] END AS prev
        FROM (SELECT file, t, unnest(range(1, len(t) + 1)) AS i FROM lt)),
scored AS (
  SELECT occ.file, CASE c.class_id WHEN 0 THEN 1.0 ELSE -1.0 END * coalesce(m.weight, 1.0) AS s
  FROM occ JOIN classes c ON c.word = occ.word LEFT JOIN mods m ON m.word = occ.prev),
files AS (SELECT DISTINCT file FROM corpus_lines)
SELECT files.file, coalesce(sum(scored.s), 0.0) AS score
FROM files LEFT JOIN scored ON scored.file = files.file GROUP BY files.file
"""

WORD_PAIR_COUNT = r"""
WITH keyed AS (
  SELECT CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS text
  FROM corpus_lines),
pieces AS (
  SELECT string_split_regex(regexp_replace(text, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') AS p FROM keyed),
idx AS (SELECT p, unnest(range(1, len(p))) AS i FROM pieces)
SELECT lower(p[i]) AS word1, lower(p[i + 1]) AS word2, count(*) AS n FROM idx GROUP BY 1, 2
"""


def window_pairs_sql(distance: int = 3) -> str:
    """Ordered token pairs at most ``distance`` positions apart within a line."""
    parts = " UNION ALL ".join(
        f"SELECT lower(t[i]) AS word1, lower(t[i + {d}]) AS word2 "
        f"FROM (SELECT t, unnest(range(1, len(t) - {d} + 1)) AS i FROM toks)"
        for d in range(1, distance + 1))
    return f"WITH {KEYED}, pairs AS ({parts}) SELECT word1, word2, count(*) AS n FROM pairs GROUP BY 1, 2"


WORD_WINDOW_COUNTS = window_pairs_sql(3)

INVERTED_INDEX_LONG = f"""
WITH {KEYED}
SELECT word, regexp_extract(file, '[^/]*$') AS file, line_key, count(*) AS n FROM words GROUP BY 1, 2, 3
"""

INVERTED_INDEX = f"""
WITH {KEYED}
SELECT word, string_agg(regexp_extract(file, '[^/]*$') || '@' || line_key, ','
                        ORDER BY regexp_extract(file, '[^/]*$') || '@' || line_key) AS postings
FROM words GROUP BY word
"""

WORD_COUNT_WITHOUT_STOP_WORDS = f"""
WITH {KEYED},
stop AS (SELECT DISTINCT line AS word FROM lexicon_lines
         WHERE regexp_extract(file, '[^/]*$') = 'stop-words.txt' AND NOT starts_with(line, ';'))
SELECT word, count(*) AS n FROM words WHERE word NOT IN (SELECT word FROM stop) GROUP BY word
"""

NEXT_WORD_MODEL = f"""
WITH {KEYED},
lt AS (SELECT list_transform(t, lambda x: lower(x)) AS t FROM toks),
pairs AS (
  SELECT t[i] AS word1, t[i + 1] AS word2 FROM (SELECT t, unnest(range(1, len(t))) AS i FROM lt)),
counts AS (SELECT word1, word2, count(*) AS n FROM pairs GROUP BY word1, word2)
SELECT word1, word2, n, n / sum(n) OVER (PARTITION BY word1) AS probability,
       n / sum(n) OVER (PARTITION BY word1) / (sum(n) OVER (PARTITION BY word2) / sum(n) OVER ()) AS lift
FROM counts
"""

WORK_KEYWORDS = f"""
WITH {KEYED},
counts AS (SELECT file, word, count(*) AS n FROM words GROUP BY file, word),
weighed AS (
  SELECT file, word, n, round(n * ln((SELECT count(DISTINCT file) FROM counts) / count(*) OVER (PARTITION BY word)), 6) AS weight
  FROM counts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file ORDER BY weight DESC, word) AS rank FROM weighed)
SELECT file, CAST(rank AS INTEGER) AS rank, word, n, weight FROM ranked WHERE rank <= 10
"""
