"""Reference SQL (DuckDB dialect) for the jobs of :mod:`linkgraph.plans.reader_queries`."""

from .dump_rank_sql import MICRO, RANKED

SEARCH_INDEX_SQL = RANKED + f"""
, placed AS (SELECT page, row_number() OVER (ORDER BY {MICRO} DESC, page) AS position FROM r8),
""" + r"""texts AS (SELECT DISTINCT page, page AS text FROM articles UNION ALL SELECT page, body FROM articles),
plain AS (SELECT page, replace(replace(replace(replace(text, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS text FROM texts),
words AS (SELECT page, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM plain),
counts AS (SELECT word, page, count(*) AS occurrences FROM words GROUP BY word, page)
SELECT word, page, occurrences, row_number() OVER (PARTITION BY word ORDER BY position NULLS LAST, page) AS position
FROM counts LEFT JOIN placed USING (page)
"""
