"""Reference SQL (DuckDB dialect) for the edit-stream queries."""

from .dump_rank_sql import rounds_ctes
from .dump_sql import EXTRACTION_CTES

# One row per event: the copy received first, then the smallest rev_id.
DEDUPE_CTES = r"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY edit_id ORDER BY received_ts, rev_id) AS rn
    FROM page_edits
),
ev AS (
    SELECT edit_id, page_id, ns, title, rev_id, parent_id, action, rev_ts, received_ts,
           contributor, comment, is_minor, text
    FROM ranked WHERE rn = 1
)
"""

# Accepted links of a text, as a list (same rules as the dump extraction).
LINKS_OF = r"""
list_filter(
  list_transform(
    list_filter(
      regexp_extract_all(coalesce({t}, ''), '\[[^\n\r\x{{85}}\x{{2028}}\x{{2029}}]+?\]'),
      lambda tok: (length(tok) + len(regexp_extract_all(tok, '[\x{{10000}}-\x{{10FFFF}}]')))
                 BETWEEN (CASE WHEN starts_with(tok, '[[') THEN 4 ELSE 3 END) AND 100
             AND substring(tok, CASE WHEN starts_with(tok, '[[') THEN 3 ELSE 2 END, 1)
                 NOT IN ('.', '-', '&', '#', ',', '{{', '''')
             AND NOT contains(tok, '&') AND NOT contains(tok, ',') AND NOT contains(tok, ':')),
    lambda tok: regexp_replace(
        substring(tok, CASE WHEN starts_with(tok, '[[') THEN 3 ELSE 2 END,
            greatest(CASE WHEN strpos(tok, '#') - 1 > 0 THEN strpos(tok, '#') - 1
                          WHEN strpos(tok, '|') - 1 > 0 THEN strpos(tok, '|') - 1
                          ELSE strpos(tok, ']') - 1 END
                     - CASE WHEN starts_with(tok, '[[') THEN 2 ELSE 1 END, 0)),
        '[ \t\n\x0B\f\r]', '_', 'g')),
  lambda d: d <> '')
"""

DEDUPE_PAGE_EDITS_SQL = DEDUPE_CTES + "SELECT * FROM ev"

CURRENT_PAGE_REVISIONS_SQL = DEDUPE_CTES + """
, latest AS (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY rev_ts DESC, rev_id DESC) AS rn2 FROM ev
)
SELECT page_id, ns, title, rev_id, rev_ts, text FROM latest WHERE rn2 = 1 AND action <> 'delete'
"""

_KEYED = r"""
, keyed AS (
    SELECT *, replace(regexp_replace(title, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), ' ', '_') AS page
    FROM ev WHERE ns = 0
),
art AS (SELECT * FROM keyed WHERE page <> '' AND NOT contains(page, ':')),
latest_key AS (
    SELECT *, row_number() OVER (PARTITION BY page ORDER BY rev_ts DESC, rev_id DESC) AS rk FROM art
),
edit_lists AS (
    SELECT page, CASE WHEN action = 'delete' THEN []::VARCHAR[]
                      ELSE list_sort(""" + LINKS_OF.format(t="text") + """) END AS outlinks
    FROM latest_key WHERE rk = 1
)
"""

EDIT_LINK_GRAPH_SQL = DEDUPE_CTES + _KEYED + "SELECT page, outlinks FROM edit_lists WHERE len(outlinks) > 0"

REFRESH_DUMP_GRAPH_SQL = EXTRACTION_CTES + r"""
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY edit_id ORDER BY received_ts, rev_id) AS rn
    FROM page_edits
),
ev AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
""" + _KEYED + """
, dump AS (SELECT src AS page, list_sort(list(dst)) AS outlinks FROM edges GROUP BY src)
, merged AS (
    SELECT coalesce(e.page, d.page) AS page, CASE WHEN e.page IS NOT NULL THEN e.outlinks ELSE d.outlinks END AS outlinks
    FROM dump d FULL JOIN edit_lists e ON e.page = d.page
)
SELECT page, outlinks FROM merged WHERE len(outlinks) > 0
"""

RANK_REFRESHED_GRAPH_SQL = (
    REFRESH_DUMP_GRAPH_SQL.replace(
        "SELECT page, outlinks FROM merged WHERE len(outlinks) > 0",
        ", refreshed_edges AS (SELECT m.page AS src, u.dst FROM merged m, unnest(m.outlinks) AS u(dst))",
    )
    + rounds_ctes(8, edges="refreshed_edges")
    + "SELECT page, rank FROM r8"
)

LATE_EDIT_REPORT_SQL = DEDUPE_CTES + """
SELECT a.edit_id, a.page_id, a.rev_ts, a.received_ts,
       CAST(floor(epoch_us(a.received_ts) / 1e6 - epoch_us(a.rev_ts) / 1e6) AS BIGINT) AS delay_seconds,
       EXISTS (SELECT 1 FROM ev b WHERE b.page_id = a.page_id
               AND (b.rev_ts > a.rev_ts OR (b.rev_ts = a.rev_ts AND b.rev_id > a.rev_id))
               AND b.received_ts < a.received_ts) AS superseded
FROM ev a
WHERE epoch_us(a.received_ts) - epoch_us(a.rev_ts) > CAST(3600000000 AS BIGINT)
"""

EDIT_LINK_CHURN_SQL = DEDUPE_CTES + """
, arts AS (
    SELECT edit_id, page_id, rev_ts, rev_id,
           CASE WHEN action = 'delete' THEN []::VARCHAR[] ELSE """ + LINKS_OF.format(t="text") + """ END AS links
    FROM ev WHERE ns = 0
),
seq AS (
    SELECT *, lag(edit_id) OVER (PARTITION BY page_id ORDER BY rev_ts, rev_id, edit_id) AS prev_id FROM arts
),
cur AS (SELECT s.edit_id, u.t, count(*) AS c FROM seq s, unnest(s.links) AS u(t) GROUP BY ALL),
prv AS (SELECT s.edit_id, u.t, count(*) AS c FROM seq s JOIN arts p ON p.edit_id = s.prev_id, unnest(p.links) AS u(t) GROUP BY ALL),
d AS (
    SELECT coalesce(cur.edit_id, prv.edit_id) AS edit_id,
           sum(greatest(coalesce(cur.c, 0) - coalesce(prv.c, 0), 0)) AS added,
           sum(greatest(coalesce(prv.c, 0) - coalesce(cur.c, 0), 0)) AS removed
    FROM cur FULL JOIN prv ON cur.edit_id = prv.edit_id AND cur.t = prv.t GROUP BY 1
)
SELECT s.edit_id, s.page_id, s.rev_ts, CAST(coalesce(d.added, 0) AS BIGINT) AS added,
       CAST(coalesce(d.removed, 0) AS BIGINT) AS removed
FROM seq s LEFT JOIN d USING (edit_id)
"""

EDITS_PER_PAGE_SQL = DEDUPE_CTES + """
SELECT page_id, count(*) AS events, count(*) FILTER (WHERE action = 'delete') AS deletes,
       min(rev_ts) AS first_ts, max(rev_ts) AS last_ts, count(DISTINCT title) AS titles
FROM ev GROUP BY page_id
"""

_DECODED = "replace(replace(replace(replace({}, '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&amp;', '&')"

REFRESH_PAGE_STORE_SQL = EXTRACTION_CTES + r"""
, ev AS (SELECT * FROM page_edits QUALIFY row_number() OVER (PARTITION BY edit_id ORDER BY received_ts, rev_id) = 1),
fields AS (
    SELECT record, CASE WHEN contains(record, '<revision>') THEN substring(record, strpos(record, '<revision>')) ELSE '' END AS revision,
           regexp_extract(record, '(?s)<title>(.*?)</title>', 1) AS title,
           CASE WHEN strpos(record, '<text') = 0 OR ends_with(regexp_extract(record, '(?s)<text([^>]*)>', 1), '/') THEN ''
                ELSE regexp_extract(record, '(?s)<text[^>]*>(.*?)</text', 1) END AS body
    FROM records
),
stored AS (
    SELECT try_cast(regexp_extract(record, '(?s)<id>(.*?)</id>', 1) AS BIGINT) AS page_id,
           try_cast(regexp_extract(record, '(?s)<ns>(.*?)</ns>', 1) AS INTEGER) AS ns, """ + _DECODED.format("title") + r""" AS title,
           try_cast(regexp_extract(revision, '(?s)<id>(.*?)</id>', 1) AS BIGINT) AS rev_id,
           try_cast(replace(regexp_extract(revision, '(?s)<timestamp>(.*?)</timestamp>', 1), 'Z', '') AS TIMESTAMP) AS rev_ts, """ + _DECODED.format("body") + r""" AS text
    FROM fields WHERE title <> ''
),
all_rows AS (
    SELECT *, 'dump' AS action FROM stored WHERE page_id + ns + rev_id IS NOT NULL AND rev_ts IS NOT NULL
    UNION ALL SELECT page_id, ns, title, rev_id, CAST(rev_ts AS TIMESTAMP), text, action FROM ev
),
latest AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY rev_ts DESC, rev_id DESC) AS k FROM all_rows)
SELECT page_id, ns, title, rev_id, rev_ts, text FROM latest WHERE k = 1 AND action <> 'delete'
"""

# Every state of a page's links has a number; unbroken runs of numbers are one row.
LINK_HISTORY_SQL = REFRESH_DUMP_GRAPH_SQL.replace("SELECT page, outlinks FROM merged WHERE len(outlinks) > 0", "") + """
, moments AS (
    SELECT page, rev_ts, CASE WHEN action = 'delete' THEN []::VARCHAR[] ELSE """ + LINKS_OF.format(t="text") + """ END AS links
    FROM art WHERE rev_ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY page, rev_ts ORDER BY rev_id DESC) = 1
),
states AS (
    SELECT page, row_number() OVER (PARTITION BY page ORDER BY rev_ts) AS k, rev_ts, links FROM moments
    UNION ALL SELECT page, 0, NULL, outlinks FROM dump
),
present AS (SELECT DISTINCT s.page, s.k, u.target FROM states s, unnest(s.links) AS u(target)),
runs AS (SELECT *, k - row_number() OVER (PARTITION BY page, target ORDER BY k) AS run FROM present),
spans AS (SELECT page, target, min(k) AS first, max(k) AS last FROM runs GROUP BY page, target, run)
SELECT x.page, x.target, a.rev_ts AS valid_from, b.rev_ts AS valid_to
FROM spans x LEFT JOIN states a ON a.page = x.page AND a.k = x.first LEFT JOIN states b ON b.page = x.page AND b.k = x.last + 1
"""
