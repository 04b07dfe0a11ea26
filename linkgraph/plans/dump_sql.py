"""Reference SQL (DuckDB dialect) for the dump queries, used by the tests.

Each constant is a complete query over the table ``dump_chunks``. They share
one chain of common table expressions that rebuilds each dump file as a single
string and applies the extraction rules with DuckDB's RE2 regexes; it is an
independent statement of the rules, not the distributed Spark plan. Regex
classes are spelled out because RE2's ``.`` and ``\\s`` differ from Java's.
"""

# Files rebuilt from chunks, then records, pages, articles, tokens and edges.
EXTRACTION_CTES = r"""
WITH files AS (
    SELECT dump_file, string_agg(chunk, '' ORDER BY chunk_no) AS text
    FROM dump_chunks GROUP BY dump_file
),
pieces AS (
    SELECT f.dump_file, p.piece, p.i
    FROM files f, unnest(string_split(f.text, '<page>')) WITH ORDINALITY AS p(piece, i)
),
records AS (
    SELECT dump_file, '<page>' || split_part(piece, '</page>', 1) || '</page>' AS record
    FROM pieces WHERE i > 1 AND contains(piece, '</page>')
),
pages AS (
    SELECT dump_file,
           regexp_extract(record, '(?s)<title>(.*?)</title>', 1) AS title,
           CASE WHEN strpos(record, '<text') = 0 THEN ''
                WHEN ends_with(regexp_extract(record, '(?s)<text([^>]*)>', 1), '/') THEN ''
                ELSE regexp_extract(record, '(?s)<text[^>]*>(.*?)</text', 1) END AS body
    FROM records
),
parsed AS (SELECT * FROM pages WHERE title <> ''),
articles AS (
    SELECT dump_file, title, replace(title, ' ', '_') AS page, body
    FROM parsed WHERE NOT contains(title, ':')
),
tokens AS (
    SELECT a.dump_file, a.page AS src, CAST(t.pos AS INTEGER) AS pos, t.token
    FROM articles a,
         unnest(regexp_extract_all(a.body, '\[[^\n\r\x{85}\x{2028}\x{2029}]+?\]'))
             WITH ORDINALITY AS t(token, pos)
),
measured AS (
    SELECT *,
           CASE WHEN starts_with(token, '[[') THEN 2 ELSE 1 END AS open,
           length(token) + len(regexp_extract_all(token, '[\x{10000}-\x{10FFFF}]')) AS u16
    FROM tokens
),
judged AS (
    SELECT *,
           CASE WHEN u16 < open + 2 OR u16 > 100 THEN 'length'
                WHEN substring(token, open + 1, 1) IN ('.', '-', '&', '#', ',', '{', '''') THEN 'first_char'
                WHEN contains(token, '&') OR contains(token, ',') OR contains(token, ':') THEN 'forbidden_char'
                ELSE NULL END AS rejected,
           regexp_replace(
               substring(token, open + 1,
                   greatest(CASE WHEN strpos(token, '#') - 1 > 0 THEN strpos(token, '#') - 1
                                 WHEN strpos(token, '|') - 1 > 0 THEN strpos(token, '|') - 1
                                 ELSE strpos(token, ']') - 1 END - open, 0)),
               '[ \t\n\x0B\f\r]', '_', 'g') AS target
    FROM measured
),
kept AS (SELECT dump_file, src, pos, token, target FROM judged WHERE rejected IS NULL),
edges AS (SELECT dump_file, src, target AS dst FROM kept WHERE target <> '')
"""

READ_TAGGED_RECORDS_SQL = EXTRACTION_CTES + "SELECT dump_file, record FROM records"

PARSE_PAGES_SQL = EXTRACTION_CTES + "SELECT title, body FROM parsed"

FILTER_ARTICLES_SQL = EXTRACTION_CTES + "SELECT title, body FROM articles"

NORMALIZE_TITLES_SQL = EXTRACTION_CTES + "SELECT page, body FROM articles"

LINK_TOKENS_SQL = EXTRACTION_CTES + "SELECT src, pos, token FROM tokens"

FILTER_LINKS_SQL = EXTRACTION_CTES + "SELECT src, pos, token FROM kept"

EXTRACT_LINKS_SQL = EXTRACTION_CTES + "SELECT src, dst FROM edges"

BUILD_OUTLINK_GRAPH_SQL = EXTRACTION_CTES + """
SELECT src AS page, list_sort(list(dst)) AS outlinks FROM edges GROUP BY src
"""

NAMESPACE_COUNTS_SQL = EXTRACTION_CTES + """
SELECT split_part(title, ':', 1) AS prefix, count(*) AS pages
FROM parsed WHERE contains(title, ':') GROUP BY 1
"""

REJECTED_LINK_COUNTS_SQL = EXTRACTION_CTES + """
, reasons(reason) AS (VALUES ('length'), ('first_char'), ('forbidden_char'), ('empty_target'), ('accepted'))
, verdicts AS (
    SELECT coalesce(rejected, CASE WHEN target = '' THEN 'empty_target' ELSE 'accepted' END) AS reason
    FROM judged
)
SELECT r.reason, CAST(count(v.reason) AS BIGINT) AS tokens
FROM reasons r LEFT JOIN verdicts v ON v.reason = r.reason GROUP BY r.reason
"""

OUT_DEGREES_SQL = EXTRACTION_CTES + """
SELECT src AS page, count(*) AS out_degree FROM edges GROUP BY src
"""

IN_DEGREES_SQL = EXTRACTION_CTES + """
, v AS (SELECT DISTINCT src AS page FROM edges)
SELECT v.page, CAST(count(e.dst) AS BIGINT) AS in_links, CAST(count(DISTINCT e.src) AS BIGINT) AS in_sources
FROM v LEFT JOIN edges e ON e.dst = v.page GROUP BY v.page
"""

KEEP_KNOWN_TARGETS_SQL = EXTRACTION_CTES + """
SELECT src, dst FROM edges WHERE dst IN (SELECT src FROM edges)
"""

RED_LINKS_SQL = EXTRACTION_CTES + """
SELECT dst AS page, count(*) AS links, count(DISTINCT src) AS sources
FROM edges WHERE dst NOT IN (SELECT src FROM edges) GROUP BY dst
"""

ORPHAN_PAGES_SQL = EXTRACTION_CTES + """
SELECT src AS page, count(*) AS out_degree FROM edges
WHERE src NOT IN (SELECT dst FROM edges) GROUP BY src
"""

REPEATED_LINKS_SQL = EXTRACTION_CTES + """
SELECT src, dst, count(*) AS links, src = dst AS is_self FROM edges
GROUP BY src, dst HAVING count(*) >= 2 OR src = dst
"""

RECIPROCAL_LINKS_SQL = EXTRACTION_CTES + """
, pairs AS (SELECT src, dst, count(*) AS m FROM edges WHERE src <> dst GROUP BY src, dst)
SELECT a.src AS page_a, a.dst AS page_b, a.m AS links_ab, b.m AS links_ba
FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""

MOST_LINKED_PAGES_SQL = EXTRACTION_CTES + """
, counts AS (SELECT dst AS page, count(*) AS links FROM edges GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY links DESC, page) AS BIGINT) AS position, page, links,
       page IN (SELECT src FROM edges) AS is_vertex
FROM counts ORDER BY links DESC, page LIMIT 100
"""

GRAPH_SUMMARY_SQL = EXTRACTION_CTES + """
, pairs AS (SELECT src, dst, count(*) AS m FROM edges GROUP BY src, dst)
SELECT (SELECT count(*) FROM records) AS records,
       (SELECT count(*) FROM parsed) AS pages,
       (SELECT count(*) FROM articles) AS articles,
       (SELECT count(*) FROM tokens) AS tokens,
       (SELECT count(*) FROM edges) AS edges,
       (SELECT count(DISTINCT src) FROM edges) AS vertices,
       (SELECT count(DISTINCT dst) FROM edges) AS distinct_targets,
       (SELECT CAST(sum(m) - count(*) AS BIGINT) FROM pairs) AS repeat_edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_links,
       (SELECT count(*) FROM edges WHERE dst NOT IN (SELECT src FROM edges)) AS edges_to_non_vertices
"""

MERGED_TITLES_SQL = EXTRACTION_CTES + """
, keyed AS (SELECT page, count(*) AS records, count(DISTINCT title) AS titles FROM articles GROUP BY page)
SELECT k.page, k.records, k.titles,
       (SELECT count(*) FROM edges e WHERE e.src = k.page) AS edges
FROM keyed k WHERE k.records >= 2
"""

DUMP_FILE_STATS_SQL = EXTRACTION_CTES + """
SELECT f.dump_file,
       (SELECT count(*) FROM records r WHERE r.dump_file = f.dump_file) AS records,
       (SELECT count(*) FROM articles a WHERE a.dump_file = f.dump_file) AS articles,
       (SELECT count(*) FROM tokens t WHERE t.dump_file = f.dump_file) AS tokens,
       (SELECT count(*) FROM edges e WHERE e.dump_file = f.dump_file) AS edges
FROM files f
"""

DUMP_RECORD_ISSUES_SQL = EXTRACTION_CTES + """
, last_piece AS (
    SELECT dump_file, NOT contains(piece, '</page>') AS cut_off FROM pieces p
    WHERE i > 1 AND i = (SELECT max(i) FROM pieces q WHERE q.dump_file = p.dump_file)
)
SELECT f.dump_file,
       (SELECT count(*) FROM records r WHERE r.dump_file = f.dump_file) AS records,
       (SELECT count(*) FROM records r WHERE r.dump_file = f.dump_file
           AND regexp_extract(record, '(?s)<title>(.*?)</title>', 1) = '') AS no_title,
       (SELECT count(*) FROM records r WHERE r.dump_file = f.dump_file AND strpos(record, '<text') > 0
           AND ends_with(regexp_extract(record, '(?s)<text([^>]*)>', 1), '/')) AS self_closing_text,
       (SELECT count(*) FROM records r WHERE r.dump_file = f.dump_file
           AND len(string_split(record, '<text')) > 2) AS extra_text,
       coalesce((SELECT any_value(cut_off) FROM last_piece l WHERE l.dump_file = f.dump_file), false) AS cut_off
FROM files f
"""

LINK_TEXT_DICTIONARY_SQL = EXTRACTION_CTES + r"""
, shown AS (
    SELECT target AS page,
           CASE WHEN contains(token, '|') THEN substr(left(token, -1), strpos(token, '|') + 1)
                ELSE split_part(regexp_replace(left(token, -1), '^\[\[?', ''), '#', 1) END AS text
    FROM kept WHERE target <> ''
),
phrases AS (SELECT page, lower(trim(regexp_replace(text, '[ \t\n\x0B\f\r_]+', ' ', 'g'))) AS phrase FROM shown)
SELECT phrase, page, count(*) AS links, count(*) / sum(count(*)) OVER (PARTITION BY phrase) AS share
FROM phrases WHERE phrase <> '' GROUP BY phrase, page
"""

RELATED_PAGES_SQL = EXTRACTION_CTES + """
, links AS (SELECT DISTINCT dst AS page, src AS by FROM edges WHERE src <> dst AND dst IN (SELECT src FROM edges)),
sizes AS (SELECT page, count(*) AS n FROM links GROUP BY page),
shared AS (SELECT a.page AS page, b.page AS related, count(*) AS shared
           FROM links a JOIN links b ON a.by = b.by AND a.page <> b.page GROUP BY a.page, b.page),
scored AS (SELECT s.*, s.shared / (x.n + y.n - s.shared) AS score
           FROM shared s JOIN sizes x ON x.page = s.page JOIN sizes y ON y.page = s.related),
placed AS (SELECT *, row_number() OVER (PARTITION BY page ORDER BY score DESC, shared DESC, related) AS position FROM scored)
SELECT page, position, related, shared, score FROM placed WHERE position <= 10
"""

NAVIGATION_REGIONS_SQL = EXTRACTION_CTES.replace("WITH ", "WITH RECURSIVE ", 1) + """,
known AS MATERIALIZED (SELECT DISTINCT src, dst FROM edges WHERE dst IN (SELECT src FROM edges)),
reach AS (SELECT DISTINCT src AS a, src AS b FROM edges UNION SELECT r.a, k.dst FROM reach r JOIN known k ON k.src = r.b),
parts AS (SELECT x.a AS page, min(x.b) AS part FROM reach x JOIN reach y ON x.a = y.b AND x.b = y.a GROUP BY x.a),
sizes AS (SELECT part, count(*) AS pages FROM parts GROUP BY part),
core AS (SELECT part FROM sizes ORDER BY pages DESC, part LIMIT 1)
SELECT page, part, pages,
       CASE WHEN part = (FROM core) THEN 'core'
            WHEN page IN (SELECT a FROM reach WHERE b = (FROM core)) THEN 'in'
            WHEN page IN (SELECT b FROM reach WHERE a = (FROM core)) THEN 'out' ELSE 'apart' END AS region
FROM parts JOIN sizes USING (part)
"""


def _hub_rounds(rounds: int) -> str:
    """CTEs ``a1, h1`` ... with every vertex's scores after each round."""
    step = """,
{new} AS MATERIALIZED (
    SELECT page, coalesce(s / nullif(sqrt(sum(s * s) OVER ()), 0), 0) AS score
    FROM (SELECT v.page, coalesce(sum(o.score), 0) AS s
          FROM h0 v LEFT JOIN edges e ON e.{to} = v.page LEFT JOIN {old} o ON o.page = e.{end} GROUP BY v.page))"""
    return "".join(
        step.format(new=f"a{k}", old=f"h{k - 1}", to="dst", end="src") + step.format(new=f"h{k}", old=f"a{k}", to="src", end="dst")
        for k in range(1, rounds + 1)
    )


HUBS_AND_AUTHORITIES_SQL = EXTRACTION_CTES + """,
h0 AS (SELECT DISTINCT src AS page, 1.0e0 AS score FROM edges)""" + _hub_rounds(8) + """
SELECT page, a8.score AS authority, h8.score AS hub FROM a8 JOIN h8 USING (page)
"""
