"""Reference SQL (DuckDB dialect) for the stored graph and rank state queries."""

from .dump_sql import EXTRACTION_CTES

# Well-formed graph lines and one list per page (smallest list wins).
ADJACENCY_CTES = r"""
WITH adj AS (
    SELECT split_part(line, chr(9), 1) AS page,
           CASE WHEN substr(line, strpos(line, chr(9)) + 1) = '' THEN []::VARCHAR[]
                ELSE string_split(substr(line, strpos(line, chr(9)) + 1), ' ') END AS outlinks
    FROM outlink_lines WHERE strpos(line, chr(9)) > 1
),
graph AS (SELECT page, min(outlinks) AS outlinks FROM adj GROUP BY page),
nv AS (SELECT count(*) AS n FROM graph)
"""

# Well-formed state lines, and one state per page (smallest line wins).
STATE_CTES = r"""
WITH parts AS (
    SELECT line, strpos(line, chr(9)) > 0 AS has_tab,
           split_part(line, chr(9), 1) AS page,
           CASE WHEN strpos(line, chr(9)) > 0 THEN split_part(substr(line, strpos(line, chr(9)) + 1), chr(9), 1) END AS rank_text,
           CASE WHEN strpos(substr(line, strpos(line, chr(9)) + 1), chr(9)) > 0 AND strpos(line, chr(9)) > 0
                THEN substr(substr(line, strpos(line, chr(9)) + 1), strpos(substr(line, strpos(line, chr(9)) + 1), chr(9)) + 1) END AS links_text
    FROM rank_lines
),
good AS (
    SELECT line, page, CAST(rank_text AS DOUBLE) AS rank,
           CASE WHEN links_text IS NULL THEN NULL
                WHEN links_text = '' THEN []::VARCHAR[]
                ELSE string_split(links_text, ' ') END AS outlinks
    FROM parts
    WHERE has_tab AND page <> '' AND regexp_full_match(rank_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
state AS (
    SELECT DISTINCT page, rank, outlinks FROM good
    WHERE line IN (SELECT min(line) FROM good GROUP BY page)
),
ns AS (SELECT count(*) AS n FROM state),
contrib AS (
    SELECT s.page AS src, t.dst, s.rank / len(s.outlinks) AS share
    FROM state s, unnest(s.outlinks) AS t(dst) WHERE len(s.outlinks) > 0
),
incoming AS (SELECT dst AS page, sum(share) AS incoming FROM contrib GROUP BY dst)
"""

READ_ADJACENCY_SQL = ADJACENCY_CTES + "SELECT page, outlinks FROM adj"

READ_RANK_STATE_SQL = STATE_CTES + "SELECT page, rank, outlinks FROM good"

COUNT_PAGES_SQL = ADJACENCY_CTES + "SELECT n FROM nv"

INIT_RANK_STATE_SQL = ADJACENCY_CTES + "SELECT page, 1.0e0 / (SELECT n FROM nv) AS rank, outlinks FROM graph"

RANK_CONTRIBUTIONS_SQL = STATE_CTES + "SELECT src, dst, share FROM contrib"

INCOMING_RANK_SQL = STATE_CTES + "SELECT page, incoming FROM incoming"

ATTACH_INCOMING_SQL = STATE_CTES + """
SELECT s.page, s.outlinks, coalesce(i.incoming, 0.0e0) AS incoming
FROM state s LEFT JOIN incoming i USING (page)
"""

PAGES_ABOVE_THRESHOLD_SQL = STATE_CTES + """
SELECT page, rank FROM state WHERE rank >= 5.0e0 / (SELECT n FROM ns)
"""

_ROUND = """
    SELECT s.page, 0.85e0 * coalesce(i.inc, 0.0e0) + 0.15e0 / (SELECT n FROM ns) AS rank, s.outlinks
    FROM state s LEFT JOIN (
        SELECT t.dst, sum(p.rank / len(p.outlinks)) AS inc
        FROM {prev} p, unnest(p.outlinks) AS t(dst)
        WHERE len(p.outlinks) > 0 GROUP BY t.dst) i ON i.dst = s.page
"""

RANK_ROUND_JOB_SQL = STATE_CTES + ", r1 AS (" + _ROUND.format(prev="state") + ")\nSELECT page, rank, outlinks FROM r1"

RANK_REPORT_JOB_SQL = STATE_CTES + """
SELECT min(page) AS page, arg_min(rank, page) AS rank
FROM state WHERE rank >= 5.0e0 / (SELECT n FROM ns)
GROUP BY CAST(rank AS FLOAT)
"""

RESUME_RANKING_SQL = STATE_CTES + "".join(
    f", r{k} AS MATERIALIZED (" + _ROUND.format(prev="state" if k == 4 else f"r{k - 1}") + ")\n"
    for k in range(4, 9)
) + "SELECT page, rank FROM r8"

_STORED_ROUND = """
    SELECT g.page, 0.85e0 * coalesce(i.inc, 0.0e0) + 0.15e0 / (SELECT n FROM nv) AS rank, g.outlinks
    FROM graph g LEFT JOIN (
        SELECT t.dst, sum(p.rank / len(p.outlinks)) AS inc
        FROM {prev} p, unnest(p.outlinks) AS t(dst)
        WHERE len(p.outlinks) > 0 GROUP BY t.dst) i ON i.dst = g.page
"""

RANK_STORED_GRAPH_SQL = ADJACENCY_CTES + (
    ", s0 AS MATERIALIZED (SELECT page, 1.0e0 / (SELECT n FROM nv) AS rank, outlinks FROM graph)\n"
) + "".join(
    f", s{k} AS MATERIALIZED (" + _STORED_ROUND.format(prev=f"s{k - 1}") + ")\n" for k in range(1, 9)
) + """
SELECT CAST(1 AS INTEGER) AS iteration, page, rank FROM s1
UNION ALL SELECT CAST(8 AS INTEGER) AS iteration, page, rank FROM s8
"""

STORED_GRAPH_ISSUES_SQL = r"""
WITH kinds(kind, o) AS (VALUES ('no_tab', 1), ('empty_page', 2), ('empty_list', 3), ('repeated_line', 4), ('conflicting_lists', 5)),
counts AS (
    SELECT 'no_tab' AS kind, count(*) AS lines FROM outlink_lines WHERE strpos(line, chr(9)) = 0
    UNION ALL SELECT 'empty_page', count(*) FROM outlink_lines WHERE strpos(line, chr(9)) = 1
    UNION ALL SELECT 'empty_list', count(*) FROM outlink_lines WHERE strpos(line, chr(9)) > 1 AND strpos(line, chr(9)) = length(line)
    UNION ALL SELECT 'repeated_line', coalesce(sum(c - 1), 0) FROM (SELECT line, count(*) AS c FROM outlink_lines GROUP BY line)
    UNION ALL SELECT 'conflicting_lists', count(*) FROM (
        SELECT split_part(line, chr(9), 1) AS page FROM outlink_lines WHERE strpos(line, chr(9)) > 1
        GROUP BY 1 HAVING count(DISTINCT line) >= 2)
)
SELECT k.kind, CAST(c.lines AS BIGINT) AS lines FROM kinds k JOIN counts c USING (kind)
"""

STORED_STATE_ISSUES_SQL = STATE_CTES + r"""
, kinds(kind) AS (VALUES ('no_tab'), ('empty_page'), ('bad_rank'), ('no_links'), ('repeated_line'), ('conflicting_states'))
, counts AS (
    SELECT 'no_tab' AS kind, count(*) AS lines FROM parts WHERE NOT has_tab
    UNION ALL SELECT 'empty_page', count(*) FROM parts WHERE has_tab AND page = ''
    UNION ALL SELECT 'bad_rank', count(*) FROM parts WHERE has_tab AND page <> ''
        AND NOT coalesce(regexp_full_match(rank_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
    UNION ALL SELECT 'no_links', count(*) FROM good WHERE outlinks IS NULL
    UNION ALL SELECT 'repeated_line', coalesce(sum(c - 1), 0) FROM (SELECT line, count(*) AS c FROM rank_lines GROUP BY line)
    UNION ALL SELECT 'conflicting_states', count(*) FROM (
        SELECT page FROM good GROUP BY page HAVING count(DISTINCT line) >= 2)
)
SELECT k.kind, CAST(coalesce(c.lines, 0) AS BIGINT) AS lines FROM kinds k LEFT JOIN counts c USING (kind)
"""

GRAPH_DIFF_SQL = EXTRACTION_CTES + r"""
, dump AS (SELECT src AS page, list(dst) AS outlinks FROM edges GROUP BY src)
, adj AS (
    SELECT split_part(line, chr(9), 1) AS page,
           CASE WHEN substr(line, strpos(line, chr(9)) + 1) = '' THEN []::VARCHAR[]
                ELSE string_split(substr(line, strpos(line, chr(9)) + 1), ' ') END AS outlinks
    FROM outlink_lines WHERE strpos(line, chr(9)) > 1
)
, stored AS (SELECT page, min(outlinks) AS outlinks FROM adj GROUP BY page)
, dm AS (SELECT page, t, count(*) AS c FROM dump, unnest(outlinks) AS u(t) GROUP BY ALL)
, sm AS (SELECT page, t, count(*) AS c FROM stored, unnest(outlinks) AS u(t) GROUP BY ALL)
, diff AS (
    SELECT coalesce(dm.page, sm.page) AS page,
           sum(greatest(coalesce(dm.c, 0) - coalesce(sm.c, 0), 0)) AS added,
           sum(greatest(coalesce(sm.c, 0) - coalesce(dm.c, 0), 0)) AS removed
    FROM dm FULL JOIN sm ON dm.page = sm.page AND dm.t = sm.t GROUP BY 1
)
, all_pages AS (SELECT page FROM dump UNION SELECT page FROM stored)
SELECT p.page, p.page IN (SELECT page FROM dump) AS in_dump, p.page IN (SELECT page FROM stored) AS in_stored,
       CAST(coalesce(d.added, 0) AS BIGINT) AS added, CAST(coalesce(d.removed, 0) AS BIGINT) AS removed
FROM all_pages p LEFT JOIN diff d USING (page)
"""


def _positions(table: str) -> str:
    """The pages of a report with their ranks and positions, as a subquery."""
    return f"""(
    SELECT page, rank, row_number() OVER (ORDER BY rank DESC, page) AS position
    FROM (SELECT split_part(min(line), chr(9), 1) AS page, CAST(split_part(min(line), chr(9), 2) AS DOUBLE) AS rank
          FROM {table}
          WHERE regexp_matches(line, '^[^\\t]+\\t[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?(\\t|$)')
          GROUP BY split_part(line, chr(9), 1)))"""


REPORT_LINES_DIFF_SQL = f"""
SELECT page, o.rank AS old_rank, n.rank AS new_rank, o.position AS old_position, n.position AS new_position,
       o.position - n.position AS position_change
FROM {_positions('old_report_lines')} o FULL JOIN {_positions('new_report_lines')} n USING (page)
"""
