"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

A stream's final result does not depend on batch boundaries, so it equals a
batch query over all events.
"""

from ..plans.dump_rank_sql import rounds_ctes
from ..plans.edit_sql import CURRENT_PAGE_REVISIONS_SQL, DEDUPE_CTES, EDIT_LINK_GRAPH_SQL, _KEYED

STREAM_CURRENT_REVISIONS_SQL = CURRENT_PAGE_REVISIONS_SQL

STREAM_EDIT_LINK_GRAPH_SQL = EDIT_LINK_GRAPH_SQL

STREAM_RANK_ON_EDITS_SQL = (
    DEDUPE_CTES
    + _KEYED
    + ", graph_edges AS (SELECT l.page AS src, u.dst FROM edit_lists l, unnest(l.outlinks) AS u(dst))\n"
    + rounds_ctes(8, edges="graph_edges")
    + "SELECT page, rank FROM r8"
)

STREAM_HOURLY_EDIT_COUNTS_SQL = DEDUPE_CTES + """
SELECT time_bucket(INTERVAL 1 HOUR, rev_ts) AS window_start, ns,
       count(*) AS events, count(DISTINCT page_id) AS pages, count(DISTINCT contributor) AS contributors
FROM ev GROUP BY 1, 2
"""

STREAM_EDIT_BURSTS_SQL = DEDUPE_CTES + """
, pauses AS (
    SELECT *, coalesce(rev_ts - lag(rev_ts) OVER (PARTITION BY page_id ORDER BY rev_ts) > INTERVAL 1 HOUR, true) AS starts
    FROM ev WHERE rev_ts IS NOT NULL
), numbered AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY page_id ORDER BY rev_ts) AS burst FROM pauses
)
SELECT page_id, min(rev_ts) AS start_ts, max(rev_ts) AS end_ts, count(*) AS edits, count(DISTINCT contributor) AS contributors
FROM numbered GROUP BY page_id, burst
"""
