"""Reference SQL (DuckDB dialect) for the ranking queries over the dump graph.

The rounds are unrolled as materialized common table expressions ``r0`` ...
``rK``, each computed from the previous one exactly as the rank formula states:
``d * sum over link occurrences of rank(u) / deg(u) + (1 - d) / N``.
"""

from .dump_sql import EXTRACTION_CTES


def rounds_ctes(rounds: int, damping: float = 0.85, edges: str = "edges") -> str:
    """CTEs ``deg``, ``nv``, ``r0`` .. ``r<rounds>`` over the edge CTE named ``edges``."""
    teleport = f"({1.0 - damping!r}e0 / (SELECT n FROM nv))"
    parts = [
        f", deg AS (SELECT src, count(*) AS deg FROM {edges} GROUP BY src)",
        ", nv AS (SELECT count(*) AS n FROM deg)",
        ", r0 AS MATERIALIZED (SELECT src AS page, 1.0e0 / (SELECT n FROM nv) AS rank FROM deg)",
    ]
    for k in range(1, rounds + 1):
        parts.append(
            f""", r{k} AS MATERIALIZED (
    SELECT v.src AS page, {damping!r}e0 * coalesce(i.inc, 0.0e0) + {teleport} AS rank
    FROM deg v LEFT JOIN (
        SELECT e.dst, sum(r.rank / d.deg) AS inc
        FROM {edges} e JOIN deg d ON d.src = e.src JOIN r{k - 1} r ON r.page = e.src
        GROUP BY e.dst) i ON i.dst = v.src)"""
        )
    return "\n".join(parts) + "\n"


RANKED = EXTRACTION_CTES + rounds_ctes(8)

RANK_ITERATE_SQL = RANKED + """
SELECT r.page, r.rank, (SELECT list_sort(list(dst)) FROM edges e WHERE e.src = r.page) AS outlinks
FROM r8 r
"""

RANK_SNAPSHOTS_SQL = RANKED + "\n".join(
    ("SELECT " if k == 0 else "UNION ALL SELECT ") + f"CAST({k} AS INTEGER) AS iteration, page, rank FROM r{k}"
    for k in range(9)
)

RANK_TOTALS_SQL = RANKED + "\n".join(
    ("SELECT " if k == 0 else "UNION ALL SELECT ")
    + f"CAST({k} AS INTEGER) AS iteration, (SELECT n FROM nv) AS n, sum(rank) AS total FROM r{k}"
    for k in range(9)
) + "\n"

RANK_CHANGES_SQL = RANKED + """
SELECT a.page, a.rank AS rank_round1, b.rank AS rank_round8, b.rank - a.rank AS change
FROM r1 a JOIN r8 b USING (page)
"""

REPORT_CHURN_SQL = RANKED + """
SELECT a.page, a.rank >= 5.0e0 / (SELECT n FROM nv) AS in_round1,
       b.rank >= 5.0e0 / (SELECT n FROM nv) AS in_round8,
       a.rank AS rank_round1, b.rank AS rank_round8
FROM r1 a JOIN r8 b USING (page)
WHERE a.rank >= 5.0e0 / (SELECT n FROM nv) OR b.rank >= 5.0e0 / (SELECT n FROM nv)
"""

RANK_CONVERGENCE_SQL = RANKED + "\n".join(
    ("SELECT " if k == 1 else "UNION ALL SELECT ")
    + f"CAST({k} AS INTEGER) AS iteration, max(abs(b.rank - a.rank)) AS max_change, "
    + f"sum(abs(b.rank - a.rank)) AS total_change FROM r{k} b JOIN r{k - 1} a USING (page)"
    for k in range(1, 9)
) + "\n"

MICRO = "CAST(floor(rank * (SELECT n FROM nv) * 1e6 + 0.50007e0) AS BIGINT)"

RANK_POSITIONS_SQL = RANKED + f"""
, keyed AS (SELECT page, rank, {MICRO} AS rank_micro FROM r8)
SELECT CAST(row_number() OVER (ORDER BY rank_micro DESC, page) AS BIGINT) AS position,
       page, rank, rank_micro
FROM keyed
"""

TOP_RANKED_PAGES_SQL = RANKED + f"""
, keyed AS (SELECT page, rank, {MICRO} AS rank_micro FROM r8)
SELECT CAST(row_number() OVER (ORDER BY rank_micro DESC, page) AS BIGINT) AS position, page, rank
FROM keyed ORDER BY rank_micro DESC, page LIMIT 100
"""

LOST_RANK_BY_TARGET_SQL = RANKED + """
SELECT e.dst AS page, sum(r.rank / d.deg) AS lost
FROM edges e JOIN deg d ON d.src = e.src JOIN r7 r ON r.page = e.src
WHERE e.dst NOT IN (SELECT src FROM deg)
GROUP BY e.dst
"""

RANK_WIKI_DUMP_SQL = RANKED + """
, passed AS (
    SELECT 1 AS iteration, page, rank FROM r1 WHERE rank >= 5.0e0 / (SELECT n FROM nv)
    UNION ALL
    SELECT 8 AS iteration, page, rank FROM r8 WHERE rank >= 5.0e0 / (SELECT n FROM nv)
)
SELECT CAST(iteration AS INTEGER) AS iteration, min(page) AS page, arg_min(rank, page) AS rank
FROM passed GROUP BY iteration, CAST(rank AS FLOAT)
"""

RANK_DUMP_CUSTOM_PARAMS_SQL = EXTRACTION_CTES + rounds_ctes(12, 0.9) + """
, passed AS (
    SELECT 4 AS iteration, page, rank FROM r4 WHERE rank >= 2.5e0 / (SELECT n FROM nv)
    UNION ALL
    SELECT 12 AS iteration, page, rank FROM r12 WHERE rank >= 2.5e0 / (SELECT n FROM nv)
)
SELECT CAST(iteration AS INTEGER) AS iteration, min(page) AS page, arg_min(rank, page) AS rank
FROM passed GROUP BY iteration, CAST(rank AS FLOAT)
"""
