"""Queries over the stored outlink graph (``outlink_lines``) and rank state (``rank_lines``).

Job-style queries write their outputs (count file, states, reports, quarantined
lines) to a fresh folder under the session's checkpoint folder, as a run would,
and return the computed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as G
from ..operators import rank as R
from ..operators import report as O
from ..session import checkpoint_dir, scratch_path
from ..sinks import text as S
from ..sources import stored as ST
from . import stored_jobs as J
from . import tables as T


def read_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Each well-formed graph line split into its page and its targets.

    Lines without a tab or with an empty page are stored, with their text and
    reason, in a quarantine folder under the checkpoint folder.
    """
    lines = T.outlink_lines(spark, folder)
    S.write_quarantine(ST.adjacency_issues(lines), scratch_path(spark, "adjacency-quarantine"))
    return ST.adjacency_from_lines(lines)


def read_rank_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each well-formed state line as page, rank and optional targets.

    Malformed lines are stored, with their text and reason, in a quarantine
    folder under the checkpoint folder.
    """
    lines = T.rank_lines(spark, folder)
    S.write_quarantine(ST.state_issues(lines), scratch_path(spark, "state-quarantine"))
    return ST.state_from_lines(lines)


def count_pages(spark: SparkSession, folder: str) -> DataFrame:
    """N of the stored graph, after writing the count file."""
    out = scratch_path(spark, "count")
    n = J.count_pages(spark, T.outlink_lines(spark, folder), f"{out}/n", f"{out}/quarantine")
    return spark.createDataFrame([(n,)], "n bigint")


def init_rank_state(spark: SparkSession, folder: str) -> DataFrame:
    """Round-0 state of the stored graph: rank 1/N and one link list per page."""
    out = scratch_path(spark, "init")
    state, _ = J.init_state(spark, T.outlink_lines(spark, folder), f"{out}/run0", f"{out}/quarantine")
    return state


def _state(spark: SparkSession, folder: str) -> DataFrame:
    return J.state_from_lines(T.rank_lines(spark, folder))


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """The shares one round sends: rank split evenly over each link occurrence."""
    st = _state(spark, folder).filter(F.size(F.coalesce("outlinks", F.array())) > 0)
    return st.select(
        F.col("page").alias("src"),
        F.explode("outlinks").alias("dst"),
        (F.col("rank") / F.size("outlinks")).alias("share"),
    )


def incoming_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of shares arriving at each target, pages or not."""
    return rank_contributions(spark, folder).groupBy(F.col("dst").alias("page")).agg(
        F.sum("share").alias("incoming")
    )


def attach_incoming(spark: SparkSession, folder: str) -> DataFrame:
    """Every state page with its link list and incoming share (0.0 when none)."""
    return R.attach_incoming(_state(spark, folder), incoming_rank(spark, folder))


def pages_above_threshold(spark: SparkSession, folder: str, factor: float = O.DEFAULT_FACTOR) -> DataFrame:
    """Every state page with rank >= factor / N, ties kept."""
    checkpoint_dir(spark)
    st = _state(spark, folder).checkpoint(eager=True)
    n = st.count()
    return O.filter_by_rank(st, n, factor)


def rank_round_job(spark: SparkSession, folder: str) -> DataFrame:
    """One ranking round over the stored state, stored as the next state."""
    out = scratch_path(spark, "round")
    return J.round_job(spark, T.rank_lines(spark, folder), f"{out}/next", f"{out}/quarantine")


def rank_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The published report of the stored state."""
    out = scratch_path(spark, "report")
    return J.report_job(spark, T.rank_lines(spark, folder), f"{out}/report", f"{out}/quarantine")


def resume_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Finish rounds 4 to 8 from the stored round-3 state."""
    out = scratch_path(spark, "resume")
    res = J.resume(spark, T.rank_lines(spark, folder), out, start_round=3, end_round=8)
    return res.state.select("page", "rank")


def rank_stored_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks after rounds 1 and 8 of the stored graph, ranked from scratch."""
    out = scratch_path(spark, "stored-rank")
    snaps = J.rank_stored_graph(spark, T.outlink_lines(spark, folder), out)
    return R.snapshots_table(snaps)


def stored_graph_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each kind of malformed or conflicting graph line.

    The malformed lines themselves are stored with their kind in a quarantine
    folder under the checkpoint folder.
    """
    lines = T.outlink_lines(spark, folder)
    S.write_quarantine(
        ST.adjacency_issues(lines).withColumnRenamed("reason", "kind"),
        scratch_path(spark, "graph-line-quarantine"),
    )
    return J.stored_graph_issues(lines)


def stored_state_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each kind of malformed or conflicting rank state line."""
    return J.stored_state_issues(T.rank_lines(spark, folder))


def _multiset(adj: DataFrame, name: str) -> DataFrame:
    return (
        adj.select("page", F.explode("outlinks").alias("t"))
        .groupBy("page", "t")
        .agg(F.count("*").alias(name))
    )


def graph_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Dump graph against the stored graph, page by page, as multiset differences."""
    dump_adj = G.build_adjacency(T.dump_edges(spark, folder))
    stored_adj = J.graph_from_lines(T.outlink_lines(spark, folder))
    pages = dump_adj.select("page", F.lit(True).alias("in_dump")).join(
        stored_adj.select("page", F.lit(True).alias("in_stored")), "page", "full"
    )
    counts = _multiset(dump_adj, "cd").join(_multiset(stored_adj, "cs"), ["page", "t"], "full")
    cd = F.coalesce("cd", F.lit(0))
    cs = F.coalesce("cs", F.lit(0))
    diffs = counts.groupBy("page").agg(
        F.sum(F.greatest(cd - cs, F.lit(0))).alias("added"),
        F.sum(F.greatest(cs - cd, F.lit(0))).alias("removed"),
    )
    return pages.join(diffs, "page", "left").select(
        "page",
        F.coalesce("in_dump", F.lit(False)).alias("in_dump"),
        F.coalesce("in_stored", F.lit(False)).alias("in_stored"),
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
    )


def report_lines_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Two published reports side by side, page by page, with the change of position.

    Lines that can't be read are stored with their report's name and the reason in a
    quarantine folder under the checkpoint folder.
    """
    quarantine = scratch_path(spark, "report-line-quarantine")
    sides = []
    for name in ("old", "new"):
        lines = T.table(spark, folder, f"{name}_report_lines").select("line")
        S.write_quarantine(ST.state_issues(lines), f"{quarantine}/report={name}")
        ranked = O.with_positions(ST.dedupe_state(lines).select("page", "rank"), [F.desc("rank"), F.asc("page")])
        sides.append(ranked.select("page", F.col("rank").alias(f"{name}_rank"), F.col("position").alias(f"{name}_position")))
    return sides[0].join(sides[1], "page", "full").select(
        "page", "old_rank", "new_rank", "old_position", "new_position",
        (F.col("old_position") - F.col("new_position")).alias("position_change"),
    )
