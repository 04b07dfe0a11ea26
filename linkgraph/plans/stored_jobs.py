"""Jobs over a stored outlink graph and stored rank states (line text).

These are the steps of a ranking run that keeps its state between jobs:

* :func:`count_pages` - N of a stored graph; writes the count file ``N= TAB n``.
* :func:`init_state` - round-0 state ``page TAB 1/N TAB targets``.
* :func:`round_job` - one round from a stored state to the next stored state.
* :func:`report_job` - the published report of a stored state.
* :func:`resume` - finish a run from a stored round, storing every round so a
  later restart continues from the last finished one.
* :func:`rank_stored_graph` - count, initialize and run all rounds, reporting
  the requested snapshots.

Inputs are DataFrames with one ``line`` column, so the same code reads text
files (:func:`linkgraph.sources.stored.read_lines`) or a table of lines.
Malformed lines are returned (and stored when a quarantine path is given)
instead of being dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rank as R
from ..operators import report as O
from ..sinks import text as S
from ..sources import stored as ST


def graph_from_lines(lines: DataFrame) -> DataFrame:
    """One link list per page of a stored graph (smallest list when lines conflict)."""
    return ST.dedupe_adjacency(ST.adjacency_from_lines(lines))


def count_pages(
    spark: SparkSession, lines: DataFrame, out_path: str | None = None,
    quarantine_path: str | None = None,
) -> int:
    """N = distinct pages of the well-formed lines; optionally write the count file."""
    n = ST.adjacency_from_lines(lines).agg(F.count_distinct("page")).first()[0] or 0
    if out_path is not None:
        S.write_count(spark, n, out_path)
    if quarantine_path is not None:
        S.write_quarantine(ST.adjacency_issues(lines), quarantine_path)
    return int(n)


def init_state(
    spark: SparkSession, lines: DataFrame, out_path: str | None = None,
    quarantine_path: str | None = None,
) -> tuple[DataFrame, int]:
    """Round-0 state ``page, rank, outlinks`` (rank 1/N) of a stored graph."""
    graph = graph_from_lines(lines)
    n = count_pages(spark, lines, quarantine_path=quarantine_path)
    rank = 1.0 / n if n else 0.0
    state = graph.select("page", F.lit(rank).alias("rank"), "outlinks")
    if out_path is not None:
        S.write_rank_state(state, out_path)
    return state, n


def state_from_lines(lines: DataFrame) -> DataFrame:
    """Stored state with one row per page: the smallest well-formed line wins."""
    return ST.dedupe_state(lines)


def _step(state: DataFrame, graph: R.PreparedGraph, damping: float) -> DataFrame:
    ranks = R.rank_step(state.select("page", "rank"), graph, damping)
    return ranks.join(state.select("page", "outlinks"), "page").select("page", "rank", "outlinks")


def round_job(
    spark: SparkSession, lines: DataFrame, out_path: str | None = None,
    quarantine_path: str | None = None, damping: float = R.DEFAULT_DAMPING,
) -> DataFrame:
    """One round over a stored state; the next state keeps every page and its links."""
    state = R._materialize(state_from_lines(lines))
    graph = R.prepare_from_state(state)
    nxt = R._materialize(_step(state, graph, damping))
    if out_path is not None:
        S.write_rank_state(nxt, out_path)
    if quarantine_path is not None:
        S.write_quarantine(ST.state_issues(lines), quarantine_path)
    return nxt


def report(state: DataFrame, n: int, factor: float = O.DEFAULT_FACTOR) -> DataFrame:
    """Pages with rank >= factor / N, one per 32-bit rank value (smallest page)."""
    return O.one_per_rank(O.filter_by_rank(state, n, factor))


def report_job(
    spark: SparkSession, lines: DataFrame, out_path: str | None = None,
    quarantine_path: str | None = None, factor: float = O.DEFAULT_FACTOR,
) -> DataFrame:
    """The published report of a stored state, written rank-descending."""
    state = R._materialize(state_from_lines(lines))
    n = state.count()
    rep = report(state, n, factor)
    if out_path is not None:
        S.write_ranking(rep, out_path)
    if quarantine_path is not None:
        S.write_quarantine(ST.state_issues(lines), quarantine_path)
    return rep


@dataclass
class Resumed:
    state: DataFrame
    n: int
    last_round: int


def resume(
    spark: SparkSession, lines: DataFrame, out_dir: str | None, start_round: int,
    end_round: int = R.DEFAULT_ITERATIONS, damping: float = R.DEFAULT_DAMPING,
    report_factor: float | None = O.DEFAULT_FACTOR,
) -> Resumed:
    """Continue a run from the state after ``start_round`` up to ``end_round``.

    Each finished round is stored under ``out_dir/run<k>-<attempt>``; the text
    writer marks a finished folder with ``_SUCCESS``, so a round cut short by a
    failure is ignored. When called again, the run restarts from the last
    finished round instead of from ``start_round``. The page set and N stay
    those of the starting state.
    """
    state = R._materialize(state_from_lines(lines))
    graph = R.prepare_from_state(state)
    k = start_round
    if out_dir is not None:
        for j in range(end_round, start_round, -1):
            done = S.finished_attempt(spark, out_dir, f"run{j}")
            if done is not None:
                stored = ST.read_lines(spark, done)
                state = R._materialize(state_from_lines(stored))
                k = j
                break
    while k < end_round:
        state = R._materialize(_step(state, graph, damping))
        k += 1
        if out_dir is not None:
            S.write_rank_state(state, S.attempt_dir(out_dir, f"run{k}"))
    if out_dir is not None and report_factor is not None:
        if S.finished_attempt(spark, out_dir, f"iter{k}") is None:
            S.write_ranking(report(state, graph.n, report_factor), S.attempt_dir(out_dir, f"iter{k}"))
    return Resumed(state=state, n=graph.n, last_round=k)


def rank_stored_graph(
    spark: SparkSession, lines: DataFrame, out_dir: str | None = None,
    iterations: int = R.DEFAULT_ITERATIONS, snapshots=(1, 8),
    damping: float = R.DEFAULT_DAMPING, factor: float = O.DEFAULT_FACTOR,
) -> dict[int, DataFrame]:
    """Rank a stored graph from scratch; returns ``page, rank`` per snapshot round."""
    state, n = init_state(spark, lines)
    state = R._materialize(state)
    graph = R.prepare_from_state(state)
    snaps = R.iterate(graph, iterations, damping, snapshots, start=state.select("page", "rank"))
    if out_dir is not None:
        S.write_count(spark, n, f"{out_dir.rstrip('/')}/n")
        for k, df in sorted(snaps.items()):
            S.write_ranking(report(df, n, factor), f"{out_dir.rstrip('/')}/iter{k}")
    return snaps


def stored_graph_issues(lines: DataFrame) -> DataFrame:
    """Counts of malformed and conflicting lines: ``kind, lines`` (five kinds, zeros kept)."""
    spark = lines.sparkSession
    line = F.col("line")
    tab = F.instr(line, "\t")
    per_line = lines.select(
        F.when(tab == 0, F.lit("no_tab"))
        .when(tab == 1, F.lit("empty_page"))
        .when(F.length(line) == tab, F.lit("empty_list"))
        .alias("kind")
    ).filter(F.col("kind").isNotNull()).groupBy("kind").agg(F.count("*").alias("lines"))
    repeated = lines.groupBy("line").agg(F.count("*").alias("c")).agg(
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("lines")
    ).select(F.lit("repeated_line").alias("kind"), "lines")
    conflicting = (
        lines.filter(tab > 1)
        .groupBy(F.substring_index(line, "\t", 1).alias("page"))
        .agg(F.count_distinct("line").alias("texts"))
        .agg(F.count_if(F.col("texts") >= 2).alias("lines"))
        .select(F.lit("conflicting_lists").alias("kind"), "lines")
    )
    counts = per_line.unionByName(repeated).unionByName(conflicting)
    kinds = spark.createDataFrame(
        [(k,) for k in ["no_tab", "empty_page", "empty_list", "repeated_line", "conflicting_lists"]],
        "kind string",
    )
    return kinds.join(F.broadcast(counts), "kind", "left").select(
        "kind", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )


STATE_ISSUE_KINDS = ["no_tab", "empty_page", "bad_rank", "no_links", "repeated_line", "conflicting_states"]


def stored_state_issues(lines: DataFrame) -> DataFrame:
    """Counts of each kind of malformed or conflicting rank state line: ``kind, lines``.

    ``no_tab``, ``empty_page`` and ``bad_rank`` lines are not read; ``no_links``
    lines are read as pages that receive rank and send none; ``repeated_line``
    counts extra copies of a line; ``conflicting_states`` counts pages with two
    or more different well-formed lines (the smallest one is used). All six
    kinds are listed, zeros kept.
    """
    spark = lines.sparkSession
    parts = ST._state_parts(lines)
    good = F.col("has_tab") & (F.col("page") != "") & F.col("rank_text").rlike(ST.RANK_NUMBER)
    per_line = (
        ST.state_issues(lines)
        .select(F.col("reason").alias("kind"))
        .unionByName(parts.filter(good & F.col("links_text").isNull()).select(F.lit("no_links").alias("kind")))
        .groupBy("kind")
        .agg(F.count("*").alias("lines"))
    )
    repeated = lines.groupBy("line").agg(F.count("*").alias("c")).agg(
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("lines")
    ).select(F.lit("repeated_line").alias("kind"), "lines")
    conflicting = (
        parts.filter(good)
        .groupBy("page")
        .agg(F.count_distinct("line").alias("texts"))
        .agg(F.count_if(F.col("texts") >= 2).alias("lines"))
        .select(F.lit("conflicting_states").alias("kind"), "lines")
    )
    counts = per_line.unionByName(repeated).unionByName(conflicting)
    kinds = spark.createDataFrame([(k,) for k in STATE_ISSUE_KINDS], "kind string")
    return kinds.join(F.broadcast(counts), "kind", "left").select(
        "kind", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )
