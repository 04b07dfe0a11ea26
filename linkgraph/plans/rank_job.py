"""The batch ranking job: dump files -> link graph, N, ranks, published reports.

Run it from the command line::

    python -m linkgraph.plans.rank_job --out OUT_DIR DUMP_PATH [DUMP_PATH ...] \
        [--damping 0.85] [--iterations 8] [--snapshots 1,8] [--factor 5.0] \
        [--max-token-length 100] [--start-tag '<page>'] [--end-tag '</page>']

or call :func:`run`. The job reads the dump files in parallel splits cut at the
start tag, extracts the edges, builds the outlink graph and its page count N,
runs the rounds, and publishes under ``OUT_DIR`` together:

* ``outlink/`` - ``page TAB targets`` lines, targets sorted, ordered by page;
* ``n/`` - the single line ``N=`` TAB N;
* ``iter<k>/`` - for every snapshot k, the report ``page TAB rank``, rank
  descending: pages with ``rank >= factor / N``, one page per rank value (equal
  as 32-bit floats), the smallest page in code-point order.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rank as R
from ..operators import report as O
from ..operators import wikitext as W
from ..session import apply_recommended_conf
from ..sinks import text as S
from ..sources import dump as D
from ..sources import stored as ST


@dataclass(frozen=True)
class RankParams:
    damping: float = R.DEFAULT_DAMPING
    iterations: int = R.DEFAULT_ITERATIONS
    snapshots: tuple = (1, 8)
    factor: float = O.DEFAULT_FACTOR
    max_token_length: int = 100
    start_tag: str = D.DEFAULT_START_TAG
    end_tag: str = D.DEFAULT_END_TAG
    collapse_ties: bool = True


@dataclass
class RankResult:
    adjacency: DataFrame
    n: int
    graph: R.PreparedGraph
    ranks: dict = field(default_factory=dict)  # round -> page, rank
    reports: dict = field(default_factory=dict)  # round -> page, rank


def report(ranks: DataFrame, n: int, factor: float, collapse_ties: bool = True) -> DataFrame:
    kept = O.filter_by_rank(ranks, n, factor)
    return O.one_per_rank(kept) if collapse_ties else kept


def rank_edges(edges: DataFrame, params: RankParams = RankParams()) -> RankResult:
    """Rank an edge list and build the reports for every snapshot round."""
    graph = R.prepare_from_edges(edges)
    snaps = R.iterate(graph, params.iterations, params.damping, params.snapshots)
    reports = {k: report(df, graph.n, params.factor, params.collapse_ties) for k, df in snaps.items()}
    return RankResult(
        adjacency=R.adjacency_from_pairs(graph.pairs), n=graph.n, graph=graph, ranks=snaps,
        reports=reports,
    )


def reports_table(result: RankResult) -> DataFrame:
    """All reports as one table ``iteration, page, rank``."""
    frames = [
        df.select(F.lit(k).cast("int").alias("iteration"), "page", "rank")
        for k, df in sorted(result.reports.items())
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_outputs(spark: SparkSession, result: RankResult, out_dir: str) -> None:
    """Write the four kinds of output to a staging folder, then publish them at once."""
    staging = S.staging_dir(out_dir)
    S.write_adjacency(result.adjacency, f"{staging}/outlink")
    S.write_count(spark, result.n, f"{staging}/n")
    for k, df in sorted(result.reports.items()):
        S.write_ranking(df, f"{staging}/iter{k}")
    S.publish(spark, staging, out_dir)


def run(spark: SparkSession, dump_paths, out_dir: str | None, params: RankParams = RankParams()) -> RankResult:
    """The whole job over dump files; ``out_dir=None`` skips writing."""
    records = D.read_tagged_records(spark, dump_paths, params.start_tag, params.end_tag)
    edges = W.edges_from_records(records, params.max_token_length)
    result = rank_edges(edges, params)
    if out_dir is not None:
        write_outputs(spark, result, out_dir)
    return result


def build_outlink_graph(
    spark: SparkSession, dump_paths, out_path: str, params: RankParams = RankParams()
) -> DataFrame:
    """Dump files to the stored outlink graph: read in parallel splits, write
    ``page TAB targets`` (targets sorted, lines ordered by page) to ``out_path``,
    and return the graph as read back from it."""
    records = D.read_tagged_records(spark, dump_paths, params.start_tag, params.end_tag)
    edges = W.edges_from_records(records, params.max_token_length)
    S.write_adjacency(R.adjacency_from_pairs(R.link_pairs(edges)), out_path)
    return ST.read_adjacency(spark, out_path)


def _parse_args(argv=None):
    p = argparse.ArgumentParser(description="Rank the pages of XML dump files by their links.")
    p.add_argument("dumps", nargs="+", help="dump files, folders or globs")
    p.add_argument("--out", required=True, help="output folder")
    p.add_argument("--damping", type=float, default=R.DEFAULT_DAMPING)
    p.add_argument("--iterations", type=int, default=R.DEFAULT_ITERATIONS)
    p.add_argument("--snapshots", default="1,8", help="comma-separated rounds to report")
    p.add_argument("--factor", type=float, default=O.DEFAULT_FACTOR)
    p.add_argument("--max-token-length", type=int, default=100)
    p.add_argument("--start-tag", default=D.DEFAULT_START_TAG)
    p.add_argument("--end-tag", default=D.DEFAULT_END_TAG)
    p.add_argument("--keep-ties", action="store_true", help="keep every page of a rank value")
    return p.parse_args(argv)


def params_from_args(args) -> RankParams:
    return RankParams(
        damping=args.damping,
        iterations=args.iterations,
        snapshots=tuple(int(s) for s in args.snapshots.split(",") if s),
        factor=args.factor,
        max_token_length=args.max_token_length,
        start_tag=args.start_tag,
        end_tag=args.end_tag,
        collapse_ties=not args.keep_ties,
    )


def main(argv=None) -> RankResult:
    args = _parse_args(argv)
    spark = SparkSession.builder.appName("linkgraph-rank").getOrCreate()
    apply_recommended_conf(spark)
    return run(spark, args.dumps, args.out, params_from_args(args))


if __name__ == "__main__":
    main()
