"""Queries over the link graph of a chunked XML dump.

Every function takes ``(spark, folder)``, where ``folder`` holds the input
tables, and returns a lazy DataFrame (iterative ones materialize their rounds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import links as L
from ..operators import graph as G
from ..operators import hubs as H
from ..operators import reach as RE
from ..operators import regions as RG
from ..operators import related as RP
from ..operators import wikitext as W
from ..session import checkpoint_dir, materialize, scratch_path
from ..sinks import text as S
from ..sources import dump as D
from . import tables as T


# -- extraction steps -------------------------------------------------------

def read_tagged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``<page>`` record of every dump file, exactly as written."""
    return T.dump_records(spark, folder)


def parse_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Title and wikitext body of every record."""
    return T.dump_pages(spark, folder)


def filter_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Article pages only: titles without a colon."""
    return W.filter_articles(T.dump_pages(spark, folder))


def normalize_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Article page keys (spaces to underscores) with their bodies."""
    return T.dump_articles(spark, folder)


def link_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every bracketed token of every article, with its 1-based position."""
    return T.dump_tokens(spark, folder)


def filter_links(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens that can be article links."""
    return W.filter_links(T.dump_tokens(spark, folder))


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """The dump's edge list ``src, dst``."""
    return T.dump_edges(spark, folder)


def namespace_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages dropped by the article filter, per title prefix."""
    return W.namespace_counts(T.dump_pages(spark, folder))


def rejected_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per rejection rule, and how many became edges."""
    return W.rejected_link_counts(T.dump_tokens(spark, folder))


# -- graph ------------------------------------------------------------------

def build_outlink_graph(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vertex with all its targets, sorted, repeats kept."""
    return G.build_adjacency(T.dump_edges(spark, folder))


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return G.out_degrees(T.dump_edges(spark, folder))


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return G.in_degrees(T.dump_edges(spark, folder))


def keep_known_targets(spark: SparkSession, folder: str) -> DataFrame:
    return G.keep_known_targets(T.dump_edges(spark, folder))


def red_links(spark: SparkSession, folder: str) -> DataFrame:
    return G.red_links(T.dump_edges(spark, folder))


def orphan_pages(spark: SparkSession, folder: str) -> DataFrame:
    return G.orphan_pages(T.dump_edges(spark, folder))


def repeated_links(spark: SparkSession, folder: str) -> DataFrame:
    return G.repeated_links(T.dump_edges(spark, folder))


def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    return G.reciprocal_links(T.dump_edges(spark, folder))


def most_linked_pages(spark: SparkSession, folder: str) -> DataFrame:
    return G.most_linked_pages(T.dump_edges(spark, folder), 100)


def approx_distinct_targets(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct targets (1% relative standard error)."""
    return T.dump_edges(spark, folder).agg(
        F.approx_count_distinct("dst", 0.01).cast("double").alias("distinct_targets")
    )


def approx_top_targets(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Targets holding at least ``share`` of all link occurrences: ``page, links``.

    Counts are exact: the per-target count is partial-aggregated before the
    shuffle, so it costs one small exchange, and the threshold needs only the
    global edge count.
    """
    counts = (
        T.dump_edges(spark, folder)
        .groupBy(F.col("dst").alias("page"))
        .agg(F.count("*").alias("links"))
    )
    checkpoint_dir(spark)
    counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum("links")).first()[0] or 0
    return counts.filter(F.col("links") >= F.lit(share * total)).select(
        "page", F.col("links").cast("bigint").alias("links")
    )


# -- profiles ---------------------------------------------------------------

def _record_profile(records: DataFrame) -> DataFrame:
    """Per record: is it a page, an article, and its token and edge counts (one pass)."""
    pages = W.parse_pages(records, keep=("dump_file",))
    body = F.col("body")
    article = ~F.col("title").contains(":")
    tokens = L.link_tokens_array(body)
    return pages.select(
        "dump_file",
        article.alias("is_article"),
        F.when(article, F.size(tokens)).otherwise(0).alias("tokens"),
        F.when(article, F.size(L.links_of_text(body))).otherwise(0).alias("edges"),
    )


def dump_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump file: records, articles, link tokens and accepted edges."""
    chunks = T.dump_chunks(spark, folder)
    records = D.records_from_chunks(chunks)
    per_record = records.groupBy("dump_file").agg(F.count("*").alias("records"))
    prof = _record_profile(records).groupBy("dump_file").agg(
        F.count_if("is_article").alias("articles"),
        F.sum("tokens").alias("tokens"),
        F.sum("edges").alias("edges"),
    )
    files = chunks.select("dump_file").distinct()
    return files.join(per_record, "dump_file", "left").join(prof, "dump_file", "left").select(
        "dump_file",
        *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("records", "articles", "tokens", "edges")
        ],
    )


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the extraction and of the graph's edge anomalies.

    The dump is read and its links extracted once: per record, whether it is a
    page and an article, its token count and its accepted targets are stored,
    and both the counts and the link pairs are computed from that table.
    """
    fields = W.page_fields(T.dump_records(spark, folder))
    title = F.col("title")
    is_page = title != ""
    is_article = is_page & ~title.contains(":")
    per_record = materialize(
        fields.select(
            is_page.alias("is_page"),
            is_article.alias("is_article"),
            F.translate(title, " ", "_").alias("page"),
            F.when(is_article, F.size(L.link_tokens_array(F.col("body")))).otherwise(0).alias("tokens"),
            F.when(is_article, L.links_of_text(F.col("body")))
            .otherwise(F.array().cast("array<string>"))
            .alias("links"),
        )
    )
    counts = per_record.agg(
        F.count("*").alias("records"),
        F.count_if("is_page").alias("pages"),
        F.count_if("is_article").alias("articles"),
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum(F.size("links")), F.lit(0)).alias("edges"),
    )
    pairs = (
        per_record.filter("is_article")
        .select(F.col("page").alias("src"), F.explode("links").alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("m"))
    )
    verts = pairs.select(F.col("src").alias("dst")).distinct()
    to_vertex = pairs.join(verts.withColumn("known", F.lit(True)), "dst", "left")
    pair_stats = to_vertex.agg(
        F.count_distinct("src").alias("vertices"),
        F.count_distinct("dst").alias("distinct_targets"),
        F.coalesce(F.sum("m") - F.count("*"), F.lit(0)).alias("repeat_edges"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("m"))), F.lit(0)).alias(
            "self_links"
        ),
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("m"))), F.lit(0)).alias(
            "edges_to_non_vertices"
        ),
    )

    def as_rows(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(
            F.explode(
                F.array(
                    *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value"))
                      for m in names]
                )
            ).alias("kv")
        ).select("kv.metric", "kv.value")

    first = ["records", "pages", "articles", "tokens", "edges"]
    second = ["vertices", "distinct_targets", "repeat_edges", "self_links", "edges_to_non_vertices"]
    rows = as_rows(counts, first).unionByName(as_rows(pair_stats, second))
    metrics = first + second
    wide = rows.groupBy().pivot("metric", metrics).agg(F.first("value"))
    return wide.select(*[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics])


def merged_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Page keys built from two or more records: ``page, records, titles, edges``."""
    articles = W.filter_articles(T.dump_pages(spark, folder)).select(
        "title", F.translate("title", " ", "_").alias("page"), "body"
    )
    keyed = articles.groupBy("page").agg(
        F.count("*").alias("records"),
        F.count_distinct("title").alias("titles"),
        F.sum(F.size(L.links_of_text(F.col("body")))).alias("edges"),
    )
    return keyed.filter(F.col("records") >= 2).select(
        "page",
        F.col("records").cast("bigint"),
        F.col("titles").cast("bigint"),
        F.col("edges").cast("bigint"),
    )


def dump_record_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump file: records and the malformed cases the parser tolerates or drops.

    The records the page parser drops are stored with their file and reason in
    a quarantine folder under the checkpoint folder.
    """
    S.write_quarantine(dropped_records(spark, folder), scratch_path(spark, "record-quarantine"))
    chunks = T.dump_chunks(spark, folder)
    pieces = D.pieces_from_chunks(chunks)
    end = D.DEFAULT_END_TAG
    rec = D._record_from_piece(F.col("piece"), D.DEFAULT_START_TAG, end)
    flagged = pieces.select(
        "dump_file", "chunk_no", "piece_no", rec.alias("record"),
        F.col("piece").contains(end).alias("terminated"),
    )
    last = flagged.groupBy("dump_file").agg(
        F.max(F.struct("chunk_no", "piece_no", "terminated")).alias("last")
    ).select("dump_file", (~F.col("last.terminated")).alias("cut_off"))
    r = F.col("record")
    title = F.regexp_extract(r, r"(?s)<title>(.*?)</title>", 1)
    attrs = F.regexp_extract(r, r"(?s)<text([^>]*)>", 1)
    has_text = F.instr(r, "<text") > 0
    counts = flagged.filter(r.isNotNull()).groupBy("dump_file").agg(
        F.count("*").alias("records"),
        F.count_if(title == "").alias("no_title"),
        F.count_if(has_text & attrs.endswith("/")).alias("self_closing_text"),
        F.count_if(F.regexp_count(r, F.lit("<text")) > 1).alias("extra_text"),
    )
    files = chunks.select("dump_file").distinct()
    return files.join(counts, "dump_file", "left").join(last, "dump_file", "left").select(
        "dump_file",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("records", "no_title", "self_closing_text", "extra_text")],
        F.coalesce("cut_off", F.lit(False)).alias("cut_off"),
    )


def dropped_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records without a title or without an end (``cut_off``), with their file and reason (for quarantine)."""
    pieces = D.pieces_from_chunks(T.dump_chunks(spark, folder))
    whole = D._record_from_piece(F.col("piece"), D.DEFAULT_START_TAG, D.DEFAULT_END_TAG)
    title = F.regexp_extract(whole, r"(?s)<title>(.*?)</title>", 1)
    reason = F.when(whole.isNull(), "cut_off").when(title == "", "no_title")
    record = F.coalesce(whole, F.concat(F.lit(D.DEFAULT_START_TAG), "piece"))
    return pieces.select("dump_file", record.alias("record"), reason.alias("reason")).filter("reason is not null")


def link_text_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages each link text leads to, and how often, to recognise page names in other text."""
    return W.link_texts(W.filter_links(T.dump_tokens(spark, folder)))


def related_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every vertex, the pages most often linked together with it, as further reading."""
    return RP.related_pages(T.dump_edges(spark, folder), k)


def pages_within_clicks(spark: SparkSession, folder: str, clicks: int = 5) -> DataFrame:
    """Estimated number of pages that a reader can reach from every vertex within one to five clicks."""
    return RE.pages_within_clicks(materialize(T.dump_edges(spark, folder)), clicks)


def navigation_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Which vertices readers can reach from the graph's core by following links, and from which they can get back."""
    return RG.navigation_regions(T.dump_edges(spark, folder))


def hubs_and_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex's score as an authority, which good overviews link to, and as such an overview."""
    return H.hubs_and_authorities(T.dump_edges(spark, folder))
