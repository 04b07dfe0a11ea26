"""From dump records to the edge list of the link graph.

Each step is a narrow DataFrame transformation (no shuffle), so the whole chain
from record to edge runs as one pipelined stage next to the scan:

    records -> parse_pages -> filter_articles -> normalize_titles
            -> link_tokens -> filter_links -> extract_links

Entities stay XML-escaped throughout: ``&amp;`` or ``&quot;`` in a token reject it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import links as L
from ..session import materialize

_TITLE = r"(?s)<title>(.*?)</title>"
_TEXT_TAG = r"(?s)<text([^>]*)>"
_TEXT_BODY = r"(?s)<text[^>]*>(.*?)</text"


def page_fields(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Title and wikitext body of every record, ``title, body``; a missing title is empty.

    The title is the text of the first ``<title>`` element. The body is the content
    of the first element whose tag starts with ``<text``; a self-closing first text
    element, or none at all, gives an empty body even if a later revision has
    text.
    """
    rec = F.col("record")
    title = F.regexp_extract(rec, _TITLE, 1)
    tag_attrs = F.regexp_extract(rec, _TEXT_TAG, 1)
    has_text = F.instr(rec, "<text") > 0
    body = (
        F.when(~has_text, F.lit(""))
        .when(tag_attrs.endswith("/"), F.lit(""))
        .otherwise(F.regexp_extract(rec, _TEXT_BODY, 1))
    )
    return records.select(*keep, title.alias("title"), body.alias("body"))


def parse_pages(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Title and wikitext body of each record: ``title, body`` (plus ``keep`` columns).

    As :func:`page_fields`; records without a title, or with an empty one, are
    dropped.
    """
    return page_fields(records, keep).filter(F.col("title") != "")


def decoded(text: Column) -> Column:
    """XML-escaped text with its entities decoded once."""
    for entity, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def page_revisions(records: DataFrame) -> DataFrame:
    """Every dump record as a revision: ``dump_file, page_id, ns, title, rev_id, rev_ts, text, reason``.

    ``reason`` names the first field that is missing or unreadable, else it is null. Title and text
    have their entities decoded; a record without a text element has an empty text.
    """
    first = lambda text, tag: F.regexp_extract(text, rf"(?s)<{tag}>(.*?)</{tag}>", 1)
    whole = lambda text, kind: F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast(kind))
    revision = F.when(F.instr("record", "<revision>") > 0, F.expr("substring(record, instr(record, '<revision>'))")).otherwise("")
    time = first(revision, "timestamp")
    fields = {
        "page_id": whole(first(F.col("record"), "id"), "bigint"),
        "ns": whole(first(F.col("record"), "ns"), "int"),
        "title": F.when(F.col("title") != "", decoded(F.col("title"))),
        "rev_id": whole(first(revision, "id"), "bigint"),
        "rev_ts": F.when(time.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"), time.try_cast("timestamp")),
    }
    rows = page_fields(records, ("dump_file", "record"))
    parsed = rows.select("dump_file", *(c.alias(name) for name, c in fields.items()), decoded(F.col("body")).alias("text"))
    reason = F.coalesce(*(F.when(F.col(name).isNull(), F.lit(name)) for name in fields))
    return parsed.withColumn("reason", reason)


def filter_articles(pages: DataFrame) -> DataFrame:
    """Keep pages whose title holds no ``:`` (drops namespaces and colon titles alike)."""
    return pages.filter(~F.col("title").contains(":"))


def normalize_titles(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Page key = title with each space replaced by ``_``: ``page, body``."""
    return pages.select(*keep, F.translate("title", " ", "_").alias("page"), "body")


def link_tokens(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every bracketed token of each body, in order: ``src, pos, token`` (pos is 1-based)."""
    return pages.select(
        *keep,
        F.col("page").alias("src"),
        F.posexplode(L.link_tokens_array(F.col("body"))).alias("pos", "token"),
    ).select(*keep, "src", (F.col("pos") + 1).cast("int").alias("pos"), "token")


def filter_links(tokens: DataFrame, max_length: int = L.DEFAULT_MAX_TOKEN_LENGTH) -> DataFrame:
    """Keep tokens that can be article links (length, first character, forbidden characters)."""
    return tokens.filter(L.token_accepted(F.col("token"), max_length))


def extract_links(tokens: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted tokens to edges ``src, dst``; repeats and self-links kept, empty targets dropped."""
    return (
        tokens.select(*keep, "src", L.link_target(F.col("token")).alias("dst"))
        .filter(F.col("dst") != "")
    )


def edges_from_records(
    records: DataFrame,
    max_length: int = L.DEFAULT_MAX_TOKEN_LENGTH,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The whole chain from records to edges ``src, dst``."""
    pages = normalize_titles(filter_articles(parse_pages(records, keep)), keep)
    return extract_links(filter_links(link_tokens(pages, keep), max_length), keep)


REJECT_REASONS = ["length", "first_char", "forbidden_char", "empty_target", "accepted"]


def token_verdicts(tokens: DataFrame, max_length: int = L.DEFAULT_MAX_TOKEN_LENGTH) -> DataFrame:
    """Tag each token with the first rule that rejects it, or ``accepted``."""
    t = F.col("token")
    reason = (
        F.when(~L.length_ok(t, max_length), F.lit("length"))
        .when(~L.first_char_ok(t), F.lit("first_char"))
        .when(~L.forbidden_free(t), F.lit("forbidden_char"))
        .when(L.link_target(t) == "", F.lit("empty_target"))
        .otherwise(F.lit("accepted"))
    )
    return tokens.withColumn("reason", reason)


def rejected_link_counts(tokens: DataFrame, max_length: int = L.DEFAULT_MAX_TOKEN_LENGTH) -> DataFrame:
    """Tokens per reason, all five reasons listed: ``reason, tokens``."""
    spark = tokens.sparkSession
    counts = token_verdicts(tokens, max_length).groupBy("reason").agg(F.count("*").alias("tokens"))
    reasons = spark.createDataFrame([(r,) for r in REJECT_REASONS], "reason string")
    return reasons.join(F.broadcast(counts), "reason", "left").select(
        "reason", F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens")
    )


def namespace_counts(pages: DataFrame) -> DataFrame:
    """Pages the article filter drops, by the text before the first colon: ``prefix, pages``."""
    return (
        pages.filter(F.col("title").contains(":"))
        .groupBy(F.substring_index("title", ":", 1).alias("prefix"))
        .agg(F.count("*").alias("pages"))
    )


def link_texts(tokens: DataFrame) -> DataFrame:
    """Accepted tokens as a dictionary of link texts: ``phrase, page, links, share``.

    Phrases ignore case and spacing. ``share`` is the part of the phrase's links that lead to the page.
    """
    edges = tokens.select(
        L.link_phrase(F.col("token")).alias("phrase"), L.link_target(F.col("token")).alias("page")
    ).filter("phrase != '' and page != ''")
    counts = materialize(edges.groupBy("phrase", "page").agg(F.count("*").alias("links")))
    totals = counts.groupBy("phrase").agg(F.sum("links").alias("total"))
    return counts.join(totals, "phrase").select("phrase", "page", "links", (F.col("links") / F.col("total")).alias("share"))
