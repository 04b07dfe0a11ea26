"""Allow or block web addresses by given rules, and otherwise by mined ones.

Frequent-pattern growth mines combinations of address parts from labelled pages.
A combination that points to bad pages with enough support and confidence becomes
a rule. Rules are filed under their rarest part, so an address is only compared
with rules that share a part with it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.text import broadcast_if_small
from linkgraph.session import materialize

#: Least share and least number of labelled pages that a mined combination occurs in.
MIN_SUPPORT = 0.001
MIN_PAGES = 20
#: Least share of bad pages among those that a mined rule matches.
MIN_CONFIDENCE = 0.7
_BAD = "bad"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased; empty if there is none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_parts(url: Column) -> Column:
    """The distinct parts of an address: host labels, path segments (numbers as ``0``) and names of query parameters."""
    tagged = lambda tag, array: F.transform(F.filter(array, lambda x: x != ""), lambda x: F.concat(F.lit(tag), x))
    host = tagged("host ", F.split(host_of(url), r"\."))
    path = tagged("path ", F.split(F.regexp_replace(path_of(url), r"[0-9]+", "0"), "/"))
    query = tagged("query ", F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), F.lit(1)))
    return F.array_distinct(F.concat(host, path, F.coalesce(query, F.array().cast("array<string>"))))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Part combinations that point to bad pages: ``parts`` and ``rarest``, the part to file the rule under.

    ``labelled`` has ``url`` and a boolean ``bad``; rows with a null are left out.
    """
    spark = labelled.sparkSession
    rows = labelled.where("url is not null and bad is not null")
    rows = materialize(rows.select(F.concat(url_parts(F.col("url")), F.when(F.col("bad"), F.array(F.lit(_BAD))).otherwise(F.array())).alias("items")))
    total = rows.count()
    if total < MIN_PAGES:
        return spark.createDataFrame([], "parts array<string>, rarest string")
    support = max(MIN_SUPPORT, MIN_PAGES / total)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=MIN_CONFIDENCE).fit(rows)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(_BAD))).select(F.col("antecedent").alias("parts"))
    single = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("part"), "freq")
    filed = rules.select("parts", F.explode("parts").alias("part")).join(single, "part")
    filed = materialize(filed.groupBy("parts").agg(F.min_by("part", "freq").alias("rarest")))
    # a rule with all parts of another one matches nothing more
    wide = filed.select("parts", F.explode("parts").alias("part")).join(filed.toDF("fewer", "rarest"), F.col("part") == F.col("rarest"))
    needless = wide.where((F.size("fewer") < F.size("parts")) & (F.size(F.array_except("fewer", "parts")) == 0)).select("parts")
    return filed.join(needless, "parts", "left_anti")


def matching_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` values that hold all parts of at least one rule."""
    parts = urls.select("url").where("url is not null").distinct().select("url", url_parts(F.col("url")).alias("own"))
    index = broadcast_if_small(materialize(rules))
    hits = parts.select("url", "own", F.explode("own").alias("part")).join(index, F.col("part") == F.col("rarest"))
    return hits.where(F.size(F.array_except("parts", "own")) == 0).select("url").distinct()


def _given_rule(rules: list[tuple[str, str, str]], host: Column, path: Column) -> Column:
    """``name`` and ``verdict`` of the longest given rule that fits; null if none does."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for own, start, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(own + start).alias("name"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def decided_by_rules(pages: DataFrame, given: list[tuple[str, str, str]]) -> DataFrame:
    """``url`` and ``bad`` of the pages that a given rule allows or blocks, to learn what blocked addresses have in common."""
    url = F.col("url").cast("string")
    rule = _given_rule(given, host_of(url), path_of(url))
    return pages.select(url.alias("url"), (rule["verdict"] == "block").alias("bad")).where("bad is not null")


def judge_urls(pages: DataFrame, labelled: DataFrame, given: list[tuple[str, str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of every page.

    ``given`` lists rules of host, start of path and verdict. A rule fits its host
    and all subdomains; the longest that fits decides and is named in ``rule``.
    Other addresses are blocked if a rule mined from ``labelled`` matches. A null
    address has an empty host and path and is allowed.
    """
    url = F.col("url").cast("string")
    rows = pages.select("page_id", url.alias("url"))
    matched = matching_urls(rows, mine_rules(labelled)).withColumn("mined", F.lit(True))
    judged = rows.join(matched, "url", "left").select("page_id", "mined", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("given", _given_rule(given, F.col("host"), F.col("path")))
    own = F.when(F.col("mined"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("given.name").alias("rule"), F.coalesce("given.verdict", own).alias("verdict"))
