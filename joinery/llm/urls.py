"""Keep or leave out web pages by their address alone.

Rules kept by hand decide wherever one fits.  From the addresses that they judge, frequent combinations of parts (a top
domain, a first folder, a file type) are mined that nearly always go with one verdict; these judge the rest.  A mined
rule is looked up under its rarest part, so an address meets few rules that don't fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinery.functions.frames import cut

VERDICTS = ("allow", "block")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOUND = "array<struct<confidence: double, lift: double, support: double, verdict: string, parts: array<string>>>"


def address(url: str) -> tuple[Column, Column]:
    """The host in lower case and the path of an address; both are empty if it has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def longest_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits ``host`` and ``path``, as a struct of ``rule`` and
    ``verdict``; null if none does.  A rule fits its host with all subdomains, and every path that begins with its own."""
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit(f".{host}")) & F.startswith("path", F.lit(path))
        fitting = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def url_parts() -> Column:
    """What an address is made of: host labels, counted from the last, folders and file type; numbers look alike."""
    labels = F.reverse(F.split("host", r"\."))
    folders = F.filter(F.split("path", "/"), lambda x: x != "")
    named = lambda kind, parts: F.transform(parts, lambda x, i: F.concat(
        F.lit(kind), i.cast("string"), F.lit(":"), F.regexp_replace(x, "[0-9]+", "0")))
    kind = F.regexp_extract("path", r"\.([A-Za-z0-9]+)$", 1)
    return F.array_distinct(F.concat(named("host", labels), named("path", folders), F.when(
        kind != "", F.array(F.concat(F.lit("type:"), kind))).otherwise(F.array())))


def mine_rules(judged: DataFrame, support: float, confidence: float) -> DataFrame:
    """(parts, verdict, confidence, lift, support) from rows of ``parts`` and ``verdict``.

    ``support`` is the least share of rows that hold the parts with the verdict; ``confidence`` the least share of
    those with the parts that have the verdict.  A rule is dropped if part of it is as sure of the same verdict.
    """
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(
        judged.select(F.array_append("parts", F.col("verdict")).alias("items")))
    rules = cut(model.associationRules.select(
        F.array_sort("antecedent").alias("parts"), F.element_at("consequent", 1).alias("verdict"), "confidence", "lift",
        "support").where(F.col("verdict").isin(*VERDICTS) & ~F.arrays_overlap("parts", F.array(*map(F.lit, VERDICTS)))))
    # Every set of parts within a frequent one is frequent too, so one part less is enough to look at.
    smaller = rules.select("parts", "verdict", "confidence").select(
        F.explode("parts").alias("part"), "parts", "verdict", "confidence").select(
        F.array_remove("parts", F.col("part")).alias("fewer"), "parts", "verdict", "confidence")
    known = rules.select(F.col("parts").alias("fewer"), "verdict", F.col("confidence").alias("sure"))
    needless = smaller.join(known, ["fewer", "verdict"]).where("sure >= confidence").select("parts", "verdict")
    return rules.join(needless, ["parts", "verdict"], "left_anti")


def rule_index(rules: DataFrame) -> DataFrame:
    """One row with ``index``, a map from a part to the rules of which it is the rarest part.

    Its size is bounded by the number of frequent combinations, whatever the number of addresses.
    """
    spread = rules.withColumn("part", F.explode("parts"))
    rarity = spread.groupBy("part").agg(F.count("*").alias("rules"))
    rarest = spread.join(rarity, "part").groupBy("parts", "verdict", "confidence", "lift", "support").agg(
        F.min(F.struct("rules", "part")).alias("x"))
    listed = rarest.groupBy(F.col("x.part").alias("part")).agg(F.collect_list(
        F.struct("confidence", "lift", "support", "verdict", "parts")).alias("rules"))
    return listed.agg(F.map_from_entries(F.collect_list(F.struct("part", "rules"))).alias("index"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], support: float = 0.01, confidence: float = 0.8,
               otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict, learnt) per row of (page_id, url).

    ``rule`` is the hand-kept rule (verdict, host, path) that decided, else null; ``learnt`` then lists the parts of
    the mined rule that did: the surest one, then the most telling.  Where none fits the verdict is ``otherwise``; so
    it is for all if the hand-kept rules fit no address.  A null address, or one without ``://``, has an empty host
    and path.  ``rules`` is a list that people keep, of up to some hundred.
    """
    host, path = address("url")
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("fitting", longest_rule(rules))
    judged = cut(rows.where("fitting IS NOT NULL").select(url_parts().alias("parts"), "fitting.verdict"))
    if judged.isEmpty():
        found = F.array().cast(_FOUND)
    else:
        rows = rows.withColumn("index", cut(rule_index(mine_rules(judged, support, confidence))).scalar())
        found = F.flatten(F.transform(url_parts(), lambda x: F.coalesce(F.try_element_at("index", x), F.array().cast(_FOUND))))
        found = F.filter(found, lambda r: F.size(F.array_except(r["parts"], url_parts())) == 0)
    best = F.when(F.col("fitting").isNull(), F.array_max(found))
    return rows.withColumn("best", best).select(
        "page_id", "host", "path", "fitting.rule", F.coalesce("fitting.verdict", "best.verdict", F.lit(otherwise)).alias("verdict"),
        F.col("best.parts").alias("learnt"))
