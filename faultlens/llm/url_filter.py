"""URL filtering with a rule list and mined association rules.

Explicit rules name a host and a path prefix and decide first. For all other
URLs, frequent-pattern growth over labelled URLs finds combinations of URL
tokens that nearly always come with bad pages. The combinations are looked up
through an inverted index: each is filed under its rarest tokens, so common
tokens such as ``https`` or ``com`` lead to no comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.9
MIN_ROWS = 10  # fewer bad pages may share tokens by chance
_BAD = "label:bad"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with all its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.regexp_extract(url, _PARTS, 2)


def url_tokens(url: Column) -> Column:
    """The distinct lower-case letter and digit runs of a URL, numbers aside."""
    tokens = F.split(F.lower(F.coalesce(url, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(tokens, lambda t: (t != "") & ~t.rlike("^[0-9]+$")))


def _token_groups(rows: DataFrame, least: int) -> DataFrame:
    """(item, tokens, uses, bad): tokens found in exactly the same rows, as one item.

    Tokens seen with fewer than ``least`` bad rows can be in no rule and are left
    out. Equal rows show in equal counts and combined row hashes of 128 bits.
    """
    hashes = [F.bit_xor(F.xxhash64("row", F.lit(i))).alias(f"rows{i}") for i in range(2)]
    uses = rows.select("row", "bad", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("uses"), F.count_if("bad").alias("bad"), *hashes
    )
    groups = uses.filter(F.col("bad") >= least).groupBy("uses", "bad", "rows0", "rows1").agg(F.collect_set("token").alias("tokens"))
    return groups.select(F.array_min("tokens").alias("item"), "tokens", "uses", "bad")


def mine_rules(
    labelled: DataFrame, url_col: str = "url", bad_col: str = "bad",
    min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """(token, antecedent): token combinations that imply a bad page, filed under their rarest tokens.

    ``labelled`` has a URL and a boolean per row; null counts as not bad. A
    combination must occur with bad pages in at least ``min_support`` of all rows
    and in ``MIN_ROWS`` rows. An antecedent is a list of token groups: a URL needs
    one token of each, as tokens of a group were always seen together.

    Two things keep templates with many tokens from multiplying the combinations,
    without losing any: grouped tokens are mined as one item, and a group that is a
    rule by itself needs no longer combinations.
    """
    rows = labelled.select(
        url_tokens(F.col(url_col)).alias("tokens"), F.coalesce(F.col(bad_col), F.lit(False)).alias("bad")
    )
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "labelled-urls")
    least = max(MIN_ROWS, math.ceil(min_support * rows.count() - 1e-9))
    groups = stored(_token_groups(rows, least), "url-token-groups")
    telling = F.col("bad") / F.col("uses") >= min_confidence
    alone = groups.filter(telling).select(F.explode("tokens").alias("token"), F.array("tokens").alias("antecedent"))

    items = groups.filter(~telling).select("item", F.explode("tokens").alias("token"))
    found = rows.select("row", "bad", F.explode("tokens").alias("token")).join(items, "token")
    label = F.when(F.col("bad"), F.array(F.lit(_BAD))).otherwise(F.array().cast("array<string>"))
    baskets = found.groupBy("row", "bad").agg(F.collect_set("item").alias("items")).select(F.concat("items", label).alias("items"))
    baskets = stored(baskets, "url-baskets")
    # Half a row less than needed, so that rounding can't raise the bound.
    support = min(1.0, (least - 0.5) / max(1, baskets.count()))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.filter(F.col("consequent") == F.array(F.lit(_BAD))).select("antecedent")
    combined = (
        rules.select("antecedent", F.explode("antecedent").alias("item"))
        .join(groups, "item")
        .groupBy("antecedent")
        .agg(F.collect_list("tokens").alias("groups"), F.min(F.struct("uses", "tokens"))["tokens"].alias("rarest"))
        .select(F.explode("rarest").alias("token"), F.col("groups").alias("antecedent"))
    )
    return alone.unionByName(combined)


def matching_urls(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """The distinct URLs that hold a token of every group of some mined combination."""
    tokens = urls.filter(F.col("url").isNotNull()).distinct().withColumn("tokens", url_tokens(F.col("url")))
    found = tokens.select("url", "tokens", F.explode("tokens").alias("token")).join(mined, "token")
    return found.filter(F.forall("antecedent", lambda group: F.arrays_overlap(group, "tokens"))).select("url").distinct()


def judge_urls(
    pages: DataFrame, mined: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: Sequence[UrlRule] = RULES
) -> DataFrame:
    """Per row: id_col, host, path, rule (host and path of the rule that decides, or null) and verdict.

    Of several rules that fit, the longest decides. URLs that no rule fits are
    blocked if they match a mined combination and allowed otherwise; null and
    malformed URLs hold no combination. Repeated rows are judged each.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(id_col, F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    by_length = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in reversed(by_length):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    ruled = parts.withColumns({"rule": rule, "_ruled": verdict})
    blocked = matching_urls(ruled.filter("rule is null").select("url"), mined).withColumn("_mined", F.lit("block"))
    return ruled.join(blocked, "url", "left").select(
        id_col, "host", "path", "rule", F.coalesce("_ruled", "_mined", F.lit("allow")).alias("verdict")
    )
