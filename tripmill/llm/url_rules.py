"""Judges URLs by pattern rules without trying every rule on every URL.

A rule is a regular expression with the literal tokens that any match must
contain. Rules are indexed by the rarest of their tokens. A URL looks up its own
tokens in that index, and only the rules found there run their expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENS = r"[^a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host + path. Of all rules that match, the highest ``priority`` decides, then the longest name."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    priority: int = 0


def site_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A rule for a host with all its subdomains, and for paths that start with ``path``."""
    # The last part of a path may go on in the URL, so it is no whole token there.
    whole = re.split(TOKENS, (host + path[: path.rfind("/") + 1]).lower())
    return UrlRule(host + path, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path) if path else '(?:/|$)'}", tuple(t for t in whole if t), verdict, 1)


def word_rules(name: str, words: str, anywhere: bool = False) -> list[UrlRule]:
    """Rules of one name that block each of some words, or words joined by hyphens, in the host or ``anywhere``, in any case.

    Each word is a rule of its own, found by its own tokens, and stands alone: ``pills`` does not match ``spills``.
    """
    start = r"(?i)(?<![a-z0-9])" if anywhere else r"(?i)^(?:[^/]*[^/a-z0-9])?"
    return [UrlRule(name, rf"{start}{word}(?![a-z0-9])", tuple(word.split("-")), "block") for word in words.split()]


#: Patterns for sites that carry little text of worth, whatever else is known about them.
JUNK_PATTERNS = (
    *word_rules("link farm", "spam-farm spamfarm link-farm linkfarm"),
    *word_rules("casino", "casino casinos", anywhere=True),
    *word_rules("betting", "bets betting gambling sportsbook bookmaker bookmakers poker slots jackpot jackpots"),
    *word_rules("adult", "xxx", anywhere=True),
    *word_rules("adult", "porn porno nsfw hentai escorts camgirls sexcam sexcams"),
    # Schools and carers for adults are no such sites.
    UrlRule("adult", r"(?i)^(?:[^/]*[^/a-z0-9])?adult(?![a-z0-9]|-(?:education|learning|literacy|school|care|social)\b)", ("adult",), "block"),
    *word_rules("pharmacy", "pills viagra cialis levitra tramadol xanax cheap-meds online-pharmacy discount-pharmacy"),
    *word_rules("advertising", "ads adserver ad-server adservice popunder popunders banners doubleclick"),
    *word_rules("tracking", "tracker trackers tracking telemetry clicktrack click-track pixel-track"),
    UrlRule("login page", r"(?i)^[^/]+/(?:[^?]*/)?login(?:\.\w+)?/?$", ("login",), "block"),
    UrlRule("shopping cart", r"(?i)^[^/]+/(?:[^?]*/)?cart/?$", ("cart",), "block"),
)


def url_host(url: str = "url") -> Column:
    """From after the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://`` or url."""
    host = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_index(spark: SparkSession, rules: list[UrlRule]) -> DataFrame:
    """One row per rule under its rarest token: the one that the fewest rules name, the longest of these."""
    named = [t for rule in rules for t in set(rule.tokens)]
    rows = []
    for rule in rules:
        if not rule.tokens:
            raise ValueError(f"rule {rule.name!r} has no literal token to be found by")
        rows.append((min(rule.tokens, key=lambda t: (named.count(t), -len(t), t)), rule.name, rule.pattern, rule.verdict, rule.priority))
    return spark.createDataFrame(rows, "token string, rule string, pattern string, verdict string, priority int")


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` and ``by_site`` to every page; existing columns of these names are replaced.

    ``rule`` names the deciding rule, and ``by_site`` says whether that is a site's rule. A page that
    no rule matches is allowed, and so are null urls and texts that are no urls: their host is empty.
    Repeated pages are judged each for itself, and long urls are searched whole. An empty table stays empty.
    """
    made = {"host", "path", "rule", "verdict", "by_site"}
    kept = [c for c in (pages.columns if keep is None else keep) if c.lower() not in made]
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*(F.col(f"`{c}`") for c in kept), url_host(url).alias("host"), url_path(url).alias("path")).alias("page"),
    )
    address = F.concat("page.host", "page.path")
    tokens = rows.select("row", "page", F.explode(F.array_distinct(F.split(F.lower(address), TOKENS))).alias("token"))
    candidates = tokens.join(rule_index(pages.sparkSession, rules), "token", "left")
    matched = F.when(F.regexp_like(address, F.col("pattern")), F.struct("priority", F.length("rule").alias("length"), "rule", "verdict"))
    # The tokens of a page lie in one task, so only one row per page goes on from there.
    best = candidates.groupBy("row").agg(F.first("page").alias("page"), F.max(matched).alias("best"))
    return best.select(
        "page.*",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
        F.coalesce(F.col("best.priority") > 0, F.lit(False)).alias("by_site"),
    )
