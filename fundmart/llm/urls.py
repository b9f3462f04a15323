"""URL filters: pattern rules indexed by their rarest literal token.

A rule can only fit a URL that holds all of the rule's literal tokens. Each rule is therefore filed under the one of
them that is rarest among the URLs at hand; a URL fetches the rules filed under its own tokens, and only these run
their regular expressions.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[^a-z0-9]+"


class Rule(NamedTuple):
    """``pattern`` is matched on host and path; ``tokens`` are words that every fitting URL holds in full.

    Site rules (those with a ``site``) come before topic rules, longer sites before shorter ones.
    """

    action: str
    site: str | None
    pattern: str
    tokens: list[str]


def site_rule(action: str, site: str) -> Rule:
    """A rule like ``example.net/en/``: the host and all its subdomains, for paths that start as given."""
    tokens = re.split(SEPARATORS, site.lower())[:-1]  # what ends the site may go on in the URL
    return Rule(action, site, rf"^([^/]*\.)?{re.escape(site)}", [t for t in tokens if t])


def topic_rule(action: str, *words: str) -> Rule:
    """A rule on words that follow each other in the host name with one separator in between, such as ``cheap-pills``."""
    return Rule(action, None, rf"^([^/]*[^a-z0-9/])?{'[^a-z0-9/]'.join(words)}([^a-z0-9]|$)", list(words))


#: Unwanted topics: words that stand for them in host names, alone or with one of AROUND, and telling pairs of words.
TOPICS = {
    "gambling": "casino casinos betting gambling poker roulette blackjack baccarat jackpot sportsbook bookmaker bookmakers slots bingo lottery",
    "adult": "porn porno pornos xxx xxxvideos hentai milf nudes camgirls sexcam sexcams sexchat escorts erotic erotica",
    "adverts": "ads adserver adservers adservice adserving adtech adtrack adtracker adtracking adclick adclicks popads popunder clickbank clicktrack",
    "spam": "spam viagra cialis levitra tramadol pills paydayloans replicawatches linkfarm spamfarm getrichquick",
}
PAIRS = [
    "spam farm", "link farm", "link exchange", "cheap pills", "diet pills", "payday loans", "replica watches", "sports bet", "free bet", "free spins",
    "sex cam", "sex chat", "sex videos", "adult videos", "adult dating", "ad server", "ad service", "ad track", "ad tracker", "ad tracking", "ad click",
    "click track", "click tracker", "banner exchange", "get rich", "fast cash", "easy money",
]
AROUND = "best big buy cheap club free hub live my online play pro shop site top win world".split()


def topic_rules() -> list[Rule]:
    """A rule for each spelling: the words alone, separated, and written as one."""
    words = " ".join(TOPICS.values()).split()
    pairs = [pair.split() for pair in PAIRS]
    joined = {a + b for a, b in pairs} | {a + w for w in words for a in AROUND} | {w + a for w in words for a in AROUND}
    return [topic_rule("block", *pair) for pair in pairs] + [topic_rule("block", word) for word in sorted(joined | set(words))]


RULES = [
    site_rule("block", "net/"),
    site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"),
    site_rule("allow", "org/fr/"),
    *topic_rules(),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host, and path up to the query or fragment; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Per row of ``pages`` (page_id, url): page_id, host, path, the site ``rule`` that decides (else null), verdict.

    The longest fitting site rule decides, else any topic rule that fits, else the URL is allowed. Null URLs and those
    without ``://`` have an empty host and path, which no rule fits. Repeated rows are judged alike.
    """
    spark = pages.sparkSession
    listed = spark.createDataFrame(rules or RULES, "action string, site string, pattern string, tokens array<string>")
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    places = parts.select("host", "path").distinct().withColumn("place", F.concat("host", "path"))
    tokens = places.select("*", F.explode(F.array_distinct(F.split(F.lower("place"), SEPARATORS))).alias("token"))

    wanted = listed.select("*", F.explode("tokens").alias("token"))
    seen = tokens.join(wanted.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.struct(F.coalesce("n", F.lit(0)), "token")
    index = wanted.join(seen, "token", "left").groupBy("action", "site", "pattern").agg(F.min_by("token", rarity).alias("token"))

    order = F.struct(F.coalesce(F.length("site"), F.lit(0)).alias("length"), F.col("site"), F.col("action"))
    fitting = tokens.join(index, "token").where("place RLIKE pattern")
    decided = fitting.groupBy("host", "path").agg(F.max(order).alias("best"))
    return parts.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.site").alias("rule"), F.coalesce("best.action", F.lit("allow")).alias("verdict")
    )
