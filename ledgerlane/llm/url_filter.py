"""URL filters: fixed rules first, then the reputation of the host.

A host's reputation is the share of its labelled pages that are bad, shrunk towards what
is known of its surroundings: from the host to its registered domain, to the public suffix
and to all pages.  Each level has a beta prior.  Its mean comes from the level above,
without the node's own pages, and its strength from how much the nodes of the level differ
beyond chance (empirical Bayes).  A host is blocked once even the lower bound of its
posterior share is above the limit, so a few bad pages on a new host block nothing.

Everything is built-in DataFrame functions over counts per host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.session import settle, store
from ledgerlane.sources.tables import read_table

# (verdict, host and path): a rule covers its host and all subdomains.
RULES = (("block", "net/"), ("allow", "example.net/en/"),
         ("block", "example.com/de/"), ("allow", "org/fr/"))
# A host is blocked when more than this share of its pages is surely bad.
BAD_SHARE = 0.5
# One-sided 95% bound of a normal distribution.
BOUND = 1.645
# Bounds of the correlation between a node's pages: a prior is worth 999 to 2 pages.
LEAST_TIE, MOST_TIE = 0.001, 1 / 3
SALTS = 32

# Second-level registries under a country code, such as co.uk.
SUFFIX = r"(?:(?:ac|co|com|edu|gov|ne|net|or|org)\.[a-z]{2}|[^.]*)$"
LEVELS = ("suffix", "domain", "host")


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    host = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1))


def matched_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest ``rule`` that fits and its ``verdict``; the first of equals, null for none."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    # The last condition added is asked first.
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        both = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, both).otherwise(found)
    return found


def _attach(rows: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """Left join with one row of ``side`` per key, where one key may hold most ``rows``.

    A side too large to broadcast is repeated for 32 salts, so a hot key spreads over as
    many tasks.
    """
    side, small = settle(side)
    if small:
        return rows.join(F.broadcast(side), key, "left")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    return (rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS))
                            .cast("int"))
            .join(side.select("*", salts), [key, "_salt"], "left").drop("_salt"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages per host, from ``outcomes`` (``host``, ``bad``).

    ``bad`` is true, false or null for a page that nobody labelled; a host without labels
    gets what its surroundings suggest.  Columns: ``host``, ``pages`` (labelled ones),
    ``bad``, ``share`` (posterior mean), ``low`` and ``high`` (its bounds).  A null host
    counts as an empty one.
    """
    host = F.coalesce("host", F.lit(""))
    address = host.rlike(r"^[0-9.]+(:[0-9]*)?$|^\[")
    counts = store(
        outcomes.groupBy(host.alias("host")).agg(
            F.count("bad").alias("pages"), F.count_if("bad").alias("bad"))
        .withColumn("domain", F.when(address, F.col("host")).otherwise(
            F.regexp_extract("host", rf"(?:^|\.)((?:[^.]+\.)?{SUFFIX})", 1)))
        .withColumn("suffix", F.when(address, F.lit("")).otherwise(
            F.regexp_extract("host", rf"(?:^|\.)({SUFFIX})", 1))), "host-counts")
    pages, bad = counts.agg(F.sum("pages"), F.sum("bad")).first()
    above = key = None
    for level in LEVELS:
        nodes = counts.groupBy(level, *([key] if key else [])).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        if key:
            nodes = _attach(nodes, above, key)
        else:
            nodes = nodes.select("*", F.lit(pages or 0).alias("_pages"), F.lit(1.0).alias("_more"),
                                 F.lit((bad or 0) + 0.5).alias("_bad"))
        # What the rest of the level above says of this node.
        mean = (F.col("_bad") - F.col("bad")) / (F.col("_pages") + F.col("_more") - F.col("pages"))
        nodes = store(nodes.withColumn("mean", mean), f"{level}-counts")
        chance = F.col("mean") * (1 - F.col("mean"))
        more = F.sum(F.pow(F.col("bad") - F.col("pages") * F.col("mean"), F.lit(2))
                     - F.col("pages") * chance)
        room = F.sum(F.col("pages") * (F.col("pages") - 1) * chance)
        tie = nodes.agg(F.try_divide(more, room)).first()[0]
        tie = min(MOST_TIE, max(LEAST_TIE, tie if tie is not None else MOST_TIE))
        strength = 1 / tie - 1
        above, key = nodes.select(
            level, F.col("pages").alias("_pages"), F.lit(strength).alias("_more"),
            (F.col("bad") + strength * F.col("mean")).alias("_bad")), level
    weight = F.col("pages") + strength
    share = (F.col("bad") + strength * F.col("mean")) / weight
    spread = BOUND * F.sqrt(F.col("share") * (1 - F.col("share")) / (weight + 1))
    return nodes.withColumn("share", share).select(
        "host", "pages", "bad", "share",
        F.greatest(F.lit(0.0), F.col("share") - spread).alias("low"),
        F.least(F.lit(1.0), F.col("share") + spread).alias("high"))


def shouting(html: str) -> Column:
    """Whether capitals and symbols make up most of a page's visible text; null without text."""
    unseen = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
    text = F.regexp_replace(F.col(html).cast("string"), unseen, "")
    text = F.regexp_replace(text, r"<[^>]*>|\s+", "")
    loud = F.length(F.regexp_replace(text, r"[^\p{Lu}\p{P}\p{S}]+", ""))
    return F.when(F.length(text) > 0, 2 * loud > F.length(text))


def judge_urls(pages: DataFrame, outcomes: DataFrame, url_col: str = "url",
               rules: Sequence[tuple[str, str]] = RULES, bad_share: float = BAD_SHARE) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to each page.

    ``outcomes`` holds the URL of every page that was looked at and whether it is ``bad``,
    null if unknown.  The longest rule that fits decides; elsewhere the host's reputation
    does.  Rules are a short list of (verdict, host/path).  Null URLs and those without
    ``://`` have an empty host and are judged by each other's pages.  Every row counts,
    repeated ones too, and columns of the added names are replaced.  An empty table gives
    no rows.
    """
    host, path = url_parts(url_col)
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(F.struct(*kept).alias("page"), host.alias("host"), path.alias("path"))
    hosts = host_reputation(outcomes.select(host.alias("host"), "bad"))
    blocked = hosts.where(F.col("low") > bad_share).select("host", F.lit(True).alias("blocked"))
    rows = _attach(rows, blocked, "host").withColumn(
        "ruled", matched_rule(F.col("host"), F.col("path"), rules))
    return rows.select("page.*", "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce(
        "ruled.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page by URL rules and by how its host's pages read."""
    pages = read_table(spark, root, "pages")
    outcomes = pages.select("url", shouting("html").alias("bad"))
    return judge_urls(pages.select("page_id", "url"), outcomes).drop("url")
