"""URL filtering by rules and by the company a host keeps.

Rules settle the pages they fit. The hosts of settled pages are the seeds of
two rankings over the links between hosts: trust flows from allowed hosts to
those they link to, and distrust flows backwards from blocked hosts to those
that link to them. Every other page gets the verdict of its host.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechlens.llm.common import stored, unused

DAMPING = 0.85
STEPS = 20
# Steps between two stored copies of a ranking.
STORED_EVERY = 5
# A host is blocked if distrust is more than this share of its trust and distrust together.
MAX_DISTRUST = 0.5

_HREF = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def lower_ascii(value: Column) -> Column:
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    after = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(lower_ascii(after), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as (``rule``, ``verdict``), or null.

    A rule is a host and the beginning of a path, like ``example.org/en/``; it
    fits the host and its subdomains. ``rules`` maps rules to verdicts.
    """
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), -r.index("/"), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links between different hosts: (``a``, ``b``, ``weight``), the share of a's outgoing links that lead to b."""
    found = pages.select(
        host_of(F.col(url)).alias("a"), F.explode(F.regexp_extract_all(html, F.lit(_HREF), F.lit(1))).alias("to")
    )
    counted = (
        found.select("a", host_of(F.concat(F.lit("x:"), F.regexp_extract("to", r"//.*", 0))).alias("b"))
        .where("a <> '' AND b <> '' AND a <> b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("n"))
    )
    return counted


def personalised_rank(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, steps: int = STEPS) -> DataFrame:
    """Personalised PageRank: (``host``, ``rank``) from seeds (``host``, ``mass``) over links (``a``, ``b``, ``n``).

    Every step gives a host its own share of the seed mass and what the hosts
    that link to it pass on, in proportion to their links. Hosts that neither
    the seeds nor their links reach are not returned.
    """
    total = links.groupBy("a").agg(F.sum("n").alias("total"))
    links = stored(links.join(total, "a").select("a", "b", (F.col("n") / F.col("total")).alias("weight")), "host-links")
    start = seeds.select("host", (F.col("mass") * (1 - damping)).alias("rank"))
    if links.isEmpty():
        return start
    rank = start = stored(start, "seeds")
    for step in range(1, steps + 1):
        passed = rank.join(links, rank["host"] == links["a"]).select(
            F.col("b").alias("host"), (F.col("rank") * F.col("weight") * damping).alias("rank")
        )
        rank = start.union(passed).groupBy("host").agg(F.sum("rank").alias("rank"))
        if step % STORED_EVERY == 0:
            rank = stored(rank, "rank")
    return rank


def filter_urls(
    pages: DataFrame, rules: dict[str, str], url: str = "url", html: str = "html", max_distrust: float = MAX_DISTRUST
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` ("allow" or "block"), ``trust`` and ``distrust`` to every page.

    The longest fitting rule decides. Without one, the host is blocked if
    distrust outweighs trust; a host that no seed reaches is allowed. A host's
    seed mass is its share of all pages that rules allow or block, so a host
    with both kinds has both. A null url or one without ``://`` has an empty
    host and is allowed. All rows are kept, and columns named like a new one
    are replaced; ``html`` is only read for links and dropped.
    """
    new = ("host", "path", "rule", "verdict", "trust", "distrust")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (*new, html)]
    fitting, other = unused(pages, "_rule", "_host")
    judged = pages.select(*kept, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = judged.withColumn(fitting, fitting_rule(F.col("host"), F.col("path"), rules))

    counted = judged.where(F.col(fitting).isNotNull()).groupBy("host", F.col(f"{fitting}.verdict").alias("verdict")).agg(F.count("*").alias("n"))
    counted = stored(counted, "settled")
    links = stored(host_links(pages, url, html), "links")
    ranks = []
    for verdict, name, edges in (
        ("allow", "trust", links),
        ("block", "distrust", links.select(F.col("b").alias("a"), F.col("a").alias("b"), "n")),
    ):
        own = counted.where(F.col("verdict") == verdict)
        total = own.agg(F.sum("n")).first()[0] or 1
        rank = personalised_rank(own.select("host", (F.col("n") / total).alias("mass")), edges)
        ranks.append(rank.withColumnRenamed("rank", name))
    hosts = ranks[0].join(ranks[1], "host", "full").fillna(0.0, ["trust", "distrust"])
    hosts = stored(hosts, "host-ranks").withColumnRenamed("host", other)
    by_host = F.when(F.col("distrust") > max_distrust * (F.col("trust") + F.col("distrust")), "block").otherwise("allow")
    return judged.join(hosts, F.col("host") == F.col(other), "left").select(
        *kept,
        "host",
        "path",
        F.col(f"{fitting}.rule").alias("rule"),
        F.coalesce(f"{fitting}.verdict", by_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
