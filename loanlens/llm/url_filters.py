"""URL filters: rules for hosts and paths, and trust spread over the host graph.

Rules decide the urls they fit. For the rest, two personalised PageRanks run
over the links between hosts: trust flows along links from hosts the rules
allow, distrust flows against them from hosts the rules block. Each is divided
by the rank the host gets when every host is a seed, so a score says what share
of the pages around a host the rules allow or block, however many neighbours
it has.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.sources.store import materialize

#: Verdict and rule (host, then path); a rule fits its host and all subdomains.
Rule = tuple[str, str]
STEPS_PER_JOB = 8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith("/" + start),
            F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, rule in rules
        for name, _, start in [rule.partition("/")]
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts, ``a`` to ``b``, once each: absolute links in the html, and domains.

    A host and the domain above it (``blog.example.com``, ``example.com``)
    answer for each other and are linked both ways.
    """
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?(\w+://[^"'\s>]+)"""), F.lit(1))
    found = pages.select(F.col("host").alias("a"), F.explode(targets).alias("to"))
    found = found.select("a", split_url(F.col("to"))[0].alias("b"))
    names = F.split("host", r"\.")
    level = F.sequence(F.lit(1), F.size(names) - 2)
    domains = (
        pages.select("host").distinct().filter(F.size(names) > 2)
        .select(names.alias("names"), F.explode(level).alias("k"))
        .select(*[F.array_join(F.slice("names", F.col("k") + i, F.size("names")), ".").alias(c) for i, c in ((0, "a"), (1, "b"))])
    )
    both = found.union(domains).union(domains.select("b", "a"))
    return both.filter("a != '' and b != '' and a != b").distinct()


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """Personalised PageRank of several kinds at once.

    ``seeds`` has ``kind``, ``host`` and ``score``; ``links`` has ``kind``,
    ``a`` and ``b``. Returns ``kind``, ``host`` and ``score``, which add up to
    the seeds' scores per kind. A host without a link to follow keeps its own
    score. Steps are taken until what they still move is below ``tolerance``
    of the whole, a number that depends on ``damping`` alone.
    """
    degree = links.groupBy("kind", "a").agg(F.count("*").alias("n"))
    share = (F.lit(damping) / F.col("n")).alias("share")
    steps = materialize(links.join(degree, ["kind", "a"]).select("kind", F.col("a").alias("host"), "b", share), "host-steps")
    rank = seeds = materialize(seeds.select("kind", "host", "score"), "host-seeds")
    for step in range(1, math.ceil(math.log(tolerance) / math.log(damping)) + 1):
        moved = rank.join(steps, ["kind", "host"], "left").select(
            "kind", F.coalesce("b", "host").alias("host"), F.col("score") * F.coalesce("share", F.lit(damping))
        )
        stay = seeds.select("kind", "host", F.col("score") * (1 - damping))
        rank = stay.union(moved).toDF("kind", "host", "score").groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % STEPS_PER_JOB == 0:
            rank = materialize(rank, "host-rank")
    return rank


def judge_urls(pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.25) -> DataFrame:
    """Allow or block every page of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict``, and the host's ``trust`` and ``distrust``. The longest rule
    that fits decides. Other pages are blocked when their host's distrust is
    above ``threshold`` and above its trust. Both lie between 0 and 1: the
    share of pages that rules allow, or block, on the host and those linked to
    it, near ones weighing most.

    A null url, or one without ``://``, has an empty host and path; like hosts
    that no rule's influence reaches, such pages are allowed. Repeated rows
    are judged alike. Other columns are not read.
    """
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", "html", host.alias("host"), path.alias("path")).withColumn(
        "found", matching_rule(F.col("host"), F.col("path"), rules)
    )
    ruled = F.col("found.verdict")
    shares = [F.avg(F.when(ruled == kind, 1.0).otherwise(0.0)).alias(kind) for kind in ("allow", "block")]
    every = [F.lit(1.0).alias(f"{kind}_all") for kind in ("allow", "block")]
    kinds = ["allow", "allow_all", "block", "block_all"]
    seeds = (
        judged.filter("host != ''").groupBy("host").agg(*shares).select("*", *every)
        .select("host", F.explode(F.create_map(*[x for k in kinds for x in (F.lit(k), F.col(k))])).alias("kind", "score"))
        .filter("score > 0")
    )
    links = materialize(host_links(judged), "host-links")
    forward, against = links.select("a", "b"), links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    both = forward.withColumn("kind", F.explode(F.array(*map(F.lit, kinds[:2])))).unionByName(
        against.withColumn("kind", F.explode(F.array(*map(F.lit, kinds[2:]))))
    )
    scores = spread(seeds, both).groupBy("host").pivot("kind", kinds).agg(F.first("score"))
    trust, distrust = (
        F.coalesce(F.col(kind) / F.col(f"{kind}_all"), F.lit(0.0)) for kind in ("allow", "block")
    )
    spread_verdict = F.when((distrust > threshold) & (distrust > trust), "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce(ruled, spread_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
