"""Judge URLs by rules, and hosts without a rule by their place in the link graph.

Trust flows along links from trusted hosts (Gyöngyi, Garcia-Molina and Pedersen, "Combating web spam
with TrustRank", VLDB 2004). Distrust flows against links from blocked hosts, because a host chooses
whom it links to but not who links to it (Krishnan and Raj, "Web spam detection with Anti-Trust
Rank", AIRWeb 2006).
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
    zeroifnull,
)

from normalform.llm.columns import (
    evaluate_once,
    lower_ascii,
    null_to_empty,
    unnest_row,
    nest_row,
)
from normalform.llm.staging import stage, store

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s[^<>]*?\bhref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """Fits a host and its subdomains wherever the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    seeds: DataFrame | None = None,
    threshold: float = 0.05,
    damping: float = 0.85,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the host's `trust` and `distrust` to each page.

    The longest rule that fits decides, and on a tie the one that blocks. Any other page is blocked
    if its host's distrust reaches `threshold` and exceeds its trust. A host is a seed if more than
    half of its pages fall under rules of one verdict, or if `seeds` lists it as (host, verdict).

    The host follows the first `://`, with A to Z lower-cased. A null URL, or one without `://`,
    has an empty host and path, takes no part in the graph and is allowed. Null HTML has no links.
    Links between two hosts count once, however often they or their pages repeat. Other columns
    are kept.
    """
    host, path = (
        regexp_extract(null_to_empty("row.url"), _HOST_AND_PATH, part)
        for part in (1, 2)
    )
    rows = evaluate_once(nest_row(pages), host=lower_ascii(host), path=path)
    rows = rows.withColumn("rule", _match_longest_rule(rules))

    ruled = _aggregate_host_verdicts(rows)
    if seeds is not None:
        ruled = ruled.union(seeds.select(lower_ascii(col("host")), "verdict"))
    linked = array_distinct(regexp_extract_all("row.html", lit(_LINKED_HOST)))
    links = rows.where(col("host") != "").select(
        col("host").alias("source"),
        explode(transform(linked, lower_ascii)).alias("target"),
    )
    ranks = rank_hosts(links, ruled, damping, tolerance)

    trust = zeroifnull("trust")
    distrust = zeroifnull("distrust")
    by_rank = when((distrust >= threshold) & (distrust > trust), BLOCK).otherwise(ALLOW)
    return unnest_row(
        rows.join(ranks, "host", "left"),
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce("rule.verdict", by_rank),
        trust=trust,
        distrust=distrust,
    )


@stage
def rank_hosts(
    links: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """(host, trust, distrust) by personalised PageRank over (source, target) links.

    Ranks are scaled so that a seed starts with 1, which makes thresholds independent of the size
    of the graph. Each step passes on only what arrived in the step before, for both ranks at once,
    until no host receives more than `tolerance`. What reaches a dead end stays there.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be below 1 and tolerance above 0")
    links = store(links.where(col("source") != col("target")).distinct())
    forward = links.select(lit(ALLOW), "source", "target")
    backward = links.select(lit(BLOCK), "target", "source")
    routes = forward.union(backward).toDF("verdict", "host", "next_host")
    degrees = store(routes.groupBy("verdict", "host").count())

    arrived = [
        store(
            seeds.select("verdict", "host", lit(1.0).alias("rank")).dropna().distinct()
        )
    ]
    while not arrived[-1].where(col("rank") > tolerance).isEmpty():
        share = damping * col("rank") / col("count")
        # Being stored, both sides are plain shuffles, in which a host with many links is split.
        leaving = store(
            arrived[-1].join(degrees, ["verdict", "host"]).withColumn("rank", share)
        )
        passed = leaving.join(routes, ["verdict", "host"]).groupBy(
            "verdict", "next_host"
        )
        arrived.append(store(passed.sum("rank").toDF("verdict", "host", "rank")))

    def total(verdict: str) -> Column:
        return F.sum(when(col("verdict") == verdict, col("rank")).otherwise(0.0))

    steps = reduce(DataFrame.union, arrived)
    return steps.groupBy("host").agg(
        total(ALLOW).alias("trust"), total(BLOCK).alias("distrust")
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    choices = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"{rule} must {ALLOW} or {BLOCK}")
        on_host = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
        found = struct(lit(rule.host + rule.path), lit(rule.verdict))
        choices.append(when(on_host & col("path").startswith(rule.path), found))
    return coalesce(*choices, lit(None)).cast("struct<name:string,verdict:string>")


def _aggregate_host_verdicts(rows: DataFrame) -> DataFrame:
    """(host, verdict), the verdict being null unless rules give it to most of the host's pages."""
    mostly = [
        when(2 * count_if(col("rule.verdict") == verdict) > count("*"), verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    return rows.groupBy("host").agg(coalesce(*mostly).alias("verdict"))
