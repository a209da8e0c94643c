"""Find member pairs that share at least two groups, without a full self-join of every group.

Such a pair and two of its groups form a 4-cycle. Each cycle is found from its highest-degree node
by following two hops to lower-degree nodes (Chiba and Nishizeki, "Arboricity and subgraph listing
algorithms", 1985). The cost per edge is the smaller of its endpoint degrees, so neither a large
group nor a very frequent member causes quadratic blowup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from normalform.execution import materialize, materialize_all
from normalform.operators.joins import lookup

MEMBERS_PER_TILE = 64


def find_cooccurring_pairs(
    links: DataFrame, group: str, member: str, groups: DataFrame, **metrics: Column
) -> DataFrame:
    """Return (a, b, shared, *metrics) for members a < b that co-occur in `shared` >= 2 groups.

    The group and member columns of `links` must be non-null and have the same type. `metrics` are
    aggregate expressions over the rows of `groups` that each pair shares.
    """
    paths = materialize(
        _paths_on_cycles(materialize(links.select(group, member).distinct()))
    )
    member_pairs = paths.where(~col("from_group")).select(
        least("start", "end").alias("a"),
        greatest("start", "end").alias("b"),
        col("middle").alias("group"),
    )
    overlap_pairs = _pairs_in_overlaps(paths.where("from_group"))
    cooccurrences = (
        member_pairs.unionByName(overlap_pairs)
        .distinct()
        .withColumnRenamed("group", group)
    )
    return (
        lookup(cooccurrences, groups, [group], "left")
        .groupBy("a", "b")
        .agg(
            count("*").alias("shared"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
        .where(col("shared") >= 2)
    )


def _paths_on_cycles(links: DataFrame) -> DataFrame:
    """Return two-hop paths (start, middle, end) on 4-cycles whose highest-ranked node is `start`."""
    group, member = links.columns
    degrees = materialize_all(
        {side: links.groupBy(side).count() for side in (group, member)}
    )
    for side, counts in degrees.items():
        links = links.join(
            counts.where(col("count") >= 2).toDF(side, f"{side}_degree"), side
        )

    def with_rank(side: str, is_group: bool) -> Column:
        degree = col(f"{side}_degree").alias("degree")
        return struct(degree, lit(is_group).alias("is_group"), col(side).alias("node"))

    endpoints = [with_rank(group, True), with_rank(member, False)]
    directions = [
        struct(x.alias("middle"), y.alias("other"))
        for x, y in (endpoints, endpoints[::-1])
    ]
    edges = materialize(links.select(inline(array(*directions))))

    first_hops = edges.where(col("other") > col("middle")).toDF("middle", "start")
    paths = (
        first_hops.join(edges.toDF("middle", "end"), "middle")
        .where(col("end") < col("start"))
        .select(
            col("start.is_group").alias("from_group"),
            *(col(f"{name}.node").alias(name) for name in ("start", "middle", "end")),
        )
    )
    join_keys = ["from_group", "start", "end"]
    cycle_endpoints = (
        paths.groupBy(*join_keys).count().where(col("count") >= 2).drop("count")
    )
    return lookup(paths, cycle_endpoints, join_keys, "left_semi")


def _pairs_in_overlaps(paths: DataFrame) -> DataFrame:
    """Return (a, b, group) for member pairs in the overlap of two groups; all such pairs qualify.

    A group with many similar overlaps would generate duplicate pairs, so pairs are generated from
    the union of its overlaps when that is cheaper. Any extra pairs share fewer than two groups and
    are filtered out downstream.
    """
    directions = [
        struct(col(x).alias("group"), col(y).alias("overlap"))
        for x, y in (("start", "end"), ("end", "start"))
    ]
    overlaps = paths.select(inline(array(*directions)), col("middle").alias("member"))
    separate_cost = (
        overlaps.groupBy("group", "overlap")
        .count()
        .groupBy("group")
        .agg(F.sum(F.pow("count", 2)).alias("cost"))
    )
    union_flags = (
        overlaps.groupBy("group")
        .agg(count_distinct("member").alias("members"))
        .join(separate_cost, "group")
        .select("group", (F.pow("members", 2) <= col("cost")).alias("unite"))
    )
    overlap_key = when(col("unite"), col("group")).otherwise(col("overlap"))
    set_members = lookup(overlaps, union_flags, ["group"])
    set_members = set_members.select(
        struct("group", overlap_key.alias("overlap")).alias("set"), "member"
    )
    return _tiled_pairs(materialize(set_members.distinct())).select(
        "a", "b", "set.group"
    )


def _tiled_pairs(set_members: DataFrame) -> DataFrame:
    """Self-join (set, member) rows into (set, a, b), tiling large sets to spread them over tasks."""
    tile_counts = set_members.groupBy("set").agg(
        ceil(count("*") / MEMBERS_PER_TILE).alias("tiles")
    )
    members = lookup(set_members, tile_counts, ["set"])
    hashed_tile = pmod(xxhash64("member"), col("tiles"))
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    left = members.select("set", hashed_tile.alias("tile"), col("member").alias("a"))
    right = members.select("set", all_tiles.alias("tile"), col("member").alias("b"))
    return left.hint("merge").join(right, ["set", "tile"]).where(col("a") < col("b"))
