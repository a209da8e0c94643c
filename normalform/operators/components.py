"""Connected components by randomized contraction.

In each step, every task computes the components of its local edges, and each node is merged into
the lowest-hash node that any task connects it to. This removes at least a constant fraction of the
nodes in expectation, so the graph keeps shrinking and the number of steps is logarithmic regardless
of its diameter (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020).
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from normalform.execution import materialize
from normalform.operators.joins import lookup

# Limit the number of Arrow edge batches processed at once to bound task memory.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for an undirected graph given as a two-column edge list.

    Each component is labeled with one of its nodes. Nodes with only self-loops are excluded.
    """
    graph = _simplify_graph(edges.toDF("a", "b"))
    merge_tables = []
    while not graph.isEmpty():
        merge_table = materialize(_find_merge_targets(graph, step=len(merge_tables)))
        merge_tables.append(merge_table)
        for side in ("a", "b"):
            graph = graph.join(merge_table.toDF(side, "target"), side).withColumn(
                side, col("target")
            )
            graph = graph.drop("target")
        graph = _simplify_graph(graph)

    # Resolve labels in reverse order so that each merge table is read only once.
    labels = merge_tables.pop() if merge_tables else graph.toDF("node", "component")
    for merge_table in reversed(merge_tables):
        final_labels = labels.toDF("component", "final")
        labels = merge_table.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def find_linked_groups(links: DataFrame, member: str, token: str) -> DataFrame:
    """Group members that are transitively connected by shared tokens.

    Returns one row per member with `group` (the group's smallest member) and the group's `members`
    and `tokens` counts. A null token creates no edge, but its member is still included.
    """
    links = materialize(links.select(member, token).distinct())
    non_null_links = links.where(col(token).isNotNull())
    # Connect all members of a token to one anchor member, which needs only one edge per link.
    anchors = materialize(
        non_null_links.groupBy(token).agg(F.min(member).alias("anchor"))
    )
    components = connected_components(
        non_null_links.join(anchors, token).select(member, "anchor")
    )

    anchor_tokens = anchors.select(col("anchor").alias(member), lit(1).alias("tokens"))
    members = (
        links.select(member, lit(0).alias("tokens"))
        .unionByName(anchor_tokens)
        .groupBy(member)
        .agg(F.sum("tokens").alias("tokens"))
        .join(components.toDF(member, "component"), member, "left")
        .withColumn("component", coalesce("component", member))
    )
    members = materialize(members)
    groups = members.groupBy("component").agg(
        F.min(member).alias("group"),
        count("*").alias("members"),
        F.sum("tokens").alias("tokens"),
    )
    return lookup(members.drop("tokens"), groups, ["component"]).drop("component")


def _simplify_graph(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loops = edges.where(col("a") != col("b"))
    canonical = non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical.distinct())


def _find_merge_targets(graph: DataFrame, step: int) -> DataFrame:
    """Return (node, component), mapping each node to its merge target for this step."""

    # These functions are nested so that they are serialized to the executors by value.
    def find_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
        """Return the lowest node reachable from each node, given edges (a, b) of 0-based ids."""
        parent = np.arange(num_nodes)
        while (parent[a] != parent[b]).any():
            roots = parent[a], parent[b]
            np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        return parent

    def build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit an edge from each node to the lowest-ranked node reachable within its chunk."""
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            endpoints = pa.concat_arrays(
                [batch[side] for side in "ab" for batch in chunk]
            )
            codes = endpoints.field("node").dictionary_encode().indices.to_numpy()
            _, first_indices = np.unique(codes, return_index=True)
            rank_order = np.argsort(endpoints.field("rank").to_numpy()[first_indices])
            nodes = endpoints.take(first_indices[rank_order])
            code_to_index = np.argsort(rank_order)
            roots = find_roots(*np.split(code_to_index[codes], 2), len(nodes))
            yield pa.record_batch({"a": nodes, "b": nodes.take(roots)})

    def with_rank(side: str) -> Column:
        return struct(xxhash64(lit(step), side).alias("rank"), col(side).alias("node"))

    ranked_edges = graph.withColumns({side: with_rank(side) for side in "ab"})
    star_edges = ranked_edges.mapInArrow(build_star_edges, ranked_edges.schema)
    return star_edges.groupBy("a.node").agg(
        min_by("b.node", "b.rank").alias("component")
    )
