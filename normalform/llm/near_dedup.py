"""Group near-duplicate documents with tensored MinHash, verifying every edge on full shingle sets.

Texts are split on ASCII whitespace, with A-Z lowercased. Two documents share an edge if their
shingle sets meet the similarity threshold, and each connected component is a group. LSH buckets
have no size cap, but the pairs within a bucket are never fully enumerated:

1. Collapse exact duplicates into one node.
2. Build table keys only from half keys shared with another node.
3. Compare each bucket's nodes with its pivot, the most central node. This resolves most groups.
4. If a bucket still spans several components, compare its nodes in blocks of bounded size. Two
   blocks are compared only if one contains nodes outside the bucket's main component.

A null, empty or whitespace-only text has no shingles and no edges. Rows are distinguished by their
text, so null and duplicate ids are safe.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    explode,
    first,
    flatten,
    floor,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from normalform.llm.arrays import rebatch_by_text_size
from normalform.llm.columns import (
    digest,
    document_key,
    null_to_empty,
    unnest_row,
    nest_row,
)
from normalform.llm.minhash import SimilarityConfig
from normalform.llm.staging import disable_broadcast, stage, store
from normalform.operators.components import connected_components
from normalform.operators.ordering import SortedGroups

BLOCK_SHINGLES = 500_000

# Minimum weight of a node in shingles, which bounds the number of nodes per block.
_NODE_SHINGLES = 500
_BATCH_BYTES = 2 << 20


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each document.

    `component_id` is the smallest id in the document's group, and is null only if all ids in the
    group are null. Other columns are ignored.
    """
    members = _assign_groups(docs, similarity, block_shingles)
    return members.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Null ids sort last, and ties on id are broken by a hash. Rows with the same id and text are
    deduplicated even if the text is empty.
    """
    members = _assign_groups(docs, similarity, block_shingles)
    is_first = col("first.document") == col("document")
    retained_keys = store(members.where(is_first).groupBy("document").count())
    rows = nest_row(docs, document=document_key())
    rows = rows.join(retained_keys.hint("shuffle_hash"), "document", "left_semi")
    has_duplicates = not retained_keys.where(col("count") > 1).isEmpty()
    return unnest_row(rows.dropDuplicates(["document"]) if has_duplicates else rows)


@stage
def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Label each row with its group's representative row in the `first` column."""
    texts = docs.select(
        col("doc_id").cast("bigint"),
        null_to_empty("text").alias("text"),
        document_key().alias("document"),
    )
    rows = _assign_nodes(texts, similarity)
    candidates = rows.where(col("rank").isNotNull())
    components = _find_components(texts, candidates, similarity, block_shingles)
    members = store(_with_component(rows.drop("lefts", "rights", "rank"), components))
    sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "document")
    representatives = store(
        members.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    return members.join(representatives, "component").drop("component", "node")


@stage
def _assign_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each row the `node` id of its text.

    One row per node also carries the node's `_find_shared_half_keys` result, if any.
    """
    sketches = store(_compute_sketches(texts, similarity))
    by_digest = sketches.where(col("n_shingles") > 0).groupBy("digest")
    nodes = store(
        by_digest.agg(F.min("row").alias("node"), first("halves").alias("halves"))
    )
    return (
        sketches.join(nodes.drop("halves"), "digest", "left")
        .join(
            _find_shared_half_keys(nodes, similarity).withColumnRenamed("node", "row"),
            "row",
            "left",
        )
        .withColumn("node", coalesce("node", "row"))
        .drop("digest", "halves", "row")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            sets = similarity.shingle_sets(batch["text"])
            with_counts = batch.append_column(
                "n_shingles", sets.value_lengths().cast(pa.int64())
            )
            yield with_counts.drop_columns("text").append_column(
                "halves", similarity.halves(sets)
            )

    schema = "doc_id long, document binary, digest binary, n_shingles long, halves array<long>"
    sketches = texts.withColumn("digest", digest(col("text"))).mapInArrow(
        sketch_batches, schema
    )
    return sketches.withColumn("row", monotonically_increasing_id())


@stage
def _find_components(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return (node, component) for each node that shares a table key with another.

    Shingle sets are larger than their texts, so texts are shuffled and the sets are recomputed at
    comparison time.
    """
    pivots = _select_bucket_pivots(nodes)
    anchors = pivots.groupBy("node").agg(max_by("pivot", "pivot_rank").alias("anchor"))
    nodes = store(nodes.join(anchors, "node"))
    candidate_keys = nodes.select("document", "node").hint("shuffle_hash")
    texts = store(
        texts.join(candidate_keys, "document").select("node", "text").distinct()
    )

    edges = _verify_pairs(pivots, texts, similarity)
    nodes = store(_with_component(nodes, connected_components(edges)))
    edges = _find_cross_component_edges(nodes, texts, similarity, block_shingles)
    merged_components = store(connected_components(edges).toDF("component", "merged"))
    joined = nodes.join(merged_components, "component", "left")
    return joined.select("node", coalesce("merged", "component").alias("component"))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _find_shared_half_keys(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes with shared half keys in both `lefts` and `rights`, with their pivot `rank`.

    Nodes with frequent half keys rank higher, which favours a group's original document.
    """
    half_keys = nodes.select("node", posexplode("halves").alias("place", "half"))
    shared_keys = store(half_keys.groupBy("half").count().where(col("count") > 1))
    is_left = col("place") < similarity.half_keys
    tie_break = xxhash64("node") / 2.0**65
    return (
        disable_broadcast(half_keys)
        .join(shared_keys, "half")
        .groupBy("node")
        .agg(
            collect_list(when(is_left, col("half"))).alias("lefts"),
            collect_list(when(~is_left, col("half"))).alias("rights"),
            (F.sum("count") + tie_break).alias("rank"),
        )
        .where((size("lefts") > 0) & (size("rights") > 0))
    )


def _explode_table_keys(nodes: DataFrame, *columns: str) -> DataFrame:
    """Return one row per node and LSH table `key`."""
    rows = nodes.select(*columns, "rights", explode("lefts").alias("left"))
    rows = rows.select(*columns, "left", explode("rights").alias("right"))
    return disable_broadcast(
        rows.select(*columns, xxhash64("left", "right").alias("key"))
    )


@stage
def _select_bucket_pivots(nodes: DataFrame) -> DataFrame:
    """Pair each `node` with the `pivot` (highest-ranked node) of every bucket it shares."""
    keys = _explode_table_keys(nodes, "node", "rank", "n_shingles")
    buckets = keys.groupBy("key").agg(
        max_by("node", "rank").alias("pivot"),
        max_by("n_shingles", "rank").alias("pivot_shingles"),
        F.max("rank").alias("pivot_rank"),
        count("*").alias("size"),
    )
    buckets = store(buckets.where(col("size") > 1))
    return keys.join(buckets, "key").drop("key", "rank", "size").distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the similar (node, pivot) pairs, skipping those whose set sizes rule out a match."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            is_similar = similarity.are_similar(batch["text"], batch["pivot_text"])
            yield batch.select(["node", "pivot"]).filter(is_similar)

    sizes = col("n_shingles"), col("pivot_shingles")
    return (
        pairs.where(
            (col("node") != col("pivot")) & similarity.is_met(least(*sizes), *sizes)
        )
        .join(texts, "node")
        .join(texts.toDF("pivot", "pivot_text"), "pivot")
        .select("node", "pivot", "text", "pivot_text")
        .mapInArrow(verify_batches, "node long, pivot long")
    )


def _find_cross_component_edges(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Find edges between components that the pivot comparisons missed."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        components = np.array(tile["component"])
        is_left = np.array(tile["is_left"])
        edges = similarity.spanning_links(
            tile["text"].combine_chunks(), components, is_left
        )
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    members = _tile_members(_assign_blocks(nodes, block_shingles))
    tiles = members.join(nodes.select("node", "component"), "node").join(texts, "node")
    return tiles.groupBy("left_block", "right_block").applyInArrow(
        compare_tile, "a long, b long"
    )


@stage
def _assign_blocks(nodes: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each node to a `block` of bounded size, co-locating nodes by anchor and component."""
    single_group = nodes.withColumn("all", lit(0))
    ordered = SortedGroups.of(single_group, ["all"], ["anchor", "component", "node"])
    rows = ordered.with_sum_before(
        "before", greatest("n_shingles", lit(_NODE_SHINGLES))
    ).rows
    return rows.withColumn("block", floor(col("before") / block_shingles))


@stage
def _tile_members(nodes: DataFrame) -> DataFrame:
    """Return the nodes to compare per block pair as (left_block, right_block, is_left, node)."""
    keys = _explode_table_keys(nodes, "node", "rank", "component", "block")
    mixed_buckets = (
        keys.groupBy("key")
        .agg(
            max_by("component", "rank").alias("main"),
            (F.min("component") < F.max("component")).alias("mixed"),
        )
        .where("mixed")
    )
    non_main_node = when(col("component") != col("main"), col("node"))
    bucket_blocks = store(
        keys.join(store(mixed_buckets), "key")
        .groupBy("key", "block")
        .agg(
            collect_list(non_main_node).alias("outsiders"),
            collect_list("node").alias("nodes"),
        )
    )
    left_blocks = bucket_blocks.where(size("outsiders") > 0).select(
        "key", "block", "outsiders"
    )
    right_blocks = bucket_blocks.select("key", "block", "nodes").toDF(
        "key", "right_block", "nodes"
    )
    block_pairs = left_blocks.toDF("key", "left_block", "outsiders").join(
        right_blocks, "key"
    )
    sides = explode(create_map(lit(True), "outsiders", lit(False), "nodes"))
    return (
        block_pairs.select("left_block", "right_block", sides.alias("is_left", "side"))
        .groupBy("left_block", "right_block", "is_left")
        .agg(explode(array_distinct(flatten(collect_set("side")))).alias("node"))
    )
