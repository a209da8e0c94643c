"""Maintenance jobs for catalogs and bridge tables across incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from normalform.execution import materialize, resolve_output_path
from normalform.functions.text import is_present_and_nonempty
from normalform.operators.catalogs import (
    build_catalog,
    explode_items,
    build_new_catalog_entries,
)
from normalform.operators.columns import union_with_label
from normalform.operators.joins import lookup
from normalform.operators.spelling import find_one_edit_pairs, find_spelling_variants
from normalform.plans.exports import export_files
from normalform.plans.titles import model
from normalform.sinks.table_set import TableSet
from normalform.sources.tables import read_table


def actors_catalog_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new cast names to a copy of the stored catalog, preserving existing IDs.

    Returns the full catalog, where `is_new` marks the rows added by this run.
    """
    target = TableSet(spark, resolve_output_path(spark, output, "actors"))
    target.seed({"stored_actors": read_table(spark, data_dir, "stored_actors")})
    names = explode_items(
        read_table(spark, data_dir, "title_rows"), "cast_list", item="actor_name"
    )

    load = target.begin()
    stored = load.read("stored_actors")
    added = build_new_catalog_entries(names, stored)
    load.append("stored_actors", added)
    load.commit()
    return stored.withColumn("is_new", lit(False)).union(
        added.withColumn("is_new", lit(True))
    )


def actors_renumber(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate stored actors by name and reassign their IDs in name order.

    Atomically writes the catalog, the old-to-new ID mapping and the bridge table, and returns the
    new bridge table. Links to a missing actor or one with a null name are dropped.
    """
    stored = read_table(spark, data_dir, "stored_actors")
    catalog = build_catalog(stored, "actor_name", "actor_id")
    renames = {"actor_id": "old_actor_id"}
    id_map = materialize(
        stored.withColumnsRenamed(renames)
        .join(catalog, "actor_name")
        .drop("actor_name")
    )
    bridge = (
        read_table(spark, data_dir, "stored_show_actors")
        .withColumnsRenamed(renames)
        .join(id_map, "old_actor_id")
        .groupBy("show_id", "actor_id")
        .agg(count("*").alias("merged_links"))
    )
    tables = {"actors": catalog, "actor_id_map": id_map, "shows_actors": bridge}
    written = export_files(
        spark, tables, resolve_output_path(spark, output, "renumbered-actors")
    )
    bridge_with_names = written["shows_actors"].join(written["actors"], "actor_id")
    return bridge_with_names.select("show_id", "actor_id", "actor_name", "merged_links")


def show_actors_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deletes and inserts that sync stored links with the casts of incoming shows.

    Each insert uses the lowest stored ID for its actor name, or null if the name is new.
    """
    incoming = model.filter_non_null_show_ids(read_table(spark, data_dir, "title_rows"))
    actors = read_table(spark, data_dir, "stored_actors")
    join_keys = ["show_id", "actor_name"]

    desired = explode_items(incoming, "cast_list", ["show_id"], "actor_name").distinct()
    stored_links = read_table(spark, data_dir, "stored_show_actors")
    existing = lookup(
        stored_links, incoming.select("show_id").distinct(), ["show_id"], "left_semi"
    )
    existing = existing.join(actors, "actor_id", "left")

    min_actor_ids = actors.groupBy("actor_name").agg(
        F.min("actor_id").alias("actor_id")
    )
    to_insert = desired.join(
        existing.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    changes = {
        "delete": existing.join(desired, join_keys, "left_anti"),
        "insert": lookup(to_insert, min_actor_ids, ["actor_name"], "left"),
    }
    return union_with_label(changes, "link_action").select(
        "show_id", "actor_id", "actor_name", "link_action"
    )


def catalog_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog entries that differ only in case, accents or whitespace.

    The result includes their canonical spelling.
    """
    titles = read_table(spark, data_dir, "title_rows")
    items = {
        c.catalog: explode_items(titles, c.column, item="item_name")
        for c in model.LISTS
    }
    counts = _count_occurrences(union_with_label(items, "catalog_name"))
    return find_spelling_variants(counts, "item_name", within=["catalog_name"])


def actor_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of actor names at edit distance 1, as candidates for merging."""
    names = explode_items(read_table(spark, data_dir, "title_rows"), "cast_list")
    counts = _count_occurrences(names.where(is_present_and_nonempty(col("name"))))
    return find_one_edit_pairs(counts, "name").select(
        col("a.name").alias("name_a"),
        col("b.name").alias("name_b"),
        col("a.occurrences").alias("occurrences_a"),
        col("b.occurrences").alias("occurrences_b"),
    )


def _count_occurrences(items: DataFrame) -> DataFrame:
    return items.groupBy(*items.columns).agg(count("*").alias("occurrences"))
