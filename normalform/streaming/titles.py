"""An actor catalog maintained incrementally from a stream of titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from normalform.execution import materialize, resolve_output_path
from normalform.operators.catalogs import (
    build_bridge,
    explode_items,
    build_new_catalog_entries,
)
from normalform.operators.merge import rows_to_insert_small_batch
from normalform.sinks.table_set import Load, TableSet
from normalform.sources.tables import stream_table
from normalform.streaming.runner import BYTES_PER_BATCH, AVAILABLE_NOW, Trigger, start


def maintain_actor_catalog(
    titles: DataFrame, target: TableSet, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append new rows to `actors` and `shows_actors`, giving each new name the next surrogate key.

    Both tables are committed atomically, so the bridge table never references a missing actor.
    """

    def insert_actors_and_links(batch: DataFrame, load: Load) -> None:
        cast_members = materialize(
            explode_items(batch, "cast_list", ["show_id"], "actor_name").distinct()
        )
        schema_template = cast_members.select(
            lit(None).cast("long").alias("actor_id"), "actor_name"
        )
        load.append(
            "actors",
            build_new_catalog_entries(
                cast_members, load.read_or_empty("actors", like=schema_template)
            ),
        )

        links = build_bridge(cast_members, load.read("actors"))
        existing = load.read_or_empty("shows_actors", like=links)
        load.append(
            "shows_actors", rows_to_insert_small_batch(existing, links, links.columns)
        )

    return start(titles, target, insert_actors_and_links, trigger=trigger)


def stream_actor_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the actor catalog from title_rows and return each actor's show count."""
    target = TableSet(spark, resolve_output_path(spark, output, "actors-stream"))
    titles = stream_table(spark, data_dir, "title_rows", BYTES_PER_BATCH)
    maintain_actor_catalog(
        titles.select("show_id", "cast_list"), target
    ).awaitTermination()
    tables = target.read_all()
    show_counts = tables["shows_actors"].groupBy("actor_id").count()
    actors = tables["actors"].join(show_counts, "actor_id", "left")
    return actors.select(
        "actor_name", "actor_id", zeroifnull("count").alias("show_count")
    )
