"""Analytical queries over the titles catalogs and bridge tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    nullif,
    regexp_extract,
    sort_array,
)

from normalform.functions.dates import parse_long_date
from normalform.functions.text import LIST_SEPARATOR, is_present_and_nonempty, strip
from normalform.operators.catalogs import explode_items
from normalform.operators.components import find_linked_groups
from normalform.operators.cooccurrence import find_cooccurring_pairs
from normalform.operators.ordering import top_per_group
from normalform.plans.titles import model
from normalform.sources.tables import read_table


def genre_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bridge table rows and distinct titles for each genre."""
    titles = read_table(spark, data_dir, "title_rows")
    genres = model.catalog(titles, model.GENRES)
    counts = (
        model.bridge(titles, model.GENRES, genres)
        .groupBy("genre_id")
        .agg(
            count("*").alias("link_count"),
            count_distinct("show_id").alias("title_count"),
        )
    )
    return genres.withColumnRenamed("name", "genre").join(counts, "genre_id")


def top_actors_per_genre(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top actors by show count in each genre, breaking ties by name."""
    titles = read_table(spark, data_dir, "title_rows")
    genres = model.extract_named_links(titles, model.GENRES, "genre").distinct()
    actors = model.extract_named_links(titles, model.ACTORS, "actor_name").distinct()
    counts = (
        actors.join(genres, "show_id")
        .groupBy("genre", "actor_name")
        .agg(count("*").alias("show_count"))
    )
    sort_order = [desc("show_count"), asc("actor_name")]
    ranked = top_per_group(counts, ["genre"], sort_order, limit, "rank_no")
    return ranked.select("genre", "rank_no", "actor_name", "show_count")


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actor pairs that share at least two shows, with the range of release years."""
    titles = read_table(spark, data_dir, "title_rows")
    year = nullif("release_year", lit(0))
    pairs = find_cooccurring_pairs(
        model.extract_named_links(titles, model.ACTORS, "actor"),
        group="show_id",
        member="actor",
        groups=model.deduplicate_shows(titles, "release_year"),
        first_year=F.min(year),
        last_year=F.max(year),
    )
    return pairs.withColumnsRenamed(
        {"a": "actor_a", "b": "actor_b", "shared": "shared_shows"}
    )


def show_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the show-actor graph.

    Components have no actors in common, so each can be migrated independently.
    """
    titles = read_table(spark, data_dir, "title_rows")
    links = model.extract_named_links(titles, model.ACTORS, "actor").unionByName(
        model.filter_non_null_show_ids(titles).select("show_id"),
        allowMissingColumns=True,
    )
    renames = {
        "group": "group_show_id",
        "members": "group_shows",
        "tokens": "group_actors",
    }
    return find_linked_groups(links, "show_id", "actor").withColumnsRenamed(renames)


def titles_rebuild_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per show, with each list sorted and deduplicated."""
    titles = model.filter_non_null_show_ids(read_table(spark, data_dir, "title_rows"))
    denormalized = model.deduplicate_shows(titles, "title").select("show_id", "title")
    for list_col in model.LISTS:
        # Deduplicate first so collect_list buffers only the items that appear in the output.
        links = explode_items(titles, list_col.column, ["show_id"]).distinct()
        list_expr = array_join(sort_array(collect_list("name")), LIST_SEPARATOR)
        lists = links.groupBy("show_id").agg(list_expr.alias(list_col.catalog))
        denormalized = denormalized.join(lists, "show_id", "left")
    return denormalized


def titles_atomic_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each show's date and duration into typed columns and count its parse failures."""
    shows = model.deduplicate_shows(
        read_table(spark, data_dir, "title_rows"), "date_added", "duration"
    )
    date = col("date_added")
    duration = col("duration")

    def parse_duration(unit: str) -> Column:
        return regexp_extract(duration, rf"\A([0-9]{{1,6}}) {unit}\z", 1).try_cast(
            "int"
        )

    def flag_parse_failure(raw: Column, parsed: Column) -> Column:
        return (is_present_and_nonempty(raw) & parsed.isNull()).cast("int")

    parsed_columns = {
        "added_on": parse_long_date(date),
        "run_minutes": parse_duration("min"),
        "season_count": parse_duration("Seasons?"),
    }
    failure_count = flag_parse_failure(date, col("added_on")) + flag_parse_failure(
        duration, coalesce("run_minutes", "season_count")
    )
    return (
        shows.withColumns({"date_added": strip(date), "duration": strip(duration)})
        .withColumns(parsed_columns)
        .select("show_id", *parsed_columns, failure_count.alias("unparsed_fields"))
    )
